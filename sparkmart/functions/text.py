"""SQL statement text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Every white-space character of Unicode, for regular expressions.
SPACES = r"[\t-\r\x{85}\p{Z}]+"


def normalize_sql_text(text: Column | str) -> Column:
    """Lower-case, collapse white space runs to one space, trim, drop trailing ``;`` and spaces.

    Comments are kept, so two statements that differ only in a comment stay apart.
    """
    t = F.col(text) if isinstance(text, str) else text
    t = F.lower(t)
    t = F.regexp_replace(t, SPACES, " ")
    t = F.trim(t)
    return F.regexp_replace(t, r"[; ]+$", "")
