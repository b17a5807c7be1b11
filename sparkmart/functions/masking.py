"""Column masking chosen by the active role, bound directly or through column tags.

Masking rewrites values in the produced data; it is not an access boundary, since whoever
can read the files can read the clear values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roles that see clear values under the PII policy.
PRIVILEGED_ROLES = ("ANALYST", "SYSADMIN", "SECURITYADMIN", "ACCOUNTADMIN")


def _role_sees(role: str | Column, allowed: Iterable[str]) -> Column:
    r = F.lit(role) if isinstance(role, str) else role
    return F.upper(r).isin(*allowed)


def mask(df: DataFrame, columns: Iterable[str], role: str | Column,
         allowed: Iterable[str] = PRIVILEGED_ROLES, masked_value=0) -> DataFrame:
    """Replace ``columns`` by ``masked_value`` unless ``role`` (upper-cased) is allowed.

    NULL values are masked too. With a literal role the condition folds to a constant and the
    rewrite disappears from the plan.
    """
    allowed = tuple(a.upper() for a in allowed)
    sees = _role_sees(role, allowed)
    repl = {c: F.when(sees, F.col(c)).otherwise(F.lit(masked_value).cast(df.schema[c].dataType))
            for c in columns}
    return df.withColumns(repl)


def tag(df: DataFrame, column: str, key: str, value: str) -> DataFrame:
    """Attach tag ``key = value`` to ``column``; tags live in the field metadata."""
    meta = dict(df.schema[column].metadata)
    tags = dict(meta.get("tags", {}))
    tags[key] = value
    meta["tags"] = tags
    return df.withMetadata(column, meta)


def tagged_columns(df: DataFrame, key: str) -> list[str]:
    """Columns of ``df`` carrying tag ``key``, whatever its value."""
    return [f.name for f in df.schema.fields if key in f.metadata.get("tags", {})]


def mask_tagged(df: DataFrame, policies: Mapping[str, Iterable[str]], role: str | Column,
                direct: Mapping[str, Iterable[str]] | None = None, masked_value=0) -> DataFrame:
    """Mask every column whose tag key is bound to a policy.

    ``policies`` maps a tag key to the roles allowed to see clear values. ``direct`` binds
    policies to named columns and wins over a tag on the same column. Tags survive Parquet
    and aliases but not expressions, so tag and mask source columns before deriving others.
    """
    chosen: dict[str, tuple[str, ...]] = {}
    for key, allowed in policies.items():
        for c in tagged_columns(df, key):
            chosen[c] = tuple(allowed)
    for c, allowed in (direct or {}).items():
        chosen[c] = tuple(allowed)
    out = df
    for c, allowed in chosen.items():
        out = mask(out, [c], role, allowed, masked_value)
    return out
