"""Tables as delimited text files in a partner's format, and back without loss.

Every value is written in quotes, a quote inside it doubled, so text may hold delimiters,
quotes and line breaks; NULL is an empty field without quotes. Rows go from the scan straight
to their files: the row that begins a file carries the header lines in front of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.sources.staged_csv import CsvFormat, field_value, split_fields

#: Records in a file, which the reader takes as one value.
ROWS_PER_FILE = 50_000


def _record(fields: list[Column], style: CsvFormat) -> Column:
    q = F.lit(style.quote)
    quoted = [F.coalesce(F.concat(q, F.replace(f.cast("string"), q, F.lit(style.quote * 2)), q), F.lit(""))
              for f in fields]
    return F.concat_ws(style.delimiter, *quoted)


def export_text(df: DataFrame, path: str, style: CsvFormat, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` to text files under ``path``. The first header line names the columns."""
    names = _record([F.lit(c) for c in df.columns], style)
    header = F.concat(names, F.lit("\n" * style.header_lines)) if style.header_lines else F.lit("")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # in its task
    record = _record([F.col(f"`{c}`") for c in df.columns], style)
    value = F.when(place % rows_per_file == 0, F.concat(header, record)).otherwise(record)
    df.select(value.alias("value")).write.option("maxRecordsPerFile", rows_per_file).text(path)


def load_text(spark: SparkSession, path: str, schema: T.StructType, style: CsvFormat) -> DataFrame:
    """Read such files into ``schema`` by position. A record that does not fit it is an error."""
    q = f"\\x{{{ord(style.quote):x}}}"
    body = F.regexp_replace("value", rf"\A(?:[^\n]*+\n){{{style.header_lines}}}", "")
    records = F.regexp_extract_all(
        F.concat(body, F.lit("\n")), F.lit(rf"((?:[^{q}\n]++|{q}[^{q}]*+{q})*+)\n"), F.lit(1))
    lines = spark.read.text(path, wholetext=True).select(F.explode(records).alias("line")).select(
        F.regexp_replace("line", r"\r\z", "").alias("line")).where("line != ''")
    raw, covered = split_fields(F.col("line"), style)
    fits = covered & (F.size(raw) == len(schema.fields))
    checked = lines.select(F.when(fits, raw).otherwise(F.raise_error(
        F.concat(F.lit("record does not fit the table: "), "line"))).alias("raw"))
    return checked.select(*[field_value(F.get("raw", F.lit(i)), style).cast(f.dataType).alias(f.name)
                            for i, f in enumerate(schema.fields)])
