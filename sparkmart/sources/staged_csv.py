"""Parse staged CSV text lines by position into a typed table, rejecting whole files.

Staged files arrive as rows of (file path, line number, line). Each non-empty line is one
record: comma-separated fields, optionally double-quoted, a doubled quote inside quotes
standing for one quote. An empty unquoted field is NULL, a quoted empty field the empty
string. A line is bad if its field count differs from the schema or a field does not convert
to its column's type; one bad line rejects its whole file.

Fields are split with one JVM regular expression per line (``regexp_extract_all``) and typed
with ``try_cast``, so the parse stays inside whole-stage code generation; no Python runs per
row. Files are told apart by full path.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T



class CsvFormat(NamedTuple):
    """How staged files write records: one character each for delimiter and quote, and the
    number of header lines that begin each file."""

    delimiter: str = ","
    quote: str = '"'
    header_lines: int = 0

    def field_pattern(self) -> str:
        """One field after its leading delimiter (a line is read with one put in front): a
        quoted run with doubled quotes allowed inside, or a run without delimiters or quotes."""
        d, q = (f"\\x{{{ord(c):x}}}" for c in (self.delimiter, self.quote))
        return f"{d}({q}(?:[^{q}]++|{q}{q})*+{q}|[^{d}{q}]*+)"


PLAIN = CsvFormat()
# Zone-less timestamps as staged: date, time and up to three fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def split_fields(line: Column, style: CsvFormat = PLAIN) -> tuple[Column, Column]:
    """Raw fields of a CSV line, and whether the split accounts for every character."""
    raw = F.regexp_extract_all(F.concat(F.lit(style.delimiter), line), F.lit(style.field_pattern()), 1)
    covered = F.aggregate(raw, F.lit(0), lambda acc, f: acc + F.length(f)) + F.size(raw)
    return raw, covered == F.length(line) + 1


def field_value(raw: Column, style: CsvFormat = PLAIN) -> Column:
    """The text of a raw field: unquoted and un-doubled, or NULL for an empty bare field."""
    quoted = raw.startswith(style.quote)
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit(style.quote * 2), F.lit(style.quote))
    return F.when(quoted, inner).when(raw == "", F.lit(None)).otherwise(raw)


def typed_value(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for one field's text converted to ``dtype``; an empty text is NULL."""
    empty = text.isNull() | (text == "")
    if isinstance(dtype, T.StringType):
        return text, F.lit(True)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
    elif isinstance(dtype, T.TimestampNTZType):
        value = F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(dtype))
    else:
        value = text.try_cast(dtype)
    value = F.when(~empty, value)
    return value, empty | value.isNotNull()


def staged_records(lines: DataFrame, schema: T.StructType, file_col: str = "file_path",
                   line_no_col: str = "line_number", line_col: str = "line",
                   style: CsvFormat = PLAIN) -> DataFrame:
    """Typed columns of ``schema`` plus ``file_col``, ``line_no_col`` and ``bad`` per line.
    ``bad`` is NULL for empty lines and header lines, which are no records."""
    n = len(schema.fields)
    raw, covered = split_fields(F.col(line_col), style)
    is_record = (F.col(line_col) != "") & (F.col(line_no_col) > style.header_lines)
    staged = lines.select(file_col, line_no_col, is_record.alias("__record"), raw.alias("__raw"),
                          covered.alias("__covered"))
    texts = [field_value(F.get(F.col("__raw"), i), style) for i in range(n)]
    typed = [typed_value(t, f.dataType) for t, f in zip(texts, schema.fields)]
    ok = F.col("__covered") & (F.size("__raw") == n)
    for _, good in typed:
        ok = ok & good
    return staged.select(file_col, line_no_col,
                         *[v.alias(f.name) for (v, _), f in zip(typed, schema.fields)],
                         F.when(F.col("__record"), ~ok).alias("bad"))


def parse_lines(lines: DataFrame, schema: T.StructType, **columns) -> DataFrame:
    """The records among ``staged_records``: empty lines and header lines are dropped."""
    return staged_records(lines, schema, **columns).where(F.col("bad").isNotNull())


def file_report(records: DataFrame, file_col: str = "file_path",
                line_no_col: str = "line_number") -> DataFrame:
    """Load status per file: LOADED or LOAD_FAILED, lines parsed and loaded, bad lines and
    the first bad line number. Files of empty lines only are LOADED with 0 rows."""
    r = records.groupBy(file_col).agg(
        F.count("bad").alias("rows_parsed"), F.count_if("bad").alias("errors_seen"),
        F.min(F.when(F.col("bad"), F.col(line_no_col))).cast("bigint").alias("first_error_line"))
    loaded = F.col("errors_seen") == 0
    return r.select(file_col, F.when(loaded, "LOADED").otherwise("LOAD_FAILED").alias("status"),
                    "rows_parsed",
                    F.when(loaded, F.col("rows_parsed")).otherwise(0).cast("bigint")
                    .alias("rows_loaded"),
                    "errors_seen", "first_error_line")


def good_rows(records: DataFrame, report: DataFrame, schema: T.StructType,
              file_col: str = "file_path", keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of files that hold no bad line (a semi-join on the file path), with the
    ``keep`` columns behind them."""
    ok = report.where(F.col("status") == "LOADED").select(file_col)
    return records.where(~F.col("bad")).join(ok, file_col, "left_semi").select(*schema.names, *keep)


def load_staged(lines: DataFrame, schema: T.StructType, target: str, report_target: str,
                file_col: str = "file_path", line_no_col: str = "line_number",
                line_col: str = "line",
                partition_by: dict[str, Column] | None = None, style: CsvFormat = PLAIN) -> tuple[DataFrame, DataFrame]:
    """Parse staged lines once, write the load report and the typed table of good files.

    The parsed lines are persisted (memory, spilling to disk) between the two writes so the
    text is split and cast only once; they are released afterwards. ``partition_by`` names
    derived partition columns of the written table (for example the start month of trips),
    so that later time filters prune whole folders; the returned table has ``schema``'s
    columns only.
    """
    spark = lines.sparkSession
    parsed = staged_records(lines, schema, file_col, line_no_col, line_col, style).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        report = file_report(parsed, file_col, line_no_col)
        report.write.mode("errorifexists").parquet(report_target)
        stored = spark.read.parquet(report_target)
        good = good_rows(parsed, stored, schema, file_col)
        writer = good.withColumns(dict(partition_by or {})).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
    finally:
        parsed.unpersist()
    return spark.read.schema(schema).parquet(target).select(*schema.names), stored


def staged_file_listing(lines: DataFrame, file_col: str = "file_path",
                        line_col: str = "line", modified_col: str = "file_modified") -> DataFrame:
    """One row per staged file: size in bytes (UTF-8 text plus one line end per line), line
    count including empty lines, and modification time."""
    return (lines.groupBy(file_col)
            .agg(F.sum(F.octet_length(line_col) + 1).cast("bigint").alias("size_bytes"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.max(modified_col).alias("last_modified")))


def stage_lines(spark, path: str, glob: str = "*.csv", recursive: bool = True) -> DataFrame:
    """The text lines of the CSV files under ``path`` as (file_path, file_modified,
    line_number, line) rows, the shape ``parse_lines`` and ``load_staged`` take.

    A file of any size is read in blocks by many tasks. Lines are numbered within their block
    first, in the order a task reads them; the line counts of the blocks before it, added up by
    file, then give each block its first line number. Only these counts, one row for each block,
    are shuffled. Lines end at ``\\n`` with an optional ``\\r`` before it; an empty file has none.
    """
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", recursive)
             .option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_modified"),
                     F.col("_metadata.file_block_start").alias("__block"),
                     F.monotonically_increasing_id().alias("__place"),
                     F.regexp_replace("value", "\r$", "").alias("line")))
    blocks = lines.groupBy("file_path", "__block").agg(
        F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    before = Window.partitionBy("file_path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "__block", "__first",
                           F.coalesce(F.sum("__lines").over(before), F.lit(0)).alias("__before"))
    return lines.join(starts, ["file_path", "__block"]).select(
        "file_path", "file_modified",
        (F.col("__place") - F.col("__first") + F.col("__before") + 1).alias("line_number"), "line")
