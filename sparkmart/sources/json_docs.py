"""JSON text into a document (variant) table, with a quarantine for malformed text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.documents import get

__all__ = ["parse_documents", "valid_documents", "digits_to_bigint", "shred", "get"]

OBJECT_START = r"^\s*\{"


def parse_documents(df: DataFrame, text_col: str = "raw") -> DataFrame:
    """Adds ``value`` (the parsed variant) and ``reason`` (NULL when the text, white space
    around it aside, is exactly one JSON object; otherwise why not).

    The text is parsed wrapped in ``[`` and ``]``: a single value then parses to an array of
    one element, while trailing text or a second value makes the wrapped text invalid (a bare
    parse would stop after the first value). It must also parse as the value of a key, which a
    stray ``]`` would end. Keys keep their case, JSON nulls stay, and a key
    repeated inside any object rejects the text.
    """
    raw = F.col(text_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    single = F.try_parse_json(F.concat(F.lit('{"v":'), raw, F.lit("}"))).isNotNull()
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    reason = (F.when(wrapped.isNull() & F.try_parse_json(raw).isNotNull(),
                     F.lit("text after the JSON value"))
              .when(wrapped.isNull() & F.json_object_keys(raw).isNotNull(),
                    F.lit("repeated key"))
              .when(wrapped.isNull(), F.lit("malformed JSON"))
              .when(F.size(items) == 0, F.lit("empty text"))
              .when(F.size(items) > 1, F.lit("more than one JSON value"))
              .when(~single, F.lit("text after the JSON value"))
              .when(~raw.rlike(OBJECT_START), F.lit("not a JSON object")))
    value = F.when((F.size(items) == 1) & single, F.get(items, 0))
    return df.withColumns({"value": value, "reason": reason})


def valid_documents(df: DataFrame, text_col: str = "raw") -> DataFrame:
    """Only the rows whose text is one valid JSON object, with ``value`` parsed."""
    return parse_documents(df, text_col).where(F.col("reason").isNull()).drop("reason")


def digits_to_bigint(text: Column) -> Column:
    """A string of digits, surrounding spaces removed, as bigint; NULL otherwise."""
    t = F.trim(text)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def shred(df: DataFrame, doc_col: str, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Typed columns from top-level or nested document keys.

    ``fields`` maps an output name to (path, type). Keys match case-sensitively, and a missing
    key, JSON null or a value that does not convert gives NULL.
    """
    return df.select(*[get(doc_col, path, t, strict=False).alias(name)
                       for name, (path, t) in fields.items()])


def read_json_texts(spark, path: str, glob: str = "*.json", whole_files: bool = True,
                    recursive: bool = True) -> DataFrame:
    """JSON texts from files as rows of (file_path, raw), ready for ``parse_documents``.

    ``whole_files`` reads each file as one text (one document per file, pretty-printed or
    not); otherwise every line is one text (JSON Lines). Files are spread over tasks.
    """
    reader = (spark.read.option("pathGlobFilter", glob)
              .option("recursiveFileLookup", recursive))
    df = reader.text(path, wholetext=whole_files)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("raw"))
