"""Loading jobs: staged CSV trip files, Parquet export and reload, JSON person documents."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.plans.common import trips
from sparkmart.plans.trips import unload_window
from sparkmart.schemas import TRIPS_SCHEMA
from sparkmart.session import read_table, run_dir
from sparkmart.sources import json_docs, parquet, staged_csv
from sparkmart.sources.text_exchange import export_text, load_text
from sparkmart.sources.tables import latest_version, read_saved, save


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_files")


def load_trips_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bulk-load the staged trip files into the typed trips table, skipping every file that
    holds a bad line; also writes the per-file load report beside it. The table is stored
    partitioned by start month."""
    root = target or run_dir(spark, "trips_csv_load")
    month = F.date_format("starttime", "yyyy-MM")
    table, _ = staged_csv.load_staged(_staged(spark, data_dir), TRIPS_SCHEMA,
                                      f"{root}/trips", f"{root}/load_report",
                                      partition_by={"start_month": month})
    return table


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged file: LOADED or LOAD_FAILED, line counts and the first bad line."""
    return staged_csv.file_report(staged_csv.staged_records(_staged(spark, data_dir), TRIPS_SCHEMA))


def list_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged files with size, line count and modification time."""
    return staged_csv.staged_file_listing(_staged(spark, data_dir))


def _unload(spark: SparkSession, data_dir: str, lo: str, hi: str) -> str:
    path = f"{run_dir(spark, 'trips_unload')}/trips_export"
    parquet.unload(unload_window(trips(spark, data_dir), lo, hi), path, upper_case=True)
    return path


def unload_trips_parquet(spark: SparkSession, data_dir: str, lo="2018-05-01",
                         hi="2018-05-30") -> DataFrame:
    """Export trips with ``lo <= starttime <= hi`` to Parquet under upper-case names and
    return the files read back."""
    return spark.read.parquet(_unload(spark, data_dir, lo, hi))


def reload_trips_parquet(spark: SparkSession, data_dir: str, lo="2018-05-01",
                         hi="2018-05-30") -> DataFrame:
    """Export the window, then load the files into the declared trips schema by field name
    (case ignored), writing the typed trips_parquet table."""
    export = _unload(spark, data_dir, lo, hi)
    target = f"{export}_typed"
    save(parquet.load_parquet(spark, export, TRIPS_SCHEMA), target)
    return read_saved(spark, target)


def infer_trip_schema(spark: SparkSession, data_dir: str, lo="2018-05-01",
                      hi="2018-05-30") -> DataFrame:
    """Column layout (position, name, type, nullability) of the exported Parquet folder."""
    return parquet.infer_schema(spark, _unload(spark, data_dir, lo, hi))


def trips_text_exchange(spark: SparkSession, data_dir: str, delimiter: str = ";", header_lines: int = 1,
                        quote: str = "'") -> DataFrame:
    """Export all trips as text files in a partner's format and load them again, so that both
    directions are known to lose nothing."""
    style = staged_csv.CsvFormat(delimiter, quote, header_lines)
    path = f"{run_dir(spark, 'trips_text')}/trips"
    export_text(trips(spark, data_dir).select(*TRIPS_SCHEMA.names), path, style)
    return load_text(spark, path, TRIPS_SCHEMA, style)


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_json")


def ingest_person_json(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parse person texts into a document table; malformed texts go to a quarantine with the
    reason. Returns the document table."""
    root = target or run_dir(spark, "person_ingest")
    parsed = json_docs.parse_documents(_persons(spark, data_dir)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        (parsed.where(F.col("reason").isNotNull()).select("load_id", "raw", "reason")
         .write.mode("errorifexists").parquet(f"{root}/person_quarantine"))
        (parsed.where(F.col("reason").isNull()).select("load_id", "loaded_at", "value")
         .write.mode("errorifexists").parquet(f"{root}/person_docs"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{root}/person_docs")


# Typed person columns: output name -> (document key, type).
PERSON_FIELDS = {
    "id": ("id", "bigint"),
    "first_name": ("first_name", "string"),
    "last_name": ("last_name", "string"),
    "email": ("email", "string"),
    "gender": ("gender", "string"),
    "ip_address": ("ip_address", "string"),
    "language": ("language", "string"),
    "city": ("city", "string"),
    "street": ("street", "string"),
    "street_number": ("street_number", "string"),
    "phone_number": ("phone", "string"),
}
VIEW_COLUMNS = ["id", "email", "first_name", "ip_address", "language", "city", "street",
                "street_number", "phone_number"]


def person_columns(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Typed person columns from parsed documents, beside the ``keep`` columns."""
    cols = [F.col(c) for c in keep]
    for name, (path, t) in PERSON_FIELDS.items():
        value = json_docs.get("value", path, t, strict=False)
        if name == "street_number":
            value = json_docs.digits_to_bigint(value)
        cols.append(value.alias(name))
    return docs.select(*cols)


def person_typed_view(spark: SparkSession, data_dir: str, view: str | None = None) -> DataFrame:
    """The valid person documents as nine typed columns beside their load id."""
    docs = json_docs.valid_documents(_persons(spark, data_dir))
    out = person_columns(docs, ["load_id"]).select("load_id", *VIEW_COLUMNS)
    if view:
        out.createOrReplaceTempView(view)
    return out


def latest_by_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the one greatest in ``order`` (later columns break ties).

    A grouped ``max_by`` keeps one candidate per key in each partial aggregate, so the merge
    result does not depend on the order in which loads are merged.
    """
    others = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return rows.groupBy(key).agg(best.alias("__b")).select(key, "__b.*")


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str,
                 order: list[str]) -> DataFrame:
    """Upsert ``updates`` into ``current`` by ``key``; the greater ``order`` wins."""
    rows = updates if current is None else current.unionByName(updates)
    return latest_by_key(rows, key, order)


PERSON_CURRENT_COLUMNS = ["id", "first_name", "last_name", "email", "gender", "ip_address",
                          "language", "city", "street", "street_number", "phone_number",
                          "load_id", "loaded_at"]


def person_current(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Person table with each id's most recently loaded version (ties to the greater load
    id), merged into a stored table by id."""
    target = target or f"{run_dir(spark, 'person_current')}/persons"
    docs = json_docs.valid_documents(_persons(spark, data_dir))
    rows = (person_columns(docs, ["load_id", "loaded_at"])
            .where(F.col("id").isNotNull()).select(*PERSON_CURRENT_COLUMNS))
    stored = read_saved(spark, target) if latest_version(spark, target) else None
    merged = merge_latest(stored, rows, "id", ["loaded_at", "load_id"])
    return spark.read.parquet(save(merged.select(*PERSON_CURRENT_COLUMNS), target))


# Expected-result SQL (DuckDB) for the jobs whose result is a plain projection of the tables.
LIST_STAGED_FILES_SQL = """
SELECT file_path, CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes, count(*) AS line_count,
       max(file_modified) AS last_modified FROM trip_files GROUP BY 1"""
MAY_WINDOW = ("starttime >= TIMESTAMP '2018-05-01 00:00:00' "
              "AND starttime <= TIMESTAMP '2018-05-30 00:00:00'")
ALL_TRIPS_SQL = "SELECT * FROM trips"
RELOAD_TRIPS_PARQUET_SQL = f"SELECT * FROM trips WHERE {MAY_WINDOW}"
UNLOAD_TRIPS_PARQUET_SQL = f"""
SELECT tripduration AS TRIPDURATION, starttime AS STARTTIME, stoptime AS STOPTIME,
       start_station_id AS START_STATION_ID, start_station_name AS START_STATION_NAME,
       start_station_latitude AS START_STATION_LATITUDE,
       start_station_longitude AS START_STATION_LONGITUDE, end_station_id AS END_STATION_ID,
       end_station_name AS END_STATION_NAME, end_station_latitude AS END_STATION_LATITUDE,
       end_station_longitude AS END_STATION_LONGITUDE, bikeid AS BIKEID,
       membership_type AS MEMBERSHIP_TYPE, usertype AS USERTYPE, birth_year AS BIRTH_YEAR,
       gender AS GENDER
FROM trips WHERE {MAY_WINDOW}"""


def person_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each person record in load order, with the fields that changed.

    Versions of one id are ordered by (loaded_at, load_id). One window per id and load day
    gives the number and the previous version, so no whole id is sorted in one task; the last
    version of each day carries both on to the next day.
    ``changed_fields`` lists the typed fields whose value differs (NULL-safely) from the
    previous version, empty for the first.
    """
    docs = json_docs.valid_documents(_persons(spark, data_dir))
    rows = (person_columns(docs, ["load_id", "loaded_at"])
            .where(F.col("id").isNotNull()).select(*PERSON_CURRENT_COLUMNS)
            .withColumn("__d", F.to_date("loaded_at")))
    fields = [c for c in PERSON_FIELDS if c != "id"]
    day = Window.partitionBy("id", "__d")
    within = day.orderBy("loaded_at", "load_id")
    placed = rows.withColumn("__v", F.struct(*fields)).select(
        "*", F.row_number().over(within).alias("__pos"), F.lag("__v").over(within).alias("__before"),
        F.count("*").over(day).alias("__n"))
    days = Window.partitionBy("id").orderBy("__d")
    carried = placed.where("__pos = __n").select(
        "id", "__d", (F.sum("__n").over(days) - F.col("__n")).alias("__earlier"),
        F.lag("__v").over(days).alias("__last"))
    staged = placed.join(carried, ["id", "__d"]).withColumn("version", F.col("__earlier") + F.col("__pos")).withColumn(
        "__prev", F.coalesce("__before", "__last"))
    changed = F.filter(F.array(*[
        F.when(F.col("__prev").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"__prev.{c}")),
               F.lit(c)) for c in fields]), lambda x: x.isNotNull())
    return staged.select("id", "version", "load_id", "loaded_at", *fields,
                         changed.alias("changed_fields"))


def load_stage_folder(spark: SparkSession, stage_path: str, target: str,
                      glob: str = "*.csv", style: staged_csv.CsvFormat = staged_csv.PLAIN,
                      ) -> tuple[DataFrame, DataFrame]:
    """Bulk-load a folder of staged CSV trip files (not a table of lines) into ``target``:
    the typed trips table partitioned by start month, and the per-file load report. ``style``
    gives the files' delimiter, quote character and header lines."""
    lines = staged_csv.stage_lines(spark, stage_path, glob)
    month = F.date_format("starttime", "yyyy-MM")
    return staged_csv.load_staged(lines, TRIPS_SCHEMA, f"{target}/trips",
                                  f"{target}/load_report", partition_by={"start_month": month}, style=style)
