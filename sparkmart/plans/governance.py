"""Grant analysis and share publishing over the role_grants table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators import governance as G
from sparkmart.functions.time import ntz
from sparkmart.operators.history import changed_between
from sparkmart.plans.history import DEFAULT_AS_OF, STATE_AT_SQL, TRIPS_AS_OF_SQL
from sparkmart.schemas import TRIP_COLUMNS, schema_of
from sparkmart.session import read_table, run_dir
from sparkmart.streaming.sinks import BatchTables

SERVED_SCHEMA = schema_of("since timestamp_ntz, until timestamp_ntz")


def _grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "role_grants")


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every privilege each role effectively holds on each object."""
    return G.effective_privileges(_grants(spark, data_dir))


def role_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every role each role inherits, with the shortest chain length."""
    return G.role_hierarchy(_grants(spark, data_dir))


def share_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables each share exposes and through what."""
    return G.share_tables(_grants(spark, data_dir))


def _table_sources(spark: SparkSession, data_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """Shared object names mapped to the tables of the data folder that hold them."""
    from sparkmart.plans.documents import nested_trip_documents
    from sparkmart.plans.common import trips
    from sparkmart.operators.history import state_at
    from sparkmart.sources.json_docs import valid_documents

    return {
        "TRIPS": lambda: trips(spark, data_dir),
        "TRIPS_TRACKED": lambda: state_at(read_table(spark, data_dir, "trip_changes")),
        "PERSON_DOCS": lambda: valid_documents(read_table(spark, data_dir, "person_json")).drop("raw"),
        "STATION_DAY_DOCS": lambda: nested_trip_documents(trips(spark, data_dir)),
    }


def publish(shares: DataFrame, sources: Mapping[str, Callable[[], DataFrame]],
            target: str) -> DataFrame:
    """Export each shared table once to ``<target>/<catalog>.<schema>.<table>`` and report the
    rows written for every share that exposes it. Names without a source are reported with ``exported`` false.

    The list of shared tables is metadata (a handful of names), so it is read on the driver;
    every table itself is written by executors.
    """
    spark = shares.sparkSession
    out, done = [], {}
    for r in shares.orderBy("share_name", "table_catalog", "table_schema", "table_name",
                            "via").collect():
        make = sources.get(r["table_name"])
        path = f"{target}/{r['table_catalog']}.{r['table_schema']}.{r['table_name']}"
        rows = None
        if make is not None:
            if path not in done:
                make().write.mode("errorifexists").parquet(path)
                done[path] = spark.read.parquet(path).count()
            rows = done[path]
        out.append((r["share_name"], r["table_catalog"], r["table_schema"], r["table_name"],
                    r["via"], make is not None, path if make is not None else None, rows))
    schema = ("share_name string, table_catalog string, table_schema string, "
              "table_name string, via string, exported boolean, path string, row_count bigint")
    return spark.createDataFrame(out, schema)


def publish_share_extract(spark: SparkSession, data_dir: str,
                          target: str | None = None) -> DataFrame:
    """Export every table granted to a share (directly or through a database role) to files,
    one folder per table, and report row counts for each share's consumer."""
    target = target or run_dir(spark, "share_extract")
    shares = (G.share_tables(_grants(spark, data_dir))
              .groupBy("share_name", "table_catalog", "table_schema", "table_name")
              .agg(F.array_join(F.array_sort(F.collect_set("via")), ",").alias("via")))
    return publish(shares, _table_sources(spark, data_dir), target)


class ShareFeed:
    """Extracts of the tracked trip table for one share: each holds only what changed since the
    one before, and is recorded with the time up to which it serves the consumer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.extracts = spark, f"{root}/extracts"
        self.batches = BatchTables(spark, root)
        self.served = f"{root}/served"

    def served_until(self) -> str | None:
        """The time up to which the consumer is served, or None before the first extract."""
        row = self.batches.read_batch(self.served, SERVED_SCHEMA, self.batches.latest()).first()
        return row and row["until"].isoformat(sep=" ")

    def extract(self, log: DataFrame, until, since=None) -> DataFrame:
        """Write the changes from where the last extract ended, or from ``since`` for the first
        one, up to ``until``; returns them as written. Without either, the first extract holds
        the whole table."""
        last = self.batches.latest()
        number = 0 if last is None else last + 1
        since = self.served_until() or since or "0001-01-01 00:00:00"
        attempt = self.batches.new_attempt()
        path = self.batches.write(changed_between(log, since, until), self.extracts, number, attempt)
        self.batches.write(self.spark.range(1).select(ntz(since).alias("since"), ntz(until).alias("until")),
                           self.served, number, attempt)
        self.batches.commit(number, attempt)
        return self.spark.read.parquet(path)


def publish_share_changes(spark: SparkSession, data_dir: str, since=DEFAULT_AS_OF,
                          until="2018-09-01 00:00:00") -> DataFrame:
    """What changed in the tracked trip table since a share's consumers were last served."""
    feed = ShareFeed(spark, run_dir(spark, "share_changes"))
    return feed.extract(read_table(spark, data_dir, "trip_changes"), until, since)


# Expected-result SQL (DuckDB) for the shares and the grant analyses.
LIVE_GRANTS_SQL = ("(SELECT DISTINCT * EXCLUDE (created_on) FROM role_grants "
                   "WHERE deleted_on IS NULL)")
ROLE_CLOSURE_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT grantee_name AS role, name AS inh FROM {LIVE_GRANTS_SQL}
                     WHERE granted_on = 'ROLE' AND granted_to = 'ROLE'),
r(role, inh, depth) AS (
  SELECT role, inh, 1 FROM e
  UNION
  SELECT r.role, e.inh, r.depth + 1 FROM r JOIN e ON r.inh = e.role
  WHERE r.depth < (SELECT count(*) FROM e))
SELECT role, inh AS inherited_role, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY 1, 2"""
ROLE_HIERARCHY_SQL = ROLE_CLOSURE_SQL
EFFECTIVE_PRIVILEGES_SQL = f"""
WITH h AS ({ROLE_CLOSURE_SQL}),
     own AS (SELECT grantee_name AS role, privilege, granted_on AS object_type,
                    table_catalog AS object_catalog, table_schema AS object_schema,
                    name AS object_name
             FROM {LIVE_GRANTS_SQL} WHERE granted_to = 'ROLE' AND granted_on <> 'ROLE')
SELECT * FROM own
UNION
SELECT h.role, o.privilege, o.object_type, o.object_catalog, o.object_schema, o.object_name
FROM h JOIN own o ON o.role = h.inherited_role"""
SHARE_CONTENTS_SQL = f"""
WITH g AS {LIVE_GRANTS_SQL}
SELECT grantee_name AS share_name, table_catalog, table_schema, name AS table_name,
       'DIRECT' AS via
FROM g WHERE granted_to = 'SHARE' AND granted_on = 'TABLE' AND privilege = 'SELECT'
UNION
SELECT s.grantee_name, t.table_catalog, t.table_schema, t.name, s.name
FROM g s JOIN g t ON t.grantee_name = s.name
WHERE s.granted_to = 'SHARE' AND s.granted_on = 'DATABASE_ROLE'
  AND t.granted_to = 'DATABASE_ROLE' AND t.granted_on = 'TABLE' AND t.privilege = 'SELECT'"""
PUBLISH_SHARE_CHANGES_SQL = f"""
WITH old AS ({TRIPS_AS_OF_SQL}),
     new AS ({STATE_AT_SQL.format(cond="_commit_ts <= TIMESTAMP '2018-09-01'")})
SELECT coalesce(new._row_id, old._row_id) AS _row_id,
       CASE WHEN old._row_id IS NULL THEN 'INSERT' WHEN new._row_id IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS change,
       {", ".join(f"new.{c}" for c in TRIP_COLUMNS)}
FROM old FULL JOIN new ON old._row_id = new._row_id
WHERE old IS DISTINCT FROM new"""
