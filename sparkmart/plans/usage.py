"""Account usage reports over metering, query and storage logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import in_range, normalize_sql_text, trunc_ntz
from sparkmart.session import read_table

START, END = "2018-06-01 00:00:00", "2018-07-01 00:00:00"


def zero_credits():
    """Zero in the credit type."""
    return F.lit(0).cast("decimal(38,9)")


def _queries(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "query_history")


def _unique_queries(spark, data_dir) -> DataFrame:
    """Query rows with repeats collapsed; rows sharing a ``query_id`` are copies."""
    return _queries(spark, data_dir).dropDuplicates(["query_id"])


def _unique_metering(spark, data_dir) -> DataFrame:
    """Warehouse metering with repeats collapsed; rows sharing (start_time, warehouse_id)
    are copies."""
    return read_table(spark, data_dir, "warehouse_metering").dropDuplicates(
        ["start_time", "warehouse_id"])


def in_metered_time(events: DataFrame, metering: DataFrame, at: str) -> DataFrame:
    """Events of a warehouse with each metering row, as ``metered``, whose ``[start_time, end_time)``
    holds their time ``at``.

    Intervals are laid out over the clock hours that they touch, so the join is one on equal
    (warehouse, hour) with the interval itself as its further condition.
    """
    last = F.timestamp_add("MICROSECOND", F.lit(-1), "end_time")
    hours = metering.where("end_time > start_time").select(
        F.struct(*metering.columns).alias("metered"), F.col("warehouse_name").alias("__warehouse"),
        F.explode(F.sequence(trunc_ntz("hour", "start_time"), trunc_ntz("hour", last),
                             F.expr("INTERVAL 1 HOUR"))).alias("__hour"))
    met = ((F.col("warehouse_name") == F.col("__warehouse")) & (trunc_ntz("hour", at) == F.col("__hour"))
           & (F.col(at) >= F.col("metered.start_time")) & (F.col(at) < F.col("metered.end_time")))
    return events.join(hours, met).drop("__warehouse", "__hour")


def credits_total(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Exact sum of credits used with ``start <= start_time < end``."""
    return (read_table(spark, data_dir, "metering_history")
            .where(in_range("start_time", start, end))
            .agg(F.sum("credits_used").alias("total_credits")))


def jobs_total(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Queries started in the range, whatever their status."""
    return (_queries(spark, data_dir).where(in_range("start_time", start, end))
            .agg(F.count(F.lit(1)).alias("number_of_jobs")))


def billable_storage(spark: SparkSession, data_dir: str, today="2018-07-15") -> DataFrame:
    """Yesterday's table, stage and fail-safe bytes together, in GiB (days reported twice
    average their rows)."""
    day = F.date_sub(F.lit(str(today)).cast("date"), 1)
    total = F.col("storage_bytes") + F.col("stage_bytes") + F.col("failsafe_bytes")
    return (read_table(spark, data_dir, "storage_usage").where(F.col("usage_date") == day)
            .agg((F.avg(total) / F.pow(F.lit(1024.0), 3)).alias("billable_gib")))


def credits_by_day(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Credits per day and warehouse, ordered by warehouse then day."""
    return (read_table(spark, data_dir, "warehouse_metering")
            .where(in_range("start_time", start, end))
            .groupBy(F.to_date("start_time").alias("usage_date"), "warehouse_name")
            .agg(F.sum("credits_used").alias("total_credits_used"))
            .orderBy("warehouse_name", "usage_date"))


def time_by_query_type(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Mean execution seconds per query type and warehouse size, slowest first."""
    return (_queries(spark, data_dir).where(in_range("start_time", start, end))
            .groupBy("query_type", "warehouse_size")
            .agg((F.avg("execution_time") / 1000).alias("average_execution_time"))
            .orderBy(F.col("average_execution_time").desc(), "query_type", "warehouse_size"))


def slowest_queries(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` slowest successful queries, execution time in minutes (ties by query id)."""
    return (_queries(spark, data_dir).where(F.col("execution_status") == "SUCCESS")
            .orderBy(F.col("execution_time").desc(), F.col("query_id").asc()).limit(n)
            .select("query_id", "query_text",
                    (F.col("execution_time") / F.lit(60000.0)).alias("exec_time")))


def credits_by_warehouse(spark: SparkSession, data_dir: str, start=START, end=END,
                         n: int = 10) -> DataFrame:
    """Cloud-services, compute and total credits for the ``n`` warehouses with the most
    cloud-services credits."""
    return (read_table(spark, data_dir, "warehouse_metering")
            .where(in_range("start_time", start, end))
            .groupBy("warehouse_name")
            .agg(F.sum("credits_used_cloud_services").alias("credits_used_cloud_services"),
                 F.sum("credits_used_compute").alias("credits_used_compute"),
                 F.sum("credits_used").alias("credits_used"))
            .orderBy(F.col("credits_used_cloud_services").desc(), F.col("warehouse_name").asc())
            .limit(n))


def credits_by_service_type(spark: SparkSession, data_dir: str, start=START,
                            end=END) -> DataFrame:
    """Credits per day and service type."""
    return (read_table(spark, data_dir, "metering_history")
            .where(in_range("start_time", start, end))
            .groupBy(F.to_date("start_time").alias("usage_date"), "service_type")
            .agg(F.sum("credits_used_compute").alias("credits_used_compute"),
                 F.sum("credits_used_cloud_services").alias("credits_used_cloud_services"),
                 F.sum("credits_used").alias("credits_used")))


def queries_by_id(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Every executed query whose id is in ``ids`` (default: the query that scanned most)."""
    q = _queries(spark, data_dir)
    if ids is None:
        top = (q.orderBy(F.col("bytes_scanned").desc(), F.col("query_id").asc())
               .select("query_id").first())
        ids = [] if top is None else [top[0]]
    return q.where(F.col("query_id").isin(list(ids)))


def repeated_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execution totals per statement, texts differing only in case, spacing or trailing
    semicolons counted as one."""
    return (_queries(spark, data_dir)
            .groupBy(normalize_sql_text("query_text").alias("query_text_norm"))
            .agg(F.count(F.lit(1)).alias("executions"),
                 (F.sum("execution_time") / F.lit(60000.0)).alias("total_exec_minutes"),
                 (F.avg("execution_time") / F.lit(1000.0)).alias("avg_exec_seconds"),
                 F.sum(F.when(F.col("execution_status") != "SUCCESS", 1).otherwise(0))
                 .cast("bigint").alias("failures")))


def failed_query_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries and the share that failed, per warehouse and day."""
    return (_queries(spark, data_dir)
            .groupBy("warehouse_name", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.sum(F.when(F.col("execution_status") != "SUCCESS", 1).otherwise(0))
                 .cast("bigint").alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("queries")))


def warehouse_hour_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and hour: queries started, execution and queue seconds, and credits.

    Both sides are reduced to one row per (warehouse, hour) before a full outer join, so the
    join moves only aggregates.
    """
    q = (_unique_queries(spark, data_dir).where(F.col("warehouse_name").isNotNull())
         .groupBy("warehouse_name", trunc_ntz("hour", "start_time").alias("hour"))
         .agg(F.count(F.lit(1)).alias("queries"),
              (F.sum("execution_time") / F.lit(1000.0)).alias("exec_seconds"),
              (F.sum("queued_overload_time") / F.lit(1000.0)).alias("queued_seconds")))
    m = (_unique_metering(spark, data_dir)
         .groupBy("warehouse_name", F.col("start_time").alias("hour"))
         .agg(F.sum("credits_used").alias("credits_used")))
    j = q.join(m, ["warehouse_name", "hour"], "full_outer")
    return j.select(
        "warehouse_name", "hour",
        F.coalesce("queries", F.lit(0)).cast("bigint").alias("queries"),
        F.coalesce("exec_seconds", F.lit(0.0)).alias("exec_seconds"),
        F.coalesce("queued_seconds", F.lit(0.0)).alias("queued_seconds"),
        F.coalesce("credits_used", zero_credits()).alias("credits_used"))


def credits_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query's share of its warehouse hour's compute credits, by execution time.

    Hour totals (execution time and query count) and metered credits are each reduced to one
    row per warehouse hour with map-side partial aggregation, then joined back to the
    queries; a busy warehouse hour is split by adaptive execution's skew handling instead of
    being sorted in one window task.
    """
    q = (_unique_queries(spark, data_dir).where(F.col("warehouse_name").isNotNull())
         .withColumn("hour", trunc_ntz("hour", "start_time")))
    hours = (q.groupBy("warehouse_name", "hour")
             .agg(F.sum("execution_time").alias("E"), F.count(F.lit(1)).alias("N")))
    c = (_unique_metering(spark, data_dir)
         .groupBy("warehouse_name", F.col("start_time").alias("hour"))
         .agg(F.sum("credits_used_compute").alias("C")))
    totals = hours.join(c, ["warehouse_name", "hour"], "left")
    j = q.join(totals, ["warehouse_name", "hour"], "inner")
    credit = F.coalesce(F.col("C"), zero_credits()).cast("double")
    share = F.when(F.col("E") == 0, credit / F.col("N")).otherwise(
        credit * F.col("execution_time") / F.col("E"))
    return j.select("query_id", "warehouse_name", "hour", "execution_time",
                    share.alias("attributed_credits"))


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable bytes per reported day and the change since the previous reported day.

    The daily series has one row per calendar day, so ordering it in one window partition is
    bounded by the calendar, not by the volume of the logs.
    """
    total = F.col("storage_bytes") + F.col("stage_bytes") + F.col("failsafe_bytes")
    days = (read_table(spark, data_dir, "storage_usage").groupBy("usage_date")
            .agg(F.avg(total).alias("total_bytes")))
    w = Window.orderBy("usage_date")
    prev_date = F.lag("usage_date").over(w)
    prev_total = F.lag("total_bytes").over(w)
    return days.select("usage_date", "total_bytes", prev_date.alias("prev_date"),
                       (F.col("total_bytes") - prev_total).alias("change_bytes"),
                       F.datediff("usage_date", prev_date).alias("days_since_prev"))


def idle_warehouse_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits spent per warehouse and day in metered hours when no query started on it.

    A metered interval is identified by (start_time, warehouse_id), the key its copies share.
    """
    key = ["start_time", "warehouse_id"]
    m = _unique_metering(spark, data_dir)
    starts = _queries(spark, data_dir).select("warehouse_name", F.col("start_time").alias("at")).distinct()
    flagged = in_metered_time(starts, m, "at").select(
        F.col("metered.start_time"), F.col("metered.warehouse_id"), F.lit(True).alias("busy")).distinct()
    per_hour = m.join(flagged, key, "left").withColumn(
        "idle", ~F.coalesce(F.col("busy"), F.lit(False)))
    return (per_hour.groupBy("warehouse_name", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("metered_hours"),
                 F.sum(F.col("idle").cast("bigint")).alias("idle_hours"),
                 F.coalesce(F.sum(F.when(F.col("idle"), F.col("credits_used"))), zero_credits())
                 .alias("idle_credits"),
                 F.sum("credits_used").alias("total_credits")))


def warehouse_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most queries in progress at once per warehouse and day, at the times queries start.

    A query takes part in each day that it runs on, so the running sum spans one warehouse and
    day; starts and ends are added up per instant before it.
    """
    q = _unique_queries(spark, data_dir).where("warehouse_name is not null").select(
        "warehouse_name", "start_time", F.greatest("start_time", "end_time").alias("end_time"))
    days = q.select("*", F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day"))
    begins = F.to_date("start_time") == F.col("day")
    steps = days.select("warehouse_name", "day", F.inline(F.array(
        F.struct(F.greatest("start_time", F.col("day").cast("timestamp_ntz")).alias("at"),
                 F.lit(1).alias("change"), begins.cast("int").alias("started")),
        F.struct(F.when(F.to_date("end_time") == F.col("day"), F.col("end_time")).alias("at"),
                 F.lit(-1).alias("change"), F.lit(0).alias("started")))))
    instants = steps.where("at is not null").groupBy("warehouse_name", "day", "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"))
    running = instants.withColumn("running", F.sum("change").over(
        Window.partitionBy("warehouse_name", "day").orderBy("at")))
    top = F.min(F.struct(-F.col("running"), F.col("at")))
    return running.where("started > 0").groupBy("warehouse_name", "day").agg(
        F.sum("started").alias("queries"), top.alias("top")).select(
        "warehouse_name", "day", "queries", (-F.col("top")["col1"]).alias("peak"), F.col("top.at").alias("peak_at"))


def reconcile_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per warehouse and day as the account's and the warehouses' own metering report
    them, their difference, and the hours that only one of them has.

    Copies of a metered hour collapse in the hourly aggregate.
    """
    own = read_table(spark, data_dir, "warehouse_metering").select(
        "warehouse_id", "start_time", F.col("credits_used").alias("own"), F.lit(None).cast("decimal(38,9)").alias("account"))
    account = read_table(spark, data_dir, "metering_history").where("service_type = 'WAREHOUSE_METERING'").select(
        F.col("entity_id").alias("warehouse_id"), "start_time", F.lit(None).cast("decimal(38,9)").alias("own"),
        F.col("credits_used").alias("account"))
    hours = own.union(account).groupBy("warehouse_id", "start_time").agg(
        F.max("own").alias("own"), F.max("account").alias("account"))
    total = lambda c: F.coalesce(F.sum(c), zero_credits()).cast("decimal(38,9)")
    room = lambda c: F.col(c).cast("decimal(37,9)")  # a difference of 38 digits would lose the last place
    one_side = (F.col("own").isNull() | F.col("account").isNull()).cast("bigint")
    return hours.groupBy("warehouse_id", F.to_date("start_time").alias("usage_date")).agg(
        total("own").alias("warehouse_credits"), total("account").alias("account_credits"),
        F.sum(one_side).alias("unmatched_hours")).select(
        "warehouse_id", "usage_date", "warehouse_credits", "account_credits",
        (room("account_credits") - room("warehouse_credits")).cast("decimal(38,9)").alias("difference"),
        "unmatched_hours")


# Expected-result SQL (DuckDB) for the usage reports with their default parameters.
JUNE = "start_time >= TIMESTAMP '2018-06-01' AND start_time < TIMESTAMP '2018-07-01'"
CREDITS_TOTAL_SQL = f"SELECT sum(credits_used) AS total_credits FROM metering_history WHERE {JUNE}"
JOBS_TOTAL_SQL = f"SELECT count(*) AS number_of_jobs FROM query_history WHERE {JUNE}"
BILLABLE_STORAGE_SQL = """
SELECT avg(storage_bytes + stage_bytes + failsafe_bytes) / pow(1024, 3) AS billable_gib
FROM storage_usage WHERE usage_date = DATE '2018-07-14'"""
CREDITS_BY_DAY_SQL = f"""
SELECT CAST(start_time AS DATE) AS usage_date, warehouse_name,
       sum(credits_used) AS total_credits_used
FROM warehouse_metering WHERE {JUNE} GROUP BY 1, 2"""
TIME_BY_QUERY_TYPE_SQL = f"""
SELECT query_type, warehouse_size, avg(execution_time) / 1000 AS average_execution_time
FROM query_history WHERE {JUNE} GROUP BY 1, 2"""
SLOWEST_QUERIES_SQL = """
SELECT query_id, query_text, execution_time / 60000.0 AS exec_time FROM query_history
WHERE execution_status = 'SUCCESS' ORDER BY execution_time DESC, query_id LIMIT 25"""
CREDITS_BY_WAREHOUSE_SQL = f"""
SELECT warehouse_name, sum(credits_used_cloud_services) AS credits_used_cloud_services,
       sum(credits_used_compute) AS credits_used_compute, sum(credits_used) AS credits_used
FROM warehouse_metering WHERE {JUNE} GROUP BY 1
ORDER BY credits_used_cloud_services DESC, warehouse_name LIMIT 10"""
CREDITS_BY_SERVICE_TYPE_SQL = f"""
SELECT CAST(start_time AS DATE) AS usage_date, service_type,
       sum(credits_used_compute) AS credits_used_compute,
       sum(credits_used_cloud_services) AS credits_used_cloud_services,
       sum(credits_used) AS credits_used
FROM metering_history WHERE {JUNE} GROUP BY 1, 2"""
QUERIES_BY_ID_SQL = """
SELECT * FROM query_history WHERE query_id IN (
  SELECT query_id FROM query_history ORDER BY bytes_scanned DESC, query_id LIMIT 1)"""
REPEATED_QUERIES_SQL = r"""
SELECT rtrim(trim(regexp_replace(lower(query_text), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '; ')
         AS query_text_norm,
       count(*) AS executions, sum(execution_time) / 60000.0 AS total_exec_minutes,
       avg(execution_time) / 1000.0 AS avg_exec_seconds,
       count(*) FILTER (WHERE execution_status <> 'SUCCESS') AS failures
FROM query_history GROUP BY 1"""
FAILED_QUERY_RATE_SQL = """
SELECT warehouse_name, CAST(start_time AS DATE) AS day, count(*) AS queries,
       count(*) FILTER (WHERE execution_status <> 'SUCCESS') AS failed,
       count(*) FILTER (WHERE execution_status <> 'SUCCESS') / count(*) AS failure_rate
FROM query_history GROUP BY 1, 2"""
UNIQUE_QUERIES_SQL = "(SELECT DISTINCT * FROM query_history)"
UNIQUE_METERING_SQL = "(SELECT DISTINCT * FROM warehouse_metering)"
WAREHOUSE_PEAK_CONCURRENCY_SQL = f"""
WITH q AS (SELECT *, start_time::DATE AS day FROM {UNIQUE_QUERIES_SQL} WHERE warehouse_name IS NOT NULL),
     t AS (SELECT warehouse_name, day, start_time, count(*) AS started FROM q GROUP BY 1, 2, 3),
     n AS (SELECT t.warehouse_name, t.day, t.start_time, t.started, count(q.query_id) AS running
           FROM t LEFT JOIN q ON q.warehouse_name = t.warehouse_name
             AND q.start_time <= t.start_time AND t.start_time < q.end_time GROUP BY 1, 2, 3, 4)
SELECT warehouse_name, day, sum(started)::BIGINT AS queries, max(running) AS peak,
       arg_min(start_time, (-running, start_time)) AS peak_at FROM n GROUP BY 1, 2"""
RECONCILE_CREDITS_SQL = f"""
WITH w AS (SELECT warehouse_id, start_time, credits_used FROM {UNIQUE_METERING_SQL}),
     a AS (SELECT entity_id AS warehouse_id, start_time, credits_used FROM (
             SELECT DISTINCT * FROM metering_history WHERE service_type = 'WAREHOUSE_METERING'))
SELECT coalesce(w.warehouse_id, a.warehouse_id) AS warehouse_id,
       coalesce(w.start_time, a.start_time)::DATE AS usage_date,
       coalesce(sum(w.credits_used), 0) AS warehouse_credits,
       coalesce(sum(a.credits_used), 0) AS account_credits,
       coalesce(sum(a.credits_used), 0) - coalesce(sum(w.credits_used), 0) AS difference,
       count(*) FILTER (WHERE w.warehouse_id IS NULL OR a.warehouse_id IS NULL) AS unmatched_hours
FROM w FULL JOIN a ON a.warehouse_id = w.warehouse_id AND a.start_time = w.start_time GROUP BY 1, 2"""
WAREHOUSE_HOUR_USAGE_SQL = f"""
WITH q AS (SELECT warehouse_name, date_trunc('hour', start_time) AS hour, count(*) AS queries,
                  sum(execution_time) / 1000.0 AS exec_seconds,
                  sum(queued_overload_time) / 1000.0 AS queued_seconds
           FROM {UNIQUE_QUERIES_SQL} WHERE warehouse_name IS NOT NULL GROUP BY 1, 2),
     m AS (SELECT warehouse_name, start_time AS hour, sum(credits_used) AS credits_used
           FROM {UNIQUE_METERING_SQL} GROUP BY 1, 2)
SELECT coalesce(q.warehouse_name, m.warehouse_name) AS warehouse_name,
       coalesce(q.hour, m.hour) AS hour, coalesce(queries, 0) AS queries,
       coalesce(exec_seconds, 0) AS exec_seconds, coalesce(queued_seconds, 0) AS queued_seconds,
       coalesce(credits_used, 0)::DECIMAL(38,9) AS credits_used
FROM q FULL OUTER JOIN m ON q.warehouse_name = m.warehouse_name AND q.hour = m.hour"""
CREDITS_PER_QUERY_SQL = f"""
WITH q AS (SELECT *, date_trunc('hour', start_time) AS hour FROM {UNIQUE_QUERIES_SQL}
           WHERE warehouse_name IS NOT NULL),
     e AS (SELECT warehouse_name, hour, sum(execution_time) AS e, count(*) AS n FROM q
           GROUP BY 1, 2),
     c AS (SELECT warehouse_name, start_time AS hour, sum(credits_used_compute) AS c
           FROM {UNIQUE_METERING_SQL} GROUP BY 1, 2)
SELECT q.query_id, q.warehouse_name, q.hour, q.execution_time,
       CASE WHEN e.e = 0 THEN coalesce(c.c, 0)::DOUBLE / e.n
            ELSE coalesce(c.c, 0)::DOUBLE * q.execution_time / e.e END AS attributed_credits
FROM q JOIN e USING (warehouse_name, hour) LEFT JOIN c USING (warehouse_name, hour)"""
STORAGE_GROWTH_SQL = """
WITH d AS (SELECT usage_date, avg(storage_bytes + stage_bytes + failsafe_bytes) AS total_bytes
           FROM storage_usage GROUP BY 1)
SELECT usage_date, total_bytes, lag(usage_date) OVER w AS prev_date,
       total_bytes - lag(total_bytes) OVER w AS change_bytes,
       CAST(usage_date - lag(usage_date) OVER w AS INTEGER) AS days_since_prev
FROM d WINDOW w AS (ORDER BY usage_date)"""
IDLE_WAREHOUSE_CREDITS_SQL = f"""
WITH m AS {UNIQUE_METERING_SQL}, q AS {UNIQUE_QUERIES_SQL},
     f AS (SELECT m.*, EXISTS (SELECT 1 FROM q WHERE q.warehouse_name = m.warehouse_name
                               AND q.start_time >= m.start_time AND q.start_time < m.end_time)
                       AS busy FROM m)
SELECT warehouse_name, CAST(start_time AS DATE) AS day, count(*) AS metered_hours,
       count(*) FILTER (WHERE NOT busy) AS idle_hours,
       coalesce(sum(credits_used) FILTER (WHERE NOT busy), 0)::DECIMAL(38,9) AS idle_credits,
       sum(credits_used) AS total_credits
FROM f GROUP BY 1, 2"""


def warehouse_credit_anomalies(spark: SparkSession, data_dir: str, factor: float = 2.0,
                               accuracy: int = 10000) -> DataFrame:
    """Metered warehouse hours whose credits exceed ``factor`` times the warehouse's median
    hourly credits, for cost alerts.

    The median is a mergeable approximate quantile per warehouse (built map-side), joined
    back on the warehouse name: one row per warehouse on that side.
    """
    m = _unique_metering(spark, data_dir)
    med = (m.groupBy("warehouse_name")
           .agg(F.percentile_approx("credits_used", 0.5, accuracy).alias("median_credits")))
    j = m.join(med, "warehouse_name")
    return (j.where(F.col("credits_used") > F.col("median_credits") * F.lit(factor))
            .select("warehouse_name", F.col("start_time").alias("hour"), "credits_used",
                    "median_credits",
                    (F.col("credits_used").cast("double")
                     / F.col("median_credits").cast("double")).alias("ratio")))


def query_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed statements grouped by status and error message: how often, by how many users,
    on which warehouses, first and last seen. Repeated rows count once."""
    failed = _unique_queries(spark, data_dir).where(F.col("execution_status") != "SUCCESS")
    return (failed.groupBy("execution_status", "error_message")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("user_name").alias("users"),
                 F.array_sort(F.collect_set("warehouse_name")).alias("warehouses"),
                 F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen")))


QUERY_ERROR_SUMMARY_SQL = f"""
SELECT execution_status, error_message, count(*) AS failures,
       count(DISTINCT user_name) AS users,
       list_sort(list_distinct(list(warehouse_name) FILTER (WHERE warehouse_name IS NOT NULL)))
         AS warehouses,
       min(start_time) AS first_seen, max(start_time) AS last_seen
FROM {UNIQUE_QUERIES_SQL} WHERE execution_status <> 'SUCCESS' GROUP BY 1, 2"""
