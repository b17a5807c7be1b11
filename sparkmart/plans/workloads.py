"""What sessions and their workloads did with the warehouses: costs by query tag, and failed
statements that were run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import normalize_sql_text, trunc_ntz
from sparkmart.plans.usage import UNIQUE_METERING_SQL, UNIQUE_QUERIES_SQL, in_metered_time
from sparkmart.session import read_table


def tagged_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query once, with the session and tag that ran it where they are known."""
    queries = read_table(spark, data_dir, "query_history").dropDuplicates(["query_id"])
    sessions = read_table(spark, data_dir, "query_sessions").dropDuplicates(["query_id"])
    return queries.join(sessions, "query_id", "left")


def workload_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse credits charged to the workloads that used them, by query tag and month.

    The compute credits of a metered interval are shared among the queries that started in it by
    execution time, or equally if none took any. Shares are worked out per interval and workload,
    so single queries are shuffled only to find their tag. Queries without a tag form the workload
    NULL.
    """
    tag = F.trim(F.lower("query_tag"))
    queries = tagged_queries(spark, data_dir).select(
        F.when(tag != "", tag).alias("workload"), trunc_ntz("month", "start_time").alias("month"),
        "warehouse_name", F.col("start_time").alias("at"), "execution_time")
    metering = read_table(spark, data_dir, "warehouse_metering").dropDuplicates(
        ["start_time", "warehouse_id"]).select("start_time", "end_time", "warehouse_id", "warehouse_name",
                                               "credits_used_compute")
    used = in_metered_time(queries, metering, "at").groupBy("metered", "workload", "month").agg(
        F.count("*").alias("n"), F.sum("execution_time").alias("ms"))
    interval = Window.partitionBy("metered")
    all_ms, all_n = F.sum("ms").over(interval), F.sum("n").over(interval)
    share = F.when(all_ms > 0, F.col("ms") / all_ms).otherwise(F.col("n") / all_n)
    charged = used.select("workload", "month", F.lit(0).alias("queries"), F.lit(0).alias("execution_ms"),
                          (F.col("metered.credits_used_compute").cast("double") * share).alias("credits"))
    ran = queries.select("workload", "month", F.lit(1).alias("queries"),
                         F.col("execution_time").alias("execution_ms"), F.lit(0.0).alias("credits"))
    return ran.unionByName(charged).groupBy("workload", "month").agg(
        *[F.sum(c).alias(c) for c in ("queries", "execution_ms", "credits")])


def failed_query_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed query, when its session next ran the same statement with success, and how
    many times it was tried until then.

    Statements are equal up to case, spacing and trailing semicolons. Those of one session are
    read from the latest to the earliest, so each query sees the later ones in a running frame.
    """
    queries = tagged_queries(spark, data_dir).select(
        "query_id", "session_id", "start_time", "execution_status",
        F.when(F.col("session_id").isNull(), F.col("query_id")).alias("alone"),
        F.sha2(normalize_sql_text("query_text"), 256).alias("statement"),
        F.unix_micros(F.col("start_time").cast("timestamp")).alias("at"))
    later = Window.partitionBy("session_id", "alone", "statement").orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, -1)
    counted = queries.withColumn("after", F.count("*").over(later))
    success = F.when(F.col("execution_status") == "SUCCESS", F.struct("at", "start_time", "after"))
    return counted.withColumn("next", F.min(success).over(later)).where("execution_status != 'SUCCESS'").select(
        "query_id", "session_id", F.col("start_time").alias("failed_at"),
        F.col("next.start_time").alias("recovered_at"),
        (F.col("after") - F.coalesce("next.after", F.lit(0))).alias("retries"))


# Expected-result SQL (DuckDB).
WORKLOAD_CREDITS_SQL = f"""
WITH q AS (SELECT *, nullif(trim(lower(query_tag)), '') AS workload, date_trunc('month', start_time) AS month
           FROM {UNIQUE_QUERIES_SQL} LEFT JOIN (SELECT DISTINCT * FROM query_sessions) USING (query_id)),
     u AS (SELECT q.query_id, m.credits_used_compute::DOUBLE AS c, q.execution_time AS ms,
                  sum(q.execution_time) OVER i AS all_ms, count(*) OVER i AS all_n
           FROM {UNIQUE_METERING_SQL} m JOIN q ON q.warehouse_name = m.warehouse_name
                AND q.start_time >= m.start_time AND q.start_time < m.end_time
           WINDOW i AS (PARTITION BY m.warehouse_id, m.start_time)),
     s AS (SELECT query_id, sum(c * CASE WHEN all_ms > 0 THEN ms / all_ms ELSE 1 / all_n END) AS credits
           FROM u GROUP BY 1)
SELECT workload, month, count(*) AS queries, sum(execution_time)::BIGINT AS execution_ms,
       coalesce(sum(credits), 0) AS credits
FROM q LEFT JOIN s USING (query_id) GROUP BY 1, 2"""
FAILED_QUERY_RECOVERY_SQL = f"""
WITH q AS (SELECT query_id, session_id, start_time, execution_status,
                  rtrim(ltrim(regexp_replace(lower(query_text), '[\\t-\\r\\x{{85}}\\p{{Z}}]+', ' ', 'g')), '; ') AS statement
           FROM {UNIQUE_QUERIES_SQL} LEFT JOIN (SELECT DISTINCT * FROM query_sessions) USING (query_id)),
     f AS (SELECT f.query_id, f.session_id, f.statement, f.start_time AS failed_at,
                  min(r.start_time) FILTER (WHERE r.execution_status = 'SUCCESS') AS recovered_at
           FROM q f LEFT JOIN q r ON r.session_id = f.session_id AND r.statement = f.statement
                AND r.start_time > f.start_time
           WHERE f.execution_status <> 'SUCCESS' GROUP BY ALL)
SELECT f.query_id, f.session_id, failed_at, recovered_at, count(r.query_id) AS retries
FROM f LEFT JOIN q r ON r.session_id = f.session_id AND r.statement = f.statement
     AND r.start_time > failed_at AND (recovered_at IS NULL OR r.start_time <= recovered_at)
GROUP BY ALL"""
