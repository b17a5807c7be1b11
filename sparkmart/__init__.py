"""sparkmart: warehouse data jobs for bike-share trips and account usage logs, on Spark.

Every job is a composition of DataFrame and Spark SQL built-ins:

* ``sources``    -- staged CSV lines, Parquet export/import, JSON documents, file listings.
* ``functions``  -- column expressions (time buckets, documents, geography, masking, SQL text).
* ``operators``  -- reusable table operators (nesting, change log history, role closure,
                    quality checks, PageRank, nearest neighbours, bike sequences, forecasting).
* ``plans``      -- the named jobs over a folder of tables, each ``job(spark, data_dir, **params)``.
* ``streaming``  -- Structured Streaming jobs with checkpoints and replay-safe sinks.
"""

__version__ = "0.1.0"
