"""Named jobs over a folder of tables.

Each job has the form ``job(spark, data_dir, **params)`` and returns a DataFrame. Jobs that
must leave data behind (tables, exports, checkpoints) write under a fresh folder of the
shared ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
