"""Runnable jobs and queries over a folder of tables.

``jobs`` holds the store-writing batch jobs, which take DataFrames and paths.
``dashboard``, ``ingest``, ``requests`` and ``streams`` hold one function per
query, each taking ``(spark, data_dir)``: it reads the named Parquet tables of
``data_dir`` with their declared schemas, runs the job or operator, and returns
the result as a lazy DataFrame. Writes go to a fresh folder under the session's
``spark.checkpoint.dir``.
"""
