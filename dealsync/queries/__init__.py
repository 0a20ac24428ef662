"""Predefined queries that run the library against a data directory.

Every query is a function ``(spark, data_dir) -> DataFrame``. The data directory holds the tables in
``dealsync.schema.INPUT_SCHEMAS`` and is read-only: queries that run a job write to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules contain reference implementations in DuckDB
SQL, which the tests compare results against.
"""
