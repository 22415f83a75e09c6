"""Batch jobs and queries.

Queries take ``(spark, data_dir)``, where ``data_dir`` is the landing directory. Jobs that write
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each
``*_sql`` module holds the DuckDB reference SQL that its matching PySpark module is tested against.
"""
