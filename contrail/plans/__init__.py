"""End-to-end jobs. Each module holds DataFrame-level functions and job
functions ``(spark, tables_dir)`` that read the landed tables and run them.

Some queries carry a reference SQL text (a ``*_SQL`` constant) that states
the same result for DuckDB over the landed tables; the test suite compares
the Spark job with it.
"""
