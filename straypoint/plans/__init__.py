"""Whole jobs over a folder of tables.

Every public job function takes ``(spark, tables_dir)`` and returns a
DataFrame; jobs that also write files take their output folder as an optional
argument.  Jobs with a result that can be stated in SQL carry it as a
``*_SQL`` constant beside the code, written for DuckDB over the same tables.
"""
