"""Reading the named Parquet tables of a folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``point_lines``   raw ``x,y`` text lines, one row per landed line
* ``point_files``   one row per delivery of a landed file (the manifest)
* ``points``        typed points from an upstream loader, one row per load
* ``point_reviews`` reviewer verdicts on single points
* ``datasets``      registered datasets and their detection settings
* ``center_sets``   cluster centers published by earlier fits
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("point_lines", "point_files", "points", "point_reviews", "datasets", "center_sets")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table of ``tables_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))
