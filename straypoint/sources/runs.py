"""Publishing the outputs of a run together.

Every run writes into a folder of its own, ``runs/<run>``, which nobody reads
yet.  To publish it, one new version of the manifest names for each dataset the
folder that holds its outputs now.  A version is a single file, so readers see
all outputs of a run or none of them, and a dataset that failed or has no input
left shows no earlier output.  Folders of earlier runs stay as they are, so
whoever reads them can finish, and earlier versions can be compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINISHED_SCHEMA = "dataset string, digest string, folder string"
#: ``folder`` holds the outputs, or is null; ``checked_in`` is the run that read the dataset's input last.
MANIFEST_SCHEMA = "dataset string, folder string, checked_in string, failed boolean"


def new_run(out_dir: str) -> str:
    return f"{out_dir}/runs/{uuid.uuid4().hex[:12]}"


def mark_finished(spark: SparkSession, out_dir: str, rows: list[tuple[str, str, str]]) -> None:
    """Record datasets whose outputs are complete: name, digest of input and settings, folder."""
    spark.createDataFrame(rows, FINISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/finished")


def finished(spark: SparkSession, out_dir: str) -> dict[tuple[str, str], str]:
    """Folder of the complete outputs for each dataset and digest."""
    try:
        rows = spark.read.schema(FINISHED_SCHEMA).parquet(f"{out_dir}/finished").collect()
    except AnalysisException:
        return {}
    return {(r["dataset"], r["digest"]): r["folder"] for r in rows}


def _manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.schema(f"{MANIFEST_SCHEMA}, version int").parquet(f"{out_dir}/manifest")
    except AnalysisException:
        return spark.createDataFrame([], f"{MANIFEST_SCHEMA}, version int")


def latest_version(spark: SparkSession, out_dir: str) -> int:
    """The number of versions published so far."""
    return _manifest(spark, out_dir).agg(F.max("version")).first()[0] or 0


def published(spark: SparkSession, out_dir: str, version: int | None = None) -> list[T.Row]:
    """Manifest rows of a version, by default the latest; one row per dataset."""
    version = latest_version(spark, out_dir) if version is None else version
    return _manifest(spark, out_dir).where(F.col("version") == version).drop("version").collect()


def publish(spark: SparkSession, out_dir: str, rows: list[tuple[str, str | None, str, bool]]) -> None:
    """Replace the manifest rows of these datasets, in one step; those of others stay."""
    latest, named = latest_version(spark, out_dir), {r[0] for r in rows}
    kept = [tuple(r) for r in published(spark, out_dir, latest) if r["dataset"] not in named]
    (spark.createDataFrame(rows + kept, MANIFEST_SCHEMA).coalesce(1)
     .write.parquet(f"{out_dir}/manifest/version={latest + 1}"))


def read_published(spark: SparkSession, out_dir: str, read: Callable[[str], DataFrame], schema: str | T.StructType,
                   version: int | None = None, of: str = "folder") -> DataFrame:
    """One output of all datasets.  ``read`` takes a run's folder and returns rows with a
    ``dataset``; ``schema`` is that of an empty result; ``of`` names the manifest's folder column."""
    folders: dict[str, list[str]] = {}
    for row in published(spark, out_dir, version):
        if row[of]:
            folders.setdefault(row[of], []).append(row["dataset"])
    parts = [read(folder).where(F.col("dataset").isin(names)) for folder, names in folders.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
