"""The dataset registry and its detection settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..defaults import DEFAULT_A, DEFAULT_K, DEFAULT_SEED
from ..session import broadcast_if_small


def detection_settings(datasets: DataFrame) -> DataFrame:
    """Effective settings per registered dataset, defaults filled in.

    ``k`` null -> 200, ``a`` null -> 3.5, ``seed`` null -> 22.  A value that is
    present is used as given.
    """
    return datasets.select(
        "dataset",
        F.coalesce(F.col("k"), F.lit(DEFAULT_K)).cast("int").alias("k"),
        F.coalesce(F.col("a"), F.lit(DEFAULT_A)).cast("double").alias("a"),
        F.coalesce(F.col("seed"), F.lit(DEFAULT_SEED)).cast("long").alias("seed"),
        "detect_outliers", "remove_outliers", "on_malformed",
    )


def with_multiplier(df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add column ``a``: the dataset's multiplier, 3.5 when null or unregistered."""
    a = broadcast_if_small(datasets.select("dataset", F.col("a").alias("_a")))
    return (df.join(a, "dataset", "left")
            .withColumn("a", F.coalesce(F.col("_a"), F.lit(DEFAULT_A)).cast("double"))
            .drop("_a"))


def keep_datasets(df: DataFrame, names: DataFrame, max_names: int = 10_000) -> DataFrame:
    """Rows of ``df`` whose ``dataset`` appears in ``names``.

    A short list becomes a literal ``IN`` filter, which reaches the Parquet
    scan: row groups (or partitions, where the data is laid out by dataset)
    holding only other datasets are skipped.  A list longer than
    ``max_names`` is applied as a semi-join instead.
    """
    distinct = names.select("dataset").distinct()
    rows = distinct.limit(max_names + 1).collect()
    if len(rows) <= max_names:
        return df.filter(F.col("dataset").isin([r[0] for r in rows]))
    return df.join(distinct, "dataset", "left_semi")
