"""The detection job on vectors of any length, such as embeddings.

Vectors of one length form a run.  As with points, each dimension is min-max
scaled, k-means clusters the scaled vectors, and a vector far from its center in
original units, compared with others of its cluster, is an outlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..defaults import DEFAULT_A, DEFAULT_SEED, MAX_ITERATIONS, TOLERANCE
from ..functions import criteria
from ..functions.parsing import is_finite
from ..operators import scoring
from ..session import broadcast_if_small, materialize
from .common import table

VECTOR_K = 10
#: Scaled values are summed as integers of this share, so sums don't depend on their order.
GRID = 2.0 ** 40


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` and ``dimensions`` of rows whose vector holds finite numbers only."""
    vector = F.col(vector_col).cast("array<double>")
    return (df.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .where((F.size("vector") > 0) & F.forall("vector", is_finite)).withColumn("dimensions", F.size("vector")))


def _per_dimension(df: DataFrame, column: str, keys: list[str], **aggregates) -> dict:
    """Aggregates of every dimension, as one array per group and aggregate."""
    cells = df.select(*keys, F.posexplode(column).alias("at", "value")).groupBy(*keys, "at").agg(
        *[f("value").alias(name) for name, f in aggregates.items()])
    found: dict = {}
    for r in cells.orderBy(*keys, "at").collect():
        lists = found.setdefault(tuple(r[k] for k in keys), {name: [] for name in aggregates})
        for name in aggregates:
            lists[name].append(float(r[name]))
    return {key: {name: np.array(own) for name, own in lists.items()} for key, lists in found.items()}


def _nearest(scaled: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Number of each row's nearest center, the first of equals; equal rows get equal numbers."""
    best, number = np.full(len(scaled), np.inf), np.zeros(len(scaled), dtype=np.int64)
    for i, center in enumerate(centers):
        d2 = ((scaled - center) ** 2).sum(axis=1)
        closer = d2 < best
        best[closer], number[closer] = d2[closer], i
    return number


def _scaled_groups(batches: Iterator[pd.DataFrame], bounds: dict) -> Iterator[tuple[int, pd.DataFrame, np.ndarray, np.ndarray]]:
    """Rows of one length with their vectors as matrices, original and scaled."""
    for batch in batches:
        for dimensions, rows in batch.groupby("dimensions"):
            own = bounds[dimensions,]
            width = own["high"] - own["low"]
            vectors = np.stack(rows["vector"].to_list())
            yield dimensions, rows, vectors, np.where(width > 0, (vectors - own["low"]) / np.where(width > 0, width, 1), 0.0)


def fit_vectors(vectors: DataFrame, bounds: dict, k: int, seed: int) -> dict[int, np.ndarray]:
    """Scaled k-means centers per length, from ``k`` distinct vectors drawn by a seeded hash."""
    first = Window.partitionBy("dimensions").orderBy("draw", "vector")
    # Copies share a hash, so a task sends at most k of the first ones' copies merged.
    drawn = vectors.select("dimensions", "vector", F.xxhash64(F.lit(seed), "vector").alias("draw")).distinct()
    start = drawn.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k).toPandas()
    centers = {d: scaled for d, _, _, scaled in _scaled_groups([start.sort_values(["dimensions", "place"])], bounds)} if len(start) else {}
    for _ in range(MAX_ITERATIONS):
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = {d: np.zeros((len(c), c.shape[1] + 1), dtype=np.int64) for d, c in centers.items()}
            for dimensions, _, _, scaled in _scaled_groups(batches, bounds):
                units = np.column_stack([np.floor(scaled * GRID).astype(np.int64), np.ones(len(scaled), dtype=np.int64)])
                np.add.at(totals[dimensions], _nearest(scaled, centers[dimensions]), units)
            for d, total in totals.items():
                yield pd.DataFrame({"dimensions": d, "clusterId": range(len(total)), "units": list(total)})

        total = _per_dimension(vectors.select("dimensions", "vector").mapInPandas(
            sums, "dimensions int, clusterId int, units array<long>"), "units", ["dimensions", "clusterId"],
            units=lambda c: F.sum(F.col(c).cast("decimal(20,0)")))
        moved = 0.0
        for (dimensions, cluster), own in total.items():
            units = own["units"]
            if units[-1]:
                center = units[:-1] / units[-1] / GRID
                moved = max(moved, float(np.sqrt(((center - centers[dimensions][cluster]) ** 2).sum())))
                centers[dimensions][cluster] = center
        if moved <= TOLERANCE:
            break
    return centers


def detect_outlying_vectors(df: DataFrame, id_col: str, vector_col: str, k: int = VECTOR_K, seed: int = DEFAULT_SEED,
                            a: float = DEFAULT_A) -> DataFrame:
    """Cluster, center, distance and outlier flag of every usable vector."""
    vectors = materialize(usable_vectors(df, id_col, vector_col), "vectors")
    bounds = _per_dimension(vectors, "vector", ["dimensions"], low=F.min, high=F.max)
    centers = fit_vectors(vectors, bounds, k, seed)

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for dimensions, rows, own, scaled in _scaled_groups(batches, bounds):
            low, high = bounds[dimensions,]["low"], bounds[dimensions,]["high"]
            original = centers[dimensions] * (high - low) + low
            number = _nearest(scaled, centers[dimensions])
            yield pd.DataFrame({"id": rows["id"], "dimensions": dimensions, "center": number, "clusterCenter": list(original[number]),
                                scoring.DISTANCE: np.sqrt(((own - original[number]) ** 2).sum(axis=1))})

    near = materialize(vectors.mapInPandas(
        assigned, f"id long, dimensions int, center int, clusterCenter array<double>, {scoring.DISTANCE} double"), "assigned")
    # Centers without vectors are dropped, and the others numbered from 0.
    stats = scoring.cluster_distance_stats(near, ("dimensions", "center")).withColumn(
        "clusterId", F.row_number().over(Window.partitionBy("dimensions").orderBy("center")) - 1)
    flag: Column = criteria.is_outlier(scoring.DISTANCE, "mu", "sigma", F.lit(a))
    return (near.join(broadcast_if_small(stats), ["dimensions", "center"])
            .select(F.col("id").alias(id_col), "dimensions", F.col("clusterId").cast("int").alias("clusterId"), "clusterCenter",
                    scoring.DISTANCE, flag.alias("is_outlier")))


def detect_outliers_in_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings unlike the rest of their cluster."""
    return detect_outlying_vectors(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
