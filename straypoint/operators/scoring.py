"""Distances to the own center, per-cluster statistics and outlier flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import criteria
from ..functions.geometry import euclidean
from ..session import broadcast_if_small

DISTANCE = "euclideanDistanceFromCenter"


def with_center_distance(df: DataFrame, x: str = "x", y: str = "y",
                         out: str = DISTANCE) -> DataFrame:
    """Euclidean distance in original units from ``(x, y)`` to the own center.

    Assignment happened in scaled space, so this center need not be the
    nearest one in original units.
    """
    return df.withColumn(out, euclidean(x, y, "xClusterCenter", "yClusterCenter"))


def cluster_distance_stats(df: DataFrame, keys=("dataset", "clusterId"),
                           distance: str = DISTANCE) -> DataFrame:
    """Per group: ``n_points``, ``mu`` (mean) and ``sigma`` (population std).

    A grouped aggregate with map-side partial aggregation: each task sends
    one small row per group, whatever the group's size.  ``stddev_pop`` of
    one value or of equal values is 0, never NaN.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg(distance).alias("mu"),
        F.stddev_pop(distance).alias("sigma"))


def attach_cluster_stats(df: DataFrame, stats: DataFrame,
                         keys=("dataset", "clusterId")) -> DataFrame:
    """Add ``n_points``, ``mu`` and ``sigma`` of each row's own group, matched by key."""
    return df.join(broadcast_if_small(stats), list(keys), "inner")


def flag_outliers(df: DataFrame, distance: str = DISTANCE, a: str = "a",
                  out: str = "is_outlier") -> DataFrame:
    """Add the outlier flag from ``mu``, ``sigma`` and the multiplier column."""
    return df.withColumn(out, criteria.is_outlier(distance, "mu", "sigma", a))


def score(df: DataFrame, keys=("dataset", "clusterId"),
          distance: str = DISTANCE, a: str = "a") -> DataFrame:
    """Cluster statistics, attached to every row, and the outlier flag."""
    stats = cluster_distance_stats(df, keys, distance)
    return flag_outliers(attach_cluster_stats(df, stats, keys), distance, a)
