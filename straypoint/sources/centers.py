"""Published center sets.

Each set is one earlier fit of one dataset; its rows are centers in original
units.  The latest set of a dataset has the greatest ``fitted_at``, then the
greatest ``set_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_sets(center_sets: DataFrame) -> DataFrame:
    """One row per set: ``dataset``, ``set_id``, ``fitted_at``, ``n_centers``."""
    return (center_sets.groupBy("dataset", "set_id")
            .agg(F.max("fitted_at").alias("fitted_at"), F.count(F.lit(1)).alias("n_centers")))


def latest_set_ids(center_sets: DataFrame) -> DataFrame:
    """``(dataset, set_id, fitted_at)`` of each dataset's latest set."""
    return (center_sets.groupBy("dataset")
            .agg(F.max(F.struct("fitted_at", "set_id")).alias("m"))
            .select("dataset", F.col("m.set_id").alias("set_id"),
                    F.col("m.fitted_at").alias("fitted_at")))


def latest_centers(center_sets: DataFrame) -> DataFrame:
    """Rows of each dataset's latest set: ``dataset, set_id, clusterId, x, y``."""
    latest = latest_set_ids(center_sets).select("dataset", "set_id")
    return (center_sets.join(latest, ["dataset", "set_id"], "left_semi")
            .select("dataset", "set_id", F.col("cluster_id").alias("clusterId"), "x", "y"))
