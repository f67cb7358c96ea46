"""Outliers by local isolation: points far from their nearest neighbours.

Distance to the center of one of many small clusters approximates how isolated
a point is; this job measures it, without any fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import criteria
from ..operators import scaling
from ..operators.neighbours import neighbour_distances
from ..session import broadcast_if_small, materialize
from ..sources.registry import with_multiplier
from .common import BOUNDS_CTE, CURRENT_POINTS_CTE, current_coordinate_table, table, with_ctes

NEIGHBOURS = 10


def detect_isolated_points(spark: SparkSession, tables_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """Each current point's distance to its k-th nearest neighbour, and whether that is an outlier's.

    Distances are taken between min-max scaled points of one dataset.  A point
    is an outlier if its distance lies over ``a`` population deviations above
    its dataset's mean.  Datasets with at most k points are skipped.
    """
    points = current_coordinate_table(spark, tables_dir)
    bounds = scaling.minmax_bounds(points).filter(F.col("n_points") > k)
    scaled = materialize(scaling.minmax_scale(points, bounds).select(
        "dataset", "point_id", F.col("xScaled").alias("x"), F.col("yScaled").alias("y")), "scaled")
    measured = materialize(scaled.join(neighbour_distances(scaled, k), ["dataset", "x", "y"])
                           .select("dataset", "point_id", "neighbour_distance"), "isolation")
    stats = with_multiplier(
        measured.groupBy("dataset").agg(F.avg("neighbour_distance").alias("mu"),
                                        F.stddev_pop("neighbour_distance").alias("sigma")),
        table(spark, tables_dir, "datasets"))
    return measured.join(broadcast_if_small(stats), "dataset").select(
        "dataset", "point_id", "neighbour_distance",
        criteria.is_outlier("neighbour_distance", "mu", "sigma", "a").alias("is_outlier"))


DETECT_ISOLATED_POINTS_SQL = with_ctes(CURRENT_POINTS_CTE, BOUNDS_CTE, """
scaled AS (
  SELECT dataset, point_id, CASE WHEN x_max > x_min THEN (x - x_min) / (x_max - x_min) ELSE 0.0 END AS x,
         CASE WHEN y_max > y_min THEN (y - y_min) / (y_max - y_min) ELSE 0.0 END AS y
  FROM current_points JOIN bounds USING (dataset) WHERE n_points > 10
)""", """
measured AS (
  SELECT p.dataset, p.point_id,
         list_sort(list(sqrt((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y))))[10] AS neighbour_distance
  FROM scaled p JOIN scaled q ON p.dataset = q.dataset AND p.point_id <> q.point_id
  GROUP BY p.dataset, p.point_id
)""", """
spread AS (
  SELECT dataset, avg(neighbour_distance) AS mu, stddev_pop(neighbour_distance) AS sigma
  FROM measured GROUP BY dataset
)""") + """
SELECT dataset, point_id, neighbour_distance,
       sigma > 1e-9 * mu AND neighbour_distance > mu + coalesce(a, 3.5) * sigma AS is_outlier
FROM measured JOIN spread USING (dataset) LEFT JOIN datasets USING (dataset)
"""
