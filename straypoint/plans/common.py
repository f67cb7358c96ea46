"""Inputs shared by many jobs, and the SQL fragments that state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import configure, materialize
from ..sources.points import current_coordinates, current_finite_points, finite_points
from ..sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def current_point_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of ``points`` with finite coordinates, written once.

    The de-duplication shuffles the whole points table, and most jobs read
    its result twice (bounds, then scoring), so it is checkpointed to the
    shared checkpoint folder instead of being recomputed.
    """
    points = table(spark, tables_dir, "points")
    return materialize(current_finite_points(points)
                       .select("point_id", "dataset", "x", "y", "observed_at",
                               "loaded_at", "device"))


def current_coordinate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``current_point_table`` with ``point_id``, ``dataset``, ``x`` and ``y`` only."""
    return materialize(finite_points(current_coordinates(table(spark, tables_dir, "points"))))


# SQL fragments (DuckDB).  CURRENT_POINTS: per point_id the row with the
# greatest loaded_at, ties to least x then y, nulls last; finite x and y.
CURRENT_POINTS_CTE = """
current_points AS (
  SELECT point_id, dataset, x, y, observed_at, loaded_at, device FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC,
           x ASC NULLS LAST, y ASC NULLS LAST, dataset, observed_at NULLS FIRST,
           device NULLS FIRST) AS rn
    FROM points) WHERE rn = 1 AND isfinite(x) AND isfinite(y)
)"""

# LATEST_CENTERS: rows of each dataset's latest set (greatest fitted_at, then set_id).
LATEST_CENTERS_CTE = """
latest_sets AS (
  SELECT dataset, set_id FROM (
    SELECT dataset, set_id, row_number() OVER (PARTITION BY dataset
           ORDER BY fitted_at DESC, set_id DESC) AS rn
    FROM (SELECT DISTINCT dataset, set_id, fitted_at FROM center_sets)) WHERE rn = 1
),
latest_centers AS (
  SELECT c.dataset, c.set_id, c.cluster_id AS clusterId, c.x, c.y
  FROM center_sets c JOIN latest_sets USING (dataset, set_id)
)"""

BOUNDS_CTE = """
bounds AS (
  SELECT dataset, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max,
         count(*) AS n_points
  FROM current_points GROUP BY dataset
)"""

# Points assigned to the nearest center of their dataset's latest set.
ASSIGNED_CTE = """
scaled_points AS (
  SELECT p.*, CASE WHEN b.x_max > b.x_min THEN (p.x - b.x_min) / (b.x_max - b.x_min) ELSE 0.0 END AS xScaled,
         CASE WHEN b.y_max > b.y_min THEN (p.y - b.y_min) / (b.y_max - b.y_min) ELSE 0.0 END AS yScaled
  FROM current_points p JOIN bounds b USING (dataset)
),
scaled_centers AS (
  SELECT c.*, CASE WHEN b.x_max > b.x_min THEN (c.x - b.x_min) / (b.x_max - b.x_min) ELSE 0.0 END AS xs,
         CASE WHEN b.y_max > b.y_min THEN (c.y - b.y_min) / (b.y_max - b.y_min) ELSE 0.0 END AS ys
  FROM latest_centers c JOIN bounds b USING (dataset)
),
assigned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.point_id, p.dataset, c.set_id, p.x, p.y, p.xScaled, p.yScaled,
           c.clusterId, c.x AS xClusterCenter, c.y AS yClusterCenter,
           (p.xScaled - c.xs) * (p.xScaled - c.xs) + (p.yScaled - c.ys) * (p.yScaled - c.ys) AS d2,
           row_number() OVER (PARTITION BY p.point_id ORDER BY
             (p.xScaled - c.xs) * (p.xScaled - c.xs) + (p.yScaled - c.ys) * (p.yScaled - c.ys), c.clusterId) AS rn
    FROM scaled_points p JOIN scaled_centers c USING (dataset)) WHERE rn = 1
)"""

# Assigned points with distance, per-cluster statistics, a and the flag.
SCORED_CTE = """
with_distance AS (
  SELECT *, sqrt((x - xClusterCenter) * (x - xClusterCenter) + (y - yClusterCenter) * (y - yClusterCenter))
            AS euclideanDistanceFromCenter
  FROM assigned
),
cluster_stats AS (
  SELECT dataset, clusterId, count(*) AS n_points, avg(euclideanDistanceFromCenter) AS mu,
         stddev_pop(euclideanDistanceFromCenter) AS sigma
  FROM with_distance GROUP BY dataset, clusterId
),
scored AS (
  SELECT w.*, s.n_points, s.mu, s.sigma, coalesce(d.a, 3.5) AS a,
         s.mu + coalesce(d.a, 3.5) * s.sigma AS threshold,
         (s.sigma > 1e-9 * s.mu AND w.euclideanDistanceFromCenter > s.mu + coalesce(d.a, 3.5) * s.sigma) AS is_outlier
  FROM with_distance w JOIN cluster_stats s USING (dataset, clusterId)
  LEFT JOIN datasets d USING (dataset)
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given CTE fragments."""
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


PUBLISHED_ASSIGNED = with_ctes(CURRENT_POINTS_CTE, LATEST_CENTERS_CTE, BOUNDS_CTE, ASSIGNED_CTE)
PUBLISHED_SCORED = with_ctes(CURRENT_POINTS_CTE, LATEST_CENTERS_CTE, BOUNDS_CTE, ASSIGNED_CTE, SCORED_CTE)
