"""Jobs over the typed points table: versions, cleaning, scaling state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..defaults import CLOCK_RESET_BEFORE, DEFAULT_A, DEFAULT_K, LATE_SECONDS
from ..functions import criteria
from ..functions.geometry import euclidean
from ..functions.timeparts import micros_between, utc_date, whole_seconds
from ..operators import cleaning, scaling
from ..session import broadcast_if_small
from ..sources.points import upsert_current
from .common import (BOUNDS_CTE, CURRENT_POINTS_CTE, current_point_table, table, with_ctes)


def as_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``points`` row whose coordinates are both finite, as a point."""
    pts = table(spark, tables_dir, "points")
    return cleaning.as_points(pts).select("point_id", "dataset", "x", "y")


def upsert_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per point, merged from all its loads.

    The current row has the greatest ``loaded_at`` (ties: least x, then y,
    nulls last, NaN above numbers) and is copied unchanged.  The keyed table
    is a grouped aggregate over all loads: the current row is a minimum and
    the counts are sums, so the result does not depend on the order or the
    batches in which rows arrive, and a rerun on the same input gives the
    same table.
    """
    return upsert_current(table(spark, tables_dir, "points"))


def point_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points whose coordinates changed between loads, with first and current values.

    Versions are ordered by ``loaded_at``, then x, then y, nulls last; the
    first is the least and the current the greatest.  ``n_versions`` counts
    distinct (x, y) pairs, null equal to null and NaN equal to NaN.
    """
    pts = table(spark, tables_dir, "points")
    order = [F.col("loaded_at"), F.col("x").isNull(), F.col("x"), F.col("y").isNull(), F.col("y")]
    version = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)],
                       F.col("dataset").alias("dataset"))
    return (pts.groupBy("point_id")
            .agg(F.min(version).alias("_first"), F.max(version).alias("_cur"),
                 F.count_distinct(F.struct("x", "y")).alias("n_versions"))
            .filter(F.col("n_versions") > 1)
            .select("point_id", F.col("_cur.dataset").alias("dataset"),
                    F.col("_first.k2").alias("first_x"), F.col("_first.k4").alias("first_y"),
                    F.col("_cur.k2").alias("current_x"), F.col("_cur.k4").alias("current_y"),
                    "n_versions"))


def duplicate_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, coordinate pairs shared by more than one current point."""
    pts = current_point_table(spark, tables_dir)
    return (pts.groupBy("dataset", "x", "y").agg(F.count(F.lit(1)).alias("n_points"))
            .filter(F.col("n_points") > 1))


def point_load_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and load day: rows, late loads, clock resets and the worst lag."""
    pts = table(spark, tables_dir, "points").filter(F.col("observed_at").isNotNull())
    lag = micros_between("loaded_at", "observed_at")
    return (pts.withColumn("day", utc_date("loaded_at")).withColumn("_lag", lag)
            .groupBy("dataset", "day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("_lag") > LATE_SECONDS * 1_000_000, 1)).alias("n_late"),
                 F.count(F.when(F.col("observed_at") < F.lit(CLOCK_RESET_BEFORE).cast("timestamp"), 1))
                 .alias("n_clock_reset"),
                 whole_seconds(F.max("_lag")).alias("max_lag_seconds")))


def dataset_daily_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and UTC day of observation, the range of current clean coordinates."""
    pts = current_point_table(spark, tables_dir).filter(F.col("observed_at").isNotNull())
    return (pts.withColumn("day", utc_date("observed_at"))
            .groupBy("dataset", "day")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.min("x").alias("x_min"), F.max("x").alias("x_max"),
                 F.min("y").alias("y_min"), F.max("y").alias("y_max")))


def minmax_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scaling state: per dataset min and max of x and y over current points."""
    return scaling.minmax_bounds(current_point_table(spark, tables_dir)).select(
        "dataset", "x_min", "x_max", "y_min", "y_max", "n_points")


def _scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = current_point_table(spark, tables_dir)
    return scaling.scale_columns(scaling.with_bounds(pts, scaling.minmax_bounds(pts)))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current point mapped to [0, 1] by its dataset's bounds."""
    return _scaled(spark, tables_dir).select("point_id", "dataset", "x", "y", "xScaled", "yScaled")


def minmax_unscale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled coordinates mapped back to original units with the same bounds."""
    return (scaling.unscale_columns(_scaled(spark, tables_dir))
            .select("point_id", "dataset", "xScaled", "yScaled", "xOriginal", "yOriginal"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current point's scaled coordinates as a two-element feature array."""
    return (scaling.assemble_features(_scaled(spark, tables_dir))
            .select("point_id", "dataset", "features"))


def approx_distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct coordinate pairs per dataset, against the dataset's k.

    HyperLogLog++ with 1% relative standard deviation: one small sketch per
    dataset and task is shuffled, however many points a dataset has.
    """
    pts = current_point_table(spark, tables_dir)
    registry = broadcast_if_small(table(spark, tables_dir, "datasets").select("dataset", "k"))
    est = pts.groupBy("dataset").agg(
        F.approx_count_distinct(F.struct("x", "y"), rsd=0.01).alias("distinct_points"))
    return (est.join(registry, "dataset", "left")
            .withColumn("k", F.coalesce("k", F.lit(DEFAULT_K)).cast("int"))
            .withColumn("k_too_large", F.col("k") > F.col("distinct_points"))
            .select("dataset", "distinct_points", "k", "k_too_large"))


def score_by_device_centroid(spark: SparkSession, tables_dir: str, a: float = DEFAULT_A) -> DataFrame:
    """Score points against the centroid of their own (dataset, device) group.

    A given grouping replaces the fitted clustering: the group's mean point
    is its center, and the usual per-group criterion flags outliers.
    """
    pts = current_point_table(spark, tables_dir).filter(F.col("device").isNotNull())
    keys = ["dataset", "device"]
    centroids = broadcast_if_small(pts.groupBy(*keys).agg(
        F.avg("x").alias("center_x"), F.avg("y").alias("center_y")))
    with_d = pts.join(centroids, keys).withColumn(
        "distance", euclidean("x", "y", "center_x", "center_y"))
    stats = broadcast_if_small(with_d.groupBy(*keys).agg(
        F.avg("distance").alias("mu"), F.stddev_pop("distance").alias("sigma")))
    return (with_d.join(stats, keys)
            .withColumn("is_outlier", criteria.is_outlier("distance", "mu", "sigma", F.lit(a)))
            .select("point_id", "dataset", "device", "center_x", "center_y", "distance", "is_outlier"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

AS_POINTS_SQL = "SELECT point_id, dataset, x, y FROM points WHERE isfinite(x) AND isfinite(y)"

UPSERT_POINTS_SQL = """
SELECT point_id, dataset, x, y, observed_at, loaded_at, device, n_loads, first_loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC,
         x ASC NULLS LAST, y ASC NULLS LAST, dataset, observed_at NULLS FIRST, device NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY point_id) AS n_loads,
         min(loaded_at) OVER (PARTITION BY point_id) AS first_loaded_at
  FROM points) WHERE rn = 1"""

POINT_CORRECTIONS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY loaded_at, x NULLS LAST, y NULLS LAST, dataset) AS r_first,
         row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC, x DESC NULLS FIRST, y DESC NULLS FIRST, dataset DESC) AS r_cur
  FROM points
),
n AS (SELECT point_id, count(*) AS n_versions FROM (SELECT DISTINCT point_id, x, y FROM points) GROUP BY point_id)
SELECT f.point_id, c.dataset, f.x AS first_x, f.y AS first_y, c.x AS current_x, c.y AS current_y, n.n_versions
FROM v f JOIN v c ON f.point_id = c.point_id AND f.r_first = 1 AND c.r_cur = 1
JOIN n ON n.point_id = f.point_id
WHERE n.n_versions > 1"""

DUPLICATE_COORDINATES_SQL = with_ctes(CURRENT_POINTS_CTE) + """
SELECT dataset, x, y, count(*) AS n_points FROM current_points GROUP BY dataset, x, y HAVING count(*) > 1"""

POINT_LOAD_LAG_SQL = """
SELECT dataset, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(observed_at) > 86400000000) AS n_late,
       count(*) FILTER (WHERE observed_at < TIMESTAMPTZ '2000-01-01 00:00:00+00') AS n_clock_reset,
       floor(max(epoch_us(loaded_at) - epoch_us(observed_at)) / 1000000.0)::BIGINT AS max_lag_seconds
FROM points WHERE observed_at IS NOT NULL GROUP BY 1, 2"""

DATASET_DAILY_BOUNDS_SQL = with_ctes(CURRENT_POINTS_CTE) + """
SELECT dataset, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_points,
       min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
FROM current_points WHERE observed_at IS NOT NULL GROUP BY 1, 2"""

MINMAX_BOUNDS_SQL = with_ctes(CURRENT_POINTS_CTE, BOUNDS_CTE) + """
SELECT dataset, x_min, x_max, y_min, y_max, n_points FROM bounds"""

_SCALED_SELECT = """
scaled AS (
  SELECT p.point_id, p.dataset, p.x, p.y, b.x_min, b.x_max, b.y_min, b.y_max,
    CASE WHEN b.x_max > b.x_min THEN (p.x - b.x_min) / (b.x_max - b.x_min) ELSE 0.0 END AS xScaled,
    CASE WHEN b.y_max > b.y_min THEN (p.y - b.y_min) / (b.y_max - b.y_min) ELSE 0.0 END AS yScaled
  FROM current_points p JOIN bounds b USING (dataset)
)"""

MINMAX_SCALE_SQL = with_ctes(CURRENT_POINTS_CTE, BOUNDS_CTE, _SCALED_SELECT) + """
SELECT point_id, dataset, x, y, xScaled, yScaled FROM scaled"""

MINMAX_UNSCALE_SQL = with_ctes(CURRENT_POINTS_CTE, BOUNDS_CTE, _SCALED_SELECT) + """
SELECT point_id, dataset, xScaled, yScaled, xScaled * (x_max - x_min) + x_min AS xOriginal,
       yScaled * (y_max - y_min) + y_min AS yOriginal FROM scaled"""

ASSEMBLE_FEATURES_SQL = with_ctes(CURRENT_POINTS_CTE, BOUNDS_CTE, _SCALED_SELECT) + """
SELECT point_id, dataset, [xScaled, yScaled] AS features FROM scaled"""

SCORE_BY_DEVICE_CENTROID_SQL = with_ctes(CURRENT_POINTS_CTE) + """,
g AS (
  SELECT dataset, device, avg(x) AS center_x, avg(y) AS center_y
  FROM current_points WHERE device IS NOT NULL GROUP BY 1, 2
),
d AS (
  SELECT p.point_id, p.dataset, p.device, g.center_x, g.center_y,
         sqrt((p.x - g.center_x) * (p.x - g.center_x) + (p.y - g.center_y) * (p.y - g.center_y)) AS distance
  FROM current_points p JOIN g USING (dataset, device)
),
s AS (SELECT dataset, device, avg(distance) AS mu, stddev_pop(distance) AS sigma FROM d GROUP BY 1, 2)
SELECT d.point_id, d.dataset, d.device, d.center_x, d.center_y, d.distance,
       (s.sigma > 1e-9 * s.mu AND d.distance > s.mu + 3.5 * s.sigma) AS is_outlier
FROM d JOIN s USING (dataset, device)"""
