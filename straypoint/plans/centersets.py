"""Jobs about published center sets: drift between fits, points beyond the
fitted range, and scoring by distance to sampled cluster members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import criteria
from ..functions.geometry import euclidean, minmax_scaled, squared_distance
from ..session import broadcast_if_small
from ..sources.centers import latest_set_ids, ordered_sets
from ..sources.registry import with_multiplier
from .common import (BOUNDS_CTE, CURRENT_POINTS_CTE, LATEST_CENTERS_CTE, PUBLISHED_ASSIGNED,
                     current_point_table, table, with_ctes)
from .published import assigned_points

MEMBER_SAMPLE = 100


def center_set_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each dataset's centers moved between its two latest fits.

    For every center of the latest set, the shift is the original-unit
    distance to the nearest center of the previous set; the previous set
    travels as one array per dataset, so no center pairs are materialised.
    """
    cs = table(spark, tables_dir, "center_sets")
    sets = ordered_sets(cs)
    w = Window.partitionBy("dataset").orderBy(F.col("fitted_at").desc(), F.col("set_id").desc())
    ranked = sets.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= 2)
    latest = ranked.filter(F.col("_pos") == 1).select(
        "dataset", F.col("set_id").alias("latest_set_id"), F.col("n_centers").alias("n_latest"))
    prev = ranked.filter(F.col("_pos") == 2).select(
        "dataset", F.col("set_id").alias("previous_set_id"), F.col("n_centers").alias("n_previous"))
    pairs = latest.join(prev, "dataset")
    prev_arrays = broadcast_if_small(
        cs.join(prev.select("dataset", F.col("previous_set_id").alias("set_id")), ["dataset", "set_id"])
        .groupBy("dataset").agg(F.collect_list(F.struct("x", "y")).alias("_prev")),
        weight="_prev")
    shifts = (cs.join(pairs.select("dataset", F.col("latest_set_id").alias("set_id")),
                      ["dataset", "set_id"])
              .join(prev_arrays, "dataset")
              .withColumn("shift", F.sqrt(F.array_min(F.transform(
                  "_prev", lambda p: squared_distance("x", "y", p["x"], p["y"]))))))
    agg = shifts.groupBy("dataset").agg(F.avg("shift").alias("mean_shift"),
                                        F.max("shift").alias("max_shift"))
    return (pairs.join(agg, "dataset")
            .select("dataset", "latest_set_id", "previous_set_id", "n_latest", "n_previous",
                    "mean_shift", "max_shift"))


def new_points_outside_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points loaded after the latest fit that fall outside the fit's range.

    The range is the min and max over current points loaded up to the latest
    fit of the dataset; values are scaled by it and so lie outside [0, 1].
    """
    pts = current_point_table(spark, tables_dir)
    fit_time = broadcast_if_small(latest_set_ids(table(spark, tables_dir, "center_sets"))
                                  .select("dataset", F.col("fitted_at").alias("_t")))
    with_t = pts.join(fit_time, "dataset")
    old = with_t.filter(F.col("loaded_at") <= F.col("_t"))
    bounds = broadcast_if_small(old.groupBy("dataset").agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max")))
    new = with_t.filter(F.col("loaded_at") > F.col("_t")).join(bounds, "dataset")
    outside = ((F.col("x") < F.col("x_min")) | (F.col("x") > F.col("x_max"))
               | (F.col("y") < F.col("y_min")) | (F.col("y") > F.col("y_max")))
    return (new.filter(outside)
            .select("point_id", "dataset", "x", "y",
                    minmax_scaled("x", "x_min", "x_max").alias("xScaled"),
                    minmax_scaled("y", "y_min", "y_max").alias("yScaled")))


def sampled_member_distance_score(spark: SparkSession, tables_dir: str,
                                  sample: int = MEMBER_SAMPLE, seed: int = 42) -> DataFrame:
    """Score each point by its mean distance to up to ``sample`` other members
    of its own cluster, then flag by the cluster's mu and sigma of that score.

    Each cluster draws ``sample + 1`` members in the order of a seeded hash of
    the point id (a uniform draw without replacement; a top-k window limited
    per task before the shuffle).  A point uses the first ``sample`` drawn
    members other than itself, so clusters of up to ``sample + 1`` points are
    exact, and no cluster is ever collected whole or paired with itself.
    """
    assigned = assigned_points(spark, tables_dir)
    keys = ["dataset", "clusterId"]
    w = Window.partitionBy(*keys).orderBy("_h", "point_id")
    drawn = (assigned.withColumn("_h", F.xxhash64(F.lit(seed), F.col("point_id")))
             .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= sample + 1))
    members = broadcast_if_small(
        drawn.groupBy(*keys).agg(F.array_sort(F.collect_list(
            F.struct("_r", "point_id", "x", "y"))).alias("_m")),
        weight="_m")
    others = F.slice(F.filter("_m", lambda m: m["point_id"] != F.col("point_id")), 1, sample)
    dists = F.transform(others, lambda m: euclidean("x", "y", m["x"], m["y"]))
    scored = (assigned.join(members, keys)
              .withColumn("_d", dists)
              .withColumn("member_distance",
                          F.when(F.size("_d") > 0,
                                 F.aggregate("_d", F.lit(0.0), lambda acc, v: acc + v) / F.size("_d")))
              .drop("_m", "_d"))
    stats = with_multiplier(scored.groupBy(*keys).agg(
        F.avg("member_distance").alias("mu"), F.stddev_pop("member_distance").alias("sigma")),
        table(spark, tables_dir, "datasets"))
    return (scored.join(broadcast_if_small(stats), keys)
            .withColumn("is_outlier", F.coalesce(
                criteria.is_outlier("member_distance", "mu", "sigma", "a"), F.lit(False)))
            .select("point_id", "dataset", "clusterId", "member_distance", "is_outlier"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CENTER_SET_DRIFT_SQL = """
WITH sets AS (
  SELECT dataset, set_id, max(fitted_at) AS fitted_at, count(*) AS n FROM center_sets GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY fitted_at DESC, set_id DESC) AS pos FROM sets
),
pairs AS (
  SELECT l.dataset, l.set_id AS latest_set_id, p.set_id AS previous_set_id, l.n AS n_latest, p.n AS n_previous
  FROM ranked l JOIN ranked p ON l.dataset = p.dataset AND l.pos = 1 AND p.pos = 2
),
shifts AS (
  SELECT pr.dataset, l.cluster_id, min(sqrt((l.x - p.x) * (l.x - p.x) + (l.y - p.y) * (l.y - p.y))) AS shift
  FROM pairs pr JOIN center_sets l ON l.set_id = pr.latest_set_id
  JOIN center_sets p ON p.set_id = pr.previous_set_id
  GROUP BY pr.dataset, l.set_id, l.cluster_id, l.x, l.y
)
SELECT pr.dataset, latest_set_id, previous_set_id, n_latest, n_previous, avg(shift) AS mean_shift,
       max(shift) AS max_shift
FROM pairs pr JOIN shifts s USING (dataset)
GROUP BY ALL"""

NEW_POINTS_OUTSIDE_BOUNDS_SQL = with_ctes(CURRENT_POINTS_CTE) + """,
t AS (
  SELECT dataset, fitted_at FROM (
    SELECT dataset, fitted_at, row_number() OVER (PARTITION BY dataset ORDER BY fitted_at DESC, set_id DESC) rn
    FROM center_sets) WHERE rn = 1
),
b AS (
  SELECT p.dataset, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
  FROM current_points p JOIN t USING (dataset) WHERE p.loaded_at <= t.fitted_at GROUP BY p.dataset
)
SELECT p.point_id, p.dataset, p.x, p.y,
       CASE WHEN b.x_max > b.x_min THEN (p.x - b.x_min) / (b.x_max - b.x_min) ELSE 0.0 END AS xScaled,
       CASE WHEN b.y_max > b.y_min THEN (p.y - b.y_min) / (b.y_max - b.y_min) ELSE 0.0 END AS yScaled
FROM current_points p JOIN t USING (dataset) JOIN b USING (dataset)
WHERE p.loaded_at > t.fitted_at
  AND (p.x < b.x_min OR p.x > b.x_max OR p.y < b.y_min OR p.y > b.y_max)"""
