"""Scoring current points against the latest published center set.

No refit happens here: each dataset's latest set (greatest ``fitted_at``,
then ``set_id``) is the model.  Points and centers are min-max scaled with the
dataset's current-point bounds, every point joins its nearest center in
scaled space (ties to the lower id), distance is measured in original units,
and each cluster's mu and population sigma decide the outliers.

All jobs here share ``assigned_points`` / ``scored_points``; the per-cluster
statistics are a grouped aggregate joined back by key, so the points are
never shuffled by cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..defaults import DEFAULT_A
from ..functions import criteria
from ..functions.formatting import point_text
from ..operators import scaling, scoring
from ..operators.assignment import assign_to_model, center_model, model_with_stats
from ..session import broadcast_if_small, materialize
from ..sources.centers import latest_centers, latest_set_ids
from ..sources.registry import with_multiplier
from .common import PUBLISHED_ASSIGNED, PUBLISHED_SCORED, current_point_table, table

DIST = scoring.DISTANCE


def assigned_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current points with their nearest center of the latest published set.

    Columns: ``point_id, dataset, set_id, x, y, observed_at, loaded_at, device,
    xScaled, yScaled, clusterId, xClusterCenter, yClusterCenter, d2``.
    Datasets without a set are skipped.
    """
    pts = current_point_table(spark, tables_dir)
    bounds = scaling.minmax_bounds(pts)
    centers = latest_centers(table(spark, tables_dir, "center_sets"))
    model = center_model(centers, bounds, keys=("dataset", "set_id"))
    return assign_to_model(pts, model)


def scored_points(spark: SparkSession, tables_dir: str, with_registry_a: bool = True) -> DataFrame:
    """``assigned_points`` plus distance, cluster ``n_points, mu, sigma``, ``a``,
    ``threshold`` and ``is_outlier``.

    ``a`` comes from the registry (3.5 when null or unregistered), or is 3.5
    for every dataset when ``with_registry_a`` is false.  The assigned points
    are written once: the statistics and the flags both read them, and the
    nearest-center search is the costly part.
    """
    d = materialize(scoring.with_center_distance(assigned_points(spark, tables_dir)), "scored")
    stats = scoring.cluster_distance_stats(d)
    if with_registry_a:
        stats = with_multiplier(stats, table(spark, tables_dir, "datasets"))
    else:
        stats = stats.withColumn("a", F.lit(DEFAULT_A))
    stats = stats.withColumn("threshold", criteria.threshold("mu", "sigma", "a"))
    return scoring.flag_outliers(scoring.attach_cluster_stats(d, stats))


# --- assignment-only jobs ----------------------------------------------------

def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current point labelled with the nearest center of its dataset's latest set."""
    return assigned_points(spark, tables_dir).select(
        "point_id", "dataset", "set_id", "xScaled", "yScaled", "clusterId")


def attach_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each assigned point with its own center's original-unit coordinates."""
    return assigned_points(spark, tables_dir).select(
        "point_id", "dataset", "clusterId", F.col("x").alias("xOriginal"),
        F.col("y").alias("yOriginal"), "xClusterCenter", "yClusterCenter")


def center_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance in original units from each point to its own center."""
    return (scoring.with_center_distance(assigned_points(spark, tables_dir))
            .select("point_id", "dataset", "clusterId", DIST))


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squared scaled distances of each dataset's latest set."""
    assigned = assigned_points(spark, tables_dir)
    per_set = (assigned.groupBy("dataset", "set_id")
               .agg(F.sum("d2").alias("cost"), F.count(F.lit(1)).alias("n_points"),
                    F.count_distinct("clusterId").alias("n_used_centers")))
    sizes = (table(spark, tables_dir, "center_sets").groupBy("set_id")
             .agg(F.count(F.lit(1)).alias("n_centers")))
    return (per_set.join(sizes, "set_id")
            .select("dataset", "set_id", "cost", "n_points", "n_used_centers", "n_centers"))


def center_set_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points attracted by every center of each latest set, zero included."""
    counts = (assigned_points(spark, tables_dir).groupBy("dataset", "clusterId")
              .agg(F.count(F.lit(1)).alias("n_points")))
    centers = latest_centers(table(spark, tables_dir, "center_sets"))
    return (centers.join(counts, ["dataset", "clusterId"], "left")
            .select("dataset", "set_id", "clusterId",
                    F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points")))


# --- statistics and flags ----------------------------------------------------

def cluster_mean_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty cluster: point count and mean distance to the center."""
    d = scoring.with_center_distance(assigned_points(spark, tables_dir))
    return (scoring.cluster_distance_stats(d)
            .select("dataset", "clusterId", "n_points", F.col("mu").alias("mean_distance")))


def cluster_std_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty cluster: population standard deviation of distance."""
    d = scoring.with_center_distance(assigned_points(spark, tables_dir))
    return (scoring.cluster_distance_stats(d)
            .select("dataset", "clusterId", "n_points", F.col("sigma").alias("std_distance")))


def cluster_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty cluster: size, mu, sigma, threshold, outliers, and whether it can flag."""
    s = scored_points(spark, tables_dir)
    return (s.groupBy("dataset", "clusterId")
            .agg(F.first("n_points").alias("n_points"), F.first("mu").alias("mu"),
                 F.first("sigma").alias("sigma"), F.first("threshold").alias("threshold"),
                 F.count(F.when(F.col("is_outlier"), 1)).alias("n_outliers"),
                 F.first("a").alias("a"))
            .withColumn("can_flag", criteria.can_flag("n_points", "a"))
            .select("dataset", "clusterId", "n_points", "mu", "sigma", "threshold",
                    "n_outliers", "can_flag")
            .orderBy("dataset", "clusterId"))


def outlier_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty cluster, the distance cut-off ``mu + a * sigma``."""
    d = scoring.with_center_distance(assigned_points(spark, tables_dir))
    stats = with_multiplier(scoring.cluster_distance_stats(d), table(spark, tables_dir, "datasets"))
    return stats.select("dataset", "clusterId", "a",
                        criteria.threshold("mu", "sigma", "a").alias("threshold"))


def attach_cluster_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point with its distance and its own cluster's mu and sigma."""
    d = scoring.with_center_distance(assigned_points(spark, tables_dir))
    stats = scoring.cluster_distance_stats(d)
    return (scoring.attach_cluster_stats(d, stats)
            .select("point_id", "dataset", "clusterId", DIST, "mu", "sigma"))


def select_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the points strictly beyond their cluster's threshold."""
    return (scored_points(spark, tables_dir).filter(F.col("is_outlier"))
            .select("point_id", "dataset", "clusterId", F.col("x").alias("xOriginal"),
                    F.col("y").alias("yOriginal"), DIST))


def remove_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points at or within their cluster's threshold (statistics not recomputed)."""
    return (scored_points(spark, tables_dir).filter(~F.col("is_outlier"))
            .select("point_id", "dataset", "clusterId", F.col("x").alias("xOriginal"),
                    F.col("y").alias("yOriginal"), DIST))


def score_points_with_center_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored table of every current point against its dataset's latest set."""
    return scored_points(spark, tables_dir).select(
        "dataset", "point_id", "set_id", "clusterId", F.col("x").alias("xOriginal"),
        F.col("y").alias("yOriginal"), "xScaled", "yScaled", "xClusterCenter",
        "yClusterCenter", DIST, "is_outlier")


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outlier's original coordinates as the text ``(x, y)``, five decimals."""
    return (scored_points(spark, tables_dir).filter(F.col("is_outlier"))
            .select("dataset", "point_id", point_text("x", "y", 5).alias("report")))


def outlier_counts_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: points scored, clusters used, outliers and their share."""
    return (scored_points(spark, tables_dir).groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.count_distinct("clusterId").alias("n_clusters"),
                 F.count(F.when(F.col("is_outlier"), 1)).alias("n_outliers"))
            .withColumn("outlier_rate", F.col("n_outliers") / F.col("n_points")))


def small_cluster_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: clusters too small to ever flag at its multiplier, and their points."""
    assigned = assigned_points(spark, tables_dir)
    sizes = with_multiplier(
        assigned.groupBy("dataset", "clusterId").agg(F.count(F.lit(1)).alias("n")),
        table(spark, tables_dir, "datasets"))
    blind = ~criteria.can_flag("n", "a")
    return (sizes.groupBy("dataset")
            .agg(F.first("a").alias("a"), F.count(F.lit(1)).alias("n_clusters"),
                 F.count(F.when(blind, 1)).alias("n_blind"),
                 F.coalesce(F.sum(F.when(blind, F.col("n"))), F.lit(0)).cast("long")
                 .alias("points_in_blind"),
                 F.sum("n").alias("_all"))
            .withColumn("blind_share", F.col("points_in_blind") / F.col("_all"))
            .drop("_all"))


THRESHOLD_SWEEP_MULTIPLIERS = (2.0, 2.5, 3.0, 3.5, 4.0)


def threshold_sweep(spark: SparkSession, tables_dir: str,
                    multipliers=THRESHOLD_SWEEP_MULTIPLIERS) -> DataFrame:
    """Outlier counts per dataset for each multiplier ``a`` of a sweep.

    One pass: each point contributes one conditional count per multiplier, so
    the points are not duplicated per multiplier.
    """
    s = scored_points(spark, tables_dir, with_registry_a=False)
    counts = s.groupBy("dataset").agg(*[
        F.count(F.when(criteria.is_outlier(DIST, "mu", "sigma", F.lit(a)), 1)).alias(f"n{i}")
        for i, a in enumerate(multipliers)])
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("a"), F.col(f"n{i}").alias("n_outliers"))
                      for i, a in enumerate(multipliers)])
    return (counts.select("dataset", F.inline(pairs)))


def top_outliers_by_margin(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` outliers per dataset with the greatest distance / threshold ratio.

    A top-k per dataset: the ``row_number() <= top`` filter lets Spark limit
    each task's rows per dataset before the shuffle.
    """
    s = (scored_points(spark, tables_dir).filter(F.col("is_outlier"))
         .withColumn("margin", F.col(DIST) / F.col("threshold")))
    w = Window.partitionBy("dataset").orderBy(F.col("margin").desc(), F.col("point_id"))
    return (s.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("dataset", "rank", "point_id", "clusterId", DIST, "margin"))


def global_threshold_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers by one mu and sigma of distance per dataset instead of per cluster."""
    d = scoring.with_center_distance(assigned_points(spark, tables_dir))
    stats = with_multiplier(scoring.cluster_distance_stats(d, keys=("dataset",)),
                            table(spark, tables_dir, "datasets"))
    return (scoring.attach_cluster_stats(d, stats, keys=("dataset",))
            .withColumn("threshold", criteria.threshold("mu", "sigma", "a"))
            .filter(criteria.is_outlier(DIST, "mu", "sigma", "a"))
            .select("point_id", "dataset", "clusterId", DIST, "threshold"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

KMEANS_ASSIGN_SQL = PUBLISHED_ASSIGNED + """
SELECT point_id, dataset, set_id, xScaled, yScaled, clusterId FROM assigned"""

ATTACH_CENTERS_SQL = PUBLISHED_ASSIGNED + """
SELECT point_id, dataset, clusterId, x AS xOriginal, y AS yOriginal, xClusterCenter, yClusterCenter
FROM assigned"""

CENTER_DISTANCE_SQL = PUBLISHED_SCORED + """
SELECT point_id, dataset, clusterId, euclideanDistanceFromCenter FROM scored"""

KMEANS_COST_SQL = PUBLISHED_ASSIGNED + """,
sizes AS (SELECT set_id, count(*) AS n_centers FROM center_sets GROUP BY set_id)
SELECT dataset, set_id, sum(d2) AS cost, count(*) AS n_points, count(DISTINCT clusterId) AS n_used_centers,
       any_value(n_centers) AS n_centers
FROM assigned JOIN sizes USING (set_id) GROUP BY dataset, set_id"""

CENTER_SET_COVERAGE_SQL = PUBLISHED_ASSIGNED + """,
counts AS (SELECT dataset, clusterId, count(*) AS n FROM assigned GROUP BY 1, 2)
SELECT c.dataset, c.set_id, c.clusterId, coalesce(n, 0)::BIGINT AS n_points
FROM latest_centers c JOIN bounds USING (dataset) LEFT JOIN counts USING (dataset, clusterId)
UNION ALL
SELECT c.dataset, c.set_id, c.clusterId, 0 FROM latest_centers c
WHERE c.dataset NOT IN (SELECT dataset FROM bounds)"""

CLUSTER_MEAN_DISTANCE_SQL = PUBLISHED_SCORED + """
SELECT dataset, clusterId, n_points, mu AS mean_distance FROM cluster_stats"""

CLUSTER_STD_DISTANCE_SQL = PUBLISHED_SCORED + """
SELECT dataset, clusterId, n_points, sigma AS std_distance FROM cluster_stats"""

CLUSTER_STATS_SQL = PUBLISHED_SCORED + """
SELECT dataset, clusterId, any_value(n_points) AS n_points, any_value(mu) AS mu, any_value(sigma) AS sigma,
       any_value(threshold) AS threshold, count(*) FILTER (WHERE is_outlier) AS n_outliers,
       any_value(n_points) - 1 > any_value(a) * any_value(a) AS can_flag
FROM scored GROUP BY dataset, clusterId ORDER BY dataset, clusterId"""

OUTLIER_THRESHOLD_SQL = PUBLISHED_SCORED + """
SELECT DISTINCT dataset, clusterId, a, threshold FROM scored"""

ATTACH_CLUSTER_STATS_SQL = PUBLISHED_SCORED + """
SELECT point_id, dataset, clusterId, euclideanDistanceFromCenter, mu, sigma FROM scored"""

SELECT_OUTLIERS_SQL = PUBLISHED_SCORED + """
SELECT point_id, dataset, clusterId, x AS xOriginal, y AS yOriginal, euclideanDistanceFromCenter
FROM scored WHERE is_outlier"""

REMOVE_OUTLIERS_SQL = PUBLISHED_SCORED + """
SELECT point_id, dataset, clusterId, x AS xOriginal, y AS yOriginal, euclideanDistanceFromCenter
FROM scored WHERE NOT is_outlier"""

SCORE_POINTS_WITH_CENTER_SET_SQL = PUBLISHED_SCORED + """
SELECT dataset, point_id, set_id, clusterId, x AS xOriginal, y AS yOriginal, xScaled, yScaled,
       xClusterCenter, yClusterCenter, euclideanDistanceFromCenter, is_outlier FROM scored"""

OUTLIER_REPORT_SQL = PUBLISHED_SCORED + """
SELECT dataset, point_id, '(' || printf('%.5f', x) || ', ' || printf('%.5f', y) || ')' AS report
FROM scored WHERE is_outlier"""

OUTLIER_COUNTS_BY_DATASET_SQL = PUBLISHED_SCORED + """
SELECT dataset, count(*) AS n_points, count(DISTINCT clusterId) AS n_clusters,
       count(*) FILTER (WHERE is_outlier) AS n_outliers,
       count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_rate
FROM scored GROUP BY dataset"""

SMALL_CLUSTER_AUDIT_SQL = PUBLISHED_ASSIGNED + """,
sizes AS (
  SELECT a.dataset, a.clusterId, count(*) AS n, coalesce(any_value(d.a), 3.5) AS a
  FROM assigned a LEFT JOIN datasets d USING (dataset) GROUP BY 1, 2
)
SELECT dataset, any_value(a) AS a, count(*) AS n_clusters, count(*) FILTER (WHERE n - 1 <= a * a) AS n_blind,
       coalesce(sum(n) FILTER (WHERE n - 1 <= a * a), 0)::BIGINT AS points_in_blind,
       coalesce(sum(n) FILTER (WHERE n - 1 <= a * a), 0) / sum(n) AS blind_share
FROM sizes GROUP BY dataset"""

THRESHOLD_SWEEP_SQL = PUBLISHED_SCORED + """,
sweep(a) AS (VALUES (2.0::DOUBLE), (2.5), (3.0), (3.5), (4.0))
SELECT s.dataset, w.a, count(*) FILTER (WHERE s.sigma > 1e-9 * s.mu
       AND s.euclideanDistanceFromCenter > s.mu + w.a * s.sigma) AS n_outliers
FROM scored s CROSS JOIN sweep w GROUP BY s.dataset, w.a"""

TOP_OUTLIERS_BY_MARGIN_SQL = PUBLISHED_SCORED + """
SELECT * FROM (
  SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY euclideanDistanceFromCenter / threshold DESC,
         point_id)::INTEGER AS rank, point_id, clusterId, euclideanDistanceFromCenter,
         euclideanDistanceFromCenter / threshold AS margin
  FROM scored WHERE is_outlier) WHERE rank <= 10"""

GLOBAL_THRESHOLD_OUTLIERS_SQL = PUBLISHED_SCORED + """,
g AS (
  SELECT w.dataset, avg(euclideanDistanceFromCenter) AS mu, stddev_pop(euclideanDistanceFromCenter) AS sigma,
         coalesce(any_value(d.a), 3.5) AS a
  FROM with_distance w LEFT JOIN datasets d USING (dataset) GROUP BY w.dataset
)
SELECT w.point_id, w.dataset, w.clusterId, w.euclideanDistanceFromCenter, g.mu + g.a * g.sigma AS threshold
FROM with_distance w JOIN g USING (dataset)
WHERE g.sigma > 1e-9 * g.mu AND w.euclideanDistanceFromCenter > g.mu + g.a * g.sigma"""


# --- a fixed model for scoring new rows --------------------------------------

def scoring_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A frozen model from the current snapshot, one row per dataset with a set.

    Columns: ``dataset, set_id, x_min, x_max, y_min, y_max, a`` and
    ``centers``, an array of ``(clusterId, xs, ys, x, y, mu, sigma)`` sorted by
    id, where ``mu`` and ``sigma`` are the cluster's distance statistics over
    the snapshot (null for a center that attracted no point).  New rows are
    scored against it with ``operators.assignment.score_with_model``.
    """
    pts = current_point_table(spark, tables_dir)
    bounds = scaling.minmax_bounds(pts)
    centers = latest_centers(table(spark, tables_dir, "center_sets"))
    d = scoring.with_center_distance(assigned_points(spark, tables_dir))
    stats = scoring.cluster_distance_stats(d).select("dataset", "clusterId", "mu", "sigma")
    model = model_with_stats(centers, bounds, stats)
    return with_multiplier(model, table(spark, tables_dir, "datasets"))
