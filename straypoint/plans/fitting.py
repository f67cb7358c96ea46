"""Fitting k-means per dataset and scoring against the fitted centers.

Two fits are offered, both repeatable (see ``operators.kmeans``):

* the *seeded* fit, the detection default: the seeded start of k-means||,
  then Lloyd updates until no center moves more than 1e-4
  or 20 updates are done; empty centers are dropped and ids renumbered;
* the *deterministic* fit: the first ``k`` points by md5 of their id text,
  exactly 5 updates, then a final assignment; all ``k`` centers are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..defaults import DEFAULT_A, MAX_ITERATIONS, TOLERANCE
from ..functions import criteria
from ..functions.geometry import minmax_unscaled, squared_distance
from ..operators import kmeans, scaling, scoring
from ..session import broadcast_if_small, materialize
from ..sources.registry import detection_settings, keep_datasets
from .common import CURRENT_POINTS_CTE, BOUNDS_CTE, current_coordinate_table, current_point_table, table, with_ctes

DETERMINISTIC_K = 8
DETERMINISTIC_UPDATES = 5
#: Coordinates are rounded down to this share of the scaled range when they are averaged.
UPDATE_GRID = 1e9
ELBOW_KS = (2, 4, 8, 16, 32)


def scaled_fit_input(points: DataFrame, id_col: str, extra=(), written: bool = False) -> DataFrame:
    """Scale points per dataset and write them once, unless they are ``written`` already:
    then they are scaled as they are read."""
    bounds = scaling.minmax_bounds(points)
    scaled = scaling.scale_columns(scaling.with_bounds(points, bounds))
    scaled = scaled.select(id_col, "dataset", "x", "y", "xScaled", "yScaled", *scaling.BOUND_COLUMNS, *extra)
    if written:
        return scaled
    table = materialize(scaled)
    # Every iteration runs one task per partition; small inputs that adaptive
    # execution packed into few partitions are spread over all cores once.
    cores = table.sparkSession.sparkContext.defaultParallelism
    if table.rdd.getNumPartitions() < cores:
        table = materialize(table.repartition(cores))
    return table


def registered_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current finite points of registered datasets (exact name match)."""
    pts = current_coordinate_table(spark, tables_dir)
    return keep_datasets(pts, table(spark, tables_dir, "datasets"))


def registry_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run per registered dataset with its effective ``k`` and ``seed``."""
    return (detection_settings(table(spark, tables_dir, "datasets"))
            .select("dataset", F.lit(0).alias("run"), "k", "seed"))


def _k_max(runs: DataFrame) -> int:
    return int(runs.agg(F.max("k")).first()[0] or 0)


def seeded_fit(points: DataFrame, runs: DataFrame) -> kmeans.Fit:
    """Seeded fit of every run; ``points`` are scaled and materialised."""
    packed = kmeans.pack(points)
    start = kmeans.oversampled_start(points, runs, packed)
    return kmeans.lloyd(points, start, MAX_ITERATIONS, TOLERANCE, drop_empty=True, packed=packed)


def deterministic_fit(points: DataFrame, runs: DataFrame, id_col: str,
                      updates: int = DETERMINISTIC_UPDATES) -> kmeans.Fit:
    """Deterministic fit of every run; ``points`` are scaled and materialised."""
    start = kmeans.hash_start(points, runs, id_col, _k_max(runs))
    return kmeans.lloyd(points, start, updates, tolerance=None, drop_empty=False, grid=UPDATE_GRID)


def constant_runs(points: DataFrame, ks) -> DataFrame:
    """Runs with the given ``k`` values for every dataset present in ``points``;
    the run number is ``k`` itself."""
    names = points.select("dataset").distinct()
    k = F.explode(F.array(*[F.lit(int(v)) for v in ks]))
    return (names.select("dataset", k.alias("k"))
            .select("dataset", F.col("k").alias("run"), "k", F.lit(0).cast("long").alias("seed")))


def centers_in_units(fit: kmeans.Fit, points: DataFrame) -> DataFrame:
    """Fitted centers with original-unit ``x``, ``y`` from each dataset's bounds."""
    bounds = broadcast_if_small(points.select("dataset", *scaling.BOUND_COLUMNS).distinct())
    return (fit.centers.join(bounds, "dataset")
            .withColumns({"x": minmax_unscaled("xs", "x_min", "x_max"),
                          "y": minmax_unscaled("ys", "y_min", "y_max")})
            .drop(*scaling.BOUND_COLUMNS))


def score_fit(fit: kmeans.Fit, a_col) -> DataFrame:
    """Scored points of a fit: unscaled own center, distance, cluster stats, flag.

    The fit's points carry their dataset bounds (``scaled_fit_input``);
    ``a_col`` is a Column, or the name of a column on the points, giving the
    multiplier.
    """
    # The assignment is written once; the statistics and the scored rows both read it.
    # What follows from its columns is computed again rather than written.
    written = materialize(fit.assigned.drop("xScaled", "yScaled", "d2"), "assigned")
    assigned = scaling.scale_columns(written).withColumns({
        "d2": squared_distance("xScaled", "yScaled", "cxs", "cys"),
        "xClusterCenter": minmax_unscaled("cxs", "x_min", "x_max"),
        "yClusterCenter": minmax_unscaled("cys", "y_min", "y_max")})
    d = scoring.with_center_distance(assigned)
    keys = ("dataset", "run", "clusterId")
    stats = scoring.cluster_distance_stats(d, keys)
    out = scoring.attach_cluster_stats(d, stats, keys)
    a = F.col(a_col) if isinstance(a_col, str) else a_col
    return out.withColumn("is_outlier", criteria.is_outlier(scoring.DISTANCE, "mu", "sigma", a))


# --- jobs ---------------------------------------------------------------------

def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded k-means per registered dataset: one row per center, scaled."""
    pts = scaled_fit_input(registered_points(spark, tables_dir), "point_id")
    fit = seeded_fit(pts, registry_runs(spark, tables_dir))
    return fit.centers.select("dataset", "clusterId", F.col("xs").alias("xScaled"),
                              F.col("ys").alias("yScaled"), "n_points")


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded k-means centers per registered dataset, in original units."""
    pts = scaled_fit_input(registered_points(spark, tables_dir), "point_id")
    fit = seeded_fit(pts, registry_runs(spark, tables_dir))
    return centers_in_units(fit, pts).select("dataset", "clusterId", "x", "y")


def kmeans_fit_deterministic(spark: SparkSession, tables_dir: str,
                             k: int = DETERMINISTIC_K) -> DataFrame:
    """Deterministic k-means (k = 8) per dataset of current points."""
    pts = scaled_fit_input(current_point_table(spark, tables_dir), "point_id")
    fit = deterministic_fit(pts, constant_runs(pts, [k]), "point_id")
    return fit.centers.select("dataset", "clusterId", F.col("xs").alias("xScaled"),
                              F.col("ys").alias("yScaled"), "n_points")


def score_points(spark: SparkSession, tables_dir: str, k: int = DETERMINISTIC_K,
                 a: float = DEFAULT_A) -> DataFrame:
    """The eight-column scored table from the deterministic k-means, with flags."""
    pts = scaled_fit_input(current_point_table(spark, tables_dir), "point_id")
    fit = deterministic_fit(pts, constant_runs(pts, [k]), "point_id")
    return score_fit(fit, F.lit(a)).select(
        "point_id", "dataset", "xScaled", "yScaled", "clusterId",
        F.col("x").alias("xOriginal"), F.col("y").alias("yOriginal"),
        "xClusterCenter", "yClusterCenter", scoring.DISTANCE, "is_outlier")


def elbow_sweep_k(spark: SparkSession, tables_dir: str, ks=ELBOW_KS) -> DataFrame:
    """Within-cluster cost per dataset for several k, all fitted in the same passes."""
    pts = scaled_fit_input(current_point_table(spark, tables_dir), "point_id")
    fit = deterministic_fit(pts, constant_runs(pts, ks), "point_id")
    return (kmeans.cost(fit).select("dataset", F.col("run").cast("int").alias("k"),
                                    "cost", "n_used"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the deterministic k-means unrolled as CTEs.

def deterministic_kmeans_ctes(src: str, id_col: str,
                              updates: int = DETERMINISTIC_UPDATES) -> str:
    """CTE text for the deterministic fit over ``src``, which has ``dataset``,
    ``run``, ``k``, ``id_col``, ``xScaled`` and ``yScaled``.  Defines
    ``c0 .. c{updates}`` (centers) and ``a_final`` (the final assignment)."""
    parts = [f"""
c0 AS (
  SELECT dataset, run, clusterId, xs, ys FROM (
    SELECT dataset, run, xScaled AS xs, yScaled AS ys, k,
           (row_number() OVER (PARTITION BY dataset, run
              ORDER BY md5(CAST({id_col} AS VARCHAR)), {id_col}) - 1)::INTEGER AS clusterId
    FROM {src}) WHERE clusterId < k
)"""]

    def assign(i: int, name: str) -> str:
        return f"""
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.{id_col}, p.dataset, p.run, p.xScaled, p.yScaled, c.clusterId, c.xs AS cxs, c.ys AS cys,
           (p.xScaled - c.xs) * (p.xScaled - c.xs) + (p.yScaled - c.ys) * (p.yScaled - c.ys) AS d2,
           row_number() OVER (PARTITION BY p.{id_col}, p.run ORDER BY
             (p.xScaled - c.xs) * (p.xScaled - c.xs) + (p.yScaled - c.ys) * (p.yScaled - c.ys), c.clusterId) AS rn
    FROM {src} p JOIN c{i} c USING (dataset, run)) WHERE rn = 1
)"""
    for i in range(updates):
        parts.append(assign(i, f"a{i}"))
        parts.append(f"""
c{i + 1} AS (
  SELECT c.dataset, c.run, c.clusterId, coalesce(u.xs, c.xs) AS xs, coalesce(u.ys, c.ys) AS ys
  FROM c{i} c LEFT JOIN (
    SELECT dataset, run, clusterId,
           sum(CAST(floor(xScaled * 1e9) AS BIGINT)) / count(*) / 1e9 AS xs,
           sum(CAST(floor(yScaled * 1e9) AS BIGINT)) / count(*) / 1e9 AS ys
    FROM a{i} GROUP BY dataset, run, clusterId) u USING (dataset, run, clusterId)
)""")
    parts.append(assign(updates, "a_final"))
    return ",".join(p.strip("\n") for p in parts)


_SCALED_CURRENT = """
scaled AS (
  SELECT p.point_id, p.dataset, p.x, p.y, b.x_min, b.x_max, b.y_min, b.y_max,
    CASE WHEN b.x_max > b.x_min THEN (p.x - b.x_min) / (b.x_max - b.x_min) ELSE 0.0 END AS xScaled,
    CASE WHEN b.y_max > b.y_min THEN (p.y - b.y_min) / (b.y_max - b.y_min) ELSE 0.0 END AS yScaled
  FROM current_points p JOIN bounds b USING (dataset)
)"""

_DET8 = with_ctes(CURRENT_POINTS_CTE, BOUNDS_CTE, _SCALED_CURRENT,
                  "runs8 AS (SELECT *, 0 AS run, 8 AS k FROM scaled)",
                  deterministic_kmeans_ctes("runs8", "point_id"))

KMEANS_FIT_DETERMINISTIC_SQL = _DET8 + f""",
sizes AS (SELECT dataset, clusterId, count(*) AS n FROM a_final GROUP BY 1, 2)
SELECT c.dataset, c.clusterId, c.xs AS xScaled, c.ys AS yScaled, coalesce(s.n, 0)::BIGINT AS n_points
FROM c{DETERMINISTIC_UPDATES} c LEFT JOIN sizes s USING (dataset, clusterId)"""

SCORE_POINTS_SQL = _DET8 + """,
d AS (
  SELECT a.point_id, a.dataset, a.xScaled, a.yScaled, a.clusterId, s.x AS xOriginal, s.y AS yOriginal,
         a.cxs * (s.x_max - s.x_min) + s.x_min AS xClusterCenter,
         a.cys * (s.y_max - s.y_min) + s.y_min AS yClusterCenter
  FROM a_final a JOIN scaled s USING (point_id)
),
e AS (
  SELECT *, sqrt((xOriginal - xClusterCenter) * (xOriginal - xClusterCenter)
               + (yOriginal - yClusterCenter) * (yOriginal - yClusterCenter)) AS euclideanDistanceFromCenter
  FROM d
),
st AS (SELECT dataset, clusterId, avg(euclideanDistanceFromCenter) AS mu,
              stddev_pop(euclideanDistanceFromCenter) AS sigma FROM e GROUP BY 1, 2)
SELECT e.*, (st.sigma > 1e-9 * st.mu AND e.euclideanDistanceFromCenter > st.mu + 3.5 * st.sigma) AS is_outlier
FROM e JOIN st USING (dataset, clusterId)"""

ELBOW_SWEEP_K_SQL = with_ctes(
    CURRENT_POINTS_CTE, BOUNDS_CTE, _SCALED_CURRENT,
    "ks(k) AS (VALUES (2), (4), (8), (16), (32))",
    "multi AS (SELECT s.*, ks.k AS run, ks.k AS k FROM scaled s CROSS JOIN ks)",
    deterministic_kmeans_ctes("multi", "point_id")) + """
SELECT dataset, run::INTEGER AS k, sum(d2) AS cost, count(DISTINCT clusterId) AS n_used
FROM a_final GROUP BY dataset, run"""
