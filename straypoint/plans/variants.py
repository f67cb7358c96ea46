"""Fit variants: several seeds at once, and fitting on a sample.

A seeded fit is repeatable but still depends on its seed.  These jobs fit
every registered dataset under several seeds in the same passes over the
data (each ``(dataset, seed)`` is one run of the shared k-means loop), to
keep the best fit or to measure how much the flags depend on the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import criteria
from ..operators import kmeans, scoring
from ..session import broadcast_if_small, materialize
from ..sources.registry import detection_settings
from .common import table
from .fitting import registered_points, scaled_fit_input, score_fit, seeded_fit

SEEDS = 3
FIT_POINTS_PER_CENTER = 10


def seed_runs(spark: SparkSession, tables_dir: str, n_seeds: int = SEEDS) -> DataFrame:
    """Runs ``0 .. n_seeds-1`` per registered dataset, with seeds ``seed + run``."""
    settings = detection_settings(table(spark, tables_dir, "datasets"))
    run = F.explode(F.sequence(F.lit(0), F.lit(n_seeds - 1)))
    return (settings.select("dataset", "k", "seed", run.alias("run"))
            .select("dataset", "run", "k", (F.col("seed") + F.col("run")).alias("seed")))


def _fit_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    settings = broadcast_if_small(detection_settings(table(spark, tables_dir, "datasets"))
                                  .select("dataset", "a"))
    pts = registered_points(spark, tables_dir).join(settings, "dataset")
    return scaled_fit_input(pts, "point_id", extra=("a",), written=True)


def kmeans_fit_best_of_seeds(spark: SparkSession, tables_dir: str,
                             n_seeds: int = SEEDS) -> DataFrame:
    """Per registered dataset, the lowest-cost of ``n_seeds`` seeded fits.

    Columns: ``dataset, seed, cost, clusterId, xScaled, yScaled, n_points``.
    Ties in cost go to the lower run.
    """
    # Costs need no more than the scaled places, which every seed takes through its own assignment.
    pts = _fit_input(spark, tables_dir).select("dataset", "xScaled", "yScaled")
    runs = seed_runs(spark, tables_dir, n_seeds)
    fit = seeded_fit(pts, runs)
    costs = kmeans.cost(fit)
    best = (costs.groupBy("dataset").agg(F.min(F.struct("cost", "run")).alias("b"))
            .select("dataset", F.col("b.run").alias("run"), F.col("b.cost").alias("cost")))
    seeds = runs.select("dataset", "run", "seed")
    return (fit.centers.join(best, ["dataset", "run"]).join(seeds, ["dataset", "run"])
            .select("dataset", "seed", "cost", "clusterId", F.col("xs").alias("xScaled"),
                    F.col("ys").alias("yScaled"), "n_points"))


def outlier_stability_across_seeds(spark: SparkSession, tables_dir: str,
                                   n_seeds: int = SEEDS) -> DataFrame:
    """Per registered dataset, how stable the outlier flags are across seeds.

    ``n_ever`` points are flagged by at least one seed, ``n_always`` by all;
    ``stability = n_always / n_ever`` (null when nothing is ever flagged).
    """
    pts = _fit_input(spark, tables_dir)
    fit = seeded_fit(pts, seed_runs(spark, tables_dir, n_seeds))
    scored = score_fit(fit, "a")
    per_point = (scored.groupBy("dataset", "point_id")
                 .agg(F.count(F.when(F.col("is_outlier"), 1)).alias("n_flagged")))
    return (per_point.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.count(F.when(F.col("n_flagged") > 0, 1)).alias("n_ever"),
                 F.count(F.when(F.col("n_flagged") == n_seeds, 1)).alias("n_always"))
            .withColumn("n_seeds", F.lit(n_seeds))
            .withColumn("stability", F.when(F.col("n_ever") > 0,
                                             F.col("n_always") / F.col("n_ever")))
            .select("dataset", "n_seeds", "n_points", "n_ever", "n_always", "stability"))


def kmeans_fit_sampled(spark: SparkSession, tables_dir: str,
                       points_per_center: int = FIT_POINTS_PER_CENTER,
                       sample_seed: int = 7) -> DataFrame:
    """Fit on a uniform sample of each large dataset, then score every point.

    A dataset with more than ``points_per_center * k`` points is sampled
    down to about that many (a seeded hash of the point id decides, so the
    sample is repeatable); smaller datasets are fitted whole.  Every point is
    then assigned to the fitted centers and scored.
    """
    pts = _fit_input(spark, tables_dir)
    settings = detection_settings(table(spark, tables_dir, "datasets")).select("dataset", "k", "seed")
    sizes = pts.groupBy("dataset").agg(F.count(F.lit(1)).alias("_n"))
    share = broadcast_if_small(sizes.join(settings, "dataset").select(
        "dataset", F.least(F.lit(1.0), F.lit(float(points_per_center)) * F.col("k") / F.col("_n"))
        .alias("_share")))
    u = (F.abs(F.xxhash64(F.lit(sample_seed), F.col("point_id")) % F.lit(1_000_000))
         / F.lit(1_000_000.0))
    sample = materialize(pts.join(share, "dataset").filter(u < F.col("_share")).drop("_share"))
    runs = settings.select("dataset", F.lit(0).alias("run"), "k", "seed")
    fit = seeded_fit(sample, runs)
    everyone = kmeans.Fit(fit.centers, kmeans.assign_fitted(pts, fit), fit.iterations)
    in_sample = sample.select("point_id", F.lit(True).alias("in_fit"))
    return (score_fit(everyone, "a").join(in_sample, "point_id", "left")
            .select("dataset", "point_id", "clusterId", "xClusterCenter", "yClusterCenter",
                    scoring.DISTANCE, "is_outlier",
                    F.coalesce("in_fit", F.lit(False)).alias("in_fit_sample")))
