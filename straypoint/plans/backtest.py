"""How long a fitted model holds: each month's new points against a fit on all points before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import criteria
from ..functions.geometry import minmax_unscaled
from ..functions.timeparts import utc_date
from ..operators import scaling, scoring
from ..operators.kmeans import assign_fitted
from ..session import broadcast_if_small, materialize
from ..sources.points import POINT_COLUMNS, current_version, finite_points
from ..sources.registry import detection_settings, keep_datasets
from .common import table
from .fitting import scaled_fit_input, seeded_fit


def _month_number(ts: str) -> Column:
    """Months since year 0 of a timestamp, by the UTC calendar."""
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def monthly_versions(points: DataFrame) -> DataFrame:
    """The version of every point at the end of each month in which it was loaded.

    ``month`` is the month's number, ``until`` that of the next load (null for the
    last version) and ``is_new`` marks the month of the first load.  Loads are
    merged per point and month before the window, so a point has a row per month at most.
    """
    last = (points.groupBy("point_id", _month_number("loaded_at").alias("month")).agg(current_version().alias("version"))
            .select("point_id", "month", *[F.col(f"version.{c}").alias(c) for c in POINT_COLUMNS]))
    loads = Window.partitionBy("point_id").orderBy("month")
    return (last.withColumn("until", F.lead("month").over(loads))
            .withColumn("is_new", F.lag("month").over(loads).isNull()))


def _scored(points: DataFrame) -> DataFrame:
    return scoring.with_center_distance(points.withColumns({
        "xClusterCenter": minmax_unscaled("cxs", "x_min", "x_max"),
        "yClusterCenter": minmax_unscaled("cys", "y_min", "y_max")}))


def backtest_detection_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered dataset and month: flags among the points known before, and among the month's new ones."""
    settings = detection_settings(table(spark, tables_dir, "datasets"))
    versions = materialize(monthly_versions(table(spark, tables_dir, "points")), "versions")
    end = versions.agg(F.max("month")).first()[0]
    usable = keep_datasets(finite_points(versions), settings)
    # A dataset's state at the start of a month is a run of its own, named by both.
    run_name = F.concat_ws(" ", F.col("month").cast("string"), F.col("name"))
    columns = [run_name.alias("dataset"), "name", "month", "point_id", "x", "y"]
    tests = materialize(usable.where("is_new").withColumnRenamed("dataset", "name").select(*columns), "test-points")
    known = (usable.withColumnRenamed("dataset", "name").where(F.col("month") < F.coalesce("until", F.lit(end)))
             .withColumn("month", F.explode(F.sequence(F.col("month") + 1, F.coalesce("until", F.lit(end)))))
             .select(*columns))
    # Months without new points need no fit.
    known = known.join(broadcast_if_small(tests.select("dataset").distinct()), "dataset", "left_semi")
    train = scaled_fit_input(known, "point_id", extra=("name", "month"))
    runs = (train.select("dataset", "name").distinct().join(settings.withColumnRenamed("dataset", "name"), "name")
            .select("dataset", F.lit(0).alias("run"), "k", "seed"))
    fit = seeded_fit(train, materialize(runs, "runs"))

    fitted = materialize(_scored(fit.assigned), "assigned")
    stats = (scoring.cluster_distance_stats(fitted).drop("n_points").join(fitted.select("dataset", "name").distinct(), "dataset")
             .join(settings.select(F.col("dataset").alias("name"), "a"), "name").drop("name"))
    bounds = fitted.select("dataset", *scaling.BOUND_COLUMNS).distinct()
    new = _scored(assign_fitted(scaling.scale_columns(scaling.with_bounds(tests, bounds)), fit))
    outside = (F.col("x") < F.col("x_min")) | (F.col("x") > F.col("x_max")) | (F.col("y") < F.col("y_min")) | (F.col("y") > F.col("y_max"))
    both = (fitted.select("dataset", "name", "month", "clusterId", scoring.DISTANCE, F.lit(False).alias("is_test"), F.lit(False).alias("outside"))
            .unionByName(new.select("dataset", "name", "month", "clusterId", scoring.DISTANCE, F.lit(True).alias("is_test"),
                                    outside.alias("outside"))))
    flagged = both.join(broadcast_if_small(stats), ["dataset", "clusterId"]).withColumn(
        "flag", criteria.is_outlier(scoring.DISTANCE, "mu", "sigma", "a"))
    return (flagged.groupBy("name", "month")
            .agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"),
                 F.count_if(~F.col("is_test") & F.col("flag")).alias("train_flagged"),
                 F.count_if(F.col("is_test") & F.col("flag")).alias("test_flagged"), F.count_if("outside").alias("test_outside"))
            .select(F.col("name").alias("dataset"),
                    F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
                    "n_train", "n_test", "train_flagged", "test_flagged", "test_outside"))
