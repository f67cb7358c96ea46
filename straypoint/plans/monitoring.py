"""Model-health checks for the over-clustering detector.

* ``axis_dominance``: distances are measured in original units, so the axis
  with the wider range dominates every score.  This job shows, per dataset,
  how lopsided the two ranges are.
* ``refit_center_shift``: how far the latest published centers lie from a
  fresh seeded fit on the current points -- a published model whose centers
  moved far should be republished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import squared_distance
from ..operators import scaling
from ..session import broadcast_if_small
from ..sources.centers import latest_centers
from .common import BOUNDS_CTE, CURRENT_POINTS_CTE, current_point_table, table, with_ctes
from .fitting import centers_in_units, registered_points, registry_runs, scaled_fit_input, seeded_fit


def axis_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: both coordinate ranges, their ratio (wider over narrower)
    and the dominant axis (``x``, ``y`` or ``equal``)."""
    b = scaling.minmax_bounds(current_point_table(spark, tables_dir))
    xr = F.col("x_max") - F.col("x_min")
    yr = F.col("y_max") - F.col("y_min")
    return b.select(
        "dataset", "n_points", xr.alias("x_range"), yr.alias("y_range"),
        F.when(F.least(xr, yr) > 0, F.greatest(xr, yr) / F.least(xr, yr)).alias("range_ratio"),
        F.when(xr > yr, "x").when(yr > xr, "y").otherwise("equal").alias("dominant_axis"))


def refit_center_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered dataset with a published set: the original-unit distance
    from each latest published center to the nearest center of a fresh seeded
    fit, summarised as mean and max, with both center counts."""
    pts = scaled_fit_input(registered_points(spark, tables_dir), "point_id")
    fit = seeded_fit(pts, registry_runs(spark, tables_dir))
    refit = broadcast_if_small(
        centers_in_units(fit, pts).groupBy("dataset")
        .agg(F.collect_list(F.struct("x", "y")).alias("_refit")), weight="_refit")
    published = latest_centers(table(spark, tables_dir, "center_sets"))
    shift = F.sqrt(F.array_min(F.transform(
        "_refit", lambda c: squared_distance("x", "y", c["x"], c["y"]))))
    return (published.join(refit, "dataset").withColumn("shift", shift)
            .groupBy("dataset", "set_id")
            .agg(F.count(F.lit(1)).alias("n_published"), F.first(F.size("_refit")).alias("n_refit"),
                 F.avg("shift").alias("mean_shift"), F.max("shift").alias("max_shift"))
            .withColumn("n_refit", F.col("n_refit").cast("long")))


AXIS_DOMINANCE_SQL = with_ctes(CURRENT_POINTS_CTE, BOUNDS_CTE) + """
SELECT dataset, n_points, x_max - x_min AS x_range, y_max - y_min AS y_range,
       CASE WHEN least(x_max - x_min, y_max - y_min) > 0
            THEN greatest(x_max - x_min, y_max - y_min) / least(x_max - x_min, y_max - y_min) END AS range_ratio,
       CASE WHEN x_max - x_min > y_max - y_min THEN 'x' WHEN y_max - y_min > x_max - x_min THEN 'y'
            ELSE 'equal' END AS dominant_axis
FROM bounds"""
