"""Per-dataset min-max scaling state and the scale / unscale maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import minmax_scaled, minmax_unscaled
from ..session import broadcast_if_small

BOUND_COLUMNS = ("x_min", "x_max", "y_min", "y_max")


def minmax_bounds(points: DataFrame, by: str = "dataset") -> DataFrame:
    """Min and max of ``x`` and ``y`` and the point count per group.

    One aggregate computes all four bounds in one pass, with map-side partial
    aggregation, so only one small row per group and task is shuffled.
    """
    return points.groupBy(by).agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"),
        F.count(F.lit(1)).alias("n_points"))


def with_bounds(points: DataFrame, bounds: DataFrame, by: str = "dataset") -> DataFrame:
    """Attach each row's group bounds (inner join; the bounds table is broadcast
    when its measured size allows)."""
    b = broadcast_if_small(bounds.select(by, *BOUND_COLUMNS))
    return points.join(b, by, "inner")


def scale_columns(df: DataFrame, x: str = "x", y: str = "y",
                  xs: str = "xScaled", ys: str = "yScaled") -> DataFrame:
    """Add scaled coordinates from bound columns already on the rows."""
    return df.withColumns({
        xs: minmax_scaled(x, "x_min", "x_max"),
        ys: minmax_scaled(y, "y_min", "y_max"),
    })


def unscale_columns(df: DataFrame, xs: str = "xScaled", ys: str = "yScaled",
                    x: str = "xOriginal", y: str = "yOriginal") -> DataFrame:
    """Add original-unit coordinates from scaled ones and bound columns."""
    return df.withColumns({
        x: minmax_unscaled(xs, "x_min", "x_max"),
        y: minmax_unscaled(ys, "y_min", "y_max"),
    })


def minmax_scale(points: DataFrame, bounds: DataFrame | None = None,
                 by: str = "dataset") -> DataFrame:
    """Scale every point to [0, 1] per group; constant axes scale to 0.0."""
    if bounds is None:
        bounds = minmax_bounds(points, by)
    return scale_columns(with_bounds(points, bounds, by)).drop(*BOUND_COLUMNS)


def assemble_features(df: DataFrame, xs: str = "xScaled", ys: str = "yScaled",
                      out: str = "features") -> DataFrame:
    """Pack the scaled coordinates into one ``array<double>`` feature column."""
    return df.withColumn(out, F.array(F.col(xs), F.col(ys)))
