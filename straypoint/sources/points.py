"""Typed points: choosing the current version of each point.

A point can be loaded several times, unchanged or corrected.  Its current
row has the greatest ``loaded_at``; among rows sharing it, the least ``x``,
then the least ``y``, with nulls last and NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import is_finite

POINT_COLUMNS = ("dataset", "x", "y", "observed_at", "loaded_at", "device")


def _version_order() -> list:
    # Ascending order in which the first row is the current one.  Struct
    # comparison puts null fields first, so explicit null flags push nulls
    # last; Spark orders NaN above all numbers.  The remaining columns only
    # break ties between rows equal on loaded_at, x and y.
    return [
        (-F.unix_micros("loaded_at")).alias("k_loaded"),
        F.col("x").isNull().alias("k_x_null"), F.col("x").alias("k_x"),
        F.col("y").isNull().alias("k_y_null"), F.col("y").alias("k_y"),
        F.col("dataset").alias("k_dataset"),
        F.col("observed_at").alias("k_observed"),
        F.col("device").alias("k_device"),
    ]


def current_version() -> Column:
    """Aggregate: the current one of a group's rows, as a struct with ``POINT_COLUMNS``."""
    return F.min(F.struct(*_version_order(), *[F.col(c) for c in POINT_COLUMNS]))


def upsert_current(points: DataFrame) -> DataFrame:
    """One row per ``point_id``: its current row plus load statistics.

    Columns: ``point_id``, the point columns of the current row, ``n_loads``
    (all rows of the point, exact copies included) and ``first_loaded_at``.
    A grouped aggregate with map-side combine, so a point loaded very often
    is collapsed inside each task before the shuffle.  The result depends
    only on the set of rows, not on their order or batching.
    """
    return (points.groupBy("point_id")
            .agg(current_version().alias("_cur"),
                 F.count(F.lit(1)).alias("n_loads"),
                 F.min("loaded_at").alias("first_loaded_at"))
            .select("point_id", *[F.col(f"_cur.{c}").alias(c) for c in POINT_COLUMNS],
                    "n_loads", "first_loaded_at"))


def current_points(points: DataFrame) -> DataFrame:
    """The current row of every point, with the point columns only."""
    return upsert_current(points).select("point_id", *POINT_COLUMNS)


def current_coordinates(points: DataFrame) -> DataFrame:
    """Only ``dataset``, ``x`` and ``y`` of every point's current row.

    Rows that are equal in what decides up to the dataset are equal in these columns,
    so no others are sorted and shuffled.
    """
    order = _version_order()[:6]
    return (points.groupBy("point_id").agg(F.min(F.struct(*order)).alias("_cur"))
            .select("point_id", *[F.col(f"_cur.k_{c}").alias(c) for c in ("dataset", "x", "y")]))


def finite_points(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Rows whose coordinates are both non-null and finite.

    Sentinel readings such as -9999 or 1e12 are ordinary numbers and stay.
    """
    return df.filter(is_finite(F.col(x)) & is_finite(F.col(y)))


def current_finite_points(points: DataFrame) -> DataFrame:
    """Current rows with finite coordinates: the input of every point job."""
    return finite_points(current_points(points))
