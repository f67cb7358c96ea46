"""Center models and nearest-center assignment.

A *center model* holds, per dataset, its scaling bounds and an array of its
centers, each with scaled (``xs``, ``ys``) and original (``x``, ``y``)
coordinates.  Points are assigned by joining the model on ``dataset`` and
evaluating ``nearest_center`` per row.  The model has one row per dataset and
its size is measured before it is broadcast, so the points are never shuffled
or multiplied by the number of centers.

``center_grid`` indexes a model: it cuts each dataset's unit square into about
as many cells as there are centers and lists, for every cell, the few centers
that can be nearest to a point in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import criteria
from ..functions.geometry import euclidean, minmax_scaled, minmax_unscaled, nearest_center
from ..session import broadcast_if_small
from .scaling import BOUND_COLUMNS, scale_columns


#: Scaled coordinates of a center, and the cell number along the same axis.
AXES = (("xs", "cell_x"), ("ys", "cell_y"))


def center_model(centers: DataFrame, bounds: DataFrame, keys=("dataset",),
                 scaled: bool = False) -> DataFrame:
    """Build the per-dataset model from centers and bounds.

    ``centers`` has ``keys``, ``clusterId`` and either original ``x``, ``y``
    (``scaled=False``; scaled with the dataset's bounds, even when that puts
    them outside [0, 1]) or scaled ``xs``, ``ys`` (``scaled=True``; unscaled
    with the bounds).  Extra columns functionally dependent on the keys, such
    as ``set_id``, can be part of ``keys``.  Datasets without bounds are
    dropped.
    """
    keys = list(keys)
    b = bounds.select("dataset", *BOUND_COLUMNS)
    c = centers.join(b, "dataset", "inner")
    if scaled:
        c = c.withColumns({"x": minmax_unscaled("xs", "x_min", "x_max"),
                           "y": minmax_unscaled("ys", "y_min", "y_max")})
    else:
        c = c.withColumns({"xs": minmax_scaled("x", "x_min", "x_max"),
                           "ys": minmax_scaled("y", "y_min", "y_max")})
    return (c.groupBy(*keys, *BOUND_COLUMNS)
            .agg(F.array_sort(F.collect_list(
                F.struct("clusterId", "xs", "ys", "x", "y"))).alias("centers")))


def center_grid(model: DataFrame) -> DataFrame:
    """The model with one row per cell, keyed by ``cell_x`` and ``cell_y``, whose ``centers`` are
    those that may be nearest to a point of the cell, in id order."""
    cells = (model.withColumn("side", grid_side("centers"))
             .withColumn("cell_x", F.explode(F.sequence(F.lit(0), F.col("side") - 1)))
             .withColumn("cell_y", F.explode(F.sequence(F.lit(0), F.col("side") - 1))))

    def farthest(c: Column) -> Column:
        x, y = (F.greatest(F.abs(c[axis] - F.col(cell) / F.col("side")), F.abs(c[axis] - (F.col(cell) + 1) / F.col("side")))
                for axis, cell in AXES)
        return x * x + y * y

    def nearest(c: Column) -> Column:
        x, y = (F.greatest(F.col(cell) / F.col("side") - c[axis], c[axis] - (F.col(cell) + 1) / F.col("side"), F.lit(0.0))
                for axis, cell in AXES)
        return x * x + y * y

    # Whatever lies farther than the nearest center can at most be is out; the margin covers rounding.
    reach = F.sqrt(F.array_min(F.transform("centers", farthest))) + F.lit(1e-12)
    return (cells.withColumn("reach", reach)
            .withColumn("centers", F.filter("centers", lambda c: nearest(c) <= F.col("reach") * F.col("reach") * (1 + 1e-12)))
            .drop("reach", "side"))


def grid_side(centers: str) -> Column:
    """Cells along one axis."""
    return F.ceil(F.sqrt(F.size(centers))).cast("int")


def assign_to_model(points: DataFrame, model: DataFrame,
                    broadcast_model: bool = True) -> DataFrame:
    """Scale points with the model's bounds and label each with its nearest center.

    The points must lie within the bounds, so that each has a cell of the grid.

    Adds ``xScaled``, ``yScaled``, ``clusterId``, ``xClusterCenter``,
    ``yClusterCenter`` (original units) and ``d2``, the squared scaled
    distance.  Points of datasets missing from the model are dropped.  Model
    columns other than the keys and ``centers`` (such as ``set_id``) are kept.
    """
    grid, sides = center_grid(model), model.select("dataset", *BOUND_COLUMNS, grid_side("centers").alias("side"))
    if broadcast_model:
        grid, sides = broadcast_if_small(grid, weight="centers"), broadcast_if_small(sides)
    scaled = scale_columns(points.join(sides, "dataset", "inner")).drop(*BOUND_COLUMNS)
    cells = [F.least(F.floor(F.col(c) * F.col("side")), F.col("side") - 1).cast("int").alias(cell)
             for c, cell in (("xScaled", "cell_x"), ("yScaled", "cell_y"))]
    joined = scaled.select(*[c for c in scaled.columns if c != "side"], *cells).join(grid, ["dataset", "cell_x", "cell_y"])
    near = nearest_center("xScaled", "yScaled", "centers")
    return (joined.withColumn("_near", near)
            .withColumns({
                "clusterId": F.col("_near.clusterId"),
                "xClusterCenter": F.col("_near.x"),
                "yClusterCenter": F.col("_near.y"),
                "d2": F.col("_near.d2"),
            })
            .drop("_near", "centers", "cell_x", "cell_y", *BOUND_COLUMNS))


def model_with_stats(centers: DataFrame, bounds: DataFrame, stats: DataFrame) -> DataFrame:
    """Per-dataset model whose centers also carry their cluster's ``mu`` and ``sigma``."""
    b = bounds.select("dataset", *BOUND_COLUMNS)
    c = (centers.join(b, "dataset", "inner")
         .withColumns({"xs": minmax_scaled("x", "x_min", "x_max"),
                       "ys": minmax_scaled("y", "y_min", "y_max")})
         .join(stats, ["dataset", "clusterId"], "left"))
    return (c.groupBy("dataset", "set_id", *BOUND_COLUMNS)
            .agg(F.array_sort(F.collect_list(
                F.struct("clusterId", "xs", "ys", "x", "y", "mu", "sigma"))).alias("centers")))


def score_with_model(points: DataFrame, model: DataFrame) -> DataFrame:
    """Score rows against a frozen ``model_with_stats`` model (with column ``a``).

    Rows are scaled with the model's bounds (values may leave [0, 1]), join
    their nearest model center in scaled space (ties to the lower id), and are
    flagged with that cluster's model ``mu`` and ``sigma``.  Works on batch
    and streaming DataFrames alike (a stream-static join).
    """
    joined = scale_columns(points.join(model, "dataset", "inner"))
    near = nearest_center("xScaled", "yScaled", "centers", carry=("x", "y", "mu", "sigma"))
    d = (joined.withColumn("_near", near)
         .withColumns({"clusterId": F.col("_near.clusterId"),
                       "xClusterCenter": F.col("_near.x"), "yClusterCenter": F.col("_near.y"),
                       "mu": F.col("_near.mu"), "sigma": F.col("_near.sigma")}))
    d = d.withColumn("euclideanDistanceFromCenter",
                     euclidean("x", "y", "xClusterCenter", "yClusterCenter"))
    flag = criteria.is_outlier("euclideanDistanceFromCenter", "mu", "sigma", "a")
    return (d.withColumn("is_outlier", F.coalesce(flag, F.lit(False)))
            .drop("_near", "centers", *BOUND_COLUMNS))
