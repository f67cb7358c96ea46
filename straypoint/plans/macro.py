"""Recovering the real clusters from the many small ones.

Detection over-clusters on purpose; the few real clusters are recovered by
linking centers of a dataset's latest set that lie close together and taking
connected components.  Two centers link when their scaled distance is at
most ``link_factor`` times the median nearest-neighbour distance between the
set's centers.  Neighbour lists are evaluated per center against its
dataset's center array (no center pairs are materialised), and components are
found by min-label propagation over the link table, one small job per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import minmax_scaled, squared_distance
from ..operators import scaling
from ..session import broadcast_if_small, materialize
from ..sources.centers import latest_centers
from .common import current_point_table, table
from .published import assigned_points

LINK_FACTOR = 2.0


def center_components(centers: DataFrame, link_factor: float = LINK_FACTOR) -> DataFrame:
    """Connected components of linked centers: ``dataset, clusterId, macroClusterId``.

    ``centers`` has ``dataset, clusterId, xs, ys`` (scaled).  The component id
    is the least cluster id in the component.
    """
    arrays = broadcast_if_small(
        centers.groupBy("dataset").agg(F.collect_list(F.struct("clusterId", "xs", "ys")).alias("_all")),
        weight="_all")
    c = centers.join(arrays, "dataset")
    others = F.filter("_all", lambda o: o["clusterId"] != F.col("clusterId"))
    c = c.withColumn("_nn", F.sqrt(F.array_min(F.transform(
        others, lambda o: squared_distance("xs", "ys", o["xs"], o["ys"])))))
    eps = broadcast_if_small(c.groupBy("dataset").agg(
        (F.lit(link_factor) * F.percentile(F.col("_nn"), 0.5)).alias("_eps")))
    c = c.join(eps, "dataset")
    near = F.filter(others, lambda o: F.sqrt(squared_distance("xs", "ys", o["xs"], o["ys"])) <= F.col("_eps"))
    edges = materialize(c.select("dataset", F.col("clusterId").alias("src"),
                                 F.explode(near).alias("o"))
                        .select("dataset", "src", F.col("o.clusterId").alias("dst")))
    labels = materialize(centers.select("dataset", "clusterId", F.col("clusterId").alias("label")))
    while True:
        via = (edges.join(labels.withColumnRenamed("clusterId", "dst"), ["dataset", "dst"])
               .groupBy("dataset", F.col("src").alias("clusterId"))
               .agg(F.min("label").alias("_l")))
        new = materialize(labels.join(via, ["dataset", "clusterId"], "left")
                          .select("dataset", "clusterId",
                                  F.least("label", F.coalesce("_l", "label")).alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "_old"), ["dataset", "clusterId"]) \
            .filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if not changed:
            break
    return labels.withColumnRenamed("label", "macroClusterId")


def recover_macro_clusters(spark: SparkSession, tables_dir: str,
                           link_factor: float = LINK_FACTOR) -> DataFrame:
    """Each current point with its small cluster and its recovered real cluster."""
    pts = current_point_table(spark, tables_dir)
    bounds = broadcast_if_small(scaling.minmax_bounds(pts))
    centers = (latest_centers(table(spark, tables_dir, "center_sets")).join(bounds, "dataset")
               .select("dataset", "clusterId", minmax_scaled("x", "x_min", "x_max").alias("xs"),
                       minmax_scaled("y", "y_min", "y_max").alias("ys")))
    comps = broadcast_if_small(center_components(centers, link_factor))
    return (assigned_points(spark, tables_dir).join(comps, ["dataset", "clusterId"])
            .select("dataset", "point_id", "clusterId", "macroClusterId"))
