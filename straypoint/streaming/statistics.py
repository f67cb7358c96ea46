"""Cluster statistics that follow the loads of points.

A load reads its own rows only.  The state store keeps the current version of
every point with its cluster and distance, in small groups of points that are
updated together; when a later version arrives, the earlier one is taken out of
its cluster and the new one added to its own.  Every
micro-batch writes these changes as sums per cluster, and the sums of all
micro-batches give the statistics.  Sums are exact integers, so taking a far
reading out again leaves no trace, and the result equals a full recount.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.criteria import threshold
from ..functions.geometry import euclidean, nearest_center
from ..functions.parsing import is_finite
from ..operators import scaling
from ..operators.assignment import center_model
from ..plans.common import CURRENT_POINTS_CTE, LATEST_CENTERS_CTE, table, with_ctes
from ..session import broadcast_if_small, scratch_path
from ..sources.centers import latest_centers, latest_set_ids
from ..sources.points import POINT_COLUMNS, current_version, finite_points
from ..sources.registry import with_multiplier
from ..sources.tables import table_path
from .runner import read_batches, read_landed, run, write_batch

#: Sums are kept in units of 2**-93, in parts of 31 bits; values reach up to 2**93.
UNIT_BITS, PART_BITS, PARTS = 93, 31, 6
SUMS = ["n", *[f"{name}{i}" for name in ("sum", "squares") for i in range(PARTS)]]
#: Points are kept in so many groups; a load rewrites those it touches.
GROUPS = 1 << 14
VERSION = {"point_id": "long", "loaded": "long", "x": "double", "y": "double", "dataset": "string", "clusterId": "int",
           "distance": "double"}
TYPES = {name: {"long": "int64", "double": "float64", "string": "object", "int": "Int32"}[kind] for name, kind in VERSION.items()}
STATE = ", ".join(f"{name} array<{kind}>" for name, kind in VERSION.items())


def model_at_fit(points: DataFrame, center_sets: DataFrame) -> DataFrame:
    """Each dataset's latest center set, scaled by the bounds of the points that were current when it was fitted."""
    loads = Window.partitionBy("point_id").orderBy("loaded_at")
    versions = (points.groupBy("point_id", F.col("loaded_at").alias("_loaded")).agg(current_version().alias("v"))
                .select("point_id", *[F.col(f"v.{c}").alias(c) for c in POINT_COLUMNS])
                .withColumn("until", F.lead("loaded_at").over(loads)))
    fits = broadcast_if_small(latest_set_ids(center_sets).select("dataset", "fitted_at"))
    then = finite_points(versions).join(fits, "dataset").where(
        (F.col("loaded_at") <= F.col("fitted_at")) & (F.col("until").isNull() | (F.col("until") > F.col("fitted_at"))))
    return center_model(latest_centers(center_sets), scaling.minmax_bounds(then), keys=("dataset", "set_id"))


def _current(versions: pd.DataFrame) -> pd.DataFrame:
    """The current version of each point: latest load, then least x, y and dataset, with missing values last."""
    names = pd.factorize(versions["dataset"], sort=True)[0]
    keys = [np.where(names < 0, len(names), names), versions["y"], versions["x"], -versions["loaded"], versions["point_id"]]
    versions = versions.iloc[np.lexsort(keys)]
    return versions[~versions["point_id"].duplicated()]


def _replace(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new rows of a group of points change: earlier versions with ``n`` -1, current ones with 1."""
    old = pd.DataFrame(dict(zip(VERSION, state.get)) if state.exists else {name: [] for name in VERSION}).astype(TYPES)
    new = old
    for batch in batches:
        new = _current(pd.concat([new, batch[list(VERSION)].astype(TYPES)], ignore_index=True))
    state.update(tuple([None if v is None or v is pd.NA or v != v else v for v in new[name].tolist()] for name in VERSION))
    changes = pd.concat([old.assign(n=-1), new.assign(n=1)], ignore_index=True)
    # A version that stays cancels itself out.
    changes = changes[changes["clusterId"].notna() & ~changes.duplicated(list(VERSION), keep=False)]
    yield changes[["dataset", "clusterId", "distance", "n"]]


def _parts(values: np.ndarray) -> list[np.ndarray]:
    values, parts = values * 2.0 ** -UNIT_BITS, []
    for _ in range(PARTS):
        values = values * 2.0 ** PART_BITS
        parts.append(np.floor(values).astype(np.int64))
        values = values - parts[-1]
    return parts


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        distance, n = batch["distance"].to_numpy(dtype=np.float64), batch["n"].to_numpy(dtype=np.int64)
        # Halves of a distance have so few bits that their products are not rounded, but for the last, tiny one.
        high = distance.astype(np.float32).astype(np.float64)
        low = np.abs(distance - high)
        sign = np.where(distance >= high, 1, -1)
        squares = [a + sign * b + c for a, b, c in zip(_parts(high * high), _parts(2 * high * low), _parts(low * low))]
        columns = dict(zip(SUMS, [n, *[n * part for part in (*_parts(distance), *squares)]]))
        yield pd.DataFrame(columns).groupby([batch["dataset"].to_numpy(), batch["clusterId"].to_numpy()]).sum().rename_axis(
            ["dataset", "clusterId"]).reset_index()


def start_cluster_stats(spark: SparkSession, points_path: str, model: DataFrame, out_dir: str, once: bool = True,
                        max_files: int | None = None):
    """Follow the loads at ``points_path``; writes the changed sums of every micro-batch to ``changes/``."""
    rows = read_landed(spark, points_path, max_files).join(broadcast_if_small(model, weight="centers"), "dataset", "left")
    near = F.when(is_finite(F.col("x")) & is_finite(F.col("y")), nearest_center("xScaled", "yScaled", "centers"))
    versions = scaling.scale_columns(rows).withColumn("near", near).select(
        "point_id", F.unix_micros("loaded_at").alias("loaded"), "x", "y", "dataset", F.col("near.clusterId").alias("clusterId"),
        euclidean("x", "y", "near.x", "near.y").alias("distance"))

    # Rows without an id count as one point, in a group of its own.
    group = F.when(F.col("point_id").isNull(), -1).otherwise(F.pmod(F.xxhash64("point_id"), F.lit(GROUPS)))
    grouped = versions.withColumn("group", group).withColumn("point_id", F.coalesce("point_id", F.lit(0)).cast("long"))
    changes = grouped.groupBy("group").applyInPandasWithState(
        _replace, "dataset string, clusterId int, distance double, n int", STATE, "append", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        partial = batch.mapInPandas(_summed, "dataset string, clusterId int, " + ", ".join(f"{c} long" for c in SUMS))
        write_batch(_total(partial), f"{out_dir}/changes", batch_id)

    return run(changes.writeStream.outputMode("append").foreachBatch(publish), f"{out_dir}/_checkpoint/statistics", once)


def _total(sums: DataFrame) -> DataFrame:
    return sums.groupBy("dataset", "clusterId").agg(*[F.sum(F.col(c).cast("decimal(28,0)")).cast("decimal(28,0)").alias(c) for c in SUMS])


def _statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def whole(row: dict, name: str) -> int:
        total = 0
        for i in range(PARTS):
            total = (total << PART_BITS) + int(row[f"{name}{i}"])
        return total

    for batch in batches:
        rows = []
        for row in batch.to_dict("records"):
            n, total, squares = int(row["n"]), whole(row, "sum"), whole(row, "squares")
            spread = max(0, (n * squares << UNIT_BITS) - total * total)
            rows.append((row["dataset"], row["clusterId"], n, total / (n << UNIT_BITS), sqrt(spread / (n * n << 2 * UNIT_BITS))))
        yield pd.DataFrame(rows, columns=["dataset", "clusterId", "n_points", "mu", "sigma"])


def cluster_stats_table(spark: SparkSession, out_dir: str, model: DataFrame, datasets: DataFrame) -> DataFrame:
    """Size, distance statistics and threshold of every cluster with points, as of the last micro-batch."""
    sums = _total(read_batches(spark, f"{out_dir}/changes")).where(F.col("n") > 0)
    stats = sums.mapInPandas(_statistics, "dataset string, clusterId int, n_points long, mu double, sigma double")
    named = with_multiplier(stats, datasets).join(broadcast_if_small(model.select("dataset", "set_id")), "dataset")
    return named.select("dataset", "set_id", "clusterId", "n_points", "mu", "sigma", threshold("mu", "sigma", "a").alias("threshold"))


def frozen_center_model(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The center model of ``out_dir``, computed and written on first use."""
    path = f"{out_dir}/center_model"
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        model_at_fit(table(spark, tables_dir, "points"), table(spark, tables_dir, "center_sets")).write.parquet(path)
        return spark.read.parquet(path)


def stream_cluster_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statistics of the published clusters, kept current while ``points`` are loaded and corrected."""
    out_dir = out_dir or scratch_path(spark, "cluster-stats")
    model = frozen_center_model(spark, tables_dir, out_dir)
    start_cluster_stats(spark, table_path(tables_dir, "points"), model, out_dir)
    return cluster_stats_table(spark, out_dir, model, table(spark, tables_dir, "datasets"))


# Reference SQL (DuckDB): a full recount.
STREAM_CLUSTER_STATS_SQL = with_ctes(CURRENT_POINTS_CTE, LATEST_CENTERS_CTE) + """,
fits AS (SELECT DISTINCT dataset, set_id, fitted_at FROM center_sets JOIN latest_sets USING (dataset, set_id)),
at_fit AS (
  SELECT f.dataset AS fit_of, p.dataset, p.x, p.y, row_number() OVER (PARTITION BY f.dataset, p.point_id
    ORDER BY p.loaded_at DESC, p.x NULLS LAST, p.y NULLS LAST, p.dataset NULLS LAST) AS rn
  FROM points p JOIN fits f ON p.loaded_at <= f.fitted_at
),
b AS (
  SELECT dataset, min(x) AS x_min, max(x) - min(x) AS x_width, min(y) AS y_min, max(y) - min(y) AS y_width
  FROM at_fit WHERE rn = 1 AND dataset = fit_of AND isfinite(x) AND isfinite(y) GROUP BY dataset
),
pairs AS (
  SELECT p.point_id, p.dataset, c.set_id, c.clusterId,
    sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS distance,
    CASE WHEN b.x_width > 0 THEN (p.x - b.x_min) / b.x_width - (c.x - b.x_min) / b.x_width ELSE 0 END AS dx,
    CASE WHEN b.y_width > 0 THEN (p.y - b.y_min) / b.y_width - (c.y - b.y_min) / b.y_width ELSE 0 END AS dy
  FROM current_points p JOIN b USING (dataset) JOIN latest_centers c USING (dataset)
),
nearest AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY dx * dx + dy * dy, clusterId) AS rn FROM pairs),
stats AS (
  SELECT dataset, set_id, clusterId, count(*) AS n_points, avg(distance) AS mu, stddev_pop(distance) AS sigma
  FROM nearest WHERE rn = 1 GROUP BY ALL
)
SELECT s.*, s.mu + coalesce(d.a, 3.5) * s.sigma AS threshold FROM stats s LEFT JOIN datasets d USING (dataset)"""
