"""Exact distance to the k-th nearest neighbour, for datasets of any size.

Different coordinates are laid along a space-filling curve and cut into pieces
of about ``PIECE`` of them.  A task searches each piece by itself.  That settles
every point around which the piece holds all of the curve that lies as near as the
neighbour found, so only points along a piece's edge need other pieces.  For them,
pieces are cut into blocks of at most ``BLOCK`` coordinates.  Blocks and groups of
blocks have bounding boxes, and each point goes down this tree only into boxes as
near as the neighbour found so far.  A dataset of any share of the rows is spread
over many tasks, and equal coordinates are looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small, materialize

PIECE, BLOCK = 32_768, 256
#: Coordinates compared at once within a piece, and points searched together.
LEAF, TOGETHER = 32, 512
#: Groups of blocks hold so many smaller ones, as a power of two.
FAN_OUT_BITS = 8
#: Squared diagonal of the unit square: no two scaled points are farther apart.
WIDEST = 2.0
#: Shifts and masks that put a 0 between the bits of a number.
SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
          (2, 0x3333333333333333), (1, 0x5555555555555555))


def _magnitude(value: str) -> Column:
    """31 bits that grow with a number in [0, 1]: its power of two, then its leading digits.

    A dataset with one huge reading has all others close to 0; they still differ here.
    """
    v = F.greatest(F.col(value), F.lit(2.0 ** -1000))
    power = F.floor(F.log2(v))
    digits = F.floor((v / F.pow(F.lit(2.0), power) - 1) * 2 ** 21)
    return (power + 1023) * 2 ** 21 + F.greatest(F.lit(0), F.least(digits, F.lit(2 ** 21 - 1)))


def _with_curve_position(coords: DataFrame) -> DataFrame:
    """Add ``curve``: the bits of both coordinates' magnitudes in turn."""
    out = coords.withColumns({"_a": _magnitude("x"), "_b": _magnitude("y")})
    for shift, mask in SPREAD:
        out = out.withColumns({c: F.col(c).bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask))
                               for c in ("_a", "_b")})
    return out.withColumn("curve", F.shiftleft("_a", 1).bitwiseOR(F.col("_b"))).drop("_a", "_b")


def _curve_position(x: np.ndarray, y: np.ndarray, margin: int) -> np.ndarray:
    """``curve`` of places whose magnitudes are moved by ``margin``, which covers differences in rounding."""
    spread = []
    for v in (x, y):
        digits, power = np.frexp(np.clip(v, 2.0 ** -1000, 1.0))
        bits = (power.astype(np.int64) + 1022) * 2 ** 21 + ((2 * digits - 1) * 2 ** 21).astype(np.int64) + margin
        for shift, mask in SPREAD:
            bits = (bits | bits << shift) & mask
        spread.append(bits)
    return spread[0] << 1 | spread[1]


def nearest_within(x: np.ndarray, y: np.ndarray, copies: np.ndarray, k: int) -> np.ndarray:
    """Squared distance from each row to the k-th nearest other among the rows given, copies
    counted; ``WIDEST`` if there are too few.  Rows near each other should stand together."""
    # More than k copies of a place change nothing.
    rows = np.repeat(np.arange(len(x)), np.minimum(copies, k + 1))
    size = max(LEAF, 3 * k)
    leaves = -(-len(rows) // size)
    places = np.full((2, leaves * size), np.inf)
    places[:, :len(rows)] = x[rows], y[rows]
    places = places.reshape(2, leaves, size)
    low = places.min(axis=2)
    high = np.where(np.isinf(places), -np.inf, places).max(axis=2)
    own = np.searchsorted(rows, np.arange(len(x))) // size
    found = np.empty(len(x))
    for start in range(0, len(x), TOGETHER):
        at = np.stack([x[start:start + TOGETHER], y[start:start + TOGETHER]])
        home = own[start:start + TOGETHER]
        best = np.full((at.shape[1], k + 1), WIDEST)

        def compare(who: np.ndarray, leaf: np.ndarray) -> None:
            dx, dy = at[:, who, None] - places[:, leaf]
            best[who] = np.partition(np.concatenate([best[who], dx * dx + dy * dy], axis=1), k, axis=1)[:, :k + 1]

        compare(np.arange(len(home)), home)
        r = np.sqrt(best[:, k]) * (1 + 1e-9)
        within = np.flatnonzero(((low <= (at + r).max(axis=1)[:, None]) & (high >= (at - r).min(axis=1)[:, None])).all(axis=0))
        dx, dy = np.maximum(np.maximum(low[:, None, within] - at[:, :, None], at[:, :, None] - high[:, None, within]), 0)
        gap = dx * dx + dy * dy
        who, leaf = np.nonzero((gap < best[:, k:]) & (within != home[:, None]))
        gap, leaf = gap[who, leaf], within[leaf]
        order = np.lexsort((gap, who))  # nearer leaves first
        who, leaf, gap = who[order], leaf[order], gap[order]
        turn = np.arange(len(who)) - np.searchsorted(who, who)
        while len(who):
            now = turn == turn.min()
            compare(who[now], leaf[now])
            left = ~now & (gap < best[who, k])
            who, leaf, gap, turn = who[left], leaf[left], gap[left], turn[left]
        found[start:start + TOGETHER] = best[:, k]
    return found


def _pieces(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[pd.DataFrame, bool, bool]]:
    """Sorted rows in pieces of one dataset, and whether the dataset is known to begin and to end there."""
    waiting, rows, begins = [], 0, False
    for batch in batches:
        for _, run in batch.groupby("dataset", sort=False):
            if waiting and waiting[0]["dataset"].iat[0] != run["dataset"].iat[0]:
                yield pd.concat(waiting), begins, True
                waiting, rows, begins = [], 0, True
            elif rows >= size:
                yield pd.concat(waiting), begins, False
                waiting, rows, begins = [], 0, False
            waiting.append(run)
            rows += len(run)
    if waiting:
        yield pd.concat(waiting), begins, False


def _blocks(coords: DataFrame, k: int) -> DataFrame:
    """Coordinates with their block and ``reach``, a bound on the squared distance asked for.
    Unless they are ``open``, it is that distance."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, block = TaskContext.get().partitionId(), 0
        for piece, begins, ends in _pieces(batches, PIECE):
            x, y, curve = (piece[c].to_numpy() for c in ("x", "y", "curve"))
            reach = nearest_within(x, y, piece["copies"].to_numpy(), k)
            # All places in a square lie between its corners on the curve.
            r = np.sqrt(reach) * (1 + 1e-9)
            before = np.zeros(len(x), dtype=bool) if begins else _curve_position(x - r, y - r, -2) <= curve[0]
            after = np.zeros(len(x), dtype=bool) if ends else _curve_position(x + r, y + r, 2) >= curve[-1]
            numbers = block + np.arange(len(x)) // BLOCK
            block = int(numbers[-1]) + 1
            yield piece.drop(columns="curve").assign(part=part, block=numbers, reach=reach, open=(before | after) & (reach > 0))

    return (_with_curve_position(coords).repartitionByRange("dataset", "curve").sortWithinPartitions("dataset", "curve")
            .mapInPandas(cut, "dataset string, x double, y double, copies long, part long, block long, "
                              "reach double, open boolean"))


def _boxes(rows: DataFrame, node: Column, x: tuple[str, str], y: tuple[str, str], size: str) -> DataFrame:
    return rows.groupBy("dataset", node.alias("node")).agg(
        F.min(x[0]).alias("left"), F.max(x[1]).alias("right"), F.min(y[0]).alias("low"), F.max(y[1]).alias("high"),
        F.sum(size).alias("size"))


def _squares(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _visits(coords: DataFrame, k: int) -> DataFrame:
    """Each open coordinate with every block that can hold one of its k nearest neighbours."""
    boxes = materialize(_boxes(coords, F.col("node"), ("x", "x"), ("y", "y"), "copies"), "blocks")
    levels = [boxes]
    while (boxes.groupBy("dataset").count().agg(F.max("count")).first()[0] or 0) > 1 << FAN_OUT_BITS:
        boxes = materialize(_boxes(boxes, F.shiftright("node", FAN_OUT_BITS), ("left", "right"), ("low", "high"), "size"),
                            "blocks")
        levels.append(boxes)
    levels[-1] = broadcast_if_small(levels[-1])

    x, y = F.col("x"), F.col("y")
    nearest = _squares(F.greatest(F.col("left") - x, x - F.col("right"), F.lit(0.0)),
                       F.greatest(F.col("low") - y, y - F.col("high"), F.lit(0.0)))
    farthest = _squares(F.greatest(F.abs(F.col("left") - x), F.abs(x - F.col("right"))),
                        F.greatest(F.abs(F.col("low") - y), F.abs(y - F.col("high"))))
    visits = coords.filter("open").select("dataset", "x", "y", "reach")
    for depth, boxes in enumerate(reversed(levels)):
        same = ["dataset"]
        if depth:  # only boxes within those met one level up
            visits = visits.withColumnRenamed("node", "above")
            boxes = boxes.withColumn("above", F.shiftright("node", FAN_OUT_BITS))
            same.append("above")
        visits = (visits.join(boxes, same).filter(nearest <= F.col("reach"))
                  # A box that holds over k points has the k-th neighbour within its far corner.
                  .withColumn("reach", F.least("reach", F.min(F.when(F.col("size") > k, farthest)).over(
                      Window.partitionBy("dataset", "x", "y"))))
                  .filter(nearest <= F.col("reach")).select("dataset", "x", "y", "reach", "node"))
    return visits


def neighbour_distances(points: DataFrame, k: int) -> DataFrame:
    """Distance from each different (dataset, x, y) to the k-th nearest other point of its dataset.

    ``x`` and ``y`` must be scaled to [0, 1].  Points with equal coordinates
    count one by one, at distance 0.  Every dataset must hold over k points.
    Returns ``dataset, x, y, neighbour_distance``.
    """
    coords = materialize(_blocks(points.groupBy("dataset", "x", "y").agg(F.count(F.lit(1)).alias("copies")), k), "coords")
    width = int(coords.agg(F.max("block")).first()[0] or 0).bit_length()
    coords = coords.withColumn("node", F.shiftleft("part", width).bitwiseOR(F.col("block"))).drop("part", "block")

    others = coords.select("dataset", "node", F.col("x").alias("x2"), F.col("y").alias("y2"), "copies")
    d2 = _squares(F.col("x") - F.col("x2"), F.col("y") - F.col("y2"))
    near = (_visits(coords, k).join(others, ["dataset", "node"]).filter(d2 <= F.col("reach"))
            .groupBy("dataset", "x", "y").agg(F.sort_array(F.collect_list(F.struct(d2.alias("d2"), "copies"))).alias("near")))
    # The point itself is among those counted, so the k-th other one is number k + 1.
    kth = F.aggregate("near", F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0.0).alias("d2")),
                      lambda met, other: F.when(met["seen"] > k, met).otherwise(
                          F.struct((met["seen"] + other["copies"]).alias("seen"), other["d2"].alias("d2"))))["d2"]
    near_edges = near.select("dataset", "x", "y", F.sqrt(kth).alias("neighbour_distance"))
    settled = coords.filter("not open").select("dataset", "x", "y", F.sqrt("reach").alias("neighbour_distance"))
    return near_edges.unionByName(settled)
