"""k-means (Lloyd's algorithm) for many datasets at once, as DataFrame jobs.

Every dataset -- and every variant of a dataset, such as several k or several
seeds -- is one *run*, keyed by ``(dataset, run)``.  One iteration is one
Spark job over all runs: each task finds every point's nearest center of
each of its runs (see ``nearest``, vectorised over Arrow batches), and a
grouped aggregate with map-side combine sums the points per center.  Only the
new centers, at most ``k`` per run, return to the driver, as in MLlib.

Center updates are exact and order-independent, so a fit gives the same centers
on any partitioning or cluster layout: coordinates are summed as integers, in
parts that reach down to 2**-93 of the scaled range, and a center is the mean
rounded once, also where one far reading squeezes all other points together.
With a ``grid``, a coordinate becomes ``sum(floor(v * grid)) / count / grid``
instead, the rule of the repeatable fit.  An empty cluster keeps its center.

Starting centers:

* ``hash_start``   -- the first ``k`` points per run ordered by a hash text
  such as the md5 of the point id (the repeatable start).
* ``seeded_start`` -- ``k`` distinct points per run chosen by a seeded hash of
  their coordinates (a random start that is still repeatable).
* ``oversampled_start`` -- k-means||: rounds that draw more candidates than
  needed, far points more often, which are then reduced to ``k`` by weight.

The first two are top-k-per-group windows; Spark limits each task's rows per group
before the shuffle, so a dataset holding a large share of the points never
sends more than ``k`` rows per task.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..defaults import MAX_ITERATIONS, TOLERANCE
from ..session import broadcast_if_small, materialize
from .nearest import BLOCK, CenterIndex

RUN_KEYS = ["dataset", "run"]
#: Runs with more centers together are fitted in groups, one after another.
CENTER_LIMIT = 2_000_000
#: Parts in which a run's points are ranked, and the least number of ranks that makes another part worthwhile.
RANK_PARTS, PART_RANKS = 64, 10_000
#: Rows that a task groups by dataset at once, and points per row of the grouped table (whole blocks).
PACK_ROWS, PACKED = 2_097_152, 65_536
#: Bits and number of the integer parts of a coordinate.
PART_BITS, PARTS = 31, 3
#: Rounds of the oversampled start, and candidates per round and center.
START_ROUNDS, OVERSAMPLING = 2, 2
#: Places a task collects before it drops those that are not drawn.
DRAW_BUFFER = 100_000


@dataclass
class Fit:
    """Result of a fit: centers per run and the final assignment of every point.

    ``centers``: ``dataset, run, clusterId, xs, ys, n_points`` (``n_points``
    from the final assignment).  ``assigned``: the input points with
    ``run``, ``clusterId``, ``cxs``, ``cys`` (the center, scaled) and ``d2``.
    """
    centers: DataFrame
    assigned: DataFrame
    iterations: int


def _pack_batches(batches):
    """Arrow batch function that puts the coordinates of a dataset into arrays, neighbours together:
    strips along one axis are sorted along the other, so every ``BLOCK`` points share a small box."""
    def packed(waiting: list) -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        names = rows.column("dataset").combine_chunks().dictionary_encode()
        codes = names.indices.to_numpy()
        xs, ys = (rows.column(c).to_numpy() for c in ("xScaled", "yScaled"))
        order = np.argsort(xs)
        order = order[np.argsort(codes[order], kind="stable")]
        codes = codes[order]
        sizes = np.bincount(codes)
        rank = np.arange(len(codes)) - (np.cumsum(sizes) - sizes)[codes]
        width = BLOCK * np.ceil(np.sqrt(sizes / BLOCK)).astype(np.int64)
        order = order[np.lexsort((ys[order], np.cumsum(rank % width[codes] == 0)))]
        first = np.flatnonzero(rank % PACKED == 0)
        ends = pa.array(np.append(first, len(codes)).astype(np.int32))
        places = [pa.ListArray.from_arrays(ends, pa.array(v[order])) for v in (xs, ys)]
        return pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(codes[first])), *places], ["dataset", "xScaled", "yScaled"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= PACK_ROWS:
            yield packed(waiting)
            waiting, size = [], 0
    if size:
        yield packed(waiting)


def pack(points: DataFrame) -> DataFrame:
    """The scaled coordinates of ``points`` as written arrays of one dataset each, which all passes of a fit scan."""
    table = materialize(points.filter(F.col("dataset").isNotNull()).select("dataset", "xScaled", "yScaled").mapInArrow(
        _pack_batches, "dataset string, xScaled array<double>, yScaled array<double>"), "packed")
    # Small inputs in few partitions are spread over all cores once.
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else materialize(table.repartition(cores), "packed")


def _packed_places(batches):
    """Dataset and coordinates of each row of a packed table."""
    for batch in batches:
        xs, ys = batch.column("xScaled"), batch.column("yScaled")
        for i, name in enumerate(batch.column("dataset").to_pylist()):
            yield name, xs[i].values.to_numpy(), ys[i].values.to_numpy()


def _coordinates(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("xScaled", "yScaled"))


def _nearest_batches(index: CenterIndex, schema: list[str]):
    """Arrow batch function: each point joins the nearest center of each run of
    its dataset.  Squared distances are computed as ``dx*dx + dy*dy`` in
    float64, and ties go to the lower id, exactly as in ``geometry.nearest_center``."""
    def run(batches):
        for batch in batches:
            xs, ys = _coordinates(batch)
            for rows, runs in index.turns(batch):
                at, d2 = index.nearest(runs, xs[rows], ys[rows])
                added = [index.runs[runs], index.ids[at], index.xs[at], index.ys[at], d2]
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, *map(pa.array, added)], schema)
    return run


def assign_centers(points: DataFrame, centers: dict) -> DataFrame:
    """Label scaled points with the nearest center of each of their runs.

    ``centers`` is ``{(dataset, run): {clusterId: (xs, ys)}}``, at most k per
    run.  Adds ``run``, ``clusterId``, ``cxs``, ``cys`` (the center, scaled)
    and ``d2``.  This is the inner loop of k-means, repeated every
    iteration, so it runs vectorised over Arrow batches; the indexed centers travel
    with the task closure (bounded by ``CENTER_LIMIT``).
    """
    out_schema = T.StructType(points.schema.fields + [
        T.StructField("run", T.IntegerType(), False),
        T.StructField("clusterId", T.IntegerType(), False),
        T.StructField("cxs", T.DoubleType(), False),
        T.StructField("cys", T.DoubleType(), False),
        T.StructField("d2", T.DoubleType(), False),
    ])
    return points.mapInArrow(_nearest_batches(CenterIndex(centers), out_schema.names), out_schema)


def _integer_parts(values: np.ndarray, grid: float | None) -> list[np.ndarray]:
    """Scaled coordinates as integers whose sums are exact, highest part first."""
    if grid:
        return [np.floor(values * grid).astype(np.int64)]
    parts = []
    for _ in range(PARTS):
        values = values * 2.0 ** PART_BITS
        whole = np.floor(values)
        parts.append(whole.astype(np.int64))
        values = values - whole
    return parts


def _mean(sums: list[int], n: int, grid: float | None) -> float:
    if grid:
        return float(sums[0]) / n / grid
    total = 0
    for part in sums:
        total = (total << PART_BITS) + part
    return total / (n << PART_BITS * PARTS)


def _totals_batches(index: CenterIndex, grid: float | None, fields: list[str]):
    """Arrow batch function for one Lloyd update: assign each point as in
    ``_nearest_batches`` and emit, once per task, the count and the integer sums of
    every center with points -- at most k rows per run, instead of one per point."""
    def run(batches):
        totals = np.zeros((len(fields), len(index.ids)), dtype=np.int64)
        for name, xs, ys in _packed_places(batches):
            addends = [np.ones(len(xs), dtype=np.int64), *_integer_parts(xs, grid), *_integer_parts(ys, grid)]
            for number in index.runs_of(name):
                at = index.nearest_in_blocks(number, xs, ys)
                for total, addend in zip(totals, addends):
                    np.add.at(total, at, addend)
        used = np.flatnonzero(totals[0])
        runs = index.owner[used]
        yield pa.RecordBatch.from_arrays(
            [index.datasets(runs), *map(pa.array, (index.runs[runs], index.ids[used], *totals[:, used]))],
            ["dataset", "run", "clusterId", *fields])
    return run


def _totals(packed: DataFrame, centers: dict, grid: float | None = None) -> dict:
    """``{(dataset, run): {clusterId: (mean xs, mean ys, n)}}`` for centers with points.

    At most k rows per run come back to the driver, as ``_center_groups`` bounds their sum.
    """
    parts = 1 if grid else PARTS
    fields = ["n", *[f"x{i}" for i in range(parts)], *[f"y{i}" for i in range(parts)]]
    schema = "dataset string, run int, clusterId int, " + ", ".join(f"{f} long" for f in fields)
    partial = packed.mapInArrow(
        _totals_batches(CenterIndex(centers), grid, fields), schema)
    # Sums over tasks may pass 64 bits.
    sums = partial.groupBy(*RUN_KEYS, "clusterId").agg(*[F.sum(F.col(f).cast("decimal(20,0)")).alias(f) for f in fields])
    out = defaultdict(dict)
    for r in sums.collect():
        n, *values = (int(r[f]) for f in fields)
        out[(r["dataset"], r["run"])][r["clusterId"]] = (
            _mean(values[:parts], n, grid), _mean(values[parts:], n, grid), n)
    return dict(out)


def _collect_centers(df: DataFrame) -> dict:
    # At most k rows per run come back: the start holds at most k centers per
    # run and updates never add one.  ``_center_groups`` bounds their sum.
    return _as_centers(df.select(*RUN_KEYS, "clusterId", "xs", "ys").collect())


def _as_centers(rows) -> dict:
    out = defaultdict(dict)
    for r in rows:
        out[(r["dataset"], r["run"])][r["clusterId"]] = (r["xs"], r["ys"])
    return dict(out)


def _center_groups(centers: DataFrame):
    """The centers as ``{(dataset, run): {clusterId: (xs, ys)}}``, in groups of whole runs.

    A group holds at most ``CENTER_LIMIT`` centers, or a single run; only one
    is in the driver's memory at a time.
    """
    sizes = centers.groupBy(*RUN_KEYS).count().orderBy(*RUN_KEYS).collect()
    rows, group, total = [], 0, 0
    for r in sizes:
        if total and total + r["count"] > CENTER_LIMIT:
            group, total = group + 1, 0
        total += r["count"]
        rows.append((r["dataset"], r["run"], group))
    groups = centers.sparkSession.createDataFrame(rows, "dataset string, run int, part int")
    parted = centers.join(F.broadcast(groups), RUN_KEYS)
    for i in range(group + 1 if rows else 0):
        yield _collect_centers(parted.where(F.col("part") == i))


def _of_datasets(points: DataFrame, centers: dict) -> DataFrame:
    return points.filter(F.col("dataset").isin(sorted({ds for ds, _ in centers})))


def assign_fitted(points: DataFrame, fit: Fit) -> DataFrame:
    """Label scaled points, such as those a fit has not seen, with its nearest centers."""
    centers = fit.centers.select(*RUN_KEYS, "clusterId", "xs", "ys")
    first = centers.limit(CENTER_LIMIT + 1).collect()
    if len(first) <= CENTER_LIMIT:
        return assign_centers(points, _as_centers(first))
    del first
    return reduce(DataFrame.unionByName, [
        materialize(assign_centers(_of_datasets(points, group), group), "assigned") for group in _center_groups(centers)])


def lloyd(points: DataFrame, start: DataFrame, max_iterations: int = MAX_ITERATIONS,
          tolerance: float | None = TOLERANCE, drop_empty: bool = False, grid: float | None = None,
          packed: DataFrame | None = None) -> Fit:
    """Run Lloyd iterations from ``start`` for every run at once.

    ``points`` has ``dataset``, ``xScaled``, ``yScaled``; every iteration scans
    ``packed``, which is ``pack(points)`` if not given.  ``start`` has
    ``dataset, run, clusterId, xs, ys``.  Iteration stops after
    ``max_iterations`` updates; with a ``tolerance``, each run stops on its
    own once none of its centers moved farther than it, and later passes
    scan only the datasets of runs still moving.  With ``drop_empty``, centers left without
    points are dropped and ids renumbered from 0 without gaps (a coincident
    twin always ends empty, since ties go to the lower id).  ``grid`` picks the
    rule for center updates (see the module's docstring).

    Runs don't depend on each other, so those with more than ``CENTER_LIMIT``
    centers together are fitted in groups, with the same result.
    """
    packed = pack(points) if packed is None else packed
    start = start.select(*RUN_KEYS, "clusterId", "xs", "ys")
    first = start.limit(CENTER_LIMIT + 1).collect()
    if len(first) <= CENTER_LIMIT:
        return _lloyd(points, packed, _as_centers(first), max_iterations, tolerance, drop_empty, grid)
    del first
    centers, assigned, iterations = [], [], 0
    for group in _center_groups(materialize(start, "start")):
        fit = _lloyd(_of_datasets(points, group), _of_datasets(packed, group), group, max_iterations, tolerance, drop_empty, grid)
        centers.append(materialize(fit.centers, "centers"))
        assigned.append(materialize(fit.assigned, "assigned"))
        iterations = max(iterations, fit.iterations)
    return Fit(reduce(DataFrame.unionByName, centers), reduce(DataFrame.unionByName, assigned), iterations)


def _lloyd(points: DataFrame, packed: DataFrame, centers: dict, max_iterations: int, tolerance: float | None,
           drop_empty: bool, grid: float | None) -> Fit:
    """``lloyd`` for runs whose centers fit in the driver's memory."""
    active = set(centers)
    done = 0
    for _ in range(max_iterations):
        # Runs whose centers all moved at most ``tolerance`` are finished (the
        # per-model rule of MLlib); only datasets with an unfinished run are
        # scanned again.
        live = {key: centers[key] for key in active}
        names = sorted({ds for ds, _ in live})
        scan = packed.filter(F.col("dataset").isin(names)) if tolerance is not None else packed
        new = _totals(scan, live, grid)
        for key, cs in new.items():
            moved = 0.0
            for cid, (xs, ys, _) in cs.items():
                ox, oy = centers[key][cid]
                moved = max(moved, ((xs - ox) ** 2 + (ys - oy) ** 2) ** 0.5)
                centers[key][cid] = (xs, ys)
            if tolerance is not None and moved <= tolerance:
                active.discard(key)
        if tolerance is not None:
            active &= set(new)
        done += 1
        if not active:
            break
    return _fitted(points, packed, centers, drop_empty, done)


def _fitted(points: DataFrame, packed: DataFrame, centers: dict, drop_empty: bool, iterations: int) -> Fit:
    """The fit of final centers.  Dropping empty ones leaves every point's nearest center
    as it is, so one pass gives both the centers in use and their sizes."""
    counts = {key: {cid: n for cid, (_, _, n) in cs.items()} for key, cs in _totals(packed, centers).items()}
    if drop_empty:
        centers = {key: {i: centers[key][cid] for i, cid in enumerate(sorted(own))} for key, own in counts.items()}
        counts = {key: {i: own[cid] for i, cid in enumerate(sorted(own))} for key, own in counts.items()}
    rows = [(ds, run, cid, xs, ys, counts.get((ds, run), {}).get(cid, 0))
            for (ds, run), cs in centers.items() for cid, (xs, ys) in cs.items()]
    table = points.sparkSession.createDataFrame(
        rows, "dataset string, run int, clusterId int, xs double, ys double, n_points long")
    return Fit(table, assign_centers(points, centers), iterations)


def _top_per_run(df: DataFrame, order: list, k_col: str, k_max: int) -> DataFrame:
    """The first ``k`` rows of each run, ranked from 1 in ``_rank``.

    Rows are ranked within parts of a run first, up to ``RANK_PARTS`` as ``k``
    grows, so no task ranks many rows of a run, whatever ``k`` is.
    """
    parts = min(RANK_PARTS, 1 + k_max // PART_RANKS)
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    for keys in ([*RUN_KEYS, "_part"], RUN_KEYS):
        w = Window.partitionBy(*keys).orderBy(*order)
        df = (df.withColumn("_rank", F.row_number().over(w))
              .filter((F.col("_rank") <= F.lit(k_max)) & (F.col("_rank") <= F.col(k_col))))
    return df


def hash_start(points: DataFrame, runs: DataFrame, id_col: str, k_max: int) -> DataFrame:
    """Repeatable start: per run, the first ``k`` points by ``(md5(id text), id)``.

    ``runs`` has ``dataset, run, k``.  The rank from 0 is the cluster id;
    coincident points stay separate centers.  A run with fewer than ``k``
    points starts with all of them.
    """
    keyed = (points.join(broadcast_if_small(runs), "dataset", "inner")
             .withColumn("_h", F.md5(F.col(id_col).cast("string"))))
    top = _top_per_run(keyed, [F.col("_h"), F.col(id_col)], "k", k_max)
    return top.select(*RUN_KEYS, (F.col("_rank") - 1).cast("int").alias("clusterId"),
                      F.col("xScaled").alias("xs"), F.col("yScaled").alias("ys"))


def seeded_start(points: DataFrame, runs: DataFrame, k_max: int) -> DataFrame:
    """Random but repeatable start: per run, ``k`` distinct points chosen by a
    hash of the run's seed and the point's scaled coordinates.

    ``runs`` has ``dataset, run, k, seed``.  Equal points share a hash, so the
    start holds ``min(k, distinct points)`` distinct centers.
    """
    keyed = (points.join(broadcast_if_small(runs), "dataset", "inner")
             .withColumn("_h", F.xxhash64(F.col("seed"), F.col("xScaled"), F.col("yScaled"))))
    # Copies of a frequent point are merged before the ranking.
    places = keyed.select(*RUN_KEYS, "k", "_h", "xScaled", "yScaled").distinct()
    top = _top_per_run(places, [F.col("_h"), F.col("xScaled"), F.col("yScaled")], "k", k_max)
    return top.select(*RUN_KEYS, (F.col("_rank") - 1).cast("int").alias("clusterId"),
                      F.col("xScaled").alias("xs"), F.col("yScaled").alias("ys"))


def _uniform(xs: np.ndarray, ys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A pseudo-random number in (0, 1) for each place, the same wherever it is computed."""
    h = seeds
    for bits in (xs.view(np.uint64), ys.view(np.uint64)):
        h = (h ^ bits) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
    return ((h >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0 ** 52


def _least(drawn: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The first ``sizes[run]`` different columns of every run; rows are run, wait, x and y."""
    drawn = drawn[:, np.lexsort(drawn[::-1])]
    drawn = drawn[:, np.append(True, (drawn[:, 1:] != drawn[:, :-1]).any(axis=0))[:drawn.shape[1]]]
    runs = drawn[0].astype(np.int64)
    return drawn[:, np.arange(len(runs)) - np.searchsorted(runs, runs) < sizes[runs]]


def _draw_batches(index: CenterIndex, draws: dict, turn: int):
    """Arrow batch function that draws places without replacement, by their squared distance
    to the nearest candidate so far; a task emits no more than a run takes."""
    seeds = np.array([(draws[key][0] * 1000 + turn) % 2 ** 64 for key in index.keys], dtype=np.uint64)
    sizes = np.array([draws[key][1] for key in index.keys], dtype=np.int64)

    def run(batches):
        best, new, waiting = np.empty((4, 0)), [], 0
        last = np.full(len(sizes), np.inf)  # the longest wait that still counts
        for name, xs, ys in _packed_places(batches):
            for number in index.runs_of(name):
                runs, x, y = np.full(len(xs), number), xs, ys
                _, d2 = index.nearest(runs, x, y)
                far = d2 > 0
                runs, x, y, d2 = runs[far], x[far], y[far], d2[far]
                # The smallest of these waiting times are a weighted sample.
                wait = -np.log(_uniform(x, y, seeds[runs])) / d2
                new.append(np.stack([runs, wait, x, y])[:, wait <= last[runs]])
                waiting += new[-1].shape[1]
            if waiting > best.shape[1] + DRAW_BUFFER:
                best, new, waiting = _least(np.concatenate([best, *new], axis=1), sizes), [], 0
                runs = best[0].astype(np.int64)
                full = np.bincount(runs, minlength=len(sizes)) == sizes
                ends = np.searchsorted(runs, np.arange(len(sizes)), side="right") - 1
                last[full] = best[1, ends[full]]
        runs, *drawn = _least(np.concatenate([best, *new], axis=1), sizes)
        runs = runs.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [index.datasets(runs), *map(pa.array, (index.runs[runs], sizes[runs].astype(np.int32), *drawn))],
            ["dataset", "run", "size", "wait", "xScaled", "yScaled"])
    return run


def _reduced(places: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` of the weighted places.  Each is the best of a few that are drawn by weight
    and squared distance to the places taken before."""
    if len(places) <= k:
        return places
    rng = np.random.default_rng(seed % 2 ** 64)
    taken, d2, tries = [], np.ones(len(places)), 2 + int(np.log2(k))
    while len(taken) < k:
        share = np.cumsum(weights * d2)
        if not share[-1]:  # only places without points are left
            share = np.cumsum(d2)
        drawn = np.unique(np.searchsorted(share, rng.random(tries) * share[-1], side="right"))
        near = ((places[drawn, None] - places) ** 2).sum(axis=2)
        if taken:
            near = np.minimum(near, d2)
        best = int((near @ weights).argmin())
        taken.append(int(drawn[best]))
        d2 = near[best]
    return places[taken]


def oversampled_start(points: DataFrame, runs: DataFrame, packed: DataFrame | None = None) -> DataFrame:
    """The start of k-means||: per run ``min(k, distinct points)`` distinct centers.

    ``runs`` has ``dataset, run, k, seed``.  Every round draws ``OVERSAMPLING * k``
    places by their squared distance to the candidates so far; the candidates are
    weighted by the points nearest to them and reduced to ``k``.  Points are never
    shuffled: a task sends only what it drew.
    """
    spark = points.sparkSession
    packed = pack(points) if packed is None else packed
    rows = runs.select(*RUN_KEYS, "k", "seed").orderBy(*RUN_KEYS).collect()
    groups, total = [[]], 0
    for r in rows:
        size = 1 + START_ROUNDS * OVERSAMPLING * r["k"]
        if groups[-1] and total + size > CENTER_LIMIT:
            groups.append([])
            total = 0
        groups[-1].append(r)
        total += size
    starts = []
    for group in groups:
        own = spark.createDataFrame(group, "dataset string, run int, k int, seed long")
        start = [(*key, i, float(x), float(y)) for key, centers in _oversampled(points, packed, own, group).items()
                 for i, (x, y) in enumerate(centers)]
        start = spark.createDataFrame(start, "dataset string, run int, clusterId int, xs double, ys double")
        starts.append(start if len(groups) == 1 else materialize(start, "start"))
    return reduce(DataFrame.unionByName, starts)


def _oversampled(points: DataFrame, packed: DataFrame, runs: DataFrame, rows: list) -> dict:
    # The least hash is found first: a minimum of whole places would sort all points.
    hashed = points.join(F.broadcast(runs), "dataset").select(
        *RUN_KEYS, F.xxhash64("seed", "xScaled", "yScaled").alias("h"), F.col("xScaled").alias("xs"), F.col("yScaled").alias("ys"))
    least = broadcast_if_small(hashed.groupBy(*RUN_KEYS).agg(F.min("h").alias("h")))
    first = (hashed.join(least, [*RUN_KEYS, "h"]).groupBy(*RUN_KEYS).agg(F.min(F.struct("xs", "ys")).alias("first"))
             .select(*RUN_KEYS, F.lit(0).alias("clusterId"), "first.xs", "first.ys"))
    candidates = _as_centers(first.collect())
    draws = {(r["dataset"], r["run"]): (r["seed"], OVERSAMPLING * r["k"]) for r in rows}
    k_max = max((size for _, size in draws.values()), default=0)
    for turn in range(START_ROUNDS):
        drawn = packed.mapInArrow(_draw_batches(CenterIndex(candidates), draws, turn),
                                "dataset string, run int, size int, wait double, xScaled double, yScaled double")
        top = _top_per_run(drawn.distinct(), [F.col("wait"), F.col("xScaled"), F.col("yScaled")], "size", k_max)
        for r in top.orderBy(*RUN_KEYS, "_rank").collect():
            own = candidates[r["dataset"], r["run"]]
            own[len(own)] = r["xScaled"], r["yScaled"]
    sizes = _totals(packed, candidates)
    found = {}
    for r in rows:
        key = r["dataset"], r["run"]
        if key in candidates:
            weights = np.array([sizes[key].get(i, (0, 0, 0))[2] for i in candidates[key]], dtype=np.float64)
            found[key] = _reduced(np.array(list(candidates[key].values())), weights, r["k"], r["seed"])
    return found


def cost(fit: Fit) -> DataFrame:
    """Within-cluster sum of squared scaled distances and used centers, per run."""
    return (fit.assigned.groupBy(*RUN_KEYS)
            .agg(F.sum("d2").alias("cost"), F.count_distinct("clusterId").alias("n_used")))


def mllib_fit(points: DataFrame, runs: DataFrame, max_iterations: int = MAX_ITERATIONS,
              tolerance: float = TOLERANCE) -> Fit:
    """Fit every run with MLlib's ``KMeans`` (k-means|| start), one fit per run.

    The alternative to the shared Lloyd loop for callers who want MLlib's
    start and updates.  Each fit is itself distributed; the runs come from the
    dataset registry, a bounded list.  MLlib repeats a seeded fit only under
    the same partitioning, so this path is not partition-independent.  Centers
    without points are dropped and ids renumbered from 0, as in the seeded fit.
    """
    assembler = VectorAssembler(inputCols=["xScaled", "yScaled"], outputCol="features")
    centers = {}
    for r in runs.select(*RUN_KEYS, "k", "seed").collect():
        subset = points.filter(F.col("dataset") == F.lit(r["dataset"]))
        if subset.limit(1).count() == 0:
            continue
        model = KMeans(k=max(2, int(r["k"])), seed=int(r["seed"]), maxIter=max_iterations,
                       tol=tolerance).fit(assembler.transform(subset))
        centers[(r["dataset"], r["run"])] = {
            i: (float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())}
    return _fitted(points, pack(points), centers, drop_empty=True, iterations=max_iterations)
