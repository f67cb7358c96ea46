"""Exact search for the vectors with the greatest inner product, on a bit-sliced index.

Components are quantised to integers.  A task holds its rows in blocks; a block
keeps the high bits of every component as slices, one bitmap over the rows for
each component and bit.  For a query the slices are weighted by the query's own
components and added with bitmap arithmetic, which gives the slices of a coarse
score.  The best rows are selected from the most significant slice downward.
What the dropped low bits could still change is bounded, and the rows within
that bound are resolved by their exact inner product, so no row is missed.

Defined results: vectors that are null, empty or hold a null or non-finite
component take no part, nor do rows without an id.  Vectors are compared with
those of their own length.  Each query row gets its own results; copies of it
under the same id are ordinary candidates.  Ties go to the smaller id.
Components are clipped where scores would leave 64 bits.  An empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import configure, materialize
from ..sources.tables import read_table

SCALE = 1024
#: Rows of one index block; high bits kept of each component.
BLOCK_ROWS = 32_768
KEPT_BITS = 7
#: 64-bit words of one slice, over all queries that are searched together.
BATCH_WORDS = 2048
#: Queries sent to the tasks at once; more are searched in groups.
QUERY_GROUP = 20_000


def _scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    limit = int((2.0 ** 62 / vectors.shape[1]) ** 0.5)
    return np.clip(np.floor(vectors * scale), -limit, limit).astype(np.int64)


def _digit_tables(queries: np.ndarray) -> list[np.ndarray]:
    """The queries' components as sums of few signed powers of two.

    For each power a table of slice numbers, one row per query: component ``c`` is
    ``c`` where the power is added and ``c`` plus the dimensions where it is
    subtracted; short rows are filled up with the number after those.
    """
    dimensions = queries.shape[1]
    tables, rest = [], queries.copy()
    while rest.any():
        digit = np.where(rest & 1, 2 - (rest & 3), 0)  # 1, or -1 before a run of ones
        rest = (rest - digit) >> 1
        used = digit != 0
        table = np.full((len(queries), int(used.sum(axis=1).max())), 2 * dimensions)
        query, component = np.nonzero(used)
        column = np.arange(len(query)) - np.searchsorted(query, query)
        table[query, column] = component + dimensions * (digit[query, component] < 0)
        tables.append(table)
    return tables


class SlicedBlock:
    """Bit slices of a block of quantised vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        above = rows - rows.min(axis=0)
        width = int(above.max()).bit_length()
        self.dropped = max(0, width - KEPT_BITS)
        high = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), dtype=np.int64)
        high[:len(rows)] = above >> self.dropped
        none = np.zeros((1, len(high) // 64), dtype=np.uint64)
        self.slices = []
        for bit in range(width - self.dropped):
            own = self._packed(high >> bit & 1)
            # A slice is subtracted by adding its complement; the constant between them is the same for all rows.
            self.slices.append(np.concatenate([own, ~own, none]))
        self.valid = self._packed(np.arange(len(high))[:, None] < len(rows))
        self.queries_at_once = max(1, BATCH_WORDS // none.shape[1])

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.packbits(bits.astype(bool), axis=0, bitorder="little").T).view(np.uint64)

    def _coarse_scores(self, queries: np.ndarray) -> list[np.ndarray]:
        """Slices of the weighted sum of all high bits, lowest first, each with one bitmap per query."""
        digits = _digit_tables(queries)
        total, carried = [], []
        while len(total) < len(digits) + len(self.slices) - 1 or carried:
            weight = len(total)
            addends = carried + [own[digits[weight - bit]] for bit, own in enumerate(self.slices)
                                 if 0 <= weight - bit < len(digits)]
            column, carried = np.concatenate(addends, axis=1), []
            while column.shape[1] > 2:  # full adders: three slices become a sum and a carry
                third = column.shape[1] // 3
                a, b, c = column[:, :third], column[:, third:2 * third], column[:, 2 * third:3 * third]
                odd = a ^ b
                carried.append((a & b) | (odd & c))
                column = np.concatenate([odd ^ c, column[:, 3 * third:]], axis=1)
            if column.shape[1] == 2:
                carried.append(column[:, :1] & column[:, 1:])
                column = column[:, :1] ^ column[:, 1:]
            total.append(column[:, 0])
        return total

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows of each query, or all if there are fewer: query number, id and score."""
        found = [self._best(queries[i:i + self.queries_at_once], k) for i in range(0, len(queries), self.queries_at_once)]
        query = np.concatenate([q + i * self.queries_at_once for i, (q, _, _) in enumerate(found)])
        return query, *(np.concatenate(parts) for parts in list(zip(*found))[1:])

    def _best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        near = np.broadcast_to(self.valid, (len(queries), self.valid.shape[1]))
        if len(self.rows) > k and self.slices and queries.any():
            total = self._coarse_scores(queries)
            # What the dropped bits can add to one row and not to another.
            slack = np.abs(queries).sum(axis=1) * ((1 << self.dropped) - 1) >> self.dropped
            near = self._at_least(total, np.maximum(0, self._kth(total, k) - slack))
        query, row = np.nonzero(np.unpackbits(np.ascontiguousarray(near).view(np.uint8), axis=1, bitorder="little"))
        scores = (self.rows[row] * queries[query]).sum(axis=1)
        order = np.lexsort((self.ids[row], -scores, query))
        kept = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
        return query[kept], self.ids[row[kept]], scores[kept]

    def _kth(self, total: list[np.ndarray], k: int) -> np.ndarray:
        """Each query's k-th greatest coarse score, found from the most significant slice downward."""
        tied, value, left = self.valid, np.zeros(len(total[0]), dtype=np.int64), np.full(len(total[0]), k)
        for weight in range(len(total) - 1, -1, -1):
            ones = tied & total[weight]
            count = np.bitwise_count(ones).sum(axis=1, dtype=np.int64)
            enough = count >= left
            tied = np.where(enough[:, None], ones, tied & ~total[weight])
            value |= enough.astype(np.int64) << weight
            left = np.where(enough, left, left - count)
        return value

    def _at_least(self, total: list[np.ndarray], value: np.ndarray) -> np.ndarray:
        """Bitmaps of the rows whose coarse score is each query's ``value`` or more."""
        above, tied = self.valid & np.uint64(0), self.valid
        for weight in range(len(total) - 1, -1, -1):
            needed = (value >> weight & 1 == 1)[:, None]
            ones = tied & total[weight]
            above, tied = np.where(needed, above, above | ones), np.where(needed, ones, tied & ~total[weight])
        return above | tied


def _usable(id_col: str, vector: Column) -> Column:
    finite = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False)))
    return F.col(id_col).isNotNull() & (F.size(vector) > 0) & finite


def _blocks(batches: Iterator[pd.DataFrame], scale: int) -> Iterator[SlicedBlock]:
    """The rows of a task as blocks of vectors of one length."""
    waiting: dict[int, list[tuple[int, np.ndarray]]] = {}
    for batch in batches:
        for row in zip(batch["id"], batch["vector"]):
            own = waiting.setdefault(len(row[1]), [])
            own.append(row)
            if len(own) == BLOCK_ROWS:
                yield _block(own, scale)
                own.clear()
    yield from (_block(own, scale) for own in waiting.values() if own)


def _block(rows: list[tuple[int, np.ndarray]], scale: int) -> SlicedBlock:
    return SlicedBlock(np.array([i for i, _ in rows], dtype=np.int64), _scaled(np.stack([v for _, v in rows]), scale))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product for each row of ``queries``.

    ``queries`` are rows of ``vectors``; a query's own row is no candidate.
    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``.
    """
    spark = configure(vectors.sparkSession)

    def rows_of(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return df.where(_usable(id_col, vector)).select(F.col(id_col).alias("id"), vector.alias("vector"))

    rows = rows_of(vectors)
    asked = rows_of(queries)
    count = asked.count()
    if count > QUERY_GROUP:
        asked = materialize(asked.withColumn("part", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()),
                                                            F.lit(-(-count // QUERY_GROUP)))), "queries")
        groups = [asked.where(F.col("part") == i) for i in range(-(-count // QUERY_GROUP))]
        found = [materialize(_searched(spark, rows, group, k, scale), "nearest") for group in groups]
    else:
        found = [_searched(spark, rows, asked, k, scale)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _searched(spark: SparkSession, rows: DataFrame, asked: DataFrame, k: int, scale: int) -> DataFrame:
    """Results of one group of queries, which every task receives."""
    table = asked.select("id", "vector").toArrow()
    by_length: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for query_id, vector in zip(table["id"].to_pylist(), table["vector"]):
        ids, own = by_length.setdefault(len(vector), ([], []))
        ids.append(query_id)
        own.append(vector.values.to_numpy())
    shared = spark.sparkContext.broadcast({length: (np.array(ids), _scaled(np.stack(own), scale))
                                           for length, (ids, own) in by_length.items()})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches, scale):
            length = block.rows.shape[1]
            if length in shared.value:
                query_ids, queries = shared.value[length]
                query, ids, scores = block.best(queries, k + 1)  # one more, as the query's own row is among them
                own = (ids == query_ids[query]) & (scores == (queries ** 2).sum(axis=1)[query])
                yield pd.DataFrame({"length": length, "query": query, "query_id": query_ids[query], "id": ids,
                                    "score": scores, "own": own})

    found = rows.mapInPandas(search, "length int, query long, query_id long, id long, score long, own boolean")
    own_query = Window.partitionBy("length", "query")
    best_first = own_query.orderBy(F.desc("score"), "id")
    ranked = (found.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= k + 1)
              .withColumn("own_place", F.min(F.when(F.col("own"), F.col("place"))).over(own_query)))
    after_own = F.coalesce(F.col("place") > F.col("own_place"), F.lit(False)).cast("int")
    return (ranked.where(F.coalesce(F.col("place") != F.col("own_place"), F.lit(True)))
            .select("query_id", (F.col("place") - after_own).cast("int").alias("rank"), "id", "score")
            .where(F.col("rank") <= k))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector of ``embeddings`` among all the others."""
    vectors = read_table(configure(spark), tables_dir, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
