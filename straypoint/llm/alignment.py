"""Alignment of two tokenizers: which of their tokens cover the same text, and how often.

Every text is encoded once with both tokenizers.  Positions where tokens of
both end cut the text into groups; all pairs of tokens within a group are
linked.  A first pass over the ids finds the distinct id pairs, for which a
minimal perfect hash is built.  In a second pass every task counts documents
per pair in a dense vector indexed by that hash, and the vectors are summed in
a tree.  A last pass aligns the documents again and looks the counts up.

The index is sent to every task, so it holds at most ``INDEX_PAIRS`` pairs or
those of one token; more pairs are counted and looked up part by part, all
pairs of a token in the same part, and the parts' results added.

Defined results: texts that are null or empty, or that a tokenizer does not
give back byte by byte, have no tokens and no links.  Strings of special tokens
are plain text.  Rows are independent: repeated rows count as documents of
their own.  Columns other than those asked for are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .bpe import tokenizer_file
from .columns import documents

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
INDEX_PAIRS = 8_000_000
#: Counts in one piece of a vector; vectors added by one task.
PIECE = 1 << 16
FAN_IN = 16
#: Groups with more links than this have repeated ids merged before they are linked.
LARGE_GROUP = 64
#: Tokens that are aligned at once.
SLICE_TOKENS = 300_000


def _id_type(sizes: tuple[np.ndarray, np.ndarray]) -> str:
    """How ids are packed: two bytes each, where both vocabularies allow."""
    return "<u2" if max(map(len, sizes)) <= 1 << 16 else "<u4"


class TokenizerPair:
    """Both tokenizers, and the number of bytes behind each of their ids."""

    def __init__(self, ranks_file: str, piece_model: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks_file.splitlines())}
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = range(self.second.get_piece_size())
        self.piece_bytes = [bytes.fromhex(self.second.id_to_piece(i)[3:5]) if self.second.is_byte(i)
                            else self.second.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        first_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            first_sizes[rank] = len(token)
        self.sizes = first_sizes, np.array([len(b) for b in self.piece_bytes])
        self.id_type = _id_type(self.sizes)

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed ids of both tokenizers; none where the text would not come back."""
        if not text:
            return b"", b""
        second = self.second.encode(text)  # puts a space in front by itself
        spaced = " " + text
        if b"".join(map(self.piece_bytes.__getitem__, second)) != spaced.encode():
            return b"", b""
        return (np.array(self.first.encode_ordinary(spaced), dtype=self.id_type).tobytes(),
                np.array(second, dtype=self.id_type).tobytes())


class Alignment:
    """Groups and links of some documents, given as packed ids."""

    def __init__(self, first: pd.Series, second: pd.Series, sizes: tuple[np.ndarray, np.ndarray]):
        id_type = np.dtype(_id_type(sizes))
        self.a, self.b = (np.frombuffer(b"".join(ids), dtype=id_type).astype(np.int64) for ids in (first, second))
        self.doc_a, self.doc_b = (np.r_[0, np.cumsum(np.fromiter(map(len, ids), dtype=np.int64) // id_type.itemsize)]
                                  for ids in (first, second))
        # The bytes of a document are the same for both, so one running sum serves all documents.
        ends_a, ends_b = (np.cumsum(own[ids]) for own, ids in zip(sizes, (self.a, self.b)))
        stop = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, dtype=bool)
        stop[ends_b] = True
        self.last_a = stop[ends_a]
        stop[:] = False
        stop[ends_a] = True
        self.last_b = stop[ends_b]
        self.group_a, self.group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        self.n_a, self.n_b = (np.diff(np.flatnonzero(last), prepend=-1) for last in (self.last_a, self.last_b))
        #: First group of each document, and the number of groups at the end.
        self.doc_group = np.r_[0, np.cumsum(self.last_a)][self.doc_a]

    def groups_text(self) -> list[str]:
        """The groups of each document as ``a1,a2|b1;a3|b2,b3``."""
        before_b, after_a = np.r_[0, np.cumsum(self.n_b)], np.cumsum(self.n_a)
        tokens = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        tokens[np.arange(len(self.a)) + before_b[self.group_a]] = self.a * 4 + self.last_a
        tokens[np.arange(len(self.b)) + after_a[self.group_b]] = self.b * 4 + 2 + self.last_b
        # Every distinct token and separator is written out once.
        codes, distinct = pd.factorize(tokens)
        texts = [f"{t >> 2}{',|,;'[t & 3]}" for t in distinct.tolist()]
        cuts = (self.doc_a + self.doc_b).tolist()
        codes = codes.tolist()
        return ["".join(map(texts.__getitem__, codes[i:j]))[:-1] for i, j in zip(cuts, cuts[1:])]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair key (first id above 32 bits, second id below), number of links and group of each linked pair."""
        large = self.n_a * self.n_b > LARGE_GROUP
        a, group, weight_a = self._merged(self.a, self.group_a, large)
        b, group_b, weight_b = self._merged(self.b, self.group_b, large)
        n_b = np.bincount(group_b, minlength=len(self.n_b))
        width = n_b[group]  # partners of each first token
        of_a = np.repeat(np.arange(len(a)), width)
        start = (np.cumsum(n_b) - n_b)[group] - (np.cumsum(width) - width)
        of_b = np.arange(len(of_a)) + start[of_a]
        return (a[of_a] << 32) | b[of_b], weight_a[of_a] * weight_b[of_b], group[of_a]

    @staticmethod
    def _merged(ids: np.ndarray, group: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids by group, those repeated in a large group once with their number."""
        weight = np.ones(len(ids), dtype=np.int64)
        inside = large[group]
        if not inside.any():
            return ids, group, weight
        keys, times = np.unique((group[inside] << 32) | ids[inside], return_counts=True)
        ids = np.r_[ids[~inside], keys & 0xFFFFFFFF]
        group, weight = np.r_[group[~inside], keys >> 32], np.r_[weight[~inside], times]
        order = np.argsort(group, kind="stable")
        return ids[order], group[order], weight[order]


def _aligned(batches: Iterator[pd.DataFrame], sizes: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[pd.DataFrame, Alignment]]:
    """The documents of a task in slices of a bounded number of tokens, or one longer document."""
    for batch in batches:
        tokens = np.cumsum(np.fromiter(map(len, batch["first"]), dtype=np.int64)) // np.dtype(_id_type(sizes)).itemsize
        for _, part in batch.groupby(tokens // SLICE_TOKENS):
            yield part, Alignment(part["first"], part["second"], sizes)


class PairIndex:
    """Minimal perfect hash of distinct keys, with the keys kept to verify a lookup.

    A level gives every key a bit of its own if no other key falls on it; the
    keys that collide go to the next level.  A key's number is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        rest, placed = keys, 0
        while len(rest):
            size = 64 * (len(rest) // 32 + 1)
            at = self._places(rest, size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            ranks = placed + np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)]
            self.levels.append((size, words, ranks[:-1]))
            placed, rest = int(ranks[-1]), rest[~alone[at]]
        self.keys = np.zeros(0, dtype=np.int64)
        numbers = self._numbers(keys)
        self.keys = np.empty(len(keys), dtype=np.int64)
        self.keys[numbers] = keys

    def _places(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Pseudo-random places of the level after those that exist."""
        return self._mixed(keys, len(self.levels), size)

    @staticmethod
    def _mixed(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        h = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        return ((h ^ (h >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1, dtype=np.int64)
        open_keys = np.arange(len(keys))
        for level, (size, words, ranks) in enumerate(self.levels):
            at = self._mixed(keys[open_keys], level, size)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            numbers[open_keys[found]] = ranks[at[found] >> 6] + np.bitwise_count(below[found])
            open_keys = open_keys[~found]
        return numbers

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that the index does not hold."""
        if not len(self.keys):
            return np.full(len(keys), -1, dtype=np.int64)
        numbers = self._numbers(keys)
        return np.where((numbers >= 0) & (self.keys[numbers] == keys), numbers, -1)


#: The tokenizers of a Python worker, which serves many tasks.
_PAIRS: dict[int, TokenizerPair] = {}


def encode_pairs(df: DataFrame, text_col: str, keep: list[str], ranks_file: str, piece_model: bytes) -> DataFrame:
    """Columns ``keep`` and the packed ids of both tokenizers, ``first`` and ``second``."""
    shared = df.sparkSession.sparkContext.broadcast((ranks_file, piece_model))
    key = hash((ranks_file, piece_model))

    @F.pandas_udf("first binary, second binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if key not in _PAIRS:
            _PAIRS[key] = TokenizerPair(*shared.value)
        for texts in batches:
            yield pd.DataFrame([_PAIRS[key].encode(t) for t in texts], columns=["first", "second"], dtype=object)

    return df.select(*keep, encode(F.col(text_col)).alias("ids")).select(*keep, "ids.first", "ids.second")


def _distinct_pairs(ids: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(0, dtype=np.int64)
        for _, aligned in _aligned(batches, sizes):
            seen = pd.unique(np.concatenate([seen, pd.unique(aligned.links()[0])]))
        yield pd.DataFrame({"pair": seen})

    return ids.select("first", "second").mapInPandas(found, "pair long").distinct()


def _document_counts(ids: DataFrame, sizes: tuple[np.ndarray, np.ndarray], index: PairIndex) -> np.ndarray:
    """Number of documents that hold each pair of the index linked."""
    shared = ids.sparkSession.sparkContext.broadcast(index)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        counts = np.zeros(len(own.keys), dtype=np.int64)
        for _, aligned in _aligned(batches, sizes):
            keys, _, group = aligned.links()
            codes, distinct = pd.factorize(keys)
            doc = np.searchsorted(aligned.doc_group, group, side="right")
            once = pd.unique(doc * len(distinct) + codes) % max(1, len(distinct))
            numbers = own.lookup(distinct)
            held = numbers >= 0
            counts[numbers[held]] += np.bincount(once, minlength=len(distinct))[held]
        for start in range(0, len(counts), PIECE):
            yield pd.DataFrame({"piece": [start // PIECE], "counts": [counts[start:start + PIECE].tobytes()]})

    def added(part: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, dtype=np.int64) for c in part["counts"]], axis=0)
        return pd.DataFrame({"vector": part["vector"][:1], "piece": part["piece"][:1], "counts": [total.tobytes()]})

    vectors = ids.rdd.getNumPartitions()
    sums = (ids.select("first", "second").mapInPandas(counted, "piece int, counts binary")
            .withColumn("vector", F.spark_partition_id()))
    while vectors > 1:
        vectors = -(-vectors // FAN_IN)
        sums = (sums.withColumn("vector", (F.col("vector") / FAN_IN).cast("int")).groupBy("vector", "piece")
                .applyInPandas(added, "vector int, piece int, counts binary"))
    rows = sorted((r["piece"], r["counts"]) for r in sums.select("piece", "counts").collect())
    return np.frombuffer(b"".join(c for _, c in rows), dtype=np.int64)


def _looked_up(ids: DataFrame, keep: list[str], sizes: tuple[np.ndarray, np.ndarray], index: PairIndex,
               counts: np.ndarray) -> DataFrame:
    """Per document its alignment and, over its links in the index, the sums of their counts."""
    # All pairs of a first token are in the same index.
    highest = np.zeros(len(sizes[0]), dtype=np.int64)
    np.maximum.at(highest, index.keys >> 32, counts)
    shared = ids.sparkSession.sparkContext.broadcast((index, counts, counts == highest[index.keys >> 32]))
    fields = ids.select(*keep).schema.fields + T.StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string").fields

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, own_counts, best = shared.value
        for part, aligned in _aligned(batches, sizes):
            keys, links, group = aligned.links()
            codes, distinct = pd.factorize(keys)
            numbers = own.lookup(distinct)
            held = numbers >= 0
            pair_count, pair_best = np.zeros((2, len(distinct)), dtype=np.int64)
            pair_count[held], pair_best[held] = own_counts[numbers[held]], best[numbers[held]]
            cuts = np.searchsorted(group, aligned.doc_group)

            def per_document(values: np.ndarray) -> np.ndarray:
                return np.diff(np.r_[0, np.cumsum(values)][cuts])

            out = part[keep].copy()
            out["n_a"], out["n_b"] = np.diff(aligned.doc_a), np.diff(aligned.doc_b)
            out["n_groups"], out["n_links"] = np.diff(aligned.doc_group), per_document(links)
            out["n_best"] = per_document(links * pair_best[codes])
            out["count_sum"] = per_document(links * pair_count[codes])
            out["groups_sha256"] = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in aligned.groups_text()]
            yield out

    return ids.mapInPandas(search, T.StructType(fields))


def align_tokenizers(df: DataFrame, ranks_file: str, piece_model: bytes, text_col: str = "text",
                     keep: tuple[str, ...] = ("doc_id",), index_pairs: int = INDEX_PAIRS) -> DataFrame:
    """Per text the groups and links of its tokens, and how common the linked pairs are.

    Adds to the columns ``keep``: ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is in more documents than, or as
    many as, any other pair of its first token), ``count_sum`` (documents of
    the pair, summed over the links) and ``groups_sha256``.
    """
    sizes = TokenizerPair(ranks_file, piece_model).sizes
    names = [f"kept_{i}" for i in range(len(keep))]
    df = df.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(text_col).alias("text"))
    ids = materialize(encode_pairs(df, "text", names, ranks_file, piece_model)
                      .withColumn("row", F.monotonically_increasing_id()), "ids")
    pairs = materialize(_distinct_pairs(ids, sizes), "pairs")
    parts = max(1, -(-pairs.count() // index_pairs))
    part = F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(parts))
    found = []
    for i in range(parts):
        keys = pairs.where(part == i).toArrow()["pair"].to_numpy()
        index = PairIndex(keys)
        found.append(_looked_up(ids, ["row", *names], sizes, index, _document_counts(ids, sizes, index)))
    result = found[0]
    if parts > 1:
        rest = [c for c in result.columns if c not in ("row", "n_best", "count_sum")]
        result = (reduce(DataFrame.unionByName, [materialize(f, "looked-up") for f in found]).groupBy("row")
                  .agg(*[F.first(c).alias(c) for c in rest], F.sum("n_best").alias("n_best"),
                       F.sum("count_sum").alias("count_sum")))
    return result.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_a", "n_b", "n_groups", "n_links",
                         "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer on every document."""
    docs = documents(spark, tables_dir)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokenizers(docs, tokenizer_file("byte_bpe_50k.tiktoken"), model)
