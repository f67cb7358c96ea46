"""Packing tokenised documents into fixed-length sequences as a cutting-stock problem.

A document longer than a sequence is cut into full sequences and a rest.  The
histogram of piece lengths, in steps of ``STEP`` tokens, states a linear
program over patterns (how many pieces of each length share a sequence).
Column generation solves it: a knapsack recursion finds the pattern that the
current prices make most worthwhile, until none is.  Whole multiples of the
patterns are then dealt to the pieces by their rank within their length.

The driver sees the histogram and the patterns only; both are bounded by the
number of length steps, whatever the corpus holds.

Defined results: a null text is an empty one, whose only id is the end id;
repeated rows are packed each; no token is dropped or repeated.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ..session import materialize
from .bpe import tokenizer_file
from .columns import documents

SEQUENCE_TOKENS = 4096
STEP = 32
END_ID = 2
#: Pieces of one length are ranked in so many groups side by side.
RANK_GROUPS = 128
CACHE_WORDS = 300_000
#: So many words stay known from one task to the next.
KEPT_WORDS = 60_000
STOPS = ".,;:!?"
_BATCH = 200
_TEXTS = 500


def _stays_letters(word: str) -> bool:
    """Whether a word is letters only, also once composed and in lower case.

    Some letters, such as the Turkish dotted capital, become a letter and a
    mark, and a mark forms one run with the punctuation after it.
    """
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordTokenizer:
    """Ids by a tokenizer that drops white space, so words can be encoded once each."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark, self.mark_id = max(((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items()),
                                      key=lambda pair: pair[1])
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _lettered(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that are letters only.

        Each becomes one run of tokens whose last one ends a word, so they can
        share a text with spaces between them.
        """
        found: dict[str, bytes] = {}
        for i in range(0, len(words), _BATCH):
            some = words[i:i + _BATCH]
            ids = self._ids(" ".join(some))
            stops = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(stops) == len(some):
                packed = ids.tobytes()
                found.update(zip(some, (packed[a:b] for a, b in zip([0, *stops], stops))))
            else:  # a letter newer than the tokenizer's own tables
                found.update((w, self._ids(w).tobytes()) for w in some)
        return found

    def _marked(self, words: list[str]) -> dict[str, bytes]:
        """Ids of any words without ``<``, with a special token between them."""
        found: dict[str, bytes] = {}
        for i in range(0, len(words), _BATCH):
            some = words[i:i + _BATCH]
            ids = self._ids(self.mark.join(some))
            ends = np.r_[np.flatnonzero(ids == self.mark_id), len(ids)].tolist()
            packed = ids.tobytes()
            found.update(zip(some, (packed[4 * a:4 * b] for a, b in zip([0, *(e + 1 for e in ends)], ends))))
        return found

    def _learn(self, words: set[str]) -> None:
        """Encode words; punctuation after what stays letters is a run of its own."""
        lettered, stems, others = [], [], {""}
        for word in words:
            stem = word.rstrip(STOPS)
            if _stays_letters(stem):
                lettered.append(word)
                stems.append(stem)
            else:
                others.add(word)
        tails = [word[len(stem):] for word, stem in zip(lettered, stems)]
        others.update(tails)
        known, ids = self.known, self._lettered(list(set(stems)))
        known.update(self._marked([w for w in others if "<" not in w]))
        known.update((w, self._ids(w).tobytes()) for w in others if "<" in w)
        known.update(zip(lettered, (ids[stem] + known[tail] for stem, tail in zip(stems, tails))))

    def encode_batch(self, texts: Sequence[str]) -> list[bytes]:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit numbers; only some texts are split at a time."""
        for some in batched(texts, _TEXTS):
            yield from self.encode_batch(some)


#: One tokenizer for each vocabulary in a Python worker, which serves many tasks.
_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(tokenizer_json: str) -> WordTokenizer:
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(tokenizer_json)
    return _TOKENIZERS[key]


def tokenised_pieces(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Pieces of at most ``SEQUENCE_TOKENS`` ids that make up each document and its end id."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    long = T.LongType()
    schema = T.StructType([rows.schema["id"], *(T.StructField(name, long) for name in (
        "start", "length", "ids_crc32", "doc_tokens"))])
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            pieces = []
            for key, ids in zip(batch["id"], tokenizer.encode(t or "" for t in batch["text"])):
                ids += end
                for a in range(0, len(ids), 4 * SEQUENCE_TOKENS):
                    own = ids[a:a + 4 * SEQUENCE_TOKENS]
                    pieces.append((key, a // 4, len(own) // 4, zlib.crc32(own), len(ids) // 4))
            made = pd.DataFrame(pieces, columns=schema.names)
            made["id"] = made["id"].astype(batch["id"].dtype)
            yield made
        # The worker process outlives the task; common words are met first.
        tokenizer.known = dict(islice(tokenizer.known.items(), KEPT_WORDS))

    return rows.mapInPandas(cut, schema)


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of one sequence, by a knapsack recursion.

    ``prices[i]`` is the value of a piece of ``i + 1`` steps.
    """
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        n = min(room, len(prices))
        options = prices[:n] + value[room - n:room][::-1]
        i = int(np.argmax(options))
        value[room], last[room] = (options[i], i) if options[i] > value[room - 1] else (value[room - 1], -1)
    counts, room = np.zeros(len(prices), dtype=np.int64), capacity
    while room > 0:
        if last[room] >= 0:
            counts[last[room]] += 1
            room -= last[room]
        room -= 1
    return float(value[capacity]), counts


def cutting_patterns(demand: np.ndarray, capacity: int, tolerance: float = 0.005) -> list[tuple[np.ndarray, int]]:
    """Patterns with their multiples that hold ``demand[i]`` pieces of ``i + 1`` steps each.

    The best pattern's value is also the most by which the solution can exceed
    the optimum, so the search ends when that is at most 1 + ``tolerance``.
    """
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    # Start from patterns of one length each; every step swaps a better one in.
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / (capacity // sizes))
    # A little more demand, different for each length, keeps equal ratios from making the steps go in circles.
    wanted = demand[sizes - 1] + 1e-3 * np.sqrt(sizes)
    used = (inverse * wanted).sum(axis=1)
    while True:
        prices = np.zeros(len(demand))
        prices[sizes - 1] = np.maximum(inverse.sum(axis=0), 0)
        value, counts = best_pattern(prices, capacity)
        if value <= 1 + tolerance:
            break
        entering = counts[sizes - 1].astype(float)
        change = (inverse * entering).sum(axis=1)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(np.argmin(ratios))
        columns[:, leaving] = entering
        inverse[leaving] /= change[leaving]
        others = np.arange(len(sizes)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
        used = np.maximum((inverse * wanted).sum(axis=1), 0)

    left, patterns = demand.copy(), []
    for column, times in zip(columns.T, np.floor(used + 1e-6).astype(np.int64).tolist()):
        pattern = np.zeros_like(demand)
        pattern[sizes - 1] = column.round().astype(np.int64)
        held = pattern > 0
        times = min(times, int((left[held] // pattern[held]).min()))
        if times > 0:
            patterns.append((pattern, times))
            left = left - times * pattern
    while left.any():  # what rounding left over: largest pieces first
        pattern, room = np.zeros_like(demand), capacity
        for i in np.flatnonzero(left)[::-1].tolist():
            pattern[i] = min(int(left[i]), room // (i + 1))
            room -= int(pattern[i]) * (i + 1)
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        patterns.append((pattern, times))
        left = left - times * pattern
    return patterns


def pattern_slots(patterns: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (steps, first_rank, end_rank, first_sequence, per_sequence): which
    ranks of a length go to which sequences."""
    rows, sequence = [], 0
    taken: dict[int, int] = {}
    for pattern, times in patterns:
        for i in np.flatnonzero(pattern).tolist():
            start, each = taken.get(i, 0), int(pattern[i])
            rows.append((i + 1, start, start + each * times, sequence, each))
            taken[i] = start + each * times
        sequence += times
    return rows


def pack_documents(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Per piece its document, place in it, sequence and offset there."""
    spark = docs.sparkSession
    steps = F.ceil(F.col("length") / STEP).cast("int")
    pieces = materialize(
        tokenised_pieces(docs, tokenizer_json, id_column, text_column).withColumn("steps", steps)
        .withColumn("part", F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")), "pieces")

    groups = pieces.groupBy("steps", "part").agg(F.count("*").alias("n"))
    capacity = SEQUENCE_TOKENS // STEP
    demand = np.zeros(capacity, dtype=np.int64)
    for row in groups.groupBy("steps").agg(F.sum("n").alias("n")).collect():
        demand[row["steps"] - 1] = row["n"]
    slots = spark.createDataFrame(
        pattern_slots(cutting_patterns(demand, capacity)),
        "steps int, first_rank long, end_rank long, first_sequence long, per_sequence long")

    earlier = Window.partitionBy("steps").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("steps", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_group = Window.partitionBy("steps", "part").orderBy("id", "start", "ids_crc32")
    ranked = (pieces.withColumn("own", F.row_number().over(in_group) - 1)
              .join(F.broadcast(offsets), ["steps", "part"]).withColumn("rank", F.col("own") + F.col("before")))
    placed = (ranked.join(F.broadcast(slots), "steps")
              .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
              .withColumn("sequence_id", F.col("first_sequence") + F.floor(
                  (F.col("rank") - F.col("first_rank")) / F.col("per_sequence"))))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("steps"), "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of ``SEQUENCE_TOKENS`` ids."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
