"""Exact removal of byte strings that repeat anywhere in a corpus.

Prefix-free parsing at corpus scale: a rolling hash over ``SEED`` bytes sets
triggers, and every string of ``SPAN`` bytes belongs to the least trigger in
it.  Neighbouring strings with one trigger form a phrase, so equal strings lie
at the same place beside equal triggers, whatever surrounds them.

Phrases whose trigger is unique hold no repeat and are left out.  The others
make up a dictionary of different phrases, however often each occurs.  Its
phrases meet by trigger; each task sorts their suffixes by prefix doubling, and
suffixes with equal first ``SPAN`` bytes are repeats.  What is found in a phrase
then holds at all its places.

A trigger with more than ``PART_PHRASES`` phrases is dealt to several tasks.
Each also reports the different strings it met, by 128-bit digests, and strings
that several tasks report are repeats as well.

Defined results: a null text is an empty one; a text that occurs twice or more
is removed whole if it has ``SPAN`` bytes; shorter texts are never changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from xxhash import xxh3_128_digest

from ..session import materialize
from .columns import documents

SPAN = 200
SEED = 32
#: Sorting the suffixes of so many phrases takes a task some 300 MB.
PART_PHRASES = 10_000
#: A task sorts the suffixes of about so many bytes of phrases at a time.
SLICE_BYTES = 1_000_000

_BYTE_VALUES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(2 * n, base, dtype=np.uint64)
            factors[0] = 1
            _POWERS[i] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` bytes."""
    n = len(data)
    up, down = _powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    return _mix((sums[width:] - sums[:-width]) * down[:n - width + 1])


def phrases_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigger hash, first and last string start of every phrase of a text."""
    if len(data) < SPAN:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = rolling_hashes(data, SEED)
    bits = np.uint64(len(hashes).bit_length())
    # The place in the low bits makes the first of equal hashes the least.
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = SPAN - SEED + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    trigger = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, trigger[1:] != trigger[:-1]])
    return hashes[trigger[first]], first, np.r_[first[1:], len(trigger)] - 1


def repeated_starts(phrases: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Per phrase, for each place: whether its next ``SPAN`` bytes occur in
    another place as well, and whether they are the first such string.

    Suffixes are ranked by their first 8, 16, ... bytes, each time from two ranks.
    """
    data = np.frombuffer(b"".join(phrases) + bytes(SPAN), dtype=np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    rank = np.unique(np.ascontiguousarray(words).view(">u8").ravel(), return_inverse=True)[1]
    known = 8
    while known < SPAN:
        step = min(known, SPAN - known)
        pairs = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1]
        known += step
    sizes = np.fromiter(map(len, phrases), dtype=np.int64, count=len(phrases))
    starts, counts = np.cumsum(sizes) - sizes, sizes - SPAN + 1
    inside = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    _, firsts, strings, often = np.unique(rank[inside], return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(inside), dtype=bool)
    is_first[firsts] = True
    cuts = np.cumsum(counts)[:-1]
    return np.split(often[strings] > 1, cuts), np.split(is_first, cuts)


def _runs(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) != 1)
    return list(zip(places[np.r_[0, cuts + 1]].tolist(), places[np.r_[cuts, len(places) - 1]].tolist()))


_KEY = "a long, b long"


@pandas_udf(T.ArrayType(T.LongType()))
def _triggers(texts: pd.Series) -> pd.Series:
    return pd.Series([phrases_of(np.frombuffer((t or "").encode(), np.uint8))[0].view(np.int64) for t in texts])


def _text_key(text: Column) -> list[Column]:
    """128 bits that stand for a text."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")]


_PHRASES = f"trigger long, part int, shared boolean, id binary, {_KEY}, start int, phrase binary"


def _cut_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Phrases with repeated triggers, dealt to as many parts as their trigger has."""
    columns = ["trigger", "part", "shared", "id", "a", "b", "start", "phrase"]
    rows: list[tuple] = []
    for batch in batches:
        for a, b, text, wanted, parts in batch.itertuples(index=False):
            raw = text.encode()
            hashes, first, last = phrases_of(np.frombuffer(raw, np.uint8))
            signed, parts_of = hashes.view(np.int64), dict(zip(wanted.tolist(), parts.tolist()))
            for i in np.flatnonzero(np.isin(signed, wanted)).tolist():
                trigger, phrase = int(signed[i]), raw[first[i]:last[i] + SPAN]
                key, n = xxh3_128_digest(phrase), parts_of[trigger]
                rows.append((trigger, int.from_bytes(key[:4]) % n, n > 1, key, a, b, int(first[i]), phrase))
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
    yield pd.DataFrame(rows, columns=columns)


def _match_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats within different phrases that come ordered by trigger and part.

    A row is either a run of repeated strings (``start`` to ``end`` in phrase
    ``id``) or, for a trigger shared among tasks, the digest of one ``string``;
    that has no ``id`` where it is known to repeat.
    """

    def matched(rows: pd.DataFrame) -> pd.DataFrame:
        found = [(key, 0, len(phrase), None) for key, phrase in zip(rows["id"][rows["copied"]], rows["phrase"][rows["copied"]])]
        # A trigger's only phrase can't share a string with another.
        rows = rows[rows["trigger"].duplicated(keep=False) | rows["shared"]]
        if len(rows):
            phrases = rows["phrase"].tolist()
            for key, phrase, copied, shared, often, first in zip(
                    rows["id"], phrases, rows["copied"], rows["shared"], *repeated_starts(phrases)):
                if not copied:
                    found.extend((key, p, q + SPAN, None) for p, q in _runs(np.flatnonzero(often)))
                if shared:
                    found.extend((None if copied or often[i] else key, i, None, xxh3_128_digest(phrase[i:i + SPAN]))
                                 for i in np.flatnonzero(first).tolist())
        made = pd.DataFrame(found, columns=["id", "start", "end", "string"])
        return made.astype({"start": "Int32", "end": "Int32"})

    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += int(batch["phrase"].map(len).sum())
        if size < SLICE_BYTES:
            continue
        rows = pd.concat(held, ignore_index=True)
        # The last group may go on in the next batch.
        ready = (rows["trigger"] != rows["trigger"].iloc[-1]) | (rows["part"] != rows["part"].iloc[-1])
        if ready.any():
            yield matched(rows[ready])
        held = [rows[~ready]]
        size = int(held[0]["phrase"].map(len).sum())
    if held:
        yield matched(pd.concat(held, ignore_index=True))


def repeated_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Per different text (key ``a``, ``b``) its number of ``copies`` and the
    byte ranges (``spans``) that repeated strings cover, where there are any."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(*_text_key(text), _triggers(text).alias("triggers"))
    texts = materialize(keyed.groupBy("a", "b").agg(F.count("*").alias("copies"), F.first("triggers").alias("triggers")),
                        "texts")
    each = texts.select("a", "b", F.explode("triggers").alias("trigger"))
    counts = each.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_PHRASES).cast("int").alias("parts")
    wanted = (each.distinct().join(counts, "trigger").groupBy("a", "b")
              .agg(F.collect_list(F.struct("trigger", parts)).alias("wanted"))
              .select("a", "b", F.col("wanted.trigger").alias("wanted"), F.col("wanted.parts").alias("parts")))

    bodies = (docs.select(*_text_key(text), text.alias("text")).join(wanted, ["a", "b"])
              .withColumn("copy", F.row_number().over(Window.partitionBy("a", "b").orderBy("a", "b")))
              .where("copy = 1").select("a", "b", "text", "wanted", "parts"))
    phrases = materialize(bodies.mapInPandas(_cut_phrases, _PHRASES), "phrases", compression="zstd")
    dictionary = (phrases.groupBy("trigger", "part", "shared", "id", "phrase").agg((F.count("*") > 1).alias("copied"))
                  .repartition("trigger", "part").sortWithinPartitions("trigger", "part"))
    matches = materialize(dictionary.mapInPandas(_match_phrases, "id binary, start int, end int, string binary"), "matches")
    strings = matches.where("string is not null")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    across = (strings.where("id is not null").join(again, "string", "left_semi")
              .select("id", "start", (F.col("start") + SPAN).alias("end")))
    # Written first, so that the join below can split a phrase that very many texts hold.
    repeats = materialize(matches.where("string is null").select("id", "start", "end").union(across)
                          .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("repeats")), "repeats")
    shifted = F.transform("repeats", lambda r: F.struct(
        (F.col("start") + r["start"]).alias("start"), (F.col("start") + r["end"]).alias("end")))
    spans = (phrases.select("id", "a", "b", "start").join(repeats, "id").groupBy("a", "b")
             .agg(F.array_sort(F.flatten(F.collect_list(shifted))).alias("spans")))
    return texts.select("a", "b", "copies").join(spans, ["a", "b"], "left")


_CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("n_spans", T.LongType())])


@pandas_udf(_CUT)
def _without_spans(texts: pd.Series, copies: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, n, first, last in zip(texts, copies, starts, ends):
        raw = (text or "").encode()
        if n > 1 and len(raw) >= SPAN:
            rows.append((b"", len(raw), 1))
            continue
        if first is None or not len(first):
            rows.append((raw, 0, 0))
            continue
        kept, at, n_spans, removed = [], 0, 0, 0
        for a, b in zip(first, last):
            if a > at or not n_spans:
                kept.append(raw[at:a])
                n_spans += 1
            if b > at:
                removed += b - max(a, at)
                at = b
        rows.append((b"".join(kept) + raw[at:], removed, n_spans))
    return pd.DataFrame(rows, columns=_CUT.names)


def cut_repeats(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (the document) and ``cut``: its remaining bytes, and how many
    bytes and runs of bytes were removed."""
    spans = materialize(repeated_spans(docs, text_column), "spans").where("copies > 1 or spans is not null")
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"), *_text_key(F.col(text_column)))
    joined = rows.join(spans, ["a", "b"], "left")
    return joined.select("row", _without_spans(
        "text", F.coalesce("copies", F.lit(1)), F.col("spans.start"), F.col("spans.end")).alias("cut"))


@pandas_udf(T.StringType())
def _as_text(kept: pd.Series) -> pd.Series:
    # Removal counts bytes and may leave part of a character at a seam.
    return kept.map(lambda b: b.decode("utf-8", "ignore"))


def remove_repeats(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents without their repeated strings, other columns unchanged."""
    return cut_repeats(docs, text_column).select(
        *[_as_text(F.col("cut.kept")).alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removal of repeated strings leaves of every document."""
    cut = cut_repeats(documents(spark, tables_dir))
    return cut.select("row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
                      "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
