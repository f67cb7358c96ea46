"""Byte-level BPE: encoding through an index of pair occurrences, and decoding.

The different words of a batch are merged together.  An index maps each pair
that has a merge rank to all its positions; ranks are applied in ascending
order, each to all its positions at once, and only the lists of the pairs
beside a merged position change.

Defined results: a null text encodes like an empty one, to no ids; equal texts
get equal ids; strings of special tokens become their ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import documents

#: How a text is split into words before merging; ``\\s`` is spelled out, as it
#: takes in more characters in Python than in the tokenizer format.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Where a text can't be cut before a space without changing its words.
_BOUND_SPACE = re.compile(r"\s (?:\s|\Z)")
CACHE_PIECES = 300_000
#: Texts whose new words are merged together.
TEXTS_AT_ONCE = 500


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of a byte-level BPE vocabulary in tokenizer JSON."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self.token_bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: content.encode() for content, i in self.special.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs])
        self.right = np.array([vocab[b] for _, b in pairs])
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        keys = (self.left << 32) | self.right
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.words = regex.compile(WORD_PATTERN)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.special_ids = {content: np.array([i], dtype="<u4").tobytes() for content, i in self.special.items()}
        self.known: dict[str, bytes] = {}  # ids of a text piece that follows a space

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where there is none."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of_key[at], -1)

    def merge(self, words: list[str], pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as little-endian unsigned 32-bit numbers.

        ``words`` and ``pieces`` (none empty) are two ways to cut the same
        text; pairs are merged within words only.
        """
        if not pieces:
            return []
        symbols = self.byte_ids[np.frombuffer("".join(words).encode(), dtype=np.uint8)]
        word_ends, piece_ends = (np.cumsum(np.fromiter(map(len, map(str.encode, parts)), dtype=np.int64))
                                 for parts in (words, pieces))
        following, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        following[word_ends - 1] = -1
        before[np.r_[0, word_ends[:-1]]] = -1

        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(starts: np.ndarray) -> None:
            ranks = self._ranks(symbols[starts], symbols[following[starts]])
            starts, ranks = starts[ranks >= 0], ranks[ranks >= 0]
            if not len(starts):
                return
            order = np.argsort(ranks, kind="stable")
            starts, ranks = starts[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, some in zip(ranks[np.r_[0, cuts]].tolist(), np.split(starts, cuts)):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(some)

        index(np.flatnonzero(following >= 0))
        while active:
            rank = heapq.heappop(active)
            left, right = self.left[rank], self.right[rank]
            at = np.sort(np.concatenate(positions.pop(rank)))
            at = at[np.r_[True, at[1:] != at[:-1]] & (symbols[at] == left) & (following[at] >= 0)]
            at = at[symbols[following[at]] == right]
            if left == right and len(at) > 1:  # of overlapping pairs, as in "aaa", every second one
                fresh = np.r_[True, following[at[:-1]] != at[1:]]
                run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            beyond = following[gone]
            symbols[at], symbols[gone], following[at] = self.merged[rank], -1, beyond
            inner = beyond >= 0
            before[beyond[inner]] = at[inner]
            ahead = before[at]
            index(np.concatenate([at[inner], ahead[ahead >= 0]]))

        alive = symbols >= 0
        ids = symbols[alive].astype("<u4").tobytes()
        stops = np.cumsum(alive)[piece_ends - 1] * 4
        return [ids[a:b] for a, b in zip(np.r_[0, stops[:-1]].tolist(), stops.tolist())]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts or pieces, whatever they hold."""
        split = [[p for p in self.at_special.split(t) if p] for t in texts]
        parts = list({p for own in split for p in own if p not in self.special})
        words = [w for p in parts for w in self.words.findall(p)]
        ids = self.special_ids | dict(zip(parts, self.merge(words, parts)))
        return [b"".join(map(ids.__getitem__, own)) for own in split]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit numbers."""
        known = self.known
        if len(known) > CACHE_PIECES:
            known.clear()
        cut = [None if _BOUND_SPACE.search(t) or any(s in t for s in self.special) else t.split(" ") for t in texts]
        missing = {p for pieces in cut if pieces for p in pieces}.difference(known)
        # A piece with white space at its end would run into the next one.
        plain = [" " + p for p in missing if p and not p[-1].isspace()]
        known.update(zip([p[1:] for p in plain], self.merge(self.words.findall("".join(plain)), plain)))
        others = [p for p in missing if not p or p[-1].isspace()]
        known.update(zip(others, self._encode_whole([" " + p for p in others])))
        starts = self._encode_whole([t if pieces is None else pieces[0] for t, pieces in zip(texts, cut)])
        return [start if pieces is None else start + b"".join(map(known.__getitem__, pieces[1:]))
                for start, pieces in zip(starts, cut)]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode(
            "utf-8", "replace")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


#: One coder for each vocabulary in a Python worker, which serves many tasks.
_CODERS: dict[int, ByteBpe] = {}


def _coder(tokenizer_json: str) -> ByteBpe:
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _CODERS:
        _CODERS[key] = ByteBpe(tokenizer_json)
    return _CODERS[key]


class BpeColumns:
    """Encoding and decoding of columns; the vocabulary is sent to the executors once."""

    def __init__(self, spark: SparkSession, tokenizer_json: str):
        shared = spark.sparkContext.broadcast(tokenizer_json)

        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            own = _coder(shared.value)
            for texts in batches:
                yield pd.Series(own.encode_batch([t or "" for t in texts]), dtype=object)
            own.known.clear()  # the worker process outlives the task

        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            own = _coder(shared.value)
            for ids in batches:
                yield ids.map(own.decode)

        def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            own = _coder(shared.value)
            for texts in batches:
                rows = []
                for some in batched(texts, TEXTS_AT_ONCE):
                    rows += [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest())
                             for ids in own.encode_batch([t or "" for t in some])]
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            own.known.clear()

        self._digests = F.pandas_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
        self._encode = F.pandas_udf(encode, T.BinaryType())
        self._decode = F.pandas_udf(decode, T.StringType())

    def encode(self, text: Column) -> Column:
        """Packed ids (binary, four bytes each) of a text column."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)

    def digests(self, text: Column) -> Column:
        """Number of ids of a text, and SHA-256 of the packed ids and of the text decoded from them.

        One Python step does all, so a task holds one vocabulary and ids never travel.
        """
        return self._digests(text)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the decoded text."""
    bpe = BpeColumns(spark, tokenizer_file("byte_bpe_50k.json"))
    return documents(spark, tables_dir).select("doc_id", bpe.digests(F.col("text")).alias("coded")).select("doc_id", "coded.*")
