"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once and falls into one of ``BINS`` bins,
which keep their least hash.  An empty bin borrows from the first filled bin
in a random order of its own (optimal densification), so short texts get whole
fingerprints.  Only ``BITS`` low-order bits of each bin are stored; bins that
agree by chance are corrected for when fingerprints are compared.

Defined results: a null or blank text counts as one empty shingle, a text of
fewer than five words as one shingle; equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

SHINGLE_WORDS = 5
BINS = 512
BITS = 4
CACHE_WORDS = 500_000

_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_FACTORS = np.random.default_rng(7).integers(1 << 62, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
#: ``_ORDER[i, j]``: how late bin ``i`` asks bin ``j`` for a value.
_ORDER = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1).astype(np.uint16)
_BIN_SALTS = np.random.default_rng(13).integers(0, 1 << 63, BINS, dtype=np.uint64)
_WORD_HASHES: dict[bytes, int] = {}


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _shingle_hashes(text: str | None) -> np.ndarray:
    known = _WORD_HASHES
    if len(known) > CACHE_WORDS:
        known.clear()
    words = (text or "").encode().split()
    for word in set(words).difference(known):
        known[word] = xxh64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    if len(hashes) < SHINGLE_WORDS:
        hashes = np.r_[hashes, np.zeros(SHINGLE_WORDS - len(hashes), dtype=np.uint64)]
    n = len(hashes) - SHINGLE_WORDS + 1
    return _mix(sum(hashes[k:k + n] * _FACTORS[k] for k in range(SHINGLE_WORDS)))


def text_fingerprint(text: str | None) -> str:
    """``BINS`` values of ``BITS`` (4) bits each, in hexadecimal digits."""
    hashes = np.sort(_shingle_hashes(text))
    bins = (hashes >> _BIN_SHIFT).astype(np.int64)
    first = np.r_[True, bins[1:] != bins[:-1]]
    filled, least = bins[first], hashes[first]
    values = np.zeros(BINS, dtype=np.uint64)
    values[filled] = least
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        values[empty] = least[_ORDER[np.ix_(empty, filled)].argmin(axis=1)]
    # Mixed with the bin's number, a value borrowed many times agrees by chance in each bin anew.
    values = (_mix(values + _BIN_SALTS) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (values[0::2] << 4 | values[1::2]).tobytes().hex()


@pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(text_fingerprint)


def _agreement(a: str, b: str) -> float:
    different = np.frombuffer(bytes.fromhex(a), np.uint8) ^ np.frombuffer(bytes.fromhex(b), np.uint8)
    equal = int((different < 16).sum() + (different & 15 == 0).sum()) / BINS
    by_chance = 1 / (1 << BITS)
    return max(0.0, (equal - by_chance) / (1 - by_chance))


@pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of common shingles of two fingerprinted texts, from 0 to 1."""
    return pd.Series([_agreement(x, y) for x, y in zip(a, b)])


def fingerprint_texts(docs: DataFrame, text_columns: dict[str, str]) -> DataFrame:
    """``docs`` with each text column replaced by its fingerprint under a new name."""
    others = [c for c in docs.columns if c not in text_columns]
    return docs.select(*others, *[fingerprint(F.col(c)).alias(name) for c, name in text_columns.items()])
