"""Token counts that follow edits without encoding a text again.

A text is cut before single spaces between words, where no token can span the
cut.  The pieces are the leaves of a segment tree of character and token
counts.  An edit rewrites the leaves it touches and one more on each side,
encodes only those, and updates the sums above them.

Defined results: a null text is an empty one; an edit beyond the end appends;
a null list of edits is an empty one; equal texts and edits count the same.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import tokenizer_file

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_PIECES = 500_000
_CUT = re.compile(r"(?<=\S) (?=\S)")
_COUNTERS: dict[int, PieceCounter] = {}


class PieceCounter:
    """Numbers of tokens of text pieces, by a file of ranked byte strings."""

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=WORD_PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))

    def after_space(self, pieces: list[str]) -> list[int]:
        """Token counts of pieces that each follow a space."""
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        known = self.known
        for piece in set(pieces).difference(known):
            known[piece] = self.count(" " + piece)
        return list(map(known.__getitem__, pieces))


class EditedText:
    """A text with a segment tree over its pieces; ``n_tokens`` holds after every edit."""

    def __init__(self, text: str, counter: PieceCounter):
        self.count = counter.count
        self.pieces = _CUT.split(text)  # all but the first follow a space
        self.rewritten: dict[int, str] = {}
        self.room = 1 << (len(self.pieces) - 1).bit_length()
        chars = np.fromiter(map(len, self.pieces), dtype=np.int64, count=len(self.pieces)) + 1
        chars[0] -= 1
        self.chars = self._tree(chars)
        self.tokens = self._tree([counter.count(self.pieces[0]), *counter.after_space(self.pieces[1:])])
        self.encoded_chars = 0

    def _leaf(self, i: int) -> str:
        return self.rewritten[i] if i in self.rewritten else " " * (i > 0) + self.pieces[i]

    def _tree(self, values: list[int] | np.ndarray) -> np.ndarray:
        tree = np.zeros(2 * self.room, dtype=np.int64)
        tree[self.room:self.room + len(values)] = values
        level = self.room
        while level > 1:
            tree[level // 2:level] = tree[level:2 * level:2] + tree[level + 1:2 * level:2]
            level //= 2
        return tree

    @property
    def n_tokens(self) -> int:
        return int(self.tokens[1])

    @property
    def text(self) -> str:
        return "".join(map(self._leaf, range(len(self.pieces))))

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it."""
        node = 1
        while node < self.room:
            node *= 2
            if place >= self.chars[node]:
                place -= int(self.chars[node])
                node += 1
        return node - self.room, place

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.rewritten[leaf] = text
        node = leaf + self.room
        more_chars, more_tokens = len(text) - int(self.chars[node]), tokens - int(self.tokens[node])
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on by ``inserted``."""
        total = int(self.chars[1])
        start = min(max(start, 0), total)
        stop = min(start + max(removed, 0), total)
        first, within = self._leaf_at(min(start, max(total - 1, 0)))
        if start == total and total:
            within += 1
        last = self._leaf_at(min(max(stop - 1, start), total - 1))[0] if total else first
        before = within
        # One filled leaf more on each side, as words can join across the edit's ends.
        left, right = first - 1, last + 1
        while left >= 0 and not self._leaf(left):
            left -= 1
        while right < len(self.pieces) and not self._leaf(right):
            right += 1
        left, right = max(left, 0), min(right, len(self.pieces) - 1)
        before += sum(len(self._leaf(i)) for i in range(left, first))
        region = "".join(map(self._leaf, range(left, right + 1)))
        region = region[:before] + inserted + region[before + stop - start:]
        self.encoded_chars += len(region)
        for leaf in range(left, right + 1):
            if leaf != left and self._leaf(leaf):
                self._set(leaf, "", 0)
        self._set(left, region, self.count(region))


def _counter(ranks: str) -> PieceCounter:
    key = zlib.crc32(ranks.encode())
    if key not in _COUNTERS:
        _COUNTERS[key] = PieceCounter(ranks)
    return _COUNTERS[key]


def count_edited_tokens(texts: DataFrame, ranks: str | None = None, id_column: str = "doc_id",
                        text_column: str = "text", edits_column: str = "edits") -> DataFrame:
    """Token counts before and after each text's edits.

    ``edits`` is an array of (start, removed, inserted), applied in order, each
    to the text that the one before left.  ``encoded_chars`` is how much text
    the edits made it encode again.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.col(f"{edits_column}.start").alias("start"), F.col(f"{edits_column}.removed").alias("removed"),
                        F.col(f"{edits_column}.inserted").alias("inserted"))
    long = T.LongType()
    names = ("n_tokens", "n_tokens_edited", "n_edits", "encoded_chars")
    schema = T.StructType([rows.schema["id"], *(T.StructField(name, long) for name in names)])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(shared.value)
        for batch in batches:
            found = []
            for text, *edits in zip(*(batch[c] for c in ("text", "start", "removed", "inserted"))):
                tree = EditedText(text or "", counter)
                n_tokens, edits = tree.n_tokens, list(zip(*(e if e is not None else () for e in edits)))
                for start, removed, inserted in edits:
                    tree.edit(int(start), int(removed), inserted or "")
                found.append((n_tokens, tree.n_tokens, len(edits), tree.encoded_chars))
            made = pd.DataFrame(found, columns=names)
            made.insert(0, "id", batch["id"].to_numpy())
            yield made

    return rows.mapInPandas(count, schema).withColumnRenamed("id", id_column)
