"""Toxic passages as maximum-scoring segments of word log-odds.

Words and word beginnings get log-odds between toxic and other labelled texts,
smoothed by a Dirichlet prior.  What is not significant costs a small penalty
instead.  One linear scan per text then finds all maximal segments; extreme
value statistics turn the best one's score into a probability that takes the
text's length into account.

Evidence is counted in different contexts (the word before), not occurrences,
so a text that was copied a thousand times counts once.

Defined results: a null or blank text has no segment and scores the prior;
equal texts score the same; scores depend on nothing but the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .columns import documents, let, words_of

#: At most so many labelled texts of each class are fitted on, chosen by a hash of their id.
SAMPLE_PER_CLASS = 5000
MAX_FEATURES = 20000
MIN_Z = 4.0
#: Weaker ones reflect topic or language, and would add up over a long text.
MIN_LOG_ODDS = 2.0
PREFIXES = (3, 4, 5, 6)
PRIOR = 0.5
PENALTY = 0.05
THRESHOLD = 0.3
PUNCTUATION = ".,;:!?\"'()[]*#$%&|<>"
CACHE_WORDS = 300_000

SEGMENTS = T.ArrayType(T.StructType([
    T.StructField("first_word", T.IntegerType()), T.StructField("last_word", T.IntegerType()),
    T.StructField("score", T.DoubleType())]))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments of ``scores`` (first, last, sum), by one scan.

    Candidates are kept with the running sums at their ends; a new positive
    score is merged leftwards for as long as that raises the sum.  Each one
    also names the nearest earlier one that starts from a lower sum, so the
    search skips those between and the scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, nearest lower
    total = np.cumsum(scores)
    for i in np.flatnonzero(scores > 0).tolist():
        after = float(total[i])
        first, before, j = i, after - float(scores[i]), len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((first, i, before, after, j))
                break
            first, _, before, _, lower = found[j]
            del found[j:]
            j = lower
    return [(first, last, after - before) for first, last, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Log-odds of words and, under ``beginning*``, of word beginnings."""

    log_odds: dict[str, float]
    toxic_share: float
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        word = word.strip(PUNCTUATION)
        keys = [word, *(word[:k] + "*" for k in PREFIXES if len(word) >= k)]
        return max((self.log_odds[k] for k in keys if k in self.log_odds), default=-PENALTY)

    def _scores(self, words: list[str]) -> np.ndarray:
        known = self._known
        if len(known) > CACHE_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.word_score(word)
        return np.fromiter(map(known.__getitem__, words), dtype=np.float64, count=len(words))

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that the text is toxic, and its significant segments.

        Scores are log-likelihood ratios, so among other texts of n words a
        segment of score s or more turns up about n * exp(-s) times.
        """
        words = (text or "").lower().split()
        segments = maximal_segments(self._scores(words)) if words else []
        chance = {s: -math.expm1(-len(words) * math.exp(-s[2])) for s in segments}
        least = min(chance.values(), default=1.0)
        share = self.toxic_share
        return share / (share + (1 - share) * least), [s for s, p in chance.items() if p <= 0.05]


def _spread(key: Column) -> Column:
    return F.xxhash64(key.cast("string"), F.lit("sample"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic); rows with a null label are left out.

    At most ``sample_per_class`` texts of each class are read for the word
    counts, which bounds the work; fewer labels are all used.
    """
    labels = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n, n_toxic = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    chosen = [labels.where(F.col("toxic") == side).orderBy(_spread(F.col("doc_id")), "doc_id").limit(sample_per_class)
              for side in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    words = F.transform(words_of(F.lower("text")), lambda w: F.btrim(w, F.lit(PUNCTUATION)))
    pairs = let(words, lambda all_: F.transform(all_, lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get(all_, i - 1)).alias("before"))))
    contexts = texts.select("toxic", F.explode(pairs).alias("pair")).select("toxic", "pair.*").distinct()
    by_word = contexts.groupBy("word").agg(F.sum("toxic").alias("y1"), F.sum(1 - F.col("toxic")).alias("y0"))
    keys = F.array("word", *[F.when(F.length("word") >= k, F.concat(F.substring("word", 1, k), F.lit("*")))
                             for k in PREFIXES])
    counts = (by_word.select(F.explode(F.array_compact(keys)).alias("key"), "y1", "y0")
              .groupBy("key").agg(F.sum("y1").alias("y1"), F.sum("y0").alias("y0")))
    totals = contexts.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("n1"),
                          F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0)).alias("n0"))
    a1, a0 = F.col("y1") + PRIOR, F.col("y0") + PRIOR
    odds = F.log(a1 / (F.col("n1") + 1)) - F.log(a0 / (F.col("n0") + 1))
    rows = counts.join(F.broadcast(totals), F.lit(True))
    best = (rows.select("key", odds.alias("odds"), (odds / F.sqrt(1 / a1 + 1 / a0)).alias("z"))
            .where((F.col("z") >= MIN_Z) & (F.col("odds") >= MIN_LOG_ODDS)).orderBy(F.desc("z"), "key").limit(MAX_FEATURES).collect())
    share = min(0.25, (n_toxic + 1) / (n + 2))
    return ToxicityModel({r["key"]: r["odds"] for r in best}, share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Per document its ``score`` (0 to 1) and its toxic ``segments`` in words."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType()),
                           T.StructField("segments", SEGMENTS)])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            judged = [model.judge(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "score": [s for s, _ in judged],
                                "segments": [found for _, found in judged]})

    return rows.mapInPandas(judge, schema).withColumnRenamed("id", id_column)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The documents that score below ``THRESHOLD``, columns unchanged."""

    def keep(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.judge(text)[0] < THRESHOLD for text in texts])

    return docs.filter(F.pandas_udf(keep, T.BooleanType())(F.col(text_column)))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels outside the held-out quarter."""
    return read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels that are not held out."""
    docs = documents(spark, tables_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, tables_dir)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "segments")
