"""Jobs over reviewer verdicts: consensus, conflicts, agreement, and
detection quality measured against the consensus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import criteria
from ..operators import reviews, scoring
from ..session import broadcast_if_small
from .common import PUBLISHED_SCORED, table
from .published import scored_points

DIST = scoring.DISTANCE


def review_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed verdict per reviewed point, from messy and conflicting verdicts."""
    return reviews.consensus(table(spark, tables_dir, "point_reviews"))


def review_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points with at least one counted outlier and one counted inlier vote.

    ``dataset`` is that of the point's latest-loaded row (ties to the lesser
    name); ``reviewers`` lists the distinct reviewers of its counted votes.
    """
    votes = reviews.counted_votes(table(spark, tables_dir, "point_reviews"))
    per_point = (votes.groupBy("point_id")
                 .agg(F.count(F.when(F.col("vote") == reviews.OUTLIER, 1)).alias("n_outlier"),
                      F.count(F.when(F.col("vote") == reviews.INLIER, 1)).alias("n_inlier"),
                      F.array_sort(F.collect_set("reviewer")).alias("reviewers"))
                 .filter((F.col("n_outlier") > 0) & (F.col("n_inlier") > 0)))
    ids = broadcast_if_small(per_point.select("point_id"))
    latest = (table(spark, tables_dir, "points").join(ids, "point_id", "left_semi")
              .groupBy("point_id")
              .agg(F.min(F.struct((-F.unix_micros("loaded_at")).alias("t"), "dataset")).alias("m"))
              .select("point_id", F.col("m.dataset").alias("dataset")))
    return (per_point.join(latest, "point_id", "left")
            .select("point_id", "dataset", "n_outlier", "n_inlier", "reviewers"))


def reviewer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: counted votes on points with a consensus, and how many agree."""
    rv = table(spark, tables_dir, "point_reviews")
    agreed = reviews.consensus(rv).filter(F.col("consensus").isNotNull()).select("point_id", "consensus")
    votes = reviews.counted_votes(rv).join(agreed, "point_id")
    return (votes.groupBy("reviewer")
            .agg(F.count(F.lit(1)).alias("n_votes"),
                 F.count(F.when(F.col("vote") == F.col("consensus"), 1)).alias("n_agree"))
            .withColumn("agreement", F.col("n_agree") / F.col("n_votes")))


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    agreed = (review_consensus(spark, tables_dir).filter(F.col("consensus").isNotNull())
              .select("point_id", "consensus"))
    return scored_points(spark, tables_dir).join(agreed, "point_id")


def _confusion(flag, truth_outlier):
    return [F.count(F.when(flag & truth_outlier, 1)).alias("tp"),
            F.count(F.when(flag & ~truth_outlier, 1)).alias("fp"),
            F.count(F.when(~flag & truth_outlier, 1)).alias("fn"),
            F.count(F.when(~flag & ~truth_outlier, 1)).alias("tn")]


def evaluate_against_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: flags from the published-set scoring against reviewer consensus."""
    rows = _labelled(spark, tables_dir)
    truth = F.col("consensus") == reviews.OUTLIER
    c = rows.groupBy("dataset").agg(*_confusion(F.col("is_outlier"), truth))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select("dataset", "tp", "fp", "fn", "tn",
                    F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
                    F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"))


TUNE_MULTIPLIERS = tuple(i / 10 for i in range(20, 41))


def tune_threshold_multiplier(spark: SparkSession, tables_dir: str,
                              multipliers=TUNE_MULTIPLIERS) -> DataFrame:
    """Per dataset, the multiplier in [2, 4] with the best F1 against the reviews.

    All candidate multipliers are counted in one pass over the labelled points;
    ties go to the greatest ``a``.
    """
    rows = _labelled(spark, tables_dir)
    truth = F.col("consensus") == reviews.OUTLIER
    aggs = []
    for i, a in enumerate(multipliers):
        flag = criteria.is_outlier(DIST, "mu", "sigma", F.lit(a))
        aggs += [F.count(F.when(flag & truth, 1)).alias(f"tp{i}"),
                 F.count(F.when(flag & ~truth, 1)).alias(f"fp{i}"),
                 F.count(F.when(~flag & truth, 1)).alias(f"fn{i}")]
    c = rows.groupBy("dataset").agg(F.count(F.when(truth, 1)).alias("_pos"), *aggs)
    cand = F.array(*[F.struct(F.lit(float(a)).alias("a"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
                     for i, a in enumerate(multipliers)])
    long = c.filter(F.col("_pos") > 0).select("dataset", F.inline(cand))
    long = long.withColumn("f1", (F.lit(2) * F.col("tp"))
                           / (F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn")))
    best = long.groupBy("dataset").agg(F.max(F.struct("f1", "a", "tp", "fp", "fn")).alias("b"))
    return best.select("dataset", F.col("b.a").alias("best_a"), F.col("b.f1").alias("f1"),
                       F.col("b.tp").alias("tp"), F.col("b.fp").alias("fp"),
                       F.col("b.fn").alias("fn"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_VOTES_CTE = r"""
votes AS (
  SELECT *, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS vote FROM point_reviews
),
consensus AS (
  SELECT point_id, count(*) AS n_reviews, count(*) FILTER (WHERE vote = 'outlier') AS n_outlier,
         count(*) FILTER (WHERE vote = 'inlier') AS n_inlier,
         CASE WHEN count(*) FILTER (WHERE vote = 'outlier') > count(*) FILTER (WHERE vote = 'inlier') THEN 'outlier'
              WHEN count(*) FILTER (WHERE vote = 'inlier') > count(*) FILTER (WHERE vote = 'outlier') THEN 'inlier'
         END AS consensus, max(reviewed_at) AS last_reviewed_at
  FROM votes GROUP BY point_id
)"""

REVIEW_CONSENSUS_SQL = "WITH" + _VOTES_CTE + """
SELECT point_id, n_reviews, n_outlier, n_inlier, consensus, last_reviewed_at FROM consensus"""

REVIEW_CONFLICTS_SQL = "WITH" + _VOTES_CTE + """,
c AS (
  SELECT point_id, count(*) FILTER (WHERE vote = 'outlier') AS n_outlier,
         count(*) FILTER (WHERE vote = 'inlier') AS n_inlier,
         list_sort(list_distinct(list(reviewer))) AS reviewers
  FROM votes WHERE vote IN ('outlier', 'inlier') GROUP BY point_id
),
d AS (
  SELECT point_id, dataset FROM (
    SELECT point_id, dataset, row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC, dataset) AS rn
    FROM points) WHERE rn = 1
)
SELECT c.point_id, d.dataset, c.n_outlier, c.n_inlier, c.reviewers
FROM c LEFT JOIN d USING (point_id) WHERE c.n_outlier > 0 AND c.n_inlier > 0"""

REVIEWER_AGREEMENT_SQL = "WITH" + _VOTES_CTE + """
SELECT v.reviewer, count(*) AS n_votes, count(*) FILTER (WHERE v.vote = c.consensus) AS n_agree,
       count(*) FILTER (WHERE v.vote = c.consensus) / count(*) AS agreement
FROM votes v JOIN consensus c USING (point_id)
WHERE v.vote IN ('outlier', 'inlier') AND c.consensus IS NOT NULL
GROUP BY v.reviewer"""

_LABELLED = PUBLISHED_SCORED.rstrip() + "," + _VOTES_CTE + """,
labelled AS (
  SELECT s.*, c.consensus FROM scored s JOIN consensus c USING (point_id) WHERE c.consensus IS NOT NULL
)"""

EVALUATE_AGAINST_REVIEWS_SQL = _LABELLED + """
SELECT dataset, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM (
  SELECT dataset,
         count(*) FILTER (WHERE is_outlier AND consensus = 'outlier') AS tp,
         count(*) FILTER (WHERE is_outlier AND consensus <> 'outlier') AS fp,
         count(*) FILTER (WHERE NOT is_outlier AND consensus = 'outlier') AS fn,
         count(*) FILTER (WHERE NOT is_outlier AND consensus <> 'outlier') AS tn
  FROM labelled GROUP BY dataset)"""

TUNE_THRESHOLD_MULTIPLIER_SQL = _LABELLED + """,
grid AS (SELECT i / 10 AS a FROM range(20, 41) t(i)),
flags AS (
  SELECT l.dataset, l.consensus, g.a AS a_try,
         (l.sigma > 1e-9 * l.mu AND l.euclideanDistanceFromCenter > l.mu + g.a * l.sigma) AS f
  FROM labelled l CROSS JOIN grid g
),
counts AS (
  SELECT dataset, a_try AS a,
         count(*) FILTER (WHERE f AND consensus = 'outlier') AS tp,
         count(*) FILTER (WHERE f AND consensus <> 'outlier') AS fp,
         count(*) FILTER (WHERE NOT f AND consensus = 'outlier') AS fn
  FROM flags GROUP BY dataset, a_try
),
scored_a AS (SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1 FROM counts WHERE tp + fn > 0)
SELECT dataset, a AS best_a, f1, tp, fp, fn FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY f1 DESC, a DESC) AS rn FROM scored_a)
WHERE rn = 1"""
