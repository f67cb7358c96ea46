"""Reviewer verdicts: counted votes and per-point consensus.

A verdict counts after trimming white space and lower-casing, when it reads
``outlier`` or ``inlier``; null, ``unsure`` and anything else are ignored.
A point's consensus is the verdict with more counted votes; a tie, or no
counted vote, gives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTLIER = "outlier"
INLIER = "inlier"


def normalized_verdict(col: str = "verdict"):
    return F.lower(F.regexp_replace(F.col(col), r"\A\s+|\s+\z", ""))


def counted_votes(reviews: DataFrame) -> DataFrame:
    """Reviews with a counted verdict, in column ``vote``."""
    v = normalized_verdict()
    return reviews.withColumn("vote", v).filter(F.col("vote").isin(OUTLIER, INLIER))


def consensus(reviews: DataFrame) -> DataFrame:
    """One row per reviewed point: ``n_reviews, n_outlier, n_inlier,
    consensus, last_reviewed_at``."""
    vote = normalized_verdict()
    n_out = F.count(F.when(vote == OUTLIER, 1))
    n_in = F.count(F.when(vote == INLIER, 1))
    return (reviews.groupBy("point_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"), n_out.alias("n_outlier"),
                 n_in.alias("n_inlier"), F.max("reviewed_at").alias("last_reviewed_at"))
            .withColumn("consensus",
                        F.when(F.col("n_outlier") > F.col("n_inlier"), F.lit(OUTLIER))
                        .when(F.col("n_inlier") > F.col("n_outlier"), F.lit(INLIER)))
            .select("point_id", "n_reviews", "n_outlier", "n_inlier", "consensus",
                    "last_reviewed_at"))
