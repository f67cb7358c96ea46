"""Connected components of a table of links, by label spreading with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node reachable) for links of columns ``a`` and ``b``.

    In every pass a node takes the least label among its neighbours, then the
    label of that label, so long chains halve.  Labels live in written tables;
    the driver only sees how many of them changed.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    changed = 1
    while changed:
        labels = materialize(labels, "labels")
        spread = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                  .agg(F.min("root").alias("near")))
        lower = (labels.join(spread, "node")
                 .select("node", "root", F.least("root", "near").alias("low")))
        jump = labels.select(F.col("node").alias("low"), F.col("root").alias("beyond"))
        following = materialize(
            lower.join(jump, "low", "left")
            .select("node", F.least("low", "beyond").alias("next"), "root"), "labels")
        changed = following.where("next < root").count()
        labels = following.select("node", F.col("next").alias("root"))
    return labels
