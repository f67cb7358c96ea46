"""Raw text lines: reading landed files, and choosing which deliveries count.

A file can be delivered more than once (same path, same lines, a later
landing).  Only the earliest delivery of each path counts: least
``landed_at``, then least ``delivery_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small


def read_text_lines(spark: SparkSession, paths, dataset: str | None = None) -> DataFrame:
    """Read text files as one row per line: ``value`` and ``file_path``.

    Lines split on ``\\n`` only, so a trailing carriage return stays part of
    the line; no header, quote or whitespace handling is applied, and empty
    lines are kept as empty strings.  ``dataset`` optionally names the dataset
    all lines belong to.
    """
    df = (spark.read.option("lineSep", "\n").text(paths)
          .select(F.col("value"), F.input_file_name().alias("file_path")))
    if dataset is not None:
        df = df.withColumn("dataset", F.lit(dataset))
    return df


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """``(file_path, delivery_id)`` of the earliest delivery of each path.

    ``deliveries`` has columns ``file_path``, ``delivery_id`` and
    ``landed_at``, possibly repeated (one row per line).  The repeats are
    collapsed by a hash aggregate with map-side combine before the per-path
    minimum, so only one row per delivery crosses the shuffle.  A plain
    ``distinct`` would be optimized away, and all lines sorted by path instead.
    """
    per_delivery = deliveries.groupBy("file_path", "delivery_id").agg(F.min("landed_at").alias("landed_at"))
    return (per_delivery.groupBy("file_path")
            .agg(F.min(F.struct("landed_at", "delivery_id")).alias("first"))
            .select("file_path", F.col("first.delivery_id").alias("delivery_id")))


def with_repeat_flag(deliveries: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Add ``is_repeat``: false only for rows of the earliest delivery of their path."""
    if first is None:
        first = first_deliveries(deliveries)
    firsts = broadcast_if_small(first.select("delivery_id").withColumn("_first", F.lit(True)))
    return (deliveries.join(firsts, "delivery_id", "left")
            .withColumn("is_repeat", F.col("_first").isNull())
            .drop("_first"))


def counted_lines(lines: DataFrame) -> DataFrame:
    """Only the lines of the earliest delivery of each file path."""
    firsts = broadcast_if_small(first_deliveries(lines).select("delivery_id"))
    return lines.join(firsts, "delivery_id", "left_semi")
