"""Outliers raised from raw lines as their files land.

Lines are parsed and scored once, against a frozen model.  Only the earliest
delivery of a file counts, and an earlier one can land after a later one, so
flags are kept per delivery; the table of outliers shows those of each file's
earliest delivery so far, and thereby withdraws the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import criteria
from ..functions.parsing import is_incomplete, with_parsed_fields
from ..operators.assignment import score_with_model
from ..plans.common import PUBLISHED_SCORED
from ..plans.lines import COUNTED_LINES_CTE, classified_lines_cte
from ..session import broadcast_if_small, scratch_path
from ..sources.lines import first_deliveries
from ..sources.tables import table_path
from .runner import read_batches, read_landed, run, write_batch
from .scoring import frozen_model

OUTLIER_COLUMNS = ("line_id", "dataset", "landed_at", "clusterId", "x", "y", "euclideanDistanceFromCenter", "threshold")


def start_line_scoring(spark: SparkSession, lines_path: str, model: DataFrame, out_dir: str, once: bool = True,
                       max_files: int | None = None):
    """Score landed lines of the model's datasets; writes ``flags/``, ``quarantine/`` and
    ``deliveries/``, one folder per micro-batch, which a replay after a failure replaces."""
    model = broadcast_if_small(model, weight="centers")
    stream = read_landed(spark, lines_path, max_files)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.join(model.select("dataset"), "dataset", "left_semi").persist()
        parsed = with_parsed_fields(batch.filter(~is_incomplete("value")))
        scored = score_with_model(parsed.filter(F.col("reason").isNull()), model).filter("is_outlier")
        write_batch(scored.withColumn("threshold", criteria.threshold("mu", "sigma", "a")).select("delivery_id", *OUTLIER_COLUMNS),
                    f"{out_dir}/flags", batch_id)
        write_batch(parsed.filter(F.col("reason").isNotNull()).select("line_id", "delivery_id", "dataset", "value", "reason"),
                    f"{out_dir}/quarantine", batch_id)
        write_batch(batch.select("file_path", "delivery_id", "landed_at").distinct(), f"{out_dir}/deliveries", batch_id)
        batch.unpersist()

    return run(stream.writeStream.foreachBatch(publish), f"{out_dir}/_checkpoint/flags", once)


def line_outliers_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Outliers among the lines of each file's earliest delivery so far."""
    firsts = broadcast_if_small(first_deliveries(read_batches(spark, f"{out_dir}/deliveries")).select("delivery_id"))
    return read_batches(spark, f"{out_dir}/flags").join(firsts, "delivery_id", "left_semi").select(*OUTLIER_COLUMNS)


def stream_outliers_from_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outliers among ``point_lines``, scored against the published centers as the lines land."""
    out_dir = out_dir or scratch_path(spark, "line-outliers")
    start_line_scoring(spark, table_path(tables_dir, "point_lines"), frozen_model(spark, tables_dir, out_dir), out_dir)
    return line_outliers_table(spark, out_dir)


# Reference SQL (DuckDB) for the final table.
STREAM_OUTLIERS_FROM_LINES_SQL = PUBLISHED_SCORED.rstrip() + "," + COUNTED_LINES_CTE.rstrip() + "," + classified_lines_cte(
    "classified", "counted_lines") + """,
line_points AS (
  SELECT l.line_id, l.dataset, l.landed_at, l.x, l.y,
    CASE WHEN b.x_max > b.x_min THEN (l.x - b.x_min) / (b.x_max - b.x_min) ELSE 0.0 END AS xs,
    CASE WHEN b.y_max > b.y_min THEN (l.y - b.y_min) / (b.y_max - b.y_min) ELSE 0.0 END AS ys
  FROM classified l JOIN bounds b USING (dataset) WHERE status = 'clean'
),
line_nearest AS (
  SELECT l.*, c.clusterId, sqrt((l.x - c.x) * (l.x - c.x) + (l.y - c.y) * (l.y - c.y)) AS euclideanDistanceFromCenter,
         row_number() OVER (PARTITION BY l.line_id ORDER BY
           (l.xs - c.xs) * (l.xs - c.xs) + (l.ys - c.ys) * (l.ys - c.ys), c.clusterId) AS rn
  FROM line_points l JOIN scaled_centers c USING (dataset)
)
SELECT n.line_id, n.dataset, n.landed_at, n.clusterId, n.x, n.y, n.euclideanDistanceFromCenter,
       s.mu + coalesce(d.a, 3.5) * s.sigma AS threshold
FROM line_nearest n JOIN cluster_stats s USING (dataset, clusterId) LEFT JOIN datasets d USING (dataset)
WHERE n.rn = 1 AND s.sigma > 1e-9 * s.mu AND n.euclideanDistanceFromCenter > s.mu + coalesce(d.a, 3.5) * s.sigma"""
