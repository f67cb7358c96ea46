"""Scoring typed points as they arrive, against a frozen model.

The model (bounds, latest centers and per-cluster statistics) is computed
once from a batch snapshot and written to the output folder; a restarted
stream reuses it, so every row is scored against the same model.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..defaults import LATE_SECONDS
from ..functions.parsing import is_finite
from ..functions.timeparts import micros_between, utc_hour_start
from ..operators.assignment import score_with_model
from ..session import broadcast_if_small, scratch_path
from ..sources.tables import table_path
from ..plans.common import PUBLISHED_SCORED
from ..plans.published import scoring_model
from .runner import latest_batch, read_batches, read_landed, run, write_batch

SCORED_COLUMNS = ("point_id", "dataset", "loaded_at", "clusterId",
                  "euclideanDistanceFromCenter", "is_outlier")


def frozen_model(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The scoring model of ``out_dir``, computed and written on first use."""
    path = f"{out_dir}/model"
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        scoring_model(spark, tables_dir).write.parquet(path)
        return spark.read.parquet(path)


def scored_stream(spark: SparkSession, points_path: str, model: DataFrame,
                  max_files: int | None = None) -> DataFrame:
    rows = read_landed(spark, points_path, max_files).filter(is_finite(F.col("x")) & is_finite(F.col("y")))
    return score_with_model(rows, broadcast_if_small(model, weight="centers"))


def start_scoring(spark: SparkSession, points_path: str, model: DataFrame, out_dir: str,
                  once: bool = True, max_files: int | None = None):
    """Score every arriving point row and append it to ``scored/``."""
    scored = scored_stream(spark, points_path, model, max_files).select(*SCORED_COLUMNS)

    def publish(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out_dir}/scored", batch_id)

    return run(scored.writeStream.foreachBatch(publish), f"{out_dir}/_checkpoint/scored", once)


def stream_score_points(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Every arriving point row with finite coordinates, scored against the frozen model."""
    out_dir = out_dir or scratch_path(spark, "stream-score")
    model = frozen_model(spark, tables_dir, out_dir)
    start_scoring(spark, table_path(tables_dir, "points"), model, out_dir)
    return read_batches(spark, f"{out_dir}/scored").select(*SCORED_COLUMNS)


def hourly_outlier_counts(scored: DataFrame) -> DataFrame:
    """Running counts per dataset and UTC hour of observation.

    No watermark: a row arriving days late still updates its hour instead of
    being dropped, and is also counted in ``n_late``.
    """
    late = micros_between("loaded_at", "observed_at") > F.lit(LATE_SECONDS * 1_000_000)
    return (scored.filter(F.col("observed_at").isNotNull())
            .withColumn("window_start", utc_hour_start("observed_at"))
            .groupBy("dataset", "window_start")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("is_outlier"), 1)).alias("n_outliers"),
                 F.count(F.when(late, 1)).alias("n_late")))


def start_hourly_counts(spark: SparkSession, points_path: str, model: DataFrame, out_dir: str,
                        once: bool = True, max_files: int | None = None):
    counts = hourly_outlier_counts(scored_stream(spark, points_path, model, max_files))

    def publish(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out_dir}/hourly", batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return run(writer, f"{out_dir}/_checkpoint/hourly", once)


def stream_outlier_counts_hourly(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Hourly outlier counts per dataset by event time, late rows counted apart."""
    out_dir = out_dir or scratch_path(spark, "stream-hourly")
    model = frozen_model(spark, tables_dir, out_dir)
    start_hourly_counts(spark, table_path(tables_dir, "points"), model, out_dir)
    return latest_batch(spark, f"{out_dir}/hourly")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final tables.

def _sql():
    scored_rows = PUBLISHED_SCORED.rstrip() + """,
stream_rows AS (
  SELECT p.point_id, p.dataset, p.loaded_at, p.observed_at, p.x, p.y,
    CASE WHEN b.x_max > b.x_min THEN (p.x - b.x_min) / (b.x_max - b.x_min) ELSE 0.0 END AS xScaled,
    CASE WHEN b.y_max > b.y_min THEN (p.y - b.y_min) / (b.y_max - b.y_min) ELSE 0.0 END AS yScaled,
    row_number() OVER () AS row_key
  FROM points p JOIN bounds b USING (dataset)
  WHERE isfinite(p.x) AND isfinite(p.y) AND p.dataset IN (SELECT dataset FROM latest_centers)
),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, c.clusterId, c.x AS cx, c.y AS cy,
           row_number() OVER (PARTITION BY r.row_key ORDER BY
             (r.xScaled - c.xs) * (r.xScaled - c.xs) + (r.yScaled - c.ys) * (r.yScaled - c.ys), c.clusterId) AS rn
    FROM stream_rows r JOIN scaled_centers c USING (dataset)) WHERE rn = 1
),
stream_scored AS (
  SELECT n.*, sqrt((n.x - n.cx) * (n.x - n.cx) + (n.y - n.cy) * (n.y - n.cy)) AS euclideanDistanceFromCenter,
         coalesce(s.sigma > 1e-9 * s.mu AND sqrt((n.x - n.cx) * (n.x - n.cx) + (n.y - n.cy) * (n.y - n.cy))
                  > s.mu + coalesce(d.a, 3.5) * s.sigma, false) AS is_outlier
  FROM nearest n LEFT JOIN cluster_stats s USING (dataset, clusterId) LEFT JOIN datasets d USING (dataset)
)"""
    rows = scored_rows + """
SELECT point_id, dataset, loaded_at, clusterId, euclideanDistanceFromCenter, is_outlier FROM stream_scored"""
    hourly = scored_rows + """
SELECT dataset, date_trunc('hour', observed_at) AS window_start, count(*) AS n_rows,
       count(*) FILTER (WHERE is_outlier) AS n_outliers,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(observed_at) > 86400000000) AS n_late
FROM stream_scored WHERE observed_at IS NOT NULL GROUP BY 1, 2"""
    return rows, hourly


STREAM_SCORE_POINTS_SQL, STREAM_OUTLIER_COUNTS_HOURLY_SQL = _sql()
