"""Streaming ingest of landed lines and deliveries, and the monitors built on it.

Which delivery of a file counts (the earliest: least ``landed_at``, then
``delivery_id``) cannot be decided from arrival order alone, so the streams
keep exact per-delivery results -- the raw outputs, or one aggregate row per
delivery in the state store -- and the final tables pick the earliest
delivery of each file when they are read.  No line is ever counted from two
deliveries, whatever order the deliveries arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..defaults import LATE_SECONDS
from ..functions.parsing import is_incomplete, with_parsed_fields
from ..functions.timeparts import micros_between, utc_date, utc_hour_start
from ..session import broadcast_if_small, scratch_path
from ..sources.lines import first_deliveries, with_repeat_flag
from ..plans.lines import COUNTED_LINES_CTE, classified_lines_cte
from ..sources.tables import table_path
from .runner import latest_batch, read_batches, read_landed, run, write_batch

CLEAN_COLUMNS = ("line_id", "dataset", "file_path", "line_no", "x", "y", "landed_at")


# --- ingest ---------------------------------------------------------------------

def start_ingest(spark: SparkSession, lines_path: str, out_dir: str, once: bool = True,
                 max_files: int | None = None):
    """Stream landed lines into ``out_dir``: ``lines/`` (well-formed lines of
    every delivery), ``quarantine/`` (malformed lines with reason) and
    ``deliveries/`` (every delivery seen), one folder per micro-batch."""
    stream = read_landed(spark, lines_path, max_files)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = (with_parsed_fields(batch.filter(~is_incomplete("value")))
                  .select("line_id", "delivery_id", "dataset", "file_path", "line_no", "value",
                          "landed_at", "x", "y", "reason"))
        write_batch(parsed.filter(F.col("reason").isNull()).drop("reason", "value"),
                    f"{out_dir}/lines", batch_id)
        write_batch(parsed.filter(F.col("reason").isNotNull()).drop("x", "y"),
                    f"{out_dir}/quarantine", batch_id)
        write_batch(batch.select("file_path", "delivery_id", "landed_at").distinct(),
                    f"{out_dir}/deliveries", batch_id)
        batch.unpersist()

    return run(stream.writeStream.foreachBatch(publish), f"{out_dir}/_checkpoint/ingest", once)


def clean_points_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean points table: ingested lines of the earliest delivery of each file."""
    return _of_first_deliveries(spark, out_dir, "lines").select(*CLEAN_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Malformed lines of the earliest delivery of each file."""
    return _of_first_deliveries(spark, out_dir, "quarantine")


def _of_first_deliveries(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    rows = read_batches(spark, f"{out_dir}/{name}")
    firsts = broadcast_if_small(
        first_deliveries(read_batches(spark, f"{out_dir}/deliveries")).select("delivery_id"))
    return rows.join(firsts, "delivery_id", "left_semi").select(*rows.columns)


def ingest_point_lines_stream(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Ingest ``point_lines`` as a stream, then restart it, and return the clean table.

    The restart resumes from the checkpoint and finds nothing new, so the
    table holds every well-formed line of each file's earliest delivery once.
    """
    out_dir = out_dir or scratch_path(spark, "ingest")
    source = table_path(tables_dir, "point_lines")
    start_ingest(spark, source, out_dir)
    start_ingest(spark, source, out_dir)
    return clean_points_table(spark, out_dir)


# --- per-delivery aggregates ---------------------------------------------------------

def delivery_partials(stream: DataFrame) -> DataFrame:
    """Running per-delivery aggregate of a line stream: line counts by status
    and the bounds of the parsed points."""
    incomplete = is_incomplete("value")
    clean = ~incomplete & F.col("reason").isNull()
    x = F.when(clean, F.col("x"))
    y = F.when(clean, F.col("y"))
    return (with_parsed_fields(stream)
            .groupBy("dataset", "file_path", "delivery_id", "landed_at")
            .agg(F.count(F.when(clean, 1)).alias("n_clean"),
                 F.count(F.when(incomplete, 1)).alias("n_incomplete"),
                 F.count(F.when(~incomplete & F.col("reason").isNotNull(), 1)).alias("n_malformed"),
                 F.min(x).alias("x_min"), F.max(x).alias("x_max"),
                 F.min(y).alias("y_min"), F.max(y).alias("y_max")))


def start_delivery_partials(spark: SparkSession, lines_path: str, out_dir: str,
                            once: bool = True, max_files: int | None = None):
    """Keep ``delivery_partials`` in the state store; publish it every micro-batch."""
    partials = delivery_partials(read_landed(spark, lines_path, max_files))

    def publish(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out_dir}/partials", batch_id)

    writer = partials.writeStream.outputMode("complete").foreachBatch(publish)
    return run(writer, f"{out_dir}/_checkpoint/partials", once)


def _counted_partials(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = latest_batch(spark, f"{out_dir}/partials")
    firsts = broadcast_if_small(first_deliveries(partials).select("delivery_id"))
    return partials.join(firsts, "delivery_id", "left_semi")


def running_bounds_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per dataset: bounds and count of the parsed points of counted deliveries."""
    p = _counted_partials(spark, out_dir).filter(F.col("n_clean") > 0)
    return (p.groupBy("dataset")
            .agg(F.min("x_min").alias("x_min"), F.max("x_max").alias("x_max"),
                 F.min("y_min").alias("y_min"), F.max("y_max").alias("y_max"),
                 F.sum("n_clean").alias("n_points"), F.max("landed_at").alias("last_landed_at")))


def line_quality_hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per dataset and landing hour: clean, incomplete and malformed lines."""
    p = _counted_partials(spark, out_dir).withColumn("window_start", utc_hour_start("landed_at"))
    return (p.groupBy("dataset", "window_start")
            .agg(F.sum("n_clean").alias("n_clean"), F.sum("n_incomplete").alias("n_incomplete"),
                 F.sum("n_malformed").alias("n_malformed")))


def stream_running_bounds(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Scaling bounds per dataset, kept up to date as lines land."""
    out_dir = out_dir or scratch_path(spark, "bounds")
    start_delivery_partials(spark, table_path(tables_dir, "point_lines"), out_dir)
    return running_bounds_table(spark, out_dir)


def stream_line_quality_hourly(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Hourly per-dataset line quality by landing time, maintained from the stream."""
    out_dir = out_dir or scratch_path(spark, "quality")
    start_delivery_partials(spark, table_path(tables_dir, "point_lines"), out_dir)
    return line_quality_hourly_table(spark, out_dir)


# --- deliveries ------------------------------------------------------------------------

def start_delivery_log(spark: SparkSession, files_path: str, out_dir: str,
                       once: bool = True, max_files: int | None = None):
    """Append every landed delivery (manifest row) to ``deliveries/``."""
    stream = read_landed(spark, files_path, max_files)

    def publish(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out_dir}/deliveries", batch_id)

    return run(stream.writeStream.foreachBatch(publish), f"{out_dir}/_checkpoint/deliveries", once)


def delivery_monitor_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per dataset and landing day: deliveries, repeats, late ones, missing manifests."""
    d = with_repeat_flag(read_batches(spark, f"{out_dir}/deliveries").drop("batch"))
    late = micros_between("landed_at", "produced_at") > F.lit(LATE_SECONDS * 1_000_000)
    return (d.withColumn("day", utc_date("landed_at"))
            .groupBy("dataset", "day")
            .agg(F.count(F.lit(1)).alias("n_deliveries"),
                 F.count(F.when(F.col("is_repeat"), 1)).alias("n_repeat"),
                 F.count(F.when(late, 1)).alias("n_late"),
                 F.count(F.when(F.col("declared_lines").isNull(), 1)).alias("n_no_manifest")))


def stream_delivery_monitor(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Daily per-dataset delivery counts, maintained from the delivery stream."""
    out_dir = out_dir or scratch_path(spark, "deliveries")
    start_delivery_log(spark, table_path(tables_dir, "point_files"), out_dir)
    return delivery_monitor_table(spark, out_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final tables.

def _sql():
    counted = "WITH" + COUNTED_LINES_CTE.rstrip() + "," + classified_lines_cte("classified", "counted_lines")
    ingest = counted + """
SELECT line_id, dataset, file_path, line_no, x, y, landed_at FROM classified WHERE status = 'clean'"""
    bounds = counted + """
SELECT dataset, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max, count(*) AS n_points,
       max(landed_at) AS last_landed_at
FROM classified WHERE status = 'clean' GROUP BY dataset"""
    quality = counted + """
SELECT dataset, date_trunc('hour', landed_at) AS window_start,
       count(*) FILTER (WHERE status = 'clean') AS n_clean,
       count(*) FILTER (WHERE status = 'incomplete') AS n_incomplete,
       count(*) FILTER (WHERE status = 'malformed') AS n_malformed
FROM classified GROUP BY 1, 2"""
    return ingest, bounds, quality


INGEST_POINT_LINES_STREAM_SQL, STREAM_RUNNING_BOUNDS_SQL, STREAM_LINE_QUALITY_HOURLY_SQL = _sql()

STREAM_DELIVERY_MONITOR_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, delivery_id) AS rn FROM point_files
)
SELECT dataset, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_deliveries,
       count(*) FILTER (WHERE rn > 1) AS n_repeat,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(produced_at) > 86400000000) AS n_late,
       count(*) FILTER (WHERE declared_lines IS NULL) AS n_no_manifest
FROM r GROUP BY 1, 2"""
