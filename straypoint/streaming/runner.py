"""Starting streams over landed Parquet files and publishing micro-batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: the folder itself, or a glob
    that matches exactly the one file when the table is a single file."""
    path = path.rstrip("/")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_landed(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files landed under ``path`` (schema from the files)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path(spark, path))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All micro-batch outputs under ``path``, or None before the first batch."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def latest_batch(spark: SparkSession, path: str) -> DataFrame | None:
    """The output of the newest micro-batch under ``path`` (complete aggregates)."""
    df = read_batches(spark, path)
    if df is None:
        return None
    last = df.agg(F.max("batch")).first()[0]
    return df.filter(F.col("batch") == F.lit(last)).drop("batch")


def run(query_builder, checkpoint: str, once: bool = True):
    """Start a stream; with ``once``, process what has landed and wait for it.

    ``query_builder`` is a ``DataStreamWriter`` without a trigger.
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    if once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()
