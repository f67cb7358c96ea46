"""Session-level helpers: where intermediate tables go, and how small side
tables are materialised and broadcast.

Every job takes a caller-owned ``SparkSession``.  Intermediate tables that cut
lineage (k-means state, side tables) are written under the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .defaults import BROADCAST_MAX_ROWS

# Settings the jobs are designed for; ``configure`` applies those the caller
# has not set.  Adaptive execution re-plans joins from measured sizes, splits
# skewed join partitions and coalesces small shuffle partitions.  Rows reach
# Python workers in batches of a few megabytes, however long their texts are.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` for every key the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from the session.

    Reads the checkpoint directory the SparkContext was started with (the
    ``spark.checkpoint.dir`` setting or ``setCheckpointDir``).  Raises when
    none is set, since a machine-local fallback would break on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (shared storage) "
            "or call spark.sparkContext.setCheckpointDir(...)"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/straypoint-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "table", compression: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it as Parquet under the checkpoint folder,
    and return the written table.

    Used for tables that several later steps read, so the large input behind
    them is processed once; a lost executor re-reads the written files instead
    of recomputing the input.  The write is one job (a reliable RDD
    checkpoint would compute the plan a second time to write it), and reads
    of the written table get column pruning and filter pushdown.
    ``compression`` names a Parquet codec in place of the session's own, such
    as ``zstd`` for tables that are mostly text.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)


def _has_time(dt: T.DataType) -> bool:
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_time(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_time(dt.elementType)
    if isinstance(dt, T.MapType):
        return _has_time(dt.keyType) or _has_time(dt.valueType)
    return False


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       weight: str | None = None) -> DataFrame:
    """Materialise a side table and mark it for broadcast if it is small.

    The size is measured, not assumed: at most ``max_rows + 1`` rows are
    fetched (``weight`` names an array column whose total length counts
    instead of rows, e.g. centers per dataset).  A small table becomes a
    local relation that is broadcast to every task -- the same trip through
    the driver a broadcast join makes anyway.  Above the bound the table is
    written once to the checkpoint folder and returned unmarked, so the join
    falls back to a shuffle join, where adaptive execution splits skewed keys.
    Tables with date or time columns take the written path, which keeps their
    values out of Python.
    """
    spark = df.sparkSession
    if not _has_time(df.schema):
        rows = df.limit(max_rows + 1).collect()
        size = len(rows) if weight is None else sum(len(r[weight] or ()) for r in rows)
        if len(rows) <= max_rows and size <= max_rows:
            return F.broadcast(spark.createDataFrame(rows, df.schema))
    table = materialize(df)
    if weight is None:
        size = table.count()
    else:
        size = table.agg(F.coalesce(F.sum(F.size(weight)), F.lit(0))).first()[0]
    return F.broadcast(table) if size <= max_rows else table
