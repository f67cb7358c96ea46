"""Jobs over the raw landed lines and their deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..defaults import LATE_SECONDS
from ..functions.timeparts import micros_between, whole_seconds
from ..operators import cleaning
from ..session import broadcast_if_small
from ..sources.lines import counted_lines, first_deliveries, with_repeat_flag
from ..sources.registry import detection_settings, keep_datasets
from .common import table

LINE_COLUMNS = ("line_id", "dataset", "file_path", "line_no", "value")


def read_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines exactly as landed, from the earliest delivery of each file.

    The text is untouched: no trimming, no carriage-return removal, no header
    or quote handling; empty lines stay as empty strings.
    """
    return counted_lines(table(spark, tables_dir, "point_lines")).select(*LINE_COLUMNS)


def drop_incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed lines except empty ones and those starting or ending with a comma."""
    lines = table(spark, tables_dir, "point_lines")
    return cleaning.drop_incomplete_lines(lines).select("line_id", "dataset", "value")


def parse_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete line parsed to ``x``, ``y``, with a ``malformed`` mark instead of failing."""
    lines = table(spark, tables_dir, "point_lines")
    return cleaning.parse_points(lines).select("line_id", "dataset", "x", "y", "malformed")


def clean_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete, well-formed landed line as a point (all deliveries)."""
    lines = table(spark, tables_dir, "point_lines")
    return cleaning.clean_points(lines).select("line_id", "dataset", "x", "y")


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed landed line with the reason it cannot be parsed."""
    lines = table(spark, tables_dir, "point_lines")
    return cleaning.quarantine_lines(lines).select(
        "line_id", "dataset", "delivery_id", "line_no", "value", "reason")


def line_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset name: lines that are repeats, incomplete, malformed or clean."""
    lines = table(spark, tables_dir, "point_lines")
    flagged = cleaning.line_status(with_repeat_flag(lines))
    status = F.col("status")
    rep = F.col("is_repeat")
    counts = flagged.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(rep, 1)).alias("n_repeat"),
        F.count(F.when(~rep & (status == "incomplete"), 1)).alias("n_incomplete"),
        F.count(F.when(~rep & (status == "malformed"), 1)).alias("n_malformed"),
        F.count(F.when(~rep & (status == "clean"), 1)).alias("n_clean"))
    parsed = F.col("n_malformed") + F.col("n_clean")
    return counts.withColumn(
        "malformed_share",
        F.when(parsed > 0, F.col("n_malformed") / parsed).cast("double"))


def strict_mode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered datasets in strict mode whose counted lines hold a malformed line.

    Such a run must fail; the first malformed line (least ``line_id``) is
    reported so the owner can find it.
    """
    lines = table(spark, tables_dir, "point_lines")
    strict = table(spark, tables_dir, "datasets").filter(F.col("on_malformed") == "error")
    bad = cleaning.quarantine_lines(counted_lines(keep_datasets(lines, strict)))
    return (bad.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("n_malformed"),
                 F.min(F.struct("line_id", "value")).alias("_first"))
            .select("dataset", "n_malformed",
                    F.col("_first.line_id").alias("first_line_id"),
                    F.col("_first.value").alias("first_value")))


def validate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery checked against its manifest.

    ``status`` is the first that holds: ``unregistered``, ``repeat``,
    ``no_manifest``, ``short``, ``long``, ``late`` (more than a day between
    production and landing), else ``ok``.
    """
    files = table(spark, tables_dir, "point_files")
    lines = table(spark, tables_dir, "point_lines")
    registered = broadcast_if_small(table(spark, tables_dir, "datasets")
                                    .select("dataset").withColumn("_reg", F.lit(True)))
    landed = lines.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("landed_lines"))
    d = (with_repeat_flag(files, first_deliveries(files))
         .join(landed, "delivery_id", "left")
         .join(registered, "dataset", "left")
         .withColumn("landed_lines", F.coalesce("landed_lines", F.lit(0)).cast("long"))
         .withColumn("lag_seconds", whole_seconds(micros_between("landed_at", "produced_at"))))
    declared = F.col("declared_lines")
    status = (F.when(F.col("_reg").isNull(), "unregistered")
              .when(F.col("is_repeat"), "repeat")
              .when(declared.isNull(), "no_manifest")
              .when(F.col("landed_lines") < declared, "short")
              .when(F.col("landed_lines") > declared, "long")
              .when(F.col("lag_seconds") > LATE_SECONDS, "late")
              .otherwise("ok"))
    return d.select("delivery_id", "file_path", "dataset", "declared_lines", "landed_lines",
                    "is_repeat", "lag_seconds", status.alias("status"))


def unregistered_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset names used in lines or points that match no registered name.

    ``suggested`` is the registered name equal after trimming white space and
    lower-casing both, when there is one.
    """
    lines = table(spark, tables_dir, "point_lines")
    points = table(spark, tables_dir, "points")
    registry = table(spark, tables_dir, "datasets").select("dataset")
    per_lines = lines.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_lines"))
    per_points = points.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_point_rows"))
    names = (per_lines.join(per_points, "dataset", "full")
             .join(broadcast_if_small(registry), "dataset", "left_anti"))

    def normal(c):
        return F.lower(F.regexp_replace(c, r"\A\s+|\s+\z", ""))
    suggestions = broadcast_if_small(
        registry.groupBy(normal(F.col("dataset")).alias("_norm"))
        .agg(F.min("dataset").alias("suggested")))
    return (names.withColumn("_norm", normal(F.col("dataset")))
            .join(suggestions, "_norm", "left")
            .select("dataset",
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("n_point_rows", F.lit(0)).cast("long").alias("n_point_rows"),
                    "suggested"))


def resolve_detection_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective settings of every registered dataset and how much input its run reads."""
    settings = detection_settings(table(spark, tables_dir, "datasets"))
    lines = table(spark, tables_dir, "point_lines")
    points = table(spark, tables_dir, "points")
    n_lines = lines.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_lines"))
    n_ids = points.groupBy("dataset").agg(F.count_distinct("point_id").alias("n_point_ids"))
    return (settings.join(n_lines, "dataset", "left").join(n_ids, "dataset", "left")
            .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("long"))
            .withColumn("n_point_ids", F.coalesce("n_point_ids", F.lit(0)).cast("long"))
            .withColumn("k_exceeds_points", F.col("k") > F.col("n_point_ids"))
            .select("dataset", "k", "a", "seed", "detect_outliers", "remove_outliers",
                    "on_malformed", "n_lines", "n_point_ids", "k_exceeds_points"))


def datasets_needing_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered datasets whose input landed or loaded after their last published fit."""
    registry = table(spark, tables_dir, "datasets").select("dataset")
    fits = table(spark, tables_dir, "center_sets").groupBy("dataset").agg(
        F.max("fitted_at").alias("last_fit"))
    landed = table(spark, tables_dir, "point_lines").groupBy("dataset").agg(
        F.max("landed_at").alias("_landed"))
    loaded = table(spark, tables_dir, "points").groupBy("dataset").agg(
        F.max("loaded_at").alias("_loaded"))
    d = (registry.join(fits, "dataset", "left").join(landed, "dataset", "left")
         .join(loaded, "dataset", "left")
         .withColumn("last_input", F.greatest("_landed", "_loaded")))
    needs = (F.col("last_input").isNotNull()
             & (F.col("last_fit").isNull() | (F.col("last_input") > F.col("last_fit"))))
    return d.select("dataset", "last_fit", "last_input", needs.alias("needs_rerun"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

COUNTED_LINES_CTE = """
first_deliveries AS (
  SELECT delivery_id FROM (
    SELECT delivery_id, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, delivery_id) AS rn
    FROM (SELECT DISTINCT file_path, delivery_id, landed_at FROM point_lines)) WHERE rn = 1
),
counted_lines AS (
  SELECT * FROM point_lines WHERE delivery_id IN (SELECT delivery_id FROM first_deliveries)
)"""

# Classify one line source ``src``: status incomplete / malformed (with reason) / clean.
CLASSIFIED_LINES_TEMPLATE = r"""
fields_{name} AS (
  SELECT *, position(',' IN value) > 0 AS has_second,
         regexp_replace(split_part(value, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(split_part(value, ',', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
  FROM {src}
),
{name} AS (
  SELECT * EXCLUDE (has_second, f1, f2),
    CASE WHEN value = '' OR starts_with(value, ',') OR ends_with(value, ',') THEN 'incomplete'
         WHEN reason IS NOT NULL THEN 'malformed' ELSE 'clean' END AS status,
    CASE WHEN reason IS NULL THEN TRY_CAST(f1 AS DOUBLE) END AS x,
    CASE WHEN reason IS NULL THEN TRY_CAST(f2 AS DOUBLE) END AS y
  FROM (
    SELECT *, CASE
      WHEN value = '' OR starts_with(value, ',') OR ends_with(value, ',') THEN NULL
      WHEN NOT has_second THEN 'one_field'
      WHEN f1 = '' OR f2 = '' THEN 'blank_field'
      WHEN NOT regexp_full_match(f1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
        OR NOT regexp_full_match(f2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN 'not_a_number'
      WHEN NOT coalesce(isfinite(TRY_CAST(f1 AS DOUBLE)), false)
        OR NOT coalesce(isfinite(TRY_CAST(f2 AS DOUBLE)), false) THEN 'not_finite'
    END AS reason
    FROM fields_{name})
)"""


def classified_lines_cte(name: str, src: str) -> str:
    return CLASSIFIED_LINES_TEMPLATE.format(name=name, src=src)


READ_POINT_LINES_SQL = ("WITH" + COUNTED_LINES_CTE + "\n"
                        "SELECT line_id, dataset, file_path, line_no, value FROM counted_lines")

DROP_INCOMPLETE_LINES_SQL = """
SELECT line_id, dataset, value FROM point_lines
WHERE NOT (value = '' OR starts_with(value, ',') OR ends_with(value, ','))"""

PARSE_POINTS_SQL = ("WITH" + classified_lines_cte("classified", "point_lines") + "\n"
                    "SELECT line_id, dataset, x, y, status = 'malformed' AS malformed\n"
                    "FROM classified WHERE status <> 'incomplete'")

CLEAN_POINTS_SQL = ("WITH" + classified_lines_cte("classified", "point_lines") + "\n"
                    "SELECT line_id, dataset, x, y FROM classified WHERE status = 'clean'")

QUARANTINE_MALFORMED_LINES_SQL = (
    "WITH" + classified_lines_cte("classified", "point_lines") + "\n"
    "SELECT line_id, dataset, delivery_id, line_no, value, reason\n"
    "FROM classified WHERE status = 'malformed'")

LINE_QUALITY_SUMMARY_SQL = ("WITH" + COUNTED_LINES_CTE.rstrip() + ","
                            + classified_lines_cte("classified", "point_lines") + """
SELECT dataset, count(*) AS n_lines,
       count(*) FILTER (WHERE delivery_id NOT IN (SELECT delivery_id FROM first_deliveries)) AS n_repeat,
       count(*) FILTER (WHERE delivery_id IN (SELECT delivery_id FROM first_deliveries) AND status = 'incomplete') AS n_incomplete,
       count(*) FILTER (WHERE delivery_id IN (SELECT delivery_id FROM first_deliveries) AND status = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE delivery_id IN (SELECT delivery_id FROM first_deliveries) AND status = 'clean') AS n_clean,
       CASE WHEN n_malformed + n_clean > 0 THEN n_malformed / (n_malformed + n_clean) END AS malformed_share
FROM classified GROUP BY dataset""")

STRICT_MODE_FAILURES_SQL = ("WITH" + COUNTED_LINES_CTE.rstrip() + ","
                            + classified_lines_cte("classified", "counted_lines") + """
SELECT dataset, count(*) AS n_malformed, min(line_id) AS first_line_id,
       arg_min(value, line_id) AS first_value
FROM classified
WHERE status = 'malformed' AND dataset IN (SELECT dataset FROM datasets WHERE on_malformed = 'error')
GROUP BY dataset""")

VALIDATE_DELIVERIES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY landed_at, delivery_id) AS rn
  FROM point_files
),
landed AS (SELECT delivery_id, count(*) AS n FROM point_lines GROUP BY delivery_id),
d AS (
  SELECT r.delivery_id, r.file_path, r.dataset, r.declared_lines,
         coalesce(l.n, 0)::BIGINT AS landed_lines, r.rn > 1 AS is_repeat,
         floor((epoch_us(r.landed_at) - epoch_us(r.produced_at)) / 1000000.0)::BIGINT AS lag_seconds,
         r.dataset IN (SELECT dataset FROM datasets) AS registered
  FROM ranked r LEFT JOIN landed l USING (delivery_id)
)
SELECT delivery_id, file_path, dataset, declared_lines, landed_lines, is_repeat, lag_seconds,
  CASE WHEN NOT registered THEN 'unregistered' WHEN is_repeat THEN 'repeat'
       WHEN declared_lines IS NULL THEN 'no_manifest'
       WHEN landed_lines < declared_lines THEN 'short' WHEN landed_lines > declared_lines THEN 'long'
       WHEN lag_seconds > 86400 THEN 'late' ELSE 'ok' END AS status
FROM d"""

UNREGISTERED_DATASETS_SQL = r"""
WITH l AS (SELECT dataset, count(*) AS n_lines FROM point_lines GROUP BY dataset),
p AS (SELECT dataset, count(*) AS n_point_rows FROM points GROUP BY dataset),
names AS (
  SELECT coalesce(l.dataset, p.dataset) AS dataset, coalesce(n_lines, 0) AS n_lines,
         coalesce(n_point_rows, 0) AS n_point_rows
  FROM l FULL OUTER JOIN p USING (dataset)
),
sug AS (
  SELECT lower(regexp_replace(dataset, '^\s+|\s+$', '', 'g')) AS norm, min(dataset) AS suggested
  FROM datasets GROUP BY 1
)
SELECT n.dataset, n.n_lines::BIGINT AS n_lines, n.n_point_rows::BIGINT AS n_point_rows, s.suggested
FROM names n LEFT JOIN sug s ON lower(regexp_replace(n.dataset, '^\s+|\s+$', '', 'g')) = s.norm
WHERE n.dataset NOT IN (SELECT dataset FROM datasets)"""

RESOLVE_DETECTION_SETTINGS_SQL = """
WITH l AS (SELECT dataset, count(*) AS n FROM point_lines GROUP BY dataset),
p AS (SELECT dataset, count(DISTINCT point_id) AS n FROM points GROUP BY dataset)
SELECT d.dataset, coalesce(d.k, 200)::INTEGER AS k, coalesce(d.a, 3.5)::DOUBLE AS a,
       coalesce(d.seed, 22)::BIGINT AS seed, d.detect_outliers, d.remove_outliers, d.on_malformed,
       coalesce(l.n, 0)::BIGINT AS n_lines, coalesce(p.n, 0)::BIGINT AS n_point_ids,
       coalesce(d.k, 200) > coalesce(p.n, 0) AS k_exceeds_points
FROM datasets d LEFT JOIN l USING (dataset) LEFT JOIN p USING (dataset)"""

DATASETS_NEEDING_RERUN_SQL = """
WITH f AS (SELECT dataset, max(fitted_at) AS last_fit FROM center_sets GROUP BY dataset),
l AS (SELECT dataset, max(landed_at) AS t FROM point_lines GROUP BY dataset),
p AS (SELECT dataset, max(loaded_at) AS t FROM points GROUP BY dataset),
d AS (
  SELECT d.dataset, f.last_fit,
         CASE WHEN l.t IS NULL THEN p.t WHEN p.t IS NULL THEN l.t ELSE greatest(l.t, p.t) END AS last_input
  FROM datasets d LEFT JOIN f USING (dataset) LEFT JOIN l USING (dataset) LEFT JOIN p USING (dataset)
)
SELECT dataset, last_fit, last_input,
       (last_input IS NOT NULL AND (last_fit IS NULL OR last_input > last_fit)) AS needs_rerun
FROM d"""
