"""The whole detection job, per registered dataset.

Input is either the raw landed lines (earliest delivery of each file,
incomplete lines dropped, malformed lines quarantined) or the current typed
points.  Each registered dataset is one run with its own ``k``, ``a`` and
``seed`` (defaults 200, 3.5, 22).  Points are min-max scaled per dataset,
clustered by k-means in scaled space, and scored by their distance in
original units to their own center.  A run writes into ``runs/<run>/``, with one
folder per dataset in each output:

* ``centers/``      the centers in original units, six decimals, id order
* ``predictions/``  the scored points as CSV with a header, gzipped
* ``report/``       each outlier as the text ``(x, y)``, five decimals
* ``quarantine/``   malformed lines with their reason (line input only)
* ``results/``      all points with their cluster, as Parquet
* ``clusters/``     center, distance statistics and settings of each cluster, from
                  which ``read_results`` derives the scores of its points

Once all datasets are done, the run is published in one step (see
``sources.runs``); the ``read_*`` functions here show the published state only.
``finished/`` holds a digest of the input and settings behind complete
outputs; a rerun takes them over instead of fitting again.

A dataset in strict mode (``on_malformed = 'error'``) whose counted lines
hold a malformed line fails: it has no output until it is corrected.
When ``detect_outliers`` is off, the distance columns and the flag are null;
when ``remove_outliers`` is on (and detection too), outliers are left out of the
predictions and the returned rows, but not of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import criteria
from ..functions.formatting import point_text
from ..functions.geometry import minmax_unscaled
from ..operators import cleaning, scaling, scoring
from ..operators.kmeans import mllib_fit
from ..session import broadcast_if_small, materialize, scratch_path
from ..sources import runs, sinks
from ..defaults import DEFAULT_A, DEFAULT_K, DEFAULT_SEED
from ..sources.lines import counted_lines, read_text_lines
from ..functions.timeparts import utc_date
from ..sources.registry import detection_settings, keep_datasets
from .common import table
from .fitting import (centers_in_units, deterministic_fit, deterministic_kmeans_ctes,
                      registered_points, scaled_fit_input, seeded_fit)
from .lines import COUNTED_LINES_CTE, classified_lines_cte

SCORE_COLUMNS = ("xScaled", "yScaled", "clusterId", "xOriginal", "yOriginal",
                 "xClusterCenter", "yClusterCenter", scoring.DISTANCE)
DETECTED = ("xClusterCenter", "yClusterCenter", scoring.DISTANCE, "is_outlier")


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a number of batches."""


def _digests(points: DataFrame, settings: DataFrame, method: str) -> dict[str, str]:
    """Per dataset a digest of its points and settings; one row per registered dataset."""
    content = points.groupBy("dataset").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id", "x", "y")).alias("content"))
    chosen = [c for c in settings.columns if c != "dataset"]
    rows = content.join(settings, "dataset").select("dataset", F.sha2(F.to_json(
        F.struct("n", "content", F.lit(method).alias("method"), F.lit("clusters").alias("layout"), *chosen)), 256).alias("digest"))
    return {r["dataset"]: r["digest"] for r in rows.collect()}


def clean_run_input(lines: DataFrame, settings: DataFrame, run: str) -> tuple[DataFrame, list[str]]:
    """Parse ``lines`` (``line_id, dataset, value`` and optionally ``delivery_id``,
    ``line_no``) and quarantine malformed ones in the folder ``run``.

    Returns the clean points as ``id, dataset, x, y``, without the strict datasets
    that hold a malformed line, and the names of those.
    """
    for c in ("delivery_id", "line_no"):
        if c not in lines.columns:
            lines = lines.withColumn(c, F.lit(None).cast("long"))
    # Written once and read three times (quarantine, strict check, points);
    # only malformed lines keep their raw text and place, so the copy stays small.
    parsed = materialize(cleaning.with_parsed(lines)
                         .select("line_id", "dataset", *[F.when(F.col("reason").isNotNull(), F.col(c)).alias(c)
                                                         for c in ("delivery_id", "line_no", "value")], "x", "y", "reason"), "parsed-lines")
    bad = parsed.filter(F.col("reason").isNotNull())
    sinks.write_table_per_dataset(
        bad.select("line_id", "dataset", "delivery_id", "line_no", "value", "reason"), f"{run}/quarantine")
    strict = broadcast_if_small(settings.filter(F.col("on_malformed") == "error").select("dataset"))
    # At most one name per registered dataset.
    failed = [r["dataset"] for r in bad.join(strict, "dataset", "left_semi").select("dataset").distinct().collect()]
    return (parsed.filter(F.col("reason").isNull() & ~F.col("dataset").isin(failed))
            .select(F.col("line_id").alias("id"), "dataset", "x", "y"), failed)


def points_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current finite points of registered datasets."""
    return registered_points(spark, tables_dir).select(
        F.col("point_id").alias("id"), "dataset", "x", "y")


def run_detection(points: DataFrame, settings: DataFrame, out_dir: str, run: str | None = None,
                  failed: list[str] = (), method: str = "seeded", batches: list | None = None,
                  stop_after: int | None = None) -> list[str]:
    """Fit, score and write every dataset of ``points`` (columns ``id``,
    ``dataset``, ``x``, ``y``) for which ``out_dir`` does not hold complete outputs of
    the same points and settings, then publish all datasets of ``settings``
    together.  Returns the names of those with points.

    ``run`` is the folder to write into and ``failed`` the datasets that may not
    run, both from ``clean_run_input``.
    ``batches`` optionally splits the datasets into groups run one after the
    other, each group finished before the next starts;
    ``stop_after`` stops after that many groups (used to exercise restarts).
    ``method`` picks the fit: ``seeded`` (default), ``deterministic`` or
    ``mllib`` (MLlib's KMeans per dataset).
    Fits are independent per dataset and repeatable, so any split, stop and
    rerun gives the same output as one uninterrupted run.
    """
    spark = points.sparkSession
    run = run or runs.new_run(out_dir)
    digests, done = _digests(points, settings, method), runs.finished(spark, out_dir)
    groups = batches_of(sorted(n for n in digests if (n, digests[n]) not in done), batches)
    for i, group in enumerate(groups):
        if stop_after is not None and i >= stop_after:
            raise RunStopped(f"stopped after {stop_after} of {len(groups)} batches")
        _run_batch(points.filter(F.col("dataset").isin(group)), settings, run, method)
        runs.mark_finished(spark, out_dir, [(n, digests[n], run) for n in group])
        done |= {(n, digests[n]): run for n in group}
    names = [r["dataset"] for r in settings.select("dataset").collect()]
    runs.publish(spark, out_dir, [(n, done.get((n, digests.get(n))), run, n in failed) for n in names])
    return sorted(digests)


def batches_of(names: list, batches: list | int | None) -> list:
    if not names:
        return []
    if batches is None:
        return [names]
    if isinstance(batches, int):
        size = max(1, -(-len(names) // batches))
        return [names[i:i + size] for i in range(0, len(names), size)]
    return [[n for n in b if n in names] for b in batches if any(n in names for n in b)]


def _run_batch(points: DataFrame, settings: DataFrame, run: str, method: str) -> None:
    spark = points.sparkSession
    s = broadcast_if_small(settings)
    pts = scaled_fit_input(points, "id", written=True)
    bounds = broadcast_if_small(pts.select("dataset", *scaling.BOUND_COLUMNS).distinct())
    fits = s.select("dataset", F.lit(0).alias("run"), "k", "seed").join(bounds, "dataset", "left_semi")
    if method == "seeded":
        fit = seeded_fit(pts, fits)
    elif method == "deterministic":
        fit = deterministic_fit(pts, fits, "id")
    elif method == "mllib":
        fit = mllib_fit(pts, fits)
    else:
        raise ValueError(f"unknown k-means method {method!r}")
    # Points are written once, brought together by dataset, with nothing that follows from
    # their cluster; every other output reads them back.
    sinks.write_table_per_dataset(fit.assigned.select("dataset", "id", "x", "y", "clusterId"), f"{run}/results")
    clusters = broadcast_if_small(fit.centers.select("dataset", "clusterId", "xs", "ys").join(bounds, "dataset")
                                  .join(s.select("dataset", "a", "detect_outliers", "remove_outliers"), "dataset"))
    own = _run_points(spark, run).join(broadcast_if_small(bounds.select("dataset")), "dataset", "left_semi")
    stats = scoring.cluster_distance_stats(_with_distance(own, clusters)).drop("n_points")
    sinks.write_table_per_dataset(clusters.join(stats, ["dataset", "clusterId"]), f"{run}/clusters")
    out = _run_results(spark, run).join(broadcast_if_small(bounds.select("dataset")), "dataset", "left_semi")
    sinks.write_centers_csv(centers_in_units(fit, bounds), f"{run}/centers")
    sinks.write_csv_per_dataset(out.where("not removed").drop("is_outlier", "removed"), f"{run}/predictions",
                                together=True, compression="gzip")
    found = out.filter(F.col("is_outlier")).select("dataset", point_text("xOriginal", "yOriginal", 5).alias("report"))
    sinks.write_text_per_dataset(found, "report", f"{run}/report")


def _with_distance(points: DataFrame, clusters: DataFrame) -> DataFrame:
    """Points of a run with their scaled place, their cluster's center and the distance to it."""
    placed = scaling.scale_columns(points.join(clusters, ["dataset", "clusterId"])).withColumns({
        "xClusterCenter": minmax_unscaled("xs", "x_min", "x_max"),
        "yClusterCenter": minmax_unscaled("ys", "y_min", "y_max")})
    return scoring.with_center_distance(placed)


RESULT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("xScaled", T.DoubleType()),
     T.StructField("yScaled", T.DoubleType()), T.StructField("clusterId", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS[3:]]
    + [T.StructField("is_outlier", T.BooleanType()), T.StructField("removed", T.BooleanType()),
       T.StructField("dataset", T.StringType())])

POINT_SCHEMA = "id long, x double, y double, clusterId int, dataset string"
CLUSTER_SCHEMA = ("clusterId int, xs double, ys double, x_min double, x_max double, y_min double, y_max double, a double, "
                  "detect_outliers boolean, remove_outliers boolean, mu double, sigma double, dataset string")


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("delivery_id", T.LongType()),
    T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("dataset", T.StringType())])


#: Columns of the CSV predictions after the dataset's name.
PREDICTION_SCHEMA = T.StructType([f for f in RESULT_SCHEMA.fields if f.name not in ("is_outlier", "removed", "dataset")])


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Malformed lines that the last run of each dataset met."""
    return runs.read_published(spark, out_dir, lambda run: spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{run}/quarantine"),
                               QUARANTINE_SCHEMA, of="checked_in")


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The outlier reports: ``value`` (a point as text) and ``dataset``."""
    schema = "value string, dataset string"
    # Unlike the text format, this one also reads a folder without files; no line holds the separator.
    lines = spark.read.schema(schema).option("sep", "\u0001").option("quote", "")
    return runs.read_published(spark, out_dir, lambda run: lines.csv(f"{run}/report"), schema)


def read_centers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The centers files as text fields: ``dataset, clusterId, x, y``."""
    return runs.read_published(spark, out_dir, lambda run: sinks.read_centers_csv(spark, f"{run}/centers"),
                               "dataset string, clusterId int, x string, y string")


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The CSV predictions, without the outliers that were removed."""
    return runs.read_published(
        spark, out_dir, lambda run: sinks.read_csv_per_dataset(spark, f"{run}/predictions", PREDICTION_SCHEMA),
        T.StructType([T.StructField("dataset", T.StringType()), *PREDICTION_SCHEMA.fields]))


def _run_points(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.schema(POINT_SCHEMA).parquet(f"{run}/results")


def _run_results(spark: SparkSession, run: str) -> DataFrame:
    """The scored points of a run, as in ``RESULT_SCHEMA``."""
    scored = _with_distance(_run_points(spark, run), spark.read.schema(CLUSTER_SCHEMA).parquet(f"{run}/clusters"))
    detect, flag = F.col("detect_outliers"), criteria.is_outlier(scoring.DISTANCE, "mu", "sigma", "a")
    out = scored.select(
        "id", "xScaled", "yScaled", "clusterId", F.col("x").alias("xOriginal"), F.col("y").alias("yOriginal"),
        *[F.when(detect, F.col(c)).alias(c) for c in DETECTED[:3]],
        F.when(detect, flag).alias("is_outlier"), "remove_outliers", "dataset")
    removed = F.col("remove_outliers") & F.coalesce("is_outlier", F.lit(False))
    return out.withColumn("removed", removed).select(*RESULT_SCHEMA.names)


def _scored(spark: SparkSession, out_dir: str, version: int | None = None) -> DataFrame:
    """All published scored points, removed outliers included."""
    return runs.read_published(spark, out_dir, lambda run: _run_results(spark, run), RESULT_SCHEMA, version)


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published points that removal left (dataset names read as text)."""
    return _scored(spark, out_dir).where("not removed").drop("removed")


def _result(spark: SparkSession, out_dir: str, id_name: str, datasets: list[str]) -> DataFrame:
    """Results of the datasets of this run, not of others that the folder may hold."""
    r = read_results(spark, out_dir).where(F.col("dataset").isin(datasets))
    return r.select("dataset", F.col("id").alias(id_name), *SCORE_COLUMNS, "is_outlier")


def outlier_pipeline(spark: SparkSession, paths, out_dir: str, dataset: str = "points",
                     k: int = DEFAULT_K, a: float = DEFAULT_A, seed: int = DEFAULT_SEED,
                     detect_outliers: bool = True, remove_outliers: bool = True,
                     on_malformed: str = "error", method: str = "seeded") -> DataFrame:
    """The job on raw ``x,y`` text files: read, clean, scale, cluster, score, write.

    ``paths`` are text files or folders of them; all lines form one dataset.
    Lines are numbered by ``monotonically_increasing_id`` (unique, stable for
    the same files).  In strict mode a malformed line fails the run with an
    error naming the first one; in ``drop`` mode malformed lines are
    quarantined.  Returns the scored rows (``line_id`` and the scored columns).
    """
    settings = spark.createDataFrame(
        [(dataset, int(k), float(a), int(seed), bool(detect_outliers), bool(remove_outliers),
          on_malformed)],
        "dataset string, k int, a double, seed long, detect_outliers boolean, "
        "remove_outliers boolean, on_malformed string")
    lines = read_text_lines(spark, paths, dataset).withColumn(
        "line_id", F.monotonically_increasing_id())
    run = runs.new_run(out_dir)
    points, failed = clean_run_input(lines, settings, run)
    ran = run_detection(points, settings, out_dir, run, failed, method)
    if failed:
        first = (read_quarantine(spark, out_dir).filter(F.col("dataset") == dataset)
                 .orderBy("line_id").limit(1).collect())[0]
        raise ValueError(f"malformed line ({first['reason']}): {first['value']!r}")
    return _result(spark, out_dir, "line_id", ran)


def detect_in_lines(lines: DataFrame, settings: DataFrame, out_dir: str, method: str = "seeded", **batching) -> list[str]:
    """The job on landed lines: the earliest delivery of each file, registered datasets only."""
    run = runs.new_run(out_dir)
    points, failed = clean_run_input(counted_lines(keep_datasets(lines, settings)), settings, run)
    return run_detection(points, settings, out_dir, run, failed, method, **batching)


def detect_outliers_from_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               method: str = "seeded") -> DataFrame:
    """The whole job on raw landed lines, one run per registered dataset."""
    out_dir = out_dir or scratch_path(spark, "detect-lines")
    settings = detection_settings(table(spark, tables_dir, "datasets"))
    ran = detect_in_lines(table(spark, tables_dir, "point_lines"), settings, out_dir, method)
    return _result(spark, out_dir, "line_id", ran)


def detect_outliers_from_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                method: str = "seeded") -> DataFrame:
    """The whole job on the current typed points, one run per registered dataset."""
    out_dir = out_dir or scratch_path(spark, "detect-points")
    settings = detection_settings(table(spark, tables_dir, "datasets"))
    ran = run_detection(points_input(spark, tables_dir), settings, out_dir, method=method)
    return _result(spark, out_dir, "point_id", ran)


def detect_outliers_deterministic(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """The whole job on raw lines with the deterministic k-means.

    Malformed lines are dropped (never failing a run), so the rows are the
    same on any cluster layout.
    """
    out_dir = out_dir or scratch_path(spark, "detect-deterministic")
    settings = (detection_settings(table(spark, tables_dir, "datasets"))
                .withColumn("on_malformed", F.lit("drop"))
                .withColumn("detect_outliers", F.lit(True))
                .withColumn("remove_outliers", F.lit(False)))
    detect_in_lines(table(spark, tables_dir, "point_lines"), settings, out_dir, "deterministic")
    return (read_results(spark, out_dir)
            .select(F.col("id").alias("line_id"), "dataset", "clusterId", "xOriginal",
                    "yOriginal", "xClusterCenter", "yClusterCenter", scoring.DISTANCE,
                    "is_outlier"))


def outlier_report_from_lines(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Every outlier of the whole job on raw lines as text, removed ones included.

    Uses the deterministic k-means, so the report is the same on any cluster.
    """
    out_dir = out_dir or scratch_path(spark, "report-lines")
    settings = detection_settings(table(spark, tables_dir, "datasets")).where("detect_outliers")
    ran = detect_in_lines(table(spark, tables_dir, "point_lines"), settings, out_dir, "deterministic")
    found = _scored(spark, out_dir).where(F.col("is_outlier") & F.col("dataset").isin(ran))
    return found.select("dataset", F.col("id").alias("line_id"),
                        point_text("xOriginal", "yOriginal", 5).alias("report"))


def restart_detection_after_stop(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None, batches: int = 2) -> DataFrame:
    """Run the line job in ``batches`` groups, stop after the first, then rerun.

    The rerun skips the datasets marked finished and completes the rest; the
    returned table is the combined output, equal to one uninterrupted run.
    """
    out_dir = out_dir or scratch_path(spark, "detect-restart")
    settings = detection_settings(table(spark, tables_dir, "datasets"))
    lines = table(spark, tables_dir, "point_lines")
    try:
        detect_in_lines(lines, settings, out_dir, batches=batches, stop_after=1)
    except RunStopped:
        pass
    return _result(spark, out_dir, "line_id", detect_in_lines(lines, settings, out_dir, batches=batches))


def outlier_changes(spark: SparkSession, out_dir: str, version: int | None = None) -> DataFrame:
    """How the outliers of a published run (the latest) differ from those of the run before:
    ``dataset``, ``id`` and ``change``, which is ``new``, ``kept`` or ``withdrawn``."""
    version = version or runs.latest_version(spark, out_dir)
    before, after = (_scored(spark, out_dir, v).where("is_outlier").select("dataset", "id", F.lit(True).alias(side))
                     for v, side in ((version - 1, "before"), (version, "after")))
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "withdrawn").otherwise("kept")
    return before.join(after, ["dataset", "id"], "full").select("dataset", "id", change.alias("change"))


def publish_outlier_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            landed_before: str = "2026-04-01") -> DataFrame:
    """What later landings did to the outliers: a run on the lines landed before a UTC day, then one on all."""
    out_dir = out_dir or scratch_path(spark, "changes")
    settings = detection_settings(table(spark, tables_dir, "datasets")).where("detect_outliers")
    lines = table(spark, tables_dir, "point_lines")
    for landed in (lines.where(utc_date("landed_at") < F.lit(landed_before).cast("date")), lines):
        detect_in_lines(landed, settings, out_dir, "deterministic")
    return outlier_changes(spark, out_dir).withColumnRenamed("id", "line_id")


def cluster_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster each registered dataset's scaled current points, without scoring.

    Writes ``centers/`` and ``predictions/`` (``id, xScaled, yScaled,
    clusterId``) per dataset and returns the assignments.
    """
    out_dir = out_dir or scratch_path(spark, "cluster")
    settings = detection_settings(table(spark, tables_dir, "datasets"))
    pts = scaled_fit_input(points_input(spark, tables_dir), "id")
    runs = broadcast_if_small(settings.select("dataset", F.lit(0).alias("run"), "k", "seed"))
    fit = seeded_fit(pts, runs)
    out = materialize(fit.assigned.select(
        F.col("id").alias("point_id"), "dataset", "xScaled", "yScaled", "clusterId"))
    sinks.write_centers_csv(centers_in_units(fit, pts), f"{out_dir}/centers")
    sinks.write_csv_per_dataset(out, f"{out_dir}/predictions")
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _deterministic_sql() -> str:
    return ("WITH" + COUNTED_LINES_CTE.rstrip() + ","
            + classified_lines_cte("classified", "counted_lines") + ",\n" + """
clean AS (
  SELECT line_id, dataset, x, y FROM classified
  WHERE status = 'clean' AND dataset IN (SELECT dataset FROM datasets)
),
b AS (SELECT dataset, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max FROM clean GROUP BY 1),
src AS (
  SELECT c.*, b.x_min, b.x_max, b.y_min, b.y_max, 0 AS run, coalesce(d.k, 200) AS k,
    CASE WHEN b.x_max > b.x_min THEN (c.x - b.x_min) / (b.x_max - b.x_min) ELSE 0.0 END AS xScaled,
    CASE WHEN b.y_max > b.y_min THEN (c.y - b.y_min) / (b.y_max - b.y_min) ELSE 0.0 END AS yScaled
  FROM clean c JOIN b USING (dataset) JOIN datasets d USING (dataset)
),""" + deterministic_kmeans_ctes("src", "line_id") + """,
e AS (
  SELECT a.line_id, a.dataset, a.clusterId, s.x AS xOriginal, s.y AS yOriginal,
         a.cxs * (s.x_max - s.x_min) + s.x_min AS xClusterCenter,
         a.cys * (s.y_max - s.y_min) + s.y_min AS yClusterCenter
  FROM a_final a JOIN src s USING (line_id)
),
f AS (
  SELECT *, sqrt((xOriginal - xClusterCenter) * (xOriginal - xClusterCenter)
               + (yOriginal - yClusterCenter) * (yOriginal - yClusterCenter)) AS euclideanDistanceFromCenter
  FROM e
),
st AS (SELECT dataset, clusterId, avg(euclideanDistanceFromCenter) AS mu,
              stddev_pop(euclideanDistanceFromCenter) AS sigma FROM f GROUP BY 1, 2)
SELECT f.*, (st.sigma > 1e-9 * st.mu
             AND f.euclideanDistanceFromCenter > st.mu + coalesce(d.a, 3.5) * st.sigma) AS is_outlier
FROM f JOIN st USING (dataset, clusterId) JOIN datasets d USING (dataset)""")


DETECT_OUTLIERS_DETERMINISTIC_SQL = _deterministic_sql()


def _line_outliers_sql(lines: str) -> str:
    """Outliers of the deterministic job on ``lines``; strict datasets with a malformed line have none."""
    return ("SELECT dataset, line_id FROM (" + DETECT_OUTLIERS_DETERMINISTIC_SQL.replace("FROM point_lines", f"FROM {lines}")
            + """
WHERE d.detect_outliers AND NOT (d.on_malformed = 'error' AND f.dataset IN (
  SELECT dataset FROM classified WHERE status = 'malformed'))) WHERE is_outlier""")


PUBLISH_OUTLIER_CHANGES_SQL = f"""
WITH landed_earlier AS (SELECT * FROM point_lines WHERE landed_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
first_run AS ({_line_outliers_sql("landed_earlier")}),
second_run AS ({_line_outliers_sql("point_lines")})
SELECT dataset, line_id, CASE WHEN a.line_id IS NULL THEN 'new' WHEN b.line_id IS NULL THEN 'withdrawn' ELSE 'kept' END AS change
FROM first_run a FULL JOIN second_run b USING (dataset, line_id)"""
