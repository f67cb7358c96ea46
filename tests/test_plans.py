"""Physical plans: scoring stays in the JVM, side tables are broadcast, and
the scans read only the columns they need."""

from straypoint.plans import lines, published


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_published_scoring_has_no_python_and_broadcasts(spark, sf001):
    plan = _plan(published.score_points_with_center_set(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_line_scan_prunes_columns(spark, sf001):
    df = lines.drop_incomplete_lines(spark, sf001)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "landed_at" not in scan and "file_path" not in scan


def test_side_table_over_the_bound_is_written_not_broadcast(spark):
    from pyspark.sql import functions as F

    from straypoint.session import broadcast_if_small
    small = spark.range(5).withColumn("v", F.col("id") * 10)
    within = broadcast_if_small(small, max_rows=5)
    beyond = broadcast_if_small(small, max_rows=4)
    assert "FileScan" not in within._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in beyond._jdf.queryExecution().executedPlan().toString()
    big = spark.range(100).withColumn("id", F.col("id") % 5)
    for side in (within, beyond):
        rows = big.join(side, "id").groupBy("id").agg(F.sum("v").alias("s")).orderBy("id").collect()
        assert [(r.id, r.s) for r in rows] == [(i, i * 10 * 20) for i in range(5)]


def test_time_columns_never_pass_through_python(spark):
    import datetime as dt

    from straypoint.session import broadcast_if_small
    t = dt.datetime(2026, 3, 29, 1, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, t)], "id long, ts timestamp")
    side = broadcast_if_small(df)
    assert "FileScan parquet" in side._jdf.queryExecution().executedPlan().toString()
    assert side.collect()[0].ts == df.collect()[0].ts


def test_top_k_per_group_is_limited_inside_each_task(spark, sf0001):
    from straypoint.operators import kmeans
    from straypoint.plans import fitting

    pts = fitting.scaled_fit_input(fitting.registered_points(spark, sf0001), "point_id")
    runs = fitting.registry_runs(spark, sf0001)
    # starts are ranked twice, within parts of a run and then within the run
    for df, rankings in ((kmeans.hash_start(pts, runs, "point_id", 200), 2),
                         (kmeans.seeded_start(pts, runs, 200), 2),
                         (published.top_outliers_by_margin(spark, sf0001), 1)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        # a partial limit before the shuffle and a final one after it
        assert plan.count("WindowGroupLimit") == 2 * rankings


def test_point_versions_combine_before_the_shuffle(spark, sf0001):
    from straypoint.plans import points
    plan = _plan(points.upsert_points(spark, sf0001))
    assert "partial_min" in plan and "partial_count" in plan


def test_lines_are_reduced_to_deliveries_without_sorting(spark, sf0001):
    from straypoint.sources.lines import first_deliveries
    lines_table = spark.read.parquet(f"{sf0001}/point_lines.parquet")
    plan = first_deliveries(lines_table)._jdf.queryExecution().sparkPlan().toString()
    # steps stand above their input, so the one that reads the lines comes last
    assert [step for step in plan.splitlines() if "Aggregate(" in step][-1].lstrip(" +-:").startswith("HashAggregate(")
