"""Streaming jobs over files that land over time: restarts, late files and
repeated deliveries arriving out of order."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from straypoint.streaming import ingest, outliers, scoring, statistics

from .tables import SCHEMAS, T0, center_rows, point_rows, registry_row, write_tables


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def _files(folder):
    # every landed part file, whichever write it came from
    return os.path.join(folder, "*", "*.parquet")


def test_ingest_resumes_and_keeps_the_earliest_delivery(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    schema = SCHEMAS["point_lines"]
    late = T0 + dt.timedelta(days=3)
    first = [(1, 10, "ds", "f1.csv", 1, "1,2", T0), (2, 10, "ds", "f1.csv", 2, "x,y", T0),
             (3, 10, "ds", "f1.csv", 3, "", T0)]
    # The same file delivered again later, landing in an earlier stream file.
    repeat = [(4, 11, "ds", "f1.csv", 1, "1,2", late), (5, 11, "ds", "f1.csv", 2, "3,4", late)]
    other = [(6, 12, "ds", "f2.csv", 1, " 5 , 6 ", T0), (7, 12, "ds", "f2.csv", 2, "7,8,", T0)]
    _land(spark, landing, "part-1", repeat, schema)
    ingest.start_ingest(spark, _files(landing), out, max_files=1)
    _land(spark, landing, "part-2", first, schema)
    _land(spark, landing, "part-3", other, schema)
    ingest.start_ingest(spark, _files(landing), out, max_files=1)
    ingest.start_ingest(spark, _files(landing), out, max_files=1)
    rows = sorted((r.line_id, r.x, r.y) for r in ingest.clean_points_table(spark, out).collect())
    assert rows == [(1, 1.0, 2.0), (6, 5.0, 6.0)]
    bad = [(r.line_id, r.reason) for r in ingest.quarantine_table(spark, out).collect()]
    assert bad == [(2, "not_a_number")]


def test_running_bounds_follow_new_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    schema = SCHEMAS["point_lines"]
    _land(spark, landing, "a", [(1, 1, "ds", "f1", 1, "1,2", T0), (2, 1, "ds", "f1", 2, "3,-4", T0)], schema)
    ingest.start_delivery_partials(spark, _files(landing), out)
    b1 = ingest.running_bounds_table(spark, out).collect()[0]
    assert (b1.x_min, b1.x_max, b1.y_min, b1.y_max, b1.n_points) == (1.0, 3.0, -4.0, 2.0, 2)
    _land(spark, landing, "b", [(3, 2, "ds", "f2", 1, "10,0", T0), (4, 3, "ds", "f1", 1, "99,99", T0)], schema)
    ingest.start_delivery_partials(spark, _files(landing), out)
    b2 = ingest.running_bounds_table(spark, out).collect()[0]
    # delivery 3 repeats f1 at the same landing time but with a higher id: not counted
    assert (b2.x_min, b2.x_max, b2.y_min, b2.y_max, b2.n_points) == (1.0, 10.0, -4.0, 2.0, 3)


def test_hourly_counts_update_with_late_rows(spark, scratch):
    tables = os.path.join(scratch, "tables")
    grid = [(x, y) for x in range(-2, 3) for y in range(-2, 3)] + [(13, 0)]
    write_tables(spark, tables, points=point_rows("ds", grid),
                 center_sets=center_rows("ds", 1, [(0.5, 0.0)]),
                 datasets=[registry_row("ds", a=3.5)])
    out = os.path.join(scratch, "out")
    landing = os.path.join(scratch, "landing")
    schema = SCHEMAS["points"]
    model = scoring.frozen_model(spark, tables, out)
    on_time = [(100, "ds", 0.0, 0.0, T0, T0 + dt.timedelta(minutes=5), "d")]
    _land(spark, landing, "a", on_time, schema)
    scoring.start_hourly_counts(spark, _files(landing), model, out)
    first = scoring.latest_batch(spark, f"{out}/hourly").collect()
    assert [(r.n_rows, r.n_outliers, r.n_late) for r in first] == [(1, 0, 0)]
    late = [(101, "ds", 13.0, 0.0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(days=2), "d")]
    _land(spark, landing, "b", late, schema)
    scoring.start_hourly_counts(spark, _files(landing), model, out)
    again = scoring.latest_batch(spark, f"{out}/hourly").collect()
    assert [(r.n_rows, r.n_outliers, r.n_late) for r in again] == [(2, 1, 1)]
    scoring.start_scoring(spark, _files(landing), model, out)
    scored = scoring.read_batches(spark, f"{out}/scored").filter(F.col("is_outlier")).collect()
    assert [r.point_id for r in scored] == [101]


def test_flags_follow_the_earliest_delivery(spark, scratch):
    tables, landing, out = (os.path.join(scratch, name) for name in ("tables", "landing", "out"))
    grid = [(x, y) for x in range(-2, 3) for y in range(-2, 3)] + [(13, 0)]
    write_tables(spark, tables, points=point_rows("ds", grid), center_sets=center_rows("ds", 1, [(0.5, 0.0)]),
                 datasets=[registry_row("ds")])
    model, schema, late = scoring.frozen_model(spark, tables, out), SCHEMAS["point_lines"], T0 + dt.timedelta(days=2)

    def flagged():
        outliers.start_line_scoring(spark, _files(landing), model, out, max_files=1)
        return sorted(r.line_id for r in outliers.line_outliers_table(spark, out).collect())

    _land(spark, landing, "a", [(1, 20, "ds", "f1", 1, "50,0", late), (2, 20, "ds", "f1", 2, "0,0", late),
                                (3, 21, "none", "f3", 1, "50,0", late)], schema)
    assert flagged() == [1]
    # An earlier delivery of the same file lands: its lines count instead.
    _land(spark, landing, "b", [(4, 10, "ds", "f1", 1, "0,0", T0), (5, 10, "ds", "f1", 2, "0,60", T0)], schema)
    assert flagged() == [5]
    assert flagged() == [5]


def test_corrections_leave_no_trace_in_cluster_stats(spark, scratch):
    tables, landing, out = (os.path.join(scratch, name) for name in ("tables", "landing", "out"))
    square = [(0, 0), (4, 0), (0, 4), (4, 4), (100, 100), (104, 100)]
    write_tables(spark, tables, points=point_rows("ds", square), center_sets=center_rows("ds", 3, [(2, 2), (102, 100)]),
                 datasets=[registry_row("ds", a=2.0)])
    model = statistics.frozen_center_model(spark, tables, out)
    datasets = spark.read.parquet(f"{tables}/datasets.parquet")

    def stats():
        statistics.start_cluster_stats(spark, _files(landing), model, out, max_files=1)
        return sorted(tuple(r)[2:] for r in statistics.cluster_stats_table(spark, out, model, datasets).collect())

    half = 8 ** 0.5
    _land(spark, landing, "a", point_rows("ds", square), SCHEMAS["points"])
    assert stats() == [(0, 4, half, 0.0, half), (1, 2, 2.0, 0.0, 2.0)]
    # One point gets a far reading and moves to the other cluster; a dataset without centers is left out.
    day = dt.timedelta(days=1)
    _land(spark, landing, "b", point_rows("ds", [(1e12, 1.0)], 1, T0 + day) + point_rows("none", [(1, 1)], 50, T0), SCHEMAS["points"])
    assert [(r[0], r[1]) for r in stats()] == [(0, 3), (1, 3)]
    # It is corrected, and an older load arrives late.
    _land(spark, landing, "c", point_rows("ds", [(0, 0)], 1, T0 + 2 * day) + point_rows("ds", [(9, 9)], 2, T0 - day), SCHEMAS["points"])
    assert stats() == [(0, 4, half, 0.0, half), (1, 2, 2.0, 0.0, 2.0)]
    assert stats() == [(0, 4, half, 0.0, half), (1, 2, 2.0, 0.0, 2.0)]


def test_points_of_a_group_are_replaced_together():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def changed(*rows):
        batch = pd.DataFrame(rows, columns=list(statistics.VERSION))
        found = pd.concat(statistics._replace((0,), iter([batch]), state))
        return sorted(found.itertuples(index=False, name=None))

    state, big = State(), 2 ** 62 + 1
    assert changed((1, 5, 0.0, 0.0, "d", 0, 1.0), (big, 5, 1.0, 0.0, "d", 1, 2.0), (big, 5, 0.5, None, "d", None, None)) == [
        ("d", 0, 1.0, 1)]
    # A later load moves one point; an older one and a copy change nothing.
    assert changed((big, 6, 1.0, 0.0, "d", 1, 2.0), (1, 4, 9.0, 9.0, "d", 1, 7.0), (1, 5, 0.0, 0.0, "d", 0, 1.0)) == [
        ("d", 1, 2.0, 1)]
    assert changed((1, 7, None, 0.0, "d", None, None)) == [("d", 0, 1.0, -1)]
    assert state.get[0] == [1, big]
