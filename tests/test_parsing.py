"""Line cleaning on hand-made dirty lines, including the odd shapes landed files hold."""

import pytest
from pyspark.sql import functions as F

from straypoint.operators import cleaning

# (line, kept by the incomplete-line filter, expected x, y or reason)
LINES = [
    ("1.5,2.5", True, (1.5, 2.5)),
    (" -3 , 1e3 ", True, (-3.0, 1000.0)),
    ("1,2,3", True, (1.0, 2.0)),
    ("+4.4868e-01,.5", True, (0.44868, 0.5)),
    ("1.,2\r", True, (1.0, 2.0)),
    ("7,8,free note, with commas", True, (7.0, 8.0)),
    ("", False, None),
    (",2", False, None),
    ("1,", False, None),
    (",", False, None),
    ("1,2,", False, None),
    ("x,y", True, "not_a_number"),
    ("x;y", True, "one_field"),
    ("5", True, "one_field"),
    (" ", True, "one_field"),
    ("1,,3", True, "blank_field"),
    ("1, ", True, "blank_field"),
    ("NaN,1", True, "not_a_number"),
    ("Infinity,1", True, "not_a_number"),
    ("1e999,1", True, "not_finite"),
    ("−3,1", True, "not_a_number"),
    ("５３,1", True, "not_a_number"),
    ('"1","2"', True, "not_a_number"),
    ("1;5,2", True, "not_a_number"),
    ("#12,3", True, "not_a_number"),
    ("1d,2", True, "not_a_number"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, "ds", v) for i, (v, _, _) in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "line_id long, dataset string, value string")
    return lines


def test_incomplete_filter_is_on_raw_text(parsed):
    kept = {r.line_id for r in cleaning.drop_incomplete_lines(parsed).collect()}
    assert kept == {i for i, (_, keep, _) in enumerate(LINES) if keep}


def test_parse_values_and_reasons(parsed):
    got = {r.line_id: r for r in cleaning.parse_points(parsed).collect()}
    bad = {r.line_id: r.reason for r in cleaning.quarantine_lines(parsed).collect()}
    for i, (_, keep, expected) in enumerate(LINES):
        if not keep:
            assert i not in got and i not in bad
        elif isinstance(expected, tuple):
            assert (got[i].x, got[i].y) == expected and not got[i].malformed
            assert i not in bad
        else:
            assert got[i].malformed and got[i].x is None and got[i].y is None
            assert bad[i] == expected, (LINES[i][0], bad[i])


def test_clean_points_keep_duplicates(spark):
    lines = spark.createDataFrame([(1, "a", "1,2"), (2, "a", "1,2"), (3, "a", "x,y")],
                                  "line_id long, dataset string, value string")
    out = cleaning.clean_points(lines).orderBy("line_id").collect()
    assert [(r.line_id, r.x, r.y) for r in out] == [(1, 1.0, 2.0), (2, 1.0, 2.0)]


def test_as_points_drops_non_finite_but_keeps_sentinels(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 2.0), (2, None, 1.0), (3, float("nan"), 1.0), (4, 1.0, float("inf")),
         (5, -9999.0, 1e12)], "point_id long, x double, y double")
    assert sorted(r.point_id for r in cleaning.as_points(df).collect()) == [1, 5]


def test_line_status_counts_each_line_once(parsed):
    status = cleaning.line_status(parsed).groupBy("status").count().collect()
    counts = {r["status"]: r["count"] for r in status}
    assert counts["incomplete"] == sum(1 for _, k, _ in LINES if not k)
    assert counts["clean"] == sum(1 for _, k, e in LINES if k and isinstance(e, tuple))
    assert sum(counts.values()) == len(LINES)
    assert parsed.filter(F.col("value") == "").count() == 1
