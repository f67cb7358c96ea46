"""Distances to the k-th nearest neighbour, and the outliers they give."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from straypoint.operators import neighbours
from straypoint.plans import isolation

from .oracle import assert_matches
from .tables import point_rows, registry_row, write_tables


def brute_force(xy, k):
    d = np.sqrt((xy[:, None, 0] - xy[:, 0]) ** 2 + (xy[:, None, 1] - xy[:, 1]) ** 2)
    return np.sort(d, axis=1)[:, k]


@pytest.mark.parametrize("piece, block, fan_out_bits", [(32_768, 256, 8), (100, 12, 1)])
def test_distances_equal_brute_force(spark, scratch, monkeypatch, piece, block, fan_out_bits):
    """Small pieces, blocks and groups leave points at edges and make a tree of many levels."""
    monkeypatch.setattr(neighbours, "PIECE", piece)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", min(piece, 10_000))
    monkeypatch.setattr(neighbours, "BLOCK", block)
    monkeypatch.setattr(neighbours, "FAN_OUT_BITS", fan_out_bits)
    rng = np.random.default_rng(8)
    data = {
        "even": rng.random((700, 2)),
        # Nearly all points in a speck, some far off, many equal.
        "speck": np.concatenate([rng.random((300, 2)) * 1e-9, rng.random((4, 2)), np.full((40, 2), 0.5),
                                 np.full((6, 2), 0.25), [[0, 0], [1, 1]]]),
        "line": np.column_stack([np.zeros(60), np.linspace(0, 1, 60)]),
        "few": rng.random((6, 2)),
    }
    rows = [(name, float(x), float(y)) for name, xy in data.items() for x, y in xy]
    found = neighbours.neighbour_distances(spark.createDataFrame(rows, "dataset string, x double, y double"), 5).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    by_place = {(r.dataset, r.x, r.y): r.neighbour_distance for r in found}
    assert len(by_place) == len(found) == len(set(rows))
    for name, xy in data.items():
        assert [by_place[name, x, y] for x, y in xy.tolist()] == brute_force(xy, 5).tolist()


def test_only_points_at_edges_need_other_pieces(spark, scratch):
    places = spark.range(60_000).select(F.lit("even").alias("dataset"), F.rand(1).alias("x"), F.rand(2).alias("y"),
                                        F.lit(1).cast("long").alias("copies"))
    coords = neighbours._blocks(places, 10)
    assert 0 < coords.filter("open").count() < 60_000 * 0.2


def test_isolated_points_match_sql(spark, sf001):
    assert_matches(isolation.detect_isolated_points(spark, sf001), sf001, isolation.DETECT_ISOLATED_POINTS_SQL)


def test_isolated_points_match_sql_on_odd_tables(spark, odd):
    assert_matches(isolation.detect_isolated_points(spark, odd), odd, isolation.DETECT_ISOLATED_POINTS_SQL)


def test_far_point_is_flagged_and_small_datasets_are_skipped(spark, scratch):
    grid = [(x, y) for x in range(10) for y in range(10)]
    tables = write_tables(
        spark, f"{scratch}/t", datasets=[registry_row("strict", a=100.0)],
        points=[*point_rows("plain", [*grid, (40, 40)], 1), *point_rows("strict", [*grid, (40, 40)], 1000),
                *point_rows("small", grid[:10], 2000), *point_rows("equal", [(3, 3)] * 11, 3000)])
    rows = isolation.detect_isolated_points(spark, tables).collect()
    assert len(rows) == 101 + 101 + 11
    assert [r.point_id for r in rows if r.is_outlier] == [101]


def test_no_points_give_no_rows(spark, scratch):
    tables = write_tables(spark, f"{scratch}/t")
    assert isolation.detect_isolated_points(spark, tables).collect() == []
