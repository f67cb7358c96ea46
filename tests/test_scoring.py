"""Scoring against a given center set on small hand-built tables whose
statistics are known in closed form."""

import math

import numpy as np
import pytest

from straypoint.operators import assignment
from straypoint.plans import points as point_jobs
from straypoint.plans import published

from .tables import T0, center_rows, point_rows, registry_row, write_tables


def _scored(spark, folder, coords, centers, a=None):
    write_tables(spark, folder,
                 points=point_rows("ds", coords),
                 center_sets=center_rows("ds", 1, centers),
                 datasets=[registry_row("ds", k=len(centers), a=a)])
    return {r.point_id: r for r in published.scored_points(spark, folder).collect()}


def test_two_grids_and_one_outlier(spark, scratch):
    grid = [(x, y) for x in range(-2, 3) for y in range(-2, 3)]
    coords = grid + [(13, 0)] + [(x + 100, y + 100) for x, y in grid]
    rows = _scored(spark, scratch, coords, [(0.5, 0.0), (100.0, 100.0)])
    by_cluster = {}
    for r in rows.values():
        by_cluster.setdefault(r.clusterId, r)
    a_row, b_row = by_cluster[0], by_cluster[1]
    assert a_row.n_points == 26 and b_row.n_points == 25
    assert a_row.mu == pytest.approx(2.335298, abs=1e-6)
    assert a_row.sigma == pytest.approx(2.154655, abs=1e-6)
    assert a_row.threshold == pytest.approx(9.876591, abs=1e-6)
    assert b_row.threshold == pytest.approx(4.316247, abs=1e-6)
    flagged = [(r.x, r.y, r.euclideanDistanceFromCenter) for r in rows.values() if r.is_outlier]
    assert flagged == [(13.0, 0.0, 12.5)]


def test_report_text_has_five_decimals(spark, scratch):
    grid = [(x, y) for x in range(-2, 3) for y in range(-2, 3)]
    coords = grid + [(13, 0)] + [(x + 100, y + 100) for x, y in grid]
    write_tables(spark, scratch, points=point_rows("ds", coords),
                 center_sets=center_rows("ds", 1, [(0.5, 0.0), (100.0, 100.0)]),
                 datasets=[registry_row("ds")])
    report = [r.report for r in published.outlier_report(spark, scratch).collect()]
    assert report == ["(13.00000, 0.00000)"]


@pytest.mark.parametrize("n,flagged", [(13, False), (14, True)])
def test_threshold_edge_uses_population_std(spark, scratch, n, flagged):
    coords = [(-1, 0)] * (n - 1) + [(n - 1, 0)]
    rows = _scored(spark, scratch, coords, [(0.0, 0.0)], a=3.5)
    far = rows[n]
    mu = (n - 1 + n - 1) / n
    sigma = math.sqrt(((n - 1) * (1 - mu) ** 2 + (n - 1 - mu) ** 2) / n)
    assert far.sigma == pytest.approx(sigma, rel=1e-12)
    assert far.is_outlier is flagged
    assert sum(r.is_outlier for r in rows.values()) == int(flagged)


def test_equal_distances_flag_nothing(spark, scratch):
    coords = [(0.1, 0.0)] * 5 + [(-0.1, 0.0)] * 5
    rows = _scored(spark, scratch, coords, [(0.0, 0.0)])
    assert not any(r.is_outlier for r in rows.values())
    assert all(r.sigma >= 0 and not math.isnan(r.sigma) for r in rows.values())


def test_one_point_cluster_has_zero_sigma(spark, scratch):
    rows = _scored(spark, scratch, [(0, 0), (50, 50), (51, 50), (49, 50)], [(0.0, 0.0), (50.0, 50.0)])
    alone = rows[1]
    assert alone.n_points == 1 and alone.sigma == 0.0 and not alone.is_outlier


def test_constant_axis_scales_to_zero_and_unscales_back(spark, scratch):
    write_tables(spark, scratch, points=point_rows("ds", [(1, 7), (2, 7), (3, 7)]))
    rows = point_jobs.minmax_unscale(spark, scratch).collect()
    assert {r.yScaled for r in rows} == {0.0}
    assert {r.yOriginal for r in rows} == {7.0}
    assert sorted(r.xScaled for r in rows) == [0.0, 0.5, 1.0]


def test_statistics_match_by_id_across_gaps(spark, scratch):
    # centers 0, 2 and 5 only: each point must get its own cluster's statistics
    coords = [(0, 0), (0, 1), (10, 10), (10, 12), (20, 20), (21, 20), (20, 23)]
    write_tables(spark, scratch, points=point_rows("ds", coords),
                 center_sets=[(1, "ds", cid, float(x), float(y), T0)
                              for cid, (x, y) in [(0, (0, 0)), (2, (10, 10)), (5, (20, 20))]],
                 datasets=[registry_row("ds")])
    rows = published.attach_cluster_stats(spark, scratch).collect()
    for cid, n in [(0, 2), (2, 2), (5, 3)]:
        ds = [r.euclideanDistanceFromCenter for r in rows if r.clusterId == cid]
        assert len(ds) == n
        mu = sum(ds) / n
        assert all(r.mu == pytest.approx(mu) for r in rows if r.clusterId == cid)


def test_coincident_centers_leave_the_higher_id_empty(spark, scratch):
    write_tables(spark, scratch, points=point_rows("ds", [(0, 0), (1, 1), (5, 5)]),
                 center_sets=center_rows("ds", 1, [(1, 1), (1, 1), (5, 5)]),
                 datasets=[registry_row("ds")])
    cov = {r.clusterId: r.n_points for r in published.center_set_coverage(spark, scratch).collect()}
    assert cov == {0: 2, 1: 0, 2: 1}


def test_grid_keeps_the_nearest_center_and_few_others(spark):
    """Centers made up for the test: spread out, coincident, outside the bounds, and packed into one corner."""
    rng = np.random.default_rng(6)
    sets = {"spread": rng.random((200, 2)), "twins": np.repeat(rng.random((5, 2)), 2, axis=0),
            "outside": rng.normal(0.5, 2, (30, 2)), "corner": rng.random((40, 2)) * 1e-9, "one": np.array([[0.2, 0.7]])}
    centers = spark.createDataFrame([(d, i, float(x), float(y)) for d, own in sets.items() for i, (x, y) in enumerate(own)],
                                    "dataset string, clusterId int, x double, y double")
    places = np.vstack([rng.random((300, 2)), rng.random((100, 2)) * 1e-9, [[0, 0], [1, 1], [0, 1], [0.5, 0.5], [1 / 15, 2 / 15]]])
    points = spark.createDataFrame([(d, i, float(x), float(y)) for d in sets for i, (x, y) in enumerate(places)],
                                   "dataset string, id int, x double, y double")
    bounds = spark.createDataFrame([(d, 0.0, 1.0, 0.0, 1.0) for d in sets],
                                   "dataset string, x_min double, x_max double, y_min double, y_max double")
    model = assignment.center_model(centers, bounds)
    got = {(r.dataset, r.id): r.clusterId for r in assignment.assign_to_model(points, model).collect()}
    for d, own in sets.items():
        d2 = (places[:, None, 0] - own[:, 0]) ** 2 + (places[:, None, 1] - own[:, 1]) ** 2
        assert [got[d, i] for i in range(len(places))] == d2.argmin(axis=1).tolist()
    per_cell = assignment.center_grid(model).where("dataset = 'spread'").selectExpr("avg(size(centers))").first()[0]
    assert per_cell < 12  # of 200
