"""Refreshing center sets, backtests by month, and detection on vectors."""

import datetime as dt
import math

import numpy as np
import pytest

from straypoint.plans import backtest, vectors

from .tables import UTC, registry_row, write_tables

JAN, FEB, MAR = (dt.datetime(2026, m, 1, tzinfo=UTC) for m in (1, 2, 3))


def _points(dataset, coords, first_id, loaded):
    return [(first_id + i, dataset, float(x), float(y), loaded, loaded, "dev") for i, (x, y) in enumerate(coords)]


def test_backtest_equals_brute_force_with_one_cluster(spark, scratch):
    """With k = 1 the fit is the mean, so every count can be computed directly."""
    rng = np.random.default_rng(4)
    rows = [*_points("d", rng.normal(0, 1, (60, 2)), 1, JAN), *_points("d", rng.normal(0, 2, (40, 2)), 100, FEB),
            *_points("d", [(50, 0), (0, 0)], 200, MAR), *_points("other", [(1, 1)], 300, FEB)]
    # A far point corrected in March, one that never was a number, and an exact copy.
    rows += [*_points("d", [(30, 30)], 150, FEB), *_points("d", [(0.5, 0.5)], 150, MAR + dt.timedelta(days=3)),
             *_points("d", [(math.nan, 1)], 160, JAN), rows[0]]
    tables = write_tables(spark, f"{scratch}/t", points=rows, datasets=[registry_row("d", k=1, a=2.0), registry_row("other", k=1)])

    def state(before):
        """Version of each point before a time, finite ones only."""
        current = {}
        for point, _, x, y, _, loaded, _ in sorted(rows, key=lambda r: r[5]):
            if loaded < before:
                current[point] = (x, y)
        return {p: v for p, v in current.items() if p < 300 and all(map(math.isfinite, v))}

    want = []
    for start, end in ((FEB, MAR), (MAR, MAR + dt.timedelta(days=31))):
        first = {p: min(r[5] for r in rows if r[0] == p) for p in {r[0] for r in rows}}
        train = np.array(list(state(start).values()))
        test = np.array([v for p, v in state(end).items() if start <= first[p] < end])
        center = train.mean(axis=0)
        d_train, d_test = (np.sqrt(((v - center) ** 2).sum(axis=1)) for v in (train, test))
        cut = d_train.mean() + 2.0 * d_train.std()
        outside = ((test < train.min(axis=0)) | (test > train.max(axis=0))).any(axis=1)
        want.append((start.date(), len(train), len(test), (d_train > cut).sum(), (d_test > cut).sum(), outside.sum()))
    got = backtest.backtest_detection_by_month(spark, tables).orderBy("month").collect()
    assert [tuple(r)[1:] for r in got] == want and {r.dataset for r in got} == {"d"}


@pytest.fixture(scope="module")
def found(spark):
    rng = np.random.default_rng(9)
    around = np.repeat(np.eye(6) * 10, 60, axis=0) + rng.normal(0, 0.1, (360, 6))
    # Made up for the test: a stray vector, copies, another length, unusable vectors.
    rows = [*around.tolist(), [10.0, 3.0, 0.0, 0.0, 0.0, 0.0], *[around[0].tolist()] * 3, *[[float(i), 5.0] for i in range(4)],
            None, [], [1.0, None], [math.nan] * 6, [math.inf] * 6]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").repartition(4)
    return rows, {r.vec_id: r for r in vectors.detect_outlying_vectors(df, "vec_id", "embedding").collect()}


def test_vectors_join_a_nearest_center(found):
    rows, got = found
    assert sorted(got) == list(range(len(rows) - 5))
    for length in (6, 2):
        own = [r for r in got.values() if r.dimensions == length]
        values = np.array([rows[r.vec_id] for r in own])
        centers = {r.clusterId: r.clusterCenter for r in own}
        assert sorted(centers) == list(range(len(centers))) and len(centers) <= min(10, len(np.unique(values, axis=0)))
        width = np.where(np.ptp(values, axis=0) > 0, np.ptp(values, axis=0), np.inf)
        for r, value in zip(own, values):
            d2 = {c: (((value - center) / width) ** 2).sum() for c, center in centers.items()}
            assert d2[r.clusterId] <= min(d2.values()) + 1e-9
            assert r.euclideanDistanceFromCenter == pytest.approx(math.dist(value, r.clusterCenter), abs=1e-9)


def test_stray_vector_is_flagged(found):
    _, got = found
    assert [i for i, r in got.items() if r.is_outlier] == [360]
    assert len({(got[i].euclideanDistanceFromCenter, got[i].is_outlier) for i in (0, 361, 362, 363)}) == 1


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vectors.detect_outlying_vectors(df, "vec_id", "embedding").count() == 0
