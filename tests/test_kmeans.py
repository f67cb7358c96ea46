"""Laws of the seeded k-means fit, repeatability, and the sampled and
approximate jobs checked against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from straypoint.operators import kmeans
from straypoint.plans import centersets, detection, fitting, points as point_jobs, variants

from .oracle import duck


@pytest.fixture(scope="module")
def fit_centers(spark, sf001):
    return fitting.kmeans_fit(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def scaled_points(spark, sf001):
    pts = fitting.registered_points(spark, sf001)
    return fitting.scaled_fit_input(pts, "point_id").toPandas()


def test_fit_laws(spark, sf001, fit_centers, scaled_points):
    ks = {r.dataset: r.k for r in fitting.registry_runs(spark, sf001).collect()}
    for ds, c in fit_centers.groupby("dataset"):
        p = scaled_points[scaled_points.dataset == ds]
        distinct = len(p[["xScaled", "yScaled"]].drop_duplicates())
        assert len(c) <= min(ks[ds], distinct)
        assert sorted(c.clusterId) == list(range(len(c)))
        assert len(c[["xScaled", "yScaled"]].drop_duplicates()) == len(c)
        assert c.xScaled.between(0, 1).all() and c.yScaled.between(0, 1).all()
        c = c.sort_values("clusterId")
        d2 = ((p.xScaled.to_numpy()[:, None] - c.xScaled.to_numpy()) ** 2
              + (p.yScaled.to_numpy()[:, None] - c.yScaled.to_numpy()) ** 2)
        counts = np.bincount(d2.argmin(axis=1), minlength=len(c))
        assert counts.tolist() == c.n_points.tolist()
        assert c.n_points.sum() == len(p)


def test_cluster_points_assign_a_nearest_center(spark, sf001, fit_centers):
    out = detection.cluster_points(spark, sf001).toPandas()
    for ds, p in out.groupby("dataset"):
        c = fit_centers[fit_centers.dataset == ds].sort_values("clusterId")
        d2 = ((p.xScaled.to_numpy()[:, None] - c.xScaled.to_numpy()) ** 2
              + (p.yScaled.to_numpy()[:, None] - c.yScaled.to_numpy()) ** 2)
        own = d2[np.arange(len(p)), p.clusterId.to_numpy()]
        assert np.all(own <= d2.min(axis=1))


def test_fit_in_groups_equals_one_fit(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(f"d{i % 5}", *map(float, rng.random(2))) for i in range(200)]
    pts = spark.createDataFrame(rows, "dataset string, xScaled double, yScaled double")
    runs = spark.createDataFrame([(f"d{i}", run, 3 + i, run) for i in range(5) for run in (0, 1)],
                                 "dataset string, run int, k int, seed long")

    def fitted():
        fit = fitting.seeded_fit(pts, runs)
        return [sorted(map(tuple, df.collect())) for df in (fit.centers, fit.assigned, kmeans.assign_fitted(pts, fit))]

    whole = fitted()
    monkeypatch.setattr(kmeans, "CENTER_LIMIT", 20)
    assert fitted() == whole
    assert len(whole[1]) == 400


def test_fit_does_not_depend_on_partitioning(spark, sf001, fit_centers):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    old_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        again = fitting.kmeans_fit(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_bytes)
    key = ["dataset", "clusterId"]
    a = fit_centers.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_cluster_centers_lie_in_bounding_box(spark, sf001):
    centers = fitting.cluster_centers(spark, sf001).toPandas()
    bounds = point_jobs.minmax_bounds(spark, sf001).toPandas().set_index("dataset")
    for r in centers.itertuples():
        b = bounds.loc[r.dataset]
        tol = 1e-9 * max(1.0, abs(b.x_max - b.x_min), abs(b.y_max - b.y_min))
        assert b.x_min - tol <= r.x <= b.x_max + tol and b.y_min - tol <= r.y <= b.y_max + tol


def test_best_of_seeds_keeps_the_lowest_cost(spark, sf001):
    best = variants.kmeans_fit_best_of_seeds(spark, sf001, n_seeds=2).toPandas()
    pts = fitting.scaled_fit_input(fitting.registered_points(spark, sf001), "point_id")
    fit = fitting.seeded_fit(pts, variants.seed_runs(spark, sf001, 2))
    costs = fit.assigned.groupBy("dataset", "run").agg(F.sum("d2").alias("cost")).toPandas()
    for ds, g in costs.groupby("dataset"):
        assert best[best.dataset == ds].cost.iloc[0] == pytest.approx(g.cost.min())


def test_approx_distinct_within_five_percent(spark, sf001):
    est = point_jobs.approx_distinct_points(spark, sf001).toPandas().set_index("dataset")
    from straypoint.plans.common import CURRENT_POINTS_CTE, with_ctes
    _, exact = duck(sf001, with_ctes(CURRENT_POINTS_CTE)
                    + "SELECT dataset, count(DISTINCT (x, y)) FROM current_points GROUP BY 1")
    for ds, n in exact:
        got = est.loc[ds]
        assert abs(got.distinct_points - n) <= 0.05 * n
        if abs(n - got.k) > 0.05 * got.k:
            assert bool(got.k_too_large) == (got.k > n)


def test_sampled_member_distance_against_brute_force(spark, sf001):
    scored = centersets.sampled_member_distance_score(spark, sf001).toPandas()
    from straypoint.plans.published import assigned_points
    pts = assigned_points(spark, sf001).select("point_id", "dataset", "clusterId", "x", "y").toPandas()
    merged = pts.merge(scored, on=["point_id", "dataset", "clusterId"])
    assert len(merged) == len(pts) == len(scored)
    close = total = 0
    for _, g in merged.groupby(["dataset", "clusterId"]):
        xy = g[["x", "y"]].to_numpy()
        d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
        n = len(g)
        if n == 1:
            assert g.member_distance.isna().all()
            continue
        exact = d.sum(axis=1) / (n - 1)
        got = g.member_distance.to_numpy()
        if n <= 101:
            assert np.allclose(got, exact, rtol=1e-9)
        close += int(np.sum(np.abs(got - exact) <= 0.3 * exact))
        total += n
    assert close >= 0.99 * total


def test_mllib_fit_follows_the_same_laws(spark, sf0001):
    from straypoint.operators import kmeans
    pts = fitting.scaled_fit_input(fitting.registered_points(spark, sf0001), "point_id")
    runs = fitting.registry_runs(spark, sf0001).filter(F.col("dataset").isin(
        "depot_9_torque", "silo_3_torque"))
    fit = kmeans.mllib_fit(pts, runs)
    centers = fit.centers.toPandas()
    p = pts.toPandas()
    ks = {r.dataset: r.k for r in runs.collect()}
    for ds, c in centers.groupby("dataset"):
        q = p[p.dataset == ds]
        assert 0 < len(c) <= ks[ds]
        assert sorted(c.clusterId) == list(range(len(c)))
        assert c.n_points.sum() == len(q) and (c.n_points > 0).all()


@pytest.mark.parametrize("k", [5, 1001])
def test_start_holds_distinct_points_despite_a_frequent_one(spark, k):
    places = spark.range(4000).selectExpr(
        "'d' AS dataset", "IF(id % 2 = 0, 0.5, id / 4000) AS xScaled", "IF(id % 2 = 0, 0.5, 0.25) AS yScaled")
    runs = spark.createDataFrame([("d", 0, k, 22)], "dataset string, run int, k int, seed long")
    rows = kmeans.seeded_start(places, runs, k).collect()
    assert sorted(r.clusterId for r in rows) == list(range(k))
    assert len({(r.xs, r.ys) for r in rows}) == k
    hashed = places.distinct().selectExpr("*", "xxhash64(22L, xScaled, yScaled) AS h").orderBy("h").limit(k)
    assert {(r.xs, r.ys) for r in rows} == {(r.xScaled, r.yScaled) for r in hashed.collect()}


def test_centers_are_means_despite_one_far_reading(spark):
    """One reading of 1e12 squeezes all other points into a trillionth of the scaled range."""
    xy = [(float(x), float(y)) for x in range(100) for y in (0, 1000)] + [(1e12, 0.0)]
    df = spark.createDataFrame([(i, "d", x, y) for i, (x, y) in enumerate(xy)], "id long, dataset string, x double, y double")
    pts = fitting.scaled_fit_input(df, "id")
    start = spark.createDataFrame([("d", 0, 0, 0.0, 0.0), ("d", 0, 1, 0.0, 1.0), ("d", 0, 2, 1.0, 0.0)],
                                  "dataset string, run int, clusterId int, xs double, ys double")
    centers = fitting.centers_in_units(kmeans.lloyd(pts, start), pts).orderBy("clusterId").collect()
    assert [r.n_points for r in centers] == [100, 100, 1]
    assert [(r.x, r.y) for r in centers] == [pytest.approx(c, rel=1e-12) for c in ((49.5, 0), (49.5, 1000), (1e12, 0))]


@pytest.mark.parametrize("grid", [None, 1e9])
def test_sums_beyond_64_bits(grid):
    n = 2 ** 40  # points of one cluster, all at 0.75
    sums = [int(part[0]) * n for part in kmeans._integer_parts(np.array([0.75]), grid)]
    assert sums[0] > 2 ** 63 and kmeans._mean(sums, n, grid) == 0.75


def test_packed_table_holds_every_point_of_each_dataset(spark):
    rows = [(f"d{i % 3}", i / 20_000, 1 - i / 20_000) for i in range(20_000)]
    packed = kmeans.pack(spark.createDataFrame(rows, "dataset string, xScaled double, yScaled double")).collect()
    assert max(len(r.xScaled) for r in packed) <= kmeans.PACKED and len(packed) < 100
    assert sorted((r.dataset, x, y) for r in packed for x, y in zip(r.xScaled, r.yScaled)) == sorted(rows)
