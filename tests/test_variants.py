"""Fits on samples, flags under several seeds, and real clusters from small ones."""

import numpy as np

from straypoint.plans import macro, variants

from .tables import center_rows, point_rows, registry_row, write_tables


def flagged(distance, a):
    return distance > distance.mean() + a * distance.std()


def test_stability_with_one_cluster_equals_brute_force(spark, scratch):
    """With k = 1 every seed gives the mean, so all seeds flag the same points."""
    xy = np.concatenate([np.random.default_rng(1).normal(0, 1, (80, 2)), [[30, 30], [-25, 4]]])
    tables = write_tables(spark, f"{scratch}/t", points=[*point_rows("far", xy, 1), *point_rows("equal", [(2, 2)] * 5, 500)],
                          datasets=[registry_row("far", k=1, a=2.5), registry_row("equal", k=1)])
    found = {r.dataset: r for r in variants.outlier_stability_across_seeds(spark, tables, n_seeds=2).collect()}
    n = int(flagged(np.hypot(*(xy - xy.mean(axis=0)).T), 2.5).sum())
    assert n >= 1
    assert tuple(found["far"]) == ("far", 2, 82, n, n, 1.0)
    assert tuple(found["equal"]) == ("equal", 2, 5, 0, 0, None)


def test_sampled_fit_scores_every_point(spark, scratch):
    rng = np.random.default_rng(2)
    xy = np.concatenate([rng.normal(0, 1, (300, 2)), rng.normal(40, 1, (300, 2))])
    tables = write_tables(spark, f"{scratch}/t", points=[*point_rows("large", xy, 0), *point_rows("small", xy[:9], 5000)],
                          datasets=[registry_row("large", k=2, a=2.0), registry_row("small", k=2)])
    rows = variants.kmeans_fit_sampled(spark, tables, points_per_center=20).toPandas()
    assert sorted(rows["point_id"]) == [*range(600), *range(5000, 5009)]
    assert rows.loc[rows["dataset"] == "small", "in_fit_sample"].all()
    large = rows[rows["dataset"] == "large"].sort_values("point_id")
    assert 15 <= large["in_fit_sample"].sum() <= 75  # about 40 of 600

    # Centers are the means of the sample's points, and each point has the nearest one.
    own = large[["xClusterCenter", "yClusterCenter"]].to_numpy()
    sampled = large["in_fit_sample"].to_numpy()
    for cluster in set(large["clusterId"]):
        members = (large["clusterId"] == cluster).to_numpy()
        assert np.allclose(own[members], xy[members & sampled].mean(axis=0))
        distance = np.hypot(*(xy[members] - own[members]).T)
        assert np.allclose(large["euclideanDistanceFromCenter"][members], distance)
        assert (large["is_outlier"][members] == flagged(distance, 2.0)).all()
    span = np.ptp(xy, axis=0)
    centers = np.unique(own, axis=0)
    scaled = (((xy[:, None] - centers) / span) ** 2).sum(axis=2)
    assert np.array_equal(centers[scaled.argmin(axis=1)], own)


def test_real_clusters_equal_brute_force(spark, scratch):
    rng = np.random.default_rng(6)
    centers = np.concatenate([rng.random((14, 2)), rng.random((14, 2)) + [3, 0], rng.random((6, 2)) + [0, 5]])
    tables = write_tables(spark, f"{scratch}/t", points=point_rows("d", centers, 0), center_sets=center_rows("d", 1, centers),
                          datasets=[registry_row("d")])
    scaled = (centers - centers.min(axis=0)) / np.ptp(centers, axis=0)
    apart = np.hypot(*(scaled[:, None] - scaled).transpose(2, 0, 1))
    nearest = np.where(np.eye(len(apart), dtype=bool), np.inf, apart).min(axis=1)
    linked = apart <= 2 * np.median(nearest)
    label = np.arange(len(apart))
    for _ in label:
        label = np.where(linked, label, len(label)).min(axis=1)
    assert 3 <= len(set(label)) < len(label)
    rows = macro.recover_macro_clusters(spark, tables).collect()
    # Every point lies on its own center.
    assert sorted((r.point_id, r.clusterId, r.macroClusterId) for r in rows) == [(i, i, m) for i, m in enumerate(label)]
