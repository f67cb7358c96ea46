"""Model-health checks: axis dominance against SQL, refit shift against brute force."""

import numpy as np

from straypoint.plans import fitting, monitoring

from .oracle import assert_matches, duck


def test_axis_dominance_matches_sql(spark, sf001):
    assert_matches(monitoring.axis_dominance(spark, sf001), sf001, monitoring.AXIS_DOMINANCE_SQL)


def test_refit_shift_is_the_nearest_refit_center(spark, sf001):
    out = monitoring.refit_center_shift(spark, sf001).toPandas().set_index("dataset")
    refit = fitting.cluster_centers(spark, sf001).toPandas()
    _, published = duck(sf001, """
        WITH s AS (SELECT dataset, set_id, row_number() OVER (PARTITION BY dataset
                   ORDER BY fitted_at DESC, set_id DESC) rn FROM (SELECT DISTINCT dataset, set_id, fitted_at FROM center_sets))
        SELECT c.dataset, c.x, c.y FROM center_sets c JOIN s USING (dataset, set_id) WHERE rn = 1""")
    by_ds = {}
    for ds, x, y in published:
        by_ds.setdefault(ds, []).append((x, y))
    for ds, row in out.iterrows():
        r = refit[refit.dataset == ds][["x", "y"]].to_numpy()
        p = np.array(by_ds[ds])
        d = np.sqrt(((p[:, None, :] - r[None, :, :]) ** 2).sum(axis=2)).min(axis=1)
        assert row.n_published == len(p) and row.n_refit == len(r)
        assert np.isclose(row.max_shift, d.max()) and np.isclose(row.mean_shift, d.mean())
