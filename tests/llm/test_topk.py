"""Search on the bit-sliced index against brute force."""

import math

import numpy as np
import pytest

from straypoint.llm import topk


def brute_force(rows, k):
    """Results for every row whose id is divisible by 3, as (query, rank, id, score)."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 3 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("group", [topk.QUERY_GROUP, 20])
def test_results_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(topk, "QUERY_GROUP", group)
    rng = np.random.default_rng(5)
    # Made up for the test: copies, ties, zero and huge vectors, other lengths, unusable vectors.
    vectors = [*rng.normal(0, 0.2, (300, 8)).tolist(), *[[0.5] * 8] * 12, [0.0] * 8, [3e4] * 8, [-2.5] * 8, [0.1, 0.2], [0.3, -1.0],
               [], None, [None, 1.0], [float("nan")] * 8, [float("inf")] * 8]
    rows = list(enumerate(vectors))
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(3)
    got = topk.top_products(df, df.where("vec_id % 3 = 0"), k=5)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5)


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.top_products(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 2 * 1024 ** 2)]
    assert topk.top_products(df.limit(0), df.limit(0)).count() == 0
