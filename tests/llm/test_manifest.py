"""The Merkle manifest against a recursive brute-force tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from straypoint.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and the siblings (left, right) of every leaf level by level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [h("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def brute_force(rows):
    groups = {}
    for key, source, digest in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2])):
        groups.setdefault(source, []).append((key, digest))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([d for _, d in groups[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    return sorted((digest, trees[s][0], root, [*proof, *above[n]])
                  for n, s in enumerate(order) for (_, digest), proof in zip(groups[s], trees[s][1]))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2500, None: 1, "é": 4, "": 10, "b": 730, "=": 729}])
def test_manifest_equals_brute_force(spark, sizes):
    rows = [(i if i else None, s, h(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    rows += rows[:2] if len(rows) > 2 else []  # repeated rows
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], "id long, source string, digest string, place int, tree string")
    out = manifest.build_manifest(df.repartition(5), "digest", "source", ["id"])
    assert out.columns == [*df.columns, "subroot", "root", "steps"]
    got = out.select("*", manifest.folded_root(F.col("digest"), F.col("steps")).alias("folded"),
                     manifest.folded_root(F.lit("0"), F.col("steps")).alias("changed"),
                     manifest.proof_digest(F.col("steps")).alias("proof")).collect()
    assert sorted((r.digest, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in got) == brute_force(rows)
    assert all(r.folded == r.root != r.changed and r.proof == h("".join(a + b for a, b in r.steps)) for r in got)


def test_row_digest_marks_nulls_and_counts_bytes(spark):
    row = spark.range(1).select(manifest.row_digest(F.lit(12), F.lit(None), F.lit("é"), F.lit("")).alias("d")).first()
    assert row.d == h("2:12-2:é0:")


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, source string, digest string")
    assert manifest.build_manifest(df, "digest", "source", ["id"]).count() == 0
