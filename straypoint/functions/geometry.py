"""Scaling, distance and nearest-center expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minmax_scaled(v, lo, hi) -> Column:
    """``(v - lo) / (hi - lo)``, or 0.0 on a constant axis (``hi == lo``)."""
    v, lo, hi = _col(v), _col(lo), _col(hi)
    return F.when(hi > lo, (v - lo) / (hi - lo)).otherwise(F.lit(0.0))


def minmax_unscaled(s, lo, hi) -> Column:
    """Inverse of ``minmax_scaled``: ``s * (hi - lo) + lo``."""
    s, lo, hi = _col(s), _col(lo), _col(hi)
    return s * (hi - lo) + lo


def squared_distance(x1, y1, x2, y2) -> Column:
    dx = _col(x1) - _col(x2)
    dy = _col(y1) - _col(y2)
    return dx * dx + dy * dy


def euclidean(x1, y1, x2, y2) -> Column:
    """Euclidean distance between two 2-D points."""
    return F.sqrt(squared_distance(x1, y1, x2, y2))


def nearest_center(xs, ys, centers, carry=("x", "y")) -> Column:
    """The entry of ``centers`` nearest to ``(xs, ys)`` in scaled space.

    ``centers`` is an array of structs with fields ``clusterId``, ``xs`` and
    ``ys`` (scaled), plus the fields named in ``carry`` (by default the
    original-unit ``x`` and ``y``).  The result is a struct
    ``(d2, clusterId, *carry)``; ``array_min`` orders by ``d2`` and then by
    ``clusterId``, so ties (coincident centers included) go to the lower id.
    Evaluated per row inside the JVM, without materialising point x center rows.
    """
    xs, ys = _col(xs), _col(ys)
    return F.array_min(F.transform(
        _col(centers),
        lambda c: F.struct(
            squared_distance(xs, ys, c["xs"], c["ys"]).alias("d2"),
            c["clusterId"].alias("clusterId"),
            *[c[f].alias(f) for f in carry],
        ),
    ))
