"""Detection quality on five synthetic shapes with planted outliers.

Five shapes of similar density (a disc, a ring, a bar, an upper half-ring and
a square) get 4,000 uniform points each, drawn with a fixed seed, plus five
planted points just outside or inside the holes of the shapes.  At k = 200
and a = 3.5 the job finds every planted point and flags few others; the fit
does not depend on partitioning, so the result is stable.
"""

import math
import os

import numpy as np

from straypoint.plans import detection

PLANTED = [(20.0, 35.0), (75.0, 25.0), (25.0, 74.0), (75.0, 72.0), (60.0, 51.0)]


def _shapes(n=4000, seed=42):
    rng = np.random.default_rng(seed)
    pts = []

    def annulus(cx, cy, r0, r1, upper=False):
        u = rng.random(n)
        r = np.sqrt(u * (r1 * r1 - r0 * r0) + r0 * r0)
        t = rng.random(n) * (math.pi if upper else 2 * math.pi)
        return np.column_stack([cx + r * np.cos(t), cy + r * np.sin(t)])

    pts.append(annulus(20, 20, 0, 10))
    pts.append(annulus(75, 25, 10.5, 14.5))
    pts.append(np.column_stack([5 + 40 * rng.random(n), 80 + 8 * rng.random(n)]))
    pts.append(annulus(75, 70, 11, 18, upper=True))
    pts.append(np.column_stack([36 + 18 * rng.random(n), 42 + 18 * rng.random(n)]))
    return np.vstack(pts)


def test_planted_outliers_are_found(spark, scratch):
    text = os.path.join(scratch, "input")
    os.makedirs(text)
    xy = _shapes()
    lines = [f"{float(x)!r},{float(y)!r}" for x, y in xy] + [f"{x!r},{y!r}" for x, y in PLANTED]
    with open(os.path.join(text, "shapes.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = detection.outlier_pipeline(spark, text, os.path.join(scratch, "out"), k=200, a=3.5,
                                      seed=22, remove_outliers=False).collect()
    assert len(rows) == len(lines)
    flagged = {(r.xOriginal, r.yOriginal) for r in rows if r.is_outlier}
    found = [p for p in PLANTED if p in flagged]
    false_alarms = len(flagged) - len(found)
    assert found == PLANTED, (found, false_alarms)
    assert false_alarms <= 5, false_alarms
