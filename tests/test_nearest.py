"""The index of centers against a search through all of them."""

import numpy as np
import pyarrow as pa
import pytest

from straypoint.operators.kmeans import _pack_batches, _packed_places
from straypoint.operators.nearest import CenterIndex


def _places(rng, kind, n):
    places = rng.random((n, 2))
    if kind == "squeezed":  # one far reading squeezes all others together
        places *= 1e-12
        places[0] = 1.0
    return np.round(places * 20) / 20 if kind == "ties" else places


@pytest.mark.parametrize("kind", ["spread", "squeezed", "ties"])
def test_few_centers_are_compared_and_the_nearest_is_found(kind):
    rng = np.random.default_rng(3)
    centers = {("d", run): dict(enumerate(map(tuple, _places(rng, kind, k)))) for run, k in enumerate((1, 7, 600))}
    index = CenterIndex(centers)
    points = np.concatenate([_places(rng, kind, 2000), rng.normal(0, 3, (50, 2))])
    for run, own in enumerate(centers.values()):
        places = np.array(list(own.values()))
        dx, dy = points[:, :1] - places[:, 0], points[:, 1:] - places[:, 1]
        d2 = dx * dx + dy * dy
        at, found = index.nearest(np.full(len(points), run), *points.T.copy())
        assert index.ids[at].tolist() == d2.argmin(axis=1).tolist()
        assert found.tolist() == d2.min(axis=1).tolist()
    boxes = index._count[2 * len(centers):]
    assert np.median(boxes[boxes > 0]) <= 12


@pytest.mark.parametrize("kind", ["spread", "squeezed", "ties"])
def test_packed_neighbours_are_settled_together(kind, monkeypatch):
    rng = np.random.default_rng(4)
    index = CenterIndex({("d", 0): dict(enumerate(map(tuple, _places(rng, kind, 30))))})
    places = _places(rng, kind, 50_000).T.copy()
    batch = pa.record_batch([pa.array(["d"] * places.shape[1]), *map(pa.array, places)], ["dataset", "xScaled", "yScaled"])
    [(_, x, y)] = _packed_places(_pack_batches([batch]))
    assert sorted(zip(x, y)) == sorted(zip(*places))
    expected, _ = index.nearest(np.zeros(len(x), dtype=np.int64), x, y)
    searched, search = [], index.nearest
    monkeypatch.setattr(index, "nearest", lambda runs, *xy: searched.append(len(runs)) or search(runs, *xy))
    assert np.array_equal(index.nearest_in_blocks(0, x, y), expected)
    if kind == "spread":
        assert sum(searched) < len(x) / 2
