"""Exact search for the nearest center, for points of many runs at once.

The unit square of each run is cut into boxes, smaller where centers are dense.
A box lists the centers that can be nearest to a point in it, so a point is
compared with a few centers, whatever ``k`` is.  A center is left out of a box
only if another one is nearer to every point there.  Both bounds are computed by
the same operations as the distances, which keep order when they round, so the
result is that of a search through all centers, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Boxes with more centers are cut in two, at most so many times in a row.
BOX_CENTERS, DEPTH = 8, 40
#: Neighbouring points that are settled at once where possible, and the share by which their box is widened.
BLOCK, MARGIN = 32, 1e-3


class CenterIndex:
    """Centers ``{(dataset, run): {clusterId: (xs, ys)}}``, numbered run by run in id order."""

    def __init__(self, centers: dict):
        self.keys = sorted(centers)
        ids = [sorted(centers[key]) for key in self.keys]
        places = np.array([centers[key][i] for key, own in zip(self.keys, ids) for i in own], dtype=np.float64).reshape(-1, 2)
        self.xs, self.ys = places.T.copy()
        self.ids = np.array([i for own in ids for i in own], dtype=np.int32)
        self.owner = np.repeat(np.arange(len(ids)), [len(own) for own in ids])
        self.runs = np.array([run for _, run in self.keys], dtype=np.int32)
        self.names = list(dict.fromkeys(ds for ds, _ in self.keys))
        number = {ds: i for i, ds in enumerate(self.names)}
        of_name = [[] for _ in self.names]
        for i, (ds, _) in enumerate(self.keys):
            of_name[number[ds]].append(i)
        self._runs_of = dict(zip(self.names, of_name))
        # The last row is for datasets without runs.
        self._turns = np.full((len(self.names) + 1, max(map(len, of_name), default=0)), -1)
        for i, own in enumerate(of_name):
            self._turns[i, :len(own)] = own
        self._build()

    def datasets(self, runs: np.ndarray) -> pa.Array:
        return pa.array([ds for ds, _ in self.keys], pa.string()).take(pa.array(runs))

    def _build(self) -> None:
        n = len(self.keys)
        # Of coincident centers only the first can win.
        order = np.lexsort((self.ys, self.xs, self.owner))
        same = np.zeros(len(order), dtype=bool)
        for values in (self.owner, self.xs, self.ys):
            values = values[order]
            same[1:] += values[1:] != values[:-1]
        center = np.sort(order[same | (np.arange(len(order)) == 0)])
        node = self.owner[center]
        # Nodes 0 .. n-1 are the unit squares; the next n hold all centers, for points outside.
        first, count = [np.zeros(n, dtype=np.int64)], [np.zeros(n, dtype=np.int64)]
        sizes = np.bincount(node, minlength=n)
        first.append(np.cumsum(sizes) - sizes)
        count.append(sizes)
        listed, filled, total = [center], len(center), 2 * n
        child, cut, axis = [np.zeros(2 * n, dtype=np.int64)], [np.zeros(2 * n)], [np.zeros(2 * n, dtype=np.int64)]
        box = np.repeat([[0.0], [1.0], [0.0], [1.0]], n, axis=1)
        for depth in range(DEPTH + 1):
            n_nodes = box.shape[1]
            if not n_nodes:
                break
            left, right, low, high = box[:, node]
            x, y = self.xs[center], self.ys[center]
            dx, dy = np.maximum(np.maximum(left - x, x - right), 0), np.maximum(np.maximum(low - y, y - high), 0)
            near = dx * dx + dy * dy
            dx, dy = np.maximum(np.abs(left - x), np.abs(right - x)), np.maximum(np.abs(low - y), np.abs(high - y))
            reach = np.minimum.reduceat(dx * dx + dy * dy, np.searchsorted(node, np.arange(n_nodes)))
            keep = near <= reach[node]
            node, center, inside = node[keep], center[keep], near[keep] == 0
            sizes = np.bincount(node, minlength=n_nodes)
            # Cut off wide margins without centers first; then cut at the mean of the centers, across
            # the axis along which they are spread more.
            within, filled_nodes = node[inside], np.bincount(node[inside], minlength=n_nodes) > 0
            starts = np.searchsorted(within, np.flatnonzero(filled_nodes))
            at, across, trimmed = np.zeros(n_nodes), np.zeros(n_nodes, dtype=np.int64), np.zeros(n_nodes, dtype=bool)
            spread = np.full(n_nodes, -1.0)
            for a, (v, start, end) in enumerate(((x[keep], box[0], box[1]), (y[keep], box[2], box[3]))):
                clipped = np.clip(v, start[node], end[node])
                mean = np.bincount(node, clipped, n_nodes) / sizes
                wide = np.bincount(node, np.abs(clipped - mean[node]), n_nodes)
                least, most = start.copy(), end.copy()
                if len(starts):
                    least[filled_nodes] = np.minimum.reduceat(v[inside], starts)
                    most[filled_nodes] = np.maximum.reduceat(v[inside], starts)
                extent = most - least
                over, under = end - most > 2 * extent, least - start > 2 * extent
                trim = (over | under) & (extent > 0)
                mean = np.where(trim, np.where(over, most + extent / 2, least - extent / 2), mean)
                better = ~trimmed & (trim | (wide > spread))
                at[better], across[better], spread[better] = mean[better], a, wide[better]
                trimmed |= trim
            # Few points lie where no center does.
            split = (sizes > BOX_CENTERS) & filled_nodes & (depth < DEPTH)
            place = np.cumsum(split) - split

            leaf = ~split[node]
            own = np.where(split, 0, sizes)
            starts = np.where(split, 0, filled + np.cumsum(own) - own)
            listed.append(center[leaf])
            filled += int(leaf.sum())
            below = np.where(split, total + 2 * place, 0)
            if depth:
                for column, values in ((first, starts), (count, own), (child, below), (cut, at), (axis, across)):
                    column.append(values)
            else:
                first[0], count[0] = starts, own
                child[0][:n], cut[0][:n], axis[0][:n] = below, at, across

            parents = np.flatnonzero(split)
            total += 2 * len(parents)
            box = np.repeat(box[:, parents], 2, axis=1)
            for side, edges in ((0, (1, 3)), (1, (0, 2))):
                for a, edge in enumerate(edges):
                    half = box[edge, side::2]
                    half[across[parents] == a] = at[parents][across[parents] == a]
            node, center = 2 * place[node[~leaf]], center[~leaf]
            node, center = np.concatenate([node, node + 1]), np.concatenate([center, center])
            order = np.argsort(node, kind="stable")
            node, center = node[order], center[order]
        self._first, self._count, self._child, self._cut, self._axis, self._listed = (
            np.concatenate(c) for c in (first, count, child, cut, axis, listed))
        self._x, self._y = self.xs[self._listed], self.ys[self._listed]

    def turns(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of a batch with their run, once for each run of their dataset."""
        names = batch.column("dataset")
        number = pc.fill_null(pc.index_in(names, pa.array(self.names, names.type)), len(self.names)).to_numpy(zero_copy_only=False)
        for turn in self._turns.T:
            runs = turn[number]
            rows = np.flatnonzero(runs >= 0)
            if len(rows):
                yield rows, runs[rows]

    def runs_of(self, dataset: str) -> list[int]:
        """The numbers of a dataset's runs."""
        return self._runs_of.get(dataset, [])

    def nearest_in_blocks(self, run: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The number of each point's nearest center in one run, fast where neighbours stand together.

        The places nearest to a center form a convex area.  So when the corners of a box share
        their nearest center, all points in it do; the margin keeps rounding out of this.
        """
        starts = np.arange(0, len(x), BLOCK)
        (left, right), (low, high) = ((np.minimum.reduceat(v, starts), np.maximum.reduceat(v, starts)) for v in (x, y))
        margin = MARGIN * (right - left + high - low)
        left, right, low, high = left - margin, right + margin, low - margin, high + margin
        whole = np.flatnonzero((left >= 0) & (right <= 1) & (low >= 0) & (high <= 1))
        corners = np.concatenate([left[whole], left[whole], right[whole], right[whole]])
        at, _ = self.nearest(np.full(len(corners), run), corners, np.concatenate([low[whole], high[whole]] * 2))
        at = at.reshape(4, -1)
        settled = (at == at[0]).all(axis=0)
        found = np.full(len(starts), -1)
        found[whole[settled]] = at[0, settled]
        found = np.repeat(found, BLOCK)[:len(x)]
        rest = np.flatnonzero(found < 0)
        found[rest], _ = self.nearest(np.full(len(rest), run), x[rest], y[rest])
        return found

    def nearest(self, runs: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest center in its run, and the squared distance."""
        unit = (x >= 0) & (x <= 1) & (y >= 0) & (y <= 1)
        node = np.where(unit, runs, runs + len(self.keys))
        values, n = np.concatenate([x, y]), len(x)
        moving = np.flatnonzero(self._child[node])
        while len(moving):
            here = node[moving]
            here = self._child[here] + (values[moving + n * self._axis[here]] > self._cut[here])
            node[moving] = here
            moving = moving[self._child[here] > 0]
        # Points with most centers to compare come first, so those left at each turn are a prefix.
        count = self._count[node]
        order = np.argsort(-count)
        first, x, y = self._first[node[order]], x[order], y[order]
        left = n - np.cumsum(np.bincount(count))
        best, found = np.full(n, np.inf), first.copy()
        for turn, m in enumerate([n, *left[1:-1]] if n else []):
            at = first[:m] + turn
            dx, dy = x[:m] - self._x[at], y[:m] - self._y[at]
            d2 = dx * dx + dy * dy
            np.copyto(found[:m], at, where=d2 < best[:m])
            np.minimum(best[:m], d2, out=best[:m])
        at, d2 = np.empty(n, dtype=np.int64), np.empty(n)
        at[order], d2[order] = self._listed[found], best
        return at, d2
