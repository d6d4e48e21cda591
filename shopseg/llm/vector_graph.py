"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches with numpy.

Each layer links a vector to near ones in different directions; a layer above holds about one in
``LINKS`` of the vectors below. A search walks greedily through the upper layers and then keeps
a beam of the best vectors met in the lowest one.
"""

from __future__ import annotations

import numpy as np

LINKS = 12
BUILD_BEAM = 48
BATCH = 512


class VectorGraph:
    """``vectors``: unit vectors as float32 rows. ``layers``: from the lowest up, the first nodes' neighbours (-1: none)."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors, n = vectors, len(vectors)
        heights = np.minimum((-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int), 8)
        # Higher nodes come first, so that each layer is a prefix of the one below.
        self.order = np.argsort(-heights, kind="stable")
        self.vectors = vectors[self.order]
        sizes = [int((heights >= h).sum()) for h in range(heights.max(initial=0) + 1)]
        self.layers: list[np.ndarray] = [None] * len(sizes)
        for layer in range(len(sizes) - 1, -1, -1):
            self._link_layer(layer, sizes[layer])

    def _link_layer(self, layer: int, size: int) -> None:
        width = 2 * LINKS if layer == 0 else LINKS
        self.layers[layer] = np.full((size, width), -1, dtype=np.int32)
        for at in range(0, size, BATCH):
            new = np.arange(at, min(size, at + BATCH))
            near = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(near, -2)
            k = min(BUILD_BEAM // 2, len(new))
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            found, sims = new[best], np.take_along_axis(near, best, axis=1)
            found = np.where(sims > -1.5, found, -1)
            if at:
                older, older_sims = self.search(self.vectors[new], BUILD_BEAM, layer, known=at)
                found, sims = np.concatenate([found, older], axis=1), np.concatenate([sims, older_sims], axis=1)
            chosen = self._spread(found, sims, LINKS)
            self.layers[layer][new, :LINKS] = chosen
            self._link_back(layer, new, chosen)

    def _spread(self, found: np.ndarray, sims: np.ndarray, keep: int) -> np.ndarray:
        """Of each row's candidates, near ones that aren't nearer to one already chosen; then the nearest others."""
        order = np.argsort(-np.where(found >= 0, sims, -3), axis=1, kind="stable")[:, :2 * BUILD_BEAM]
        found, sims = np.take_along_axis(found, order, axis=1), np.take_along_axis(sims, order, axis=1)
        own = self.vectors[found]
        between = own @ own.transpose(0, 2, 1)
        rows, width = found.shape
        chosen, hidden = np.zeros((rows, width), dtype=bool), found < 0
        for k in range(width):
            take = ~hidden[:, k] & (chosen.sum(axis=1) < keep)
            chosen[:, k] = take
            hidden |= take[:, None] & (between[:, k] > sims)
        rank = np.where(chosen, 0, np.where(found >= 0, 1, 2)) * width + np.arange(width)
        first = np.argsort(rank, axis=1)[:, :keep]
        out = np.full((rows, keep), -1, dtype=np.int32)
        out[:, :first.shape[1]] = np.take_along_axis(found, first, axis=1)
        return out

    def _link_back(self, layer: int, new: np.ndarray, chosen: np.ndarray) -> None:
        table = self.layers[layer]
        width = table.shape[1]
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        sims = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-sims, target))
        source, target = source[order], target[order]
        owners, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        extra = np.full((len(owners), width), -1, dtype=np.int32)
        fits = place < width
        extra[np.searchsorted(owners, target[fits]), place[fits]] = source[fits]
        for at in range(0, len(owners), BATCH):
            part = slice(at, at + BATCH)
            both = np.concatenate([table[owners[part]], extra[part]], axis=1)
            both[_repeats(both)] = -1
            near = np.einsum("ij,ikj->ik", self.vectors[owners[part]], self.vectors[both])
            table[owners[part]] = self._spread(both, near, width)

    def search(self, queries: np.ndarray, beam: int, layer: int = 0, known: int | None = None):
        """The best ``beam`` nodes for each query, best first, with their cosines; -1 and -3 fill up short rows.

        ``known`` limits the lowest layer searched to its first nodes, while it is being built.
        """
        start = np.zeros(len(queries), dtype=np.int32)
        for above in range(len(self.layers) - 1, layer, -1):
            start = self._beam(queries, start, 4, self.layers[above], len(self.layers[above]))[0][:, 0]
        if known is not None:
            start = np.minimum(start, known - 1)
        return self._beam(queries, start, beam, self.layers[layer], known or len(self.layers[layer]))

    def _beam(self, queries, start, beam, table, known):
        rows = len(queries)
        nodes, sims = np.full((rows, beam), -1, dtype=np.int32), np.full((rows, beam), -3, dtype=np.float32)
        done = np.ones((rows, beam), dtype=bool)
        nodes[:, 0], sims[:, 0], done[:, 0] = start, np.einsum("ij,ij->i", queries, self.vectors[start]), False
        # For each query and node, the place at which it was met; of a node met twice at once, the last place counts.
        met = np.zeros((rows, known), dtype=np.int16)
        met[np.arange(rows), start] = -1
        live = np.arange(rows)
        step = min(4, beam)
        while len(live):
            # The best nodes not yet looked at; the beam is sorted, so these come first.
            looked = done[live]
            pick = np.argsort(looked, axis=1, kind="stable")[:, :step]
            fresh = ~np.take_along_axis(looked, pick, axis=1)
            from_nodes = np.where(fresh, np.take_along_axis(nodes[live], pick, axis=1), -1)
            next_nodes = np.where(from_nodes[..., None] >= 0, table[from_nodes], -1).reshape(len(live), -1)
            row, column = np.nonzero((next_nodes >= 0) & (next_nodes < known))
            node, query, place = next_nodes[row, column], live[row], (column + 1).astype(np.int16)
            new = met[query, node] == 0
            row, column, node, query, place = row[new], column[new], node[new], query[new], place[new]
            met[query, node] = place
            new = met[query, node] == place
            row, column, node, query = row[new], column[new], node[new], query[new]
            # The new nodes of each query, moved to the left.
            column = np.arange(len(row)) - np.searchsorted(row, row)
            next_nodes = np.full((len(live), column.max(initial=0) + 1), -1, dtype=np.int32)
            next_nodes[row, column] = node
            near = np.full(next_nodes.shape, -3, dtype=np.float32)
            near[row, column] = np.einsum("ij,ij->i", queries[query], self.vectors[node])
            all_nodes = np.concatenate([nodes[live], next_nodes], axis=1)
            all_sims = np.concatenate([sims[live], near], axis=1)
            looked[np.arange(len(live))[:, None], pick] = True
            all_done = np.concatenate([looked, next_nodes < 0], axis=1)
            best = np.argsort(-all_sims, axis=1)[:, :beam]
            nodes[live], sims[live], done[live] = (np.take_along_axis(x, best, axis=1) for x in (all_nodes, all_sims, all_done))
            live = live[~done[live].all(axis=1)]
        return nodes, sims


def _repeats(rows: np.ndarray) -> np.ndarray:
    """Where a row has a value that stands in it before."""
    order = np.argsort(rows, axis=1, kind="stable")
    ordered = np.take_along_axis(rows, order, axis=1)
    again = np.zeros(rows.shape, dtype=bool)
    np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], axis=1)
    return again
