"""Hierarchical navigable small-world (HNSW) graph for a single shard (Malkov and Yashunin, 2018).

Nodes arrive in random order and each layer contains the first ``1 / degree`` of the layer below, so
a layer is a flat array with a fixed number of neighbour slots per node, and node 0 is the entry point.
Searches run in batches so that NumPy can vectorise each step across queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sheafwork.llm.arrays import segment_ids, concat_ranges, find_runs

NO_NEIGHBOUR = -1
_SEARCH_BATCH_SIZE = 128
_EXPANSIONS_PER_STEP = 4


@dataclass
class HnswGraph:
    """Distinct ``vectors`` and their adjacency lists, bottom layer first, padded with ``NO_NEIGHBOUR``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph in batches, linking each vector to ``degree`` of its ``beam`` nearest candidates."""
        graph = cls(
            vectors,
            [
                np.full(shape, NO_NEIGHBOUR, np.int32)
                for shape in _layer_shapes(len(vectors), degree)
            ],
        )
        for start in range(0, len(vectors), _SEARCH_BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + _SEARCH_BATCH_SIZE, len(vectors))),
                degree,
                beam,
            )
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> HnswGraph:
        """Reconstruct a graph from the output of :meth:`flat`."""
        shapes = _layer_shapes(len(vectors), degree)
        parts = np.split(
            neighbours, np.cumsum([n_nodes * n_slots for n_nodes, n_slots in shapes])
        )
        return cls(vectors, [part.reshape(shape) for part, shape in zip(parts, shapes)])

    def flat(self) -> np.ndarray:
        """Flatten all layers into a single array."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first, padded with ``NO_NEIGHBOUR``."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            nearest = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nearest = self._search_layer(
                    batch, nearest, self.layers[level], 1 if level else beam
                )
            results.append(nearest)
        return np.concatenate(results)

    @cached_property
    def _norms(self) -> np.ndarray:
        return np.einsum("nd,nd->n", self.vectors, self.vectors)

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to each of its nodes, minus the query's squared norm."""
        dot_products = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(
            nodes == NO_NEIGHBOUR, np.inf, self._norms[nodes] - 2 * dot_products
        )

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding the ``beam`` best nodes nearest first until none is unexpanded."""
        nodes = np.pad(
            entry_points[:, :beam],
            ((0, 0), (0, max(beam - entry_points.shape[1], 0))),
            constant_values=NO_NEIGHBOUR,
        )
        distances = self._nearness(queries, nodes)
        unexpanded = nodes != NO_NEIGHBOUR
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NEIGHBOUR] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            rows, discovered = active[:, None], []
            for slot in np.argsort(~unexpanded[active], axis=1, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ].T:
                neighbours = np.where(
                    unexpanded[active, slot, None],
                    layer[nodes[active, slot]],
                    NO_NEIGHBOUR,
                )
                discovered.append(
                    np.where(visited[rows, neighbours], NO_NEIGHBOUR, neighbours)
                )
                visited[rows, neighbours], unexpanded[active, slot] = True, False
            candidates = np.sort(np.hstack(discovered), axis=1)
            candidates = candidates[:, (candidates != NO_NEIGHBOUR).any(axis=0)]
            merged_distances = np.hstack(
                [distances[active], self._nearness(queries[active], candidates)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(merged_distances, axis=1)[:, :beam],
            )
            nodes[active], distances[active] = (
                np.hstack([nodes[active], candidates])[top_k],
                merged_distances[top_k],
            )
            unexpanded[active] = np.hstack(
                [unexpanded[active], candidates != NO_NEIGHBOUR]
            )[top_k]
        return nodes

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        vectors = self.vectors[batch]
        nearest = np.full((len(batch), 1), 0 if batch[0] else NO_NEIGHBOUR, np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            new_nodes = batch[batch < len(layer)]
            nearest = self._search_layer(
                vectors, nearest, layer, beam if len(new_nodes) else 1
            )
            if len(new_nodes):
                # Nodes in the same batch are not yet reachable through the graph, so compare them pairwise.
                distances = (
                    self._norms[new_nodes]
                    - 2 * vectors[: len(new_nodes)] @ vectors[: len(new_nodes)].T
                )
                np.fill_diagonal(distances, np.inf)
                batch_neighbours = new_nodes[
                    np.argsort(distances, axis=1)[:, : min(degree, len(new_nodes) - 1)]
                ]
                neighbours = self._select(
                    new_nodes,
                    np.hstack([nearest[: len(new_nodes)], batch_neighbours]),
                    degree,
                )
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes, neighbours)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any selected neighbour, then backfill with the nearest."""
        rows = np.arange(len(nodes))[:, None]
        distances = (
            self._nearness(self.vectors[nodes], candidates) + self._norms[nodes, None]
        )
        order = np.argsort(distances, axis=1)
        candidates = candidates[rows, order]
        distances = distances[rows, order]
        vectors = self.vectors[candidates]
        norms = self._norms[candidates]
        occludes = (
            norms[:, :, None] - 2 * (vectors @ vectors.transpose(0, 2, 1))
            < (distances - norms)[:, None, :]
        )
        pruned = candidates == NO_NEIGHBOUR
        for slot in range(candidates.shape[1] - 1):
            pruned[:, slot + 1 :] |= (
                occludes[:, slot, slot + 1 :] & ~pruned[:, slot, None]
            )
        return candidates[rows, np.argsort(pruned, axis=1, kind="stable")[:, :count]]

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add a reverse edge for each new edge, and reselect neighbours for nodes that exceed the maximum degree."""
        sources = np.repeat(new_nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        missing = np.flatnonzero(
            (targets != NO_NEIGHBOUR) & (layer[targets] != sources[:, None]).all(axis=1)
        )
        missing = missing[np.argsort(targets[missing], kind="stable")]
        starts, counts = find_runs(targets[missing])
        nodes = targets[missing[starts]]
        max_degree = layer.shape[1]
        reverse_edges = np.full(
            (len(nodes), counts.max(initial=0)), NO_NEIGHBOUR, np.int32
        )
        reverse_edges[segment_ids(counts), concat_ranges(0, counts)] = sources[missing]
        candidates = np.sort(np.hstack([layer[nodes], reverse_edges]), axis=1)[:, ::-1]
        layer[nodes] = candidates[:, :max_degree]
        degrees = (candidates != NO_NEIGHBOUR).sum(axis=1)
        overflow_rows = np.argsort(degrees)[np.count_nonzero(degrees <= max_degree) :]
        for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
            rows = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
            layer[nodes[rows]] = self._select(
                nodes[rows], candidates[rows, : degrees[rows[-1]]], max_degree
            )


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while shapes[-1][0] > degree:
        shapes.append((-(-shapes[-1][0] // degree), degree))
    return shapes
