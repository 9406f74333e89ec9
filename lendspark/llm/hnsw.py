"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so node 0 is the entry point and each layer covers
a prefix of the nodes, stored as a flat array with a fixed number of neighbour slots per node.
Searches and insertions run in lockstep batches so that their inner loops can be vectorised.
"""

from typing import NamedTuple

import numpy as np

from lendspark.llm.arrays import expand_run_indices, run_starts

EMPTY_SLOT = -1


class HnswGraph(NamedTuple):
    """Vectors scaled to avoid overflow, and each layer's adjacency array, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @property
    def wave(self) -> int:
        """Batch size for searches and insertions. Smaller for high-dimensional vectors."""
        return int(np.clip(16_384 // self.vectors.shape[1], 16, 256))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the approximate top `beam` nodes by inner product for each query in a batch.

        If the graph has fewer than `beam` nodes, all of them are returned.
        """
        nodes = np.zeros((len(queries), 1), np.int32)
        for adjacency in reversed(self.layers[1:]):
            nodes = self._explore(adjacency, queries, nodes[:, 0], 1)
        return self._explore(
            self.layers[0], queries, nodes[:, 0], min(beam, len(self.vectors))
        )

    def insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        """Connect the next batch of nodes to existing nodes and each other, in all their layers."""
        nearest = np.zeros((len(batch), 1), np.int32)
        for adjacency in reversed(self.layers):
            new_nodes = batch[batch < len(adjacency)]
            layer_beam = beam if len(new_nodes) else 1
            nearest = self._explore(
                adjacency, self.vectors[batch], nearest[:, 0], layer_beam
            )
            if len(new_nodes):
                pairwise_scores = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                peers = new_nodes[np.argsort(-pairwise_scores, axis=1)[:, : degree + 1]]
                peers = np.where(peers == new_nodes[:, None], EMPTY_SLOT, peers)
                neighbours = self._choose(
                    new_nodes, np.hstack([nearest[: len(new_nodes)], peers]), degree
                )
                adjacency[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(adjacency, new_nodes, neighbours)

    def _explore(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run best-first search on a layer until each query has expanded its top `beam` nodes."""
        query_idx = np.arange(len(queries))
        nodes = np.full((len(queries), beam), EMPTY_SLOT, np.int32)
        nodes[:, 0] = entry_points
        scores = self._scores(queries, nodes)
        unexpanded = nodes != EMPTY_SLOT
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[query_idx, entry_points] = True
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best = np.where(unexpanded, scores, -np.inf).argmax(axis=1)[active]
            unexpanded[active, best] = False
            neighbours = adjacency[nodes[active, best]]
            neighbours = np.where(
                visited[active[:, None], neighbours], EMPTY_SLOT, neighbours
            )
            visited[active[:, None], neighbours] = True

            merged_scores = np.hstack(
                [scores[active], self._scores(queries[active], neighbours)]
            )
            top_idx = np.argpartition(merged_scores, -beam, axis=1)[:, -beam:]
            top_idx += query_idx[: len(active), None] * merged_scores.shape[1]
            scores[active] = merged_scores.take(top_idx)
            unexpanded[active] = np.hstack(
                [unexpanded[active], neighbours != EMPTY_SLOT]
            ).take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
        return np.take_along_axis(nodes, np.argsort(-scores, axis=1), axis=1)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.matmul(self.vectors[nodes], queries[:, :, None])[:, :, 0]
        return np.where(nodes == EMPTY_SLOT, -np.inf, scores)

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][np.diff(candidates, axis=1) == 0] = EMPTY_SLOT
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, axis=1)
        scores = np.take_along_axis(scores, order, axis=1)
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        pruned = candidates == EMPTY_SLOT
        for rank in range(candidates.shape[1]):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        selected_idx = np.argsort(pruned, axis=1, kind="stable")[:, :max_neighbours]
        return np.take_along_axis(candidates, selected_idx, axis=1)

    def _link_back(
        self, adjacency: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, pruning each neighbour's list to fit its slots."""
        num_slots = adjacency.shape[1]
        rank, source_idx = np.nonzero(neighbours.T != EMPTY_SLOT)
        order = np.argsort(neighbours[source_idx, rank], kind="stable")
        targets = neighbours[source_idx, rank][order]
        sources = new_nodes[source_idx][order]
        starts = run_starts(targets)
        row, col = expand_run_indices(np.diff([*starts, len(targets)]))
        incoming = np.full((len(starts), col.max() + 1), EMPTY_SLOT, np.int32)
        incoming[row, col] = sources
        for offset in range(0, len(starts), self.wave):
            batch_slice = slice(offset, offset + self.wave)
            nodes = targets[starts[batch_slice]]
            candidates = incoming[batch_slice]
            candidates = candidates[:, (candidates != EMPTY_SLOT).any(axis=0)][
                :, :num_slots
            ]
            adjacency[nodes] = self._choose(
                nodes, np.hstack([adjacency[nodes], candidates]), num_slots
            )


def layer_slots(layer: int, degree: int) -> int:
    """Return the number of neighbour slots per node in a layer.

    The bottom layer has twice as many, plus one for the ring that connects all nodes.
    """
    return degree if layer else 2 * degree + 1


def scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert vectors to float32 for graph traversal, scaled so inner products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
    """Index non-zero vectors given in random order. Each layer is 1/`degree` the size of the one below."""
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] >= 2 * degree:
        layer_sizes.append(layer_sizes[-1] // degree)
    layers = [
        np.full((size, layer_slots(layer, degree)), EMPTY_SLOT, np.int32)
        for layer, size in enumerate(layer_sizes)
    ]
    graph = HnswGraph(scale_to_float32(vectors), [layers[0][:, :-1], *layers[1:]])
    num_inserted = 1
    while num_inserted < len(vectors):
        batch = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted, graph.wave), len(vectors)),
            dtype=np.int32,
        )
        graph.insert(batch, degree, beam)
        num_inserted += len(batch)
    # Pruning can leave a node with no incoming edges. The ring keeps every node reachable.
    successors = np.roll(np.arange(len(vectors)), -1)
    layers[0][:, -1] = np.where(
        (layers[0] == successors[:, None]).any(axis=1), EMPTY_SLOT, successors
    )
    return HnswGraph(graph.vectors, layers)
