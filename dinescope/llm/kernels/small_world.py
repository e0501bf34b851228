"""A hierarchical navigable small-world (HNSW) graph for inner-product search.

Based on Malkov and Yashunin (TPAMI 2020). Nodes are numbered from the highest level down, so every
layer holds a prefix of the node IDs and node 0 is the entry point. Each layer is a single array
with a fixed number of neighbor slots per node. To vectorize the inner loops, queries are batched
and nodes are inserted in batches of doubling size (Manohar et al., PPoPP 2024).
"""

from dataclasses import dataclass

import numpy as np

from dinescope.llm.kernels.runs import run_indices, places

EMPTY = -1

_BATCH_SIZE = 256
# Approximate cap on the coordinates a batch gathers per neighbor slot, regardless of dimension.
_BATCH_COORDINATES = 1 << 15
_EXPANSIONS_PER_STEP = 4
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass
class Graph:
    """An HNSW index. `layers[level][node]` lists the node's neighbors, padded with `EMPTY`."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, rng: np.random.Generator
    ) -> "Graph":
        """Build a graph with `degree` neighbor slots per node in each layer, doubled in layer 0.

        `vectors` must be in random order. Layer 0 has one extra slot that links all nodes in a
        ring, so every node is reachable.
        """
        count = len(vectors)
        levels = (rng.exponential(size=count) / np.log(degree)).astype(int)
        sizes = np.bincount(levels)[::-1].cumsum()[::-1]
        widths = [2 * degree, *[degree] * (len(sizes) - 1)]
        layers = [
            np.full(shape, EMPTY, np.int32) for shape in zip(sizes, widths, strict=True)
        ]
        graph = cls(scale_vectors(vectors), layers)
        num_inserted = 1
        while num_inserted < count:
            end = min(count, 2 * num_inserted, num_inserted + graph._batch_size())
            graph._insert(np.arange(num_inserted, end), degree, beam)
            num_inserted = end
        layers[0] = np.column_stack(
            [layers[0], np.roll(np.arange(count, dtype=np.int32), -1)]
        )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top `beam` nodes found for each query, best first and padded with `EMPTY`."""
        results = []
        for start in range(0, len(queries), self._batch_size()):
            batch = scale_vectors(queries[start : start + self._batch_size()], axis=1)
            nodes = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nodes = self._search_layer(level, batch, nodes, 1 if level else beam)
            results.append(nodes)
        return np.vstack(results)

    def _batch_size(self) -> int:
        return int(np.clip(_BATCH_COORDINATES // self.vectors.shape[1], 1, _BATCH_SIZE))

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            links = self.layers[level]
            layer_nodes = new_nodes[new_nodes < len(links)]
            beam_width = beam if len(layer_nodes) else 1
            nearest = self._search_layer(
                level, self.vectors[new_nodes], entry_points, beam_width
            )
            if len(layer_nodes):
                candidates = nearest[: len(layer_nodes)]
                links[layer_nodes, :degree] = self._diverse(
                    layer_nodes, candidates, degree, degree
                )
                self._link_back(links, layer_nodes, degree)
            entry_points = nearest[:, :1]

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> np.ndarray:
        """Run beam search from one entry point per query until all beam nodes are expanded."""
        links = self.layers[level]
        query_ids = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, EMPTY] = visited[query_ids, entry_points[:, 0]] = True
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, :1] = self._beam_entries(queries, entry_points)

        active = query_ids
        while len(active):
            beam = beams[active]
            rows = np.arange(len(active))[:, None]
            to_expand = np.argsort(beam & 1 == 1, axis=1, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ]
            expanded = _decode_node_ids(beam[rows, to_expand])
            beam[rows, to_expand] |= 1

            neighbors = np.sort(
                links[np.maximum(expanded, 0)].reshape(len(active), -1), axis=1
            )
            skip = visited[active[:, None], neighbors]
            skip[:, 1:] |= neighbors[:, 1:] == neighbors[:, :-1]
            unvisited = np.sort(np.where(skip, EMPTY, neighbors), axis=1)[
                :, skip.sum(axis=1).min() :
            ]
            visited[active[:, None], unvisited] = True

            merged = np.hstack([beam, self._beam_entries(queries[active], unvisited)])
            beams[active] = beam = np.sort(merged, axis=1)[:, :beam_width]
            active = active[(beam & 1 == 0).any(axis=1)]
        return _decode_node_ids(beams)

    def _beam_entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack the score, node ID and an "expanded" flag into integers that sort best first."""
        bits = (-self._scores(queries, nodes)).view(np.int32)
        sort_keys = (bits ^ bits >> 31 & 0x7FFFFFFF).astype(np.int64)
        return np.where(nodes == EMPTY, _EMPTY_ENTRY, sort_keys << 32 | nodes << 1)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == EMPTY, -np.inf, scores)

    def _diverse(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        min_degree: int,
        max_degree: int,
    ) -> np.ndarray:
        """Select up to `max_degree` neighbors per node, best first, with the HNSW heuristic.

        A candidate is pruned if it is closer to an already selected neighbor than to the node. The
        best pruned candidates are added back as needed to reach `min_degree`.
        """
        pad_width = max(0, max_degree - candidates.shape[1])
        candidates = np.pad(candidates, ((0, 0), (0, pad_width)), constant_values=EMPTY)
        scores = self._scores(self.vectors[nodes], candidates)
        rows = np.arange(len(nodes))[:, None]
        sort_idx = np.argsort(-scores, axis=1, kind="stable")
        candidates = candidates[rows, sort_idx]
        scores = scores[rows, sort_idx]
        vectors = self.vectors.take(candidates, axis=0)
        prune_mask = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]

        eligible = candidates != EMPTY
        selected = np.zeros(candidates.shape, bool)
        for _ in range(max_degree):
            best_idx = eligible.argmax(axis=1)[:, None]
            selected[rows, best_idx] |= eligible[rows, best_idx]
            eligible &= ~(prune_mask[rows, best_idx][:, 0] | selected)
        ranked = candidates[
            rows, np.argsort(~selected, axis=1, kind="stable")[:, :max_degree]
        ]
        num_neighbors = np.maximum(selected.sum(axis=1, keepdims=True), min_degree)
        return np.where(np.arange(max_degree) < num_neighbors, ranked, EMPTY)

    def _link_back(self, links: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add the reverse of each new link, reselecting neighbors for nodes that overflow."""
        width = links.shape[1]
        rows, slots = np.nonzero(links[new_nodes] != EMPTY)
        sources = new_nodes[rows]
        targets = links[new_nodes[rows], slots]
        sort_idx = np.argsort(targets, kind="stable")
        sources = sources[sort_idx]
        targets, counts = np.unique(targets, return_counts=True)
        target_idx = run_indices(counts)
        positions = places(counts)

        for offset in range(0, counts.max(initial=0), width):
            in_chunk = (positions >= offset) & (positions < offset + width)
            incoming = np.full(
                (len(targets), min(width, counts.max() - offset)), EMPTY, np.int32
            )
            incoming[target_idx[in_chunk], positions[in_chunk] - offset] = sources[
                in_chunk
            ]
            pending = targets[counts > offset]
            merged = -np.sort(
                -np.hstack([links[pending], incoming[counts > offset]]), axis=1
            )
            links[pending] = merged[:, :width]
            overflow_rows = np.flatnonzero(merged[:, width] != EMPTY)
            for start in range(0, len(overflow_rows), self._batch_size()):
                batch = overflow_rows[start : start + self._batch_size()]
                links[pending[batch]] = self._diverse(
                    pending[batch], merged[batch], degree, width
                )


def scale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert vectors to float32 for graph search, with max-abs scaling to prevent overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
