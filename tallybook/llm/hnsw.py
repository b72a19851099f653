"""Per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin), stored as flat adjacency arrays.

Nodes are numbered so that layer l contains the first `layer_sizes[l]` of them. The caller shuffles the vectors,
so this amounts to random level assignment. Node 0 is the entry point. Searches and insertions are batched so that
they can be vectorized with NumPy.
"""

from dataclasses import dataclass, replace

import numpy as np

NO_NODE = -1

# Recall is measured on the nearest `PROBED_NEIGHBOURS` of at most `PROBES` nodes.
PROBES = 128
PROBED_NEIGHBOURS = 10

_INSERT_BATCH_SIZE = 128
_ROUNDING_TOLERANCE = 1e-6

# Searches rank nodes by a packed sort key: the distance bits, then the node ID, then an expanded flag.
_EXPANDED = 1
_NO_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """HNSW graph. `neighbours` stores layers bottom-up, with `2 * degree` slots per node in layer 0, `degree` above."""

    unit_vectors: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, unit_vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Insert the vectors layer by layer from the top, finding each one's neighbours by searching the graph."""
        num_slots = sum(
            num_nodes * width
            for num_nodes, width in _layer_shapes(len(unit_vectors), degree)
        )
        graph = cls(unit_vectors, np.full(num_slots, NO_NODE, np.int32), degree)
        for level, links in reversed(list(enumerate(graph.layers))):
            num_inserted = 1
            while num_inserted < len(links):
                nodes = np.arange(
                    num_inserted,
                    min(
                        num_inserted + min(num_inserted, _INSERT_BATCH_SIZE), len(links)
                    ),
                )
                graph._insert(nodes, level, beam)
                num_inserted += len(nodes)
        return graph

    @property
    def layers(self) -> list[np.ndarray]:
        """Per-layer views of `neighbours`, with one row per node."""
        shapes = _layer_shapes(len(self.unit_vectors), self.degree)
        parts = np.split(
            self.neighbours,
            np.cumsum([num_nodes * width for num_nodes, width in shapes])[:-1],
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found per unit query vector, nearest first and padded with `NO_NODE`."""
        return _unpack_node_ids(
            self._explore(self.layers[0], queries, self._descend(queries, 0), beam)
        )

    def beam_for(self, target_recall: float, beam: int) -> int:
        """Grow `beam` by 50% at a time until searches reach `target_recall` relative to brute-force search.

        An indexed node would find its neighbours through its own links. The probes are therefore held out: they
        are the last nodes, which exist only in the bottom layer, and all links to them are removed for the test.
        """
        num_indexed = len(self.unit_vectors) - min(PROBES, len(self.unit_vectors) // 4)
        if num_indexed <= max(beam, PROBED_NEIGHBOURS):
            return max(beam, len(self.unit_vectors))
        without_probes = replace(
            self,
            neighbours=np.where(
                self.neighbours < num_indexed, self.neighbours, NO_NODE
            ),
        )
        probes = self.unit_vectors[num_indexed:]
        cosines = probes @ self.unit_vectors[:num_indexed].T
        cutoffs = (
            np.partition(cosines, -PROBED_NEIGHBOURS)[:, -PROBED_NEIGHBOURS, None]
            - _ROUNDING_TOLERANCE
        )
        while beam < num_indexed:
            found = without_probes.search(probes, max(beam, PROBED_NEIGHBOURS))[
                :, :PROBED_NEIGHBOURS
            ]
            if (
                (np.take_along_axis(cosines, found, axis=1) >= cutoffs)
                & (found != NO_NODE)
            ).mean() >= target_recall:
                break
            beam += beam // 2
        return beam

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point into `level` by greedy search through the layers above it."""
        entry_points = np.zeros(len(queries), np.int32)
        for links in self.layers[:level:-1]:
            entry_points = _unpack_node_ids(
                self._explore(links, queries, entry_points, 1)[:, 0]
            )
        return entry_points

    def _explore(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run best-first search on one layer until the top `beam` nodes are expanded. Return their sorted keys."""
        keys = np.full((len(queries), beam), _NO_KEY)
        keys[:, :1] = _pack_sort_keys(
            self._cosines(queries, entry_points[:, None]), entry_points[:, None]
        )
        # Each query has its own segment of visited flags, in which the slot before node 0 represents NO_NODE.
        visited = np.zeros(len(queries) * (len(links) + 1), bool)
        offsets = np.arange(1, len(visited), len(links) + 1)
        visited[offsets + NO_NODE] = visited[offsets + entry_points] = True

        active = np.arange(len(queries))
        best = np.zeros(len(queries), np.int64)
        while len(active):
            keys[active, best] |= _EXPANDED
            neighbours = links.take(_unpack_node_ids(keys[active, best]), axis=0)
            slots = offsets[active, None] + neighbours
            new_keys = np.where(
                visited.take(slots),
                _NO_KEY,
                _pack_sort_keys(self._cosines(queries[active], neighbours), neighbours),
            )
            visited[slots] = True
            merged = np.concatenate([keys[active], new_keys], axis=1)
            merged.sort()
            keys[active] = merged[:, :beam]
            unexpanded = (merged[:, :beam] & _EXPANDED) == 0
            still_active = unexpanded.any(axis=1)
            active = active[still_active]
            best = unexpanded.argmax(axis=1)[still_active]
        return keys

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute cosine similarities between each query and the corresponding row of `nodes`."""
        return (self.unit_vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(self, nodes: np.ndarray, level: int, beam: int) -> None:
        """Insert consecutive nodes into a layer. Search cannot reach same-batch nodes, so add them as candidates."""
        links = self.layers[level]
        vectors = self.unit_vectors[nodes]
        entry_points = self._descend(vectors, level)
        graph_keys = self._explore(
            links[: nodes[0]],
            vectors,
            np.where(entry_points < nodes[0], entry_points, 0),
            beam,
        )
        batch_keys = np.where(
            nodes < nodes[:, None], _pack_sort_keys(vectors @ vectors.T, nodes), _NO_KEY
        )
        candidates = _unpack_node_ids(
            np.sort(np.hstack([graph_keys, batch_keys]))[:, :beam]
        )
        links[nodes, : self.degree] = selected = self._select(
            nodes, candidates, self.degree
        )

        rows, slots = np.nonzero(selected != NO_NODE)
        self._link_back(links, selected[rows, slots], nodes[rows])

    def _link_back(
        self, links: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add reverse links, then prune the neighbours of any node that exceeds the maximum degree."""
        order = np.argsort(targets, kind="stable")
        width = links.shape[1]
        nodes, first_indices, rows, counts = np.unique_all(targets[order])
        candidates = np.hstack(
            [links[nodes], np.full((len(nodes), counts.max()), NO_NODE)]
        )
        degrees = (candidates != NO_NODE).sum(axis=1)
        candidates[rows, degrees[rows] + np.arange(len(rows)) - first_indices[rows]] = (
            sources[order]
        )
        links[nodes] = candidates[:, :width]
        # Most nodes overflow by only one or two links. Prune them separately to avoid padding to the highest degree.
        for lower, upper in (width, width + 2), (width + 2, candidates.shape[1]):
            if (
                overflows := (lower < degrees + counts) & (degrees + counts <= upper)
            ).any():
                links[nodes[overflows]] = self._select(
                    nodes[overflows], candidates[overflows, :upper], width
                )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning candidates closer to a selected neighbour than to the node.

        This keeps links in all directions, including out of tight clusters. Pruned candidates fill any unused slots.
        """
        cosines = self._cosines(self.unit_vectors[nodes], candidates)
        order = np.argsort(
            np.where(
                candidates == NO_NODE, _NO_KEY, _pack_sort_keys(cosines, candidates)
            )
        )
        candidates = np.take_along_axis(candidates, order, axis=1)
        cosines = np.take_along_axis(cosines, order, axis=1)
        vectors = self.unit_vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) >= cosines[:, None, :]
        dominates &= ~np.tri(candidates.shape[1], dtype=bool)

        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            pruned |= dominates[:, rank] & ~pruned[:, rank, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], axis=1
        )


def _pack_sort_keys(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack cosine distances and node IDs into int64 keys. Non-negative floats sort like their bit patterns."""
    return (
        np.abs(1 - cosines, dtype=np.float32).view(np.int32).astype(np.int64) << 32
        | nodes << 1
    )


def _unpack_node_ids(keys: np.ndarray) -> np.ndarray:
    """Extract node IDs from sort keys. The low 32 bits of `_NO_KEY` are all ones, so it decodes to `NO_NODE`."""
    return keys.astype(np.int32) >> 1


def _layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return each layer's node count and slots per node. A layer has 1/`degree` of the nodes in the one below."""
    shapes = [(num_nodes, 2 * degree)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes
