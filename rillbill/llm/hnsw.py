"""A hierarchical navigable small-world graph over unit vectors (Malkov and Yashunin, 2016), for many queries at once.

Every vector is a node of the ground layer, and one in LINKS of each layer is a node of the next. A search walks
down from the top: in each layer it keeps the best nodes seen so far, the beam, and looks at their neighbours.
All operations work on arrays of queries.
"""

from __future__ import annotations

import numpy as np

LINKS = 12
BUILD_BEAM = 64
#: Nodes that join the graph together, and queries that are searched together.
TOGETHER = 512
#: Beam nodes whose neighbours are looked at in one step.
WIDTH = 4
NONE = -1


def _similarities(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Cosine of each query with its row of nodes; -2 where the node is NONE."""
    found = np.matmul(vectors[ids], queries[:, :, None])[:, :, 0]
    return np.where(ids == NONE, np.float32(-2), found)


def _best(ids: np.ndarray, scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The `keep` nodes of highest score of each row, best first."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


class Graph:
    """Layers of neighbour lists; layer 0 has every vector."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors.astype(np.float32)
        size = len(vectors)
        levels = (-np.log(1 - np.random.default_rng(seed).random(size)) / np.log(LINKS)).astype(int)
        self.levels = np.minimum(levels, 4)
        self.order = np.argsort(-self.levels, kind="stable")  # upper layers first, so that they lead all others
        self.layers = [np.full((size, LINKS * (2 if level == 0 else 1)), NONE, np.int32)
                       for level in range(self.levels.max(initial=0) + 1)]
        joined = 0
        while joined < size:
            batch = self.order[joined:joined + min(TOGETHER, max(joined, 16))]
            self._join(batch, joined)
            joined += len(batch)

    def links(self) -> list[bytes]:
        """Each node's neighbour lists, the ground layer's first, from which `restored` makes the graph again."""
        return [b"".join(layer[node].tobytes() for layer in self.layers[:level + 1])
                for node, level in enumerate(self.levels.tolist())]

    @classmethod
    def restored(cls, vectors: np.ndarray, links: list[bytes]) -> Graph:
        """The graph with these vectors and links, in their first order."""
        graph = cls(vectors[:0])
        graph.vectors = vectors.astype(np.float32)
        graph.levels = np.array([len(each) // (4 * LINKS) - 2 for each in links], int)
        graph.order = np.argsort(-graph.levels, kind="stable")
        graph.layers = [np.full((len(links), LINKS * (2 if level == 0 else 1)), NONE, np.int32)
                        for level in range(graph.levels.max(initial=0) + 1)]
        for node, each in enumerate(links):
            lists = np.frombuffer(each, np.int32)
            graph.layers[0][node] = lists[:2 * LINKS]
            for level in range(1, graph.levels[node] + 1):
                graph.layers[level][node] = lists[(level + 1) * LINKS:(level + 2) * LINKS]
        return graph

    def _join(self, batch: np.ndarray, joined: int) -> None:
        """Link new nodes to near ones in the graph and to each other, in all their layers."""
        queries = self.vectors[batch]
        for level in range(len(self.layers)):
            member = self.levels[batch] >= level
            if not member.any():
                break
            new, asked = batch[member], queries[member]
            near, scores = self.search(asked, BUILD_BEAM, level) if joined else (np.empty((len(new), 0), int),) * 2
            among = asked @ asked.T
            np.fill_diagonal(among, -2)
            others, other_scores = _best(np.tile(new, (len(new), 1)), among, LINKS)
            others[other_scores <= -2] = NONE
            near, scores = _best(np.hstack([near, others]), np.hstack([scores, other_scores]), BUILD_BEAM)
            links = self._spread(near, scores, LINKS)
            self.layers[level][new, :LINKS] = links
            self._link_back(level, new, links)

    def _spread(self, near: np.ndarray, scores: np.ndarray, keep: int) -> np.ndarray:
        """Up to `keep` of each row's nodes, best first, none of them closer to one chosen before than to the row's own.

        This keeps links between clusters. Free places go to the best of the others.
        """
        among = np.matmul(self.vectors[near], self.vectors[near].transpose(0, 2, 1))
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            closer = (among[:, i, :] > scores[:, i, None]) & chosen
            chosen[:, i] = ~closer.any(axis=1) & (near[:, i] != NONE) & (chosen.sum(axis=1) < keep)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :keep]
        links = np.full((len(near), keep), NONE, np.int32)
        links[:, :order.shape[1]] = np.take_along_axis(near, order, 1)
        return links

    def _link_back(self, level: int, new: np.ndarray, links: np.ndarray) -> None:
        """Give the linked nodes a link back, and let those with too many choose again."""
        layer = self.layers[level]
        targets, sources = links.ravel(), np.repeat(new, links.shape[1])
        sources, targets = sources[targets != NONE], targets[targets != NONE]
        order = np.argsort(targets, kind="stable")
        nodes, starts, counts = np.unique(targets[order], return_index=True, return_counts=True)
        for first in range(0, len(nodes), TOGETHER):
            some, some_counts = nodes[first:first + TOGETHER], counts[first:first + TOGETHER]
            back = np.full((len(some), int(some_counts.max())), NONE)
            columns = np.arange(back.shape[1])
            inside = columns < some_counts[:, None]
            places = (starts[first:first + TOGETHER, None] + columns)[inside]
            back[inside] = sources[order][places]
            both = np.hstack([layer[some], back])
            both = np.sort(both, axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = NONE
            scores = _similarities(self.vectors, both, self.vectors[some])
            near, scores = _best(both, scores, layer.shape[1] + LINKS)
            layer[some] = self._spread(near, scores, layer.shape[1])

    def search(self, queries: np.ndarray, beam: int, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The `beam` nearest nodes found for each query in a layer, and their cosines, best first."""
        found = [self._search(queries[i:i + TOGETHER].astype(np.float32), beam, level)
                 for i in range(0, len(queries), TOGETHER)]
        return np.vstack([ids for ids, _ in found]), np.vstack([scores for _, scores in found])

    def _search(self, queries: np.ndarray, beam: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.full((len(queries), 1), self.order[0])
        scores = _similarities(self.vectors, ids, queries)
        for layer in range(len(self.layers) - 1, level - 1, -1):
            ids, scores = self._walk(queries, ids, scores, beam if layer == level else WIDTH, self.layers[layer])
        return ids, scores

    def _walk(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, beam: int,
              layer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the links of the best nodes until every node in the beam has been looked at."""
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for NONE
        seen[:, NONE] = True
        rows = np.arange(len(queries))
        seen[rows[:, None], ids] = True
        padding = max(beam - ids.shape[1], 0)
        ids = np.pad(ids, ((0, 0), (0, padding)), constant_values=NONE)
        scores = np.pad(scores, ((0, 0), (0, padding)), constant_values=-2)
        done = ids == NONE
        going = rows
        while len(going):
            next_ones = np.argsort(done[going], axis=1, kind="stable")[:, :WIDTH]
            here = np.where(np.take_along_axis(done[going], next_ones, 1), NONE,
                            np.take_along_axis(ids[going], next_ones, 1))
            done[going[:, None], next_ones] = True
            near = np.where(here[:, :, None] == NONE, NONE, layer[here]).reshape(len(going), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = NONE
            near[seen[going[:, None], near]] = NONE
            seen[going[:, None], near] = True
            all_ids = np.hstack([ids[going], near])
            all_scores = np.hstack([scores[going], _similarities(self.vectors, near, queries[going])])
            all_done = np.hstack([done[going], near == NONE])
            order = np.argsort(-all_scores, axis=1, kind="stable")[:, :ids.shape[1]]
            ids[going] = np.take_along_axis(all_ids, order, 1)
            scores[going] = np.take_along_axis(all_scores, order, 1)
            done[going] = np.take_along_axis(all_done, order, 1)
            going = going[~done[going].all(axis=1)]
        return ids, scores
