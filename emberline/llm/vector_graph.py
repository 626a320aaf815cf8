"""Per-shard nearest-neighbour graph construction (robust pruning) and range search."""

import numpy as np

from emberline.llm.arrays import blocks

_NODES_PER_BATCH = 256
_VALUES_PER_BATCH = 2**18


def robust_prune(
    points: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges (sources, targets) of a neighbour graph on unit vectors with out-degree at most ``degree``.

    Two thirds of a point's candidates are its nearest neighbours; the rest are sampled at geometrically spaced ranks.
    Candidates are visited nearest first, and one is pruned if a selected neighbour is ``alpha`` times closer to it.
    """
    num_others = len(points) - 1
    num_nearest = degree - degree // 3
    ranks = np.arange(num_others)
    if num_others > degree:
        ranks = np.union1d(
            ranks[:num_nearest],
            np.geomspace(num_nearest, num_others - 1, degree - num_nearest).astype(int),
        )
    sources, targets = [], []
    for batch in blocks(len(points), _NODES_PER_BATCH):
        node_ids = np.arange(batch.start, batch.stop)
        sq_dists = 2 - 2 * points[batch] @ points.T
        sq_dists[node_ids - batch.start, node_ids] = np.inf
        candidates = np.argsort(sq_dists, axis=1)[:, ranks]
        candidate_sq_dists = np.take_along_axis(sq_dists, candidates, axis=1)
        pairwise_sq_dists = 2 - 2 * points[candidates] @ points[candidates].transpose(
            0, 2, 1
        )
        # The tolerance prevents rounding errors from pruning edges between near-identical points.
        occludes = alpha**2 * pairwise_sq_dists + 1e-5 < candidate_sq_dists[:, None, :]
        keep_mask = np.ones(candidates.shape, bool)
        for rank in range(len(ranks)):
            keep_mask[:, rank + 1 :] &= ~(
                keep_mask[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        sources.append(np.repeat(node_ids, keep_mask.sum(axis=1)))
        targets.append(candidates[keep_mask])
    return np.concatenate(sources), np.concatenate(targets)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the dot product of each pair of rows indexed by ``left_rows`` and ``right_rows``."""
    dots = np.empty(len(left_rows), left.dtype)
    for batch in blocks(len(dots), max(1, _VALUES_PER_BATCH // left.shape[1])):
        dots[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[batch], axis=0),
            right.take(right_rows[batch], axis=0),
        )
    return dots


class Graph:
    """A neighbour graph on unit vectors. Shards are small, so each adjacency list is stored as a bitset."""

    def __init__(self, points: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        self.points = points
        adjacency = np.zeros((len(points), -(-len(points) // 64) * 64), bool)
        adjacency[sources, targets] = True
        self._neighbours = np.packbits(adjacency, axis=1).view(np.uint64)

    def medoid(self) -> int:
        """Return the index of the point with the highest total cosine similarity to all other points."""
        return int((self.points @ self.points.sum(axis=0)).argmax())

    def range_search(
        self, queries: np.ndarray, seeds: np.ndarray, min_cosine: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search from each query's row of ``seeds`` and return the matching (query, point) indices.

        A point matches if its cosine similarity is at least ``min_cosine``. The search expands every match and the
        ``beam`` best non-matches, so the frontier grows as long as it keeps finding results.
        """
        beam = min(beam, len(self.points))
        cosines = np.full((len(queries), len(self.points)), -np.inf, np.float32)
        discovered, expanded = np.zeros((2, *cosines.shape), bool)
        np.put_along_axis(discovered, seeds, True, axis=1)
        while True:
            query_ids, point_ids = np.nonzero(discovered & np.isinf(cosines))
            if not len(query_ids):
                return np.nonzero(cosines >= min_cosine)
            cosines[query_ids, point_ids] = paired_dot_products(
                queries, query_ids, self.points, point_ids
            )
            beam_cutoff = np.partition(
                np.where(cosines < min_cosine, cosines, -np.inf), -beam, axis=1
            )[:, -beam, None]
            query_ids, point_ids = np.nonzero(
                discovered & ~expanded & (cosines >= beam_cutoff)
            )
            expanded[query_ids, point_ids] = True
            active_queries, query_offsets = np.unique(query_ids, return_index=True)
            neighbour_bits = np.bitwise_or.reduceat(
                self._neighbours[point_ids], query_offsets
            ).view(np.uint8)
            discovered[active_queries] |= np.unpackbits(
                neighbour_bits, axis=1, count=len(self.points)
            ).view(bool)
