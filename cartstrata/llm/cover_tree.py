"""Exact top-k inner products between two blocks of vectors, by dual-tree search.

Queries and data are each indexed by a cover tree (Beygelzimer, Kakade and Langford, 2006). For
nodes with centres q and r and covering radii a and b, the score of any pair of their points is at
most ``dot(q, r) + a|r| + b|q| + ab``. A node pair is pruned when this upper bound is below the
lowest k-th best score among the queries in the node (Curtin and Ram, 2014).
"""

from collections.abc import Iterable

import numpy as np

from cartstrata.llm.batches import concat_ranges

# Radii shrink by this factor per level. With a base of 2, high-dimensional trees have one level.
_RADIUS_BASE = 1.3
_LEAF_SIZE = 16
# Queries are scored in groups, and a node is not split into children smaller than this on average.
_MIN_GROUP_SIZE = 4
_CENTRE_BATCH_SIZE = 128
_SCORE_BATCH_SIZE = 2**20
# Above this many candidates per top-k slot, it is cheaper to preselect them before sorting.
_SORTED_CANDIDATES_PER_RANK = 4
# Much larger than the relative error of the bounds, so that rounding never prunes a tie.
_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min


class CoverTree:
    """A cover tree stored as parallel arrays, with the root first and siblings contiguous.

    Each node covers ``size`` consecutive points beginning at ``start``, the first of which is its
    centre. A first child shares its parent's centre. Duplicate points are ordered by id.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        order = np.argsort(ids)
        nodes, radii, children = [(0, len(ids))], [], []
        for start, size in nodes:
            members = order[start : start + size]
            centred = points[members] - points[members[0]]
            radius = np.sqrt((centred * centred).sum(axis=1).max())
            first_child = len(nodes)
            if size > _LEAF_SIZE and radius > 0:
                centres = _assign_centres(centred, radius / _RADIUS_BASE)
                members[:] = members[np.argsort(centres, kind="stable")]
                sizes = np.unique(centres, return_counts=True)[1]
                nodes += zip((start + sizes.cumsum() - sizes).tolist(), sizes.tolist())
            radii.append(radius)
            children.append((first_child, len(nodes) - first_child))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.norms = np.linalg.norm(self.points, axis=1)
        self.radius = np.array(radii)
        self.start, self.size = np.array(nodes).T
        self.first_child, self.child_count = np.array(children).T

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def points_revealed(self, nodes: np.ndarray, max_duplicates: int) -> np.ndarray:
        """Return the indices of the points first visited when ``nodes`` are expanded.

        These are the new child centres and the non-centre points of leaves. A leaf of identical
        points is capped at ``max_duplicates`` points, including its centre.
        """
        parents = nodes[self.child_count[nodes] > 0]
        leaves = nodes[self.child_count[nodes] == 0]
        later_children = concat_ranges(
            self.first_child[parents] + 1, self.child_count[parents] - 1
        )
        sizes = self.size[leaves]
        sizes = np.where(
            self.radius[leaves] == 0, np.minimum(sizes, max_duplicates), sizes
        )
        leaf_points = concat_ranges(self.start[leaves] + 1, sizes - 1)
        return np.concatenate((self.start[later_children], leaf_points))


class DualTreeSearch:
    """Find the top ``k`` data points for each query, excluding the point with the query's own id.

    The data may span multiple trees. Scores from earlier trees prune later ones from the root down.
    """

    def __init__(self, queries: CoverTree, data: Iterable[CoverTree], k: int):
        self._queries, self._k = queries, k
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)
        self.pairs_scored = 0
        for tree in data:
            self._search(tree)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, data ids and scores, sorted per query by descending score, then id."""
        has_score = self._scores != _NO_SCORE
        query_ids = np.repeat(self._queries.ids, has_score.sum(axis=1))
        return query_ids, self._ids[has_score], self._scores[has_score]

    def _search(self, data: CoverTree) -> None:
        queries, self._data = self._queries, data
        self._floats_are_exact = queries.norms.max() * data.norms.max() < 2**52
        self._shared = slice(min(queries.points.shape[1], data.points.shape[1]))
        root = np.zeros(1, np.int64)
        self._offer(slice(0, len(queries.ids)), root)
        stack = [(0, root)]
        while stack:
            stack += self._descend(*stack.pop())

    def _descend(self, node: int, frontier: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Prune a query node's frontier of data nodes, then expand the side with the larger radius.

        The frontier's centres must already have been scored against the node's queries.
        """
        queries, data = self._queries, self._data
        group = slice(queries.start[node], queries.start[node] + queries.size[node])
        frontier = frontier[data.size[frontier] > 1]
        frontier = frontier[
            self._ceilings(node, frontier) >= self._scores[group, -1].min()
        ]
        if not len(frontier):
            return []
        is_leaf = (
            not 0 < _MIN_GROUP_SIZE * queries.child_count[node] <= queries.size[node]
        )
        should_expand = is_leaf | (
            data.radius[frontier] * _RADIUS_BASE**2 >= queries.radius[node]
        )
        if not should_expand.any():
            return [(child, frontier) for child in queries.children(np.array([node]))]
        self._offer(group, data.points_revealed(frontier[should_expand], self._k + 1))
        return [
            (
                node,
                np.concatenate(
                    (frontier[~should_expand], data.children(frontier[should_expand]))
                ),
            )
        ]

    def _ceilings(self, node: int, frontier: np.ndarray) -> np.ndarray:
        queries, data = self._queries, self._data
        query_centre = queries.start[node]
        data_centres = data.start[frontier]
        max_norm_product = (queries.norms[query_centre] + queries.radius[node]) * (
            data.norms[data_centres] + data.radius[frontier]
        )
        margin = (
            max_norm_product * (1 + _TOLERANCE)
            - queries.norms[query_centre] * data.norms[data_centres]
        )
        return (
            data.points[data_centres, self._shared]
            @ queries.points[query_centre, self._shared]
            + margin
        )

    def _offer(self, group: slice, points: np.ndarray) -> None:
        step = max(1, _SCORE_BATCH_SIZE // len(points))
        for start in range(group.start, group.stop, step):
            self._keep_best(slice(start, min(start + step, group.stop)), points)

    def _keep_best(self, group: slice, points: np.ndarray) -> None:
        queries = self._queries
        data = self._data
        k = self._k
        shared_dims = self._shared
        if self._floats_are_exact:
            scores = (
                queries.points[group, shared_dims] @ data.points[points, shared_dims].T
            )
        else:
            scores = (
                queries.vectors[group, shared_dims]
                @ data.vectors[points, shared_dims].T
            )
        self.pairs_scored += scores.size
        is_candidate = scores >= self._scores[group, -1:].astype(scores.dtype)
        if np.count_nonzero(is_candidate) > _SORTED_CANDIDATES_PER_RANK * k * len(
            scores
        ):
            # Keep the top k + 1, since one of them may be the query itself.
            is_candidate &= (
                scores >= np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
            )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(points))
        not_self_match = queries.ids[group][rows] != data.ids[points[columns]]
        rows = rows[not_self_match]
        columns = columns[not_self_match]

        all_rows = np.arange(len(scores))
        scores = scores[rows, columns].astype(np.int64)
        scores = np.concatenate((self._scores[group].ravel(), scores))
        ids = np.concatenate((self._ids[group].ravel(), data.ids[points[columns]]))
        rows = np.concatenate((np.repeat(all_rows, k), rows))
        order = np.lexsort((ids, ~scores, rows))
        top_k = order[rows[order].searchsorted(all_rows)[:, None] + np.arange(k)]
        self._scores[group], self._ids[group] = scores[top_k], ids[top_k]


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``, or make it a new centre."""
    centres = np.empty(len(points), np.int64)
    sq_norms = (points * points).sum(axis=1)
    remaining = np.arange(len(points))
    while len(remaining):
        batch = remaining[:_CENTRE_BATCH_SIZE]
        sq_distances = (
            sq_norms[batch, None]
            + sq_norms[remaining]
            - 2 * points[batch] @ points[remaining].T
        )
        unassigned = np.ones(len(remaining), bool)
        for index, within_radius in enumerate(sq_distances <= radius**2):
            if unassigned[index]:
                centres[remaining[unassigned & within_radius]] = remaining[index]
                unassigned &= ~within_radius
        remaining = remaining[unassigned]
    return centres
