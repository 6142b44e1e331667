"""A geometric near-neighbour access tree (Brin, 1995) for range queries on integer inner products.

An extra coordinate lifts every indexed vector onto a common sphere; queries use 0 for it. Distance
then decreases as the inner product increases, so a score window maps to an annulus around the
query.

Each node assigns its vectors to the nearest of several split points and stores the range of
distances from each split point to each subtree. By the triangle inequality, a query's distance to
a split point bounds its distance to every subtree, and a subtree is pruned if those bounds overlap
none of the query's annuli. Leaves are scored exactly as integers, so rounding never affects
results.
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

DEGREE = 16
# Number of candidates sampled per split point.
CANDIDATES_PER_SPLIT = 3

# Annuli are widened by this fraction of the sphere's radius, well above any rounding error.
_DISTANCE_TOLERANCE = 1e-5
_MAX_SKEW = 0.9


class LabeledVectors(NamedTuple):
    """Integer vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class VectorSpace(NamedTuple):
    """The vector dimensionality and an upper bound on squared norms, and hence on any score."""

    dimensions: int
    top_score: int

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Append the coordinate that maps each vector onto the sphere."""
        return np.c_[
            vectors, np.sqrt(np.maximum(self.top_score - _squared_norms(vectors), 0))
        ]

    def scores(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact pairwise inner products, using float64 when it cannot lose precision."""
        dtype = np.float64 if self.top_score < 2**53 else np.int64
        return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)

    def reachable(
        self,
        node: Mapping,
        queries: np.ndarray,
        floors: np.ndarray,
        ceilings: np.ndarray,
    ) -> np.ndarray:
        """Return a query-by-subtree mask of subtrees that may score within the query's windows."""
        splits = node["splits"].reshape(-1, self.dimensions + 1)
        lows, highs = (
            node[name].reshape(len(splits), -1) for name in ("lows", "highs")
        )
        min_distance, max_distance = 0.0, np.inf
        split_distances = pairwise_distances(
            splits, np.c_[queries, np.zeros(len(queries))]
        )
        for distance, low, high in zip(split_distances[..., None], lows, highs):
            min_distance = np.maximum(
                min_distance, np.maximum(low - distance, distance - high)
            )
            max_distance = np.minimum(max_distance, distance + high)

        norm_sums = _squared_norms(queries)[:, None] + self.top_score
        tolerance = _DISTANCE_TOLERANCE * self.top_score**0.5
        outer_radius, inner_radius = (
            np.sqrt(np.maximum(norm_sums - 2.0 * bound, 0))
            for bound in (floors, ceilings)
        )
        within_outer = (
            min_distance[:, None] <= outer_radius[..., None] + tolerance
        ) & (floors <= ceilings)[..., None]
        return (
            within_outer
            & (max_distance[:, None] >= inner_radius[..., None] - tolerance)
        ).any(axis=1)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of points."""
    return np.sqrt(
        np.maximum(
            _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T,
            0,
        )
    )


def select_farthest_points(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` split points by greedy farthest-point sampling."""
    distances = pairwise_distances(candidates, candidates)
    selected = [0]
    min_distances = distances[0]
    while len(selected) < min(count, len(candidates)):
        selected.append(min_distances.argmax())
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return candidates[selected]


def build(
    space: VectorSpace, rows: LabeledVectors, parent_splits: np.ndarray, leaf_rows: int
) -> Iterator[dict]:
    """Yield a subtree's nodes breadth-first; ``children`` holds indices into this sequence.

    The first node holds only the distance ranges from the parent's split points to the whole
    subtree.
    """
    points = space.lift(rows.vectors)
    id_order = np.argsort(rows.ids, kind="stable")
    yield _build_inner_node(
        parent_splits, [pairwise_distances(points, parent_splits)], first_child=1
    )
    queue, next_node_idx = deque([id_order]), 2
    while queue:
        members = queue.popleft()
        if len(members) <= leaf_rows:
            yield {
                name: column[members].ravel() for name, column in rows._asdict().items()
            }
            continue
        degree = min(DEGREE, 2 * len(members) // leaf_rows, len(members))
        sample = members[:: max(len(members) // (CANDIDATES_PER_SPLIT * degree), 1)]
        splits = select_farthest_points(points[sample], degree)
        distances = pairwise_distances(points[members], splits)
        nearest_split = distances.argmin(axis=1)
        partitions = [
            np.flatnonzero(nearest_split == split) for split in np.unique(nearest_split)
        ]
        if max(map(len, partitions)) > _MAX_SKEW * len(members):
            # No hyperplane separates duplicates. Ranges hold for any partitioning, so split evenly.
            partitions = np.array_split(
                np.argsort(distances[:, 0], kind="stable"), degree
            )
        yield _build_inner_node(
            splits,
            [distances[partition] for partition in partitions],
            first_child=next_node_idx,
        )
        queue.extend(members[partition] for partition in partitions)
        next_node_idx += len(partitions)


def search(
    space: VectorSpace,
    nodes: Sequence[Mapping],
    queries: LabeledVectors,
    floors: np.ndarray,
    ceilings: np.ndarray,
    k: int,
    same_label: bool,
) -> tuple[np.ndarray, ...]:
    """Return the query index, window index, score and id of the top ``k`` rows per query window.

    With ``same_label``, candidates have the query's label and a different id; otherwise they have
    a different label. Rows are ranked by descending score, then ascending id. Once a window has
    ``k`` rows, its floor rises to the lowest retained score, which narrows its annulus.
    """
    top_k = _TopK(floors, k)
    stack = [(0, np.arange(len(floors)))]
    while stack:
        node_idx, active = stack.pop()
        node = nodes[node_idx]
        vectors = queries.vectors[active]
        current_floors = top_k.floors(active)
        if "children" in node:
            reachable = space.reachable(node, vectors, current_floors, ceilings[active])
            child_masks = zip(node["children"], reachable.T)
            stack += reversed(
                [(child, active[mask]) for child, mask in child_masks if mask.any()]
            )
            continue
        scores = space.scores(
            vectors, node["vectors"].reshape(len(node["ids"]), space.dimensions)
        )
        active_idx, row_idx = np.nonzero(
            scores >= current_floors.min(axis=1, keepdims=True)
        )
        query_idx = active[active_idx]
        score = scores[active_idx, row_idx]
        found_id = node["ids"][row_idx]
        label_matches = node["labels"][row_idx] == queries.labels[query_idx]
        is_eligible = (
            label_matches & (found_id != queries.ids[query_idx])
            if same_label
            else ~label_matches
        )
        in_window = (score[:, None] >= current_floors[active_idx]) & (
            score[:, None] <= ceilings[query_idx]
        )
        hit_idx, window_idx = np.nonzero(in_window & is_eligible[:, None])
        top_k.offer(query_idx[hit_idx], window_idx, score[hit_idx], found_id[hit_idx])
    return top_k.found()


class _TopK:
    """Running top-k rows per query window. Unused entries hold the window floor and the max id."""

    def __init__(self, floors: np.ndarray, k: int) -> None:
        self._windows = floors.shape[1]
        self._places = np.arange(k)
        self._scores = np.repeat(floors.reshape(-1, 1), k, axis=1)
        self._ids = np.full_like(self._scores, np.iinfo(np.int64).max)
        self._offered = np.zeros(floors.size, np.int64)

    def floors(self, query_idx: np.ndarray) -> np.ndarray:
        return self._scores[:, -1].reshape(-1, self._windows)[query_idx]

    def offer(
        self,
        query_idx: np.ndarray,
        window_idx: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        slots = query_idx * self._windows + window_idx
        is_better = (scores > self._scores[slots, -1]) | (ids <= self._ids[slots, -1])
        updated_slots, new_counts = np.unique(slots[is_better], return_counts=True)
        self._offered[updated_slots] += new_counts
        slots = np.r_[np.repeat(updated_slots, len(self._places)), slots[is_better]]
        scores = np.r_[self._scores[updated_slots].ravel(), scores[is_better]]
        ids = np.r_[self._ids[updated_slots].ravel(), ids[is_better]]
        order = np.lexsort((ids, -scores, slots))
        top_idx = order[
            np.searchsorted(slots[order], updated_slots)[:, None] + self._places
        ]
        self._scores[updated_slots], self._ids[updated_slots] = (
            scores[top_idx],
            ids[top_idx],
        )

    def found(self) -> tuple[np.ndarray, ...]:
        is_filled = self._places < self._offered[:, None]
        query_idx, window_idx = np.divmod(np.nonzero(is_filled)[0], self._windows)
        return query_idx, window_idx, self._scores[is_filled], self._ids[is_filled]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _build_inner_node(
    splits: np.ndarray, child_distances: Sequence[np.ndarray], first_child: int
) -> dict:
    """Build an inner node from the distances between each child's points and the split points."""
    return {
        "children": first_child + np.arange(len(child_distances)),
        "splits": splits.ravel(),
        "lows": np.column_stack(
            [distances.min(axis=0) for distances in child_distances]
        ).ravel(),
        "highs": np.column_stack(
            [distances.max(axis=0) for distances in child_distances]
        ).ravel(),
    }
