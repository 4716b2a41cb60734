"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node's children are keyed by their Hamming distance to it, and a child's entire subtree is at that same distance. By
the triangle inequality, a query at distance d from a node only needs to follow edges d - radius through d + radius.
All trees in a batch share the same arrays and are built and searched level by level.
"""

from collections.abc import Iterator

import numpy as np

from topicsieve.llm.batches import concat_ranges

_N_EDGES = 65
_ROOT = -1
# Maximum node visits processed at a time. The rest are deferred to a stack bounded by the tree depth.
_VISIT_BATCH_SIZE = 1 << 16


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per segment of distinct fingerprints, rooted at the segment's first element.

    Returns each node's `slot`: its parent's index within the segment times 65, plus its distance to that parent.
    """
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    slots = np.full(len(fingerprints), _ROOT, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(fingerprints)))
    parents = roots[pending]
    while len(pending):
        target_slots = parents * _N_EDGES + _hamming_distances(
            fingerprints[pending], fingerprints[parents]
        )
        unique_slots, first_idx, inverse_idx = np.unique(
            target_slots, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        slots[children] = unique_slots - roots[children] * _N_EDGES
        is_unplaced = children[inverse_idx] != pending
        pending = pending[is_unplaced]
        parents = children[inverse_idx][is_unplaced]
    return slots


def search_trees(
    fingerprints: np.ndarray,
    slots: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_idx: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree, yielding the indices into `queries` and `fingerprints` of matches within `radius`."""
    children = np.flatnonzero(slots != _ROOT)
    global_slots = (np.repeat(offsets[:-1], np.diff(offsets)) * _N_EDGES + slots)[
        children
    ]
    parents, edges = np.divmod(global_slots, _N_EDGES)
    children = children[np.argsort(global_slots)]
    n_children = np.bincount(parents, minlength=len(fingerprints))
    first_child = np.cumsum(n_children) - n_children
    # Bit e - 1 is set if a node has a child at distance e, so a popcount gives a child's index among its siblings.
    edge_bitmaps = np.zeros(len(fingerprints), np.uint64)
    np.bitwise_or.at(
        edge_bitmaps, parents, np.uint64(1) << (edges - 1).astype(np.uint64)
    )
    masks = np.array(
        [
            (1 << min(64, max(0, edge))) - 1
            for edge in range(-radius - 1, _N_EDGES + radius)
        ],
        np.uint64,
    )
    lower_bound_masks = masks[:_N_EDGES]
    upper_bound_masks = masks[2 * radius + 1 :]

    stack = [(np.arange(len(queries)), offsets[tree_idx])]
    while stack:
        query_idx, nodes = stack.pop()
        if len(query_idx) > _VISIT_BATCH_SIZE:
            stack.append((query_idx[_VISIT_BATCH_SIZE:], nodes[_VISIT_BATCH_SIZE:]))
            query_idx = query_idx[:_VISIT_BATCH_SIZE]
            nodes = nodes[:_VISIT_BATCH_SIZE]
        distances = _hamming_distances(queries[query_idx], fingerprints[nodes])
        is_match = distances <= radius
        yield query_idx[is_match], nodes[is_match]
        n_skip = np.bitwise_count(edge_bitmaps[nodes] & lower_bound_masks[distances])
        n_visit = (
            np.bitwise_count(edge_bitmaps[nodes] & upper_bound_masks[distances])
            - n_skip
        )
        if n_visit.any():
            stack.append(
                (
                    np.repeat(query_idx, n_visit),
                    children[concat_ranges(first_child[nodes] + n_skip, n_visit)],
                )
            )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
