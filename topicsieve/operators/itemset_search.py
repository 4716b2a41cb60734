"""Executor-side code for `mining.frequent_itemsets`: depth-first search of one shard of merged baskets."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ITEMSETS_PER_BATCH = 50_000


def search_shard(
    shard: pa.Table, keys: list[str], max_size: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the itemsets with weighted support of at least `min_weight`, each as a `core` with its rarest term first.

    Terms present in every basket that contains a core (perfect extensions) are listed as `optional` instead of being
    searched, since adding any subset of them leaves the support unchanged. A heavily duplicated text with k terms thus
    yields k rows instead of 2^k. With terms ordered rarest first, this task starts a search from every `n_lanes`th
    term, beginning at offset `lane`.
    """
    baskets = shard["basket"].combine_chunks()
    terms = baskets.flatten().dictionary_encode()
    basket_ids = pc.list_parent_indices(baskets).to_numpy()
    term_ids = terms.indices.to_numpy()
    all_weights = shard["weight"].to_numpy()
    min_weight = shard["min_weight"][0].as_py()

    def extend_core(
        core: list[int],
        optional: list[int],
        candidates: np.ndarray,
        membership: np.ndarray,
        weights: np.ndarray,
    ):
        """Yield the core and its frequent extensions.

        `membership` is a boolean matrix with a row per basket containing the core and a column per candidate term.
        """
        totals = np.einsum("b,bt->t", weights, membership)
        in_all_baskets = membership.all(axis=0)
        optional = optional + candidates[in_all_baskets].tolist()
        is_frequent = (totals >= min_weight) & ~in_all_baskets
        yield core, optional, weights.sum()
        if len(core) == max_size:
            return

        candidates = candidates[is_frequent]
        if len(core) + 1 == max_size:
            for term, total in zip(candidates.tolist(), totals[is_frequent].tolist()):
                yield [*core, term], [], total
            return
        yield from search_branches(
            core,
            optional,
            candidates,
            membership[:, is_frequent],
            weights,
            range(len(candidates)),
        )

    def search_branches(
        core, optional, candidates, membership, weights, positions: range
    ):
        for position in positions:
            has_term = membership[:, position]
            remaining = slice(position + 1, None)
            next_core = [*core, int(candidates[position])]
            yield from extend_core(
                next_core,
                optional,
                candidates[remaining],
                membership[has_term, remaining],
                weights[has_term],
            )

    def decode_terms(itemsets: tuple[list[int], ...]) -> pa.Array:
        encoded = pa.array(itemsets, pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(
            encoded.offsets, terms.dictionary.take(encoded.values)
        )

    # Sort by integer weights and break ties by term, so that all lanes use the same order.
    rarest_first = np.lexsort(
        [
            pc.rank(terms.dictionary),
            np.bincount(term_ids, np.ceil(all_weights)[basket_ids]),
        ]
    )
    term_matrix = np.zeros((len(baskets), len(rarest_first)), dtype=bool)
    term_matrix[basket_ids, np.argsort(rarest_first)[term_ids]] = True

    lane_positions = range(
        shard["lane"][0].as_py(), len(rarest_first), shard["n_lanes"][0].as_py()
    )
    for batch in batched(
        search_branches([], [], rarest_first, term_matrix, all_weights, lane_positions),
        _ITEMSETS_PER_BATCH,
    ):
        cores, optionals, totals = zip(*batch)
        key_arrays = {key: pa.repeat(shard[key][0], len(batch)) for key in keys}
        yield pa.record_batch(
            {
                **key_arrays,
                "core": decode_terms(cores),
                "optional": decode_terms(optionals),
                "weight": list(totals),
            }
        )
