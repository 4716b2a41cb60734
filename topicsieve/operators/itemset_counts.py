"""Executor-side code for `baskets.Shards`: bitmap-based support counting for a block of itemsets in one shard."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of 64-bit bitmap words processed per batch.
_WORDS_PER_BATCH = 1 << 18


def count_sets(shard: pa.Table, sets: pa.Table, weights: Sequence[str]) -> pa.Table:
    """For each itemset, append the sum of each `weights` column over the baskets that contain its `items`.

    Itemsets whose sums are all zero are dropped.
    """
    bitmaps = _BasketBitmaps(shard, weights)
    totals = np.concatenate(
        [bitmaps.weigh(matches) for matches in bitmaps.holders(sets["items"], 1)],
        axis=1,
    )
    for name, total in zip(weights, totals):
        sets = sets.append_column(name, pa.array(total))
    return sets.filter(totals.any(axis=0))


def count_extensions(shard: pa.Table, sets: pa.Table) -> pa.Table:
    """Return one row per itemset and `term` that co-occur in at least `min_freq` records, with that count as `freq`."""
    bitmaps = _BasketBitmaps(shard, ["copies"])
    offset = 0
    results = []
    for matches in bitmaps.holders(sets["items"], len(bitmaps.terms)):
        [totals] = bitmaps.weigh(matches[:, None] & bitmaps.of_terms)
        rows, term_ids = np.nonzero(totals >= shard["min_freq"][0].as_py())
        results.append((offset + rows, term_ids, totals[rows, term_ids]))
        offset += len(matches)
    rows, term_ids, totals = map(np.concatenate, zip(*results))
    return (
        sets.take(rows)
        .append_column("term", bitmaps.terms.take(term_ids))
        .append_column("freq", pa.array(totals))
    )


class _BasketBitmaps:
    """A bitmap index with one bit per basket: a membership bitmap per term, and bit slices per weight column."""

    def __init__(self, shard: pa.Table, weights: Sequence[str]):
        # Sort the few high-weight baskets first, so the high-order bit slices end in zeros that can be trimmed.
        shard = shard.sort_by([(weights[0], "descending")])
        baskets = shard["basket"].combine_chunks()
        terms = baskets.flatten().dictionary_encode()
        self.terms = terms.dictionary
        self._n_words = len(baskets) // 64 + 1
        basket_ids = pc.list_parent_indices(baskets).to_numpy()
        self._with_unknown = self._packed(
            len(self.terms) + 1, terms.indices.to_numpy(), basket_ids
        )
        self.of_terms = self._with_unknown[:-1]
        self._digits = []
        for values in (shard[name].to_numpy() for name in weights):
            n_bits = int(values.max()).bit_length()
            bit_slices = self._packed(
                n_bits, *np.nonzero(values >> np.arange(n_bits)[:, None] & 1)
            )
            self._digits.append(
                [np.trim_zeros(bit_slice, "b") for bit_slice in bit_slices]
            )

    def holders(
        self, sets: pa.ChunkedArray, bitmaps_per_set: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of bitmaps that mark the baskets containing each itemset.

        Batches are sized to leave room for the caller to derive `bitmaps_per_set` bitmaps from each itemset.
        """
        sets, batch_size = (
            sets.combine_chunks(),
            _WORDS_PER_BATCH // (self._n_words * max(1, bitmaps_per_set)) + 1,
        )
        term_ids = (
            pc.index_in(sets.flatten(), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        sizes = pc.list_value_length(sets).to_numpy()
        offsets = np.cumsum(sizes) - sizes
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(sets), batch_size)
        ):
            matches = ~np.zeros((len(sizes[batch]), self._n_words), np.uint64)
            for position in range(sizes[batch].max()):
                in_bounds = sizes[batch] > position
                matches[in_bounds] &= self._with_unknown[
                    term_ids[offsets[batch][in_bounds] + position]
                ]
            yield matches

    def weigh(self, bitmaps: np.ndarray) -> np.ndarray:
        """Sum each weight column over the baskets selected by each bitmap."""
        totals = np.zeros((len(self._digits), *bitmaps.shape[:-1]), np.int64)
        for total, bit_slices in zip(totals, self._digits):
            for power, bit_slice in enumerate(bit_slices):
                total += (
                    np.bitwise_count(bitmaps[..., : len(bit_slice)] & bit_slice).sum(
                        axis=-1, dtype=np.int64
                    )
                    << power
                )
        return totals

    def _packed(
        self, n_rows: int, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        bitmaps = np.zeros((n_rows, self._n_words), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (rows, positions // 64),
            np.uint64(1) << (positions % 64).astype(np.uint64),
        )
        return bitmaps
