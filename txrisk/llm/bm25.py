"""A BM25 inverted index with batched block-max WAND search (Ding and Suel, 2011).

Scores are normalized by each item's self-score, so one threshold applies to all items. Unlike the
rising threshold of a top-k search, it is fixed, so pruning never depends on earlier results and
can be vectorized across all queries.

A fixed threshold also determines at index time which postings can never be a pivot: those of an
item's most frequent terms, as long as their impacts sum to less than the threshold. These
*trailing* postings form the longest posting lists and are never traversed by a cursor. They count
in full towards every upper bound, and are looked up only for the candidates that remain after
scoring the *leading* postings. Results are identical to exhaustive scoring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txrisk.llm.ragged import (
    slice_by_budget,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    segmented_cumsum,
)
from txrisk.llm.texts import RaggedSequences

K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 8
# Maximum fraction of the threshold that trailing postings may contribute. Higher values shorten
# the posting lists that cursors traverse, but loosen the upper bounds.
TRAILING_SHARE = 0.6

_ENTRIES_AT_ONCE = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _TrailingPostings:
    """Trailing postings grouped by item, with each item's summed impact in ``totals``."""

    totals: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray

    def scores(
        self, query_term_mask: np.ndarray, queries: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return each query-item pair's trailing score; the mask marks each query's terms."""
        counts = self.offsets[items + 1] - self.offsets[items]
        scores = np.zeros(len(items))
        for batch in slice_by_budget(counts, _ENTRIES_AT_ONCE):
            pair_ids = lengths_to_segment_ids(counts[batch])
            postings = concat_ranges(self.offsets[items[batch]], counts[batch])
            matched_impacts = (
                self.impacts[postings]
                * query_term_mask[queries[batch][pair_ids], self.terms[postings]]
            )
            scores[batch] = np.bincount(
                pair_ids, matched_impacts, batch.stop - batch.start
            )
        return scores


@dataclass(frozen=True)
class Bm25Index:
    """Inverted index of leading postings, split into blocks of ``ITEMS_PER_BLOCK`` item IDs.

    Term IDs are assigned in order of first occurrence, so sorting a query's terms by ID also sorts
    its cursors by their first item.
    """

    vocabulary: pa.Array
    threshold: float
    trailing: _TrailingPostings
    # Per item range: the maximum trailing score of any item in the range.
    slack: np.ndarray
    # Per term: maximum impact, range of its first item, and offset of its first block.
    term_max: np.ndarray
    term_first: np.ndarray
    term_offsets: np.ndarray
    # Per term block: item range, maximum impact, and offset of its first posting.
    block_numbers: np.ndarray
    block_max: np.ndarray
    block_offsets: np.ndarray
    # Per leading posting.
    items: np.ndarray
    impacts: np.ndarray

    @classmethod
    def build(cls, item_words: RaggedSequences, threshold: float) -> "Bm25Index":
        """Build an index for scores of at least ``threshold``; requires one non-empty item."""
        lengths = item_words.lengths
        n_items = len(item_words.lengths)
        encoded = pa.array(item_words.values).dictionary_encode()
        term_item_keys = encoded.indices.to_numpy().astype(
            np.int64
        ) << 32 | lengths_to_segment_ids(lengths)
        term_item_keys, tf = np.unique(term_item_keys, return_counts=True)
        terms, items = term_item_keys >> 32, term_item_keys & 0xFFFFFFFF

        doc_freq = np.bincount(terms)[terms]
        saturation = (
            tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[items] / lengths.mean()))
        )
        impacts = np.log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation
        impacts /= np.bincount(items, impacts)[items]
        term_starts = np.flatnonzero(run_start_mask(terms))
        term_max = np.maximum.reduceat(impacts, term_starts)
        term_first = items[term_starts] // ITEMS_PER_BLOCK

        frequency_order = np.lexsort((-doc_freq, items))
        cumulative_impacts = segmented_cumsum(
            impacts[frequency_order], items[frequency_order]
        )
        trailing_idx = frequency_order[cumulative_impacts <= TRAILING_SHARE * threshold]
        trailing = _TrailingPostings(
            totals=np.bincount(items[trailing_idx], impacts[trailing_idx], n_items),
            offsets=lengths_to_offsets(
                np.bincount(items[trailing_idx], minlength=n_items)
            ),
            terms=terms[trailing_idx],
            impacts=impacts[trailing_idx],
        )

        terms, items, impacts = (
            np.delete(column, trailing_idx) for column in (terms, items, impacts)
        )
        block_starts = np.flatnonzero(run_start_mask(terms, items // ITEMS_PER_BLOCK))
        return cls(
            vocabulary=encoded.dictionary,
            threshold=threshold * (1 - _ROUNDING_TOLERANCE),
            trailing=trailing,
            slack=np.maximum.reduceat(
                trailing.totals, np.arange(0, n_items, ITEMS_PER_BLOCK)
            ),
            term_max=term_max,
            term_first=term_first,
            term_offsets=lengths_to_offsets(
                np.bincount(terms[block_starts], minlength=len(term_starts))
            ),
            block_numbers=items[block_starts] // ITEMS_PER_BLOCK,
            block_max=np.maximum.reduceat(impacts, block_starts),
            block_offsets=np.append(block_starts, len(items)),
            items=items,
            impacts=impacts,
        )

    def terms_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return each word's term ID, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(pa.array(word_hashes), self.vocabulary).fill_null(-1).to_numpy()
        )

    def search(self, query_terms: RaggedSequences) -> tuple[np.ndarray, ...]:
        """Return the query, item and score of every pair whose score reaches the threshold."""
        in_vocabulary = query_terms.values >= 0
        cursors = np.sort(
            lengths_to_segment_ids(query_terms.lengths)[in_vocabulary] << 32
            | query_terms.values[in_vocabulary]
        )
        cursors = cursors[run_start_mask(cursors)]
        queries = cursors >> 32
        terms = cursors & 0xFFFFFFFF
        n_queries = len(query_terms.lengths)

        list_lengths = np.diff(self.block_offsets[self.term_offsets])
        n_postings = np.bincount(queries, list_lengths[terms], n_queries).astype(
            np.int64
        )
        # Each query also needs memory for one bound per item range and one byte per term.
        costs = n_postings + len(self.slack) + len(self.vocabulary) // 8
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in slice_by_budget(costs, _ENTRIES_AT_ONCE):
            cursor_slice = slice(*np.searchsorted(queries, [batch.start, batch.stop]))
            hits = self._retrieve(
                queries[cursor_slice] - batch.start,
                terms[cursor_slice],
                batch.stop - batch.start,
            )
            results.append((hits[0] + batch.start, *hits[1:]))
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _retrieve(
        self, queries: np.ndarray, terms: np.ndarray, n_queries: int
    ) -> tuple[np.ndarray, ...]:
        """Fully score the candidates that can still reach the threshold and return the hits."""
        query_term_mask = np.zeros((n_queries, len(self.vocabulary)), dtype=bool)
        query_term_mask[queries, terms] = True
        queries, items, scores = self._leading_scores(queries, terms, n_queries)
        is_candidate = scores + self.trailing.totals[items] >= self.threshold
        queries = queries[is_candidate]
        items = items[is_candidate]
        scores = scores[is_candidate] + self.trailing.scores(
            query_term_mask, queries, items
        )
        is_hit = scores >= self.threshold
        return queries[is_hit], items[is_hit], scores[is_hit]

    def _leading_scores(
        self, queries: np.ndarray, terms: np.ndarray, n_queries: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query, item and leading score of every pair that is not pruned."""
        n_ranges = len(self.slack)
        pivots = self._pivot_ranges(queries, terms, n_queries)
        has_pivot = pivots[queries] < n_ranges
        queries = queries[has_pivot]
        terms = terms[has_pivot]

        # Shallow moves: sum block maxima into upper bounds without reading any postings.
        n_blocks = self.term_offsets[terms + 1] - self.term_offsets[terms]
        blocks = concat_ranges(self.term_offsets[terms], n_blocks)
        query_range_ids = (
            np.repeat(queries * n_ranges, n_blocks) + self.block_numbers[blocks]
        )
        upper_bounds = np.bincount(
            query_range_ids, self.block_max[blocks], n_queries * n_ranges
        )
        min_leading_scores = self.threshold - self.slack
        after_pivot = np.arange(n_ranges) >= pivots[:, None]
        is_candidate = (
            (upper_bounds.reshape(-1, n_ranges) >= min_leading_scores) & after_pivot
        ).ravel()

        # Deep moves: score the postings of the blocks whose upper bound reaches the threshold.
        candidate_idx = np.flatnonzero(is_candidate[query_range_ids])
        blocks = blocks[candidate_idx]
        slots = (np.cumsum(is_candidate) - 1)[query_range_ids[candidate_idx]]
        n_postings = self.block_offsets[blocks + 1] - self.block_offsets[blocks]
        postings = concat_ranges(self.block_offsets[blocks], n_postings)
        score_idx = (
            np.repeat(slots * ITEMS_PER_BLOCK, n_postings)
            + self.items[postings] % ITEMS_PER_BLOCK
        )
        scores = np.bincount(score_idx, self.impacts[postings])

        score_idx = np.flatnonzero(scores >= min_leading_scores.min())
        queries, range_ids = np.divmod(
            np.flatnonzero(is_candidate)[score_idx // ITEMS_PER_BLOCK], n_ranges
        )
        return (
            queries,
            range_ids * ITEMS_PER_BLOCK + score_idx % ITEMS_PER_BLOCK,
            scores[score_idx],
        )

    def _pivot_ranges(
        self, queries: np.ndarray, terms: np.ndarray, n_queries: int
    ) -> np.ndarray:
        """Return the item range of each query's pivot; no earlier item can reach the threshold."""
        reaches_threshold = (
            segmented_cumsum(self.term_max[terms], queries) >= self.threshold
        )
        pivot_cursors = np.flatnonzero(
            reaches_threshold & run_start_mask(queries, reaches_threshold)
        )
        pivots = np.full(n_queries, len(self.slack))
        pivots[queries[pivot_cursors]] = self.term_first[terms[pivot_cursors]]
        return pivots
