"""Benchmark decontamination using BM25 retrieval followed by n-gram overlap verification.

Documents are split into overlapping passages so that any benchmark item fits entirely within one
passage. Each passage is a query against the index of benchmark items. Every item above the score
threshold is then verified by counting the question and answer words covered by n-grams it shares
with the passage. The index is shipped to the tasks, so the corpus is scanned but never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.errors import OptionError, SizeLimitError
from txrisk.llm.bm25 import Bm25Index
from txrisk.llm.ragged import (
    slice_by_budget,
    find_in_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    to_list_array,
)
from txrisk.llm.scratch import stored
from txrisk.llm.texts import (
    RaggedSequences,
    sanitize_text,
    hash_shingles,
    make_text_udf,
    hash_windows,
    hash_words,
)

_MATCH_FIELDS = {
    "item_id": "bigint",
    "score": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
}
_MATCHES_TYPE = f"array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in _MATCH_FIELDS.items())}>>"
_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class DecontaminationOptions:
    """Thresholds and size limits for contamination detection.

    An item is retrieved if the passage scores at least ``min_score`` times the item's BM25
    self-score. It is a match if both question and answer overlap by at least ``min_overlap``, or if
    either overlaps by at least ``lone_overlap`` and ``lone_words`` words. Passages start every
    ``stride`` words. ``shard_bytes`` limits the size of one index; larger benchmarks are searched
    shard by shard, each with its own term statistics.
    """

    min_score: float = 0.3
    ngram_size: int = 4
    min_overlap: float = 0.5
    lone_overlap: float = 0.8
    lone_words: int = 13
    stride: int = 96
    shard_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        thresholds = (self.min_score, self.min_overlap, self.lone_overlap)
        if (
            not all(0 < threshold <= 1 for threshold in thresholds)
            or min(self.ngram_size, self.stride, self.shard_bytes) < 1
        ):
            raise OptionError(
                "Scores and overlaps must lie in (0, 1] and sizes must be positive."
            )


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and the benchmark ``matches`` for each row.

    ``benchmark_df`` has ``item_id`` and either ``question`` and ``answer``, or a single ``text``.
    A ``text`` is split after its last question mark if words follow it, and otherwise at the
    midpoint. Each match holds an ``item_id`` with the ``score``, ``question_overlap`` and
    ``answer_overlap`` of its best passage; an empty question or answer counts as full overlap.
    Matches are sorted by item ID.

    Case and punctuation are ignored. Null and empty documents are never flagged, and items that
    are null or shorter than one n-gram never match. Benchmark items are deduplicated. Every input
    row produces one output row, even if its ID is null or duplicated.
    """
    shards = _Shards.of(benchmark_df, options)
    if shards.count == 1:
        matches_df = docs_df.select("doc_id", next(shards.matchers()).alias("matches"))
    else:
        content_hash = F.xxhash64("text").alias("content")
        keyed_df = docs_df.select(
            "doc_id", F.struct("doc_id", content_hash).alias("key"), "text"
        )
        hits_df = None
        for matches in shards.matchers():
            shard_hits_df = stored(
                keyed_df.select("key", F.explode(matches).alias("match")), "leaks"
            )
            hits_df = shard_hits_df if hits_df is None else hits_df.union(shard_hits_df)
        hits_df = hits_df.groupBy("key").agg(F.collect_set("match").alias("matches"))
        matches_df = keyed_df.drop("text").join(hits_df, "key", "left")
    matches = F.sort_array(F.coalesce("matches", F.array().cast(_MATCHES_TYPE)))
    return matches_df.select(
        "doc_id", (F.size(matches) > 0).alias("contaminated"), matches.alias("matches")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` would flag, preserving all columns."""
    shards = _Shards.of(benchmark_df, options)
    for shard_number, matches in enumerate(shards.matchers(), start=1):
        docs_df = docs_df.where(F.size(matches) == 0)
        if shard_number < shards.count:
            docs_df = stored(docs_df, "clean-documents")
    return docs_df


@dataclass(frozen=True)
class _Shards:
    """Benchmark items, hash-partitioned so each shard's index is small enough to ship to tasks."""

    items: DataFrame
    count: int
    options: DecontaminationOptions

    @classmethod
    def of(cls, benchmark_df: DataFrame, options: DecontaminationOptions) -> "_Shards":
        if "text" not in benchmark_df.columns:
            question = sanitize_text("question")
            text = F.concat_ws("\n", question, sanitize_text("answer"))
        else:
            text = sanitize_text("text")
            question = F.regexp_substr(
                text, F.lit(r"(?s)\A.*\?(?=[^?]*[\p{L}\p{N}][^?]*+\z)")
            )
        items_df = benchmark_df.select(
            F.col("item_id").cast("long"),
            text.alias("text"),
            question.alias("question"),
        ).distinct()
        size_bytes = F.sum(F.octet_length("text") + 16).alias("size")
        n_shards = math.ceil(
            (items_df.agg(size_bytes).first()[0] or 1) / options.shard_bytes
        )
        items_df = items_df.withColumn(
            "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        )
        if n_shards > 1:
            max_shard_bytes = (
                items_df.groupBy("shard").agg(size_bytes).agg(F.max("size")).first()[0]
            )
            if max_shard_bytes > 4 * options.shard_bytes:
                raise SizeLimitError(
                    "Some test items are too long for an index of shard_bytes."
                )
        return cls(items_df, n_shards, options)

    def matchers(self) -> Iterator[Column]:
        """Yield one column expression per shard that finds the shard's matches in ``text``."""
        for shard in range(self.count):
            items = self.items.where(F.col("shard") == shard).toArrow()
            items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
            n_words = hash_words(items["text"].combine_chunks()).lengths
            if len(items := items.filter(n_words >= self.options.ngram_size)):
                detector = LeakDetector.build(items, self.options)
                yield make_text_udf(detector.matches, _MATCHES_TYPE)(
                    sanitize_text("text")
                )
            else:
                yield F.array().cast(_MATCHES_TYPE)


@dataclass(frozen=True)
class LeakDetector:
    """Matches texts against one benchmark shard using BM25 retrieval and n-gram verification."""

    options: DecontaminationOptions
    index: Bm25Index
    item_ids: pa.Array
    n_words: np.ndarray
    n_question_words: np.ndarray
    gram_vocabulary: np.ndarray
    grams: RaggedSequences

    @classmethod
    def build(cls, items: pa.Table, options: DecontaminationOptions) -> "LeakDetector":
        """Index items with at least one n-gram each; a null ``question`` means the first half."""
        item_words = hash_words(items["text"].combine_chunks())
        questions = items["question"].combine_chunks()
        question_lengths = hash_words(questions.fill_null("")).lengths
        hashes, ngram_counts = hash_shingles(item_words, options.ngram_size)
        gram_vocabulary, ngram_ids = np.unique(hashes, return_inverse=True)
        return cls(
            options=options,
            index=Bm25Index.build(item_words, options.min_score),
            item_ids=items["item_id"].combine_chunks(),
            n_words=item_words.lengths,
            n_question_words=np.where(
                questions.is_valid().to_numpy(False),
                question_lengths,
                item_words.lengths // 2,
            ),
            gram_vocabulary=gram_vocabulary,
            grams=RaggedSequences(ngram_ids.astype(np.int32), ngram_counts),
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the matching benchmark items for each text."""
        doc_words = hash_words(texts)
        passage_docs, starts, lengths = self._passages(doc_words.lengths)
        queries = RaggedSequences(
            self.index.terms_of(doc_words.values)[concat_ranges(starts, lengths)],
            lengths,
        )
        passages, items, scores = self.index.search(queries)

        passage_ngram_keys = self._known_grams(
            doc_words.values, starts, lengths, np.unique(passages)
        )
        n_covered = np.zeros((len(items), 2))
        for batch in slice_by_budget(self.n_words[items], _WORDS_PER_BATCH):
            n_covered[batch] = self._covered_words(
                passages[batch], items[batch], passage_ngram_keys
            )
        question_lengths = self.n_question_words[items]
        word_counts = np.column_stack(
            (question_lengths, self.n_words[items] - question_lengths)
        )
        overlaps = np.divide(
            n_covered, word_counts, out=np.ones_like(n_covered), where=word_counts > 0
        )
        meets_min_overlap = (overlaps >= self.options.min_overlap).all(axis=1)
        meets_lone_overlap = (overlaps >= self.options.lone_overlap) & (
            n_covered >= self.options.lone_words
        )
        match_idx = np.flatnonzero(meets_min_overlap | meets_lone_overlap.any(axis=1))

        doc_idx = passage_docs[passages]
        order = np.lexsort(
            (
                -scores[match_idx],
                -n_covered[match_idx].sum(axis=1),
                items[match_idx],
                doc_idx[match_idx],
            )
        )
        match_idx = match_idx[order]
        best_idx = match_idx[run_start_mask(doc_idx[match_idx], items[match_idx])]
        columns = [
            self.item_ids.take(items[best_idx]),
            scores[best_idx],
            overlaps[best_idx, 0],
            overlaps[best_idx, 1],
        ]
        matches = pa.StructArray.from_arrays(columns, list(_MATCH_FIELDS))
        return to_list_array(
            matches, np.bincount(doc_idx[best_idx], minlength=len(texts))
        )

    def _passages(
        self, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's document, start and length; the overlap fits the longest item."""
        overlap = int(self.n_words.max()) - 1
        stride = max(self.options.stride, overlap)
        counts = (-(-(n_words - overlap) // stride)).clip(min=1)
        passage_docs = lengths_to_segment_ids(counts)
        relative_starts = concat_ranges(0, counts) * stride
        lengths = (n_words[passage_docs] - relative_starts).clip(max=stride + overlap)
        return (
            passage_docs,
            lengths_to_offsets(n_words)[passage_docs] + relative_starts,
            lengths,
        )

    def _known_grams(
        self,
        word_hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        passages: np.ndarray,
    ) -> np.ndarray:
        """Return sorted, packed (passage, n-gram) keys for n-grams that also occur in an item."""
        counts = (lengths[passages] - self.options.ngram_size + 1).clip(min=0)
        hashes = hash_windows(
            word_hashes,
            concat_ranges(starts[passages], counts),
            self.options.ngram_size,
        )
        ngram_ids = find_in_sorted(self.gram_vocabulary, hashes)
        return np.sort((np.repeat(passages, counts) << 32 | ngram_ids)[ngram_ids >= 0])

    def _covered_words(
        self, passages: np.ndarray, items: np.ndarray, passage_ngram_keys: np.ndarray
    ) -> np.ndarray:
        """Count the question and answer words covered by shared n-grams, per passage-item pair."""
        ngram_counts = self.grams.lengths[items]
        pair_ids = lengths_to_segment_ids(ngram_counts)
        positions = concat_ranges(0, ngram_counts)
        ngram_ids = self.grams.values[
            lengths_to_offsets(self.grams.lengths)[items][pair_ids] + positions
        ]
        # Most n-grams occur in no passage, so prefilter with a mask before the costlier search.
        in_any_passage = np.zeros(len(self.gram_vocabulary), dtype=bool)
        in_any_passage[passage_ngram_keys & 0xFFFFFFFF] = True
        match_idx = np.flatnonzero(in_any_passage[ngram_ids])
        match_idx = match_idx[
            find_in_sorted(
                passage_ngram_keys,
                passages[pair_ids[match_idx]] << 32 | ngram_ids[match_idx],
            )
            >= 0
        ]
        covered_keys = np.unique(
            (pair_ids[match_idx] << 32 | positions[match_idx])[:, None]
            + np.arange(self.options.ngram_size)
        )
        pair_ids = covered_keys >> 32
        positions = covered_keys & 0xFFFFFFFF
        in_answer = positions >= self.n_question_words[items][pair_ids]
        return np.bincount(2 * pair_ids + in_answer, minlength=2 * len(items)).reshape(
            -1, 2
        )
