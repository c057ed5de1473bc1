"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

The shingle vocabulary is about as large as the corpus, so it is too big to broadcast and expensive
to join row by row. Documents are instead hash-partitioned by id into blocks of a few megabytes:

1. Each block computes local document frequencies and sends one packed request to each shard that
   owns some of its shingles.
2. Each shard sums the counts and returns the totals to every block, preserving the key order of
   the request.
3. Each block computes TF-IDF weights for its documents from the responses.

The number of blocks and shards grows with the corpus, as does their size, within bounds. Skew is
limited: a shingle that occurs in every document adds only one entry per block to its shard.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.ragged import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
    to_list_array,
)
from txrisk.llm.texts import sanitize_text, hash_shingles, iter_text_slices, hash_words

MIN_BLOCK_BYTES = 2 << 20
MAX_BLOCK_BYTES = 32 << 20

_BLOCKS_PER_SHARD = 3
_BYTES_PER_WORD = 6
_SHINGLES_PER_ROW = 32
# Within a shard, shingles are keyed by the low bytes of their hash. Even in the largest shards,
# only about one shingle in 17 million collides with another.
_KEY_BYTES = 6


class WeightedShingleBlock(NamedTuple):
    """A block's document ids and weights, with one entry per distinct (document, shingle) pair."""

    doc_ids: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    shared: np.ndarray


def map_weighted_shingles(
    docs_df: DataFrame,
    func: Callable[[WeightedShingleBlock], pa.Table],
    schema: str,
    shingle_size: int,
    block_bytes: int | None = None,
) -> DataFrame:
    """Apply ``func`` to the weighted shingles of every block of documents.

    Each weight is ``tf * (1 + ln((1 + N) / (1 + df)))`` as float32, where N is the number of
    distinct ids; ``counts`` holds the ``tf``. ``shared`` flags shingles that occur in more than one
    document. Duplicate rows count as one document. Rows whose ``doc_id`` is null or has conflicting
    texts are dropped. ``block_bytes`` defaults to :func:`compute_block_bytes`.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    texts_df = texts_df.where("doc_id IS NOT NULL")
    total_bytes = F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(1))
    n_rows, n_docs, n_bytes = texts_df.agg(
        F.count("*"), F.count_distinct("doc_id"), total_bytes
    ).first()
    if n_rows > n_docs:
        texts_df = _merge_duplicate_ids(texts_df)
    n_blocks = math.ceil(n_bytes / (block_bytes or compute_block_bytes(n_bytes)))
    n_shards = math.ceil(n_blocks / _BLOCKS_PER_SHARD)
    blocks_df = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    )

    def build_requests(rows: pa.Table) -> pa.Table:
        return _Block.of(rows, shingle_size).questions(
            rows["block"][0].as_py(), n_shards
        )

    def process_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        doc_freqs, _ = from_list_array(responses.sort_by("shard")["frequencies"])
        return func(_Block.of(rows, shingle_size).weighted(doc_freqs, n_docs))

    responses_df = (
        blocks_df.groupBy("block")
        .applyInArrow(
            build_requests, "block bigint, shard bigint, keys binary, counts array<int>"
        )
        .groupBy("shard")
        .applyInArrow(
            _sum_document_frequencies,
            "block bigint, shard bigint, frequencies array<bigint>",
        )
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def compute_block_bytes(corpus_bytes: int) -> int:
    """Return the target block size in bytes of text.

    A block sends one row to each shard. With a fixed block size, those rows would shrink to one
    shingle each as the shard count grows, so block size scales with the square root of the corpus
    size, capped to fit in task memory.
    """
    target_bytes = math.isqrt(
        corpus_bytes * _SHINGLES_PER_ROW * _BYTES_PER_WORD // _BLOCKS_PER_SHARD
    )
    return min(max(target_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)


def _merge_duplicate_ids(texts_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, dropping ids with conflicting texts.

    Aggregating map-side avoids skew, since all rows of an id would land in the same block.
    """
    min_max_df = texts_df.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("text").alias("last")
    )
    return min_max_df.where(F.col("text") == F.col("last")).drop("last")


class _Block(NamedTuple):
    """A block's sorted hash ``vocabulary`` and sparse (document, term, count) entries."""

    doc_ids: np.ndarray
    vocabulary: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, shingle_size: int) -> "_Block":
        texts = rows["text"].combine_chunks()
        chunks = [
            hash_shingles(hash_words(texts[text_slice]), shingle_size)
            for text_slice in iter_text_slices(texts)
        ]
        hashes, lengths = map(np.concatenate, zip(*chunks, strict=True))
        vocabulary, term_ids = np.unique(hashes, return_inverse=True)
        doc_term_keys, counts = np.unique(
            lengths_to_segment_ids(lengths) << 32 | term_ids, return_counts=True
        )
        return cls(
            rows["doc_id"].to_numpy(),
            vocabulary,
            doc_term_keys >> 32,
            doc_term_keys & 0xFFFFFFFF,
            counts,
        )

    def questions(self, block_id: int, n_shards: int) -> pa.Table:
        """Range-partition the vocabulary by hash into one request row per shard."""
        shard_ids = (
            (self.vocabulary >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        ).view(np.int64)
        starts = np.flatnonzero(run_start_mask(shard_ids))
        lengths = np.diff(starts, append=len(shard_ids))
        keys = (
            self.vocabulary.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :_KEY_BYTES]
            .tobytes()
        )
        key_offsets = pa.py_buffer(
            lengths_to_offsets(lengths * _KEY_BYTES).astype(np.int32)
        )
        return pa.table(
            {
                "block": np.full(len(starts), block_id),
                "shard": shard_ids[starts],
                "keys": pa.Array.from_buffers(
                    pa.binary(), len(starts), [None, key_offsets, pa.py_buffer(keys)]
                ),
                "counts": to_list_array(
                    np.bincount(self.terms).astype(np.int32), lengths
                ),
            }
        )

    def weighted(self, doc_freqs: np.ndarray, n_docs: int) -> WeightedShingleBlock:
        """Compute TF-IDF weights from the corpus-wide document frequency of each term."""
        idf = 1 + np.log((1 + n_docs) / (1 + doc_freqs))
        weights = (self.counts * idf[self.terms]).astype(np.float32)
        is_shared = doc_freqs[self.terms] > 1
        return WeightedShingleBlock(
            self.doc_ids,
            self.owners,
            self.vocabulary[self.terms],
            self.counts,
            weights,
            is_shared,
        )


def _sum_document_frequencies(questions: pa.Table) -> pa.Table:
    """Replace the block-local counts in a shard's requests with their totals over all blocks."""
    counts, lengths = from_list_array(questions["counts"])
    key_buffer = pa.py_buffer(b"".join(questions["keys"].to_pylist()))
    keys = pa.Array.from_buffers(pa.binary(_KEY_BYTES), len(counts), [None, key_buffer])
    term_ids = keys.dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(term_ids, counts).astype(np.int64)
    return questions.select(["block", "shard"]).append_column(
        "frequencies", to_list_array(doc_freqs[term_ids], lengths)
    )
