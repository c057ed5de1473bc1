"""Vectorised conversion of text batches to code points, word hashes and n-grams inside a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from txrisk.llm.ragged import slice_by_budget, lengths_to_offsets, concat_ranges

# Intermediate arrays use tens of bytes per character, so batches are sliced to about this size.
MAX_SLICE_BYTES = 1 << 20


class RaggedSequences(NamedTuple):
    """The concatenated elements of several texts and the number of elements in each text."""

    values: np.ndarray
    lengths: np.ndarray


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8 so Python can decode the column."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES, row_bytes: int = 16
) -> Iterator[slice]:
    """Yield size-bounded slices of whole rows, counting each row as at least ``row_bytes``."""
    return slice_by_budget(
        pc.binary_length(texts).to_numpy().clip(min=row_bytes), max_bytes
    )


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, **slice_options: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to size-bounded slices of a text column."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        chunks = [
            kernel(texts[text_slice]).cast(arrow_type)
            for text_slice in iter_text_slices(texts, **slice_options)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply_kernel, spark_type)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_code_points(texts: pa.Array) -> RaggedSequences:
    """Return the code points of each text, lowercased and padded with a space on both sides."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), dtype=np.uint32)
    return RaggedSequences(
        code_points, np.fromiter(map(len, padded), np.int64, len(padded))
    )


def char_class_mask(code_points: np.ndarray, character_class: str) -> np.ndarray:
    """Return a mask of the code points that match a single-character regular expression."""
    lookup_table = np.zeros(int(code_points.max(initial=0)) + 1, dtype=bool)
    lookup_table[code_points] = True
    distinct_code_points = np.flatnonzero(lookup_table)
    alphabet = pa.array(map(chr, distinct_code_points.tolist()), pa.string())
    lookup_table[distinct_code_points] = pc.match_substring_regex(
        alphabet, character_class
    ).to_numpy(False)
    return lookup_table[code_points]


def hash_words(texts: pa.Array) -> RaggedSequences:
    """Return a 64-bit hash of each lowercased word (a run of letters, marks and digits)."""
    code_points, lengths = to_code_points(texts)
    is_word_char = char_class_mask(code_points, r"[\p{L}\p{M}\p{N}]")
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    word_starts = boundaries[::2]
    word_lengths = boundaries[1::2] - boundaries[::2]
    position_char_keys = (
        concat_ranges(0, word_lengths).view(np.uint64) << np.uint64(32)
        | code_points[is_word_char]
    )
    hashes = np.add.reduceat(
        splitmix64_mix(position_char_keys), lengths_to_offsets(word_lengths)[:-1]
    )
    return RaggedSequences(
        hashes, np.diff(np.searchsorted(word_starts, lengths_to_offsets(lengths)))
    )


def hash_windows(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Return an order-sensitive hash of each window ``values[start:start + width]``."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(int(np.max(widths, initial=0)) if len(starts) else 0):
        next_hashes = splitmix64_mix(hashes ^ values.take(starts + offset, mode="clip"))
        hashes = np.where(offset < widths, next_hashes, hashes)
    return hashes


def hash_shingles(word_hashes: RaggedSequences, size: int) -> RaggedSequences:
    """Hash each shingle of ``size`` words; a text with 1 to ``size`` words yields one shingle."""
    widths = word_hashes.lengths.clip(max=size)
    counts = np.where(widths > 0, word_hashes.lengths - widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(word_hashes.lengths)[:-1], counts)
    return RaggedSequences(
        hash_windows(word_hashes.values, starts, np.repeat(widths, counts)), counts
    )
