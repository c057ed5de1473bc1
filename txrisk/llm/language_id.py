"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by rotating each letter
vector by its position and multiplying them element-wise (binding). A text vector is the sum of its
n-gram vectors (bundling), and a language prototype is the sum of its text vectors. Prediction picks
the prototype with the highest cosine similarity. Fitting takes one scan and shuffles one vector per
language per task; prediction needs no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.errors import OptionError
from txrisk.frames import collect_bounded
from txrisk.functions.randomness import DEFAULT_SEED
from txrisk.llm.ragged import lengths_to_segment_ids, run_start_mask
from txrisk.llm.texts import (
    to_code_points,
    char_class_mask,
    sanitize_text,
    splitmix64_mix,
    make_text_udf,
    iter_text_slices,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_CODE_POINT_BITS = 21
_NGRAMS_PER_BATCH = 2_048
# Bundling cost scales with texts times distinct n-grams per slice, so keep slices small.
_SLICE_LIMITS = {"max_bytes": 1 << 19, "row_bytes": 1 << 11}


@dataclass(frozen=True)
class HypervectorEncoder:
    """Encodes texts as hypervectors. Letter vectors are hash-based, so any script is supported."""

    dimensions: int = 2_048
    ngram_size: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            self.dimensions <= 0
            or self.dimensions % 64
            or not 1 <= self.ngram_size <= 3
        ):
            raise OptionError(
                "Use a multiple of 64 dimensions and n-grams of 1 to 3 letters."
            )

    @property
    def chance_score(self) -> float:
        """Cosine similarity that unrelated vectors rarely reach (three standard deviations)."""
        return 3 / math.sqrt(self.dimensions)

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors of the texts by group id."""
        ngrams, text_indices = self._ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        n_groups = int(group_ids.max()) + 1
        flat_indices = np.sort(
            encoded.indices.to_numpy().astype(np.int64) * n_groups
            + group_ids[text_indices]
        )
        bundles = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(distinct_ngrams), _NGRAMS_PER_BATCH):
            chunk = distinct_ngrams[start : start + _NGRAMS_PER_BATCH]
            low, high = np.searchsorted(
                flat_indices, [start * n_groups, (start + len(chunk)) * n_groups]
            )
            counts = np.bincount(
                flat_indices[low:high] - start * n_groups,
                minlength=len(chunk) * n_groups,
            )
            bundles += counts.reshape(-1, n_groups).astype(np.float32).T @ self._bind(
                chunk
            )
        return bundles

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return a bit vector for each code point, where 0 encodes +1 and 1 encodes -1."""
        block_seeds = splitmix64_mix(
            np.arange(self.dimensions // 64, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        return np.unpackbits(
            splitmix64_mix(splitmix64_mix(code_points)[:, None] ^ block_seeds).view(
                np.uint8
            ),
            axis=1,
        )

    def _ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return packed n-grams and their text indices, treating non-letter runs as one space."""
        code_points, lengths = to_code_points(texts)
        is_letter = char_class_mask(code_points, r"\p{L}")
        text_indices = lengths_to_segment_ids(lengths)
        keep_mask = is_letter | run_start_mask(is_letter, text_indices)
        code_points = np.where(is_letter, code_points, 0)[keep_mask].astype(np.uint64)
        text_indices = text_indices[keep_mask]
        n_ngrams = max(len(code_points) - self.ngram_size + 1, 0)
        packed = np.zeros(n_ngrams, dtype=np.uint64)
        for position in range(self.ngram_size):
            packed |= code_points[position : position + n_ngrams] << np.uint64(
                _CODE_POINT_BITS * position
            )
        is_valid = (text_indices[:n_ngrams] == text_indices[self.ngram_size - 1 :]) & (
            packed != 0
        )
        return packed[is_valid], text_indices[:n_ngrams][is_valid]

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(ngrams), self.dimensions // 8), dtype=np.uint8)
        for position in range(self.ngram_size):
            code_points = ngrams >> np.uint64(_CODE_POINT_BITS * position) & np.uint64(
                2**_CODE_POINT_BITS - 1
            )
            letters, inverse = np.unique(code_points, return_inverse=True)
            bits ^= np.packbits(
                np.roll(self.letter_bits(letters), position, axis=1), axis=1
            )[inverse]
        return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, in the order of ``languages``."""

    encoder: HypervectorEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def prediction(self, text_column: str) -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` for the given text column."""
        predict_udf = make_text_udf(
            self._nearest, "lang_pred string, score double", **_SLICE_LIMITS
        )
        return predict_udf(sanitize_text(text_column))

    def _nearest(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = self.encoder.bundle(texts, np.arange(len(texts)))
            is_nonzero = vectors.any(axis=1)
            norms = np.outer(
                *(
                    np.linalg.norm(m, axis=1)
                    for m in (vectors[is_nonzero], self.prototypes)
                )
            )
            similarities = vectors[is_nonzero] @ self.prototypes.T / norms
            labels[is_nonzero] = np.array(self.languages, dtype=object)[
                similarities.argmax(axis=1)
            ]
            scores[is_nonzero] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_profiles(
    labelled_df: DataFrame, encoder: HypervectorEncoder = HypervectorEncoder()
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing the hypervectors of its ``text`` values.

    Rows with a null language or no letters are ignored; duplicate rows each count. Integer sums
    make the result independent of partitioning. Exceeding ``MAX_LANGUAGES`` raises an error.
    """

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_by_language = defaultdict(int)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                languages = batch["lang"][row_slice].dictionary_encode()
                bundles = encoder.bundle(
                    batch["text"][row_slice], languages.indices.to_numpy()
                )
                for language, bundle in zip(
                    languages.dictionary.to_pylist(), bundles, strict=True
                ):
                    sums_by_language[language] += bundle.astype(np.int64)
        for language, bundle in sums_by_language.items():
            if bundle.any():
                yield pa.record_batch({"lang": [language], "bundle": [bundle]})

    totals_df = (
        labelled_df.select("lang", sanitize_text("text").alias("text"))
        .where("lang IS NOT NULL")
        .mapInArrow(bundle_partition, "lang string, bundle array<bigint>")
        .select("lang", F.posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    entries = collect_bounded(
        totals_df, MAX_LANGUAGES * encoder.dimensions, "prototype entries"
    )
    entries = entries.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = (
        entries["value"].to_numpy().reshape(-1, encoder.dimensions).astype(np.float64)
    )
    return LanguageProfiles(
        encoder, tuple(entries["lang"].unique().to_pylist()), prototypes
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity clipped at 0) for each row.

    Predictions depend only on the full ``text``, and ties go to the language that sorts first.
    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if
    ``profiles`` has no languages. Each input row produces exactly one output row, regardless of
    its id.
    """
    predictions_df = docs.select(
        "doc_id", profiles.prediction("text").alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Filter to rows that match a fitted language, preserving all columns.

    Rows are dropped if they are predicted as ``und`` or score below ``min_score``, which defaults
    to the encoder's chance score. If ``profiles`` has no languages, there is nothing to score
    against, so only rows without letters are dropped.
    """
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    threshold = profiles.encoder.chance_score if min_score is None else min_score
    prediction = profiles.prediction("text")
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= threshold)
    )
