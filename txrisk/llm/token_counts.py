"""Byte-level BPE token counting, with merges vectorised over ragged arrays.

Each task splits a slice of texts into pre-tokens, deduplicates them and concatenates their bytes.
In each pass, every pre-token merges its own lowest-ranked pair, all in the same array operations.
The remaining symbols are its tokens. No shuffle is required.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from txrisk.errors import OptionError
from txrisk.llm.ragged import find_in_sorted, lengths_to_offsets, run_start_mask
from txrisk.llm.texts import sanitize_text, make_text_udf

# Pre-tokenization pattern that byte-level BPE applies before merging.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Regular expression engines disagree on characters that were added to Unicode recently.
_UNASSIGNED_CHAR_PATTERN = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{C}]"

# Bytes that map to their own code point in a vocabulary; the rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))

NO_MERGE = np.iinfo(np.int32).max


def count_tokens(
    docs_df: DataFrame, tokenizer_file: str, limit: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    ``tokenizer_file`` is a byte-level BPE in the JSON format of the ``tokenizers`` library; only
    the driver reads it. No special tokens are added, and one that appears in a text counts as a
    single token. Texts are never truncated; null and empty texts have zero tokens. Every input row
    produces one output row, even if its id is null or duplicated.
    """
    count_udf = make_text_udf(
        BytePairModel.read(tokenizer_file).count, "bigint", max_bytes=4 << 20
    )
    text = sanitize_text("text")
    counts_df = docs_df.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_udf(text).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


@dataclass(frozen=True)
class BytePairModel:
    """BPE merge rules stored as arrays. A pair's key is ``left_id << 32 | right_id``."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_tokens: tuple[str, ...]

    @classmethod
    def read(cls, tokenizer_file: str) -> "BytePairModel":
        """Load a tokenizer file, rejecting settings that would produce incorrect counts."""
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise OptionError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )
        vocab = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        remapped_code_points = iter(range(256, 512))
        byte_chars = [
            chr(byte if byte in PRINTABLE_BYTES else next(remapped_code_points))
            for byte in range(256)
        ]
        special_tokens = (token["content"] for token in config["added_tokens"])
        return cls(
            byte_ids=np.array([vocab[char] for char in byte_chars], dtype=np.int32),
            pair_keys=np.sort(keys),
            pair_ranks=np.append(np.argsort(keys), NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], dtype=np.int32
            ),
            special_tokens=tuple(sorted(special_tokens, key=len, reverse=True)),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        special_token_regex = regex.compile(
            "|".join(map(regex.escape, self.special_tokens)) or "(?!)"
        )
        pre_token_regex = regex.compile(PRE_TOKEN_PATTERN)
        pre_tokens, n_special = [], []
        has_unassigned_chars = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        for text, needs_library in zip(
            texts.to_pylist(), has_unassigned_chars, strict=True
        ):
            pre_tokenize = (
                _pre_tokenize_with_library if needs_library else pre_token_regex.findall
            )
            segments, text_pre_tokens = special_token_regex.split(text), []
            for segment in segments:
                text_pre_tokens += pre_tokenize(segment)
            pre_tokens.append(pa.array(text_pre_tokens, pa.string()))
            n_special.append(len(segments) - 1)

        encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
        lengths = pc.binary_length(encoded.dictionary).to_numpy().astype(np.int64)
        raw_bytes = np.frombuffer(
            encoded.dictionary.buffers()[2] or b"", np.uint8, lengths.sum()
        )
        token_offsets = lengths_to_offsets(
            self._survivors(self.byte_ids[raw_bytes], lengths)[
                encoded.indices.to_numpy()
            ]
        )
        return pa.array(
            np.diff(
                token_offsets[
                    lengths_to_offsets(
                        [len(text_pre_tokens) for text_pre_tokens in pre_tokens]
                    )
                ]
            )
            + n_special
        )

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges until none remain and return the token count of each sequence."""
        token_counts = lengths.copy()
        active_indices = np.arange(len(lengths))
        # ranks[i] is the rank of the pair that starts at symbol i.
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        while len(active_indices):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            pair_starts = _select_non_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[pair_starts] = self.merged_ids[ranks[pair_starts]]
            ranks[pair_starts] = ranks[pair_starts - 1] = -1
            keep_mask[pair_starts + 1] = False
            token_counts[active_indices] = lengths = lengths - np.diff(
                np.searchsorted(pair_starts, offsets)
            )

            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_indices = active_indices[has_merge]
            lengths = lengths[has_merge]
            stale_indices = np.flatnonzero(ranks < 0)
            ranks[stale_indices] = self._ranks(symbols, stale_indices)
        return token_counts

    def _ranks(self, symbols: np.ndarray, pair_starts: np.ndarray) -> np.ndarray:
        keys = symbols[pair_starts].astype(np.int64) << 32 | symbols.take(
            pair_starts + 1, mode="clip"
        )
        return self.pair_ranks[find_in_sorted(self.pair_keys, keys)]


def _pre_tokenize_with_library(text: str) -> list[str]:
    pre_tokenizer = pre_tokenizers.Split(Regex(PRE_TOKEN_PATTERN), "isolated")
    return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]


def _select_non_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one from the left."""
    is_run_start = run_start_mask(pair_starts - np.arange(len(pair_starts)))
    return pair_starts[
        (pair_starts - np.maximum.accumulate(pair_starts * is_run_start)) % 2 == 0
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
