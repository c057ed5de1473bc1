"""PII detection with weak supervision, using only DataFrame functions.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on them.
Spark counts the distinct combinations of votes and features across the corpus. From those counts,
expectation-maximisation estimates each labeler's accuracy, and its posteriors train a logistic
span classifier, which is applied as a column expression. Valid email addresses, IP addresses, card
numbers and phone numbers are always reported; the classifier adds spans of the other kinds.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm import pii_labelers
from txrisk.llm.pii_labelers import BASE_PATTERNS, PATTERNS, PREFILTER_SUBSTRINGS
from txrisk.llm.scratch import stored
from txrisk.llm.weak_supervision import estimate_labeler_accuracies, fit_soft_labels

PII_KINDS = tuple(PATTERNS)
BASE_PII_KINDS = tuple(BASE_PATTERNS)
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier with estimated labeler accuracies and vote and feature weights."""

    reliabilities: tuple[float, ...]
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, candidates_df: DataFrame) -> "SpanClassifier":
        """Fit on all candidates, collecting only the bounded set of vote/feature combinations."""
        pattern_counts = sorted(
            candidates_df.groupBy("votes", "features").count().collect()
        )
        if not pattern_counts:
            return cls((), ())
        votes, features, counts = (
            np.array(column, dtype=float)
            for column in zip(*pattern_counts, strict=True)
        )
        accuracies, posteriors = estimate_labeler_accuracies(votes, counts)
        prior = np.concatenate(
            (np.log(accuracies / (1 - accuracies)), np.zeros(features.shape[1]))
        )
        sample_weights = counts * votes.any(axis=1)
        weights = fit_soft_labels(
            np.hstack((votes, features)), posteriors, sample_weights, prior
        )
        return cls(tuple(accuracies.tolist()), tuple(weights.tolist()))

    def probability(self) -> Column:
        """Return the probability that a candidate span is PII."""
        inputs = F.concat("votes", "features")
        margin = sum(
            (inputs[idx] * weight for idx, weight in enumerate(self.weights)),
            F.lit(0.0),
        )
        return 1 / (1 + F.exp(-margin))


def detect_pii(docs: DataFrame, min_probability: float = 0.6) -> DataFrame:
    """Return each ``doc_id`` with its ``spans`` of ``kind``, ``start``, ``end``, ``probability``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by kind,
    in ``PII_KINDS`` order, and then by start; spans of different kinds may overlap. Null and empty
    texts have no spans. Each input row produces exactly one output row, regardless of its id, and
    duplicate rows count once during training.
    """
    keyed_df = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("content")).alias("key"), "text"
    )
    candidates_df = stored(extract_candidate_spans(keyed_df), "spans")
    scored_df = candidates_df.withColumn(
        "probability", SpanClassifier.fit(candidates_df).probability()
    )
    accepted_df = scored_df.where(
        F.coalesce("valid", F.col("probability") >= min_probability)
    )

    span = F.struct("kind_no", "start", "end", "kind", "probability")
    spans_df = accepted_df.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    fields = ("kind", "start", "end", "probability")
    spans = F.transform(
        "spans", lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )
    return (
        keyed_df.select("key")
        .join(spans_df, "key", "left")
        .select("key.doc_id", F.coalesce(spans, F.array()).alias("spans"))
    )


def extract_candidate_spans(keyed_df: DataFrame) -> DataFrame:
    """Return a row per match in ``text``: its ``key``, kind, offsets, validity, votes and features.

    Matches are leftmost and non-overlapping within each kind. The gaps between matches provide the
    preceding context, and a running sum of lengths gives the offsets, which avoids rescanning or
    copying the text for each match.
    """
    kind = F.col("kind")
    value = F.col("value")
    left_context = F.col("before")
    extracted_df = keyed_df.select(
        "key", "text", F.inline(F.array(*map(_extract_matches, PII_KINDS)))
    )
    non_empty_df = extracted_df.where(F.size("values") > 0)
    gaps = F.coalesce(
        *(
            F.when(kind == name, F.split("text", pattern))
            for name, pattern in PATTERNS.items()
        )
    )
    matches_df = (
        non_empty_df.select("key", "kind", "kind_no", "values", gaps.alias("gaps"))
        .select(
            "key",
            "kind",
            "kind_no",
            F.posexplode(F.arrays_zip("values", "gaps")).alias("number", "match"),
        )
        .where("match.values IS NOT NULL")
        .select(
            "key",
            "kind",
            "kind_no",
            "number",
            F.col("match.values").alias("value"),
            F.length("match.gaps").alias("gap"),
            F.right("match.gaps", F.lit(CONTEXT_CHARS)).alias("before"),
        )
        .distinct()
    )
    end_offset = F.sum(F.col("gap") + F.length(value)).over(
        Window.partitionBy("key", "kind").orderBy("number")
    )
    features = [
        *(kind == name for name in PII_KINDS),
        *pii_labelers.shape_features(value, left_context).values(),
    ]
    return matches_df.select(
        "key",
        "kind",
        "kind_no",
        (end_offset - F.length(value)).alias("start"),
        end_offset.alias("end"),
        pii_labelers.is_valid(kind, value).alias("valid"),
        F.array(*pii_labelers.apply_labelers(kind, value, left_context).values()).alias(
            "votes"
        ),
        F.array(*(feature.cast("int") for feature in features)).alias("features"),
    )


def _extract_matches(kind: str) -> Column:
    passes_prefilter = reduce(
        or_,
        (F.col("text").contains(substring) for substring in PREFILTER_SUBSTRINGS[kind]),
    )
    values = F.when(
        passes_prefilter, F.regexp_extract_all("text", F.lit(PATTERNS[kind]), 0)
    )
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(PII_KINDS.index(kind)).alias("kind_no"),
        values.alias("values"),
    )
