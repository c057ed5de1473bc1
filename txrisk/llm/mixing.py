"""Corpus resampling to target domain weights using soft domain assignments.

A classifier trained on labelled documents assigns each document a posterior ``p`` over the domains,
so a document with ``t`` tokens sampled at rate ``r`` contributes ``r * t * p`` expected tokens to
them. Projected gradient descent fits one rate per document by minimising the squared error between
those totals and the targets. Rates are never collected to the driver: the accumulated updates form
a single column expression, and each step scans two columns for the few aggregates it needs.
Rows are materialised with their posteriors, so sampling needs no join or shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.errors import OptionError
from txrisk.functions.randomness import DEFAULT_SEED, random_fraction, random_key
from txrisk.functions.sql import array_of, literal, quote_identifier
from txrisk.llm.scratch import stored, materialize_temporarily

MAX_LABELLED_ROWS = 1_000_000

# A token is a run of letters and digits, or a run of other non-whitespace characters.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_STEP_SIZES = (1, 2, 4, 8, 32, 128)
_RESULT_COLUMNS = ("n_tokens", "posterior", "rate", "copies")


@dataclass(frozen=True)
class MixOptions:
    """Options for fitting the mixture.

    The target size is ``epochs`` times the corpus token count, and sampling rates are capped at
    ``max_rate``. The classifier trains on a hash-based sample of at most ``labelled_rows`` labels;
    all other stages use every document. Gradient descent stops when each domain is within
    ``tolerance`` of its weight, when the loss plateaus because the targets are infeasible, or after
    ``max_steps``.
    """

    epochs: float = 1.0
    max_rate: float = 8.0
    labelled_rows: int = 10_000
    hashed_features: int = 1 << 16
    tolerance: float = 1e-4
    max_steps: int = 60
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            not 0 < self.epochs <= self.max_rate
            or not 0 < self.labelled_rows <= MAX_LABELLED_ROWS
        ):
            raise OptionError(
                f"Use 0 < epochs <= max_rate and 1 to {MAX_LABELLED_ROWS:,} labelled rows."
            )


def plan_mixture(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    options: MixOptions = MixOptions(),
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and sampled ``copies`` for each row.

    ``labels`` has ``doc_id`` and ``domain`` columns, and ``posterior`` follows the order of
    ``targets``. Labels that are null or match no document or target domain are ignored. The weight
    of a domain without labels is redistributed to the others; with no labels at all, rates are
    uniform. Null and empty texts have no tokens and a rate of 0. ``copies`` is the rate
    stochastically rounded using a hash of the row, so duplicate rows each count and get the same
    result.
    """
    return _build_mixture_plan(docs, labels, targets, options).select(
        "key.doc_id", *_RESULT_COLUMNS
    )


def resample_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    options: MixOptions = MixOptions(),
) -> DataFrame:
    """Emit each row once per copy sampled by :func:`plan_mixture`, adding ``rate`` and ``copy_no``.

    Existing columns with those names are replaced.
    """
    input_cols = [
        quote_identifier(name)
        for name in docs.columns
        if name.lower() not in ("rate", "copy_no")
    ]
    plan_df = _build_mixture_plan(
        docs, labels, targets, options, F.struct(*input_cols).alias("row")
    )
    copy_numbers = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return plan_df.select("row.*", "rate", F.explode(copy_numbers).alias("copy_no"))


def fit_sampling_rates(
    posteriors_df: DataFrame,
    weights: Sequence[float],
    options: MixOptions = MixOptions(),
) -> DataFrame:
    """Add a fitted ``rate`` to rows with ``n_tokens`` and ``posterior``, using one scan per step.

    The loss is preconditioned by the inverse of the domain Gram matrix and rates are weighted by
    token count, so a step of size 1 is the exact solution when no rate hits a bound. Each scan
    evaluates several step sizes and selects the one with the lowest loss.
    """
    domain_indices = range(len(weights))
    gram_exprs = [
        f"n_tokens * posterior[{row}] * posterior[{column}]"
        for row in domain_indices
        for column in domain_indices
    ]
    gram = _collect_sums(posteriors_df, gram_exprs).reshape(len(weights), -1)
    available_tokens = gram.sum(axis=1)
    target_tokens = np.asarray(weights, dtype=float) * (available_tokens > 0)
    updates: list[list[str]] = []
    rates_df = posteriors_df.withColumn("rate", F.lit(float(options.epochs)))
    if not target_tokens.any():
        return rates_df
    target_tokens *= options.epochs * available_tokens.sum() / target_tokens.sum()

    gram_inv = np.linalg.pinv(gram, rcond=1e-10, hermitian=True)
    error = options.epochs * available_tokens - target_tokens
    for _ in range(options.max_steps):
        if np.abs(error).max() <= options.tolerance * target_tokens.sum():
            break
        candidates = [
            [literal(step_size * gradient) for gradient in gram_inv @ error]
            for step_size in _STEP_SIZES
        ]
        token_exprs = (
            f"n_tokens * {_rate_update_expr(update, options)}" for update in candidates
        )
        candidates_df = rates_df.selectExpr(
            "posterior", *(f"{expr} AS drawn_{n}" for n, expr in enumerate(token_exprs))
        )
        totals = _collect_sums(
            candidates_df,
            [
                f"drawn_{n} * posterior[{domain}]"
                for n in range(len(candidates))
                for domain in domain_indices
            ],
        )
        errors = totals.reshape(len(candidates), -1) - target_tokens
        losses = np.einsum("ti,ij,tj->t", errors, gram_inv, errors)
        if losses.min() >= (1 - options.tolerance) * (error @ gram_inv @ error):
            break
        best_idx = losses.argmin()
        updates.append(candidates[best_idx])
        rates_df, error = (
            posteriors_df.withColumn("rate", _apply_rate_updates(updates, options)),
            errors[best_idx],
        )
    return rates_df


def _rate_update_expr(update: Sequence[str], options: MixOptions) -> str:
    """Return SQL that applies one per-domain update to ``rate`` and clips it to its bounds."""
    delta_sql = " + ".join(
        f"posterior[{domain}] * {coefficient}"
        for domain, coefficient in enumerate(update)
    )
    return (
        f"least(greatest(rate - ({delta_sql}), 0D), {literal(float(options.max_rate))})"
    )


def _apply_rate_updates(
    updates: Sequence[Sequence[str]], options: MixOptions
) -> Column:
    """Apply all updates in one ``aggregate`` fold to keep the query plan depth constant."""
    step_sql = _rate_update_expr(
        [f"move[{domain}]" for domain in range(len(updates[0]))], options
    )
    initial_rate = literal(float(options.epochs))
    return F.expr(
        f"aggregate({array_of(map(array_of, updates))}, {initial_rate}, (rate, move) -> {step_sql})"
    )


def _build_mixture_plan(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    options: MixOptions,
    *extra_cols: Column,
) -> DataFrame:
    weights = list(targets.values())
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise OptionError(
            "Target weights must be finite, not negative and not all zero."
        )
    posteriors_df = stored(
        _predict_domain_posteriors(docs, labels, list(targets), options, *extra_cols),
        "memberships",
    )
    random_offset = F.expr(random_fraction(options.seed, "copies", "key"))
    rate = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0)
    rates_df = fit_sampling_rates(posteriors_df, weights, options)
    return rates_df.withColumns({"rate": rate, "copies": F.floor(rate + random_offset)})


def _predict_domain_posteriors(
    docs: DataFrame,
    labels: DataFrame,
    domains: list[str],
    options: MixOptions,
    *extra_cols: Column,
) -> DataFrame:
    """Return each row's ``key``, ``extra_cols``, ``n_tokens`` and softmax ``posterior``."""
    tokens = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(_TOKEN_PATTERN), 0
    ).alias("tokens")
    tokens_df = docs.select(_row_key(), *extra_cols, tokens)
    passthrough_cols = tokens_df.drop("tokens").columns
    labelled_df = docs.select("doc_id", "text").join(
        _sample_labels(labels, domains, options), "doc_id"
    )
    with materialize_temporarily(labelled_df, "examples") as train_df:
        model_domains = sorted(
            row.domain for row in train_df.select("domain").distinct().collect()
        )
        if len(model_domains) > 1:
            model = _fit_classifier(
                train_df.select(tokens, "domain"), model_domains, options
            )
            tokens_df = model.transform(tokens_df).withColumn(
                "learned", vector_to_array("probability")
            )
        else:
            model_domains = model_domains or domains
            tokens_df = tokens_df.withColumn(
                "learned", F.lit([1 / len(model_domains)] * len(model_domains))
            )
    posterior = [
        (
            F.col("learned")[model_domains.index(name)]
            if name in model_domains
            else F.lit(0.0)
        )
        for name in domains
    ]
    return tokens_df.select(
        *passthrough_cols,
        F.size("tokens").cast("long").alias("n_tokens"),
        F.array(*posterior).alias("posterior"),
    )


def _fit_classifier(
    train_df: DataFrame, domains: list[str], options: MixOptions
) -> PipelineModel:
    """Fit a domain classifier on token presence; the L1 penalty favours discriminative tokens."""
    label = F.array_position(F.lit(domains), F.col("domain")) - 1
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=options.hashed_features,
        binary=True,
    )
    classifier = LogisticRegression(
        family="multinomial", regParam=0.01, elasticNetParam=0.5, maxIter=20
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(
        train_df.withColumn("label", label)
    )


def _sample_labels(
    labels: DataFrame, domains: list[str], options: MixOptions
) -> DataFrame:
    """Sample the training labels. The sample size is bounded, so it is safe to broadcast."""
    valid_df = labels.select("doc_id", "domain").where(
        F.col("domain").isin(domains) & F.isnotnull("doc_id")
    )
    sort_key = F.expr(random_key(options.seed, "labels", "doc_id"))
    return F.broadcast(
        valid_df.distinct().orderBy(sort_key, "domain").limit(options.labelled_rows)
    )


def _row_key() -> Column:
    """Build a key from id and text hash so rows with null or duplicate ids are sampled normally."""
    return F.struct("doc_id", F.xxhash64("text").alias("content")).alias("key")


def _collect_sums(df: DataFrame, expressions: list[str]) -> np.ndarray:
    return np.array(
        df.selectExpr(*(f"coalesce(sum({sql}), 0D)" for sql in expressions)).first()
    )
