from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import make_documents, get_physical_plan, random_text
from txrisk.errors import OptionError
from txrisk.frames import create_local_df
from txrisk.llm import queries
from txrisk.llm.mixing import (
    MixOptions,
    fit_sampling_rates,
    resample_documents,
    plan_mixture,
)

# Vocabularies for two synthetic domains.
SYLLABLES = {"news": "ta ra na".split(), "code": "if var end".split()}
TARGETS = {"news": 1, "code": 3}


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, domain string")


def fitted(spark, weights, options):
    """Fit sampling rates to 300 random posteriors; return token counts, posteriors and rates."""
    rng = np.random.default_rng(5)
    rows = zip(
        rng.integers(1, 500, 300).tolist(),
        rng.dirichlet([0.9, 0.3, 0.2], 300).tolist(),
        strict=True,
    )
    posteriors_df = create_local_df(
        spark, rows, "n_tokens bigint, posterior array<double>"
    )
    return map(
        np.array,
        zip(
            *fit_sampling_rates(posteriors_df, weights, options).collect(), strict=True
        ),
    )


def test_rates_match_minimum_norm_solution_when_bounds_are_inactive(spark):
    weights = np.array([0.55, 0.25, 0.2])
    tokens, posteriors, rates = fitted(spark, weights, MixOptions())
    residual = weights * tokens.sum() - tokens @ posteriors
    rate_delta = np.linalg.lstsq(posteriors.T * np.sqrt(tokens), residual, rcond=None)[
        0
    ] / np.sqrt(tokens)
    assert rates == pytest.approx(1 + rate_delta)


def test_rates_respect_bounds_and_meet_targets(spark):
    weights = np.array([0.25, 0.15, 0.6])
    tokens, posteriors, rates = fitted(
        spark, weights, MixOptions(epochs=0.5, max_rate=4)
    )
    assert rates.min() == 0 and rates.max() == 4
    assert (rates * tokens) @ posteriors / tokens.sum() == pytest.approx(
        0.5 * weights, abs=1e-4
    )


def test_rates_minimize_error_when_targets_are_infeasible(spark):
    posteriors_df = create_local_df(
        spark,
        [(900, [1.0, 0.0]), (100, [0.0, 1.0])],
        "n_tokens bigint, posterior array<double>",
    )
    rates = {
        row.n_tokens: row.rate
        for row in fit_sampling_rates(
            posteriors_df, [1, 9], MixOptions(max_rate=2)
        ).collect()
    }
    assert rates == pytest.approx({900: 1 / 9, 100: 2})


def test_query_meets_target_token_shares_in_expectation(spark, small_data):
    plan = queries.domain_mixture(spark, small_data).toPandas()
    for domain, weight in queries.DOMAIN_TARGETS.items():
        share = (
            plan.rate * plan.n_tokens * plan[f"p_{domain}"]
        ).sum() / plan.n_tokens.sum()
        assert share == pytest.approx(weight, abs=1e-4)
    assert (
        plan.doc_id.is_unique
        and (plan.rate >= 0).all()
        and ((plan.copies - plan.rate).abs() < 1).all()
    )


def test_classifier_predicts_domain_of_held_out_documents(spark, small_data):
    labels = queries.read_domain_labels(spark, small_data)
    docs = queries.read_documents(spark, small_data)
    plan = plan_mixture(docs, labels.where("doc_id % 4 > 0"), queries.DOMAIN_TARGETS)
    held_out = plan.join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    is_correct = [
        list(queries.DOMAIN_TARGETS)[np.argmax(row.posterior)] == row.domain
        for row in held_out
    ]
    assert np.mean(is_correct) > max(
        0.85, np.mean([row.domain == "prose" for row in held_out]) + 0.05
    )


def test_resampling_follows_plan_and_handles_edge_cases(spark):
    domains = {n: "code" if n % 4 == 0 else "news" for n in range(120)}
    rows = [(n, random_text(n, 50, SYLLABLES[domain])) for n, domain in domains.items()]
    rows += [
        (200, None),
        (201, ""),
        (None, rows[0][1]),
        rows[4],
        (202, random_text(1, 20_000, SYLLABLES["code"])),
    ]
    labels = make_labels(
        spark,
        [
            *list(domains.items())[:60],
            (None, "news"),
            (61, None),
            (62, "other"),
            (999, "code"),
        ],
    )
    docs = make_documents(spark, rows)
    plan = plan_mixture(docs, labels, TARGETS).collect()
    assert len(plan) == len(rows)
    assert {
        (row.n_tokens, row.rate, row.copies) for row in plan if row.doc_id in (200, 201)
    } == {(0, 0, 0)}
    assert all(
        (row.posterior[1] > 0.5) == (domains[row.doc_id] == "code")
        for row in plan
        if row.doc_id in domains
    )

    resampled_df = resample_documents(docs, labels, TARGETS)
    assert set(resampled_df.columns) == {*docs.columns, "copy_no"}
    assert "Exchange" not in get_physical_plan(resampled_df)
    assert Counter(row.doc_id for row in resampled_df.collect()) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


@pytest.mark.parametrize(
    "labelled", [[], [(1, "news")]], ids=["no labels", "one domain"]
)
def test_rates_are_uniform_with_fewer_than_two_labelled_domains(spark, labelled):
    docs = make_documents(spark, [(1, "some words"), (2, "other words here")])
    assert [
        row.rate
        for row in plan_mixture(docs, make_labels(spark, labelled), TARGETS).collect()
    ] == [
        1,
        1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        resample_documents(
            make_documents(spark, []), make_labels(spark, [(1, "news")]), TARGETS
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "targets", [{}, {"news": 0}, {"news": -1, "code": 2}, {"news": float("nan")}]
)
def test_rejects_invalid_targets(spark, targets):
    with pytest.raises(OptionError):
        plan_mixture(make_documents(spark, []), make_labels(spark, []), targets)
