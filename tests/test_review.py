import pytest

from tests.builders import (
    NAN,
    collect_by_key,
    collect_column,
    scored_transactions,
    scores,
)
from txrisk.errors import MissingInputError, OptionError
from txrisk.operators import review
from txrisk.plans.dashboard import refresh_dashboard, refresh_run_dashboard
from txrisk.plans.select import FrozenRecord

VIEWS = (
    "alert_queue",
    "band_distribution",
    "review_pool",
    "workload_tradeoff",
    "pr_curve",
)


def test_risk_band_and_case_band_differ_only_at_boundaries(spark):
    scores_df = scores(spark, *((1, score) for score in (0.0, 0.495, 0.99, 1.0, NAN)))
    bands_df = review.risk_bands(scores_df)
    assert collect_column(bands_df, "risk_band") == [
        "Low",
        "Low",
        "Medium",
        "High",
        None,
    ]
    assert collect_column(bands_df, "case_band") == [
        "Low",
        "Medium",
        "High",
        "High",
        None,
    ]


def test_alert_queue_filters_by_band_and_breaks_ties_by_row_id(spark):
    scores_df = scores(
        spark, (0, 0.0), (1, 0.6), (0, 0.0), (None, 1.0), (0, 0.0), (1, NAN)
    )
    queue_df = review.alert_queue(scores_df, 0.9, ["High", "Low"], size=3)
    assert collect_column(queue_df, "row_id", "queue_rank") == [3, 0, 2]
    with pytest.raises(OptionError):
        review.alert_queue(scores_df, 0.9, ["Severe"])


def test_review_pool_falls_back_only_without_high_risk_rows(spark):
    scores_df = scores(spark, (0, 0.2), (1, 0.9), (0, 0.5))
    assert review.review_pool(scores_df, 0.5, size=2).collect() == [(1, 1, 0.9, False)]
    assert review.review_pool(scores_df, 0.9, size=2).collect() == [
        (1, 1, 0.9, True),
        (2, 2, 0.5, True),
    ]


def test_case_details_keep_missing_values_and_skip_unscored_rows(spark):
    scored_df = scored_transactions(
        spark, {"risk_score": 0.99, "amount": NAN}, {"risk_score": -1.0}
    )
    details = collect_by_key(review.case_sheets(scored_df, [0, 1, 99]), "attribute")
    assert len(details) == 20
    assert details["type"] == (
        0,
        "type",
        None,
        "CARD",
        0.99,
        "High",
        True,
        "False positive",
    )
    assert details["log_amount"][2:4] == (None, None)
    assert review.case_sheets(scored_df, []).isEmpty()


def test_dashboard_applies_custom_threshold(spark, workspace):
    scores_df = scores(spark, (1, 0.3), (0, 0.4), (0, 0.1))
    metrics = dict(refresh_dashboard(scores_df, 0.3, workspace).collect())
    assert (metrics["high_alerts"], metrics["true_positives"]) == (1, 1)
    assert [workspace.read_report(view).count() for view in VIEWS] == [1, 3, 1, 19, 4]
    with pytest.raises(OptionError):
        refresh_dashboard(scores_df, 1.0, workspace)


def test_dashboard_requires_frozen_record_but_not_scores(workspace):
    with pytest.raises(MissingInputError, match="frozen_model"):
        refresh_run_dashboard(workspace)
    FrozenRecord("chosen", "Class weighting", 0.8, "{}", seed=1).write(workspace)
    metrics = dict(refresh_run_dashboard(workspace).collect())
    assert (len(metrics), metrics["threshold"], metrics["transactions_scored"]) == (
        14,
        0.8,
        0,
    )
    assert all(workspace.read_report(view).isEmpty() for view in VIEWS)
