"""Check the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest

from txrisk.explain.attributions import Explainer
from txrisk.explain.reasons import explain_alerts
from txrisk.models.scoring import score
from txrisk.operators.cleaning import clean
from txrisk.plans.score import prepare_scoring_rows
from txrisk.queries import audit, evaluation, explanation, review
from txrisk.queries.inputs import frozen_model, raw_transactions


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_cleaning_shuffles_once_with_partial_aggregation_and_prunes_metadata(
    spark, tiny_data, plan_of
):
    plan = plan_of(clean(raw_transactions(spark, tiny_data)))
    assert plan.count("Exchange") == 1 and "partial_min" in plan
    assert "metadata" not in plan


def test_scoring_runs_in_jvm_and_is_not_inlined_into_filter(spark, tiny_data, plan_of):
    scored_df = score(
        prepare_scoring_rows(raw_transactions(spark, tiny_data)),
        frozen_model(spark, tiny_data),
    )
    plan = plan_of(scored_df)
    filtered_plan = plan_of(scored_df.where("risk_score > 0.5"))
    assert "Python" not in plan and "Exchange" not in plan
    assert len(filtered_plan) < 1.1 * len(plan)


def test_explanation_udf_runs_once_after_alert_filter(spark, tiny_data, plan_of):
    df = prepare_scoring_rows(raw_transactions(spark, tiny_data))
    model = frozen_model(spark, tiny_data)
    plan = plan_of(explain_alerts(score(df, model), Explainer.of(model, df)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert re.search(r"ArrowEvalPython.*Filter [^\n]*risk_score", plan, re.DOTALL)


@pytest.mark.parametrize("query", [evaluation.roc_curve, review.compare_thresholds])
def test_running_total_windows_are_partitioned_by_chunk(
    spark, tiny_data, plan_of, query
):
    plan = plan_of(query(spark, tiny_data))
    window_lines = [
        line for line in plan.splitlines() if "Window [" in line and "running_" in line
    ]
    assert window_lines and all(
        "windowspecdefinition(_chunk" in line for line in window_lines
    )


def test_alert_queue_uses_top_k_with_filter_pushdown(spark, tiny_data, plan_of):
    plan = plan_of(review.alert_queue(spark, tiny_data), "formatted")
    assert (
        "TakeOrderedAndProject" in plan
        and "GreaterThanOrEqual(risk_score,0.99)" in plan
    )


def test_local_explanations_apply_group_limit_before_shuffle(spark, tiny_data, plan_of):
    plan = plan_of(explanation.local_explanations(spark, tiny_data))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [audit.log_amount_histogram, evaluation.threshold_sweep, review.workload_tradeoff],
)
def test_grid_queries_avoid_cross_joins(spark, tiny_data, plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query(spark, tiny_data)))
