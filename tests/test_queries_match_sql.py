"""Check that every deterministic query matches its reference SQL, including on edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from txrisk.queries import (
    audit,
    evaluation,
    explanation,
    loading,
    preparation,
    review,
    runs,
    scoring,
    streams,
)
from txrisk.queries.sql import load_sql

QUERY_BY_STATEMENT = {
    "ingested_lines": loading.ingest_csv_deliveries,
    "delivery_schema_check": loading.delivery_schema_check,
    "stored_twins": loading.artifact_fallback_read,
    "exported_predictions": loading.export_validation_predictions,
    "audit_headline": audit.audit_raw_dataset,
    "column_profile": audit.column_profile,
    "duplicate_audit": audit.duplicate_audit,
    "class_distribution": audit.class_distribution,
    "categorical_levels": audit.categorical_levels,
    "temporal_coverage": audit.temporal_coverage,
    "amount_by_class": audit.amount_by_class,
    "log_amount_histogram": audit.log_amount_histogram,
    "typology_vs_target": audit.typology_vs_target,
    "fraud_flag_crosstab": audit.fraud_flag_crosstab,
    "proxy_score_leakage": audit.proxy_score_leakage,
    "metadata_audit": audit.metadata_audit,
    "identifier_cardinality": audit.identifier_cardinality,
    "identifier_leakage": audit.identifier_leakage,
    "cleaned_rows": preparation.clean_transactions,
    "cleaning_summary": preparation.cleaning_summary,
    "missing_value_report": preparation.missing_value_report,
    "engineered_rows": preparation.engineer_features,
    "feature_validation": preparation.feature_validation,
    "split_distribution": preparation.split_distribution,
    "split_integrity": preparation.split_integrity,
    "frozen_scores": scoring.batch_score,
    "rescored_table": scoring.rescore_upsert,
    "final_test_measures": scoring.final_test_evaluation,
    "generalisation_gap": scoring.generalisation_gap,
    "model_leaderboard": evaluation.model_leaderboard,
    "ranking_quality": evaluation.ranking_quality,
    "pr_curve": evaluation.pr_curve,
    "roc_curve": evaluation.roc_curve,
    "threshold_sweep": evaluation.threshold_sweep,
    "best_thresholds": evaluation.best_threshold,
    "candidate_ranking": evaluation.select_model_and_threshold,
    "selection_record": evaluation.selection_record,
    "builtin_importance": explanation.builtin_importance,
    "tree_shapley_values": explanation.tree_shapley_values,
    "linear_shapley_values": explanation.linear_shapley_values,
    "shapley_global_importance": explanation.shapley_global_importance,
    "local_explanations": explanation.local_explanations,
    "explained_alerts": explanation.explained_alerts,
    "top_alert_reasons": explanation.case_explanation,
    "dashboard_headline": review.dashboard_refresh,
    "risk_bands": review.risk_bands,
    "band_distribution": review.band_distribution,
    "alert_queue": review.alert_queue,
    "review_pool": review.review_pool,
    "case_sheets": review.case_lookup,
    "confusion_matrix": review.confusion_matrix,
    "classification_report": review.classification_report,
    "review_workload": review.review_workload,
    "threshold_comparison": review.compare_thresholds,
    "workload_tradeoff": review.workload_tradeoff,
    "positive_concentration": review.positive_concentration,
    "segment_performance": review.segment_performance,
    "typology_detection": review.typology_detection,
    "delivery_tally": streams.stream_delivery_ingest,
    "deployed_alerts": streams.stream_score_alerts,
    "daily_alerts": streams.stream_daily_alerts,
    "live_alert_queue": streams.stream_alert_queue,
    "stored_artifacts": runs.resume_from_step,
}


@pytest.fixture(scope="module")
def results(request, spark, odd_data):
    """Submit the selected queries concurrently up front, since they are latency-bound on small tables."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(QUERY_BY_STATEMENT[name], spark, odd_data)
            for name in selected_names
        }


@pytest.mark.parametrize("name", QUERY_BY_STATEMENT)
def test_query_matches_reference_sql(results, odd_data, name):
    assert_matches_sql(results[name].result(), odd_data, load_sql(name))
