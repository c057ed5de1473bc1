"""Invariant checks for queries whose output depends on random sampling or model fitting."""

import numpy as np
import pytest
from tests.comparison import average_precision, connect_duckdb
from txrisk.queries import explanation, preparation
from txrisk.queries.sql import load_sql


def run_reference_sql(data_dir, name):
    return connect_duckdb(data_dir).sql(load_sql(name)).df()


def compute_average_precision(scored_pdf):
    return average_precision(
        scored_pdf.true_label.to_numpy(), scored_pdf.risk_score.to_numpy()
    )


def test_split_covers_all_cleaned_rows_with_expected_counts(spark, odd_data):
    splits_pdf = preparation.split_dataset(spark, odd_data).toPandas()
    assert sorted(splits_pdf.row_id) == sorted(
        run_reference_sql(odd_data, "cleaned_rows").row_id
    )
    expected = run_reference_sql(odd_data, "stored_artifacts").set_index("artifact")
    for split, labels in splits_pdf.groupby("split").isMoneyLaundering:
        assert (len(labels), labels.sum()) == (
            expected.row_count[split],
            expected.positives[split],
        )


def test_standard_samples_have_exact_sizes_and_keep_all_positives(spark, small_data):
    splits_pdf = run_reference_sql(small_data, "split_rows")
    samples_pdf = preparation.keep_positives_sample(spark, small_data).toPandas()
    for name, split, size, _ in preparation.SAMPLE_SPECS:
        sample = samples_pdf[samples_pdf.sample_name == name]
        assert sorted(sample.row_id) == sorted(
            splits_pdf.row_id[splits_pdf.split == split]
        )
        assert sample.kept[sample.true_label == 1].all() and sample.kept.sum() == min(
            size, len(sample)
        )


def test_top_features_match_each_importance_method(spark, odd_data):
    actual = (
        explanation.top_features(spark, odd_data).toPandas().sort_values("feature_rank")
    )
    builtin_pdf = run_reference_sql(odd_data, "builtin_importance").query(
        "model_name == 'boosted_v3'"
    )
    shapley_pdf = run_reference_sql(odd_data, "shapley_global_importance")
    permutation_pdf = explanation.permutation_importance(spark, odd_data).toPandas()
    importances_by_method = {
        "builtin": (builtin_pdf.feature_group, builtin_pdf.group_percent),
        "shap": (shapley_pdf.feature_group, shapley_pdf.contribution_percent),
        "permutation": (
            permutation_pdf.feature,
            permutation_pdf.permutation_importance_mean,
        ),
    }
    for method, (groups, importances) in importances_by_method.items():
        expected = sorted(set(zip(-importances, groups, strict=True)))[:12]
        assert list(actual.feature_group[actual.method == method]) == [
            name for _, name in expected
        ]
