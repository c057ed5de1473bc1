import pytest

from tests.builders import NAN, collect_by_key, collect_column, scores
from txrisk.frames import with_sql_columns, create_local_df
from txrisk.operators import confusion
from txrisk.operators.approximate import approx_ranking_quality
from txrisk.operators.ranking import rank_scores
from txrisk.operators.selection import generalisation_gap
from txrisk.operators.thresholds import (
    best_thresholds,
    compare_thresholds,
    threshold_sweep,
)
from txrisk.plans.select import FROZEN_RECORD, select_model
from txrisk.plans.train import export_predictions
from txrisk.queries import evaluation

VALIDATION_SCHEMA = (
    "model_name string, row_id bigint, true_label tinyint, predicted_probability double"
)
CANDIDATES_SCHEMA = "model_name string, candidate_order bigint, imbalance_strategy string, best_params string"


@pytest.mark.parametrize(
    ("pairs", "average_precision", "roc_auc"),
    [
        (
            [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (1, NAN), (None, 0.9), (0, -1.0)],
            5 / 6,
            0.75,
        ),
        ([(0, 0.3), (0, 0.3), (0, 0.3), (1, 0.3)], 0.25, 0.5),
        ([(0, 0.0), (1, -0.0)], 0.5, 0.5),
        ([(0, 0.1), (0, 0.9)], 0.0, None),
        ([(1, 0.1), (1, 0.9)], 1.0, None),
        ([], 0.0, None),
    ],
)
def test_average_precision_and_roc_auc(spark, pairs, average_precision, roc_auc):
    auc_metrics = rank_scores(scores(spark, *pairs)).areas().first()
    assert auc_metrics[2:] == pytest.approx((average_precision, roc_auc))


def test_sweep_thresholds_are_inclusive(spark):
    scores_df = scores(spark, *((1, i / 100) for i in range(101)))
    sweep_df = threshold_sweep(rank_scores(scores_df))
    assert collect_column(sweep_df, "true_positives", "threshold") == list(
        range(100, 1, -1)
    )


def test_best_threshold_tie_selects_lowest(spark):
    sweep_df = threshold_sweep(rank_scores(scores(spark, (0, 0.2), (1, 0.6))))
    assert best_thresholds(sweep_df).first().threshold == 0.21


def test_comparison_keeps_both_rows_when_threshold_equals_default(spark):
    rows = compare_thresholds(rank_scores(scores(spark, (1, 0.6))), 0.5).collect()
    assert sorted(row.threshold_source for row in rows) == [
        "Default 0.50",
        "Optimised 0.50",
    ]


def test_roc_curve_drops_only_redundant_points(spark):
    labels = [1, 1, 1, 0, 0, 0, 1]
    ranking = rank_scores(
        scores(spark, *((label, 1 - i / 10) for i, label in enumerate(labels)))
    )
    points = sorted(row[:2] for row in ranking.roc_curve().collect())
    assert points == [(0, 0), (1, 0), (3, 0), (3, 3), (4, 3)]
    assert ranking.roc_curve(drop_redundant=False).count() == 8


def test_reports_are_derived_from_confusion_counts(spark):
    schema = "true_positives long, false_positives long, false_negatives long, true_negatives long"
    counts_df = create_local_df(spark, [(235, 7, 27, 163_257)], schema)
    report = collect_by_key(confusion.classification_report(counts_df), "class_name")
    assert report["Laundering (1)"][1:] == pytest.approx(
        (0.971074, 0.896947, 0.932540, 262)
    )
    assert report["macro avg"].f1_score == pytest.approx(0.966218)
    assert report["weighted avg"].f1_score == pytest.approx(0.999788)
    assert report["accuracy"][1:] == pytest.approx((0.999792,) * 4)
    workload = confusion.review_workload(counts_df).first()
    assert workload == (163_526, 262, 242, 0.148, 14.8, 235, 7, 27, 0.971074)


def test_outcome_counts_omit_zero_counts(spark):
    counts_df = confusion.confusion_counts(
        scores(spark, (1, 0.5), (0, 0.1), (0, 0.2)), 0.5
    )
    assert sorted(confusion.outcome_counts(counts_df).collect()) == [
        ("True negative", 2, 1),
        ("True positive", 1, 2),
    ]


def test_generalisation_gap_equal_to_tolerance_is_inconsistent(spark):
    schema = """split string, precision double, recall double, f1_score double,
                pr_auc_average_precision double"""
    rows = [
        ("validation", 0.9, 0.9, 0.916, 0.5),
        ("test", 0.95, 0.850001, 0.93254, 0.4),
    ]
    gaps = collect_by_key(
        generalisation_gap(create_local_df(spark, rows, schema)), "metric"
    )
    assert {metric: row[3:] for metric, row in gaps.items()} == {
        "Precision": (0.05, False),
        "Recall": (-0.049999, True),
        "F1-score": (0.01654, True),
        "PR-AUC": (-0.1, False),
    }


def test_model_selection_breaks_ties_by_training_order(spark, workspace):
    good_scores = [(0, 0, 0.2), (1, 1, 0.7)]
    poor_scores = [(0, 0, 0.7), (1, 1, 0.2)]
    scores_by_model = {
        "late": good_scores,
        "early": good_scores,
        "poor": poor_scores,
        "unlisted": good_scores,
    }
    validation_rows = [
        (name, *row) for name, rows in scores_by_model.items() for row in rows
    ]
    candidate_rows = [
        ("poor", 0, "s", "{}"),
        ("late", 2, "s", "{}"),
        ("early", 1, "weights", None),
    ]
    ranked_df = select_model(
        create_local_df(spark, validation_rows, VALIDATION_SCHEMA),
        create_local_df(spark, candidate_rows, CANDIDATES_SCHEMA),
        workspace,
    )
    assert {
        row.model_name: (row.rank_pr_auc, row.selected) for row in ranked_df.collect()
    } == {
        "early": (1, True),
        "late": (1, False),
        "poor": (3, False),
    }
    record = workspace.read_record(FROZEN_RECORD)
    assert (record["selected_model"], record["selected_threshold"]) == ("early", 0.21)
    assert (record["tuned_hyperparameters"], record["seed"]) == ("{}", 42)
    expected_counts = {
        "selected_threshold_sweep": 99,
        "selected_pr_curve": 3,
        "selected_roc_curve": 3,
    }
    assert {
        name: workspace.read_report(name).count() for name in expected_counts
    } == expected_counts


def test_export_overwrites_previous_predictions(spark, workspace):
    export_predictions(
        create_local_df(spark, [("old", 1, 0, 0.1)], VALIDATION_SCHEMA), workspace
    )
    rows = [("007", 1, None, 0.1 + 0.2), ("", 1, 1, 1.5), ("a/b", 2, 1, 0.5)]
    exported_df = export_predictions(
        create_local_df(spark, rows, VALIDATION_SCHEMA), workspace
    )
    assert sorted(exported_df.collect()) == [
        ("", 1, 1, None, None),
        ("007", 1, None, 0, 0.1 + 0.2),
        ("a/b", 2, 1, 1, 0.5),
    ]


def test_approx_auc_metrics_are_within_error_bounds(spark, small_data):
    exact = collect_by_key(evaluation.ranking_quality(spark, small_data), "model_name")
    estimates = collect_by_key(
        evaluation.approx_ranking_quality(spark, small_data), "model_name"
    )
    assert estimates.keys() == exact.keys()
    for name, (
        _,
        row_count,
        positive_count,
        average_precision,
        roc_auc,
    ) in estimates.items():
        assert (row_count, positive_count) == exact[name][1:3]
        assert average_precision == pytest.approx(
            exact[name].pr_auc_average_precision, abs=0.01
        )
        assert roc_auc == pytest.approx(exact[name].roc_auc, abs=0.002)


def test_scores_closer_than_bin_width_are_ranked_exactly(spark):
    close_scores_df = scores(
        spark, *((int(i > 80), 0.3 + i * 1e-12) for i in range(100))
    )
    (auc_metrics,) = approx_ranking_quality(
        with_sql_columns(close_scores_df, model_name="'m'")
    ).collect()
    assert auc_metrics == ("m", 100, 19, 1.0, 1.0)
