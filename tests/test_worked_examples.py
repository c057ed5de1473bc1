"""Report tests on small synthetic datasets with hand-computed expected values."""

import pytest

from tests.builders import INF, NAN, collect_by_key, scored_transactions, transactions
from txrisk.columns import LABEL
from txrisk.explain.attributions import Explainer
from txrisk.frames import create_local_df
from txrisk.models.frozen import FEATURE_SCHEMA, MODEL_SCHEMA, NODE_SCHEMA, ModelTables
from txrisk.operators import cleaning, features, leakage, profiling, segments, splits


def make_raw_transactions(spark, columns, *rows):
    return transactions(spark, *(dict(zip(columns, row, strict=True)) for row in rows))


def make_scored_transactions(spark, columns, *rows):
    return scored_transactions(
        spark, *(dict(zip(columns, row, strict=True)) for row in rows)
    )


def make_model_tables(spark, kind, nodes=()):
    """Build tables for a model with two features: scaled ``amount`` and one-hot ``type`` = CARD.

    A missing ``amount`` is imputed with 20, and the scaling is ``(amount - 10) / 5``.
    """
    feature_rows = [
        ("m", 0, "amount", "amount", "", 20.0, 10.0, 5.0, 3.0),
        ("m", 1, "type_CARD", "type", "CARD", 0.0, 0.0, 1.0, -2.0),
    ]
    return ModelTables(
        create_local_df(
            spark, [("m", kind, 0.5, 1.0, "", "{}", None, False)], MODEL_SCHEMA
        ),
        create_local_df(spark, feature_rows, FEATURE_SCHEMA),
        create_local_df(spark, nodes, NODE_SCHEMA),
    )


def test_categorical_levels_break_ties_by_name_and_count_nulls_only_in_total(spark):
    df = make_raw_transactions(
        spark,
        ["type", LABEL],
        ("b", 1),
        ("b", 0),
        ("b", 0),
        ("a", None),
        ("B", 0),
        (None, 1),
    )
    assert set(profiling.categorical_levels(df, ["type"]).collect()) == {
        ("type", "b", 3, 50.0, 0.333333, 1, 2),
        ("type", "B", 1, 16.6667, 0.0, 2, 1),
        ("type", "a", 1, 16.6667, None, 3, 3),
    }


def test_positive_rate_by_group_counts_only_labelled_rows(spark):
    df = make_raw_transactions(
        spark,
        ["laundering_typology", LABEL],
        ("x", 1),
        ("x", 0),
        ("x", None),
        ("y", 2),
        (None, 1),
    )
    assert set(leakage.positive_rate_by_group(df, "laundering_typology").collect()) == {
        ("x", 2, 1, 0.5),
        ("y", 0, 0, None),
    }


def test_label_crosstab_fills_empty_cells_with_zero(spark):
    df = make_raw_transactions(
        spark, ["isFraud", LABEL], (0, 0), (0, 0), (0, 1), (1, 1), (None, 1), (2, None)
    )
    assert set(leakage.label_crosstab(df, "isFraud").collect()) == {
        (0, 2, 1),
        (1, 0, 1),
    }


def test_infinite_proxy_score_is_excluded_from_missing_count_and_mean(spark):
    df = make_raw_transactions(
        spark,
        ["fraud_probability", LABEL],
        (0.25, 0),
        (0.75, 0),
        (INF, 0),
        (NAN, 1),
        (None, 1),
        (9.0, None),
    )
    assert leakage.proxy_score_leakage(df, "fraud_probability").first() == (
        2,
        33.3333,
        0.5,
        None,
    )


def test_text_column_audit_counts_characters_and_truncates_mean_length(spark):
    df = make_raw_transactions(
        spark, ["metadata"], ("layering 💸",), ("LAYERING!!",), ("",), (None,)
    )
    assert leakage.text_column_audit(df).first() == (4, 3, 6, 10, 0, 1, False, True)


def test_identifier_leakage_counts_origin_and_destination_separately(spark):
    df = make_raw_transactions(
        spark,
        ["nameOrig", "nameDest", LABEL],
        ("A", "A", 1),
        ("A", None, 0),
        ("B", "A", None),
    )
    assert set(leakage.identifier_leakage(df).collect()) == {
        ("nameOrig", "A", 2, 1, 0.5),
        ("nameDest", "A", 1, 1, 1.0),
    }


def test_missing_value_report_counts_null_and_nan_in_labelled_rows(spark):
    df = make_raw_transactions(
        spark,
        ["amount", "type", LABEL],
        (NAN, "", 0),
        (None, None, 1),
        (INF, "a", 0),
        (None, None, None),
    )
    report = collect_by_key(cleaning.missing_value_report(df), "column_name")
    assert [report[name][1:] for name in ("amount", "type", "hour")] == [
        (2, "median_imputation"),
        (1, "one_hot"),
        (0, "median_imputation"),
    ]


def test_infinite_input_produces_missing_rather_than_infinite_features(spark):
    df = make_raw_transactions(
        spark, ["amount", "oldbalanceOrg"], (INF, 100.0), (None, 0.0), (5.0, 100.0)
    )
    report = collect_by_key(
        features.feature_validation(features.engineer_features(df)),
        "engineered_feature",
    )
    assert report["log_amount"][1:] == (3, 2, 66.666667, 0)
    assert report["amount_to_oldbalance_ratio"][1:] == (3, 1, 33.333333, 0)


def test_split_distribution_includes_empty_split_with_null_rate(spark):
    df = create_local_df(
        spark,
        [("train", 1), ("train", 0), ("train", 0), *[("test", 0)] * 4],
        "split string, true_label tinyint",
    )
    assert splits.split_distribution(df).collect() == [
        ("train", 3, 42.8571, 2, 1, 33.333333),
        ("validation", 0, 0.0, 0, 0, None),
        ("test", 4, 57.1429, 4, 0, 0.0),
    ]


def test_positive_concentration_skips_invalid_scores_and_limits_only_categories(spark):
    columns = ["type", "category", "true_label", "risk_score"]
    df = make_scored_transactions(
        spark,
        columns,
        ("t", "b", 1, 0.1),
        ("t", "a", 1, 0.1),
        ("t", "a", None, 0.1),
        ("u", None, 0, 0.1),
        ("u", "b", 1, -1.0),
    )
    assert set(segments.positive_concentration(df, top_categories=1).collect()) == {
        ("type", "t", 3, 2, 200 / 3, 1),
        ("type", "u", 1, 0, 0.0, 2),
        ("category", "a", 2, 1, 50.0, 1),
    }


def test_segment_performance_handles_tied_scores_and_null_level(spark):
    columns = ["type", "true_label", "risk_score"]
    df = make_scored_transactions(
        spark,
        columns,
        ("a", 1, 0.9),
        ("a", 1, 0.5),
        ("a", 0, 0.5),
        ("a", 0, 0.1),
        ("a", None, 0.9),
        (None, 0, 0.7),
    )
    report = collect_by_key(
        segments.segment_performance(df, 0.5, ["type"]), "level_text"
    )
    metrics = (
        "row_count",
        "precision",
        "recall",
        "f1_score",
        "pr_auc_average_precision",
        "roc_auc",
    )
    assert [report["a"][name] for name in metrics] == pytest.approx(
        [4, 2 / 3, 1, 0.8, 5 / 6, 7 / 8]
    )
    assert [report["nan"][name] for name in metrics] == [1, 0, 0, 0, 0, None]


def test_typology_detection_defaults_to_unknown_and_uses_inclusive_threshold(spark):
    scored_df = make_scored_transactions(
        spark,
        ["true_label", "risk_score"],
        (1, 0.5),
        (1, 0.25),
        (0, 0.9),
        (1, NAN),
        (1, 1.0),
        (1, 0.0),
    )
    typologies_df = make_raw_transactions(
        spark, ["laundering_typology"], *[("layering",)] * 4, (None,)
    )
    assert set(
        segments.typology_detection(scored_df, typologies_df, 0.5).collect()
    ) == {
        ("layering", 2, 1, 1, 0.5, 0.375),
        ("unknown", 2, 1, 1, 0.5, 0.5),
    }


def test_linear_attributions_equal_coefficients_times_centered_features(spark):
    # The rows encode as (0, 1) and (2, 0), so the mean is (1, 0.5).
    df = make_raw_transactions(spark, ["amount", "type"], (10.0, "CARD"), (None, None))
    explainer = Explainer.of(make_model_tables(spark, "linear").load("m"), df)
    assert set(explainer.attributions(df).drop("feature_group").collect()) == {
        (0, "amount", -3.0, 3.0),
        (0, "type_CARD", -1.0, 3.0),
        (1, "amount", 3.0, 3.0),
        (1, "type_CARD", 1.0, 3.0),
    }
