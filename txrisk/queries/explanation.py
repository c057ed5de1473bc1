"""Global and per-transaction explanations of the frozen models."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import ROW_ID
from txrisk.explain import importance, permutation, reasons
from txrisk.explain.attributions import Explainer
from txrisk.frames import union_all
from txrisk.functions.sql import literal
from txrisk.models.frozen import LINEAR, ModelTables
from txrisk.models.scoring import score
from txrisk.operators.features import engineer_features
from txrisk.plans.explain import explain_model, publish_alert_explanations
from txrisk.plans.score import prepare_scoring_rows
from txrisk.queries.inputs import (
    DEPLOYED_MODEL,
    LINEAR_MODEL,
    frozen_model,
    raw_transactions,
    load_split_features,
    load_split_inputs,
)
from txrisk.runtime import spread
from txrisk.sources.workspace import Workspace


def explain_frozen_model(
    spark: SparkSession, data_dir: str, model_name: str = DEPLOYED_MODEL
) -> DataFrame:
    """Compute feature importance on the test split with three methods and compare the rankings."""
    model_tables = ModelTables.read(spark, data_dir)
    workspace = Workspace.scratch(spark, "explain")
    test_df = engineer_features(load_split_inputs(spark, data_dir, "test"))
    return explain_model(model_tables, model_name, test_df, workspace)


def top_features(
    spark: SparkSession, data_dir: str, model_name: str = DEPLOYED_MODEL
) -> DataFrame:
    """Return a model's top 12 features for each of the three importance methods."""
    return importance.top_features(explain_frozen_model(spark, data_dir, model_name))


def builtin_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frozen model's built-in importance per encoded feature and source column."""
    return importance.builtin_importance(ModelTables.read(spark, data_dir))


def permutation_importance(
    spark: SparkSession, data_dir: str, model_name: str = DEPLOYED_MODEL
) -> DataFrame:
    """Measure the drop in average precision on the test split when each feature is permuted."""
    model = frozen_model(spark, data_dir, model_name)
    return permutation.permutation_importance(
        load_split_features(spark, data_dir, "test"), model
    )


def tree_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values per test row and encoded feature for each frozen tree model."""
    test_df = _load_test_features(spark, data_dir)
    return union_all(
        Explainer.of(model, test_df)
        .attributions(test_df)
        .selectExpr(f"{literal(model.name)} AS model_name", "*")
        .drop("feature_group")
        for model in ModelTables.read(spark, data_dir).load_all()
        if model.kind != LINEAR
    )


def linear_shapley_values(
    spark: SparkSession, data_dir: str, model_name: str = LINEAR_MODEL
) -> DataFrame:
    """Compute the linear model's Shapley values per test row, with the test mean as baseline."""
    test_df = load_split_features(spark, data_dir, "test")
    return Explainer.of(
        frozen_model(spark, data_dir, model_name), test_df
    ).attributions(test_df)


def shapley_global_importance(
    spark: SparkSession, data_dir: str, model_name: str = DEPLOYED_MODEL
) -> DataFrame:
    """Rank a model's features by mean absolute Shapley value on the test split."""
    test_df = _load_test_features(spark, data_dir)
    return Explainer.of(
        frozen_model(spark, data_dir, model_name), test_df
    ).global_importance(test_df)


def local_explanations(
    spark: SparkSession, data_dir: str, model_name: str = DEPLOYED_MODEL
) -> DataFrame:
    """Explain the test split's top-scoring true positives, false positives and false negatives."""
    model = frozen_model(spark, data_dir, model_name)
    test_df = engineer_features(load_split_inputs(spark, data_dir, "test"))
    return reasons.local_explanations(
        score(test_df, model), Explainer.of(model, test_df)
    )


def explained_alerts(
    spark: SparkSession, data_dir: str, model_name: str = DEPLOYED_MODEL
) -> DataFrame:
    """Score all transactions and write the top five reasons for each alert."""
    model = frozen_model(spark, data_dir, model_name)
    workspace = Workspace.scratch(spark, "alerts")
    scoring_df = prepare_scoring_rows(raw_transactions(spark, data_dir))
    return publish_alert_explanations(scoring_df, model, workspace)


def case_explanation(
    spark: SparkSession, data_dir: str, row_id: int | None = None
) -> DataFrame:
    """Return the reasons and feature values for one transaction, by default the top-scoring one."""
    scoring_df = prepare_scoring_rows(raw_transactions(spark, data_dir))
    return reasons.case_explanation(
        scoring_df, Explainer.of(frozen_model(spark, data_dir), scoring_df), row_id
    )


def _load_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineer_features(spread(load_split_inputs(spark, data_dir, "test"), ROW_ID))
