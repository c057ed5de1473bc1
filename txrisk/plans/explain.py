"""Global feature importance and per-alert explanations for a frozen model."""

from functools import partial

from pyspark.sql import DataFrame

from txrisk.columns import ROW_ID
from txrisk.explain import importance, reasons
from txrisk.explain.attributions import Explainer
from txrisk.explain.permutation import permutation_importance
from txrisk.functions.randomness import DEFAULT_SEED
from txrisk.models.frozen import FrozenModel, ModelTables
from txrisk.models.scoring import score
from txrisk.operators.features import FEATURES
from txrisk.runtime import materialize, spread
from txrisk.sources.workspace import Workspace

ALERT_EXPLANATIONS = "alert_explanations"


def explain_model(
    tables: ModelTables,
    model_name: str,
    test_df: DataFrame,
    workspace: Workspace,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare built-in, Shapley and permutation feature importance on the full test split."""
    model = tables.load(model_name)
    features_df = materialize(
        spread(test_df.select(ROW_ID, *FEATURES, "true_label"), ROW_ID)
    )
    explainer = Explainer.of(model, features_df)
    reports = workspace.write_reports(
        permutation_importance=partial(
            permutation_importance, features_df, model, seed=seed
        ),
        builtin_importance_encoded=partial(
            importance.builtin_importance, tables.only(model_name)
        ),
        shapley_importance_encoded=partial(explainer.global_importance, features_df),
        local_explanations=lambda: reasons.local_explanations(
            score(features_df, model), explainer
        ),
    )
    builtin_df = importance.grouped_builtin_importance(
        reports["builtin_importance_encoded"]
    )
    shapley_df = importance.grouped_shapley_importance(
        reports["shapley_importance_encoded"]
    )
    agreement_df = importance.method_agreement(
        builtin_df, shapley_df, reports["permutation_importance"]
    )
    return workspace.write_reports(
        builtin_importance_grouped=builtin_df,
        shapley_importance_grouped=shapley_df,
        method_agreement=agreement_df,
        top_features=importance.top_features(agreement_df),
    )["method_agreement"]


def publish_alert_explanations(
    features_df: DataFrame, model: FrozenModel, workspace: Workspace
) -> DataFrame:
    """Score ``features_df``, then overwrite and return the alert explanations table.

    Files are sorted by ID so that point lookups can skip most of them using min/max statistics.
    """
    explanations_df = reasons.explain_alerts(
        score(features_df, model), Explainer.of(model, features_df)
    )
    return workspace.write_table(
        ALERT_EXPLANATIONS, explanations_df.sortWithinPartitions(ROW_ID)
    )
