"""Look up a single transaction in the latest scores or the test predictions for analyst review."""

from pyspark.sql import DataFrame

from txrisk.columns import INPUT_COLUMNS, ROW_ID
from txrisk.explain.attributions import Explainer
from txrisk.explain.reasons import case_explanation
from txrisk.models.frozen import FrozenModel
from txrisk.operators.features import engineer_features
from txrisk.operators.review import case_sheets
from txrisk.plans.evaluate import TEST_PREDICTIONS
from txrisk.plans.score import SCORED_RECORDS
from txrisk.sources.tables import detect_table_format
from txrisk.sources.workspace import Workspace

CASE_TABLES = (SCORED_RECORDS, TEST_PREDICTIONS)


def look_up_case_explanation(
    workspace: Workspace, model: FrozenModel, row_id: int, table: str | None = None
) -> DataFrame:
    """Explain one stored row, whether or not it raised an alert; see :func:`case_explanation`."""
    features_df = engineer_features(
        _read_scored_table(workspace, table).select(ROW_ID, *INPUT_COLUMNS)
    )
    return case_explanation(features_df, Explainer.of(model, features_df), row_id)


def look_up_case_details(
    workspace: Workspace, model: FrozenModel, row_id: int, table: str | None = None
) -> DataFrame:
    """Return the features, score, risk band and outcome of one stored row."""
    return case_sheets(_read_scored_table(workspace, table), [row_id], model.threshold)


def _read_scored_table(workspace: Workspace, table: str | None) -> DataFrame:
    has_new_scores = detect_table_format(
        workspace.spark, workspace.table_folder, SCORED_RECORDS
    )
    return workspace.read_table(
        table or (SCORED_RECORDS if has_new_scores else TEST_PREDICTIONS)
    )
