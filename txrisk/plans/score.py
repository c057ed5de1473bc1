"""Score transactions with frozen models and maintain the published scores table."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from txrisk.columns import INPUT_COLUMNS, LABEL, ROW_ID
from txrisk.frames import with_sql_columns, nan_to_null, require_columns
from txrisk.functions.decisions import outcome, predicted_label, queue_band
from txrisk.functions.sql import literal, to_aliased_columns
from txrisk.models.frozen import FrozenModel
from txrisk.models.scoring import score, score_all
from txrisk.operators.features import engineer_features
from txrisk.operators.ordering import add_sorted_positions
from txrisk.operators.review import alert_queue, validate_bands
from txrisk.runtime import materialize
from txrisk.sources.versioned import ID_RANGE_PARTITION_EXPR, VersionedTable
from txrisk.sources.workspace import Workspace

BATCH_SCORES = "batch_scores"
SCORED_RECORDS = "scored_records"
SCORED_QUEUE = "scored_queue"
# Round scores to this precision when ranking, so floating-point noise cannot affect the order.
SCORE_DECIMALS = 9

_PUBLISHED_SCHEMA = f"{ROW_ID} bigint, true_label tinyint, risk_score double, scored_by string, action string"


def prepare_scoring_rows(
    raw_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each transaction's ID, features and ``true_label``, which is null if unknown."""
    require_columns(raw_df, (ROW_ID, *INPUT_COLUMNS), "the transactions to score")
    label_expr = (
        f"IF({LABEL} IN (0, 1), {LABEL}, NULL)" if LABEL in raw_df.columns else "NULL"
    )
    return engineer_features(
        raw_df.selectExpr(
            ROW_ID,
            *passthrough_columns,
            *INPUT_COLUMNS,
            f"tinyint({label_expr}) AS true_label",
        )
    )


def score_dataset(
    raw_df: DataFrame, models: Sequence[FrozenModel], workspace: Workspace
) -> DataFrame:
    """Score all transactions with every model in one scan, and write them partitioned by model."""
    scored_df = score_all(prepare_scoring_rows(raw_df), models).select(
        "model_name",
        ROW_ID,
        "true_label",
        "risk_score",
        *to_aliased_columns(
            predicted_label=predicted_label("threshold"), outcome=outcome("threshold")
        ),
    )
    return workspace.write_table(BATCH_SCORES, scored_df, partition_by=["model_name"])


def score_for_review(
    raw_df: DataFrame,
    model: FrozenModel,
    workspace: Workspace,
    bands: Collection[str] = ("High",),
) -> DataFrame:
    """Score new transactions and overwrite the scored table and the alert queue for ``bands``.

    Each row keeps its identifiers and inputs, and gains a score, prediction and risk band.
    ``alert_rank`` ranks all alerts from 1 by descending score, with ties broken by lower ``row_id``.
    """
    validate_bands(bands)
    lineage_columns = [
        name for name in ("file_id", "record_no") if name in raw_df.columns
    ]
    prediction_columns = to_aliased_columns(
        predicted_label=predicted_label(model.threshold),
        risk_band=queue_band(model.threshold),
    )
    scored_df = score(prepare_scoring_rows(raw_df, lineage_columns), model)
    scored_df = materialize(
        scored_df.select(
            ROW_ID,
            *lineage_columns,
            *INPUT_COLUMNS,
            "true_label",
            "risk_score",
            *prediction_columns,
        )
    )
    alerts_df = add_sorted_positions(
        scored_df.where("predicted_label = 1"),
        f"-round(risk_score, {SCORE_DECIMALS})",
        ROW_ID,
    )
    ranked_df = with_sql_columns(alerts_df, alert_rank="position + 1").drop("position")
    non_alerts_df = scored_df.where("predicted_label = 0")
    stored_df = workspace.write_table(
        SCORED_RECORDS, ranked_df.unionByName(non_alerts_df, allowMissingColumns=True)
    )
    workspace.write_report(
        SCORED_QUEUE,
        alert_queue(stored_df, model.threshold, bands, keep=lineage_columns),
    )
    return stored_df


def open_published_scores(workspace: Workspace) -> VersionedTable:
    """Open the published scores table, which is range-partitioned by ``row_id``."""
    path = workspace.path("published_scores")
    return VersionedTable(
        workspace.spark, path, _PUBLISHED_SCHEMA, ID_RANGE_PARTITION_EXPR
    )


def publish_scores(scored_df: DataFrame, workspace: Workspace) -> None:
    """Overwrite the published table with initial scores from an unknown model (null ``scored_by``)."""
    initial_df = nan_to_null(scored_df.select(ROW_ID, "true_label", "risk_score"))
    open_published_scores(workspace).replace(
        with_sql_columns(initial_df, scored_by="string(NULL)", action="'kept'"),
        whole_table=True,
    )


def rescore(
    features_df: DataFrame, model: FrozenModel, workspace: Workspace
) -> DataFrame:
    """Score ``features_df``, atomically upsert into the published table, and return the table.

    Only the affected ID range partitions are read and rewritten. ``action`` is relative to the
    initially published table, so the merge is idempotent.
    """
    table = open_published_scores(workspace)
    updates_df = score(features_df, model).selectExpr(
        ROW_ID, "true_label AS fresh_label", "risk_score AS fresh_score"
    )
    updates_df = materialize(updates_df)
    action_expr = """CASE WHEN fresh_score IS NULL THEN action
                     WHEN action IN ('kept', 'updated') THEN 'updated'
                     ELSE 'inserted' END"""
    merged_df = table.read(table.partitions_of(updates_df)).join(
        updates_df, ROW_ID, "full"
    )
    table.replace(
        merged_df.select(
            ROW_ID,
            *to_aliased_columns(
                true_label="IF(fresh_score IS NULL, true_label, fresh_label)",
                risk_score="coalesce(fresh_score, risk_score)",
                scored_by=f"IF(fresh_score IS NULL, scored_by, {literal(model.name)})",
                action=action_expr,
            ),
        )
    )
    return table.read()
