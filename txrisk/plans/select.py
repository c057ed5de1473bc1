"""Select a model and decision threshold from validation scores, and freeze them."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from txrisk.errors import MissingInputError
from txrisk.functions.randomness import DEFAULT_SEED
from txrisk.functions.sql import literal
from txrisk.models.frozen import FrozenModel, ModelTables
from txrisk.operators.ranking import Ranking, rank_scores
from txrisk.operators.selection import (
    BENCHMARK_MODEL,
    rank_candidates,
    selection_record,
)
from txrisk.operators.thresholds import best_thresholds, threshold_sweep
from txrisk.plans.train import with_risk_score_column, get_model_path
from txrisk.sources.workspace import Workspace

FROZEN_RECORD = "frozen_model"
FROZEN_FOLDER = "models/frozen"


@dataclass(frozen=True)
class FrozenRecord:
    """Metadata for the selected model and threshold, used by all downstream jobs.

    ``model_location`` is relative to the workspace, so the workspace directory is portable.
    It is set only after the selected model has been fully written.
    """

    selected_model: str
    imbalance_strategy: str
    selected_threshold: float
    tuned_hyperparameters: str
    seed: int
    model_location: str | None = None

    @classmethod
    def read(cls, workspace: Workspace) -> "FrozenRecord":
        """Read the workspace's record; raise if no model has been selected."""
        return cls(**workspace.read_record(FROZEN_RECORD))

    def write(self, workspace: Workspace) -> None:
        """Overwrite the workspace's record."""
        workspace.write_record(FROZEN_RECORD, asdict(self))

    def tables(self, workspace: Workspace) -> ModelTables:
        """Read the tables of the selected model."""
        if self.model_location is None:
            raise MissingInputError(
                f"'{self.selected_model}' was chosen but never frozen."
            )
        return ModelTables.read(workspace.spark, workspace.path(self.model_location))


def rank_candidate_scores(validation_scores: DataFrame) -> Ranking:
    """Rank the validation scores of every model except the benchmark."""
    scored_df = with_risk_score_column(validation_scores).where(
        f"model_name <> '{BENCHMARK_MODEL}'"
    )
    return rank_scores(scored_df, ["model_name"])


def record_selection(
    validation_scores: DataFrame, candidates_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write only the selection record for the best candidate, and return the stored report."""
    sweep_df = threshold_sweep(rank_candidate_scores(validation_scores))
    ranked_df = rank_candidates(
        best_thresholds(sweep_df, ["model_name"]), candidates_df
    )
    return workspace.write_report(
        "selection_record", selection_record(ranked_df, candidates_df)
    )


def select_model(
    validation_scores: DataFrame,
    candidates_df: DataFrame,
    workspace: Workspace,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find each candidate's best threshold, record the best model, and return the model ranking."""
    ranking = rank_candidate_scores(validation_scores).materialized()
    sweep_df = workspace.write_report("threshold_sweep", threshold_sweep(ranking))
    ranked_df = workspace.write_report(
        "model_ranking",
        rank_candidates(best_thresholds(sweep_df, ["model_name"]), candidates_df),
    )
    selection_df = selection_record(ranked_df, candidates_df)
    best = selection_df.first()
    is_selected = f"model_name = {literal(best.selected_model)}" if best else "FALSE"
    workspace.write_reports(
        selection_record=selection_df,
        selected_threshold_sweep=sweep_df.where(is_selected),
        selected_pr_curve=ranking.where(is_selected).pr_curve,
        selected_roc_curve=ranking.where(is_selected).roc_curve,
    )
    if best:
        FrozenRecord(
            best.selected_model,
            best.imbalance_strategy,
            best.selected_threshold,
            best.tuned_hyperparameters,
            seed,
        ).write(workspace)
    return ranked_df


def freeze_model(
    workspace: Workspace, model_name: str, threshold: float, seed: int = DEFAULT_SEED
) -> None:
    """Freeze a saved model at the given threshold, replacing any existing frozen model."""
    tables = ModelTables.read(workspace.spark, get_model_path(workspace, model_name))
    tables.with_threshold(threshold).write(workspace.path(FROZEN_FOLDER))
    metadata = tables.frozen_models.first()
    FrozenRecord(
        model_name,
        metadata.imbalance_strategy,
        threshold,
        metadata.tuned_hyperparameters,
        seed,
        FROZEN_FOLDER,
    ).write(workspace)


def load_frozen_model(workspace: Workspace) -> FrozenModel:
    """Load the workspace's frozen model; raise if the model or its record is missing."""
    record = FrozenRecord.read(workspace)
    return record.tables(workspace).load(record.selected_model)
