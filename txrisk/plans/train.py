"""Tune, fit and validate models. These jobs never use the test split."""

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from txrisk.columns import ROW_ID
from txrisk.explain.importance import builtin_importance
from txrisk.frames import with_sql_columns, expand_rows, create_local_df, union_all
from txrisk.functions.decisions import DEFAULT_THRESHOLD, HAS_SCORE, predicted_label
from txrisk.functions.randomness import DEFAULT_SEED
from txrisk.functions.sql import literal, to_aliased_columns
from txrisk.models.candidates import CANDIDATES, Candidate, Settings
from txrisk.models.matrices import prepare_matrices
from txrisk.models.stages import OversampledClassifier
from txrisk.models.training import TrainedModel, fit_candidate
from txrisk.models.tuning import (
    FULL_BUDGET,
    RandomSearch,
    SearchBudget,
    SearchResult,
    imbalance_config,
)
from txrisk.operators.imbalance import ClassBalance
from txrisk.operators.ranking import rank_scores
from txrisk.operators.sampling import stratified_folds
from txrisk.operators.selection import BENCHMARK_MODEL, model_leaderboard
from txrisk.runtime import run_concurrently
from txrisk.sources.workspace import Workspace

VALIDATION_SCORES = "validation_scores"
CANDIDATE_MODELS = "candidate_models"


@dataclass(frozen=True)
class _TuningResult:
    search: SearchResult
    model: TrainedModel
    seconds: float


def get_model_path(workspace: Workspace, model_name: str) -> str:
    """Return the storage path of a fitted model."""
    return workspace.path("models", model_name)


def with_risk_score_column(validation_scores: DataFrame) -> DataFrame:
    """Rename ``predicted_probability`` to ``risk_score``, the column that evaluation expects."""
    return validation_scores.withColumnRenamed("predicted_probability", "risk_score")


def fit_models(
    train_df: DataFrame,
    hyperparams: Mapping[Candidate, Settings],
    workspace: Workspace,
    seed: int = DEFAULT_SEED,
) -> list[TrainedModel]:
    """Fit candidates with fixed hyperparameters, and save each with its feature importance."""
    matrices = prepare_matrices(
        train_df, (candidate.design for candidate in hyperparams), seed
    )

    def fit_and_save(candidate: Candidate) -> TrainedModel:
        (model,) = fit_candidate(
            matrices[candidate.design], candidate, [hyperparams[candidate]], seed
        )
        tables = model.tables(workspace.spark)
        tables.write(get_model_path(workspace, model.name))
        workspace.write_report(f"importance_{model.name}", builtin_importance(tables))
        return model

    return run_concurrently(
        workspace.spark, (partial(fit_and_save, candidate) for candidate in hyperparams)
    )


def score_with_models(models: Sequence[TrainedModel], df: DataFrame) -> DataFrame:
    """Return ``model_name``, ID, label and ``risk_score`` for every model and row in one scan."""
    score_exprs = []
    for index, model in enumerate(models):
        df = model.classifier.score(df, model.encoding, f"_score_{index}")
        score_exprs.append(
            {"model_name": literal(model.name), "risk_score": f"_score_{index}"}
        )
    scored_df = expand_rows(df, score_exprs, [ROW_ID, "true_label"])
    return scored_df.select("model_name", ROW_ID, "true_label", "risk_score")


def out_of_fold_scores(
    train_df: DataFrame,
    estimator: OversampledClassifier,
    num_folds: int = FULL_BUDGET.folds,
) -> DataFrame:
    """Return out-of-fold scores, with the class counts of each fold's resampled training data."""
    folds_df = stratified_folds(train_df, num_folds, estimator.getOrDefault("seed"))

    def score_fold(fold: int) -> DataFrame:
        matrix = estimator.resample(folds_df.where(f"fold <> {fold}"))
        balance = ClassBalance.of(matrix.rows)
        scored_df = estimator.fit_resampled(matrix).transform(
            folds_df.where(f"fold = {fold}")
        )
        count_columns = to_aliased_columns(
            fitted_negatives=literal(balance.negatives),
            fitted_positives=literal(balance.positives),
        )
        risk_score = vector_to_array(scored_df.probability)[1].alias("risk_score")
        return scored_df.select(
            ROW_ID, "true_label", "fold", *count_columns, risk_score
        )

    return union_all(
        run_concurrently(
            train_df.sparkSession,
            (partial(score_fold, fold) for fold in range(num_folds)),
        )
    )


def tune_candidate(
    train_df: DataFrame,
    candidate: Candidate,
    workspace: Workspace,
    budget: SearchBudget = FULL_BUDGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a random search for one candidate, save the best hyperparameters and return all trials."""
    result = RandomSearch(train_df, [candidate], budget, seed).tune(candidate)
    workspace.write_record(
        f"best_setting_{candidate.name}",
        {"settings": result.best.settings, "mean_average_precision": result.best.score},
    )
    return result.table(workspace.spark)


def train_candidates(
    train_df: DataFrame,
    validation_df: DataFrame,
    workspace: Workspace,
    budget: SearchBudget = FULL_BUDGET,
    seed: int = DEFAULT_SEED,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Tune each candidate, refit it on the full training split, and rank all on validation data.

    Writes the models, their validation scores and the candidate table, which is all that model
    selection needs. A majority-class benchmark is scored and ranked with them. Candidates run
    concurrently, so their reported durations overlap.
    """
    spark = workspace.spark
    search, matrices, balance = run_concurrently(
        spark,
        [
            partial(RandomSearch, train_df, candidates, budget, seed),
            partial(
                prepare_matrices,
                train_df,
                [candidate.design for candidate in candidates],
                seed,
            ),
            partial(ClassBalance.of, train_df),
        ],
    )

    def tune_and_refit(candidate: Candidate) -> _TuningResult:
        start_time = time.monotonic()
        search_result = search.tune(candidate)
        matrix = matrices[candidate.design]
        (model,) = fit_candidate(matrix, candidate, [search_result.best.settings], seed)
        elapsed_seconds = time.monotonic() - start_time
        model.tables(spark).write(get_model_path(workspace, model.name))
        return _TuningResult(search_result, model, elapsed_seconds)

    results = run_concurrently(
        spark, (partial(tune_and_refit, candidate) for candidate in candidates)
    )

    scores_df = score_with_models(
        [result.model for result in results], validation_df
    ).unionByName(
        _select_model_scores(BENCHMARK_MODEL, balance.majority_scores(validation_df))
    )
    scores_df = workspace.write_table(
        VALIDATION_SCORES,
        scores_df.withColumnRenamed("risk_score", "predicted_probability"),
    )
    candidates_df = workspace.write_table(
        CANDIDATE_MODELS, _build_candidate_table(spark, results)
    )

    def build_validation_metrics() -> DataFrame:
        metrics_df = rank_scores(
            with_risk_score_column(scores_df), ["model_name"]
        ).measures(DEFAULT_THRESHOLD)
        metadata_df = candidates_df.drop("candidate_order", "tuning_plus_refit_seconds")
        return metadata_df.join(model_leaderboard(metrics_df), "model_name")

    budget_exprs = {
        "search_iterations": str(budget.settings),
        "cv_folds": str(budget.folds),
        "tuning_sample_rows": literal(budget.sample_rows),
        "ensemble_scale": literal(float(budget.ensemble_scale)),
    }
    export_predictions(scores_df, workspace)
    return workspace.write_reports(
        imbalance_config=imbalance_config(train_df, budget),
        tuning_results=with_sql_columns(
            candidates_df.where(f"model_name <> '{BENCHMARK_MODEL}'"), **budget_exprs
        ),
        tuning_trials=union_all(
            with_sql_columns(
                result.search.table(spark), model_name=literal(result.model.name)
            )
            for result in results
        ),
        validation_metrics=build_validation_metrics,
    )["validation_metrics"]


def export_predictions(validation_scores: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the predictions CSV, partitioned by model, in a single job and read it back."""
    scores_df = with_sql_columns(
        with_risk_score_column(validation_scores),
        risk_score=f"IF({HAS_SCORE}, risk_score, NULL)",
    )
    predictions_df = scores_df.select(
        "model_name",
        *to_aliased_columns(
            row_index=ROW_ID,
            true_label="true_label",
            predicted_label=predicted_label(DEFAULT_THRESHOLD),
            predicted_probability="risk_score",
        ),
    )
    stored_df = workspace.write_report(
        "validation_predictions", predictions_df, ["model_name"]
    )
    # Empty partition values are read back as null. Model names are never null, so restore them.
    return stored_df.fillna({"model_name": ""})


def _select_model_scores(model_name: str, scored_df: DataFrame) -> DataFrame:
    return scored_df.selectExpr(
        f"{literal(model_name)} AS model_name", ROW_ID, "true_label", "risk_score"
    )


def _build_candidate_table(
    spark: SparkSession, results: Sequence[_TuningResult]
) -> DataFrame:
    rows = [(BENCHMARK_MODEL, 0, BENCHMARK_MODEL, "None (benchmark)", "{}", None, None)]
    rows += [
        (
            result.model.name,
            order,
            result.model.candidate.family.name,
            result.model.candidate.strategy,
            json.dumps(result.model.settings),
            result.search.best.score,
            round(result.seconds, 1),
        )
        for order, result in enumerate(results, start=1)
    ]
    schema = """model_name string, candidate_order bigint, base_model string,
                imbalance_strategy string, best_params string, cv_best_pr_auc double,
                tuning_plus_refit_seconds double"""
    return create_local_df(spark, rows, schema)
