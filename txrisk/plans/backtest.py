"""Monthly walk-forward backtest, in which each model is tested only on later months."""

from functools import partial

from pyspark.sql import DataFrame

from txrisk.columns import LABEL, ROW_ID
from txrisk.frames import with_sql_columns, create_local_df, union_all
from txrisk.functions.decisions import predicted_label
from txrisk.functions.sql import to_aliased_columns
from txrisk.models.candidates import LOGISTIC, Candidate
from txrisk.models.training import train_model
from txrisk.operators.cleaning import clean
from txrisk.operators.features import engineer_features
from txrisk.operators.ranking import CLASS_COUNT_AGGREGATES, rank_scores
from txrisk.operators.thresholds import best_thresholds, threshold_sweep
from txrisk.runtime import run_concurrently, materialize
from txrisk.sources.workspace import Workspace

BACKTEST_METRICS = "backtest_measures"

_SCORE_SCHEMA = f"""test_month tinyint, {ROW_ID} bigint, split string, true_label tinyint,
                    new_payer boolean, risk_score double"""


def run_walk_forward_backtest(
    raw: DataFrame, workspace: Workspace, candidate: Candidate = Candidate(LOGISTIC)
) -> DataFrame:
    """Test on each month, tuning the threshold on the previous month and training on earlier ones.

    A month is skipped if its training data lacks either class. Returns every validation and test
    row for each ``test_month``; ``new_payer`` flags rows whose payer is not in the training data.
    Test metrics, both overall and for new payers, are written as a report.
    """
    spark = workspace.spark
    features_df = engineer_features(materialize(_with_payer_history(raw)))

    def run_fold(validation_month: int, test_month: int) -> DataFrame:
        model = train_model(features_df.where(f"month < {validation_month}"), candidate)
        return model.score(
            features_df.where(f"month IN ({validation_month}, {test_month})")
        ).select(
            *to_aliased_columns(test_month=f"tinyint({test_month})", row_id=ROW_ID),
            *to_aliased_columns(
                split=f"IF(month = {test_month}, 'test', 'validation')",
                true_label="true_label",
            ),
            *to_aliased_columns(
                new_payer=f"payer_since >= {validation_month}", risk_score="risk_score"
            ),
        )

    fold_dfs = run_concurrently(
        spark,
        (
            partial(run_fold, *months)
            for months in _list_backtest_month_pairs(features_df)
        ),
    )
    scores_df = materialize(
        union_all([create_local_df(spark, [], _SCORE_SCHEMA), *fold_dfs])
    )
    validation_ranking = rank_scores(
        scores_df.where("split = 'validation'"), ["test_month"]
    )
    best_thresholds_df = best_thresholds(
        threshold_sweep(validation_ranking), ["test_month"]
    )
    # Safe to collect: the month is a tinyint, so there are at most 256 rows.
    threshold_rows = best_thresholds_df.select("test_month", "threshold").collect()
    thresholds_df = create_local_df(
        spark, threshold_rows, "test_month tinyint, threshold double"
    )

    segment_expr = "explode(IF(new_payer, array('all', 'new_payers'), array('all')))"
    test_ranking = rank_scores(
        with_sql_columns(scores_df.where("split = 'test'"), segment=segment_expr),
        ["test_month", "segment"],
    )
    metrics_df = threshold_sweep(test_ranking).join(
        thresholds_df, ["test_month", "threshold"]
    )
    workspace.write_report(BACKTEST_METRICS, metrics_df)
    return with_sql_columns(
        scores_df.join(thresholds_df, "test_month"),
        predicted_label=predicted_label("threshold"),
    )


def _with_payer_history(raw: DataFrame) -> DataFrame:
    """Return cleaned rows with a non-null month, adding each payer's first month among them."""
    cleaned_df = (
        clean(raw).where("month IS NOT NULL").withColumnRenamed(LABEL, "true_label")
    )
    cleaned_df = materialize(cleaned_df.join(raw.select(ROW_ID, "nameOrig"), ROW_ID))
    known_payer_df = cleaned_df.where("nameOrig IS NOT NULL")
    first_seen_df = known_payer_df.groupBy("nameOrig").agg(
        *to_aliased_columns(payer_since="min(month)")
    )
    joined_df = known_payer_df.join(first_seen_df, "nameOrig")
    return joined_df.unionByName(
        cleaned_df.where("nameOrig IS NULL"), allowMissingColumns=True
    ).drop("nameOrig")


def _list_backtest_month_pairs(df: DataFrame) -> list[tuple[int, int]]:
    """List consecutive (validation, test) month pairs whose training data has both classes."""
    monthly_counts = sorted(
        df.groupBy("month").agg(*to_aliased_columns(**CLASS_COUNT_AGGREGATES)).collect()
    )
    return [
        (monthly_counts[index].month, monthly_counts[index + 1].month)
        for index in range(1, len(monthly_counts) - 1)
        if all(
            any(row[name] for row in monthly_counts[:index])
            for name in CLASS_COUNT_AGGREGATES
        )
    ]
