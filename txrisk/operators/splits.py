"""Apply and validate hold-out split assignments, given as ``row_id`` and ``split`` pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txrisk.columns import LABEL, ROW_ID, SPLITS
from txrisk.frames import aggregate_rows
from txrisk.functions.ratios import percent
from txrisk.functions.sql import literal, to_aliased_columns
from txrisk.operators.cleaning import select_model_inputs


def split_rows(
    raw: DataFrame, assignments_df: DataFrame, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Return the model inputs, ``true_label`` and ``split`` of the labelled rows in ``splits``.

    Assignments are deduplicated. An ID assigned to more than one split is dropped, so a held-out
    row can never leak into training.
    """
    split_literals = ", ".join(map(literal, splits))
    # Integer codes keep this a hash aggregation; 0 encodes any split not in ``splits``.
    unambiguous_df = (
        assignments_df.selectExpr(
            ROW_ID, f"int(array_position(array({split_literals}), split)) AS code"
        )
        .groupBy(ROW_ID)
        .agg(*to_aliased_columns(lowest="min(code)", highest="max(code)"))
        .where("lowest = highest AND lowest > 0")
        .selectExpr(ROW_ID, f"elt(lowest, {split_literals}) AS split")
    )
    return (
        select_model_inputs(raw)
        .withColumnRenamed(LABEL, "true_label")
        .join(unambiguous_df, ROW_ID)
    )


def split_distribution(df: DataFrame, label: str = "true_label") -> DataFrame:
    """Return the row count and class balance of each of the three splits, including empty ones."""

    def build_summary_row(split: str) -> dict[str, str]:
        row_count = f"count_if(split = '{split}')"
        positive_count = f"count_if(split = '{split}' AND {label} = 1)"
        return {
            "split": literal(split),
            "row_count": row_count,
            "share_of_dataset_percent": percent(row_count, "count(*)", 4),
            "normal_transactions": f"count_if(split = '{split}' AND {label} = 0)",
            "laundering_transactions": positive_count,
            "positive_rate_percent": percent(positive_count, row_count, 6),
        }

    return aggregate_rows(df, map(build_summary_row, SPLITS))


def split_integrity(
    source_df: DataFrame, assignments_df: DataFrame, label: str = LABEL
) -> DataFrame:
    """Return one row of split checks: row count reconciliation, overlap and stratification."""
    combined_df = assignments_df.select(ROW_ID, "split").unionByName(
        source_df.selectExpr(ROW_ID, f"{label} AS label", "TRUE AS in_source"),
        allowMissingColumns=True,
    )
    membership_df = combined_df.groupBy(ROW_ID).agg(
        *to_aliased_columns(
            label="max(label)",
            source_rows="count(in_source)",
            **{f"in_{split}": f"bool_or(split <=> '{split}')" for split in SPLITS},
        )
    )

    def positive_rate_expr(condition: str, decimals: int | None = None) -> str:
        positive_count = f"count_if({condition} AND label = 1)"
        return percent(
            positive_count, f"count_if({condition} AND label IN (0, 1))", decimals
        )

    assigned_count = " + ".join(f"count_if(in_{split})" for split in SPLITS)
    source_count = "coalesce(sum(source_rows), 0)"
    overlap_exprs = {
        "train_val_overlap": "count_if(in_train AND in_validation)",
        "train_test_overlap": "count_if(in_train AND in_test)",
        "val_test_overlap": "count_if(in_validation AND in_test)",
    }
    rate_deviations = ", ".join(
        f"abs({positive_rate_expr(f'in_{split}', 6)} - {positive_rate_expr('TRUE')})"
        for split in SPLITS
    )
    return membership_df.agg(
        *to_aliased_columns(
            total_rows_recombined=assigned_count,
            total_rows_original=source_count,
            row_count_matches=f"{assigned_count} = {source_count}",
            **overlap_exprs,
            no_overlap_confirmed=f"{' + '.join(overlap_exprs.values())} = 0",
            all_splits_contain_positives=" AND ".join(
                f"count_if(in_{split} AND label = 1) > 0" for split in SPLITS
            ),
            stratification_max_positive_rate_deviation_pp=f"round(greatest({rate_deviations}), 6)",
        )
    )
