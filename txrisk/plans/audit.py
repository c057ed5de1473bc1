"""Data quality and leakage audit of the raw transactions, run before cleaning."""

from functools import partial

from pyspark.sql import DataFrame

from txrisk.columns import SOURCE_COLUMNS
from txrisk.frames import require_columns
from txrisk.functions.sql import to_aliased_columns, struct_of
from txrisk.operators import leakage, profiling
from txrisk.runtime import run_concurrently, materialize
from txrisk.sources.workspace import Workspace

# Reports that need their own grouping of the raw table, mapped to the functions that compute them.
AUDIT_REPORTS = {
    "column_profile": profiling.column_profile,
    "duplicate_audit": profiling.duplicate_audit,
    "amount_by_class": profiling.describe_by_class,
    "log_amount_histogram": profiling.log_histogram,
    "typology_vs_target": partial(
        leakage.positive_rate_by_group, column="laundering_typology"
    ),
    "fraud_flag_crosstab": partial(leakage.label_crosstab, column="isFraud"),
    "categorical_levels": profiling.categorical_levels,
    "temporal_coverage": profiling.temporal_coverage,
}


def audit_dataset(raw: DataFrame, workspace: Workspace) -> DataFrame:
    """Validate the schema, write all quality and leakage reports, and return the summary row."""
    require_columns(raw, SOURCE_COLUMNS, "the raw transactions")
    # Compute the global aggregates for the single-row reports in one scan.
    global_aggregates = to_aliased_columns(
        shape=struct_of(**profiling.shape_aggregates(raw)),
        proxy=struct_of(**leakage.proxy_score_aggregates("fraud_probability")),
        text=struct_of(**leakage.text_column_aggregates()),
    )
    report_builders = {
        name: partial(build_report, raw) for name, build_report in AUDIT_REPORTS.items()
    }
    totals_df, reports = run_concurrently(
        workspace.spark,
        [
            partial(materialize, raw.agg(*global_aggregates)),
            partial(workspace.write_reports, **report_builders),
        ],
    )
    shape_df = totals_df.select("shape.*")
    counts_df = reports["column_profile"].withColumn(
        "row_count", shape_df.select("row_count").scalar()
    )
    workspace.write_reports(
        class_distribution=profiling.class_distribution_from_counts(shape_df),
        proxy_score_leakage=totals_df.select("proxy.*"),
        metadata_audit=totals_df.select("text.*"),
        identifier_cardinality=leakage.identifier_cardinality(raw, counts=counts_df),
    )
    duplicate_count_df = reports["duplicate_audit"].select(
        "exact_duplicate_rows_all_loaded_columns"
    )
    class_count_columns = ["positives", "negatives", "unlabelled_rows"]
    summary_df = shape_df.select(
        *shape_df.drop(*class_count_columns).columns,
        duplicate_count_df.scalar().alias("exact_duplicate_rows"),
        *class_count_columns,
    )
    return workspace.write_report("dataset_summary", summary_df)
