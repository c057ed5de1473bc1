"""Data quality and target leakage checks on the raw transactions."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import approximate, leakage, profiling
from txrisk.plans.audit import audit_dataset
from txrisk.queries.inputs import raw_transactions
from txrisk.sources.workspace import Workspace


def audit_raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all audit reports and summarise size, missing values, duplicates and class balance."""
    return audit_dataset(
        raw_transactions(spark, data_dir), Workspace.scratch(spark, "audit")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and distinct counts per column, with summary statistics for numeric ones."""
    return profiling.column_profile(raw_transactions(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns at lower cost using approximate distinct counts and medians."""
    return approximate.approx_column_profile(raw_transactions(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate transactions, with and without the feed's step counter in the key."""
    return profiling.duplicate_audit(raw_transactions(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the laundering label."""
    return profiling.class_distribution(raw_transactions(spark, data_dir))


def categorical_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the payment types and categories by frequency and by laundering rate."""
    return profiling.categorical_levels(raw_transactions(spark, data_dir))


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which steps, hours, months and weekdays the data covers."""
    return profiling.temporal_coverage(raw_transactions(spark, data_dir))


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amounts of normal and laundering transactions, with exact percentiles."""
    return profiling.describe_by_class(raw_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each class's amount percentiles in one scan."""
    return approximate.approx_quantiles_by_class(raw_transactions(spark, data_dir))


def log_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density histogram of log amounts for each class."""
    return profiling.log_histogram(raw_transactions(spark, data_dir))


def typology_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive rate per laundering typology to check for target leakage."""
    return leakage.positive_rate_by_group(
        raw_transactions(spark, data_dir), "laundering_typology"
    )


def fraud_flag_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the fraud flag against the label to show that it is a proxy for the label."""
    return leakage.label_crosstab(raw_transactions(spark, data_dir), "isFraud")


def proxy_score_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly the upstream fraud score separates the classes."""
    return leakage.proxy_score_leakage(
        raw_transactions(spark, data_dir), "fraud_probability"
    )


def metadata_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the metadata text and scan all of it for target leakage."""
    return leakage.text_column_audit(raw_transactions(spark, data_dir))


def identifier_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct sender and receiver accounts."""
    return leakage.identifier_cardinality(raw_transactions(spark, data_dir))


def identifier_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's laundering rate as sender and as receiver."""
    return leakage.identifier_leakage(raw_transactions(spark, data_dir))
