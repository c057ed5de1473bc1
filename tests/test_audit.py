import numpy as np
import pytest

from tests.builders import INF, NAN, collect_by_key, transactions
from tests.comparison import assert_same_rows, connect_duckdb
from txrisk.errors import SchemaError
from txrisk.frames import with_sql_columns
from txrisk.operators import leakage, profiling
from txrisk.plans.audit import AUDIT_REPORTS, audit_dataset
from txrisk.queries import audit
from txrisk.queries.inputs import raw_transactions
from txrisk.queries.sql import load_sql


def assert_rank_within_tolerance(estimate, values, target_rank):
    sorted_values = np.sort(values)
    tolerance = 0.001 * len(values) + 1
    left, right = (
        np.searchsorted(sorted_values, estimate, side) for side in ("left", "right")
    )
    assert left < right, "the estimate must be one of the values"
    assert left + 1 - tolerance <= target_rank <= right + tolerance


def test_audit_writes_all_reports_and_lists_unexpected_columns(
    spark, workspace, odd_data
):
    raw_df = with_sql_columns(
        raw_transactions(spark, odd_data), branch="1", channel="2"
    )
    summary = audit_dataset(raw_df, workspace).first()
    assert (summary.columns_in_file, summary.unexpected_columns) == (
        19,
        "branch, channel",
    )
    for name in AUDIT_REPORTS:
        expected = connect_duckdb(odd_data).sql(load_sql(name)).fetchall()
        assert_same_rows(workspace.read_report(name).collect(), expected)


def test_audit_raises_on_missing_column(spark, workspace):
    with pytest.raises(SchemaError, match="nameDest"):
        audit_dataset(transactions(spark, {}).drop("nameDest"), workspace)


def test_infinities_count_as_values_but_are_excluded_from_statistics(spark):
    amounts = (INF, -INF, NAN, None, -0.0, 0.0)
    df = transactions(spark, *({"amount": amount} for amount in amounts))
    profile = profiling.column_profile(df, ["amount"]).first()
    assert profile[2:] == (2, 33.333333, 3, 0.0, 0.0, 0.0, 0.0, 0.0)


def test_empty_input_still_produces_report_rows(spark):
    empty_df = transactions(spark)
    profile = profiling.column_profile(empty_df).collect()
    assert [row[2:] for row in profile] == [
        (0, None, 0, None, None, None, None, None)
    ] * 16
    assert [row[1:] for row in leakage.identifier_cardinality(empty_df).collect()] == [
        (0, None)
    ] * 2
    assert profiling.temporal_coverage(empty_df).first() == (
        None,
        None,
        0,
        None,
        None,
        "",
        "",
    )
    assert profiling.duplicate_audit(empty_df).first() == (0, 0, 0)


def test_histogram_of_single_amount_spans_unit_range(spark):
    histogram_df = profiling.log_histogram(
        transactions(spark, {"amount": 0.0}, {"amount": -1.0})
    )
    bins = collect_by_key(histogram_df, "bin_no")
    assert (bins[1].bin_low, bins[60].bin_high) == (-0.5, 0.5)
    assert {bin_no: row.density for bin_no, row in bins.items() if row.row_count} == {
        31: 60.0
    }


def test_approx_column_profile_is_within_error_bounds(spark, small_data):
    conn = connect_duckdb(small_data)
    exact = {row[0]: row for row in conn.sql(load_sql("column_profile")).fetchall()}
    estimates = audit.approx_column_profile(spark, small_data).collect()
    assert len(estimates) == len(exact)
    for name, missing, distinct, min_value, max_value, median in estimates:
        _, data_type, exact_missing, _, exact_distinct, exact_min, exact_max, *_ = (
            exact[name]
        )
        assert (missing, min_value, max_value) == (exact_missing, exact_min, exact_max)
        assert abs(distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)
        if data_type == "string":
            assert median is None
        else:
            finite_rows = conn.sql(
                f"SELECT {name} FROM raw_transactions WHERE isfinite({name})"
            )
            values = finite_rows.fetchnumpy()[name]
            assert_rank_within_tolerance(median, values, len(values) / 2)


def test_approx_percentiles_are_within_tolerance_per_class(spark, small_data):
    estimates = audit.approx_amount_quantiles(spark, small_data).collect()
    assert len(estimates) == 10
    for label, percentile, row_count, estimate in estimates:
        class_rows = connect_duckdb(small_data).sql(
            f"FROM raw_transactions WHERE isMoneyLaundering = {label} AND isfinite(amount)"
        )
        values = class_rows.select("amount").fetchnumpy()["amount"]
        assert row_count == len(values)
        assert_rank_within_tolerance(estimate, values, row_count * percentile / 100)
