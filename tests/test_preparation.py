import math

import pytest

from tests.builders import INF, NAN, collect_by_key, collect_column, transactions
from txrisk.columns import EXCLUDED_COLUMNS, LABEL
from txrisk.errors import LeakageError, MissingInputError, SchemaError
from txrisk.frames import create_local_df
from txrisk.operators.cleaning import clean
from txrisk.operators.features import DERIVED_FEATURES, engineer_features
from txrisk.operators.leakage import check_excluded_columns
from txrisk.operators.splits import split_rows
from txrisk.plans import prepare
from txrisk.plans.incremental import CleanedTable
from txrisk.sources.versioned import IDS_PER_PARTITION

MEMBERS_SCHEMA = "row_id bigint, split string"
LOG_11, LOG_101 = math.log(11), math.log(101)


@pytest.mark.parametrize(
    ("money", "expected"),
    [
        ((100.0, 100.0, 0.0), [100, 0, 1, 0, 1, 0, 1, LOG_101, LOG_101, 0, LOG_101]),
        ((10.0, -5.0, -15.0), [10, 0, 0, 0, 0, 0, 0, LOG_11, 0, 0, LOG_11]),
        ((10.0, None, 10.0), [None, None, 0, 1, 0, 0, 0, LOG_11, None, LOG_11, None]),
        ((10.0, NAN, 10.0), [None, None, 0, 1, 0, 0, 0, LOG_11, None, LOG_11, None]),
        ((INF, 10.0, 0.0), [10, None, None, 0, 1, 0, 1, None, LOG_11, 0, LOG_11]),
        ((10.0, INF, INF), [None, None, 0, 0, None, 0, 0, LOG_11, None, None, None]),
    ],
)
def test_derived_features(spark, money, expected):
    overrides = dict(
        zip(("amount", "oldbalanceOrg", "newbalanceOrig"), money, strict=True)
    )
    row = engineer_features(transactions(spark, overrides)).first()
    assert [row[name] for name in DERIVED_FEATURES] == pytest.approx(expected)


def test_single_precision_downcasts_inputs_and_outputs(spark):
    features_df = engineer_features(
        transactions(spark, {"amount": 1e39}, {}), single_precision=True
    )
    assert dict(features_df.dtypes)["log_amount"] == "float"
    assert collect_column(features_df, "log_amount") == [None, pytest.approx(LOG_11)]


def test_deduplication_keeps_lowest_row_id(spark):
    raw_df = transactions(
        spark,
        {"row_id": 9},
        {"row_id": 4, "nameOrig": "another payer", "step": 3},
        {"row_id": 5, LABEL: 1},
        {"row_id": 6, "type": "CARD "},
        {"row_id": 8, "amount": NAN},
        {"row_id": 7, "amount": None},
        {"row_id": 1, LABEL: None},
        {"row_id": 2, LABEL: 2},
    )
    assert collect_column(clean(raw_df), "row_id") == [4, 5, 6, 7]


@pytest.mark.parametrize("name", EXCLUDED_COLUMNS)
def test_leakage_check_rejects_excluded_columns(spark, name):
    with pytest.raises(LeakageError, match=name):
        check_excluded_columns(transactions(spark).select("amount", name))


def test_clean_dataset_writes_reports_and_requires_label(spark, workspace):
    prepare.clean_dataset(transactions(spark, {}, {}, {LABEL: None}), workspace)
    decision_counts_df = (
        workspace.read_report("column_decisions").groupBy("decision").count()
    )
    assert dict(decision_counts_df.collect()) == {"Target": 1, "Keep": 9, "Exclude": 7}
    assert workspace.read_report("cleaning_summary").first()[:4] == (3, 1, 1, 1)
    assert workspace.read_report("leakage_check").first().status == "PASSED"
    with pytest.raises(SchemaError, match=LABEL):
        prepare.clean_dataset(transactions(spark).drop(LABEL), workspace)


def test_engineer_dataset_rejects_missing_table_leakage_and_missing_columns(
    spark, workspace
):
    with pytest.raises(MissingInputError, match="cleaned"):
        prepare.engineer_dataset(workspace)
    workspace.write_table(prepare.CLEANED, transactions(spark, {}))
    with pytest.raises(LeakageError):
        prepare.engineer_dataset(workspace)
    workspace.write_table(prepare.CLEANED, clean(transactions(spark, {})).drop("hour"))
    with pytest.raises(SchemaError, match="hour"):
        prepare.engineer_dataset(workspace)


def test_row_in_multiple_splits_is_excluded_and_reported(spark, workspace):
    raw_df = transactions(spark, {}, {}, {}, {LABEL: None})
    assignments = [
        (0, "train"),
        (0, "train"),
        (1, "train"),
        (1, "test"),
        (3, "train"),
        (7, "test"),
    ]
    members_df = create_local_df(spark, assignments, MEMBERS_SCHEMA)
    assert collect_column(split_rows(raw_df, members_df, ["train"]), "row_id") == [0]
    with pytest.raises(LeakageError):
        prepare.verify_splits(raw_df, members_df, workspace, strict=True)
    assert workspace.read_report("split_integrity").first().train_test_overlap == 1


def test_incremental_merge_handles_late_overlapping_and_replayed_batches(
    spark, workspace
):
    raw_df = transactions(
        spark, {}, {"amount": NAN}, {}, {"month": None}, {"amount": None}, {}
    )
    for batch_filter in ("row_id >= 2", "row_id <= 2"):
        CleanedTable(workspace).merge(raw_df.where(batch_filter))
    table = CleanedTable(workspace)
    table.merge(raw_df.union(raw_df))
    assert table.stored.version() == 2
    table.merge(transactions(spark, {"row_id": -1}, {"row_id": -1}))
    assert {
        row_id: row.copies
        for row_id, row in collect_by_key(table.read(), "row_id").items()
    } == {
        -1: 4,
        1: 2,
        3: 1,
    }
    with pytest.raises(SchemaError, match="amount"):
        table.merge(raw_df.drop("amount"))


def test_merge_rewrites_only_partitions_of_batch_rows_and_their_duplicates(
    spark, workspace
):
    def make_same_day_batch(*partition_amounts):
        return transactions(
            spark,
            *(
                {
                    "row_id": partition * IDS_PER_PARTITION,
                    "step": partition,
                    "amount": float(amount),
                }
                for partition, amount in partition_amounts
            ),
        )

    table = CleanedTable(workspace)
    table.merge(make_same_day_batch(*((n, n) for n in range(10))))
    files_before = set(table.stored.read().inputFiles())
    table.merge(make_same_day_batch((10, 3), (11, 11)))
    assert (
        len(files_before),
        len(files_before & set(table.stored.read().inputFiles())),
    ) == (10, 9)
    assert collect_column(table.read(), "copies") == [1, 1, 1, 2, 1, 1, 1, 1, 1, 1, 1]
