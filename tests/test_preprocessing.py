import json
import time

import pytest

from tests.builders import collect_column
from txrisk.errors import SizeLimitError
from txrisk.frames import with_sql_columns, create_local_df
from txrisk.operators.encoding import Encoding, extract_nonzero_elements
from txrisk.operators.imbalance import ClassBalance
from txrisk.operators.preprocessing import MAX_LEVELS, NumericStatistics, Preprocessor

SCHEMA = "row_id bigint, x double, constant double, empty double, kind string"


@pytest.fixture(scope="module")
def fitted(spark):
    values = [(1.0, "b"), (2.0, "B"), (3.0, None), (10.0, ""), (None, "b")]
    rows = [(row_id, x, 0.1, None, kind) for row_id, (x, kind) in enumerate(values)]
    return Preprocessor.fit(
        create_local_df(spark, rows, SCHEMA), ["x", "constant", "empty"], ["kind"]
    )


@pytest.fixture(scope="module")
def later_rows(spark):
    return create_local_df(
        spark, [(0, None, 0.1, None, "unseen"), (1, 3.7, None, 2.0, None)], SCHEMA
    )


def test_statistics_are_computed_after_imputation(fitted):
    assert vars(fitted.numeric["x"]) == pytest.approx(
        {"median": 2.5, "mean": 3.7, "std": 3.218695}
    )
    assert fitted.numeric["constant"] == NumericStatistics(0.1, 0.1, 1.0)
    assert fitted.numeric["empty"] == NumericStatistics(0.0, 0.0, 1.0)
    assert fitted.levels == {"kind": ["", "B", "b", "nan"]}


def test_missing_values_are_imputed_with_train_median(fitted, later_rows):
    imputed_df = fitted.impute(later_rows).select(
        "x", "constant", "empty", "imputed_count"
    )
    assert sorted(imputed_df.collect()) == [(2.5, 0.1, 0.0, 2), (3.7, 0.1, 2.0, 1)]


def test_constant_feature_scales_to_zero(fitted, later_rows):
    assert collect_column(fitted.scale(later_rows), "constant") == [0.0, 0.0]


def test_unseen_level_encodes_as_all_zeros_or_first_level(fitted, later_rows):
    assert collect_column(fitted.one_hot(later_rows), "kind_vector") == [
        [0, 0, 0, 0],
        [0, 0, 0, 1],
    ]
    assert collect_column(fitted.scale_and_code(later_rows), "kind_code") == [0, 3]
    for unseen_as_first, expected in ((False, [0, 0, 0, 0]), (True, [1, 0, 0, 0])):
        encoded_df = with_sql_columns(
            later_rows, features=fitted.encoding(False, unseen_as_first).array()
        )
        assert [values[3:] for values in collect_column(encoded_df, "features")] == [
            expected,
            [0, 0, 0, 1],
        ]


def test_codes_are_rounded_and_clipped_before_one_hot_encoding(spark, fitted):
    codes = ("-2D", "0.6D", "2.4D", "9D")
    vectors_df = spark.range(1).selectExpr(
        *(fitted.expand_code("kind", code) for code in codes)
    )
    assert [(vector.index(1), sum(vector)) for vector in vectors_df.first()] == [
        (position, 1) for position in range(4)
    ]


def test_fitted_state_round_trips_through_json(fitted):
    assert (
        Preprocessor.from_record(json.loads(json.dumps(fitted.to_record()))) == fitted
    )
    encoding = fitted.encoding(scale=True, unseen_as_first=True)
    assert Encoding.from_json(encoding.to_json()) == encoding
    assert encoding.groups == {
        "x": [0],
        "constant": [1],
        "empty": [2],
        "kind": [3, 4, 5, 6],
    }


def test_fit_rejects_high_cardinality_categorical_column(spark):
    accounts_df = spark.range(MAX_LEVELS + 1).selectExpr("string(id) AS account")
    with pytest.raises(SizeLimitError):
        Preprocessor.fit(accounts_df, [], ["account"])


def test_oversampling_target_is_exact():
    assert ClassBalance(1_221, 761_899).positives_lacking() == 36_873
    assert ClassBalance(0, 100).positives_lacking(0.29) == 29
    assert ClassBalance(10, 100).positives_lacking() == 0


def test_encoding_5000_levels_is_fast_and_sparse(spark):
    df = spark.range(5_001).selectExpr(
        "id AS row_id", "double(id % 2) AS x", "lpad(id, 4, '0') AS kind"
    )
    preprocessor = Preprocessor.fit(df.where("row_id < 5000"), ["x"], ["kind"])
    start_time = time.monotonic()
    dense_df = preprocessor.one_hot(df).selectExpr(
        "row_id", "array_position(kind_vector, 1D) AS place"
    )
    assert collect_column(dense_df, "place") == [*range(1, 5_001), 0]

    vectors_df = preprocessor.encoding(scale=False).with_vector(df, "features")
    assert vectors_df.where("row_id = 7").first().features.indices.tolist() == [0, 8]
    nonzero_df = (
        extract_nonzero_elements(vectors_df, "features")
        .where("row_id >= 4998")
        .orderBy("row_id")
    )
    assert [row[3:] for row in nonzero_df.collect()] == [
        (5_001, [4_999], [1]),
        (5_001, [0, 5_000], [1, 1]),
        (5_001, [], []),
    ]
    assert time.monotonic() - start_time < 60
