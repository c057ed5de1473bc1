import numpy as np
import pandas as pd
import pytest
from tests.comparison import assert_same_rows
from txrisk.errors import TrainingDataError
from txrisk.frames import create_local_df
from txrisk.operators.imbalance import ClassBalance
from txrisk.operators.oversampling import Oversampler
from txrisk.operators.preprocessing import Preprocessor

MISMATCH_PENALTY = 0.7


def make_points(spark, numeric_values, category_codes):
    rows = zip(
        range(len(numeric_values)),
        numeric_values.tolist(),
        category_codes.tolist(),
        strict=True,
    )
    return create_local_df(
        spark, rows, "row_id bigint, numbers array<double>, codes array<int>"
    )


def pairwise_distances(numeric_values, category_codes):
    squared = ((numeric_values[:, None] - numeric_values) ** 2).sum(axis=2)
    distances = np.sqrt(
        squared
        + MISMATCH_PENALTY**2 * (category_codes[:, None] != category_codes).sum(axis=2)
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def brute_force_neighbours(numeric_values, category_codes):
    distances = pairwise_distances(numeric_values, category_codes)
    nearest = np.argsort(distances.round(10), axis=1, kind="stable")[
        :, : min(5, len(numeric_values) - 1)
    ]
    return [
        (row_id, rank + 1, int(neighbour_id), float(distances[row_id, neighbour_id]))
        for (row_id, rank), neighbour_id in np.ndenumerate(nearest)
    ]


def test_oversampling_handles_duplicate_positives(spark, oversampler):
    train_df = spark.range(63_000).selectExpr(
        "id AS row_id",
        "tinyint(id < 1500) AS true_label",
        "IF(id % 3 = 0, 5D, sin(id)) AS x",
        "string(id % 3) AS kind",
    )
    synthetic_rows = oversampler.synthetic_positives(
        train_df, ClassBalance(1_500, 61_500)
    ).collect()
    assert len(synthetic_rows) == 3_075 - 1_500
    assert {row.neighbour_id for row in synthetic_rows if row.source_id % 3 == 0} <= {
        0,
        3,
        6,
        9,
        12,
        15,
    }


@pytest.fixture(scope="module")
def train(spark):
    return spark.range(610).selectExpr(
        "id AS row_id",
        "tinyint(id < 10) AS true_label",
        "sin(id) AS x",
        "string(id % 3) AS kind",
    )


@pytest.fixture(scope="module")
def oversampler(train):
    return Oversampler(Preprocessor.fit(train, ["x"], ["kind"]))


def test_oversampling_is_independent_of_partitioning(train, oversampler):
    balance = ClassBalance(10, 600)
    baseline_rows = oversampler.synthetic_positives(train, balance).collect()
    assert len(baseline_rows) == 20
    repartitioned_rows = oversampler.synthetic_positives(
        train.repartition(3), balance
    ).collect()
    assert_same_rows(repartitioned_rows, baseline_rows)


def test_too_few_positives_raises_only_when_oversampling_is_needed(train, oversampler):
    assert oversampler.synthetic_positives(train, ClassBalance(5, 100)).isEmpty()
    with pytest.raises(TrainingDataError, match="more than 5 positives"):
        oversampler.synthetic_positives(train, ClassBalance(5, 600))
