import numpy as np
import pytest

from txrisk.frames import create_local_df
from txrisk.functions.randomness import random_key
from txrisk.operators.distributions import Distributions
from txrisk.operators.ordering import (
    CHUNK_COLUMN,
    compute_chunk_boundaries,
    assign_descending_chunks,
    add_random_positions,
    add_running_totals,
)

ROW_COUNT = 3000
QUANTILE_PROBABILITIES = [0.0, 0.25, 0.5, 0.99, 1.0]


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(1)
    return {
        "heavy_tail": rng.lognormal(5, 3, ROW_COUNT) * rng.choice([-1, 1], ROW_COUNT),
        "one_hot_value": np.where(
            rng.random(ROW_COUNT) < 0.6, 7.0, rng.normal(7, 1, ROW_COUNT)
        ),
        "last_bits": 1 + rng.integers(0, 500, ROW_COUNT) * np.finfo(float).eps,
        "extremes": rng.choice([-1e150, -5e-324, -0.0, 0.0, 5e-324, 1e150], ROW_COUNT),
    }


@pytest.fixture(scope="module")
def frame(spark, series):
    rows = [
        *zip(*(values.tolist() for values in series.values()), strict=True),
        (None,) * 4,
    ]
    return create_local_df(spark, rows, ", ".join(f"{name} double" for name in series))


@pytest.mark.parametrize("bins", [4, 8192])
def test_quantiles_match_numpy(frame, series, bins):
    distributions = Distributions(frame, {name: name for name in series}, 1, bins)
    for name, quantiles in distributions.quantiles(QUANTILE_PROBABILITIES).items():
        expected = np.quantile(series[name], QUANTILE_PROBABILITIES)
        assert quantiles == pytest.approx(expected, rel=1e-12, abs=1e-320), name


def test_moments_match_numpy(frame, series):
    distributions = Distributions(frame, {"x": "heavy_tail", "nothing": "double(NULL)"})
    values = series["heavy_tail"]
    assert (distributions.rows, distributions.sizes) == (
        ROW_COUNT + 1,
        {"x": ROW_COUNT, "nothing": 0},
    )
    assert distributions.moments("x") == pytest.approx(
        (values.min(), values.max(), values.mean(), values.var() * ROW_COUNT), rel=1e-12
    )
    assert list(distributions.medians()) == ["x"]


def test_estimate_is_within_rank_error(frame, series):
    distributions = Distributions(frame, {"x": "heavy_tail"}, 1, 4)
    (estimate,) = distributions.values_at([("x", 2000)], rank_error=0.002).values()
    assert abs(sorted(series["heavy_tail"]).index(estimate) - 2000) <= 0.002 * ROW_COUNT


def test_bigints_beyond_double_precision_stay_exact(spark):
    ids_df = spark.range(2**62, 2**62 + 100).union(spark.range(-(2**63), -(2**63) + 1))
    actual = Distributions(ids_df, {"id": "id"}, 1, 4).values_at(
        [("id", 0), ("id", 38)]
    )
    assert actual == {("id", 0): -(2**63), ("id", 38): 2**62 + 37}


def test_empty_dataframe_has_no_quantiles(frame):
    assert Distributions(frame.limit(0), {"x": "heavy_tail"}).medians() == {}


def test_running_totals_span_chunks_and_preserve_null_groups(spark):
    rows = [
        (group, float(value), value) for group in ("a", None) for value in range(1, 30)
    ]
    df = create_local_df(spark, rows, "grp string, value double, amount bigint")
    chunked_df = assign_descending_chunks(df, "value", [5.0, 5.5, 6.0, 20.0])
    totals = add_running_totals(chunked_df, "-value", ["amount"], ["grp"]).collect()
    assert len(totals) == len(rows)
    for row in totals:
        assert row.running_amount == sum(range(row.amount, 30))
        assert (row.total_amount, row.next_amount) == (435, row.amount - 1 or None)


def test_chunks_stay_balanced_with_skewed_values(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "IF(id < 10, id / 10, 0.5 + id * 1e-12) AS value"
    )
    chunked_df = assign_descending_chunks(
        skewed_df, "value", compute_chunk_boundaries(skewed_df, "value")
    )
    assert (
        max(row["count"] for row in chunked_df.groupBy(CHUNK_COLUMN).count().collect())
        < 2000
    )


def test_random_positions_are_consecutive_in_key_order(spark):
    df = spark.range(500).selectExpr("id", f"{random_key(1, 'test', 'id')} AS key")
    result = add_random_positions(df, "key").orderBy("key").collect()
    assert [row.position for row in result] == list(range(500))
