import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from txrisk.errors import MissingInputError, SizeLimitError
from txrisk.frames import collect_bounded
from txrisk.functions.ratios import percent, ratio, ratio_or_zero
from txrisk.functions.sql import literal
from txrisk.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    ensure_checkpoint_dir,
)


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))
    assert new_scratch_path(spark, "job").startswith(f"{checkpoint_dir}/job-")


def test_cluster_session_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)


def test_run_concurrently_overlaps_actions_and_preserves_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)
    actions = [
        lambda: (barrier.wait(), "first")[1],
        lambda: (barrier.wait(), "second")[1],
    ]
    assert run_concurrently(spark, actions) == ["first", "second"]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(6), 5, "rows")


def test_sql_literals_round_trip(spark):
    values = [
        "",
        "it's",
        "a\\n",
        "${spark.app.name}",
        "旅費\n",
        -(2**63),
        0.1 + 0.2,
        -5e-324,
        True,
    ]
    values += [1.7976931348623157e308, float("-inf")]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_ratios_round_half_up_and_handle_division_by_zero(spark):
    expressions = [
        ratio("1", "8", decimals=2),
        percent("201", "20000", 2),
        ratio("1", "0"),
    ]
    row = spark.range(1).selectExpr(*expressions, ratio_or_zero("1", "0")).first()
    assert list(row) == [0.13, 1.01, None, 0.0]
