import inspect
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier

from tests.builders import NAN, scores, transactions
from txrisk.errors import MissingInputError
from txrisk.models.frozen import ModelTables
from txrisk.models.scoring import score
from txrisk.models.stages import AveragePrecisionEvaluator, FeatureEncoder
from txrisk.plans.score import (
    publish_scores,
    open_published_scores,
    rescore,
    prepare_scoring_rows,
)
from txrisk.queries.inputs import frozen_model, filter_split, load_split_features
from txrisk.sources.versioned import IDS_PER_PARTITION
from txrisk.sources.workspace import Workspace


@pytest.fixture(scope="module")
def rows(spark, small_data):
    return load_split_features(spark, small_data)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("models")))


def test_loading_unknown_or_incomplete_frozen_model_raises(spark, tiny_data):
    tables = ModelTables.read(spark, tiny_data)
    with pytest.raises(MissingInputError, match="absent"):
        tables.load("absent")
    with pytest.raises(MissingInputError, match="trees"):
        replace(tables, tree_nodes=tables.tree_nodes.limit(0)).load("forest_v2")


def test_rescore_is_idempotent(spark, tiny_data, workspace):
    model = frozen_model(spark, tiny_data)
    publish_scores(scores(spark, (1, NAN), (1, 0.5)), workspace)
    batch_df = prepare_scoring_rows(transactions(spark, {"row_id": 1}, {"row_id": 2}))
    merged_rows = sorted(rescore(batch_df, model, workspace).collect())
    assert merged_rows[0] == (0, 1, None, None, "kept")
    assert [(row.true_label, row.action) for row in merged_rows[1:]] == [
        (0, "updated"),
        (0, "inserted"),
    ]
    assert sorted(rescore(batch_df, model, workspace).collect()) == merged_rows


def test_rescore_rewrites_only_affected_partitions(spark, tiny_data, workspace):
    existing_ids_df = spark.range(0, 10 * IDS_PER_PARTITION, IDS_PER_PARTITION // 2)
    publish_scores(
        existing_ids_df.selectExpr(
            "id AS row_id", "0Y AS true_label", "0.5D AS risk_score"
        ),
        workspace,
    )
    files_before = set(open_published_scores(workspace).read().inputFiles())
    merged_df = rescore(
        prepare_scoring_rows(transactions(spark, {}, {})),
        frozen_model(spark, tiny_data),
        workspace,
    )
    assert (
        len(files_before),
        len(files_before & set(merged_df.inputFiles())),
        merged_df.count(),
    ) == (10, 9, 21)


def test_encoder_and_evaluator_work_in_mllib_pipeline(rows, tmp_path):
    stages = [
        FeatureEncoder(scale=False),
        DecisionTreeClassifier(labelCol="true_label"),
    ]
    Pipeline(stages=stages).fit(filter_split(rows, "train")).save(
        str(tmp_path / "model")
    )
    predictions_df = PipelineModel.load(str(tmp_path / "model")).transform(
        filter_split(rows, "test")
    )
    assert AveragePrecisionEvaluator().evaluate(predictions_df) > 0.35
