"""Frozen models, stored as three tables that fully define how a transaction is scored.

``frozen_models`` has one row per model with its kind, threshold and intercept. ``model_features``
lists its encoded features and, for a linear model, their coefficients. ``tree_nodes`` holds the
nodes of boosted and forest models. Ensembles trained by this package also store their native MLlib
model alongside the tables. This module does no training.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from txrisk.errors import MissingInputError
from txrisk.frames import collect_bounded, with_sql_columns, create_local_df
from txrisk.functions.sql import literal
from txrisk.models.trees import TreeEnsemble
from txrisk.operators.encoding import EncodedFeature, Encoding
from txrisk.operators.features import NUMERIC_FEATURES
from txrisk.runtime import run_concurrently
from txrisk.sources import storage
from txrisk.sources.tables import read_optional_table, read_table, write_table

BOOSTED = "boosted"
FOREST = "forest"
LINEAR = "linear"

# A loaded model is sent to every task; these limits cap it at about 250 MB. The node limit applies
# only to external tables, since an ensemble trained here already needed more memory in training.
MAX_MODELS = 1_000
MAX_FEATURES = 20_000
MAX_NODES = 5_000_000

# The last two columns are optional and map to `Encoding` fields.
MODEL_SCHEMA = """model_name string, model_kind string, threshold double, intercept double,
    imbalance_strategy string, tuned_hyperparameters string, missing_level string,
    unseen_as_first boolean"""
FEATURE_SCHEMA = """model_name string, feature_no bigint, encoded_feature string,
    feature_group string, level_text string, fill_value double, center double, spread double,
    coefficient double"""
NODE_SCHEMA = """model_name string, tree_no bigint, node_no bigint, feature_no bigint,
    split_value double, left_no bigint, right_no bigint, leaf_value double, cover double,
    gain double"""

_TABLE_NAMES = ("frozen_models", "model_features", "tree_nodes")
_FITTED_MODELS_FILE = "fitted_models.json"


@dataclass(frozen=True)
class FrozenModel:
    """An in-memory model used for scoring and explanation.

    The log-odds are ``intercept`` plus either the sum of the leaf values (boosted) or the dot
    product of the coefficients and encoded features (linear). A forest's score is the mean of its
    trees' predictions.
    """

    name: str
    kind: str
    threshold: float
    intercept: float
    imbalance_strategy: str
    tuned_hyperparameters: str
    encoding: Encoding
    coefficients: tuple[float, ...]
    trees: TreeEnsemble
    fitted_folder: str | None = None

    def used_groups(self) -> list[str]:
        """Return the source columns that can affect the score."""
        if self.kind == LINEAR:
            used_indices = [
                index for index, weight in enumerate(self.coefficients) if weight
            ]
        else:
            used_indices = self.trees.tested_features()
        return list(
            dict.fromkeys(self.encoding.features[index].group for index in used_indices)
        )


@dataclass(frozen=True)
class ModelTables:
    """The three tables for one or more frozen models, plus the paths of their MLlib models."""

    frozen_models: DataFrame
    model_features: DataFrame
    tree_nodes: DataFrame
    fitted: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, name: str | None = None
    ) -> "ModelTables":
        """Read all models at ``path``, or just ``name``. Only tree models need ``tree_nodes``."""
        readers = zip(
            (read_table, read_table, read_optional_table), _TABLE_NAMES, strict=True
        )
        models_df, features_df, nodes_df = run_concurrently(
            spark, (partial(read, spark, path, table) for read, table in readers)
        )
        manifest_path = f"{path}/{_FITTED_MODELS_FILE}"
        manifest = (
            storage.read_json(spark, manifest_path)
            if storage.exists(spark, manifest_path)
            else {}
        )
        fitted_paths = {
            model_name: f"{path}/{subdir}" for model_name, subdir in manifest.items()
        }
        tables = cls(
            models_df,
            features_df,
            create_local_df(spark, [], NODE_SCHEMA) if nodes_df is None else nodes_df,
            fitted_paths,
        )
        tables = tables if name is None else tables.only(name)
        if (
            nodes_df is None
            and not tables.frozen_models.where(f"model_kind <> '{LINEAR}'").isEmpty()
        ):
            raise MissingInputError(f"Cannot find the table 'tree_nodes' in {path}.")
        return tables

    def write(self, path: str) -> None:
        """Overwrite the tables at ``path`` and copy the MLlib models into new subdirectories."""
        spark = self.frozen_models.sparkSession
        manifest = {name: f"fitted-{uuid.uuid4().hex}" for name in self.fitted}
        # Clear the manifest first so a stale MLlib model is never paired with the new tables.
        storage.write_json(spark, f"{path}/{_FITTED_MODELS_FILE}", {})
        write_tasks = [
            partial(write_table, getattr(self, table), path, table)
            for table in _TABLE_NAMES
        ]
        copy_tasks = [
            partial(storage.copy, spark, self.fitted[name], f"{path}/{subdir}")
            for name, subdir in manifest.items()
        ]
        run_concurrently(spark, write_tasks + copy_tasks)
        storage.write_json(spark, f"{path}/{_FITTED_MODELS_FILE}", manifest)

    def only(self, name: str) -> "ModelTables":
        """Filter the tables to a single model."""
        filtered_dfs = (
            getattr(self, table).where(f"model_name = {literal(name)}")
            for table in _TABLE_NAMES
        )
        return ModelTables(
            *filtered_dfs, {name: self.fitted[name]} if name in self.fitted else {}
        )

    def with_threshold(self, threshold: float) -> "ModelTables":
        """Return a copy with every model's alert threshold set to ``threshold``."""
        return replace(
            self,
            frozen_models=with_sql_columns(
                self.frozen_models, threshold=literal(threshold)
            ),
        )

    def load(self, name: str) -> FrozenModel:
        """Load one model, raising if any part of it is missing."""
        return self.only(name)._load(f"frozen model named '{name}'")[0]

    def load_all(self) -> list[FrozenModel]:
        """Load all models sorted by name, raising if there are none."""
        return self._load("frozen model")

    def _load(self, description: str) -> list[FrozenModel]:
        collect_external_nodes = partial(
            collect_bounded, self.tree_nodes, MAX_NODES, "tree nodes"
        )
        records, features, nodes = run_concurrently(
            self.frozen_models.sparkSession,
            [
                partial(
                    collect_bounded, self.frozen_models, MAX_MODELS, "frozen models"
                ),
                partial(
                    collect_bounded,
                    self.model_features,
                    MAX_FEATURES,
                    "encoded features",
                ),
                self.tree_nodes.toArrow if self.fitted else collect_external_nodes,
            ],
        )
        if not records.num_rows:
            raise MissingInputError(f"There is no {description}.")
        return [
            _build_frozen_model(record, features, nodes, self.fitted)
            for record in records.sort_by("model_name").to_pylist()
        ]


def get_frozen_threshold(models_df: DataFrame, name: str) -> float:
    """Return a model's alert threshold without loading the model."""
    record = (
        models_df.where(f"model_name = {literal(name)}").select("threshold").first()
    )
    if record is None:
        raise MissingInputError(f"There is no frozen record of a model named '{name}'.")
    return record.threshold


def load_frozen_encoding(features_df: DataFrame, name: str) -> Encoding:
    """Load a model's encoding from the feature table alone; unseen categories encode as zeros."""
    filtered_df = features_df.where(f"model_name = {literal(name)}")
    features = collect_bounded(filtered_df, MAX_FEATURES, "encoded features").sort_by(
        "feature_no"
    )
    if not features.num_rows:
        raise MissingInputError(
            f"There are no features of a frozen model named '{name}'."
        )
    return Encoding(tuple(map(_parse_encoded_feature, features.to_pylist())))


def _build_frozen_model(
    record: dict,
    all_features: pa.Table,
    all_nodes: pa.Table,
    fitted_paths: Mapping[str, str],
) -> FrozenModel:
    name = record["model_name"]
    kind = record["model_kind"]
    model_filter = pc.field("model_name") == name
    features = all_features.filter(model_filter).sort_by("feature_no").to_pylist()
    nodes = all_nodes.filter(model_filter).drop_columns("model_name")
    if not features or (kind != LINEAR and not nodes.num_rows):
        raise MissingInputError(
            f"The frozen model '{name}' lacks its features or its trees."
        )
    return FrozenModel(
        name=name,
        kind=kind,
        threshold=record["threshold"],
        intercept=record["intercept"],
        imbalance_strategy=record["imbalance_strategy"],
        tuned_hyperparameters=record["tuned_hyperparameters"],
        encoding=Encoding(
            tuple(map(_parse_encoded_feature, features)),
            record.get("missing_level"),
            record.get("unseen_as_first", False),
        ),
        coefficients=tuple(row["coefficient"] for row in features),
        trees=TreeEnsemble.from_nodes(nodes, [row["feature_no"] for row in features]),
        fitted_folder=fitted_paths.get(name),
    )


def _parse_encoded_feature(row: dict) -> EncodedFeature:
    name = row["encoded_feature"]
    group = row["feature_group"]
    if group not in NUMERIC_FEATURES:
        return EncodedFeature(name, group, row["level_text"])
    return EncodedFeature(
        name, group, None, row["fill_value"], row["center"], row["spread"]
    )
