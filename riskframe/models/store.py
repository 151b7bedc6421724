"""Model persistence in two plain tables, `model_features` and `model_trees`.

Locally trained and imported models share the format, so one code path scores and
explains both, and either can be inspected with SQL.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Row, SparkSession

from riskframe.models.features import MAX_INPUTS, Feature
from riskframe.models.linear import LinearModel
from riskframe.models.tree_arrays import NODE_DTYPE, is_leaf
from riskframe.models.trees import TreeModel
from riskframe.session import collect_bounded, run_in_parallel, create_local_dataframe
from riskframe.sources.inputs import Inputs
from riskframe.sources.outputs import Outputs

Model = LinearModel | TreeModel

FEATURES_TABLE = "model_features"
TREES_TABLE = "model_trees"
FEATURES_SCHEMA = """
    feature string, kind string, fill_number double, fill_text string, center double, spread double,
    weight double, categories array<struct<category: string, weight: double>>, note string
"""
TREES_SCHEMA = """
    tree_id bigint,
    nodes array<struct<feature: string, category: string, threshold: double, left_node: int,
                       right_node: int, leaf_value: double, cover: bigint, gain: double>>
"""
_MAX_TREES = 20_000


class MissingModelError(FileNotFoundError):
    """Raised when a required model, or one of its tables, has not been saved."""


class SavedModel(NamedTuple):
    """A trained model with its input feature set and training settings."""

    model: Model
    feature_set: str
    settings: Mapping[str, Any]


def read_linear_model(tables: Inputs, intercept: float = 0.0) -> LinearModel:
    return LinearModel(read_features(tables), intercept)


def read_tree_model(tables: Inputs) -> TreeModel:
    features, rows = run_in_parallel(
        tables.spark,
        lambda: read_features(tables),
        lambda: _read_rows(tables, TREES_TABLE, _MAX_TREES),
    )
    input_indices = {
        (feature.name, category): (feature_index, category_index)
        for feature_index, feature in enumerate(features)
        for category_index, category in enumerate((None, *feature.categories), start=-1)
    }
    rows.sort(key=lambda row: row.tree_id)
    return TreeModel(
        features, tuple(_tree_from_nodes(row.nodes, input_indices) for row in rows)
    )


def save_model(outputs: Outputs, name: str, saved_model: SavedModel) -> None:
    """Write the tables to a new version folder, then update the metadata, so a failed save keeps the previous model."""
    spark = outputs.spark
    model = saved_model.model
    version = uuid.uuid4().hex
    folder = f"{outputs.model_path(name)}/{version}"
    write_features(spark, folder, model.features)
    metadata = {
        "edition": version,
        "feature_set": saved_model.feature_set,
        "settings": saved_model.settings,
    }
    if isinstance(model, TreeModel):
        trees = (
            (tree_id, _nodes_from_tree(tree, model.features))
            for tree_id, tree in enumerate(model.trees)
        )
        create_local_dataframe(spark, trees, TREES_SCHEMA).write.parquet(
            f"{folder}/{TREES_TABLE}.parquet"
        )
        metadata["kind"] = "trees"
    else:
        metadata |= {"kind": "linear", "intercept": model.intercept}
    outputs.files.write_json(_metadata_path(outputs, name), metadata)


def list_saved_models(outputs: Outputs) -> list[str]:
    return sorted(
        path.split("/")[-2]
        for path in outputs.files.matching(outputs.folder, "models/*/model.json")
    )


def read_model_metadata(outputs: Outputs, name: str) -> dict[str, Any]:
    """Return a model's `kind`, `edition`, `feature_set` and `settings`, or an empty dict if it does not exist."""
    return outputs.files.read_json(_metadata_path(outputs, name))


def load_model(outputs: Outputs, name: str) -> SavedModel:
    metadata = read_model_metadata(outputs, name)
    if not metadata:
        raise MissingModelError(
            f"No model {name!r} at {outputs.model_path(name)}; train it first"
        )
    tables = Inputs(outputs.spark, f"{outputs.model_path(name)}/{metadata['edition']}")
    is_linear = metadata["kind"] == "linear"
    model = (
        read_linear_model(tables, metadata["intercept"])
        if is_linear
        else read_tree_model(tables)
    )
    return SavedModel(model, metadata["feature_set"], metadata["settings"])


def _metadata_path(outputs: Outputs, name: str) -> str:
    return f"{outputs.model_path(name)}/model.json"


def _read_rows(tables: Inputs, table: str, limit: int) -> list[Row]:
    if not tables.has(table):
        raise MissingModelError(
            f"The stored model lacks its table {table} in {tables.folder}"
        )
    return collect_bounded(tables.read(table), limit, f"rows in {table}")


def read_features(tables: Inputs) -> tuple[Feature, ...]:
    """Read the features and their categories in code point order, so their indices can be used as tie-breakers."""

    def row_to_feature(row: Row) -> Feature:
        if row.kind != "text":
            return Feature(
                row.feature,
                row.fill_number,
                row.center,
                row.spread,
                (),
                (row.weight,),
                row.note,
            )
        category_weights = sorted(
            (entry.category, entry.weight) for entry in row.categories
        )
        categories, weights = zip(*category_weights) if category_weights else ((), ())
        return Feature(
            row.feature,
            row.fill_text,
            categories=categories,
            weights=weights,
            note=row.note,
        )

    rows = _read_rows(tables, FEATURES_TABLE, MAX_INPUTS)
    return tuple(sorted(map(row_to_feature, rows), key=lambda feature: feature.name))


def write_features(
    spark: SparkSession, folder: str, features: Sequence[Feature]
) -> None:
    features_df = create_local_dataframe(
        spark, map(_feature_to_row, features), FEATURES_SCHEMA
    )
    features_df.write.mode("overwrite").parquet(f"{folder}/{FEATURES_TABLE}.parquet")


def _feature_to_row(feature: Feature) -> tuple:
    weights = feature.weights or (0.0,) * feature.input_count
    if feature.is_text:
        categories = list(zip(feature.categories, weights))
        return (
            feature.name,
            "text",
            0.0,
            feature.fill,
            0.0,
            1.0,
            0.0,
            categories,
            feature.note,
        )
    return (
        feature.name,
        "numeric",
        feature.fill,
        "",
        feature.center,
        feature.spread,
        weights[0],
        [],
        feature.note,
    )


def _tree_from_nodes(
    nodes: Sequence[Row], input_indices: Mapping[tuple, tuple[int, int]]
) -> np.ndarray:
    entries, stack = {}, [(0, 0)]
    while stack:
        index, depth = stack.pop()
        node = nodes[index].asDict()
        if node["left_node"] is None:
            entries[index] = (
                0,
                -1,
                0.0,
                (index, index),
                node["leaf_value"],
                node["cover"],
                0.0,
                depth,
            )
        else:
            children = (node["left_node"], node["right_node"])
            split = (
                *input_indices[node["feature"], node["category"]],
                node["threshold"],
                children,
            )
            entries[index] = (
                *split,
                0.0,
                node["cover"],
                node.get("gain") or 0.0,
                depth,
            )
            stack += [(child, depth + 1) for child in children if child not in entries]
    return np.array([entries[index] for index in range(len(nodes))], NODE_DTYPE)


def _nodes_from_tree(tree: np.ndarray, features: Sequence[Feature]) -> list[tuple]:
    def node_to_row(
        leaf, feature, category, threshold, children, value, cover, gain, _
    ) -> tuple:
        if leaf:
            return None, None, None, None, None, value, int(cover), None
        category_name = (
            features[feature].categories[category] if category >= 0 else None
        )
        return (
            features[feature].name,
            category_name,
            threshold,
            *children.tolist(),
            None,
            int(cover),
            gain,
        )

    return [
        node_to_row(leaf, *fields) for leaf, fields in zip(is_leaf(tree), tree.tolist())
    ]
