"""Boosted tree inference as column expressions. Spark encodes the features and Arrow UDFs evaluate the trees."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID
from riskframe.models.features import Feature, encode_features
from riskframe.models.tree_arrays import (
    NODE_DTYPE,
    add_shapley_values,
    is_leaf,
    compute_expected_value,
    output,
)
from riskframe.operators.quantiles import explode_with_slot
from riskframe.session import create_local_dataframe


@dataclass(frozen=True, eq=False)
class TreeModel:
    """Boosted tree ensemble that predicts the log-odds of default as the sum of its trees' leaf values."""

    features: tuple[Feature, ...]
    trees: tuple[np.ndarray, ...]

    def log_odds(self) -> Column:
        trees = self.trees

        def score(batch: np.ndarray) -> pa.Array:
            return pa.array(
                sum((output(tree, batch) for tree in trees), np.zeros(batch.shape[1]))
            )

        return self._per_batch(score, "double")

    def log_odds_beside(self, *others: TreeModel) -> Column:
        """Return an array of log-odds for this model and `others`, reading their shared features only once."""
        ensembles = [model.trees for model in (self, *others)]

        def score(batch: np.ndarray) -> pa.Array:
            totals = [
                sum((output(tree, batch) for tree in trees), np.zeros(batch.shape[1]))
                for trees in ensembles
            ]
            offsets = np.arange(batch.shape[1] + 1, dtype=np.int32) * len(totals)
            return pa.ListArray.from_arrays(offsets, np.column_stack(totals).ravel())

        return self._per_batch(score, "array<double>")

    def attributions(self, applicants: DataFrame) -> tuple[DataFrame, float]:
        """Return the Shapley `value` per applicant and feature `slot`, and the base value they are added to."""
        long_df = explode_with_slot(
            applicants, self.contributions(applicants), [APPLICANT_ID]
        )
        return long_df, float(sum(map(compute_expected_value, self.trees)))

    def contributions(self, applicants: DataFrame) -> Column:
        """Return each applicant's `attributions` as an array, using node covers instead of a mean over `applicants`."""
        return self._shapley_values(self.notable_inputs(), per_feature=True)

    def notable_inputs(self, leading: int = 1) -> list[tuple[int, int]]:
        """Return sorted (feature, category) indices of all split inputs plus each feature's first `leading` inputs.

        All other inputs have zero contribution, regardless of vocabulary size.
        """
        splits = (tree[~is_leaf(tree)] for tree in self.trees)
        used = {
            (feature, max(code, 0))
            for nodes in splits
            for feature, code, *_ in nodes.tolist()
        }
        first = {
            (slot, code)
            for slot, f in enumerate(self.features)
            for code in range(min(f.input_count, leading))
        }
        return sorted(used | first)

    def input_contributions(self, leading: int = 1) -> Column:
        """Return an array with the Shapley value of each input in `notable_inputs`."""
        return self._shapley_values(self.notable_inputs(leading), per_feature=False)

    def split_importance(self, spark: SparkSession) -> DataFrame:
        """Rank features by total split gain, aggregating one-hot inputs under their source feature."""
        nodes = np.concatenate([np.zeros(0, NODE_DTYPE), *self.trees])
        splits = nodes[nodes["gain"] > 0]
        counts = np.bincount(splits["feature"], minlength=len(self.features)).tolist()
        gains = (
            np.bincount(splits["feature"], splits["gain"], len(self.features))
            .astype(float)
            .tolist()
        )
        ranked = sorted(
            zip(self.features, counts, gains),
            key=lambda entry: (-entry[2], entry[0].name),
        )
        return create_local_dataframe(
            spark,
            [
                (
                    feature.name,
                    rank,
                    gain,
                    gain / (sum(gains) or 1),
                    count,
                    feature.input_count,
                )
                for rank, (feature, count, gain) in enumerate(ranked, start=1)
            ],
            "feature string, importance_rank int, total_gain double, importance_share double,"
            " split_count bigint, input_count int",
        )

    def _shapley_values(
        self, inputs: list[tuple[int, int]], per_feature: bool
    ) -> Column:
        trees, table_cache = self.trees, {}
        row_by_input = {
            input_key: input_key[0] if per_feature else row
            for row, input_key in enumerate(inputs)
        }
        num_rows = len(self.features if per_feature else inputs)

        def explain(batch: np.ndarray) -> pa.Array:
            values = np.zeros((num_rows, batch.shape[1]))
            values_by_input = {
                input_key: values[row] for input_key, row in row_by_input.items()
            }
            for tree in trees:
                add_shapley_values(tree, batch, values_by_input, table_cache)
            offsets = np.arange(batch.shape[1] + 1, dtype=np.int32) * len(values)
            return pa.ListArray.from_arrays(offsets, values.T.ravel())

        return self._per_batch(explain, "array<double>")

    def _per_batch(
        self, batch_fn: Callable[[np.ndarray], pa.Array], result_type: str
    ) -> Column:
        fill_values = np.array(
            [-1.0 if feature.is_text else feature.fill for feature in self.features]
        )

        def walk_trees(rows: pa.Array) -> pa.Array:
            values = (
                rows.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(rows), len(fill_values))
            )
            return batch_fn(
                np.ascontiguousarray(
                    np.where(np.isfinite(values), values, fill_values).T
                )
            )

        # Marked nondeterministic only to stop the optimizer from copying the UDF into filters and running it twice.
        return F.arrow_udf(walk_trees, result_type).asNondeterministic()(
            encode_features(self.features)
        )
