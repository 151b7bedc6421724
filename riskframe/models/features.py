"""Feature metadata and the column expressions that impute, standardise and encode model inputs."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import (
    literal_array,
    finite_or_null,
    finite_sql,
    literal_at,
)
from riskframe.operators.history import BUREAU_PREFIX

MAX_INPUTS = 200_000
_CATEGORIES_PER_SEARCH = 128


@dataclass(frozen=True)
class Feature:
    """A numeric feature (one model input) or a categorical feature (string `fill`, one input per category).

    `weights` are a linear model's coefficients, one per input; `note` describes the feature for analysts.
    """

    name: str
    fill: float | str
    center: float = 0.0
    spread: float = 1.0
    categories: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    note: str | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.fill, str)

    @property
    def input_count(self) -> int:
        return len(self.categories) if self.is_text else 1

    def position(self) -> Column:
        """Return the category index of the imputed value, or -1 for an unseen category."""
        return _category_index(
            F.coalesce(F.col(self.name), F.lit(self.fill)), self.categories
        )

    def filled(self) -> Column:
        return F.expr(self._filled_sql())

    def standardised(self) -> Column:
        return F.expr(
            f"({self._filled_sql()} - {float(self.center)!r}D) / {float(self.spread)!r}D"
        )

    def _filled_sql(self) -> str:
        return f"coalesce({finite_sql(self.name)}, {float(self.fill)!r}D)"


def _category_index(value: Column, categories: Sequence[str]) -> Column:
    if len(categories) <= _CATEGORIES_PER_SEARCH:
        return (F.array_position(literal_array(categories, "string"), value) - 1).cast(
            "int"
        )
    # Array and map lookups in Spark are linear scans, so split a large vocabulary into hash buckets by CRC32.
    buckets: list[dict[str, int]] = [{} for _ in range(len(categories) // 8)]
    for index, category in enumerate(categories):
        buckets[zlib.crc32(category.encode()) % len(buckets)][category] = index
    bucket = literal_at(
        buckets,
        (F.crc32(value.cast("binary")) % len(buckets)).cast("int"),
        "map<string, int>",
    )
    return F.coalesce(F.try_element_at(bucket, value), F.lit(-1))


def encode_features(features: Sequence[Feature]) -> Column:
    """Build an array with one element per feature: the raw numeric value or the category index."""
    values = (f.position() if f.is_text else f.name for f in features)
    return F.array(*values).cast("array<double>")


def impute_value(features: Sequence[Feature], slot: Column, value: Column) -> Column:
    """Replace a null, NaN or infinite `value` with the fill value of the numeric feature at index `slot`."""
    return F.coalesce(
        finite_or_null(value),
        literal_at((None if f.is_text else f.fill for f in features), slot, "double"),
    )


def standardise_value(
    features: Sequence[Feature], slot: Column, value: Column
) -> Column:
    """Apply `Feature.standardised` to long-format values, using one small expression for any number of features."""
    centred = impute_value(features, slot, value) - literal_at(
        (f.center for f in features), slot, "double"
    )
    return centred / literal_at((f.spread for f in features), slot, "double")


def add_missing_features(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add feature columns missing from a short-form application: 0 for bureau features (no history), otherwise null."""

    def default_value(feature: Feature) -> Column:
        value = 0 if feature.name.startswith(BUREAU_PREFIX) else "NULL"
        return F.expr(f"{'string' if feature.is_text else 'double'}({value})")

    existing_columns = set(df.columns)
    return df.withColumns(
        {f.name: default_value(f) for f in features if f.name not in existing_columns}
    )


def log_odds_to_probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
