"""A Parquet table optimized for point lookups without a full scan."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import quote_identifier
from riskframe.session import create_local_dataframe

_ROWS_PER_PAGE = 1024
_MAX_RANGES = 128


class LookupTable:
    """A table sorted by an integer key and written in small pages, so Parquet can skip pages by min/max statistics."""

    def __init__(self, df: DataFrame, key: str, path: str) -> None:
        df.orderBy(key).write.option(
            "parquet.page.row.count.limit", _ROWS_PER_PAGE
        ).mode("overwrite").parquet(path)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(path)
        self._key = quote_identifier(key)

    def rows_of(self, keys: Iterable[int | None]) -> DataFrame:
        """Return the rows matching `keys`.

        Parquet prunes pages on range predicates but not IN lists, so the keys are also pushed down as ranges,
        split at the largest gaps.
        """
        sorted_keys = sorted(set(keys) - {None})
        if not sorted_keys:
            return self.rows.limit(0)
        split_indices = heapq.nlargest(
            _MAX_RANGES - 1,
            range(1, len(sorted_keys)),
            key=lambda i: sorted_keys[i] - sorted_keys[i - 1],
        )
        bounds = pairwise([0, *sorted(split_indices), len(sorted_keys)])
        range_predicates = [
            f"{self._key} >= {sorted_keys[start]}L AND {self._key} <= {sorted_keys[stop - 1]}L"
            for start, stop in bounds
        ]
        keys_df = create_local_dataframe(
            self.rows.sparkSession, zip(sorted_keys), f"{self._key} long"
        )
        return self.rows.where(_build_or_predicate(range_predicates)).join(
            F.broadcast(keys_df), keys_df.columns, "semi"
        )


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Combine conditions with OR as a balanced tree to limit expression depth."""
    mid = len(conditions) // 2
    return (
        f"({_build_or_predicate(conditions[:mid])}) OR ({_build_or_predicate(conditions[mid:])})"
        if mid
        else conditions[0]
    )
