"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import create_local_dataframe

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "doc",
    "row",
    "start",
    "count",
    "source",
    "partition",
    "result",
    "a.b",
)


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of `words` with random insertions, deletions and substitutions."""
    rng = random.Random(seed)
    edited_words = list(words)
    for new_word in random_words(10**6 + seed, num_edits):
        index = rng.randrange(len(edited_words))
        edited_words[index : index + 1] = rng.choice(
            [[], [new_word], [new_word, edited_words[index]]]
        )
    return edited_words


def join_words(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def create_partitioned_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).repartition(3)


def with_colliding_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *extra_cols))
    )


def preserves_colliding_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def levenshtein_last_row(pattern: list, text: list, anchored: bool) -> list[int]:
    """Return the last row of the standard Levenshtein dynamic programming matrix."""
    row = [index * anchored for index in range(len(text) + 1)]
    for pattern_symbol in pattern:
        previous_row, row = row, [row[0] + 1]
        for index, text_symbol in enumerate(text):
            row.append(
                min(
                    previous_row[index] + (pattern_symbol != text_symbol),
                    previous_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row
