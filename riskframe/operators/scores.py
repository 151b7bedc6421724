"""Filter and deduplicate the score log.

The log contains duplicate rows, invalid scores and rows whose outcome is not yet known. A *scored* row has
a score in [0, 1]; a *case* is a scored row whose target is 0 or 1. Evaluation operators take cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, MODEL, SCORE, TARGET
from riskframe.sources.schemas import require_columns


def has_score() -> Column:
    """Check that the score is in [0, 1]. This also excludes NaN, which Spark orders above 1."""
    return F.col(SCORE).between(0, 1)


def has_outcome() -> Column:
    return F.col(TARGET).isin(0, 1)


def scored_rows(
    log_df: DataFrame, *extra_cols: str, model: str | None = None
) -> DataFrame:
    """Return deduplicated rows with a valid score, including `extra_cols`, optionally filtered to one `model`."""
    require_columns(
        log_df.columns, [MODEL, APPLICANT_ID, SCORE, *extra_cols], "The score log"
    )
    if model is None:
        return (
            log_df.where(has_score())
            .select(MODEL, APPLICANT_ID, SCORE, *extra_cols)
            .distinct()
        )
    return (
        log_df.where(has_score() & (F.col(MODEL) == model))
        .select(APPLICANT_ID, SCORE, *extra_cols)
        .distinct()
    )


def labelled_cases(
    log_df: DataFrame, *extra_cols: str, model: str | None = None
) -> DataFrame:
    """Return the scored rows whose outcome is known."""
    require_columns(log_df.columns, [TARGET], "The score log")
    return scored_rows(log_df.where(has_outcome()), TARGET, *extra_cols, model=model)
