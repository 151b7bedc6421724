"""Jobs that build and analyse the champion model's manual review queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import review, thresholds
from riskframe.operators.scores import scored_rows
from riskframe.plans.portfolio import Portfolio
from riskframe.settings import DEFAULTS, ErrorCosts, Settings


def review_queue(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all scored applicants by risk, with decile, tier, action and recommendation."""
    return review.build_review_queue(
        Portfolio(spark, data_dir, settings).champion_scores(), settings.thresholds
    )


def review_queue_top(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS, size: int = 25
) -> DataFrame:
    """Return the `size` highest-risk applicants in the review queue."""
    return review.build_top_n_queue(
        Portfolio(spark, data_dir, settings).champion_scores(),
        settings.thresholds,
        size,
    )


def risk_tier_distribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count applicants by model and risk tier."""
    scores = scored_rows(Portfolio(spark, data_dir, settings).score_log())
    return review.compute_tier_distribution(scores, settings.thresholds.tiers)


def approx_score_deciles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each logged score an approximate risk decile per model, for when exact ranking is too expensive."""
    return review.assign_approx_deciles(
        scored_rows(Portfolio(spark, data_dir, settings).score_log())
    )


def capacity_implied_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    max_percent: int = 50,
) -> DataFrame:
    """Compute the score threshold and resulting review volume for each review capacity."""
    return review.compute_capacity_thresholds(
        Portfolio(spark, data_dir, settings).champion_scores(), max_percent
    )


def threshold_what_if(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    requested: Sequence[float] = (0.5, 0.657, 0.99),
    costs: tuple[int, int] | None = None,
) -> DataFrame:
    """Compute the errors and cost at each requested threshold, alongside the cost at the F1-optimal threshold.

    `costs` is a (false negative, false positive) cost pair and defaults to the configured scenario.
    """
    cases = Portfolio(spark, data_dir, settings).champion_cases()
    error_costs = ErrorCosts(*costs) if costs else settings.thresholds.costs
    return thresholds.compute_what_if(
        cases, requested, settings.thresholds.grid, error_costs
    )


def applicant_threshold_sensitivity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how each applicant's review decision changes with the threshold."""
    scores = Portfolio(spark, data_dir, settings).champion_scores()
    return review.compute_threshold_sensitivity(scores, settings.thresholds)
