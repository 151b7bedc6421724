"""Display labels for scores, thresholds and drift values in reports and review queues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.settings import TierSettings

# Each tuple is ordered from the lowest band to the highest.
TIER_NAMES = ("Low", "Medium", "High")
TIER_TITLES = ("Low Risk", "Medium Risk", "High Risk")
TIER_ACTIONS = (
    "Standard Processing",
    "Additional Review Recommended",
    "Manual Risk Review Required",
)
THRESHOLD_LABELS = (
    "Very aggressive screening",
    "Broad manual review queue",
    "Balanced risk screening",
    "Conservative high-risk flag",
)
SHIFT_LABELS = ("low shift", "moderate shift", "high shift")
SHIFT_THRESHOLDS = (0.10, 0.25)

# Recommended actions shown to the analyst for an application.
MANUAL_REVIEW = "Route to manual review ({tier} risk tier)"
ANALYST_REVIEW = "Analyst review recommended due to high risk tier"
STANDARD_QUEUE = "Standard processing queue; no automated approval decision"
NOT_FLAGGED = "Standard processing queue"


def _first_matching_label(
    conditions: Sequence[Column], labels: Sequence[str | Column]
) -> Column:
    """Return the label of the first true condition, defaulting to the last label."""
    case_expr = F.when(conditions[0], labels[0])
    for condition, label in zip(conditions[1:], labels[1:]):
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(labels[-1])


def risk_tier(
    score: Column, tiers: TierSettings, labels: Sequence[str] = TIER_NAMES
) -> Column:
    """Return the model's risk tier. A score on a boundary falls into the higher tier."""
    return _first_matching_label([score < tiers.low, score < tiers.medium], labels)


def analyst_tier(
    score: Column, tiers: TierSettings, labels: Sequence[str] = TIER_TITLES
) -> Column:
    """Return the tier shown in review queues. Unlike in `risk_tier`, Medium includes its upper bound."""
    return _first_matching_label([score < tiers.low, score <= tiers.medium], labels)


def review_recommendation(
    score: Column, operating_threshold: float, tiers: TierSettings
) -> Column:
    """Recommend manual review for flagged applications, and analyst review for unflagged ones in the High tier."""
    manual_review_label = risk_tier(
        score, tiers, [MANUAL_REVIEW.format(tier=name.lower()) for name in TIER_NAMES]
    )
    return _first_matching_label(
        [score >= operating_threshold, score >= tiers.medium],
        [manual_review_label, ANALYST_REVIEW, STANDARD_QUEUE],
    )


def threshold_label(threshold: Column, tiers: TierSettings) -> Column:
    """Return the screening policy label for a decision threshold."""
    upper_bounds = (tiers.low, tiers.medium, tiers.high)
    return _first_matching_label(
        [threshold < bound for bound in upper_bounds], THRESHOLD_LABELS
    )


def shift_label(psi: Column) -> Column:
    """Label a population stability index (PSI) using the conventional thresholds."""
    conditions = [psi.isNull(), *(psi < threshold for threshold in SHIFT_THRESHOLDS)]
    return _first_matching_label(conditions, ["unavailable", *SHIFT_LABELS])


def contribution_direction(
    value: Column, positive: str = "increases risk", negative: str = "decreases risk"
) -> Column:
    """Label whether a contribution increases or decreases risk. Zero counts as an increase."""
    return _first_matching_label([value >= 0], [positive, negative])
