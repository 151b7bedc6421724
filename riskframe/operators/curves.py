"""Ranking metrics: exact ROC and precision-recall curves, and the areas under them.

All metrics are derived from the *score curve*: one row per group and distinct score, with the `defaults`
and `repaid` counts at that score, cumulative `tp` and `fp` counts at or above it, and the group totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.columns import SCORE, TARGET
from riskframe.functions.measures import ConfusionMatrix
from riskframe.functions.numeric import coalesce_zero
from riskframe.operators.ranking import with_running_totals
from riskframe.session import broadcast_if_small, snapshot

_CURVE_COLUMN_RENAMES = {"defaults_running": "tp", "repaid_running": "fp"}


def with_outcome_indicators(cases: DataFrame) -> DataFrame:
    """Add `defaults` and `repaid` indicator columns, unless the input already has them (as a score curve does)."""
    if "defaults" in cases.columns:
        return cases
    return cases.selectExpr("*", f"{TARGET} AS defaults", f"1 - {TARGET} AS repaid")


def outcome_count_aggs() -> list[Column]:
    """Return aggregates that sum `defaults` and `repaid` over cases with outcome indicators or a score curve."""
    return [F.sum(name).alias(name) for name in ("defaults", "repaid")]


def count_outcomes_by_score(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count outcomes per group and distinct score, collapsing tied cases into one row."""
    return with_outcome_indicators(cases).groupBy(*by, SCORE).agg(*outcome_count_aggs())


def build_score_curve(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    cumulative = with_running_totals(
        count_outcomes_by_score(cases, by), by, [F.desc(SCORE)], ["defaults", "repaid"]
    )
    return cumulative.withColumnsRenamed(_CURVE_COLUMN_RENAMES)


def roc_auc() -> Column:
    """Return the ROC-AUC aggregate over a score curve.

    This is the probability that a defaulted case scores higher than a repaid one, with ties counting as half.
    """
    concordant_pairs = "sum(repaid * (tp - defaults / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, double(sum(defaults)) * sum(repaid))"
    )


def average_precision() -> Column:
    """Return the average precision aggregate over a score curve: the mean precision at each default's score.

    Terms are summed as decimals so that summation order cannot break a tie between two models.
    """
    terms = (
        "if(defaults > 0, cast(defaults * (tp / (tp + fp)) AS decimal(34, 18)), NULL)"
    )
    return F.expr(f"try_divide(double(sum({terms})), sum(defaults))")


def ranking_metric_aggs() -> list[Column]:
    return [roc_auc().alias("roc_auc"), average_precision().alias("average_precision")]


def confusion_at_threshold(threshold: float) -> ConfusionMatrix:
    """Return confusion matrix aggregates over a score curve, flagging scores at or above `threshold`."""
    is_flagged = F.col(SCORE) >= threshold

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col(column))))

    return ConfusionMatrix(
        tp=sum_if("defaults", is_flagged),
        fp=sum_if("repaid", is_flagged),
        fn=sum_if("defaults", ~is_flagged),
        tn=sum_if("repaid", ~is_flagged),
    )


def compute_ranking_metrics(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact `roc_auc` (null with one class) and `average_precision` (null without defaults) per group."""
    return build_score_curve(cases, by).groupBy(*by).agg(*ranking_metric_aggs())


def compute_roc_points(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    return curve.select(
        *by,
        F.col(SCORE).alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "defaults_total").alias("true_positive_rate"),
        F.try_divide("fp", "repaid_total").alias("false_positive_rate"),
    )


def compute_precision_recall_points(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    ap_by_group = curve.groupBy(*by).agg(average_precision().alias("average_precision"))
    return curve.join(broadcast_if_small(snapshot(ap_by_group)), list(by)).select(
        *by,
        F.col(SCORE).alias("threshold"),
        F.expr("tp + fp").alias("flagged_count"),
        F.expr("tp / (tp + fp)").alias("precision"),
        F.try_divide("tp", "defaults_total").alias("recall"),
        "average_precision",
    )


def estimate_ranking_metrics(
    cases: DataFrame,
    by: Sequence[str],
    bins: int = 16_384,
    auc_tolerance: float = 0.002,
    precision_tolerance: float = 0.01,
) -> DataFrame:
    """Approximate ROC-AUC and average precision from a fixed-size histogram, without sorting the scores.

    Only the order within each bin is unknown, so the error can be bounded from the histogram. If a group
    exceeds either tolerance, its high-error bins are re-aggregated by exact score.
    """
    binned = with_outcome_indicators(cases).withColumn(
        "bin", F.floor(F.col(SCORE) * bins)
    )
    counts = binned.groupBy(*by, "bin").agg(
        *outcome_count_aggs(), F.min(SCORE).alias(SCORE), F.max(SCORE).alias("top")
    )
    window = (
        Window.partitionBy(*by)
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_repaid = F.sum("repaid").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_uncertain = F.expr(f"{SCORE} < top AND defaults > 0")
    upper = F.expr("tp / (tp + fp - repaid)")
    lower = F.expr("(tp - defaults + 1) / (tp - defaults + 1 + fp)")
    # Both metrics are means over defaults. Bound each bin's error per default, as a multiple of the tolerance.
    error_bounds = {
        "auc_error": coalesce_zero(
            F.when(is_uncertain, F.try_divide("repaid", total_repaid) / 2)
        )
        / auc_tolerance,
        "precision_error": coalesce_zero(F.when(is_uncertain, upper - lower))
        / precision_tolerance,
    }
    running_totals = {
        "tp": F.sum("defaults").over(window),
        "fp": F.sum("repaid").over(window),
    }
    curve = snapshot(counts.withColumns(running_totals).withColumns(error_bounds))

    group_window = Window.partitionBy(*by)
    exceeds_tolerance = [
        F.sum((F.col(error) - 1) * F.col("defaults")).over(group_window) > 0
        for error in error_bounds
    ]
    coarse_bins = (
        curve.withColumn("group_misses", F.greatest(*exceeds_tolerance))
        .where(F.col("group_misses") & (F.greatest(*error_bounds) > 1))
        .select(*by, "bin")
    )
    if not coarse_bins.isEmpty():
        keys = [*by, "bin"]
        columns = [*by, SCORE, "defaults", "repaid"]
        coarse_bins = broadcast_if_small(coarse_bins)
        refined = binned.join(coarse_bins, keys, "left_semi").select(*columns)
        curve = build_score_curve(
            curve.join(coarse_bins, keys, "left_anti")
            .select(*columns)
            .unionByName(refined),
            by,
        )
    return curve.groupBy(*by).agg(
        F.expr("sum(defaults + repaid)").alias("case_count"),
        F.sum("defaults").alias("default_count"),
        roc_auc().alias("approx_roc_auc"),
        average_precision().alias("approx_average_precision"),
    )
