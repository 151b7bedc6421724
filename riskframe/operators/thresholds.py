"""Compute confusion matrices over a threshold grid and select optimal thresholds.

A case is flagged when its score is at or above the threshold. Ties are broken in favour of the lowest threshold.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.columns import MODEL, SCORE
from riskframe.functions.labels import threshold_label
from riskframe.functions.measures import CONFUSION_CELLS, ConfusionMatrix
from riskframe.functions.numeric import literal_array, literal_at
from riskframe.operators.curves import outcome_count_aggs, with_outcome_indicators
from riskframe.settings import ErrorCosts, ThresholdSettings, TierSettings

# Must be a power of two so that scaling a score introduces no rounding error.
_LOOKUP_TABLE_SIZE = 128


def sweep_thresholds(
    cases_df: DataFrame, grid: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute tp, fp, fn and tn for each non-empty group at each threshold.

    Cases are aggregated once into a histogram of grid intervals, so the work doesn't grow with the grid size.
    A score curve can be passed in place of the cases it was built from.
    """
    thresholds = sorted({float(threshold) for threshold in grid})
    if not thresholds:
        raise ValueError("A threshold grid needs at least one threshold")
    interval_index = _count_thresholds_reached(thresholds).alias("reached")
    intervals = F.collect_list(F.struct("reached", "defaults", "repaid")).alias(
        "intervals"
    )
    histograms_df = (
        with_outcome_indicators(cases_df)
        .groupBy(*by, interval_index)
        .agg(*outcome_count_aggs())
        .groupBy(*by)
        .agg(intervals)
    )

    def count_expr(alias: str, count_col: str, operator: str) -> str:
        return f"aggregate(intervals, 0L, (n, i) -> n + if(i.reached {operator} step, i.{count_col}, 0)) AS {alias}"

    return (
        histograms_df.where("size(intervals) > 0")
        .select(
            "*",
            F.posexplode(literal_array(thresholds, "double")).alias(
                "step", "threshold"
            ),
        )
        .selectExpr(
            *by,
            "threshold",
            count_expr("tp", "defaults", ">"),
            count_expr("fp", "repaid", ">"),
            count_expr("fn", "defaults", "<="),
            count_expr("tn", "repaid", "<="),
        )
    )


def _count_thresholds_reached(thresholds: Sequence[float]) -> Column:
    """Count the sorted thresholds that are less than or equal to a score in [0, 1].

    Scaling by the grid step would put values such as 0.29 in the wrong interval due to floating-point error.
    Instead, a lookup table gives the count at the lower bound of the score's bucket, and the score is compared
    with the few thresholds inside that bucket.
    """
    lookup_table = [
        bisect_right(thresholds, bucket / _LOOKUP_TABLE_SIZE)
        for bucket in range(_LOOKUP_TABLE_SIZE + 1)
    ]
    base_count = literal_at(
        lookup_table, (F.col(SCORE) * _LOOKUP_TABLE_SIZE).cast("int"), "int"
    )
    max_per_bucket = max(end - start for start, end in pairwise(lookup_table))
    candidates = (
        literal_at(thresholds, base_count + offset, "double")
        for offset in range(max_per_bucket)
    )
    return sum(
        (F.when(F.col(SCORE) >= threshold, 1).otherwise(0) for threshold in candidates),
        base_count,
    )


def max_f1_threshold() -> Column:
    """Return an aggregate that selects the highest-F1 threshold of a sweep, with its confusion counts."""
    return _argmin_threshold(-ConfusionMatrix.of_columns().f1)


def min_cost_threshold(costs: ErrorCosts) -> Column:
    """Return an aggregate that selects the lowest-cost threshold of a sweep, with its confusion counts."""
    return _argmin_threshold(ConfusionMatrix.of_columns().cost(costs))


def _argmin_threshold(objective: Column) -> Column:
    return F.min_by(
        F.struct("threshold", *CONFUSION_CELLS), F.struct(objective, "threshold")
    )


def with_scenario_costs(
    sweep_df: DataFrame, scenarios: Mapping[str, ErrorCosts]
) -> DataFrame:
    """Add F1 and one `cost_<scenario>` column per scenario to a sweep."""
    matrix = ConfusionMatrix.of_columns()
    cost_cols = [
        matrix.cost(costs).alias(f"cost_{name}") for name, costs in scenarios.items()
    ]
    return sweep_df.select("*", *matrix.named("f1"), *cost_cols)


def build_threshold_analysis(sweep_df: DataFrame, tiers: TierSettings) -> DataFrame:
    """Return precision, recall, F1, error counts and a business label for each threshold."""
    return sweep_df.select(
        "*",
        *ConfusionMatrix.of_columns().named("precision", "recall", "f1"),
        threshold_label(F.col("threshold"), tiers).alias("business_label"),
    ).drop("tn")


def with_classification_metrics(sweep_df: DataFrame) -> DataFrame:
    metric_cols = ConfusionMatrix.of_columns().named(
        "flagged_count", "accuracy", "precision", "recall", "f1"
    )
    return sweep_df.select("*", *metric_cols)


def find_optimal_thresholds(
    sweep_df: DataFrame, scenarios: Mapping[str, ErrorCosts], by: Sequence[str]
) -> DataFrame:
    """Find the minimum-cost and F1-optimal thresholds, and the cost of each, per group and cost scenario."""
    optimal_df = sweep_df.groupBy(*by).agg(
        max_f1_threshold().alias("best"),
        *(
            min_cost_threshold(costs).alias(f"cheapest_{index}")
            for index, costs in enumerate(scenarios.values())
        ),
    )
    best_f1_matrix = ConfusionMatrix.of_columns("best")
    scenario_structs = [
        F.struct(
            F.lit(name).alias("scenario"),
            F.lit(costs.missed_default).alias("fn_cost"),
            F.lit(costs.false_review).alias("fp_cost"),
            F.col(f"cheapest_{index}.threshold").alias("cost_min_threshold"),
            ConfusionMatrix.of_columns(f"cheapest_{index}")
            .cost(costs)
            .alias("min_cost"),
            F.col("best.threshold").alias("f1_optimal_threshold"),
            best_f1_matrix.f1.alias("f1_at_optimal"),
            best_f1_matrix.cost(costs).alias("cost_at_f1_optimal"),
        )
        for index, (name, costs) in enumerate(scenarios.items())
    ]
    return optimal_df.select(*by, F.inline(F.array(*scenario_structs)))


def backtest_thresholds(
    cases_df: DataFrame, period_col: str, threshold_settings: ThresholdSettings
) -> DataFrame:
    """Backtest each threshold policy per model: select a threshold on prior periods and evaluate it on the current one.

    Each model's first period has no history and is omitted. Confusion counts are additive across periods, so one
    sweep covers every expanding window. `excess_cost` is the cost relative to the period's own minimum-cost threshold.
    """
    prior_window = (
        Window.partitionBy(MODEL, "threshold")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = F.struct(
        *(F.sum(cell).over(prior_window).alias(cell) for cell in CONFUSION_CELLS)
    )
    sweep_df = sweep_thresholds(
        cases_df,
        [*threshold_settings.grid, threshold_settings.default],
        [MODEL, period_col],
    ).withColumn("history", prior_counts)
    current = ConfusionMatrix.of_columns()
    prior = ConfusionMatrix.of_columns("history")
    is_on_grid = F.col("threshold").isin(*threshold_settings.grid)
    objectives = {
        "default": F.col("threshold") != threshold_settings.default,
        "f1_optimal": F.struct(~is_on_grid, -prior.f1),
        "cost_min": F.struct(~is_on_grid, prior.cost(threshold_settings.costs)),
    }
    selected_df = (
        sweep_df.where(prior.case_count > 0)
        .groupBy(MODEL, period_col, prior.case_count.alias("history_count"))
        .agg(
            F.map_from_arrays(
                F.lit([*objectives]),
                F.array(*map(_argmin_threshold, objectives.values())),
            ).alias("by"),
            F.min(F.when(is_on_grid, current.cost(threshold_settings.costs))).alias(
                "least_cost"
            ),
        )
        .select("*", F.explode("by").alias("policy_name", "cells"))
    )
    matrix = ConfusionMatrix.of_columns("cells")
    return selected_df.select(
        MODEL,
        period_col,
        "policy_name",
        "history_count",
        "cells.*",
        *matrix.named("f1"),
        matrix.cost(threshold_settings.costs).alias("total_cost"),
        (matrix.cost(threshold_settings.costs) - F.col("least_cost")).alias(
            "excess_cost"
        ),
    )


def find_nearest_threshold(requested: float, grid: Sequence[float]) -> float:
    """Return the nearest grid point, using exact decimal distances so that a midpoint is a true tie."""
    return min(
        sorted(grid),
        key=lambda point: abs(Fraction(str(point)) - Fraction(str(requested))),
    )


def compute_what_if(
    cases_df: DataFrame,
    requested: Sequence[float],
    grid: Sequence[float],
    costs: ErrorCosts,
) -> DataFrame:
    """Compute errors and cost at the grid point nearest each requested threshold, plus the cost at the F1 optimum."""
    requests = [
        {"requested_threshold": r, "threshold": find_nearest_threshold(r, grid)}
        for r in requested
    ]
    counts_by_threshold = F.map_from_entries(
        F.collect_list(F.struct("threshold", F.struct(*CONFUSION_CELLS)))
    )
    results_df = (
        sweep_thresholds(cases_df, grid)
        .agg(max_f1_threshold().alias("best"), counts_by_threshold.alias("grid"))
        .where("best IS NOT NULL")
        .select(
            "*",
            F.inline(
                literal_array(
                    requests, "struct<requested_threshold: double, threshold: double>"
                )
            ),
        )
        .withColumn("cells", F.col("grid")[F.col("threshold")])
    )
    matrix = ConfusionMatrix.of_columns("cells")
    return results_df.select(
        "requested_threshold",
        "threshold",
        *matrix.named(
            *CONFUSION_CELLS,
            "precision",
            "recall",
            "f1",
            "false_positive_rate",
            "false_negative_rate",
        ),
        matrix.cost(costs).alias("total_cost"),
        ConfusionMatrix.of_columns("best").cost(costs).alias("cost_at_f1_optimal"),
    )


def build_classification_report(
    sweep_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class metrics and their macro and weighted averages from a single-threshold sweep."""
    default_matrix = ConfusionMatrix.of_columns()
    repaid_matrix = default_matrix.for_other_class()

    def build_row(
        label: str,
        repaid_weight: Column | int,
        default_weight: Column | int,
        support: Column,
    ) -> Column:
        def weighted_mean(metric: str) -> Column:
            weighted_sum = (
                getattr(repaid_matrix, metric) * repaid_weight
                + getattr(default_matrix, metric) * default_weight
            )
            return (weighted_sum / (repaid_weight + default_weight)).alias(metric)

        metric_cols = map(weighted_mean, ("precision", "recall", "f1"))
        return F.struct(
            F.lit(label).alias("class_label"), *metric_cols, support.alias("support")
        )

    report_rows = F.array(
        build_row("0", 1, 0, repaid_matrix.support),
        build_row("1", 0, 1, default_matrix.support),
        build_row("macro avg", 1, 1, default_matrix.case_count),
        build_row(
            "weighted avg",
            repaid_matrix.support,
            default_matrix.support,
            default_matrix.case_count,
        ),
    )
    return sweep_df.select(
        *by, F.inline(report_rows), *default_matrix.named("accuracy")
    )


def build_confusion_matrix(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot a sweep to one row per (actual, predicted) class pair, with its share of the actual class."""
    unpivot_expr = F.expr(
        "stack(4, 0, 0, tn, tn + fp, 0, 1, fp, tn + fp, 1, 0, fn, fn + tp, 1, 1, tp, fn + tp)"
        " AS (actual_class, predicted_class, case_count, class_size)"
    )
    return (
        sweep_df.select(*by, "threshold", unpivot_expr)
        .withColumn("share_of_class", F.try_divide("case_count", "class_size"))
        .drop("class_size")
    )
