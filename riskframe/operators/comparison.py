"""Model comparison: leaderboards, case alignment, AUC lift and swap-set analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, MODEL, SCORE, TARGET
from riskframe.functions.measures import ConfusionMatrix
from riskframe.functions.numeric import literal_array, coalesce_zero, ceil_fraction
from riskframe.operators.curves import (
    confusion_at_threshold,
    ranking_metric_aggs,
    roc_auc,
    build_score_curve,
)
from riskframe.operators.ranking import rank_by_risk
from riskframe.operators.scores import has_outcome, has_score
from riskframe.operators.thresholds import (
    max_f1_threshold,
    min_cost_threshold,
    sweep_thresholds,
)
from riskframe.session import broadcast_if_small, snapshot
from riskframe.settings import ThresholdSettings

LEADERBOARD_METRICS = (
    "roc_auc",
    "average_precision",
    "precision_default",
    "recall_default",
    "f1_default",
    "f1_at_optimal",
)


def build_comparison_table(
    curve: DataFrame, thresholds: ThresholdSettings
) -> DataFrame:
    """Return one row per model in a score curve, with ranking metrics and performance at three thresholds.

    Columns ending in _default use the default threshold, _selected the threshold that maximizes
    F1 and _cost_min the threshold that minimizes cost.
    """
    default_matrix = confusion_at_threshold(thresholds.default)
    metrics = curve.groupBy(MODEL).agg(
        default_matrix.case_count.alias("case_count"),
        *ranking_metric_aggs(),
        default_matrix.precision.alias("precision_default"),
        default_matrix.recall.alias("recall_default"),
        default_matrix.f1.alias("f1_default"),
    )
    max_f1_matrix = ConfusionMatrix.of_columns("best")
    min_cost_matrix = ConfusionMatrix.of_columns("cheap")
    optimal_thresholds = (
        sweep_thresholds(curve, thresholds.grid, [MODEL])
        .groupBy(MODEL)
        .agg(
            max_f1_threshold().alias("best"),
            min_cost_threshold(thresholds.costs).alias("cheap"),
        )
        .select(
            MODEL,
            F.col("best.threshold").alias("f1_optimal_threshold"),
            max_f1_matrix.f1.alias("f1_at_optimal"),
            max_f1_matrix.precision.alias("precision_selected"),
            max_f1_matrix.recall.alias("recall_selected"),
            max_f1_matrix.flagged_count.alias("review_volume_selected"),
            max_f1_matrix.fn.alias("missed_defaults_selected"),
            F.col("cheap.threshold").alias("cost_min_threshold"),
            min_cost_matrix.cost(thresholds.costs).alias("min_cost"),
            min_cost_matrix.flagged_count.alias("review_volume_cost_min"),
            min_cost_matrix.fn.alias("missed_defaults_cost_min"),
        )
    )
    return metrics.join(optimal_thresholds, MODEL)


def build_leaderboard(
    comparison: DataFrame, metrics: Sequence[str] = LEADERBOARD_METRICS
) -> DataFrame:
    """Unpivot the comparison table, adding each metric's best value and flagging every model that reaches it."""
    values = snapshot(comparison.select(MODEL, *metrics)).unpivot(
        MODEL, list(metrics), "metric", "metric_value"
    )
    best_values = values.groupBy("metric").agg(
        F.max("metric_value").alias("best_value")
    )
    return values.join(F.broadcast(best_values), "metric").selectExpr(
        MODEL,
        "metric",
        "metric_value",
        "best_value",
        "coalesce(metric_value = best_value, false) AS is_best",
    )


def deduplicate_score_log(score_log: DataFrame) -> DataFrame:
    """Return distinct (model, applicant, score, target) rows, nulling the score unless it and the outcome are valid."""
    score = F.when(has_score() & has_outcome(), F.col(SCORE)).alias(SCORE)
    return score_log.select(MODEL, APPLICANT_ID, score, TARGET).distinct()


def check_case_alignment(deduped_log: DataFrame, champion: str) -> DataFrame:
    """Compare each challenger's cases with the champion's by applicant and outcome.

    Expects the output of `deduplicate_score_log`.
    """
    outcomes = deduped_log.select(
        MODEL,
        APPLICANT_ID,
        F.when(has_score() & has_outcome(), F.col(TARGET)).alias("own"),
    )
    champion_cases = outcomes.where(
        (F.col(MODEL) == champion) & F.col("own").isNotNull()
    )
    counts = snapshot(
        outcomes.join(
            champion_cases.select(APPLICANT_ID, F.col("own").alias("theirs")),
            APPLICANT_ID,
            "left",
        )
        .groupBy(MODEL)
        .agg(
            F.expr("count_if(own = theirs) AS matching_count"),
            F.expr("count_if(own != theirs) AS conflicting_count"),
            F.expr("count_if(own IS NOT NULL AND theirs IS NULL) AS only_model_count"),
        )
    )
    champion_count = (
        counts.where(F.col(MODEL) == champion)
        .agg(coalesce_zero(F.sum("matching_count")))
        .scalar()
    )
    return (
        counts.where(F.col(MODEL) != champion)
        .withColumn(
            "only_champion_count",
            champion_count - F.expr("matching_count + conflicting_count"),
        )
        .withColumn(
            "aligned",
            F.expr("conflicting_count + only_model_count + only_champion_count = 0"),
        )
    )


def compute_auc_lift(
    score_log: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute both AUCs and their difference for each (base, new) model pair, using only their shared cases."""
    models = sorted({model for pair in pairs for model in pair})
    # Pivot to one row per applicant and outcome, so a single aggregation both deduplicates and joins the scores.
    scores = F.array(
        *(F.max(F.when(F.col(MODEL) == model, F.col(SCORE))) for model in models)
    )
    pivoted = (
        score_log.where(F.col(MODEL).isin(models) & has_score() & has_outcome())
        .groupBy(APPLICANT_ID, TARGET)
        .agg(scores.alias("scores"))
    )
    pair_specs = [
        {
            "pair": index,
            "is_new": is_new,
            "own": models.index(model),
            "other": models.index(other_model),
        }
        for index, (base, new) in enumerate(pairs)
        for is_new, model, other_model in ((False, base, new), (True, new, base))
    ]
    shared_cases = (
        pivoted.select(
            "*",
            F.inline(
                literal_array(
                    pair_specs, "struct<pair int, is_new boolean, own int, other int>"
                )
            ),
        )
        .where("scores[own] IS NOT NULL AND scores[other] IS NOT NULL")
        .selectExpr("pair", "is_new", TARGET, f"scores[own] AS {SCORE}")
    )
    auc_by_pair = (
        build_score_curve(shared_cases, ["pair", "is_new"])
        .groupBy("pair", "is_new")
        .agg(F.expr("sum(defaults + repaid) AS cases"), roc_auc().alias("auc"))
        .groupBy("pair")
        .agg(
            F.max("cases").alias("cases"),
            F.expr("max(auc) FILTER (WHERE NOT is_new) AS base_auc"),
            F.expr("max(auc) FILTER (WHERE is_new) AS new_auc"),
        )
    )
    requested_pairs = score_log.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(literal_array(pairs, "array<string>")).alias("pair", "names")
    )
    return requested_pairs.join(F.broadcast(auc_by_pair), "pair", "left").selectExpr(
        "names[0] AS base_model",
        "names[1] AS new_model",
        "coalesce(cases, 0) AS shared_count",
        "base_auc",
        "new_auc",
        "new_auc - base_auc AS auc_lift",
        "coalesce(new_auc > base_auc, false) AS improved",
    )


def compute_swap_sets(cases: DataFrame, champion: str, capacity: float) -> DataFrame:
    """For each challenger, count applicants reviewed by it, the champion, both or neither at equal capacity."""
    champion_cases = cases.where(F.col(MODEL) == champion).select(
        APPLICANT_ID, TARGET, F.col(SCORE).alias("theirs")
    )
    shared_cases = cases.where(F.col(MODEL) != champion).join(
        champion_cases, [APPLICANT_ID, TARGET]
    )
    stacked_scores = shared_cases.selectExpr(
        f"{MODEL} AS challenger",
        APPLICANT_ID,
        TARGET,
        f"stack(2, true, theirs, {SCORE}, false, {SCORE}, NULL) AS (by_champion, {SCORE}, other_score)",
    )
    ranked = rank_by_risk(stacked_scores, ["challenger", "by_champion"])
    review_limit = ceil_fraction(F.col("group_size"), capacity)
    # Use each challenger's last reviewed applicant as a cutoff to avoid joining its ranking to the champion's.
    cutoffs = ranked.where(
        ~F.col("by_champion") & (F.col("position") == review_limit)
    ).selectExpr("challenger", f"{SCORE} AS last_score", f"{APPLICANT_ID} AS last_id")
    champion_flagged = F.col("position") <= review_limit
    challenger_flagged = F.expr(
        f"if(other_score = last_score, {APPLICANT_ID} <= last_id, other_score > last_score)"
    )
    swap_set_conditions = {
        "both": champion_flagged & challenger_flagged,
        "champion_only": champion_flagged & ~challenger_flagged,
        "challenger_only": ~champion_flagged & challenger_flagged,
        "neither": ~champion_flagged & ~challenger_flagged,
    }
    swap_set_aggs = (
        F.struct(
            F.lit(name).alias("reviewed_by"),
            F.count_if(is_member).alias("applicant_count"),
            F.count_if(is_member & (F.col(TARGET) == 1)).alias("default_count"),
        )
        for name, is_member in swap_set_conditions.items()
    )
    return (
        ranked.where("by_champion")
        .join(broadcast_if_small(snapshot(cutoffs)), "challenger")
        .groupBy("challenger")
        .agg(F.array(*swap_set_aggs).alias("sets"))
        .select("challenger", F.inline("sets"))
        .withColumn("default_rate", F.try_divide("default_count", "applicant_count"))
    )
