"""Build analyst review queues, lift tables and review policy metrics from model scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, MODEL, SCORE, TARGET
from riskframe.functions import labels
from riskframe.functions.measures import ConfusionMatrix
from riskframe.functions.numeric import literal_array, ceil_fraction
from riskframe.operators.quantiles import Distributions
from riskframe.operators.ranking import rank_by_risk, risk_band
from riskframe.session import broadcast_if_small, snapshot
from riskframe.settings import ErrorCosts, ThresholdSettings, TierSettings

PROBABILITY = "default_probability"
_ANALYST_COLUMNS = (
    APPLICANT_ID,
    SCORE,
    "risk_tier",
    "predicted_class",
    "operating_threshold",
    "review_recommendation",
    "actual_target",
)


def decision_columns(operating_threshold: float, tiers: TierSettings) -> list[Column]:
    """Return the predicted class, risk tier and review recommendation derived from `default_probability`."""
    probability = F.col(PROBABILITY)
    return [
        (probability >= operating_threshold).cast("int").alias("predicted_class"),
        labels.risk_tier(probability, tiers, labels.TIER_TITLES).alias("risk_tier"),
        labels.review_recommendation(probability, operating_threshold, tiers).alias(
            "review_recommendation"
        ),
    ]


def compute_decile_lift(ranked_df: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute default rate, lift and cumulative capture rate per risk decile of the cases from `rank_by_risk`."""
    deciles_df = ranked_df.groupBy(risk_band(num_bands).alias("decile")).agg(
        F.count("*").alias("applicant_count"),
        F.sum(TARGET).alias("default_count"),
        F.avg(TARGET).alias("default_rate"),
        F.avg(SCORE).alias("mean_score"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
    )

    def cumulative_sum(count_col: str, max_decile: str | int) -> Column:
        return F.expr(
            f"aggregate(bands, 0L, (n, band) -> n + if(band.decile <= {max_decile}, band.{count_col}, 0))"
        )

    total_cases = cumulative_sum("applicant_count", num_bands)
    total_defaults = cumulative_sum("default_count", num_bands)
    bands_df = deciles_df.agg(
        F.collect_list(F.struct(*deciles_df.columns)).alias("bands")
    )
    return bands_df.select("bands", F.inline("bands")).select(
        *deciles_df.columns,
        F.try_divide("default_rate", total_defaults / total_cases).alias("lift"),
        (cumulative_sum("applicant_count", "decile") / total_cases).alias(
            "cumulative_applicant_share"
        ),
        F.try_divide(cumulative_sum("default_count", "decile"), total_defaults).alias(
            "cumulative_capture_rate"
        ),
    )


def compute_policy_impact(
    ranked_df: DataFrame,
    thresholds: Mapping[str, float],
    capacities: Sequence[float],
    costs: ErrorCosts,
) -> DataFrame:
    """Compute captured defaults, false reviews and missed defaults for each review policy in a single pass.

    Expects cases ranked by `rank_by_risk`. A threshold policy reviews scores at or above its threshold.
    A capacity policy, named top_<percent>, reviews that share of the highest-risk cases.
    """

    def aggregate_policy(
        name: str, threshold: float | None, capacity: float | None, is_reviewed: Column
    ) -> Column:
        is_default = F.col(TARGET) == 1
        return F.struct(
            F.lit(name).alias("policy_name"),
            F.lit(threshold).cast("double").alias("threshold"),
            F.lit(capacity).cast("double").alias("capacity"),
            F.count_if(is_reviewed).alias("reviewed"),
            F.count_if(is_reviewed & is_default).alias("captured"),
        )

    policy_aggs = [
        aggregate_policy(name, value, None, F.col(SCORE) >= value)
        for name, value in thresholds.items()
    ] + [
        aggregate_policy(
            f"top_{share * 100:g}",
            None,
            share,
            F.col("position") <= ceil_fraction(F.col("group_size"), share),
        )
        for share in capacities
    ]
    counts_df = ranked_df.agg(
        F.count("*").alias("cases"),
        F.sum(TARGET).alias("defaults"),
        F.array(*policy_aggs).alias("policies"),
    )
    matrix = ConfusionMatrix(
        tp=F.col("captured"),
        fp=F.expr("reviewed - captured"),
        fn=F.expr("defaults - captured"),
        tn=F.expr("cases - defaults - reviewed + captured"),
    )
    return (
        counts_df.where("cases > 0")
        .select("cases", "defaults", F.inline("policies"))
        .select(
            "policy_name",
            "threshold",
            "capacity",
            "reviewed",
            "captured",
            matrix.fp.alias("false_reviews"),
            matrix.fn.alias("missed"),
            matrix.flagged_rate.alias("review_rate"),
            F.try_divide("captured", "defaults").alias("capture_rate"),
            F.try_divide(matrix.fp, "reviewed").alias("false_review_rate"),
            *matrix.named("precision", "recall", "f1"),
            matrix.cost(costs).alias("total_cost"),
        )
    )


def _analyst_guidance_columns(thresholds: ThresholdSettings) -> dict[str, Column]:
    score = F.col(SCORE)
    return {
        "risk_tier": labels.analyst_tier(score, thresholds.tiers),
        "tier_action": labels.analyst_tier(
            score, thresholds.tiers, labels.TIER_ACTIONS
        ),
        "review_recommendation": labels.review_recommendation(
            score, thresholds.operating, thresholds.tiers
        ),
    }


def build_review_queue(
    scored_df: DataFrame, thresholds: ThresholdSettings
) -> DataFrame:
    """Rank all scored applicants and add their queue position, decile, tier, action and recommendation."""
    return (
        rank_by_risk(scored_df)
        .select(
            *scored_df.columns,
            F.col("position").alias("queue_position"),
            risk_band().alias("decile"),
        )
        .withColumns(_analyst_guidance_columns(thresholds))
    )


def build_top_n_queue(
    scored_df: DataFrame, thresholds: ThresholdSettings, n: int
) -> DataFrame:
    """Return the first `n` rows of the review queue, using a per-partition top-N to avoid ranking every row."""
    top_df = scored_df.orderBy(F.desc(SCORE), APPLICANT_ID).limit(n)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct((-F.col(SCORE)).alias("safety"), APPLICANT_ID, SCORE))
    )
    return (
        top_df.agg(sorted_rows.alias("head"))
        .select(F.posexplode("head"))
        .selectExpr(f"col.{APPLICANT_ID}", f"col.{SCORE}", "pos + 1L AS queue_position")
        .withColumns(_analyst_guidance_columns(thresholds))
        .drop("tier_action")
    )


def build_queue_from_predictions(predictions_df: DataFrame) -> DataFrame:
    """Rank a prediction table into a review queue, keeping whichever analyst-facing columns are present."""
    renamed_df = predictions_df.withColumnRenamed(PROBABILITY, SCORE)
    display_cols = [name for name in _ANALYST_COLUMNS if name in renamed_df.columns]
    return rank_by_risk(renamed_df.select(*display_cols)).select(
        F.col("position").alias("queue_position"), *display_cols
    )


def compute_tier_distribution(scored_df: DataFrame, tiers: TierSettings) -> DataFrame:
    """Compute the count and share of applicants in each analyst tier, per model."""
    counts_df = scored_df.groupBy(
        MODEL, labels.analyst_tier(F.col(SCORE), tiers).alias("risk_tier")
    ).count()
    return counts_df.selectExpr(
        MODEL,
        "risk_tier",
        "count AS applicant_count",
        f"count / sum(count) OVER (PARTITION BY {MODEL}) AS share",
    )


def compute_capacity_thresholds(
    scored_df: DataFrame, max_percent: int = 50
) -> DataFrame:
    """Compute the score quantile for each whole-percent review capacity, and the review volume including ties."""
    return (
        Distributions(snapshot(scored_df.select(SCORE)), [SCORE])
        .quantiles(parts=100)
        .selectExpr(
            "100 - part AS capacity_percent",
            "quantile AS implied_threshold",
            "at_or_above AS review_count",
            "at_or_above / value_count AS review_rate",
        )
        .where(F.col("capacity_percent").between(1, max_percent))
    )


def compute_threshold_sensitivity(
    scored_df: DataFrame, thresholds: ThresholdSettings
) -> DataFrame:
    """Return each applicant's decision at every threshold of the sensitivity grid."""
    guidance_df = scored_df.withColumns(_analyst_guidance_columns(thresholds))
    return explode_thresholds(
        guidance_df, thresholds.sensitivity_grid, SCORE, [APPLICANT_ID]
    )


def explode_thresholds(
    decisions_df: DataFrame,
    grid: Sequence[float],
    score_col: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Explode each row over the threshold grid, adding whether it is flagged and, if so, its `review_recommendation`."""
    is_flagged = F.col(score_col) >= F.col("threshold")
    return decisions_df.withColumn(
        "threshold", F.explode(literal_array(grid, "double"))
    ).select(
        *keep_cols,
        "threshold",
        is_flagged.alias("flagged"),
        F.when(is_flagged, F.col("review_recommendation"))
        .otherwise(labels.NOT_FLAGGED)
        .alias("recommendation"),
    )


def assign_approx_deciles(scored_df: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Assign deciles per model using nine approximate percentiles, each with a rank error of at most n / accuracy.

    No sort is required, and equal scores always fall in the same decile.
    """
    scored_df = snapshot(scored_df)
    # Stay just below each multiple of 0.1 so floating-point error in the rank cannot shift a cutoff to the next score.
    percentiles = [i / 10 - 1e-15 for i in range(1, 10)]
    cutoffs_df = scored_df.groupBy(MODEL).agg(
        F.percentile_approx(-F.col(SCORE), percentiles, accuracy).alias("cuts")
    )
    decile_expr = "1" + "".join(
        f" + int(-{SCORE} > cuts[{index}])" for index in range(len(percentiles))
    )
    joined_df = scored_df.join(broadcast_if_small(snapshot(cutoffs_df)), MODEL)
    return joined_df.selectExpr(*scored_df.columns, f"{decile_expr} AS approx_decile")
