"""Jobs for model risk management: lift, review policies, calibration, drift and fairness, overall and by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.periods import truncate_to_period
from riskframe.operators import calibration, drift, fairness
from riskframe.operators.proxies import compute_proxy_associations
from riskframe.operators.ranking import rank_by_risk
from riskframe.operators.scores import labelled_cases, scored_rows
from riskframe.operators.thresholds import backtest_thresholds
from riskframe.plans import publishing
from riskframe.plans.portfolio import Portfolio, get_feature_columns
from riskframe.session import run_in_parallel, snapshot
from riskframe.settings import DEFAULTS, Settings
from riskframe.sources.outputs import Outputs


def score_decile_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the champion model's lift by score decile."""
    ranked = rank_by_risk(Portfolio(spark, data_dir, settings).champion_cases())
    return publishing.publish_deciles(Outputs(spark, output_dir), ranked)


def review_policy_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    manifest_path: str | None = None,
) -> DataFrame:
    """Compare threshold and capacity policies by true positives, false positives and cost.

    Thresholds are read from the manifest at `manifest_path` if given, and otherwise optimised on the evaluated cases.
    """
    outputs = Outputs(spark, output_dir)
    manifest = outputs.files.read_json(manifest_path) if manifest_path else {}
    if manifest_path and not manifest:
        raise FileNotFoundError(f"No manifest at {manifest_path}")
    ranked = rank_by_risk(Portfolio(spark, data_dir, settings).champion_cases())
    policy = (
        manifest["threshold_policy"]
        if manifest
        else publishing.derive_threshold_policy(ranked, settings)
    )
    return publishing.publish_policies(outputs, ranked, policy, settings)


def calibration_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the champion's predicted risk with observed default rates overall, by decile and by tier."""
    ranked = rank_by_risk(Portfolio(spark, data_dir, settings).champion_cases())
    return publishing.publish_calibration(Outputs(spark, output_dir), ranked, settings)


def drift_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the training and holdout distributions of the champion's main features."""
    return publish_drift(
        Portfolio(spark, data_dir, settings), Outputs(spark, output_dir)
    )


def publish_drift(portfolio: Portfolio, outputs: Outputs) -> DataFrame:
    settings = portfolio.settings
    features, holdout = run_in_parallel(
        portfolio.spark,
        lambda: portfolio.with_features(
            portfolio.applications(), settings.champion.feature_set
        ),
        portfolio.holdout,
    )
    report = drift.compute_feature_drift(features, holdout.contains(), settings.drift)
    return outputs.write_report("drift", report, F.desc_nulls_last("psi"), "feature")


def fairness_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the champion's error rates across sensitive groups at its operating threshold."""
    portfolio = Portfolio(spark, data_dir, settings)
    cases = portfolio.champion_cases(
        *fairness.present_attributes(portfolio.score_log(), settings.fairness)
    )
    return publishing.publish_fairness(
        Outputs(spark, output_dir), snapshot(cases), settings
    )


def proxy_feature_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the association between each champion feature and each sensitive attribute to detect proxies."""
    portfolio = Portfolio(spark, data_dir, settings)
    features = portfolio.with_features(
        portfolio.applications(), settings.champion.feature_set
    )
    return compute_proxy_associations(
        features,
        get_feature_columns(features.drop(*portfolio.mostly_empty())),
        settings.fairness,
    )


def out_of_time_validation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each month's threshold, chosen from earlier months only, against that month's optimal cost."""
    cases = labelled_cases(
        Portfolio(spark, data_dir, settings).score_log(), "scored_at"
    )
    monthly_cases = cases.withColumn(
        "cohort_month", truncate_to_period("scored_at", "month")
    )
    return backtest_thresholds(monthly_cases, "cohort_month", settings.thresholds)


def cohort_performance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track the champion's ranking metrics and calibration by month and product."""
    cohort_columns = {
        "cohort_month": truncate_to_period("scored_at", "month"),
        "product": F.coalesce("name_contract_type", F.lit("(unknown)")),
    }
    cases = Portfolio(spark, data_dir, settings).champion_cases(
        "scored_at", "name_contract_type"
    )
    return calibration.group_performance(
        cases.withColumns(cohort_columns), list(cohort_columns)
    )


def cohort_fairness(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track the champion's error-rate gaps between sensitive groups by quarter."""
    portfolio = Portfolio(spark, data_dir, settings)
    cases = portfolio.champion_cases(
        "scored_at",
        *fairness.present_attributes(portfolio.score_log(), settings.fairness),
    ).withColumn("cohort_quarter", truncate_to_period("scored_at", "quarter"))
    return fairness.gaps_by_cohort(
        cases, "cohort_quarter", settings.thresholds.operating, settings.fairness
    )


def cohort_score_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each model's monthly score drift against its baseline period."""
    scores = scored_rows(Portfolio(spark, data_dir, settings).score_log(), "scored_at")
    return drift.compute_monthly_score_drift(scores, settings.drift)
