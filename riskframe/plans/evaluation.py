"""Jobs that evaluate and compare the models in the score log."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import MODEL
from riskframe.models import recalibration
from riskframe.operators import calibration, comparison, curves, thresholds
from riskframe.plans import publishing
from riskframe.plans.portfolio import Portfolio
from riskframe.session import collect_bounded, create_local_dataframe, snapshot
from riskframe.settings import DEFAULTS, Settings
from riskframe.sources.outputs import Outputs

_MANIFEST_SCHEMA = """
    model_name string, feature_set string, roc_auc double, average_precision double, default_threshold double,
    tier_low double, tier_medium double, f1_optimal_threshold double, f1_at_optimal double,
    cost_min_threshold double, min_cost bigint, threshold_policy string, operating_threshold double
"""


def _compare_models(cases_df: DataFrame, settings: Settings) -> DataFrame:
    return comparison.build_comparison_table(
        curves.build_score_curve(cases_df, [MODEL]), settings.thresholds
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare all models on ranking metrics, optimal thresholds, review volume and missed defaults."""
    log_df = Portfolio(spark, data_dir, settings).score_log()
    return publishing.publish_comparison(Outputs(spark, output_dir), log_df, settings)


def upsert_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_name: str = "relational",
) -> DataFrame:
    """Evaluate one model and upsert its row into the stored comparison, leaving other rows unchanged."""
    cases_df = (
        Portfolio(spark, data_dir, settings).cases().where(F.col(MODEL) == model_name)
    )
    return publishing.upsert_comparison_rows(
        Outputs(spark, output_dir), _compare_models(cases_df, settings), settings
    )


def champion_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resolve the champion's operating threshold using the configured policy and publish its manifest."""
    outputs = Outputs(spark, output_dir)
    cases_df = (
        Portfolio(spark, data_dir, settings)
        .cases()
        .where(F.col(MODEL) == settings.champion.model_name)
    )
    curve_df = snapshot(curves.build_score_curve(cases_df, [MODEL]))
    comparison_row = comparison.build_comparison_table(
        curve_df, settings.thresholds
    ).first()
    if comparison_row is None:
        return create_local_dataframe(spark, [], _MANIFEST_SCHEMA)
    publishing.publish_manifest(
        outputs,
        comparison_row,
        publishing.compute_default_threshold_metrics(curve_df, settings),
        settings,
    )
    manifest = outputs.read_document(publishing.MANIFEST)
    metrics = manifest["metrics"]
    policy = manifest["threshold_policy"]
    summary = (
        manifest[MODEL],
        manifest["feature_set"],
        metrics["roc_auc"],
        metrics["average_precision"],
        policy["default_threshold"],
        policy["risk_tiers"]["low"],
        policy["risk_tiers"]["medium"],
        policy["f1_optimal_threshold"],
        policy["f1_at_optimal"],
        policy["cost_min_threshold"],
        policy["min_cost"],
        policy["policy"],
        policy["operating_threshold"],
    )
    return create_local_dataframe(spark, [summary], _MANIFEST_SCHEMA)


def model_leaderboard(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the best model on each quality metric."""
    return comparison.build_leaderboard(
        _compare_models(Portfolio(spark, data_dir, settings).cases(), settings)
    )


def model_auc_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    pairs: Sequence[tuple[str, str]] = (
        ("tuned", "champion"),
        ("champion", "relational"),
    ),
) -> DataFrame:
    """Compute each new model's AUC lift over its baseline. The default pairs show the gain from each history source."""
    return comparison.compute_auc_lift(
        Portfolio(spark, data_dir, settings).score_log(), pairs
    )


def score_alignment_check(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that every model was evaluated on the same applicants and outcomes as the champion."""
    deduplicated_df = comparison.deduplicate_score_log(
        Portfolio(spark, data_dir, settings).score_log()
    )
    return comparison.check_case_alignment(
        deduplicated_df, settings.champion.model_name
    )


def challenger_swap_sets(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each challenger's swap-in and swap-out review sets against the champion, with their default counts."""
    cases_df = Portfolio(spark, data_dir, settings).cases()
    return comparison.compute_swap_sets(
        cases_df, settings.champion.model_name, settings.review.capacity
    )


def roc_curves(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return curves.compute_roc_points(
        curves.build_score_curve(Portfolio(spark, data_dir, settings).cases(), [MODEL]),
        [MODEL],
    )


def precision_recall_curves(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's precision-recall curve and average precision."""
    curve_df = curves.build_score_curve(
        Portfolio(spark, data_dir, settings).cases(), [MODEL]
    )
    return curves.compute_precision_recall_points(snapshot(curve_df), [MODEL])


def approx_model_auc(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each model's ROC-AUC within 0.002 and average precision within 0.01, without sorting the log."""
    return curves.estimate_ranking_metrics(
        Portfolio(spark, data_dir, settings).cases(), [MODEL]
    )


def reliability_bins(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's mean score and default rate in ten equal-width score bins."""
    return calibration.reliability_curve(
        Portfolio(spark, data_dir, settings).cases(), [MODEL]
    )


def sigmoid_recalibration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit Platt scaling to calibrate each model's scores to default probabilities."""
    return recalibration.fit_platt_scaling(Portfolio(spark, data_dir, settings).cases())


def isotonic_recalibration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an isotonic regression from the champion's score to the observed default probability."""
    return recalibration.fit_isotonic_calibration(
        Portfolio(spark, data_dir, settings).champion_cases()
    )


def _sweep_models(portfolio: Portfolio, grid: Sequence[float]) -> DataFrame:
    return thresholds.sweep_thresholds(portfolio.cases(), grid, [MODEL])


def threshold_cost_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    scenarios: Sequence[str] = ("lender", "balanced"),
) -> DataFrame:
    """Sweep the threshold grid for every model and compute the misclassification cost under each given scenario."""
    sweep_df = _sweep_models(
        Portfolio(spark, data_dir, settings), settings.thresholds.grid
    )
    report_df = thresholds.with_scenario_costs(
        sweep_df, {name: settings.thresholds.scenarios[name] for name in scenarios}
    )
    return Outputs(spark, output_dir).write_report(
        "threshold_costs", report_df, MODEL, "threshold"
    )


def optimal_thresholds(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the minimum-cost and F1-optimal thresholds for every model and cost scenario."""
    sweep_df = _sweep_models(
        Portfolio(spark, data_dir, settings), settings.thresholds.grid
    )
    return thresholds.find_optimal_thresholds(
        sweep_df, settings.thresholds.scenarios, [MODEL]
    )


def threshold_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report precision, recall and error counts on the coarse grid, with a business label for each threshold."""
    sweep_df = _sweep_models(
        Portfolio(spark, data_dir, settings), settings.thresholds.analysis_grid
    )
    report_df = thresholds.build_threshold_analysis(sweep_df, settings.thresholds.tiers)
    return Outputs(spark, output_dir).write_report(
        "threshold_analysis", report_df, MODEL, "threshold"
    )


def operating_point_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's confusion counts and classification metrics at the standard operating points."""
    sweep_df = _sweep_models(
        Portfolio(spark, data_dir, settings), settings.thresholds.operating_points
    )
    return thresholds.with_classification_metrics(sweep_df)


def confusion_matrices(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model's confusion matrix at the default threshold, with one row per cell for plotting."""
    sweep_df = _sweep_models(
        Portfolio(spark, data_dir, settings), [settings.thresholds.default]
    )
    return thresholds.build_confusion_matrix(sweep_df, [MODEL])


def classification_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report per-class and averaged precision, recall, F1 and support at the default threshold."""
    sweep_df = _sweep_models(
        Portfolio(spark, data_dir, settings), [settings.thresholds.default]
    )
    report_df = snapshot(thresholds.build_classification_report(sweep_df, [MODEL]))
    rows_by_model = defaultdict(list)
    for row in collect_bounded(
        report_df, 4 * publishing.MAX_MODELS, "rows in the classification report"
    ):
        rows_by_model[row[MODEL]].append(row)
    document = {
        model: publishing.nest_classification_report(rows)
        for model, rows in sorted(rows_by_model.items())
    }
    Outputs(spark, output_dir).write_document("classification_report", document)
    return report_df
