"""Publish reports and metadata documents for scores from the score log or a newly trained model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.columns import MODEL, SCORE
from riskframe.functions.measures import CONFUSION_CELLS
from riskframe.operators import calibration, curves, fairness, review, thresholds
from riskframe.operators.comparison import (
    check_case_alignment,
    build_comparison_table,
    deduplicate_score_log,
)
from riskframe.plans.portfolio import (
    APPLICATION_ONLY,
    FULL_RELATIONAL,
    OPTIONAL_HISTORY,
)
from riskframe.session import (
    collect_bounded,
    columnar_snapshot,
    run_in_parallel,
    create_local_dataframe,
    snapshot,
)
from riskframe.settings import Settings
from riskframe.sources.csv_files import write_csv
from riskframe.sources.outputs import Outputs

MANIFEST = "champion_manifest"
COMPARISON = "model_comparison"
MAX_MODELS = 10_000

Document = dict[str, Any]


def get_metrics_name(model_name: str) -> str:
    return f"{quote(model_name, safe='')}_metrics"


def get_training_outputs(outputs: Outputs, settings: Settings) -> Outputs:
    """Return the location of trained models: `settings.models_dir` if set, otherwise `outputs`."""
    return (
        Outputs(outputs.spark, settings.models_dir) if settings.models_dir else outputs
    )


def _load_training_metrics(
    outputs: Outputs, settings: Settings, model_name: str
) -> Document:
    """Load a model's metrics from `outputs`, falling back to `models_dir`. Return an empty dict if not found."""
    document_name = get_metrics_name(model_name)
    return outputs.read_document(document_name) or get_training_outputs(
        outputs, settings
    ).read_document(document_name)


def threshold_policy(
    threshold_metrics: Mapping[str, Any] | Row, settings: Settings
) -> Document:
    """Return a model's three candidate thresholds and the operating threshold selected by the configured policy."""
    metric_names = (
        "f1_optimal_threshold",
        "f1_at_optimal",
        "cost_min_threshold",
        "min_cost",
    )
    policy = {
        "default_threshold": settings.thresholds.default,
        **{name: threshold_metrics[name] for name in metric_names},
        "costs": asdict(settings.thresholds.costs),
        "risk_tiers": asdict(settings.thresholds.tiers),
        "policy": settings.champion.threshold_policy,
    }
    return {**policy, "operating_threshold": policy[settings.champion.threshold_policy]}


def derive_threshold_policy(cases: DataFrame, settings: Settings) -> Document:
    """Derive the threshold policy from one model's cases. If there are none, all candidates use the default."""
    threshold_settings = settings.thresholds
    sweep = thresholds.sweep_thresholds(cases, threshold_settings.grid)
    optimal = (
        thresholds.find_optimal_thresholds(
            sweep, {threshold_settings.scenario: threshold_settings.costs}, by=[]
        )
        .first()
        .asDict()
    )
    if optimal["f1_optimal_threshold"] is None:
        optimal |= dict.fromkeys(
            ("f1_optimal_threshold", "cost_min_threshold"), threshold_settings.default
        )
    return threshold_policy(optimal, settings)


def load_operating_threshold(
    outputs: Outputs, settings: Settings, model_name: str | None = None
) -> float:
    """Load a model's operating threshold from its metrics, falling back to the manifest and then the default."""
    model_name = model_name or settings.champion.model_name
    model_policy = (
        outputs.read_document(get_metrics_name(model_name)).get("threshold_policy")
        or {}
    )
    if settings.champion.threshold_policy in model_policy:
        return model_policy[settings.champion.threshold_policy]
    manifest = outputs.read_document(MANIFEST)
    if manifest.get(MODEL) == model_name and manifest["threshold_policy"]:
        return manifest["threshold_policy"]["operating_threshold"]
    return settings.thresholds.default


def compute_default_threshold_metrics(curve: DataFrame, settings: Settings) -> Document:
    """Compute one model's ranking metrics, plus its confusion matrix and derived metrics at the default threshold."""
    confusion = curves.confusion_at_threshold(settings.thresholds.default)
    threshold_aggs = confusion.named(
        "case_count", *CONFUSION_CELLS, "accuracy", "precision", "recall", "f1"
    )
    return curve.agg(*threshold_aggs, *curves.ranking_metric_aggs()).first().asDict()


def publish_manifest(
    outputs: Outputs,
    champion_row: Row | None,
    default_metrics: Document,
    settings: Settings,
    **extra_fields: Any,
) -> None:
    """Write the champion manifest.

    `champion_row` is the champion's row in the model comparison, or None if it has no cases. `default_metrics` is the
    result of `compute_default_threshold_metrics`.
    """
    champion = settings.champion
    training_metrics = _load_training_metrics(outputs, settings, champion.model_name)
    metric_names = (
        "case_count",
        "roc_auc",
        "average_precision",
        "precision_default",
        "recall_default",
        "f1_default",
    )
    requires_bureau = champion.feature_set != APPLICATION_ONLY
    manifest = {
        MODEL: champion.model_name,
        "feature_set": champion.feature_set,
        "requires_bureau": requires_bureau,
        "training_data": {
            "primary_table": "application_train",
            "history_table": "bureau" if requires_bureau else None,
            "optional_tables": (
                list(OPTIONAL_HISTORY)
                if champion.feature_set == FULL_RELATIONAL
                else []
            ),
        },
        "model_path": training_metrics.get("model_path"),
        "fallback_model": champion.fallback_model,
        "metrics": {name: champion_row and champion_row[name] for name in metric_names},
        "at_default_threshold": {
            "threshold": settings.thresholds.default,
            **default_metrics,
        },
        "cross_validation": training_metrics.get("cross_validation"),
        "threshold_policy": champion_row and threshold_policy(champion_row, settings),
        "split": asdict(settings.split),
        "limitations": champion.limitations,
        "created_at_utc": datetime.now(UTC).isoformat(timespec="seconds"),
    }
    outputs.write_document(MANIFEST, manifest | extra_fields)


def nest_classification_report(rows: Sequence[Row]) -> Document:
    """Convert one model's classification report rows to a dict keyed by class label."""
    report = {
        row.class_label: {m: row[m] for m in ("precision", "recall", "f1", "support")}
        for row in rows
    }
    return {**report, "accuracy": rows[0].accuracy} if rows else {}


def publish_evaluation(
    outputs: Outputs,
    model_name: str,
    cases: DataFrame,
    settings: Settings,
    **extra_fields: Any,
) -> tuple[Document, DataFrame]:
    """Write one model's metrics document and threshold analysis. Return the document and its comparison row."""
    threshold_settings = settings.thresholds
    curve = snapshot(
        curves.build_score_curve(cases.withColumn(MODEL, F.lit(model_name)), [MODEL])
    )
    analysis = thresholds.build_threshold_analysis(
        thresholds.sweep_thresholds(curve, threshold_settings.analysis_grid),
        threshold_settings.tiers,
    )
    default_metrics, classification_rows, comparison, _ = run_in_parallel(
        outputs.spark,
        lambda: compute_default_threshold_metrics(curve, settings),
        lambda: thresholds.build_classification_report(
            thresholds.sweep_thresholds(curve, [threshold_settings.default])
        ).collect(),
        lambda: snapshot(build_comparison_table(curve, threshold_settings)),
        lambda: outputs.write_report(f"{model_name}_threshold_analysis", analysis),
    )
    comparison_row = comparison.first()
    document = {
        MODEL: model_name,
        **extra_fields,
        "holdout": {"threshold": threshold_settings.default, **default_metrics},
        "classification_report": nest_classification_report(classification_rows),
        "threshold_policy": (
            threshold_policy(comparison_row, settings) if comparison_row else None
        ),
    }
    outputs.write_document(get_metrics_name(model_name), document)
    return document, comparison


def publish_comparison(
    outputs: Outputs, score_log: DataFrame, settings: Settings
) -> DataFrame:
    """Compare the models in a score log, and write the comparison table, curves and champion documents.

    The log is read and ranked once. All outputs except the alignment check reuse the resulting score curve.
    """
    threshold_settings = settings.thresholds
    champion_name = settings.champion.model_name
    deduplicated_log = columnar_snapshot(deduplicate_score_log(score_log), "logged")
    curve, _ = run_in_parallel(
        outputs.spark,
        lambda: snapshot(
            curves.build_score_curve(deduplicated_log.dropna(subset=SCORE), [MODEL])
        ),
        lambda: outputs.write_report(
            "score_alignment", check_case_alignment(deduplicated_log, champion_name)
        ),
    )

    def write_comparison_and_manifest() -> DataFrame:
        comparison, default_metrics = run_in_parallel(
            outputs.spark,
            lambda: snapshot(build_comparison_table(curve, threshold_settings)),
            lambda: compute_default_threshold_metrics(
                curve.where(F.col(MODEL) == champion_name), settings
            ),
        )
        champion_row = comparison.where(F.col(MODEL) == champion_name).first()
        if champion_row:
            publish_manifest(outputs, champion_row, default_metrics, settings)
        run_in_parallel(
            outputs.spark,
            lambda: outputs.store(COMPARISON, [MODEL]).replace(comparison),
            lambda: _write_comparison_report(outputs, comparison, settings),
        )
        return comparison

    reliability = calibration.reliability_curve(curve, [MODEL])
    champion_sweep = thresholds.sweep_thresholds(
        curve.where(F.col(MODEL) == champion_name), threshold_settings.grid, [MODEL]
    )
    return run_in_parallel(
        outputs.spark,
        write_comparison_and_manifest,
        lambda: outputs.write_table(
            "roc_curves", curves.compute_roc_points(curve, [MODEL])
        ),
        lambda: outputs.write_table(
            "precision_recall_curves",
            curves.compute_precision_recall_points(curve, [MODEL]),
        ),
        lambda: outputs.write_report(
            "reliability_bins", reliability, MODEL, "score_bin"
        ),
        lambda: outputs.write_report(
            "champion_costs",
            thresholds.with_scenario_costs(
                champion_sweep, threshold_settings.scenarios
            ),
        ),
    )[0]


def upsert_comparison_rows(
    outputs: Outputs, updates: DataFrame, settings: Settings
) -> DataFrame:
    """Upsert rows into the model comparison table, creating it if needed, and return the full table."""
    store = outputs.store(COMPARISON, [MODEL])
    store.upsert(updates)
    comparison = store.read()
    _write_comparison_report(outputs, comparison, settings)
    return comparison


def _write_comparison_report(
    outputs: Outputs, comparison: DataFrame, settings: Settings
) -> None:
    """Write the comparison as CSV, adding the cross-validated AUC for models that have training metrics."""

    def load_cv_auc(model_name: str) -> float | None:
        return (
            _load_training_metrics(outputs, settings, model_name)
            .get("cross_validation", {})
            .get("auc_mean")
        )

    rows = sorted(
        collect_bounded(comparison, MAX_MODELS, "models"), key=lambda row: row[MODEL]
    )
    schema = f"{comparison.schema.toDDL()}, cv_auc double"
    outputs.write_report(
        COMPARISON,
        create_local_dataframe(
            outputs.spark, [(*row, load_cv_auc(row[MODEL])) for row in rows], schema
        ),
    )


def publish_deciles(outputs: Outputs, ranked: DataFrame) -> DataFrame:
    return outputs.write_report(
        "score_deciles", review.compute_decile_lift(ranked), "decile"
    )


def publish_policies(
    outputs: Outputs, ranked: DataFrame, policy: Document, settings: Settings
) -> DataFrame:
    candidates = {
        name: policy[f"{name}_threshold"]
        for name in ("default", "f1_optimal", "cost_min")
    }
    impact = review.compute_policy_impact(
        ranked,
        candidates,
        settings.review.compared_capacities,
        settings.thresholds.costs,
    )
    return outputs.write_report("review_policies", impact)


def publish_calibration(
    outputs: Outputs, ranked: DataFrame, settings: Settings
) -> DataFrame:
    bands = snapshot(calibration.calibration_bands(ranked, settings.thresholds.tiers))

    def write_section(section: str, *order_by: Any) -> DataFrame:
        section_df = (
            bands.where(F.col("section") == section).drop("section").coalesce(1)
        )
        return outputs.write_report(f"calibration_{section}", section_df, *order_by)

    run_in_parallel(
        outputs.spark,
        lambda: write_section("overall"),
        lambda: write_section("decile", F.col("band").cast("int")),
        lambda: write_section("tier", "min_score"),
    )
    return bands


def publish_fairness(
    outputs: Outputs, cases: DataFrame, settings: Settings, **extra_values: float | None
) -> DataFrame:
    """Write the group fairness report at the operating threshold.

    The CSV also includes the threshold policy and any `extra_values` as constant columns.
    """
    policy = derive_threshold_policy(cases, settings)
    group_metrics = fairness.group_report(
        cases, policy["operating_threshold"], settings.fairness
    )
    numeric_metadata = {
        name: policy[name] for name in ("f1_optimal_threshold", "cost_min_threshold")
    } | extra_values
    metadata_columns = {"threshold_policy": F.lit(policy["policy"])} | {
        name: F.lit(value).cast("double") for name, value in numeric_metadata.items()
    }
    report = group_metrics.orderBy("attribute", "group_value")
    write_csv(report.withColumns(metadata_columns), outputs.report_path("fairness"))
    return report
