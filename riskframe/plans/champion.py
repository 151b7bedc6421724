"""Jobs that produce governance and analyst outputs from a saved champion model, without a score log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, MODEL, SCORE, TARGET
from riskframe.models import explanation, store
from riskframe.models.features import add_missing_features
from riskframe.operators import curves, review, thresholds
from riskframe.operators.comparison import build_comparison_table
from riskframe.operators.scores import has_outcome
from riskframe.plans import publishing, training
from riskframe.plans.portfolio import Portfolio
from riskframe.plans.scoring import (
    STORED_TREES,
    holdout_scores,
    load_scorer,
    load_trained_scorer,
)
from riskframe.session import run_in_parallel, create_local_dataframe, snapshot
from riskframe.settings import DEFAULTS, ErrorCosts, Settings
from riskframe.sources.outputs import Outputs

_MODEL_CARD_FIELDS = {
    **dict.fromkeys((MODEL, "feature_set"), "string"),
    "requires_bureau": "boolean",
    **dict.fromkeys(("primary_table", "history_table"), "string"),
    "holdout_share": "double",
    "split_seed": "int",
    **dict.fromkeys(("train_count", "holdout_count"), "bigint"),
    "default_threshold": "double",
    **dict.fromkeys(("tp", "fp", "fn", "tn", "flagged_count"), "bigint"),
    **dict.fromkeys(
        ("accuracy", "precision", "recall", "f1", "roc_auc", "average_precision"),
        "double",
    ),
    "operating_threshold": "double",
}


def champion_model_card(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_name: str = STORED_TREES,
) -> DataFrame:
    """Publish a champion manifest with the model's data scope and holdout metrics, and read it back as a model card."""
    portfolio = Portfolio(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    scorer, holdout = run_in_parallel(
        spark, lambda: load_scorer(portfolio, outputs, model_name), portfolio.holdout
    )
    settings = settings.updated(
        champion={"model_name": model_name, "feature_set": scorer.feature_set}
    )
    curve_df = snapshot(
        curves.build_score_curve(
            holdout_scores(portfolio, {model_name: scorer}).where(has_outcome()),
            [MODEL],
        )
    )
    split_count_aggs = F.count_if(~holdout.contains()).alias("train_count"), F.count_if(
        holdout.contains()
    ).alias("holdout_count")
    comparison_row, default_metrics, split_sizes = run_in_parallel(
        spark,
        build_comparison_table(curve_df, settings.thresholds).first,
        lambda: publishing.compute_default_threshold_metrics(curve_df, settings),
        portfolio.applications().agg(*split_count_aggs).first,
    )
    training_outputs = publishing.get_training_outputs(outputs, settings)
    model_path = (
        training_outputs.model_path(model_name)
        if store.read_model_metadata(training_outputs, model_name)
        else portfolio.tables.folder
    )
    publishing.publish_manifest(
        outputs,
        comparison_row,
        default_metrics,
        settings,
        model_path=model_path,
        sizes=split_sizes.asDict(),
    )

    manifest = outputs.read_document(publishing.MANIFEST)
    threshold_metrics = manifest["at_default_threshold"]
    card = (
        manifest
        | manifest["training_data"]
        | manifest["split"]
        | manifest["sizes"]
        | threshold_metrics
    )
    card |= {
        "split_seed": manifest["split"]["seed"],
        "default_threshold": threshold_metrics["threshold"],
        "flagged_count": threshold_metrics["tp"] + threshold_metrics["fp"],
        "operating_threshold": (manifest["threshold_policy"] or {}).get(
            "operating_threshold"
        ),
    }
    return create_local_dataframe(
        spark,
        [tuple(card[name] for name in _MODEL_CARD_FIELDS)],
        ", ".join(map(" ".join, _MODEL_CARD_FIELDS.items())),
    )


def trained_champion_console(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    requested: Sequence[float] = (0.5, 0.657, 0.99),
    costs: tuple[int, int] | None = None,
) -> DataFrame:
    """Write the review queue, what-if table, capacity thresholds and reason codes for the champion's holdout.

    If no champion is saved, one is first trained with the base settings. Every returned row includes the cost at
    the first `requested` threshold, computed from `costs` as in `threshold_what_if`, and the threshold for the
    configured review capacity.
    """
    portfolio = Portfolio(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    model_name = settings.champion.model_name
    training_outputs = publishing.get_training_outputs(outputs, settings)
    if not store.read_model_metadata(training_outputs, model_name):
        training_outputs = outputs
        if not store.read_model_metadata(outputs, model_name):
            portfolio.validate(outputs)
            training.train_and_promote(
                portfolio, outputs, training.base_boosting_method
            )
    scorer = load_trained_scorer(training_outputs, model_name, settings)
    applicants_df = add_missing_features(
        portfolio.holdout_rows(scorer.feature_set), scorer.model.features
    )
    scored_df = snapshot(
        applicants_df.select(APPLICANT_ID, TARGET, scorer.risk().alias(SCORE))
    )
    cases_df = scored_df.where(has_outcome())
    operating_threshold = publishing.derive_threshold_policy(cases_df, settings)[
        "operating_threshold"
    ]

    threshold_settings = settings.updated(
        thresholds={"operating": operating_threshold}
    ).thresholds
    what_if_df = thresholds.compute_what_if(
        cases_df,
        requested,
        threshold_settings.grid,
        ErrorCosts(*costs) if costs else threshold_settings.costs,
    )
    reasons_df = explanation.reason_codes(
        applicants_df, scorer.model, settings.explanation.reasons_per_direction
    )
    queue_df, what_if_df, capacities_df, _ = run_in_parallel(
        spark,
        lambda: outputs.write_table(
            "review_queue", review.build_review_queue(scored_df, threshold_settings)
        ),
        lambda: outputs.write_report("threshold_what_if", what_if_df),
        lambda: outputs.write_report(
            "capacity_thresholds",
            review.compute_capacity_thresholds(scored_df),
            "capacity_percent",
        ),
        lambda: outputs.write_table("reason_codes", reasons_df),
    )
    first_request_df = what_if_df.where(
        F.col("requested_threshold") == requested[0]
    ).limit(1)
    configured_capacity_df = capacities_df.where(
        F.col("capacity_percent") == round(100 * settings.review.capacity)
    )
    return queue_df.select(
        *scored_df.columns,
        "queue_position",
        "risk_tier",
        F.lit(float(operating_threshold)).alias("operating_threshold"),
        (F.col(SCORE) >= operating_threshold).alias("flagged"),
        first_request_df.select("total_cost").scalar().alias("what_if_cost"),
        first_request_df.select("cost_at_f1_optimal")
        .scalar()
        .alias("cost_at_f1_optimal"),
        configured_capacity_df.select("implied_threshold")
        .scalar()
        .alias("capacity_threshold"),
    ).withColumn("within_capacity", F.col(SCORE) >= F.col("capacity_threshold"))


def compact_champion_console(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run `trained_champion_console` with compact settings, training a compact champion if none is saved."""
    return trained_champion_console(
        spark, data_dir, output_dir=output_dir, settings=settings.compacted()
    )
