"""Batch scoring jobs.

By default, jobs use the pretrained models in the data directory. Set `model_name` to use a trained model from
`settings.models_dir` (falling back to `output_dir`) with the operating threshold published by its training run.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, EVENT_ID, MODEL, SCORE, TARGET
from riskframe.models import store
from riskframe.models.features import add_missing_features, log_odds_to_probability
from riskframe.operators.review import (
    PROBABILITY,
    explode_thresholds,
    decision_columns,
    build_queue_from_predictions,
)
from riskframe.operators.scores import has_outcome
from riskframe.plans import publishing
from riskframe.plans.portfolio import FEATURE_SET_NAMES, WITH_BUREAU, Portfolio
from riskframe.session import run_in_parallel, create_local_dataframe, snapshot
from riskframe.settings import DEFAULTS, Settings, TierSettings
from riskframe.sources.outputs import Outputs

STORED_TREES = "stored_trees"
STORED_LINEAR = "stored_linear"
PREVIEW_ROWS = 20

_log = logging.getLogger(__name__)


class Scorer(NamedTuple):
    """A model bundled with its feature set, operating threshold and risk tiers."""

    model: store.Model
    feature_set: str
    operating_threshold: float
    tiers: TierSettings

    def risk(self) -> Column:
        return log_odds_to_probability(self.model.log_odds())

    def inputs(self, portfolio: Portfolio, applications_df: DataFrame) -> DataFrame:
        """Return the applications with all feature columns required by the model."""
        return add_missing_features(
            portfolio.with_features(applications_df, self.feature_set),
            self.model.features,
        )

    def decide(self, applicants_df: DataFrame, *keep: str) -> DataFrame:
        """Score applicants and return the `keep` columns, probability, predicted class, tier and recommendation."""
        scored_df = add_missing_features(applicants_df, self.model.features).select(
            *keep, self.risk().alias(PROBABILITY)
        )
        return scored_df.select(
            "*", *decision_columns(self.operating_threshold, self.tiers)
        )


def load_scorer(portfolio: Portfolio, outputs: Outputs, model_name: str) -> Scorer:
    settings = portfolio.settings
    thresholds = portfolio.settings.thresholds
    if model_name in (STORED_TREES, STORED_LINEAR):
        read_model = (
            store.read_tree_model
            if model_name == STORED_TREES
            else store.read_linear_model
        )
        return Scorer(
            read_model(portfolio.tables),
            WITH_BUREAU,
            thresholds.operating,
            thresholds.tiers,
        )
    return load_trained_scorer(
        publishing.get_training_outputs(outputs, settings), model_name, settings
    )


def load_trained_scorer(
    training_outputs: Outputs, model_name: str, settings: Settings
) -> Scorer:
    saved_model = store.load_model(training_outputs, model_name)
    threshold = publishing.load_operating_threshold(
        training_outputs, settings, model_name
    )
    return Scorer(
        saved_model.model, saved_model.feature_set, threshold, settings.thresholds.tiers
    )


def holdout_scores(
    portfolio: Portfolio, scorers: Mapping[str, Scorer], *keep: str
) -> DataFrame:
    """Return one score per model and holdout applicant. Features are built once, for the widest feature set."""
    widest_feature_set = max(
        (scorer.feature_set for scorer in scorers.values()), key=FEATURE_SET_NAMES.index
    )
    features_df = portfolio.with_features(portfolio.held_out(), widest_feature_set)
    features_df = add_missing_features(
        features_df,
        [feature for scorer in scorers.values() for feature in scorer.model.features],
    )
    score_map = F.create_map(
        *(
            col
            for name, scorer in scorers.items()
            for col in (F.lit(name), scorer.risk())
        )
    )
    # Use explode_outer: with explode, Spark infers a filter on the map size and computes every score twice.
    return (
        features_df.select(APPLICANT_ID, TARGET, *keep, score_map.alias("risks"))
        .select("*", F.explode_outer("risks").alias(MODEL, SCORE))
        .select(MODEL, APPLICANT_ID, TARGET, SCORE, *keep)
    )


def score_applicants(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_name: str = STORED_TREES,
) -> DataFrame:
    """Score all applicants, add the risk tier and recommendation, and write the predictions and a preview."""
    portfolio = Portfolio(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    scorer, applications_df = run_in_parallel(
        spark,
        lambda: load_scorer(portfolio, outputs, model_name),
        portfolio.applications,
    )
    target_col = (
        F.col(TARGET) if TARGET in applications_df.columns else F.lit(None).cast("int")
    )
    applicants_df = scorer.inputs(portfolio, applications_df).withColumn(
        "actual_target", target_col
    )
    predictions_df = scorer.decide(applicants_df, APPLICANT_ID, "actual_target").select(
        APPLICANT_ID,
        PROBABILITY,
        F.lit(float(scorer.operating_threshold)).alias("operating_threshold"),
        "predicted_class",
        "risk_tier",
        "review_recommendation",
        "actual_target",
    )
    written_df = outputs.write_table("predictions", predictions_df)
    outputs.write_report(
        "predictions_preview", written_df.orderBy(APPLICANT_ID).limit(PREVIEW_ROWS)
    )
    return written_df


def prediction_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_name: str = STORED_TREES,
) -> DataFrame:
    """Score all applicants and build the analyst review queue for a model that has no score log yet."""
    predictions_df = score_applicants(
        spark, data_dir, output_dir=output_dir, settings=settings, model_name=model_name
    )
    return build_queue_from_predictions(predictions_df)


def score_form_applications(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_name: str = STORED_TREES,
) -> DataFrame:
    """Score each short-form application once, adding placeholders for model features missing from the form."""
    portfolio = Portfolio(spark, data_dir, settings)
    scorer = load_scorer(portfolio, Outputs(spark, output_dir), model_name)
    return scorer.decide(portfolio.forms(), EVENT_ID, APPLICANT_ID)


def form_threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_name: str = STORED_TREES,
) -> DataFrame:
    """Score each short-form application and return its review decision at each sensitivity grid threshold."""
    decisions_df = score_form_applications(
        spark, data_dir, output_dir=output_dir, settings=settings, model_name=model_name
    )
    grid = settings.thresholds.sensitivity_grid
    return explode_thresholds(
        decisions_df, grid, PROBABILITY, [EVENT_ID, APPLICANT_ID, PROBABILITY]
    )


def score_holdout_all_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    required: Collection[str] = (STORED_LINEAR,),
    optional: Collection[str] = (STORED_TREES,),
) -> DataFrame:
    """Score the same holdout set with multiple models, skipping any `optional` model that is missing."""
    portfolio = Portfolio(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)

    def load_scorers() -> dict[str, Scorer]:
        scorers = {name: load_scorer(portfolio, outputs, name) for name in required}
        for name in optional:
            try:
                scorers[name] = load_scorer(portfolio, outputs, name)
            except store.MissingModelError as exc:
                _log.warning("Skipping the optional model %s: %s", name, exc)
        if not scorers:
            raise store.MissingModelError(
                f"None of the models {', '.join(optional)} is stored"
            )
        return scorers

    scorers, _ = run_in_parallel(spark, load_scorers, portfolio.holdout)
    return outputs.write_table("holdout_scores", holdout_scores(portfolio, scorers))


def compare_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rescore the holdout set with all pretrained and trained models and compare the results.

    If no champion has been trained, fall back to the pretrained tree model, then to any other available model.
    """
    outputs = Outputs(spark, output_dir)
    model_names = [
        STORED_LINEAR,
        STORED_TREES,
        *store.list_saved_models(publishing.get_training_outputs(outputs, settings)),
    ]
    scores_df = score_holdout_all_models(
        spark,
        data_dir,
        output_dir=outputs.folder,
        settings=settings,
        required=(),
        optional=model_names,
    )
    scored_models = {name for (name,) in scores_df.select(MODEL).distinct().collect()}
    champion = min(
        [settings.champion.model_name, STORED_TREES, *model_names],
        key=lambda name: name not in scored_models,
    )
    return publishing.publish_comparison(
        outputs, scores_df, settings.updated(champion={"model_name": champion})
    )


def evaluate_stored_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_name: str = STORED_LINEAR,
) -> DataFrame:
    """Rebuild the holdout set and evaluate a stored model at the default threshold, without retraining."""
    portfolio = Portfolio(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    scorer, _ = run_in_parallel(
        spark, lambda: load_scorer(portfolio, outputs, model_name), portfolio.holdout
    )
    labeled_scores_df = snapshot(
        holdout_scores(portfolio, {model_name: scorer}).where(has_outcome())
    )
    evaluation, _ = publishing.publish_evaluation(
        outputs, f"{model_name}_reloaded", labeled_scores_df, settings
    )
    metrics = {
        name: value
        for name, value in evaluation["holdout"].items()
        if name != "threshold"
    }
    schema = ", ".join(
        f"{name} {'bigint' if isinstance(value, int) else 'double'}"
        for name, value in metrics.items()
    )
    return create_local_dataframe(spark, [tuple(metrics.values())], schema)
