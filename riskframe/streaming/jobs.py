"""Streaming job entry points.

Each job reads the `arrivals` stream, which defaults to the files of its source table in the data directory.
It processes all available data and returns its output table, or keeps running if a trigger `interval` is
set. Restarted with the same `output_dir`, it resumes from its checkpoint.

Late records are always processed, so no watermark is set and state is never evicted. Per-key state is
small: an ID for deduplication, one form, or a few sums.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, EVENT_ID, MODEL, SCORE, TARGET
from riskframe.functions.numeric import ceil_fraction
from riskframe.functions.periods import truncate_to_day
from riskframe.operators import drift
from riskframe.operators.application import with_engineered_features
from riskframe.operators.calibration import outcomes_by_month_and_tier
from riskframe.operators.history import summarise_installments, with_bureau_features
from riskframe.operators.ranking import rank_by_risk
from riskframe.operators.review import PROBABILITY
from riskframe.plans.portfolio import Portfolio
from riskframe.plans.scoring import STORED_TREES, load_scorer
from riskframe.session import MAX_BROADCAST_ROWS, run_in_parallel, snapshot
from riskframe.settings import DEFAULTS, Settings
from riskframe.sources.lookup import LookupTable
from riskframe.sources.outputs import Outputs
from riskframe.streaming.runtime import (
    deduplicate_stream,
    start_upsert_stream,
    read_parquet_stream,
    await_queries,
)

_NUM_SALT_BUCKETS = 1024


def _get_input_stream(
    portfolio: Portfolio, table: str, arrivals: DataFrame | None
) -> DataFrame:
    return (
        read_parquet_stream(portfolio.spark, portfolio.tables.path(table), table)
        if arrivals is None
        else arrivals
    )


def _get_form_stream(portfolio: Portfolio, arrivals: DataFrame | None) -> DataFrame:
    return _get_input_stream(portfolio, "application_feed", arrivals).drop(
        "remarks", "received_at"
    )


class _FormScorer:
    """Scores micro-batches of forms. Loads the model and aggregates the bureau history once, at job startup."""

    def __init__(
        self, portfolio: Portfolio, outputs: Outputs, model_name: str, job_name: str
    ) -> None:
        self._scorer, self._bureau = run_in_parallel(
            portfolio.spark,
            lambda: load_scorer(portfolio, outputs, model_name),
            lambda: LookupTable(
                portfolio.bureau_summary(),
                APPLICANT_ID,
                outputs.table_path(f"{job_name}_bureau_features"),
            ),
        )

    def score(self, batch_df: DataFrame, *keep: str) -> DataFrame:
        forms_df = snapshot(batch_df)
        join_keys = [APPLICANT_ID]
        if forms_df.count() <= MAX_BROADCAST_ROWS:
            history_df = F.broadcast(
                self._bureau.rows_of(
                    forms_df.select(APPLICANT_ID).toArrow()[APPLICANT_ID].to_pylist()
                )
            )
        else:
            # Salt the join key to avoid skew from hot or null applicant IDs. Replicate history only for salts in use.
            forms_df = forms_df.withColumn(
                "salt", F.xxhash64(EVENT_ID) % _NUM_SALT_BUCKETS
            )
            join_keys = [APPLICANT_ID, "salt"]
            history_df = (
                forms_df.select(*join_keys)
                .distinct()
                .join(self._bureau.rows, APPLICANT_ID)
            )
        return self._scorer.decide(
            with_bureau_features(
                with_engineered_features(forms_df), history_df, join_keys
            ),
            *keep,
        )


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    arrivals: DataFrame | None = None,
    interval: str | None = None,
    model_name: str = STORED_TREES,
) -> DataFrame:
    """Deduplicate incoming forms, score them with the applicant's bureau history, and append the predictions."""
    portfolio = Portfolio(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    scorer = _FormScorer(portfolio, outputs, model_name, "form_predictions")
    predictions_table = outputs.store("form_predictions", key=())
    deduplicated_df = deduplicate_stream(
        _get_form_stream(portfolio, arrivals), [EVENT_ID]
    )
    await_queries(
        start_upsert_stream(
            deduplicated_df,
            predictions_table,
            interval,
            lambda batch_df: scorer.score(batch_df, EVENT_ID, APPLICANT_ID),
        )
    )
    return predictions_table.read()


def stream_review_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    arrivals: DataFrame | None = None,
    interval: str | None = None,
    model_name: str = STORED_TREES,
) -> DataFrame:
    """Upsert each applicant's latest scored form into a daily review queue.

    Forms with a null applicant ID or submission time are quarantined.
    """
    portfolio = Portfolio(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    scorer = _FormScorer(portfolio, outputs, model_name, "form_queue")
    queue_table = outputs.store("form_queue", [APPLICANT_ID], sorted_by=["queue_day"])
    quarantine_table = outputs.store("form_quarantine", [EVENT_ID])
    forms_df = _get_form_stream(portfolio, arrivals)
    is_complete = F.col(APPLICANT_ID).isNotNull() & F.col("submitted_at").isNotNull()
    latest_form = F.max_by(
        F.struct(*forms_df.columns), F.struct("submitted_at", EVENT_ID)
    ).alias("form")
    latest_df = (
        forms_df.where(is_complete)
        .groupBy(APPLICANT_ID)
        .agg(latest_form)
        .select("form.*")
    )
    latest_df = latest_df.withColumn("queue_day", truncate_to_day("submitted_at"))
    await_queries(
        start_upsert_stream(
            latest_df,
            queue_table,
            interval,
            lambda batch_df: scorer.score(
                batch_df, APPLICANT_ID, EVENT_ID, "queue_day"
            ),
        ),
        start_upsert_stream(
            forms_df.where(~is_complete),
            quarantine_table,
            interval,
            lambda batch_df: batch_df.distinct(),
        ),
    )
    return build_daily_queue(queue_table.read(), settings.review.capacity)


def build_daily_queue(
    latest_forms_df: DataFrame, capacity: float, day: date | None = None
) -> DataFrame:
    """Rank queue entries by risk within each day, or for one `day` only, and flag those within analyst capacity.

    One new form can shift every position in its day, so positions are computed at read time rather than stored.
    """
    entries_df = latest_forms_df.select(
        APPLICANT_ID, EVENT_ID, "queue_day", PROBABILITY
    )
    entries_df = entries_df.where(F.col("queue_day") == day) if day else entries_df
    return rank_by_risk(entries_df, ["queue_day"], PROBABILITY).select(
        *entries_df.columns,
        F.col("position").alias("queue_position"),
        (F.col("position") <= ceil_fraction(F.col("group_size"), capacity)).alias(
            "within_capacity"
        ),
    )


def stream_cohort_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    arrivals: DataFrame | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute per-feature drift between each day's forms and the training population.

    The baseline bins are computed on the first run and persisted, because the counts in the streaming state
    are only valid for those bins.
    """
    portfolio = Portfolio(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    if not outputs.read_document("form_drift_bins"):
        training_df = with_engineered_features(portfolio.applications())
        baseline_bins_df = drift.compute_baseline_bins(
            training_df, settings.drift.preferred_features, settings.drift.bins
        )
        outputs.write_document(
            "form_drift_bins",
            {"features": [row.asDict() for row in baseline_bins_df.collect()]},
        )
    baseline_bins = outputs.read_document("form_drift_bins")["features"]

    forms_df = deduplicate_stream(
        _get_form_stream(portfolio, arrivals).where("submitted_at IS NOT NULL"),
        [EVENT_ID],
    )
    forms_df = with_engineered_features(forms_df).withColumn(
        "cohort_day", truncate_to_day("submitted_at")
    )
    drift_table = outputs.store("form_drift", ["cohort_day", "feature"])
    await_queries(
        start_upsert_stream(
            drift.compute_cohort_drift(forms_df, "cohort_day", baseline_bins),
            drift_table,
            interval,
        )
    )
    return drift_table.read()


def stream_installment_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    arrivals: DataFrame | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each applicant's repayment features, using the same aggregation as the batch job."""
    payments_df = _get_input_stream(
        Portfolio(spark, data_dir, settings), "installments_payments", arrivals
    )
    features_table = Outputs(spark, output_dir).store(
        "installment_features", [APPLICANT_ID]
    )
    await_queries(
        start_upsert_stream(
            summarise_installments(payments_df), features_table, interval
        )
    )
    return features_table.read()


def stream_outcome_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    arrivals: DataFrame | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor each model's volume, calibration and outcomes by month and risk tier as new scores arrive."""
    scores_df = _get_input_stream(
        Portfolio(spark, data_dir, settings), "model_scores", arrivals
    )
    deduplicated_df = deduplicate_stream(
        scores_df.select(MODEL, APPLICANT_ID, "scored_at", SCORE, TARGET),
        [MODEL, APPLICANT_ID],
    )
    monitor_table = Outputs(spark, output_dir).store(
        "outcome_monitor", [MODEL, "cohort_month", "risk_tier"]
    )
    await_queries(
        start_upsert_stream(
            outcomes_by_month_and_tier(deduplicated_df, settings.thresholds.tiers),
            monitor_table,
            interval,
        )
    )
    return monitor_table.read()
