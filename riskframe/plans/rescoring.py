"""Maintain applicants' score history as bureau deliveries update their records.

The latest report per credit and day is stored. This allows point-in-time reconstruction of the records for any day,
so all days can be scored in one job rather than sequentially.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, CREDIT_ID
from riskframe.functions.periods import truncate_to_day
from riskframe.operators import merging
from riskframe.operators.application import with_engineered_features
from riskframe.operators.history import summarise_bureau, with_bureau_features
from riskframe.operators.review import PROBABILITY
from riskframe.plans.portfolio import Portfolio
from riskframe.plans.scoring import Scorer
from riskframe.session import broadcast_if_small, prefilter_by_keys, snapshot
from riskframe.sources.outputs import Outputs
from riskframe.sources.schemas import BUREAU_SCHEMA
from riskframe.sources.versioned import VersionedTable

DAY = "delivery_day"
_BEFORE_ALL = date(1900, 1, 1)
_AFTER_ALL = date.max


def update_score_history(
    portfolio: Portfolio, outputs: Outputs, scorer: Scorer, deliveries: DataFrame
) -> DataFrame:
    """Rescore all current and past holders of credits updated by `deliveries`, and return the full score history.

    The history is written last, with the version of the reports table it reflects, so a rerun recovers from an
    interrupted run.
    """
    reports = outputs.store("bureau_reports", [CREDIT_ID, DAY])
    history = outputs.store("score_history", [DAY, APPLICANT_ID])
    predictions = outputs.store("latest_predictions", [APPLICANT_ID])
    _upsert_reports(reports, deliveries)
    if not predictions.exists():
        predictions.replace(
            scorer.decide(
                scorer.inputs(portfolio, portfolio.applications()), APPLICANT_ID
            )
        )

    changed_keys = reports.keys_changed_since(
        history.version() if history.exists() else -1
    )
    if changed_keys is not None:
        baseline = portfolio.tables.read("bureau").select(*BUREAU_SCHEMA.names)
        current_reports = reports.read()
        previous_records = (
            baseline.union(reports.read(history.version()).select(*BUREAU_SCHEMA.names))
            if history.exists()
            else baseline
        )
        affected_ids = snapshot(
            merging.get_affected_applicants(
                snapshot(changed_keys.select(CREDIT_ID).distinct()),
                previous_records,
                current_reports,
            )
        )
        scores = snapshot(
            _compute_daily_scores(
                portfolio,
                scorer,
                _build_validity_periods(baseline, current_reports, affected_ids),
                affected_ids,
            )
        )
        latest = F.max_by(F.struct(*scores.drop(DAY).columns), DAY).alias("latest")
        predictions.upsert(
            scores.groupBy(APPLICANT_ID).agg(latest).select("latest.*"),
            version=reports.version() + 1,
        )
        new_entries = _detect_score_changes(scores)
        existing_entries = (
            history.read().join(affected_ids, APPLICANT_ID)
            if history.exists()
            else new_entries.limit(0)
        )
        stale_entries = existing_entries.join(new_entries, history.key, "anti")
        history.upsert(new_entries, stale_entries, reports.version())
    return history.read()


def _upsert_reports(reports: VersionedTable, deliveries: DataFrame) -> None:
    recency = F.struct(*merging.RECENCY_COLUMNS)
    incoming = deliveries.select(
        *BUREAU_SCHEMA.names,
        *merging.RECENCY_COLUMNS,
        truncate_to_day("extracted_at").alias(DAY),
    )
    updates = (
        incoming.groupBy(reports.key)
        .agg(F.max_by(F.struct(*incoming.columns), recency).alias("last"))
        .select("last.*")
    )
    if reports.exists():
        existing = reports.read().select(*reports.key, recency.alias("known"))
        is_new_or_updated = F.col("known").isNull() | (recency > F.col("known"))
        updates = snapshot(
            updates.join(existing, reports.key, "left")
            .where(is_new_or_updated)
            .select(*incoming.columns)
        )
        if updates.isEmpty():
            return
    reports.upsert(updates)


def _build_validity_periods(
    baseline: DataFrame, reports: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Return every version of the applicants' bureau records with its validity interval [`since`, `until`)."""
    next_report_day = F.lead(DAY).over(Window.partitionBy(CREDIT_ID).orderBy(DAY))
    report_periods = reports.select(
        *BUREAU_SCHEMA.names, F.col(DAY).alias("since"), next_report_day.alias("until")
    )
    baseline = prefilter_by_keys(baseline, applicants).withColumn(
        "since", F.lit(_BEFORE_ALL)
    )
    first_report_days = reports.groupBy(CREDIT_ID).agg(F.min(DAY).alias("until"))
    baseline_periods = baseline.dropna(subset=CREDIT_ID).join(
        first_report_days, CREDIT_ID, "left"
    )
    periods = report_periods.unionByName(baseline_periods).unionByName(
        baseline.where(F.isnull(CREDIT_ID)), allowMissingColumns=True
    )
    return snapshot(
        periods.dropna(subset=APPLICANT_ID).withColumn(
            "until", F.coalesce("until", F.lit(_AFTER_ALL))
        )
    )


def _compute_daily_scores(
    portfolio: Portfolio, scorer: Scorer, periods: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Score each applicant before any deliveries and on each day when one of their validity periods starts or ends."""
    change_days = periods.select(
        APPLICANT_ID, F.explode(F.array("since", "until")).alias(DAY)
    ).where(F.col(DAY) < _AFTER_ALL)
    scoring_days = snapshot(
        change_days.union(applicants.withColumn(DAY, F.lit(_BEFORE_ALL)))
        .distinct()
        .join(applicants, APPLICANT_ID)
    )
    as_of_records = periods.join(broadcast_if_small(scoring_days), APPLICANT_ID).where(
        f"since <= {DAY} AND {DAY} < until"
    )
    applications = with_engineered_features(
        portfolio.applications().join(scoring_days, APPLICANT_ID)
    )
    keys = [APPLICANT_ID, DAY]
    return scorer.decide(
        with_bureau_features(applications, summarise_bureau(as_of_records, keys), keys),
        *keys,
    )


def _detect_score_changes(scores: DataFrame) -> DataFrame:
    def previous_value(column: str) -> Column:
        return F.lag(column).over(Window.partitionBy(APPLICANT_ID).orderBy(DAY))

    is_flagged = F.col("predicted_class")
    was_flagged = previous_value("predicted_class")
    review_change = (
        F.when(is_flagged > was_flagged, "entered")
        .when(is_flagged < was_flagged, "left")
        .otherwise("unchanged")
    )
    return scores.select(
        DAY,
        APPLICANT_ID,
        previous_value(PROBABILITY).alias("previous_probability"),
        PROBABILITY,
        previous_value("risk_tier").alias("previous_tier"),
        "risk_tier",
        review_change.alias("review_change"),
    ).where(F.col(DAY) > _BEFORE_ALL)
