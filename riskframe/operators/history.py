"""Aggregate the history tables to one row per applicant.

Each summary is a single aggregation of counts, sums and min/max values. Spark partially aggregates
these before the shuffle, so a heavily skewed key contributes only one row per task.

Rows with a null applicant ID are ignored, duplicates are counted, and codes must match exactly.
Features whose source columns are missing are skipped, except in the bureau summary.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, CREDIT_ID
from riskframe.functions.numeric import coalesce_zero, safe_divide, nullify_non_finite
from riskframe.sources.schemas import REQUIRED_COLUMNS, require_columns

BUREAU_PREFIX = "bureau_"
RECENT_DAYS = 365
# Monthly bureau statuses that indicate an overdue payment.
LATE_STATUSES = ("1", "2", "3", "4", "5")
# Features whose names contain these substrings default to zero instead of null when there is no history.
_ZERO_FILL_PATTERNS = ("_count", "_rate", "_total_")

_FeatureSpecs = Mapping[str, tuple[Column, *tuple[str, ...]]]


def _aggregate_features(
    df: DataFrame,
    table_name: str,
    prefix: str,
    feature_specs: _FeatureSpecs,
    keys: Sequence[str] = (APPLICANT_ID,),
) -> DataFrame:
    """Aggregate features per applicant. Each spec is an expression followed by the optional columns it depends on."""
    require_columns(df.columns, REQUIRED_COLUMNS[table_name], table_name)
    available_columns = set(df.columns)
    agg_exprs = [
        expression.alias(prefix + name)
        for name, (expression, *source_columns) in feature_specs.items()
        if available_columns.issuperset(source_columns)
    ]
    valid_df = nullify_non_finite(df).where(F.col(APPLICANT_ID).isNotNull())
    return nullify_non_finite(valid_df.groupBy(*keys).agg(*agg_exprs))


def summarise_bureau(
    bureau: DataFrame, keys: Sequence[str] = (APPLICANT_ID,)
) -> DataFrame:
    """Aggregate credits at other lenders into count, age, overdue and outstanding debt features."""

    def count_credits(condition: str) -> Column:
        return F.expr(f"count({CREDIT_ID}) FILTER (WHERE {condition})")

    loan_count = F.count(CREDIT_ID)
    active_count = count_credits("credit_active = 'Active'")
    total_credit = coalesce_zero(F.sum("amt_credit_sum"))
    total_debt = coalesce_zero(F.sum("amt_credit_sum_debt"))
    features = {
        "loan_count": loan_count,
        "active_loan_count": active_count,
        "closed_loan_count": count_credits("credit_active = 'Closed'"),
        "prolonged_loan_count": count_credits("cnt_credit_prolong > 0"),
        "avg_days_credit": coalesce_zero(F.avg("days_credit")),
        "avg_days_credit_enddate": coalesce_zero(F.avg("days_credit_enddate")),
        "max_days_overdue": coalesce_zero(F.max("credit_day_overdue")),
        "mean_days_overdue": coalesce_zero(F.avg("credit_day_overdue")),
        "sum_amt_credit_sum": total_credit,
        "sum_amt_credit_sum_debt": total_debt,
        "sum_amt_credit_sum_overdue": coalesce_zero(F.sum("amt_credit_sum_overdue")),
        "active_debt_ratio": F.try_divide(total_debt, total_credit),
        "credit_active_ratio": F.try_divide(active_count, loan_count),
    }
    return _aggregate_features(
        bureau,
        "bureau",
        BUREAU_PREFIX,
        {name: (expr,) for name, expr in features.items()},
        keys,
    )


def summarise_previous_applications(previous: DataFrame) -> DataFrame:
    """Aggregate previous applications to this lender into approval, refusal, amount and recency features."""
    status_col = "name_contract_status"
    id_col = F.col("sk_id_prev" if "sk_id_prev" in previous.columns else APPLICANT_ID)
    is_recent = F.col("days_decision") >= -RECENT_DAYS
    total_count = F.count(id_col)
    approved_count = F.count(F.when(F.col(status_col) == "Approved", id_col))
    refused_count = F.count(F.when(F.col(status_col) == "Refused", id_col))
    recent_count = F.when(F.bool_or(is_recent), F.count(F.when(is_recent, id_col)))
    credit_ratio = safe_divide(F.col("amt_credit"), F.col("amt_application"))
    features = {
        "count": (total_count,),
        "approved_count": (approved_count, status_col),
        "refused_count": (refused_count, status_col),
        "approval_rate": (F.try_divide(approved_count, total_count), status_col),
        "refusal_rate": (F.try_divide(refused_count, total_count), status_col),
        "mean_amt_application": (F.avg("amt_application"), "amt_application"),
        "mean_amt_credit": (F.avg("amt_credit"), "amt_credit"),
        "credit_to_application_ratio_mean": (
            F.avg(credit_ratio),
            "amt_credit",
            "amt_application",
        ),
        "mean_days_decision": (F.avg("days_decision"), "days_decision"),
        "recent_application_count": (recent_count, "days_decision"),
    }
    return _aggregate_features(previous, "previous_application", "prev_app_", features)


def summarise_installments(payments: DataFrame) -> DataFrame:
    """Aggregate late payment, underpayment and amount features. `payments` may be a streaming DataFrame."""
    day_cols = ("days_entry_payment", "days_instalment")
    amount_cols = ("amt_payment", "amt_instalment")
    days_late = F.col("days_entry_payment").cast("long") - F.col("days_instalment")
    delay = F.when(days_late < 0, 0).otherwise(days_late)
    payment_ratio = safe_divide(F.col("amt_payment"), F.col("amt_instalment"))
    total_count = F.count("*")
    late_count = F.count_if(days_late > 0)
    underpaid_count = F.count_if(F.col("amt_payment") < F.col("amt_instalment"))
    features = {
        "payment_count": (total_count,),
        "late_payment_count": (late_count, *day_cols),
        "late_payment_rate": (late_count / total_count, *day_cols),
        "mean_payment_delay": (F.avg(delay), *day_cols),
        "max_payment_delay": (F.max(delay), *day_cols),
        "underpayment_count": (underpaid_count, *amount_cols),
        "underpayment_rate": (underpaid_count / total_count, *amount_cols),
        "payment_ratio_mean": (F.avg(payment_ratio), *amount_cols),
        "payment_ratio_min": (F.min(payment_ratio), *amount_cols),
        "total_payment_amount": (coalesce_zero(F.sum("amt_payment")), "amt_payment"),
    }
    return _aggregate_features(payments, "installments_payments", "inst_", features)


def summarise_pos_cash(months: DataFrame) -> DataFrame:
    """Aggregate POS and cash loan contracts, arrears and statuses. A status count is null if no month matches."""
    status_col = "name_contract_status"
    features = {
        "record_count": (F.count("*"),),
        "contract_count": (F.count_distinct("sk_id_prev"), "sk_id_prev"),
        "dpd_mean": (F.avg("sk_dpd"), "sk_dpd"),
        "dpd_max": (F.max("sk_dpd"), "sk_dpd"),
        "dpd_def_mean": (F.avg("sk_dpd_def"), "sk_dpd_def"),
        "dpd_def_max": (F.max("sk_dpd_def"), "sk_dpd_def"),
        "active_count": (F.sum(F.when(F.col(status_col) == "Active", 1)), status_col),
        "completed_count": (
            F.sum(F.when(F.col(status_col) == "Completed", 1)),
            status_col,
        ),
    }
    return _aggregate_features(months, "pos_cash_balance", "pos_", features)


def summarise_credit_cards(months: DataFrame) -> DataFrame:
    """Aggregate credit card balances, utilisation, arrears, ATM withdrawals and payments."""
    utilisation_cols = ("amt_balance", "amt_credit_limit_actual")
    payment_cols = ("amt_payment_current", "amt_inst_min_regularity")
    utilisation = safe_divide(*map(F.col, utilisation_cols))
    features = {
        "record_count": (F.count("*"),),
        "mean_balance": (F.avg("amt_balance"), "amt_balance"),
        "max_balance": (F.max("amt_balance"), "amt_balance"),
        "mean_credit_limit": (
            F.avg("amt_credit_limit_actual"),
            "amt_credit_limit_actual",
        ),
        "utilization_mean": (F.avg(utilisation), *utilisation_cols),
        "utilization_max": (F.max(utilisation), *utilisation_cols),
        "dpd_mean": (F.avg("sk_dpd"), "sk_dpd"),
        "dpd_max": (F.max("sk_dpd"), "sk_dpd"),
        "atm_drawings_mean": (
            F.avg("amt_drawings_atm_current"),
            "amt_drawings_atm_current",
        ),
        "payment_ratio_mean": (
            F.avg(safe_divide(*map(F.col, payment_cols))),
            *payment_cols,
        ),
    }
    return _aggregate_features(months, "credit_card_balance", "cc_", features)


def resolve_credit_owners(bureau: DataFrame) -> DataFrame:
    """Map each credit to one applicant, choosing the lowest applicant ID if the bureau lists several."""
    require_columns(bureau.columns, [CREDIT_ID, APPLICANT_ID], "bureau")
    pairs_df = bureau.select(CREDIT_ID, APPLICANT_ID).where(
        f"{CREDIT_ID} IS NOT NULL AND {APPLICANT_ID} IS NOT NULL"
    )
    return pairs_df.groupBy(CREDIT_ID).agg(F.min(APPLICANT_ID).alias(APPLICANT_ID))


def summarise_bureau_balances(months: DataFrame, bureau: DataFrame) -> DataFrame:
    """Aggregate monthly bureau statuses per applicant, pre-aggregating per credit before the join."""
    require_columns(
        months.columns, REQUIRED_COLUMNS["bureau_balance"], "bureau_balance"
    )
    status = F.col("status")
    has_month_col = "months_balance" in months.columns
    # Count distinct months with 64-bit bitmaps so that Spark can partially aggregate before the shuffle.
    bucket_keys = [F.shiftright("months_balance", 6)] if has_month_col else []
    month_count_sql = (
        "coalesce(bit_count(bit_or(shiftleft(1L, months_balance & 63))), 0)"
        if has_month_col
        else "count(*)"
    )
    per_bucket_df = months.groupBy(CREDIT_ID, *bucket_keys).agg(
        F.count("*").alias("records"),
        F.expr(month_count_sql).alias("months"),
        F.count_if(status.isin(*LATE_STATUSES)).alias("late"),
        F.count_if(status == "C").alias("closed"),
        F.count_if(status == "X").alias("unknown"),
    )
    count_cols = ("records", "months", "late", "closed", "unknown")
    per_credit_df = per_bucket_df.groupBy(CREDIT_ID).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return (
        per_credit_df.join(resolve_credit_owners(bureau), CREDIT_ID)
        .groupBy(APPLICANT_ID)
        .agg(
            F.sum("records").alias("bureau_balance_record_count"),
            F.avg("months").alias("bureau_balance_months_observed_mean"),
            F.sum("late").alias("bureau_balance_late_status_count"),
            F.sum("closed").alias("bureau_balance_status_c_count"),
            F.sum("unknown").alias("bureau_balance_status_x_count"),
            (F.sum("late") / F.sum("records")).alias("bureau_balance_late_status_rate"),
        )
    )


def combine_summaries(summaries: Sequence[DataFrame]) -> DataFrame:
    """Combine summaries into one row per applicant, filling missing counts, rates and totals with zero.

    Chained full outer joins would reshuffle an ever wider row for each table. The summaries are
    co-partitioned, so a union followed by an aggregation needs at most one shuffle.
    """
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    feature_cols = [name for name in union_df.columns if name != APPLICANT_ID]
    combined_df = union_df.groupBy(APPLICANT_ID).agg(
        *(F.expr(f"max({name}) AS {name}") for name in feature_cols)
    )
    return combined_df.fillna(0, _get_zero_fill_columns(feature_cols))


def with_bureau_features(
    applicants: DataFrame, summary: DataFrame, keys: Sequence[str] = (APPLICANT_ID,)
) -> DataFrame:
    """Left join the bureau summary. All bureau features are 0 for applicants with no bureau credits."""
    feature_cols = [name for name in summary.columns if name not in keys]
    return applicants.join(summary, list(keys), "left").fillna(0, feature_cols)


def with_history_features(
    applicants: DataFrame, summaries: Sequence[DataFrame]
) -> DataFrame:
    """Left join the optional summaries. Mean, min and max features stay null for applicants without that history.

    The summaries are combined first, so the wide applicant rows go through one join instead of five.
    """
    combined_df = combine_summaries(summaries)
    return applicants.join(combined_df, APPLICANT_ID, "left").fillna(
        0, _get_zero_fill_columns(combined_df.columns)
    )


def _get_zero_fill_columns(columns: Iterable[str]) -> list[str]:
    return [
        name
        for name in columns
        if any(pattern in name for pattern in _ZERO_FILL_PATTERNS)
    ]
