"""Features derived from application data alone: affordability, age, employment and external credit scores."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import (
    finite_or_null,
    coalesce_zero,
    safe_divide,
    nullify_non_finite,
)

DAYS_PER_YEAR = 365.25
# Sentinel that the loan system stores in days_employed for applicants who are not employed.
DAYS_EMPLOYED_SENTINEL = 365243
EXT_SOURCE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")


def _days_to_years(days: Column) -> Column:
    return F.abs(days / DAYS_PER_YEAR)


def _clean_days_employed(days: Column) -> Column:
    return F.when(days != DAYS_EMPLOYED_SENTINEL, days.cast("double"))


def _mean_ignoring_nulls(*values: Column) -> Column:
    non_null_count = reduce(add, (value.isNotNull().cast("int") for value in values))
    return safe_divide(reduce(add, map(coalesce_zero, values)), non_null_count)


def _product_ignoring_nulls(first: Column, second: Column) -> Column:
    return finite_or_null(F.coalesce(first * second, first, second))


def _credit_per_income_and_term(
    credit: Column, income: Column, annuity: Column
) -> Column:
    return safe_divide(credit, finite_or_null(income * F.try_divide(annuity, credit)))


def with_engineered_features(applications: DataFrame) -> DataFrame:
    """Add each feature whose source columns are present. NaN and infinite values become null in all columns."""
    available_columns = set(applications.columns)
    ext_sources = [name for name in EXT_SOURCE_COLUMNS if name in available_columns]
    feature_specs = {
        "credit_income_ratio": (safe_divide, ["amt_credit", "amt_income_total"]),
        "annuity_income_ratio": (safe_divide, ["amt_annuity", "amt_income_total"]),
        "goods_credit_ratio": (safe_divide, ["amt_goods_price", "amt_credit"]),
        "credit_term_ratio": (safe_divide, ["amt_annuity", "amt_credit"]),
        "income_per_family_member": (
            safe_divide,
            ["amt_income_total", "cnt_fam_members"],
        ),
        "age_years": (_days_to_years, ["days_birth"]),
        "days_employed_clean": (_clean_days_employed, ["days_employed"]),
        "employment_years": (
            lambda days: _days_to_years(_clean_days_employed(days)),
            ["days_employed"],
        ),
        "ext_source_mean": (_mean_ignoring_nulls, ext_sources),
        "ext_source_min": (lambda *values: reduce(F.least, values), ext_sources),
        "ext_source_max": (lambda *values: reduce(F.greatest, values), ext_sources),
        "ext_source_product": (
            _product_ignoring_nulls,
            ["ext_source_1", "ext_source_2"],
        ),
        "credit_to_income_term": (
            _credit_per_income_and_term,
            ["amt_credit", "amt_income_total", "amt_annuity"],
        ),
    }
    features = {
        name: formula(*map(F.col, source_columns))
        for name, (formula, source_columns) in feature_specs.items()
        if source_columns and available_columns.issuperset(source_columns)
    }
    return nullify_non_finite(applications).withColumns(features)
