"""Schemas and required columns for the lender's tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from riskframe.columns import APPLICANT_ID, CREDIT_ID, TARGET

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], table: str
) -> None:
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing)}"
        )


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


# Measures of the building the applicant lives in. Each has a mean, mode and median column.
_BUILDING_MEASURES = """
    apartments basementarea years_beginexpluatation years_build commonarea elevators entrances
    floorsmax floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea
""".split()

_FORM_FIELDS = (
    (TEXT, "code_gender name_education_type"),
    (DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price"),
    (INT, "days_birth days_employed"),
    (DOUBLE, "cnt_fam_members ext_source_1 ext_source_2 ext_source_3"),
)

APPLICATIONS_SCHEMA = _build_schema(
    (BIGINT, "sk_id_curr"),
    (INT, "target"),
    *_FORM_FIELDS,
    (TEXT, "name_contract_type flag_own_realty name_family_status name_housing_type"),
    (TEXT, "weekday_appr_process_start flag_own_car name_type_suite name_income_type"),
    (TEXT, "occupation_type organization_type"),
    (INT, "cnt_children"),
    (DOUBLE, "own_car_age region_population_relative"),
    (INT, "region_rating_client region_rating_client_w_city hour_appr_process_start"),
    (DOUBLE, "days_registration"),
    (INT, "days_id_publish"),
    (DOUBLE, "days_last_phone_change"),
    (
        INT,
        "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email",
    ),
    (
        INT,
        "reg_region_not_live_region reg_region_not_work_region live_region_not_work_region",
    ),
    (INT, "reg_city_not_live_city reg_city_not_work_city live_city_not_work_city"),
    *(
        (DOUBLE, f"{measure}_avg {measure}_mode {measure}_medi")
        for measure in _BUILDING_MEASURES
    ),
    (DOUBLE, "totalarea_mode"),
    (TEXT, "fondkapremont_mode housetype_mode wallsmaterial_mode emergencystate_mode"),
    *(
        (DOUBLE, f"obs_{days}_cnt_social_circle def_{days}_cnt_social_circle")
        for days in (30, 60)
    ),
    *((INT, f"flag_document_{number}") for number in range(2, 22)),
    *(
        (DOUBLE, f"amt_req_credit_bureau_{period}")
        for period in ("hour", "day", "week", "mon", "qrt", "year")
    ),
)

BUREAU_SCHEMA = _build_schema(
    (BIGINT, "sk_id_curr sk_id_bureau"),
    (TEXT, "credit_active"),
    (INT, "days_credit"),
    (DOUBLE, "days_credit_enddate"),
    (INT, "credit_day_overdue"),
    (DOUBLE, "amt_credit_sum amt_credit_sum_debt amt_credit_sum_overdue"),
    (INT, "cnt_credit_prolong"),
    (TEXT, "credit_type"),
)

SOURCE_SCHEMAS = {
    "application_train": APPLICATIONS_SCHEMA,
    "bureau": BUREAU_SCHEMA,
    "bureau_balance": _build_schema(
        (BIGINT, "sk_id_bureau"), (INT, "months_balance"), (TEXT, "status")
    ),
    "previous_application": _build_schema(
        (BIGINT, "sk_id_curr sk_id_prev"),
        (TEXT, "name_contract_status"),
        (DOUBLE, "amt_application amt_credit"),
        (INT, "days_decision"),
    ),
    "installments_payments": _build_schema(
        (BIGINT, "sk_id_curr sk_id_prev"),
        (INT, "num_instalment_number days_instalment days_entry_payment"),
        (DOUBLE, "amt_instalment amt_payment"),
    ),
    "pos_cash_balance": _build_schema(
        (BIGINT, "sk_id_curr sk_id_prev"),
        (INT, "months_balance"),
        (TEXT, "name_contract_status"),
        (INT, "sk_dpd sk_dpd_def"),
    ),
    "credit_card_balance": _build_schema(
        (BIGINT, "sk_id_curr sk_id_prev"),
        (INT, "months_balance"),
        (DOUBLE, "amt_balance amt_credit_limit_actual amt_drawings_atm_current"),
        (DOUBLE, "amt_payment_current amt_inst_min_regularity"),
        (INT, "sk_dpd"),
    ),
}

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "application_feed": _build_schema(
        (BIGINT, "event_id sk_id_curr"),
        (TIME, "submitted_at received_at"),
        *_FORM_FIELDS,
        (TEXT, "remarks"),
    ),
    "model_scores": _build_schema(
        (BIGINT, "sk_id_curr"),
        (TEXT, "model_name"),
        (TIME, "scored_at"),
        (DOUBLE, "score"),
        (INT, "target"),
        (TEXT, "code_gender name_education_type organization_type name_contract_type"),
    ),
}

REQUIRED_COLUMNS = {
    "application_train": (APPLICANT_ID, TARGET),
    "bureau": tuple(name for name in BUREAU_SCHEMA.names if name != "credit_type"),
    "bureau_balance": (CREDIT_ID, "status"),
    "previous_application": (APPLICANT_ID,),
    "installments_payments": (APPLICANT_ID,),
    "pos_cash_balance": (APPLICANT_ID,),
    "credit_card_balance": (APPLICANT_ID,),
    "application_feed": ("event_id", APPLICANT_ID),
    "model_scores": (APPLICANT_ID, "model_name", "score"),
}
