"""Tests for features against hand-computed values, and for handling of missing columns and tables."""

import pytest

from riskframe.operators import history
from riskframe.operators.application import with_engineered_features
from riskframe.plans import features
from riskframe.sources.inputs import MissingTableError
from riskframe.sources.schemas import BUREAU_SCHEMA, MissingColumnsError
from tests.helpers import collect_by_key, copy_tables, read_table, write_table


def test_features_with_missing_source_columns_are_skipped(spark):
    application_df = spark.sql(
        "SELECT 0D amt_credit, 10D amt_annuity, 365243 days_employed, 0.4D ext_source_2"
    )
    assert with_engineered_features(application_df).drop(
        *application_df.columns
    ).first().asDict() == {
        "credit_term_ratio": None,
        "days_employed_clean": None,
        "employment_years": None,
        "ext_source_mean": 0.4,
        "ext_source_min": 0.4,
        "ext_source_max": 0.4,
    }


def test_null_bureau_ratios_are_zero_filled_after_applicant_join(spark):
    null_credit_row = (1, None, "Active", *[None] * 8)
    summary_df = history.summarise_bureau(
        spark.createDataFrame([null_credit_row], BUREAU_SCHEMA)
    )
    assert summary_df.collect() == [(1, *[0] * 11, None, None)]
    applicants_df = spark.range(1, 3).toDF("sk_id_curr")
    assert sorted(
        history.with_bureau_features(applicants_df, summary_df).collect()
    ) == [(1, *[0] * 13), (2, *[0] * 13)]


def test_previous_applications_are_aggregated_per_applicant(spark):
    rows = [
        (1, 10, "Approved", 200.0, 150.0, -365),
        (1, 11, "Refused", 0.0, 50.0, -366),
        (1, None, "Approved", 100.0, 25.0, -4),
        (2, None, "Refused", None, None, -1),
        (3, 12, "approved", 10.0, 10.0, -900),
    ]
    columns = "sk_id_curr sk_id_prev name_contract_status amt_application amt_credit days_decision".split()
    assert sorted(
        history.summarise_previous_applications(
            spark.createDataFrame(rows, columns)
        ).collect()
    ) == [
        (1, 2, 1, 1, 0.5, 0.5, 100.0, 75.0, 0.5, -245.0, 1),
        (2, 0, 0, 0, None, None, None, None, None, -1.0, 0),
        (3, 1, 0, 0, 0.0, 0.0, 10.0, 10.0, 1.0, -900.0, None),
    ]


def test_unpaid_installments_are_included_in_rates_but_not_means(spark):
    rows = [
        (1, -30, -24, 100.0, 50.0),
        (1, -60, -70, 100.0, 100.0),
        (1, -5, None, 100.0, None),
        (1, -9, -9, 0.0, 10.0),
    ]
    columns = "sk_id_curr days_instalment days_entry_payment amt_instalment amt_payment".split()
    summary_df = history.summarise_installments(spark.createDataFrame(rows, columns))
    assert summary_df.collect() == [(1, 4, 1, 0.25, 2.0, 6, 1, 0.25, 0.75, 0.5, 160.0)]


def test_distinct_months_are_counted_across_bitmap_words(spark):
    balance_rows = [(10, month, "1") for month in range(-130, 70)] * 2 + [
        (11, None, None),
        (12, -1, "C"),
    ]
    balances_df = spark.createDataFrame(
        balance_rows, "sk_id_bureau long, months_balance int, status string"
    )
    bureau_df = spark.createDataFrame(
        [(10, 5), (10, 4), (11, 4), (12, None)], "sk_id_bureau long, sk_id_curr long"
    )
    assert history.summarise_bureau_balances(balances_df, bureau_df).collect() == [
        (4, 401, 100.0, 400, 0, 0, 400 / 401)
    ]
    no_months_df = history.summarise_bureau_balances(
        balances_df.drop("months_balance"), bureau_df
    )
    assert no_months_df.first().bureau_balance_months_observed_mean == 200.5


@pytest.mark.parametrize(
    ("summarise", "count"),
    [
        (history.summarise_previous_applications, "prev_app_count"),
        (history.summarise_installments, "inst_payment_count"),
        (history.summarise_pos_cash, "pos_record_count"),
        (history.summarise_credit_cards, "cc_record_count"),
    ],
)
def test_optional_history_requires_only_applicant_id(spark, summarise, count):
    assert summarise(
        spark.range(3).selectExpr("7L AS sk_id_curr")
    ).first().asDict() == {"sk_id_curr": 7, count: 3}
    with pytest.raises(MissingColumnsError, match="sk_id_curr"):
        summarise(spark.range(3))


def test_missing_and_empty_history_tables_are_skipped_and_logged(
    spark, small_dir, tmp_path, caplog
):
    data_dir = copy_tables(small_dir, tmp_path, "pos_cash_balance", "bureau_balance")
    write_table(
        data_dir,
        "credit_card_balance",
        read_table(small_dir, "credit_card_balance").slice(0, 0),
    )
    features_df = features.relational_features(spark, data_dir)
    assert features_df.columns == features.pos_cash_features(spark, data_dir).columns
    for reason in (
        "previous_application not found",
        "credit_card_balance is empty",
        "Table bureau not found",
    ):
        assert reason in caplog.text


def test_history_without_matching_applicant_is_skipped(spark, small_dir, tmp_path):
    data_dir = copy_tables(small_dir, tmp_path, "bureau_balance")
    write_table(data_dir, "bureau", read_table(small_dir, "bureau").slice(0, 0))
    assert features.relational_features(spark, data_dir).columns == ["sk_id_curr"]


def test_missing_or_unknown_required_history_table_raises(spark, tmp_path):
    empty_df = features.relational_features(spark, str(tmp_path))
    assert (empty_df.dtypes, empty_df.count()) == ([("sk_id_curr", "bigint")], 0)
    with pytest.raises(MissingTableError, match="pos_cash_balance"):
        features.relational_features(
            spark, str(tmp_path), required=["pos_cash_balance"]
        )
    with pytest.raises(ValueError, match="Unknown history tables: payslips"):
        features.relational_features(spark, str(tmp_path), required=["payslips"])


def test_champion_features_require_bureau_unless_allowed_missing(
    spark, small_dir, tmp_path
):
    data_dir = copy_tables(small_dir, tmp_path / "data", "application_train")
    with pytest.raises(MissingTableError, match="bureau"):
        features.champion_feature_table(spark, data_dir)
    fallback_df = features.champion_feature_table(
        spark, data_dir, output_dir=str(tmp_path), allow_missing_bureau=True
    )
    assert len(fallback_df.columns) == 15
    output_table = read_table(tmp_path / "tables", "champion_features")
    assert len(output_table) == len(collect_by_key(fallback_df, "sk_id_curr"))
    assert (
        "code_gender" in output_table.column_names
        and "own_car_age" not in output_table.column_names
    )


def test_full_relational_features_require_at_least_one_optional_history_table(
    spark, small_dir, tmp_path
):
    with pytest.raises(MissingTableError, match="No optional history"):
        features.full_relational_feature_table(
            spark, copy_tables(small_dir, tmp_path, "application_train", "bureau")
        )
