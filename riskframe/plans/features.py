"""Jobs that build features, split the applicants and fit the preprocessing."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, TARGET
from riskframe.functions.numeric import numeric_columns
from riskframe.models import preprocessing
from riskframe.models.store import read_features, write_features
from riskframe.operators import history
from riskframe.operators.application import with_engineered_features
from riskframe.operators.quantiles import approximate_deciles
from riskframe.plans.portfolio import (
    APPLICATION_ONLY,
    FULL_RELATIONAL,
    WITH_BUREAU,
    Portfolio,
    get_feature_columns,
)
from riskframe.session import run_in_parallel, create_local_dataframe
from riskframe.settings import DEFAULTS, Settings
from riskframe.sources.inputs import Inputs
from riskframe.sources.outputs import Outputs

_log = logging.getLogger(__name__)


def application_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each application's affordability, age, employment and external score features."""
    applications = Portfolio(spark, data_dir, settings).applications()
    return with_engineered_features(applications).drop(
        *(set(applications.columns) - {APPLICANT_ID})
    )


def bureau_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate credit bureau records per applicant."""
    return Portfolio(spark, data_dir, settings).bureau_summary()


def previous_application_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate previous applications per applicant."""
    tables = Portfolio(spark, data_dir, settings).tables
    return history.summarise_previous_applications(tables.read("previous_application"))


def installment_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate installment payments per applicant."""
    tables = Portfolio(spark, data_dir, settings).tables
    return history.summarise_installments(tables.read("installments_payments"))


def pos_cash_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan balances per applicant."""
    tables = Portfolio(spark, data_dir, settings).tables
    return history.summarise_pos_cash(tables.read("pos_cash_balance"))


def credit_card_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate credit card balances per applicant."""
    tables = Portfolio(spark, data_dir, settings).tables
    return history.summarise_credit_cards(tables.read("credit_card_balance"))


def bureau_balance_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate monthly bureau statuses per credit, then per applicant."""
    tables = Portfolio(spark, data_dir, settings).tables
    return history.summarise_bureau_balances(
        tables.read("bureau_balance"), tables.read("bureau")
    )


def relational_features(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    required: Collection[str] = (),
) -> DataFrame:
    """Combine the summaries of the optional history tables into one row per applicant.

    Missing or empty tables are skipped with a warning. A missing table listed in `required` raises an error.
    """
    summaries, _ = Portfolio(spark, data_dir, settings).history_summaries(required)
    if not summaries:
        return create_local_dataframe(spark, [], f"{APPLICANT_ID} bigint")
    return history.combine_summaries(list(summaries.values()))


def champion_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    allow_missing_bureau: bool = False,
) -> DataFrame:
    """Write the champion model's feature table: cleaned applications, engineered features and bureau history.

    The returned DataFrame excludes the raw feature columns.
    """
    portfolio = Portfolio(spark, data_dir, settings)
    feature_set = WITH_BUREAU
    if allow_missing_bureau and not portfolio.tables.has("bureau"):
        _log.warning(
            "No bureau table; the feature table holds application features only"
        )
        feature_set = APPLICATION_ONLY
    return _publish_features(
        portfolio, Outputs(spark, output_dir), "champion_features", feature_set
    )


def full_relational_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the research model's feature table: the champion's features plus all optional history summaries.

    The returned DataFrame excludes the raw feature columns.
    """
    portfolio = Portfolio(spark, data_dir, settings)
    return _publish_features(
        portfolio,
        Outputs(spark, output_dir),
        "full_relational_features",
        FULL_RELATIONAL,
    )


def _publish_features(
    portfolio: Portfolio, outputs: Outputs, table_name: str, feature_set: str
) -> DataFrame:
    _, dropped_columns, features = run_in_parallel(
        portfolio.spark,
        lambda: portfolio.validate(outputs),
        portfolio.mostly_empty,
        lambda: portfolio.with_features(portfolio.applications(), feature_set),
    )
    return outputs.write_table(table_name, features.drop(*dropped_columns)).drop(
        *get_feature_columns(portfolio.applications())
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate the deciles of every numeric raw, engineered and bureau feature.

    Intended for tables too large for exact quantiles.
    """
    portfolio = Portfolio(spark, data_dir, settings)

    def compute_deciles(applications: DataFrame, feature_set: str) -> DataFrame:
        features = portfolio.with_features(applications, feature_set)
        return approximate_deciles(
            features, numeric_columns(features, without=(APPLICANT_ID, TARGET))
        )

    # Select only the join key so that the application columns stay out of the bureau join.
    application_deciles, bureau_deciles = run_in_parallel(
        spark,
        lambda: compute_deciles(portfolio.applications(), APPLICATION_ONLY),
        lambda: compute_deciles(
            portfolio.applications().select(APPLICANT_ID), WITH_BUREAU
        ),
    )
    return application_deciles.unionByName(bureau_deciles)


def stratified_holdout_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each applicant to 'train' or 'holdout' using a deterministic split stratified by target."""
    portfolio = Portfolio(spark, data_dir, settings)
    split_name = F.when(portfolio.holdout().contains(), "holdout").otherwise("train")
    return portfolio.applications().select(
        APPLICANT_ID, TARGET, split_name.alias("split_name")
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign the training applicants to cross-validation and tuning folds, stratified by target."""
    return Portfolio(spark, data_dir, settings).folds()


def stratified_holdout_sample(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a deterministic stratified sample of the holdout set for explanation reviews."""
    portfolio = Portfolio(spark, data_dir, settings)
    applicants = portfolio.applications().select(APPLICANT_ID, TARGET)
    return portfolio.holdout().sample(applicants, settings.explanation.sample_size)


def fit_numeric_preprocessing(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each numeric feature's imputation value, centre and scale on the training set."""
    train_df = Portfolio(spark, data_dir, settings).training_side()
    return preprocessing.numeric_statistics(train_df, get_feature_columns(train_df))


def fit_category_encoding(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each categorical feature's imputation value and one-hot vocabulary on the training set."""
    train_df = Portfolio(spark, data_dir, settings).training_side()
    return preprocessing.category_encoding(train_df, get_feature_columns(train_df))


def preprocess_applicants(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the preprocessing on the training set, save it, and transform all applicants into model inputs."""
    portfolio = Portfolio(spark, data_dir, settings)
    train_df = portfolio.training_side()
    model_path = Outputs(spark, output_dir).model_path("preprocessing")
    write_features(
        spark,
        model_path,
        preprocessing.learn_features(train_df, get_feature_columns(train_df)),
    )
    applicants = portfolio.with_features(portfolio.applications(), APPLICATION_ONLY)
    return preprocessing.input_table(
        applicants, read_features(Inputs(spark, model_path))
    )
