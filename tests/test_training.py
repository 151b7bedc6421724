"""Test the training jobs end to end, from raw tables to saved models and reports."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe import DEFAULTS
from riskframe.models import store
from riskframe.models.features import Feature
from riskframe.models.linear import fit_logistic
from riskframe.plans import scoring
from riskframe.plans.features import stratified_folds
from riskframe.plans.portfolio import FULL_RELATIONAL, OPTIONAL_HISTORY, Portfolio
from riskframe.plans.publishing import MANIFEST
from riskframe.sources.csv_files import write_csv
from riskframe.statements import load_statement
from tests.helpers import (
    assert_same_rows,
    copy_tables,
    pairwise_auc,
    read_table,
    run_sql,
    write_table,
)

SETTINGS_VARIANTS = [
    pytest.param(DEFAULTS.compacted(), id="compact"),
    pytest.param(DEFAULTS, id="full", marks=pytest.mark.slow),
]


def get_reference_split(data_dir):
    return (
        run_sql(load_statement("stratified_holdout_split"), data_dir)
        .to_pandas()
        .set_index("sk_id_curr")
        .sort_index()
    )


def get_holdout_ids(data_dir):
    split = get_reference_split(data_dir)
    return set(split.index[split.split_name == "holdout"])


def test_uninformative_categories_get_zero_weight(spark):
    rows = [
        (0, "a", "same"),
        (0, "a", "same"),
        (1, "a", "same"),
        (1, "b", "same"),
        (2, "undecided", "same"),
    ]
    train_df = spark.createDataFrame(rows, "target int, job string, constant string")
    constant, job = fit_logistic(train_df, ["job", "constant"]).features
    assert (constant.weights, job.categories, job.weights[2]) == (
        (0,),
        ("a", "b", "undecided"),
        0,
    )
    assert job.weights[0] < 0 < job.weights[1]


def min_acceptable_auc(scores, data_dir):
    """Return the AUC of the mean external score, minus a tolerance for training on only a few hundred defaults."""
    scores_with_features = scores.merge(
        run_sql(load_statement("application_features"), data_dir).to_pandas()
    )
    return (
        pairwise_auc(
            scores_with_features.target,
            -scores_with_features.ext_source_mean.fillna(0.5),
        )
        - 0.08
    )


def test_history_is_aggregated_once_for_train_and_holdout(
    spark, small_dir, monkeypatch
):
    reference_portfolio = Portfolio(spark, small_dir)
    row_counter = spark.sparkContext.accumulator(0)
    expected = reference_portfolio.with_features(
        reference_portfolio.applications(), FULL_RELATIONAL
    )
    (aggregate,) = OPTIONAL_HISTORY["installments_payments"]
    counting_filter = F.udf(
        lambda _: row_counter.add(1) is None, "boolean"
    ).asNondeterministic()("sk_id_curr")
    monkeypatch.setitem(
        OPTIONAL_HISTORY,
        "installments_payments",
        (lambda df: aggregate(df).where(counting_filter),),
    )
    portfolio = Portfolio(spark, small_dir)
    train_df = portfolio.training_side(FULL_RELATIONAL)
    holdout_df = portfolio.holdout_rows(FULL_RELATIONAL)
    assert_same_rows(
        train_df.union(holdout_df.select(train_df.columns)).collect(),
        expected.select(train_df.columns).collect(),
    )
    assert (
        row_counter.value
        == aggregate(reference_portfolio.tables.read("installments_payments")).count()
    )


def test_category_index_lookup_is_exact_for_large_vocabulary(spark):
    categories = tuple(sorted(f"shop é{i}" for i in range(1000)))
    feature = Feature("employer", fill=categories[7], categories=categories)
    employers_df = spark.createDataFrame(
        [(employer,) for employer in (*categories, None, "shop")], "employer string"
    )
    assert [row[0] for row in employers_df.select(feature.position()).collect()] == [
        *range(1000),
        7,
        -1,
    ]


def test_scores_unlabelled_applications_from_csv(spark, small_dir, tmp_path):
    data_dir = copy_tables(
        small_dir, tmp_path, "bureau", "model_features", "model_trees"
    )
    applications_df = spark.read.parquet(f"{small_dir}/application_train.parquet")
    write_csv(applications_df.drop("target"), f"{data_dir}/application_train.csv")
    expected = run_sql(load_statement("score_applicants"), small_dir).to_pylist()
    expected_unlabelled = [(row | {"actual_target": None}).values() for row in expected]
    assert_same_rows(
        scoring.score_applicants(spark, data_dir).collect(), expected_unlabelled
    )


def test_missing_models_raise_if_required_and_are_skipped_otherwise(
    spark, small_dir, tmp_path
):
    data_dir = copy_tables(
        small_dir, tmp_path, "application_train", "application_feed", "bureau"
    )
    for job in (
        scoring.score_applicants,
        scoring.score_form_applications,
        scoring.evaluate_stored_baseline,
    ):
        with pytest.raises(store.MissingModelError, match="model_features"):
            job(spark, data_dir)
    with pytest.raises(store.MissingModelError, match="'champion'.*train it first"):
        scoring.score_applicants(spark, data_dir, model_name="champion")

    copy_tables(small_dir, tmp_path, "model_features")
    scores_df = scoring.score_holdout_all_models(spark, data_dir)
    assert scores_df.select("model_name").distinct().collect() == [
        (scoring.STORED_LINEAR,)
    ]
    assert scores_df.where(~F.col("score").between(0, 1)).count() == 0
    with pytest.raises(store.MissingModelError, match="model_trees"):
        scoring.score_holdout_all_models(
            spark, data_dir, required=[scoring.STORED_TREES]
        )
