"""Tests that each approximate job stays within its tolerance of the exact result."""

import numpy as np
import pytest

from riskframe.plans.evaluation import approx_model_auc
from riskframe.plans.features import approx_feature_quantiles
from riskframe.plans.queues import approx_score_deciles
from riskframe.statements import load_statement
from tests.helpers import assert_same_rows, collect_by_key, run_sql


def test_approx_feature_quantiles_are_within_rank_tolerance(spark, awkward_dir):
    estimates = collect_by_key(
        approx_feature_quantiles(spark, awkward_dir), "feature", "quantile_percent"
    )
    cells_pdf = run_sql(
        f"FROM ({load_statement('feature_cells')}) WHERE NOT is_text", awkward_dir
    ).to_pandas()
    sorted_values = {
        feature: np.sort(values.dropna())
        for feature, values in cells_pdf.groupby("feature").number
    }
    assert set(estimates) == {
        (feature, percent)
        for feature in sorted_values
        for percent in range(10, 100, 10)
    }
    for feature, percent, count, estimate in estimates.values():
        assert count == len(sorted_values[feature])
        rank_errors = abs(
            np.flatnonzero(sorted_values[feature] == estimate)
            + 1
            - percent * count / 100
        )
        assert rank_errors.min() <= 0.001 * count + 1 if count else estimate is None


def test_approx_ranking_metrics_are_close_to_exact_metrics(spark, awkward_dir):
    estimates = collect_by_key(approx_model_auc(spark, awkward_dir), "model_name")
    exact_metrics = run_sql(load_statement("compare_models"), awkward_dir).to_pylist()
    assert set(estimates) == {expected["model_name"] for expected in exact_metrics}
    for expected in exact_metrics:
        actual = estimates[expected["model_name"]]
        assert actual.case_count == expected["case_count"]
        assert actual.approx_roc_auc == pytest.approx(expected["roc_auc"], abs=0.002)
        assert actual.approx_average_precision == pytest.approx(
            expected["average_precision"], abs=0.01
        )


def test_every_logged_score_gets_decile_within_rank_tolerance(spark, awkward_dir):
    deciles_pdf = approx_score_deciles(spark, awkward_dir).toPandas()
    score_log = run_sql(
        f"SELECT model_name, sk_id_curr, score FROM ({load_statement('scored_rows')})",
        awkward_dir,
    )
    assert_same_rows(
        deciles_pdf[score_log.column_names].itertuples(index=False),
        zip(*score_log.to_pydict().values()),
    )
    for _, model_pdf in deciles_pdf.groupby("model_name"):
        row_count = len(model_pdf)
        rank_tolerance = int(0.001 * len(model_pdf)) + 1
        min_rank = (
            model_pdf.score.rank(ascending=False, method="min") - 1 - rank_tolerance
        )
        max_rank = (
            model_pdf.score.rank(ascending=False, method="max") - 1 + rank_tolerance
        )
        assert model_pdf.approx_decile.between(
            10 * min_rank // row_count + 1, 10 * max_rank // row_count + 1
        ).all()
        assert (model_pdf.groupby("score").approx_decile.nunique() == 1).all()
