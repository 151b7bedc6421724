"""Tests for evaluation and governance operators against hand-computed or brute-force results on small inputs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riskframe import DEFAULTS
from riskframe.operators import comparison, curves, drift, review, thresholds
from riskframe.settings import ErrorCosts, DriftSettings
from tests.helpers import collect_by_key, brute_force_average_precision, pairwise_auc


def make_cases(spark, **models):
    """Build a DataFrame of cases from each model's (target, score) pairs, with sequential IDs starting at 0."""
    rows = [
        (name, case_id, *case)
        for name, pairs in models.items()
        for case_id, case in enumerate(pairs)
    ]
    return spark.createDataFrame(
        rows, "model_name string, sk_id_curr long, target int, score double"
    )


def generate_informative_scores(size, score_fn):
    rng = random.Random(size)
    risks = [rng.random() for _ in range(size)]
    return [(int(rng.random() < risk**3), score_fn(risk)) for risk in risks]


MODELS = {
    "smooth": generate_informative_scores(900, lambda risk: risk),
    "tied": generate_informative_scores(
        700, lambda risk: max(0.5, int(risk * 10) / 10)
    ),
    "crowded": generate_informative_scores(800, lambda risk: 0.5 + risk * 1e-9),
    "tiny": [(1, 0.9), (0, 0.5), (1, 0.1)],
    "repaid": [(0, 0.2), (0, 0.4), (0, 0.5), (0, 0.6), (0, 1.0)],
    "defaulted": [(1, 0.0)],
}


def test_ranking_metrics_match_brute_force(spark):
    for name, auc, avg_precision in curves.compute_ranking_metrics(
        make_cases(spark, **MODELS), ["model_name"]
    ).collect():
        targets, scores = zip(*MODELS[name])
        expected = pairwise_auc(targets, scores), brute_force_average_precision(
            targets, scores
        )
        assert (auc, avg_precision) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("bins", [16_384, 64])
def test_approx_ranking_metrics_are_within_tolerance_across_score_distributions(
    spark, bins
):
    estimates = collect_by_key(
        curves.estimate_ranking_metrics(
            make_cases(spark, **MODELS), ["model_name"], bins
        ),
        "model_name",
    )
    for name, pairs in MODELS.items():
        (targets, scores), actual = zip(*pairs), estimates[name]
        assert (actual.case_count, actual.default_count) == (len(targets), sum(targets))
        assert actual.approx_roc_auc == pytest.approx(
            pairwise_auc(targets, scores), abs=0.002
        )
        assert actual.approx_average_precision == pytest.approx(
            brute_force_average_precision(targets, scores), abs=0.01
        )


def test_approx_deciles_are_within_rank_tolerance(spark):
    decile_rows = review.assign_approx_deciles(make_cases(spark, **MODELS)).collect()
    for name, pairs in MODELS.items():
        rows = sorted(
            (row for row in decile_rows if row.model_name == name),
            key=lambda row: -row.score,
        )
        deciles, size = [row.approx_decile for row in rows], len(pairs)
        assert len(rows) == size and deciles == sorted(deciles)
        for score, decile in {(row.score, row.approx_decile) for row in rows}:
            tied_ranks = [rank for rank, row in enumerate(rows) if row.score == score]
            assert {deciles[rank] for rank in tied_ranks} == {decile}
            assert decile in {
                10 * rank // size + 1
                for rank in range(
                    max(tied_ranks[0] - 1, 0), min(tied_ranks[-1] + 2, size)
                )
            }


def test_score_equal_to_threshold_is_flagged(spark):
    grid = DEFAULTS.thresholds.grid
    sweep = collect_by_key(
        thresholds.sweep_thresholds(
            make_cases(spark, m=[(1, threshold) for threshold in grid]), grid
        ),
        "threshold",
    )
    assert [sweep[threshold].tp for threshold in grid] == list(range(91, 0, -1))


def test_higher_false_negative_cost_lowers_threshold_and_ties_pick_lowest(spark):
    cases_df = make_cases(spark, m=[(0, 0.1), (1, 0.3), (0, 0.6), (1, 0.8)])
    scenarios = {"careful": ErrorCosts(50, 1), "frugal": ErrorCosts(1, 50)}
    optimal_df = thresholds.find_optimal_thresholds(
        thresholds.sweep_thresholds(cases_df, DEFAULTS.thresholds.grid),
        scenarios,
        by=[],
    )
    assert optimal_df.select(
        "scenario", "cost_min_threshold", "min_cost", "f1_optimal_threshold"
    ).collect() == [
        ("careful", 0.11, 1, 0.11),
        ("frugal", 0.61, 1, 0.11),
    ]


@pytest.mark.parametrize(
    ("requested", "nearest"), [(0.655, 0.65), (0.075, 0.07), (0.6551, 0.66), (-3, 0.05)]
)
def test_nearest_threshold_rounds_half_down(requested, nearest):
    assert (
        thresholds.find_nearest_threshold(requested, DEFAULTS.thresholds.grid)
        == nearest
    )


def test_tied_models_are_all_marked_best(spark):
    curve_df = curves.build_score_curve(
        make_cases(spark, **dict.fromkeys("abc", MODELS["smooth"])), ["model_name"]
    )
    leaderboard_df = comparison.build_leaderboard(
        comparison.build_comparison_table(curve_df, DEFAULTS.thresholds)
    )
    assert [row.is_best for row in leaderboard_df.collect()] == [True] * 18


@pytest.mark.parametrize("bins", [10, 5])
def test_psi_for_unchanged_shifted_constant_and_missing_features(spark, bins):
    features_df = spark.range(200).selectExpr(
        "id >= 100 AS is_new",
        "id % 100 AS same",
        "id AS shifted",
        "if(id < 100, 1, id) AS constant",
        "if(id < 100, id, NULL) AS vanished",
    )
    report = collect_by_key(
        drift.compute_feature_drift(
            features_df, F.col("is_new"), DriftSettings(bins=bins)
        ),
        "feature",
    )
    psi_all_in_last_bin = (bins - 1) * (1e-6 - 1 / bins) * math.log(1e-6 * bins) + (
        1 - 1 / bins
    ) * math.log(bins)
    assert {name: row.psi for name, row in report.items()} == pytest.approx(
        {"same": 0, "shifted": psi_all_in_last_bin, "constant": 0, "vanished": None}
    )
    assert (report["shifted"].train_median, report["shifted"].median_delta) == (
        49.5,
        100,
    )
    assert (report["vanished"].missing_rate_delta, report["vanished"].psi_label) == (
        1,
        "unavailable",
    )


def test_drift_monitoring_selects_preferred_then_bureau_then_other_numeric_features(
    spark,
):
    df = spark.sql(
        "SELECT 1 sk_id_curr, 0 target, 2 other, 3 last, 'x' text, 4 bureau_loans, 5 amt_credit"
    )
    assert drift.select_monitored_features(df, DriftSettings(max_features=3)) == [
        "amt_credit",
        "bureau_loans",
        "other",
    ]
