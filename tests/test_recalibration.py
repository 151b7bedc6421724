import numpy as np
import pytest

from riskframe.models.recalibration import fit_isotonic_calibration, fit_platt_scaling
from riskframe.plans.evaluation import isotonic_recalibration, sigmoid_recalibration
from riskframe.statements import load_statement
from tests.helpers import collect_by_key, run_sql

CASES_SCHEMA = "model_name string, target int, score double"


def assert_maximum_likelihood(fit, targets, scores):
    """Assert that the log-likelihood gradient is zero at the fit, which implies a maximum by concavity."""
    clipped = np.clip(scores, 1e-6, 1 - 1e-6)
    logits = np.log(clipped / (1 - clipped))
    residuals = targets - (
        0.5 + 0.5 * np.tanh((fit.slope * logits + fit.intercept) / 2)
    )
    assert (
        residuals.mean(),
        (residuals * (logits - logits.mean()) / logits.std()).mean(),
    ) == pytest.approx((0, 0), abs=1e-7)
    assert (fit.case_count, fit.brier_after) == pytest.approx(
        (len(logits), (residuals**2).mean())
    )
    assert fit.brier_before == pytest.approx(((scores - targets) ** 2).mean())


def test_platt_scaling_maximises_likelihood_for_each_logged_model(spark, awkward_dir):
    fits = collect_by_key(sigmoid_recalibration(spark, awkward_dir), "model_name")
    cases_pdf = run_sql(load_statement("labelled_cases"), awkward_dir).to_pandas()
    assert set(fits) == set(cases_pdf.model_name)
    for name in ("baseline", "boosted", "tuned", "champion", "relational"):
        model_pdf = cases_pdf[cases_pdf.model_name == name]
        assert_maximum_likelihood(
            fits[name], model_pdf.target.to_numpy(), model_pdf.score.to_numpy()
        )


def test_platt_scaling_returns_null_without_unique_finite_optimum(spark):
    degenerate_cases = {
        "one class": [(0, 0.2), (0, 0.7)],
        "constant": [(0, 0.0), (1, 1e-9), (0, 1e-7)],
        "separable": [(0, 0.2), (1, 0.7)],
        "touching": [(1, 0.2), (1, 0.5), (0, 0.5), (0, 0.9)],
    }
    ill_conditioned_cases = {
        "barely mixed": [(0, 0.0)] * 40 + [(1, 0.499), (0, 0.501)] + [(1, 1.0)] * 3,
        "narrow": [
            (target, 0.9 + step * 1e-9)
            for step, target in enumerate([0, 0, 1, 0, 1, 1, 0, 1])
        ],
    }
    rows = [
        (name, *case)
        for name, pairs in (degenerate_cases | ill_conditioned_cases).items()
        for case in pairs
    ]
    fits = collect_by_key(
        fit_platt_scaling(spark.createDataFrame(rows, CASES_SCHEMA)), "model_name"
    )
    for name in degenerate_cases:
        assert (
            fits[name].slope is fits[name].intercept is fits[name].brier_after is None
        )
    for name, pairs in ill_conditioned_cases.items():
        assert_maximum_likelihood(fits[name], *np.array(pairs).T)


def test_isotonic_calibration_matches_max_min_formula(spark, awkward_dir):
    fitted_pdf = (
        isotonic_recalibration(spark, awkward_dir).toPandas().sort_values("score")
    )
    targets_by_score = (
        run_sql(load_statement("champion_cases"), awkward_dir)
        .to_pandas()
        .groupby("score")
        .target
    )
    assert fitted_pdf.case_count.tolist() == targets_by_score.count().tolist()
    assert fitted_pdf.default_count.tolist() == targets_by_score.sum().tolist()
    cum_counts, cum_defaults = (
        np.append(0, column.cumsum())
        for column in (fitted_pdf.case_count, fitted_pdf.default_count)
    )
    expected = [
        max(
            (
                (cum_defaults[k + 1 :] - cum_defaults[i])
                / (cum_counts[k + 1 :] - cum_counts[i])
            ).min()
            for i in range(k + 1)
        )
        for k in range(len(fitted_pdf))
    ]
    assert fitted_pdf.calibrated_probability.tolist() == pytest.approx(
        expected, abs=1e-12
    )
    assert fitted_pdf.calibrated_probability.is_monotonic_increasing


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], CASES_SCHEMA)
    assert (
        fit_isotonic_calibration(empty_df).count()
        == fit_platt_scaling(empty_df).count()
        == 0
    )


def test_platt_scaling_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr("riskframe.models.recalibration._MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="champion.*did not converge"):
        sigmoid_recalibration(spark, small_dir)
