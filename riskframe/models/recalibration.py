"""Calibration of class-weighted scores to probabilities of default."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.columns import MODEL, SCORE
from riskframe.models.features import log_odds_to_probability
from riskframe.operators.calibration import brier_of_counts
from riskframe.operators.curves import count_outcomes_by_score
from riskframe.session import collect_bounded, create_local_dataframe, snapshot

SCORE_EPSILON = 1e-6
_MAX_MODELS = 10_000
_MAX_STEPS = 200


@dataclass
class _NewtonSolver:
    """Newton's method for one model's (slope, intercept), halving the step whenever the loss increases.

    Log-odds are standardised to keep the steps numerically stable when the scores are tightly clustered.
    """

    center: float
    spread: float
    trial: np.ndarray
    best: np.ndarray | None = None
    loss: float = math.inf
    brier: float | None = None
    is_done: bool = False

    def advance(self, stats: Row) -> None:
        if stats.loss <= self.loss * (1 + 1e-12):
            self.best, self.loss, self.brier = self.trial, stats.loss, stats.brier
            hessian = np.array([[stats.xx, stats.x1], [stats.x1, stats.one]])
            self.trial = (
                self.best
                + np.linalg.lstsq(hessian, [stats.by_slope, stats.by_intercept])[0]
            )
        else:
            self.trial = (self.trial + self.best) / 2
        self.is_done = np.allclose(self.trial, self.best, rtol=1e-10, atol=1e-10)

    def unstandardised(self) -> tuple[float, float]:
        slope = self.best[0] / self.spread
        return slope, self.best[1] - slope * self.center


def fit_platt_scaling(cases: DataFrame) -> DataFrame:
    """Fit each model's maximum-likelihood slope and intercept on the score's log-odds (Platt, 1999).

    Each Newton iteration runs one aggregation for all models. If a class is absent or the classes are
    separable, no finite optimum exists and the parameters are null.
    """
    clipped = f"least(greatest({SCORE}, {SCORE_EPSILON}D), {1 - SCORE_EPSILON}D)"
    counts = snapshot(
        count_outcomes_by_score(cases, [MODEL]).withColumn(
            "x", F.expr(f"ln({clipped} / (1 - {clipped}))")
        )
    )
    overlap_sql = (
        "min(x) FILTER (WHERE defaults > 0) < max(x) FILTER (WHERE repaid > 0) AND "
        "min(x) FILTER (WHERE repaid > 0) < max(x) FILTER (WHERE defaults > 0)"
    )
    summary_df = counts.groupBy(MODEL).agg(
        F.sum("defaults").alias("defaults"),
        F.sum("repaid").alias("repaid"),
        brier_of_counts(F.col(SCORE)).alias("brier"),
        F.avg("x").alias("center"),
        F.stddev_pop("x").alias("spread"),
        F.expr(overlap_sql).alias("classes_overlap"),
    )
    models = collect_bounded(summary_df, _MAX_MODELS, "models in the score log")
    solvers = {
        m[MODEL]: _NewtonSolver(
            m.center, m.spread, np.array([0.0, math.log(m.defaults / m.repaid)])
        )
        for m in models
        if m.classes_overlap
    }
    for _ in range(_MAX_STEPS):
        trial_params = [
            (name, s.center, s.spread, *s.trial)
            for name, s in solvers.items()
            if not s.is_done
        ]
        if not trial_params:
            break
        for row in _compute_derivatives(counts, trial_params).collect():
            solvers[row[MODEL]].advance(row)
    if unconverged := sorted(
        name for name, solver in solvers.items() if not solver.is_done
    ):
        raise ArithmeticError(
            f"The recalibration of {', '.join(unconverged)} did not converge in {_MAX_STEPS} steps"
        )

    def to_result_row(model: Row) -> tuple:
        solver = solvers.get(model[MODEL])
        slope, intercept, brier = (
            (*solver.unstandardised(), solver.brier) if solver else (None, None, None)
        )
        return (
            model[MODEL],
            model.defaults + model.repaid,
            slope,
            intercept,
            model.brier,
            brier,
        )

    return create_local_dataframe(
        cases.sparkSession,
        map(to_result_row, models),
        f"{MODEL} string, case_count bigint, slope double, intercept double, brier_before double, brier_after double",
    )


def _compute_derivatives(counts: DataFrame, trial_params: list[tuple]) -> DataFrame:
    schema = (
        f"{MODEL} string, center double, spread double, slope double, intercept double"
    )
    return (
        counts.join(
            F.broadcast(
                create_local_dataframe(counts.sparkSession, trial_params, schema)
            ),
            MODEL,
        )
        .withColumn("x", F.expr("(x - center) / spread"))
        .withColumn("z", F.expr("slope * x + intercept"))
        .withColumn("p", log_odds_to_probability(F.col("z")))
        .selectExpr(
            "*",
            "defaults - (defaults + repaid) * p AS miss",
            "(defaults + repaid) * p * (1 - p) AS bend",
        )
        .groupBy(MODEL)
        .agg(
            F.expr(
                "sum(defaults * greatest(-z, 0) + repaid * greatest(z, 0)"
                " + (defaults + repaid) * log1p(exp(-abs(z)))) AS loss"
            ),
            F.expr("sum(miss * x) AS by_slope"),
            F.expr("sum(miss) AS by_intercept"),
            F.expr("sum(bend * x * x) AS xx"),
            F.expr("sum(bend * x) AS x1"),
            F.expr("sum(bend) AS one"),
            brier_of_counts(F.col("p")).alias("brier"),
        )
    )


def fit_isotonic_calibration(cases: DataFrame) -> DataFrame:
    """Fit an isotonic regression to the targets and return the calibrated probability for each distinct score.

    Spark ML pools adjacent violators within range partitions and then merges only the pooled runs.
    """
    counts = snapshot(
        count_outcomes_by_score(cases).selectExpr(
            SCORE, "defaults + repaid AS case_count", "defaults AS default_count"
        )
    )
    regression = IsotonicRegression(
        featuresCol=SCORE,
        labelCol="rate",
        weightCol="case_count",
        predictionCol="calibrated_probability",
    )
    return regression.fit(
        counts.withColumn("rate", F.expr("default_count / case_count"))
    ).transform(counts)
