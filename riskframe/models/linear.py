"""Logistic regression baseline: fitted with Spark ML, then scored and explained with column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, TARGET
from riskframe.functions.numeric import coalesce_zero, literal_at
from riskframe.models.balance import ClassBalance
from riskframe.models.features import Feature, encode_features, standardise_value
from riskframe.models.preprocessing import learn_features
from riskframe.models.vectors import with_input_vector
from riskframe.operators.quantiles import SLOT, VALUE, explode_with_slot
from riskframe.operators.scores import has_outcome
from riskframe.session import run_in_parallel, create_local_dataframe, snapshot
from riskframe.settings import LogisticSettings

INTERCEPT = "(intercept)"
# Fitting runs a few hundred short jobs, so tasks smaller than this are dominated by startup overhead.
_MIN_ROWS_PER_TASK = 12_000


@dataclass(frozen=True)
class LinearModel:
    features: tuple[Feature, ...]
    intercept: float = 0.0

    def log_odds(self) -> Column:
        return _pairwise_sum([F.lit(self.intercept), *self._terms()])

    def attributions(self, applicants: DataFrame) -> tuple[DataFrame, float]:
        """Return the attributions, one row per applicant and feature `slot`, and the mean log-odds.

        Each `value` is the feature's term minus its mean, which for a linear model is the Shapley value.
        """
        means = self._mean_terms(applicants)
        centred = F.col(VALUE) - literal_at(means, SLOT, "double")
        return self._long_terms(applicants).withColumn(
            VALUE, centred
        ), self.intercept + sum(means)

    def contributions(self, applicants: DataFrame) -> Column:
        """Return each applicant's `attributions` as an array column."""
        return F.array(
            *(
                term - mean
                for term, mean in zip(self._terms(), self._mean_terms(applicants))
            )
        )

    def scorecard(self, spark: SparkSession) -> DataFrame:
        """Return one row per coefficient. `category_index` is -1 for numeric features and the intercept."""
        rows = [(INTERCEPT, -1, self.intercept)] + [
            (feature.name, index if feature.is_text else -1, weight)
            for feature in self.features
            for index, weight in enumerate(feature.weights)
        ]
        scorecard_df = create_local_dataframe(
            spark, rows, "feature string, category_index int, coefficient double"
        )
        return scorecard_df.withColumn("odds_ratio", F.exp("coefficient"))

    def _mean_terms(self, applicants: DataFrame) -> list[float]:
        means = dict(
            self._long_terms(applicants).groupBy(SLOT).agg(F.avg(VALUE)).collect()
        )
        return [means.get(slot, 0.0) for slot in range(len(self.features))]

    def _long_terms(self, applicants: DataFrame) -> DataFrame:
        features, value = self.features, F.col(VALUE)
        weights = literal_at((f.weights for f in features), SLOT, "array<double>")
        term = F.when(
            literal_at((f.is_text for f in features), SLOT, "boolean"),
            coalesce_zero(F.get(weights, value.cast("int"))),
        )
        term = term.otherwise(
            standardise_value(features, F.col(SLOT), value) * F.get(weights, 0)
        )
        return explode_with_slot(
            applicants, encode_features(features), [APPLICANT_ID]
        ).withColumn(VALUE, term)

    def _terms(self) -> list[Column]:
        return [
            (
                coalesce_zero(literal_at(f.weights, f.position(), "double"))
                if f.is_text
                else f.standardised() * f.weights[0]
            )
            for f in self.features
        ]


def _pairwise_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced expression tree. A long chain of additions takes Spark seconds to analyse."""
    mid = len(terms) // 2
    return _pairwise_sum(terms[:mid]) + _pairwise_sum(terms[mid:]) if mid else terms[0]


def fit_logistic(
    train_df: DataFrame,
    columns: Sequence[str],
    settings: LogisticSettings = LogisticSettings(),
) -> LinearModel:
    """Fit a class-balanced, L2-regularised logistic regression on standardised and one-hot encoded inputs.

    Preprocessing is fitted on all rows; rows whose target is neither 0 nor 1 are then excluded from training.
    """
    balance, learned_features = run_in_parallel(
        train_df.sparkSession,
        lambda: ClassBalance.of(train_df),
        lambda: learn_features(train_df, columns),
    )
    features = sorted(learned_features, key=lambda feature: feature.is_text)
    if not features:
        return LinearModel(())
    vectors = with_input_vector(
        train_df.where(has_outcome()), features, Feature.standardised
    )
    weighted_df = snapshot(
        vectors.select("features", TARGET, balance.balanced_weight().alias("weight"))
    )
    classifier = LogisticRegression(
        labelCol=TARGET,
        weightCol="weight",
        # Spark divides the loss by the total weight, which here equals the row count.
        regParam=settings.l2_penalty / balance.rows,
        standardization=False,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    )
    model = classifier.fit(
        weighted_df.coalesce(math.ceil(balance.rows / _MIN_ROWS_PER_TASK))
    )

    coefficients = iter(model.coefficients.toArray().tolist())
    fitted_features = [
        replace(f, weights=tuple(islice(coefficients, f.input_count))) for f in features
    ]
    return LinearModel(
        tuple(sorted(fitted_features, key=lambda feature: feature.name)),
        model.intercept,
    )
