import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions import labels
from riskframe.functions.measures import ConfusionMatrix
from riskframe.functions.numeric import finite_or_null, safe_divide, ceil_fraction
from riskframe.settings import ErrorCosts, TierSettings

X = "x"


def apply(spark, values, expression, data_type="double"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_non_finite_values_become_null(spark):
    assert apply(
        spark, [1.5, math.nan, math.inf, -math.inf, None], finite_or_null(X)
    ) == [1.5, None, None, None, None]


def test_safe_divide_returns_null_on_invalid_divisor_or_overflow(spark):
    assert apply(
        spark, [4.0, 0.0, None, 1e-320], safe_divide(F.lit(2.0), F.col(X))
    ) == [0.5, None, None, None]


def test_ceil_fraction_has_no_floating_point_error(spark):
    counts = [100, 101, 0, 10**15]
    assert apply(spark, counts, ceil_fraction(F.col(X), 0.07), "long") == [
        7,
        8,
        0,
        7 * 10**13,
    ]


@pytest.mark.parametrize("share", [0, -0.1, 1.01])
def test_ceil_fraction_rejects_out_of_range_capacity(spark, share):
    with pytest.raises(ValueError, match="capacity"):
        ceil_fraction(F.lit(10), share)


def test_risk_and_analyst_tiers_differ_only_at_upper_boundary(spark):
    scores = [0.29, 0.3, 0.59, 0.6]
    score_col = F.col(X)
    assert apply(spark, scores, labels.risk_tier(score_col, TierSettings())) == [
        "Low",
        "Medium",
        "High",
        "High",
    ]
    analyst_tiers = apply(
        spark, scores, labels.analyst_tier(score_col, TierSettings(), labels.TIER_NAMES)
    )
    assert analyst_tiers == ["Low", "Medium", "Medium", "High"]


def test_low_threshold_routes_lower_tiers_to_review(spark):
    assert apply(
        spark,
        [0.1, 0.2, 0.4],
        labels.review_recommendation(F.col(X), 0.2, TierSettings()),
    ) == [
        labels.STANDARD_QUEUE,
        "Route to manual review (low risk tier)",
        "Route to manual review (medium risk tier)",
    ]


def test_labels_change_at_boundary_values(spark):
    shift_labels = apply(spark, [None, 0.0999, 0.1, 0.25], labels.shift_label(F.col(X)))
    assert shift_labels == ["unavailable", "low shift", "moderate shift", "high shift"]
    threshold_labels = apply(
        spark,
        [0.1, 0.3, 0.59, 0.9],
        labels.threshold_label(F.col(X), TierSettings(high=0.9)),
    )
    assert threshold_labels == list(labels.THRESHOLD_LABELS)


def test_undefined_metrics_are_zero_and_undefined_rates_are_null(spark):
    matrix = ConfusionMatrix.of_columns()
    counts_df = spark.createDataFrame(
        [(0, 0, 0, 4), (1, 1, 1, 1)], "tp long, fp long, fn long, tn long"
    )
    metrics_df = counts_df.select(
        *matrix.named("precision", "recall", "f1", "false_negative_rate"),
        matrix.cost(ErrorCosts(10, 1)),
    )
    assert metrics_df.collect() == [(0, 0, 0, None, 0), (0.5, 0.5, 0.5, 0.5, 11)]
