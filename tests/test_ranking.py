"""Tests for row positions, running totals and quantiles against sort-based Python reference results."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import quantiles, ranking
from riskframe.operators.quantiles import Distributions, approximate_deciles
from riskframe.operators.ranking import (
    rank_by_risk,
    risk_band,
    with_positions,
    with_running_totals,
)
from tests.helpers import assert_same_rows, collect_by_key


def test_running_totals_span_partitions_with_skewed_and_null_keys(spark):
    rng = random.Random(1)
    group_keys = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [(rng.choice(group_keys), step, rng.randrange(5)) for step in range(600)] + [
        ("single", 0, 3)
    ]
    df = spark.createDataFrame(rows, "name string, step int, n int")
    running_totals, expected = defaultdict(int), []
    for name, step, n in sorted(rows, key=lambda row: -row[1]):
        running_totals[name] += n
        expected.append((name, step, n, running_totals[name]))
    actual = with_running_totals(df, ["name"], [F.desc("step")], ["n"]).collect()
    assert_same_rows(actual, [(*row, running_totals[row[0]]) for row in expected])


@pytest.mark.parametrize(
    "is_broadcast", [True, False], ids=["few groups", "too many groups to broadcast"]
)
def test_positions_span_partitions_with_skewed_and_null_keys(
    spark, monkeypatch, is_broadcast
):
    if not is_broadcast:
        monkeypatch.setattr(
            ranking, "broadcast_if_small", lambda offsets_df: offsets_df.hint("merge")
        )
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 6 + [None, None, "a", f"only {step}"]), step)
        for step in range(600)
    ]
    group_counts, expected = defaultdict(int), []
    for name, step in reversed(rows):
        group_counts[name] += 1
        expected.append((name, step, group_counts[name]))
    actual_df = with_positions(
        spark.createDataFrame(rows, "name string, step int"), ["name"], [F.desc("step")]
    )
    assert_same_rows(
        actual_df.collect(), [(*row, group_counts[row[0]]) for row in expected]
    )


def test_tied_scores_are_ranked_across_multiple_partitions(spark):
    ranked_df = rank_by_risk(
        spark.range(4000).selectExpr("id AS sk_id_curr", "0.5D AS score")
    )
    rows = ranked_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(
        row.position == row.sk_id_curr + 1 and row.group_size == 4000 for row in rows
    )
    assert len({row.task for row in rows}) > 1


def test_remainder_rows_are_distributed_across_deciles(spark):
    ranked_df = rank_by_risk(
        spark.range(25).selectExpr("id AS sk_id_curr", "id / 25 AS score")
    )
    decile_sizes = dict(ranked_df.groupBy(risk_band()).count().collect())
    assert [decile_sizes[decile] for decile in range(1, 11)] == [3, 2] * 5
    with pytest.raises(ValueError):
        risk_band(0)


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(2)
    return {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-100, 100) for _ in range(701)
        ],
        "crowded": [1e9 + rng.random() for _ in range(701)],
        "tied": [rng.choice([0.0, -0.0, 0.0, 1.0, 1.0001]) for _ in range(701)],
        "gaps": [
            rng.choice([None, math.nan, math.inf, rng.gauss(0, 1)]) for _ in range(701)
        ],
        "single": [4.0] + [None] * 700,
        "empty": [None] * 701,
    }


def make_sample_df(spark, samples):
    return spark.createDataFrame(
        list(zip(*samples.values())), ", ".join(f"{name} double" for name in samples)
    )


def sorted_finite_values(values):
    return sorted(
        value for value in values if value is not None and math.isfinite(value)
    )


@pytest.mark.parametrize(
    "limit", [1_000_000, 3], ids=["small bands", "bands too large for a task"]
)
def test_quantiles_and_moments_are_exact(spark, samples, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "_MAX_ROWS_PER_TASK", limit)
    monkeypatch.setattr(quantiles, "MAX_BROADCAST_ROWS", limit)
    summary = collect_by_key(
        Distributions(make_sample_df(spark, samples), list(samples)).summary(parts=8),
        "slot",
    )
    for column_index, values in enumerate(map(sorted_finite_values, samples.values())):
        row = summary[column_index]
        assert (row.row_count, row.value_count) == (701, len(values))
        if values:
            assert row.quantiles == pytest.approx(
                np.quantile(values, np.arange(9) / 8), rel=1e-14, abs=0
            )
            assert (row.mean_value, row.variance) == pytest.approx(
                (np.mean(values), np.var(values)), rel=1e-5
            )
        else:
            assert row.quantiles is row.mean_value is row.min_value is None


@pytest.mark.parametrize("tolerance", [0.001, 0.5])
def test_approximate_deciles_are_within_rank_tolerance(spark, samples, tolerance):
    estimates = approximate_deciles(
        make_sample_df(spark, samples), list(samples), tolerance
    ).collect()
    assert len(estimates) == 9 * len(samples)
    for feature, percent, count, estimate in estimates:
        values = sorted_finite_values(samples[feature])
        assert count == len(values)
        rank_errors = [
            abs(rank - percent * count / 100)
            for rank, value in enumerate(values, 1)
            if value == estimate
        ]
        assert min(rank_errors) <= tolerance * count + 1 if values else estimate is None
