import math

import pytest
from riskframe.operators import quality
from tests.helpers import collect_by_key, read_table, write_table


def get_failed_rules(applications_df):
    failures_df = quality.run_validation_rules(applications_df).where(
        "NOT passed AND NOT strict_only"
    )
    return {row.rule_name: row.observed for row in failures_df.collect()}


def test_failed_validation_rules_report_observed_values(spark):
    valid_df = spark.range(200).selectExpr("id AS sk_id_curr", "int(id < 14) AS target")
    assert get_failed_rules(valid_df) == {}
    assert get_failed_rules(valid_df.union(spark.sql("SELECT 5L, 2"))) == {
        "unique_id": 1,
        "binary_target": 1,
    }
    assert get_failed_rules(valid_df.drop("target")) == {
        "target_present": 0,
        "default_rate": None,
    }
    assert get_failed_rules(valid_df.limit(0)) == {"default_rate": None}


def test_column_is_dropped_only_above_missing_rate_threshold(spark):
    rows = [
        (key, 0, None if key < 2 else math.inf, math.nan if key < 3 else 1.0, None, "")
        for key in range(5)
    ]
    schema = "sk_id_curr long, target int, at_limit double, above double, ext_source_1 double, blank string"
    report = collect_by_key(
        quality.build_missing_value_report(spark.createDataFrame(rows, schema)),
        "column_name",
    )
    assert {
        name: (row.missing_count, row.missing_rank, row.decision)
        for name, row in report.items()
    } == {
        "ext_source_1": (5, 1, "kept"),
        "above": (3, 2, "dropped"),
        "at_limit": (2, 3, "kept"),
        "blank": (0, 4, "kept"),
        "sk_id_curr": (0, 5, "id"),
        "target": (0, 6, "label"),
    }


def test_distinct_count_is_exact_across_full_bigint_range(spark):
    numbers = [*range(-130, 130), -(2**63), 2**62, 2**62 + 1, 2**63 - 1]
    df = spark.createDataFrame(
        [(number, None) for number in [*numbers, *numbers, None]],
        "number long, empty int",
    )
    assert sorted(quality.build_column_reconciliation({"t": df}).collect()) == [
        ("t", "empty", "int", 529, 529, 0, None, None, None),
        ("t", "number", "bigint", 529, 1, 264, -(2.0**63), 2.0**63, None),
    ]


def test_class_weights_without_positive_class(spark):
    assert quality.compute_class_weights(
        spark.range(4).selectExpr("0 AS target")
    ).collect() == [(0, 4, 1.0, 1.0, None)]


def test_join_key_audit_of_empty_table_counts_only_parent_keys(spark):
    parent_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "sk_id_curr long")
    assert quality.audit_join_key(
        parent_df.limit(0), parent_df, "sk_id_curr"
    ).collect() == [(0, 0, 0, 0, 0, 0, 2)]


def test_join_key_audit_is_independent_of_partitioning(spark):
    history_df = spark.range(6000).selectExpr(
        "CASE WHEN id < 3000 THEN 7 WHEN id < 5900 THEN id % 1000 END AS sk_id_curr",
        "if(id < 3000, 1D, decode(id div 1000, 3, 0D, 4, -0D, double('nan'))) AS amount",
    )
    parent_df = spark.range(3000).selectExpr("if(id < 1200, id + 100, 7) AS sk_id_curr")
    for rows_per_task in 500, 10_000:
        audit_df = quality.audit_join_key(
            history_df, parent_df, "sk_id_curr", rows_per_task
        )
        assert audit_df.collect() == [
            (6000, 100, 297, 2999 + 1000 + 99, 1000, 3003, 300)
        ]


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_distinct_rows_per_partition_stay_bounded_as_table_grows(spark, size):
    df = spark.range(size, numPartitions=1).selectExpr(
        "id % 2 AS sk_id_curr", "id % 2 * id AS amount"
    )
    distinct_df = quality._count_distinct_rows(df, 1000)
    partition_sizes = (
        distinct_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_sizes) == size // 2 + 1
        and max(count for _, count in partition_sizes) <= 1000
    )
