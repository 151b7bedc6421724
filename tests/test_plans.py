"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from riskframe.catalog import discover_jobs


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_job(job_name):
        discover_jobs()[job_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", ["application_features", "stratified_holdout_split"])
def test_row_wise_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "bureau_features",
        "previous_application_features",
        "installment_features",
        "credit_card_features",
    ],
)
def test_history_is_partially_aggregated_before_single_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, 1)
    assert "partial_count" in plan and "PushedFilters: [IsNotNull(sk_id_curr)]" in plan


def test_score_log_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("threshold_what_if")
    assert count("Scan parquet", plan) == 1 and "Join" not in plan
    assert "EqualTo(model_name,champion)" in plan and "organization_type" not in plan


def test_review_queue_top_avoids_global_sort(plan_of):
    plan = plan_of("review_queue_top")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_score_windows_are_partitioned_by_slice(plan_of):
    windows = re.findall(r"windowspecdefinition\([^)]*score#", plan_of("roc_curves"))
    assert windows and all("_slice" in window for window in windows)


def test_review_queue_is_ranked_without_row_level_window(plan_of):
    plan = plan_of("review_queue")
    assert not re.search(
        r"(windowspecdefinition|partitioning)\([^)]*(score|sk_id_curr)#", plan
    )
    assert count("BroadcastHashJoin", plan) == 1 and "partial_min(_serial" in plan


@pytest.mark.parametrize("name", ["score_form_applications"])
def test_tree_scoring_udf_is_evaluated_once_with_arrow(plan_of, name):
    plan = plan_of(name)
    assert (
        count("ArrowEvalPython", plan),
        plan.count("walk_trees("),
        count("BatchEvalPython", plan),
    ) == (1, 1, 0)
