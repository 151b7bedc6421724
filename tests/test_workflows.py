"""Test published reports, the manifest, and resuming interrupted workflows."""

import math

import pyarrow as pa
import pytest

from riskframe import DEFAULTS
from riskframe.plans import evaluation, governance, publishing
from riskframe.sources.outputs import Outputs
from riskframe.statements import load_statement
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    read_table,
    run_sql,
    write_table,
)


def simulate_crash(*_, **__):
    raise InterruptedError


def assert_report_matches(outputs, report_name, statement_name, log_dir):
    """Assert that a written CSV report matches its SQL definition run on the score log in `log_dir`."""
    expected = run_sql(load_statement(statement_name), log_dir)
    schema = outputs.spark.createDataFrame(expected).schema
    report_df = outputs.read_report(report_name)
    typed_df = report_df.select(
        *(report_df[field.name].cast(field.dataType) for field in schema)
    )
    assert_same_rows(typed_df.collect(), zip(*expected.to_pydict().values()))


def test_review_policies_use_thresholds_from_given_manifest(
    spark, small_dir, medium_dir, tmp_path
):
    settings = DEFAULTS.updated(champion={"threshold_policy": "cost_min_threshold"})
    manifest = evaluation.champion_manifest(
        spark, small_dir, output_dir=str(tmp_path), settings=settings
    ).first()
    assert manifest.operating_threshold == manifest.cost_min_threshold
    manifest_path = Outputs(spark, str(tmp_path)).document_path(publishing.MANIFEST)
    policies = collect_by_key(
        governance.review_policy_impact(spark, medium_dir, manifest_path=manifest_path),
        "policy_name",
    )
    assert policies["cost_min"].threshold == manifest.cost_min_threshold
    assert policies["f1_optimal"].threshold == manifest.f1_optimal_threshold


def test_threshold_precedence_is_metrics_then_manifest_then_default(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    assert publishing.load_operating_threshold(outputs, DEFAULTS) == 0.5
    manifest = {
        "model_name": "champion",
        "threshold_policy": {"operating_threshold": 0.6},
    }
    outputs.write_document(publishing.MANIFEST, manifest)
    assert publishing.load_operating_threshold(outputs, DEFAULTS) == 0.6
    assert publishing.load_operating_threshold(outputs, DEFAULTS, "boosted") == 0.5
    outputs.write_document(
        "champion_metrics", {"threshold_policy": {"f1_optimal_threshold": 0.7}}
    )
    assert publishing.load_operating_threshold(outputs, DEFAULTS) == 0.7


def test_model_comparison_upsert_updates_only_one_row(
    spark, small_dir, medium_dir, tmp_path
):
    rows_before = collect_by_key(
        evaluation.compare_models(spark, small_dir, output_dir=str(tmp_path)),
        "model_name",
    )
    updates = collect_by_key(
        evaluation.upsert_model_comparison(spark, medium_dir), "model_name"
    )
    assert list(updates) == ["relational"]
    for model_name in ("relational", "never logged"):
        merged_df = evaluation.upsert_model_comparison(
            spark, medium_dir, output_dir=str(tmp_path), model_name=model_name
        )
        assert (
            collect_by_key(merged_df, "model_name")
            == rows_before | updates
            != rows_before
        )
