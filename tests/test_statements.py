"""Test that each job with a SQL definition returns the same rows and types as that definition."""

import math

import pyarrow as pa
import pytest

from riskframe.catalog import discover_jobs
from riskframe.statements import load_statement, list_statement_files
from tests.helpers import assert_same_table, run_sql, write_table

JOBS = discover_jobs()


def test_nan_score_is_invalid_when_all_other_scores_are_in_range(spark, tmp_path):
    score_log = pa.table(
        {
            "model_name": ["champion"] * 3,
            "sk_id_curr": [1, 2, 3],
            "score": [0.0, math.nan, 1.0],
        }
    )
    data_dir = write_table(tmp_path, "model_scores", score_log)
    expected = run_sql(load_statement("review_queue"), data_dir)
    assert sorted(expected["sk_id_curr"].to_pylist()) == [1, 3]
    assert_same_table(JOBS["review_queue"](spark, data_dir), expected)


def test_every_non_shared_statement_has_a_job():
    assert {
        name
        for name, path in list_statement_files().items()
        if path.parent.name != "shared"
    } <= set(JOBS)
