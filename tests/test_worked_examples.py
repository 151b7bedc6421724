"""Test reports on small synthetic datasets against hand-calculated values."""

import math
from datetime import date, datetime

import pyarrow as pa
import pytest

from riskframe.catalog import discover_jobs
from riskframe.models.features import Feature
from riskframe.models.store import TREES_SCHEMA, write_features
from riskframe.session import create_local_dataframe
from tests.helpers import assert_same_rows, copy_tables, write_table

JOBS = discover_jobs()
DECEMBER = datetime(2023, 12, 31, 23, 59)
JANUARY = datetime(2024, 1, 1)
LOG_COLUMNS = [
    "model_name",
    "sk_id_curr",
    "score",
    "target",
    "scored_at",
    "code_gender",
    "name_contract_type",
]
# Covers a duplicate row, tied scores, scores on both tier boundaries, a null target and a NaN score. One challenger
# has a target that conflicts with the champion's, and the other has rows for only one class.
LOG_ROWS = [
    ("champion", 1, 0.9, 1, DECEMBER, "F", "Cash"),
    ("champion", 1, 0.9, 1, DECEMBER, "F", "Cash"),
    ("champion", 2, 0.7, 0, DECEMBER, "M", "Cash"),
    ("champion", 3, 0.59, 1, DECEMBER, "M", "Cash"),
    ("champion", 4, 0.59, 0, DECEMBER, "F", "Cash"),
    ("champion", 5, 0.3, 0, JANUARY, "F", None),
    ("champion", 6, 0.1, 0, JANUARY, "XNA", None),
    ("champion", 7, 0.2, None, JANUARY, "F", None),
    ("champion", 8, math.nan, 1, JANUARY, "F", None),
    ("tuned", 1, 0.4, 1, DECEMBER, "F", "Cash"),
    ("tuned", 2, 0.8, 0, DECEMBER, "M", "Cash"),
    ("tuned", 3, 0.6, 0, DECEMBER, "M", "Cash"),
    ("tuned", 4, 0.2, 0, DECEMBER, "F", "Cash"),
    ("tuned", 9, 0.5, 1, DECEMBER, "F", "Cash"),
    ("relational", 5, 0.5, 0, JANUARY, "F", None),
]
CHAMPION_FILTER = "model_name = 'champion'"
EXPECTED_LOG_REPORTS = {
    "roc_curves": (
        "model_name != 'tuned'",
        ("champion", 0.9, 1, 0, 0.5, 0.0),
        ("champion", 0.7, 1, 1, 0.5, 0.25),
        ("champion", 0.59, 2, 2, 1.0, 0.5),
        ("champion", 0.3, 2, 3, 1.0, 0.75),
        ("champion", 0.1, 2, 4, 1.0, 1.0),
        ("relational", 0.5, 0, 1, None, 1.0),
    ),
    "precision_recall_curves": (
        "model_name != 'tuned' AND threshold >= 0.3",
        ("champion", 0.9, 1, 1.0, 0.5, 0.75),
        ("champion", 0.7, 2, 0.5, 0.5, 0.75),
        ("champion", 0.59, 4, 0.5, 1.0, 0.75),
        ("champion", 0.3, 5, 0.4, 1.0, 0.75),
        ("relational", 0.5, 1, 0.0, None, None),
    ),
    "operating_point_metrics": (
        CHAMPION_FILTER,
        ("champion", 0.2, 2, 3, 0, 1, 5, 0.5, 0.4, 1.0, 4 / 7),
        ("champion", 0.3, 2, 3, 0, 1, 5, 0.5, 0.4, 1.0, 4 / 7),
        ("champion", 0.5, 2, 2, 0, 2, 4, 2 / 3, 0.5, 1.0, 2 / 3),
        ("champion", 0.7, 1, 1, 1, 3, 2, 2 / 3, 0.5, 0.5, 0.5),
    ),
    "threshold_analysis": (
        f"{CHAMPION_FILTER} AND threshold IN (0.25, 0.3, 0.6, 0.9)",
        ("champion", 0.25, 2, 3, 0, 0.4, 1.0, 4 / 7, "Very aggressive screening"),
        ("champion", 0.3, 2, 3, 0, 0.4, 1.0, 4 / 7, "Broad manual review queue"),
        ("champion", 0.6, 1, 1, 1, 0.5, 0.5, 0.5, "Balanced risk screening"),
        ("champion", 0.9, 1, 0, 1, 1.0, 0.5, 2 / 3, "Balanced risk screening"),
    ),
    "classification_report": (
        CHAMPION_FILTER,
        ("champion", "0", 1.0, 0.5, 2 / 3, 4, 2 / 3),
        ("champion", "1", 0.5, 1.0, 2 / 3, 2, 2 / 3),
        ("champion", "macro avg", 0.75, 0.75, 2 / 3, 6, 2 / 3),
        ("champion", "weighted avg", 5 / 6, 2 / 3, 2 / 3, 6, 2 / 3),
    ),
    "confusion_matrices": (
        "model_name = 'relational'",
        ("relational", 0.5, 0, 0, 0, 0.0),
        ("relational", 0.5, 0, 1, 1, 1.0),
        ("relational", 0.5, 1, 0, 0, None),
        ("relational", 0.5, 1, 1, 0, None),
    ),
    "reliability_bins": (
        CHAMPION_FILTER,
        ("champion", 1, 1, 0.1, 0.0),
        ("champion", 3, 1, 0.3, 0.0),
        ("champion", 6, 2, 0.59, 0.5),
        ("champion", 7, 1, 0.7, 0.0),
        ("champion", 9, 1, 0.9, 1.0),
    ),
    "risk_tier_distribution": (
        CHAMPION_FILTER,
        ("champion", "Low Risk", 2, 2 / 7),
        ("champion", "Medium Risk", 3, 3 / 7),
        ("champion", "High Risk", 2, 2 / 7),
    ),
    "score_alignment_check": (
        "true",
        ("tuned", 3, 1, 1, 2, False),
        ("relational", 1, 0, 0, 5, False),
    ),
    "model_auc_lift": (
        "shared_count > 0",
        ("tuned", "champion", 3, 0.5, 1.0, 0.5, True),
        ("champion", "relational", 1, None, None, None, False),
    ),
    "challenger_swap_sets": (
        "challenger = 'tuned'",
        ("tuned", "both", 0, 0, None),
        ("tuned", "champion_only", 1, 1, 1.0),
        ("tuned", "challenger_only", 1, 0, 0.0),
        ("tuned", "neither", 1, 0, 0.0),
    ),
    "cohort_performance": (
        "true",
        (date(2023, 12, 1), "Cash", 4, 0.5, 0.695, 0.25405, 0.625, 0.75),
        (date(2024, 1, 1), "(unknown)", 2, 0.0, 0.2, 0.05, None, None),
    ),
    "cohort_fairness": (
        "true",
        (date(2023, 10, 1), "code_gender", 2, 4, 1.0, 1.0, 2.0, True),
        (date(2024, 1, 1), "code_gender", 1, 1, 0.0, None, None, False),
    ),
    "cohort_score_drift": (
        "true",
        (
            "champion",
            date(2024, 1, 1),
            3,
            -0.495,
            0.5 * math.log(2) + 0.499998 * math.log(250_000),
            "high shift",
        ),
        ("relational", date(2024, 1, 1), 1, None, None, "unavailable"),
    ),
    "capacity_implied_thresholds": (
        "capacity_percent IN (10, 25, 50)",
        (10, 0.78, 1, 1 / 7),
        (25, 0.645, 2, 2 / 7),
        (50, 0.59, 4, 4 / 7),
    ),
    "applicant_threshold_sensitivity": (
        "sk_id_curr IN (2, 3, 5, 8) AND threshold IN (0.3, 0.7)",
        (2, 0.3, True, "Route to manual review (high risk tier)"),
        (2, 0.7, True, "Route to manual review (high risk tier)"),
        (3, 0.3, True, "Analyst review recommended due to high risk tier"),
        (3, 0.7, False, "Standard processing queue"),
        (5, 0.3, True, "Standard processing queue; no automated approval decision"),
        (5, 0.7, False, "Standard processing queue"),
    ),
}
# With only two applicants per class, the holdout set is empty.
APPLICATIONS = {
    "sk_id_curr": [1, 2, 3, 4],
    "target": pa.array([0, 0, 1, 1], pa.int32()),
    "amt_credit": [1.0, 3.0, math.inf, 9.0],
    "code_gender": ["f", "M", None, "F"],
}


@pytest.mark.parametrize("name", EXPECTED_LOG_REPORTS)
def test_report_matches_expected_rows_and_handles_empty_log(spark, tmp_path, name):
    condition, *expected_rows = EXPECTED_LOG_REPORTS[name]
    score_log = pa.table(dict(zip(LOG_COLUMNS, zip(*LOG_ROWS))))
    assert_same_rows(
        JOBS[name](spark, write_table(tmp_path, "model_scores", score_log))
        .where(condition)
        .collect(),
        expected_rows,
    )
    assert (
        JOBS[name](
            spark, write_table(tmp_path / "empty", "model_scores", score_log[:0])
        )
        .where(condition)
        .isEmpty()
    )


def test_prediction_queue_with_single_split_tree(spark, small_dir, tmp_path):
    data_dir = write_table(
        copy_tables(small_dir, tmp_path, "bureau"),
        "application_train",
        pa.table(APPLICATIONS),
    )
    write_features(spark, data_dir, [Feature("amt_credit", fill=5.0)])
    leaves = [
        (None, None, None, None, None, math.log(odds), 1, None) for odds in (1 / 4, 3)
    ]
    tree = [("amt_credit", None, 3.0, 1, 2, None, 2, None), *leaves]
    create_local_dataframe(spark, [(0, tree)], TREES_SCHEMA).write.parquet(
        f"{data_dir}/model_trees.parquet"
    )
    assert_same_rows(
        JOBS["prediction_queue"](spark, data_dir)
        .select("queue_position", "sk_id_curr", "score", "risk_tier")
        .collect(),
        [
            (1, 3, 0.75, "High Risk"),
            (2, 4, 0.75, "High Risk"),
            (3, 1, 0.2, "Low Risk"),
            (4, 2, 0.2, "Low Risk"),
        ],
    )
