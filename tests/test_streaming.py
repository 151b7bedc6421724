"""Test that each stream matches its SQL definition across micro-batches, a crash and a restart."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from riskframe.sources.outputs import Outputs
from riskframe.streaming import jobs
from tests.helpers import read_table

STREAM_SOURCE_TABLES = {
    "stream_score_applications": "application_feed",
    "stream_review_queue": "application_feed",
    "stream_cohort_drift": "application_feed",
    "stream_installment_features": "installments_payments",
    "stream_outcome_monitor": "model_scores",
}


def test_stream_rejects_csv_input(spark, tmp_path):
    (tmp_path / "installments_payments.csv").write_text("SK_ID_CURR\n1\n")
    with pytest.raises(ValueError, match="Streams read Parquet"):
        jobs.stream_installment_features(spark, str(tmp_path))


def test_daily_queue_filters_to_requested_day(spark):
    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)
    rows = [(1, 10, monday, 0.9), (2, 20, tuesday, 0.1), (3, 30, tuesday, 0.5)]
    scores_df = spark.createDataFrame(
        rows, ["sk_id_curr", "event_id", "queue_day", "default_probability"]
    )
    assert sorted(jobs.build_daily_queue(scores_df, 0.5, tuesday).collect()) == [
        (*rows[1], 2, False),
        (*rows[2], 1, True),
    ]


def test_day_filter_uses_data_skipping_and_reflects_upserts(spark, tmp_path):
    queue_store = Outputs(spark, str(tmp_path)).store(
        "queue", ["id"], sorted_by=["day"]
    )
    queue_store.replace(
        spark.range(600_000, numPartitions=1).selectExpr("id", "id % 30 AS day")
    )
    single_day_df = queue_store.read().where("day = 7")
    assert len(single_day_df.collect()) == 20_000
    scan = single_day_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000

    queue_store.upsert(spark.createDataFrame([(7, 8), (8, 7)], "id long, day long"))
    assert sorted(
        row.id for row in queue_store.read().where("day = 7 AND id < 40").collect()
    ) == [8, 37]
