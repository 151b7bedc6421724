from types import SimpleNamespace

import pytest

from riskframe.session import (
    broadcast_if_small,
    collect_bounded,
    new_checkpoint_path,
    run_in_parallel,
    get_checkpoint_dir,
)
from riskframe.sources.inputs import Inputs


def test_checkpoint_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_checkpoint_path(spark, "job")
    second_path = new_checkpoint_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_read_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.maxFields")
    original_conf = session.conf.getAll
    Inputs(session, small_dir).read("bureau")
    assert (
        session.conf.getAll == original_conf
        and spark.conf.get("spark.sql.codegen.maxFields") == "50"
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_only_small_dataframes_are_broadcast(spark):
    df = spark.range(5)
    assert broadcast_if_small(df, max_rows=4) is df
    assert broadcast_if_small(df, max_rows=5) is not df


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
