from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskframe import DEFAULTS, build_session
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        # AQE would otherwise coalesce small inputs into one partition and hide bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def brief():
    """Return settings with few trees and trials, for tests that check training artifacts rather than model quality."""
    return DEFAULTS.updated(
        boosted={"tree_count": 4, "max_depth": 3},
        tuning_base={"tree_count": 4, "max_depth": 3},
        search={
            "trials": 3,
            "tree_count": (3, 6),
            "max_depth": (2, 3),
            "learning_rate": (0.1, 0.3),
        },
        logistic={"max_iterations": 20},
    )
