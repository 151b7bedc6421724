import pytest

from riskframe import cli
from riskframe.catalog import discover_jobs
from tests.helpers import read_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_job_applies_options_and_settings_and_writes_result(small_dir, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[thresholds]\ngrid = [0.25, 0.5, 0.75]\n")
    path_args = [
        "--data",
        small_dir,
        "--output",
        str(tmp_path),
        "--settings",
        str(settings_path),
    ]
    assert (
        cli.main(
            [
                "threshold_what_if",
                *path_args,
                "--requested",
                "[0.3]",
                "--costs",
                "[2, 5]",
            ]
        )
        == 0
    )
    (result,) = read_table(tmp_path / "tables", "threshold_what_if_result").to_pylist()
    assert (result["threshold"], result["total_cost"]) == (
        0.25,
        2 * result["fn"] + 5 * result["fp"],
    )


def test_missing_table_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert cli.main(["bureau_features", "--data", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith(
        "riskframe bureau_features: Table bureau not found"
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
