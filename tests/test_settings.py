import pytest

from riskframe import DEFAULTS, load_settings
from riskframe.settings import Boosting, ErrorCosts


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("""
        [search]
        trials = 5
        max_depth = [2, 4]

        [thresholds]
        scenario = "cautious"
        scenarios.cautious = { missed_default = 20, false_review = 1 }
        scenarios.lender = { missed_default = 12 }
        """)
    settings = load_settings(str(path))
    assert (
        settings.search.trials,
        settings.search.max_depth,
        settings.search.seed,
    ) == (5, (2, 4), 42)
    assert settings.thresholds.costs == ErrorCosts(20, 1)
    assert settings.thresholds.scenarios["lender"] == ErrorCosts(12, 1)
    assert DEFAULTS.thresholds.costs == ErrorCosts(10, 1)


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"serch": {}}, "Unknown keys in settings: serch"),
        ({"split": {"sead": 1}}, "settings.split: sead"),
        ({"thresholds": {"scenario": "generous"}}, "Unknown cost scenario"),
        ({"champion": {"threshold_policy": "best"}}, "Unknown threshold policy"),
        (
            {"champion": {"model_name": "", "feature_set": None}},
            "Missing champion settings: model_name, feature_set",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_errors(change, message):
    with pytest.raises(ValueError, match=message):
        DEFAULTS.updated(**change)


@pytest.mark.parametrize(
    "change", [{"tree_count": 0}, {"max_depth": 0}, {"row_fraction": 1.5}]
)
def test_invalid_boosting_parameters_are_rejected(change):
    with pytest.raises(ValueError):
        Boosting(**change)
