"""Library configuration and the default values used by jobs."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

THRESHOLD_POLICIES = ("default_threshold", "f1_optimal_threshold", "cost_min_threshold")


def _percent_grid(first: int, last: int, step: int = 1) -> tuple[float, ...]:
    return tuple(percent / 100 for percent in range(first, last + 1, step))


@dataclass(frozen=True)
class ValidationSettings:
    """Inclusive bounds for the application table. Row and column count checks only fail a run if `strict`."""

    enforce: bool = False
    strict: bool = False
    default_rate: tuple[float, float] = (0.07, 0.10)
    row_count: tuple[int, int] = (300_000, 315_000)
    column_count: tuple[int, int] = (115, 130)


@dataclass(frozen=True)
class CleaningSettings:
    """Rules for dropping columns with a high missing rate before modelling."""

    max_missing_rate: float = 0.40
    always_keep: tuple[str, ...] = ("ext_source_1",)


@dataclass(frozen=True)
class SplitSettings:
    """Settings for the holdout split, cross-validation folds and tuning folds."""

    seed: int = 42
    holdout_share: float = 0.2
    cv_folds: int = 5
    tuning_folds: int = 3


@dataclass(frozen=True)
class TierSettings:
    """Upper score bounds of the risk tiers."""

    low: float = 0.30
    medium: float = 0.59
    high: float = 1.01


@dataclass(frozen=True)
class ErrorCosts:
    """Relative costs of a false negative (`missed_default`) and a false positive (`false_review`)."""

    missed_default: int
    false_review: int


@dataclass(frozen=True)
class ThresholdSettings:
    """Decision thresholds and the cost scenarios used to select one.

    `operating` applies to the production model. A newly trained champion publishes its own threshold.
    """

    default: float = 0.50
    operating: float = 0.66
    grid: tuple[float, ...] = _percent_grid(5, 95)
    analysis_grid: tuple[float, ...] = _percent_grid(10, 90, 5)
    sensitivity_grid: tuple[float, ...] = _percent_grid(20, 70, 10)
    operating_points: tuple[float, ...] = (0.2, 0.3, 0.5, 0.7)
    tiers: TierSettings = TierSettings()
    scenario: str = "lender"
    scenarios: Mapping[str, ErrorCosts] = field(
        default_factory=lambda: {
            "lender": ErrorCosts(10, 1),
            "balanced": ErrorCosts(3, 3),
            "precision_focused": ErrorCosts(1, 3),
        }
    )

    def __post_init__(self) -> None:
        scenarios = {
            name: costs if isinstance(costs, ErrorCosts) else ErrorCosts(**costs)
            for name, costs in self.scenarios.items()
        }
        object.__setattr__(self, "scenarios", scenarios)
        if self.scenario not in scenarios:
            raise ValueError(
                f"Unknown cost scenario {self.scenario!r}; choose from {', '.join(scenarios)}"
            )

    @property
    def costs(self) -> ErrorCosts:
        return self.scenarios[self.scenario]


@dataclass(frozen=True)
class ReviewSettings:
    """Manual review capacity, as a fraction of applicants."""

    capacity: float = 0.15
    compared_capacities: tuple[float, ...] = (0.10, 0.15, 0.20)


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression baseline settings. `l2_penalty` multiplies half the sum of squared coefficients."""

    l2_penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-6


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for a gradient-boosted tree model.

    `row_fraction` is the row subsampling rate per tree, and `input_fraction` the feature subsampling rate per node.
    Numeric features are discretized into `bins` quantile bins to find splits.
    """

    tree_count: int = 1000
    learning_rate: float = 0.05
    max_depth: int = 6
    min_leaf_rows: int = 20
    row_fraction: float = 0.8
    input_fraction: float = 0.8
    bins: int = 255
    seed: int = 42

    def __post_init__(self) -> None:
        if self.tree_count < 1 or self.max_depth < 1 or not 0 < self.learning_rate <= 1:
            raise ValueError(
                "Boosting needs at least one tree of depth 1, and a learning rate in (0, 1]"
            )
        if not (0 < self.row_fraction <= 1 and 0 < self.input_fraction <= 1):
            raise ValueError("row_fraction and input_fraction must lie in (0, 1]")


@dataclass(frozen=True)
class SearchSettings:
    """Hyperparameter search space. All ranges are inclusive."""

    trials: int = 50
    seed: int = 42
    max_depth: tuple[int, int] = (3, 12)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    tree_count: tuple[int, int] = (100, 1500)
    min_leaf_rows: tuple[int, int] = (10, 100)
    row_fraction: tuple[float, float] = (0.5, 1.0)
    input_fraction: tuple[float, float] = (0.5, 1.0)


@dataclass(frozen=True)
class Champion:
    """The champion model used by reports and queues, its threshold policy, and its fallback if withdrawn."""

    model_name: str = "champion"
    feature_set: str = "application+bureau"
    fallback_model: str = "stored_linear"
    threshold_policy: str = "f1_optimal_threshold"
    limitations: tuple[str, ...] = (
        "Scores order applications for analysts; they neither approve nor decline one.",
        "Training weighs both classes equally, so a score overstates the probability of default.",
        "Sensitive attributes and their proxies need compliance sign-off before regulated use.",
    )

    def __post_init__(self) -> None:
        missing = [
            name
            for name in ("model_name", "feature_set", "threshold_policy")
            if not getattr(self, name)
        ]
        if missing:
            raise ValueError(f"Missing champion settings: {', '.join(missing)}")
        if self.threshold_policy not in THRESHOLD_POLICIES:
            raise ValueError(
                f"Unknown threshold policy {self.threshold_policy!r}; "
                f"choose from {', '.join(THRESHOLD_POLICIES)}"
            )


@dataclass(frozen=True)
class ExplanationSettings:
    """Explanation report sizes and the score ranges (exclusive bounds) used to select examples."""

    top_features: int = 25
    reasons_per_direction: int = 5
    top_contributors: int = 5
    sample_size: int = 1000
    low_below: float = 0.20
    medium_between: tuple[float, float] = (0.35, 0.50)
    high_above: float = 0.70


@dataclass(frozen=True)
class FairnessSettings:
    """Sensitive attributes, the groups to compare for each, and the threshold for flagging a disparity."""

    attributes: tuple[str, ...] = (
        "code_gender",
        "name_education_type",
        "organization_type",
    )
    allowed_groups: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"code_gender": ("F", "M")}
    )
    ablated_attribute: str = "code_gender"
    max_gap: float = 0.05


@dataclass(frozen=True)
class DriftSettings:
    """Features monitored for drift, and the exclusive end date of the score log's baseline period."""

    preferred_features: tuple[str, ...] = (
        "ext_source_1",
        "ext_source_2",
        "ext_source_3",
        "ext_source_mean",
        "amt_credit",
        "amt_income_total",
        "amt_annuity",
        "credit_income_ratio",
        "annuity_income_ratio",
    )
    max_features: int = 15
    bins: int = 10
    stable_until: str = "2024-01-01"


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a run.

    `table_paths` overrides the location of individual tables. `models_dir` is the output directory of the training
    run to load models from; if unset, jobs use their own output directory. `compact` and `compact_search`
    configure the small models used by the compact jobs.
    """

    table_paths: Mapping[str, str] = field(default_factory=dict)
    models_dir: str | None = None
    validation: ValidationSettings = ValidationSettings()
    cleaning: CleaningSettings = CleaningSettings()
    split: SplitSettings = SplitSettings()
    thresholds: ThresholdSettings = field(default_factory=ThresholdSettings)
    review: ReviewSettings = ReviewSettings()
    logistic: LogisticSettings = LogisticSettings()
    boosted: Boosting = Boosting(tree_count=500)
    tuning_base: Boosting = Boosting()
    search: SearchSettings = SearchSettings()
    compact: Boosting = Boosting(tree_count=50, learning_rate=0.1, max_depth=2)
    compact_search: SearchSettings = SearchSettings(
        trials=8, max_depth=(1, 3), learning_rate=(0.05, 0.2), tree_count=(20, 60)
    )
    champion: Champion = Champion()
    explanation: ExplanationSettings = ExplanationSettings()
    fairness: FairnessSettings = field(default_factory=FairnessSettings)
    drift: DriftSettings = DriftSettings()

    def updated(self, **overrides: Any) -> Settings:
        """Return a copy with nested overrides applied, e.g. `updated(search={"trials": 10})`."""
        return _merge(self, overrides, "settings")

    def compacted(self) -> Settings:
        """Return a copy that uses the compact settings for all boosted models and the hyperparameter search."""
        return replace(
            self,
            boosted=self.compact,
            tuning_base=self.compact,
            search=self.compact_search,
        )


def _merge(current: Any, override: Any, key_path: str) -> Any:
    if not isinstance(override, Mapping):
        return tuple(override) if isinstance(override, list) else override
    if is_dataclass(current):
        unknown_keys = sorted(set(override) - {item.name for item in fields(current)})
        if unknown_keys:
            raise ValueError(f"Unknown keys in {key_path}: {', '.join(unknown_keys)}")
        merged = {
            key: _merge(getattr(current, key), value, f"{key_path}.{key}")
            for key, value in override.items()
        }
        return replace(current, **merged)
    current = current or {}
    return {
        **current,
        **{
            key: _merge(current.get(key), value, key_path)
            for key, value in override.items()
        },
    }


DEFAULTS = Settings()


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file, merging its tables over the defaults."""
    with open(path, "rb") as file:
        return DEFAULTS.updated(**tomllib.load(file))
