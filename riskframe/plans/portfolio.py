"""Access to a lender's input tables and the derived datasets shared across jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Hashable
from threading import Lock
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, CREDIT_ID, TARGET
from riskframe.operators import history, quality
from riskframe.operators.application import with_engineered_features
from riskframe.operators.scores import labelled_cases, scored_rows
from riskframe.operators.splits import Holdout, assign_folds, compute_stratified_holdout
from riskframe.session import run_in_parallel, snapshot
from riskframe.settings import DEFAULTS, Settings
from riskframe.sources.inputs import Inputs, MissingTableError
from riskframe.sources.outputs import Outputs
from riskframe.sources.schemas import require_columns

APPLICATION_ONLY = "application"
WITH_BUREAU = "application+bureau"
FULL_RELATIONAL = "full_relational"
FEATURE_SET_NAMES = (APPLICATION_ONLY, WITH_BUREAU, FULL_RELATIONAL)

# Maps each optional history table to its aggregation function and any additional tables that function needs.
OPTIONAL_HISTORY = {
    "previous_application": (history.summarise_previous_applications,),
    "installments_payments": (history.summarise_installments,),
    "pos_cash_balance": (history.summarise_pos_cash,),
    "credit_card_balance": (history.summarise_credit_cards,),
    "bureau_balance": (history.summarise_bureau_balances, "bureau"),
}

_log = logging.getLogger(__name__)
_Result = TypeVar("_Result")


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the applicant ID, target and fold assignments."""
    return [
        name
        for name in df.columns
        if name not in (APPLICANT_ID, TARGET, "cv_fold", "tuning_fold")
    ]


class Portfolio:
    """Input tables and derived datasets, with thread-safe memoisation of results that require a scan."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.tables = Inputs(spark, data_dir, settings.table_paths)
        self._results: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, Lock] = {}

    def applications(self) -> DataFrame:
        return self.once("applications", lambda: self.tables.read("application_train"))

    def validate(self, outputs: Outputs) -> DataFrame:
        """Write the validation report, and raise on failed rules if enforcement is enabled."""
        validation_settings = self.settings.validation
        report = outputs.write_report(
            "validation",
            quality.run_validation_rules(self.applications(), validation_settings),
        )
        if validation_settings.enforce:
            quality.raise_on_failed_rules(report, validation_settings.strict)
        return report

    def missing_values(self) -> DataFrame:
        def build_report() -> DataFrame:
            return snapshot(
                quality.build_missing_value_report(
                    self.applications(), self.settings.cleaning
                )
            )

        return self.once("missing_values", build_report)

    def mostly_empty(self) -> list[str]:
        """Return the application columns that cleaning drops for having too many missing values."""
        require_columns(
            self.applications().columns, [APPLICANT_ID, TARGET], "application_train"
        )
        return self.once(
            "mostly_empty", lambda: quality.get_dropped_columns(self.missing_values())
        )

    def holdout(self) -> Holdout:
        return self.once(
            "holdout",
            lambda: compute_stratified_holdout(
                self.applications(), self.settings.split
            ),
        )

    def held_out(self) -> DataFrame:
        """Return the holdout applications with all their columns."""
        return self.applications().where(self.holdout().contains())

    def holdout_rows(self, feature_set: str) -> DataFrame:
        """Return the holdout set with features, materialised for reuse in scoring, explanation and comparison."""

        def materialise() -> DataFrame:
            return snapshot(self._side(feature_set, held=True))

        return self.once(("holdout_rows", feature_set), materialise)

    def training_side(self, feature_set: str = APPLICATION_ONLY) -> DataFrame:
        """Return the training set with features, excluding columns with too many missing values."""
        train_df, dropped_columns = run_in_parallel(
            self.spark, lambda: self._side(feature_set, held=False), self.mostly_empty
        )
        return train_df.drop(*dropped_columns)

    def folds(self) -> DataFrame:
        def build_folds() -> DataFrame:
            return assign_folds(
                self.applications().where(~self.holdout().contains()),
                self.settings.split,
            )

        return self.once("folds", build_folds)

    def training_rows(self, feature_set: str) -> DataFrame:
        """Return the training set with fold assignments, materialised because fitting reads it several times."""

        def materialise() -> DataFrame:
            train_df, folds = run_in_parallel(
                self.spark, lambda: self.training_side(feature_set), self.folds
            )
            return snapshot(
                train_df.join(folds.drop(TARGET), APPLICANT_ID).repartition(
                    APPLICANT_ID
                )
            )

        return self.once(("training_rows", feature_set), materialise)

    def with_features(self, applications: DataFrame, feature_set: str) -> DataFrame:
        """Add the engineered features and the feature set's history summaries to `applications`."""
        if feature_set not in FEATURE_SET_NAMES:
            raise ValueError(
                f"Unknown feature set {feature_set!r}; choose from {', '.join(FEATURE_SET_NAMES)}"
            )
        if feature_set == APPLICATION_ONLY:
            return with_engineered_features(applications)
        # Repartition by the join key so that all joins reuse one shuffle. This also parallelises single-file inputs.
        features = with_engineered_features(applications.repartition(APPLICANT_ID))
        features = history.with_bureau_features(features, self.bureau_summary())
        if feature_set == FULL_RELATIONAL:
            summaries, skip_reasons = self.history_summaries()
            if not summaries:
                raise MissingTableError(
                    f"No optional history table has rows: {'; '.join(skip_reasons.values())}"
                )
            features = history.with_history_features(features, list(summaries.values()))
        return features

    def bureau_summary(self) -> DataFrame:
        return self.once(
            "bureau_summary",
            lambda: history.summarise_bureau(self.tables.read("bureau")),
        )

    def history_summaries(
        self, required: Collection[str] = ()
    ) -> tuple[dict[str, DataFrame], dict[str, str]]:
        """Return the optional history summaries and the reasons for skipped tables, both keyed by table name."""
        unknown_tables = sorted(set(required) - set(OPTIONAL_HISTORY))
        if unknown_tables:
            raise ValueError(f"Unknown history tables: {', '.join(unknown_tables)}")

        def summarise_or_skip(table: str) -> DataFrame | str:
            summarise, *extra_tables = OPTIONAL_HISTORY[table]
            try:
                sources = [self.tables.read(name) for name in (table, *extra_tables)]
            except MissingTableError as error:
                if table in required:
                    raise
                return str(error)
            rows_with_applicant = sources[-1].where(F.col(APPLICANT_ID).isNotNull())
            if extra_tables:
                rows_with_applicant = (
                    rows_with_applicant.select(CREDIT_ID)
                    .distinct()
                    .join(sources[0].select(CREDIT_ID).distinct(), CREDIT_ID)
                )
            is_empty = self.once(("is_empty", table), rows_with_applicant.isEmpty)
            return (
                f"Table {table} is empty, or no row has an applicant"
                if is_empty
                else summarise(*sources)
            )

        results = run_in_parallel(
            self.spark,
            *(lambda t=table: summarise_or_skip(t) for table in OPTIONAL_HISTORY),
        )
        summaries, skip_reasons = {}, {}
        for table, result in zip(OPTIONAL_HISTORY, results):
            if isinstance(result, str):
                _log.warning("Skipping optional history: %s", result)
                skip_reasons[table] = result
            else:
                summaries[table] = result
        return summaries, skip_reasons

    def forms(self) -> DataFrame:
        """Return the deduplicated short-form applications with engineered features."""
        # Redelivered events are exact duplicates. Dropping the free-text column makes full-row deduplication cheap.
        return with_engineered_features(
            self.tables.read("application_feed").drop("remarks").distinct()
        )

    def score_log(self) -> DataFrame:
        return self.tables.read("model_scores")

    def cases(self) -> DataFrame:
        """Return the labelled scores of all models in the score log."""
        return labelled_cases(self.score_log())

    def champion_cases(self, *columns: str) -> DataFrame:
        return labelled_cases(
            self.score_log(), *columns, model=self.settings.champion.model_name
        )

    def champion_scores(self) -> DataFrame:
        """Return the champion's logged scores, both labelled and unlabelled."""
        return scored_rows(self.score_log(), model=self.settings.champion.model_name)

    def once(self, key: Hashable, compute: Callable[[], _Result]) -> _Result:
        """Return the cached result for `key`, calling `compute` under a per-key lock on a cache miss."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
        return self._results[key]

    def _side(self, feature_set: str, held: bool) -> DataFrame:
        """Return the holdout split with features if `held` is true, otherwise the training split.

        Both splits need all history aggregated and joined, so the full relational table is materialised once.
        """
        in_split = self.holdout().contains() if held else ~self.holdout().contains()
        if feature_set != FULL_RELATIONAL:
            return self.with_features(self.applications().where(in_split), feature_set)
        full_df = self.once(
            "full_history",
            lambda: snapshot(self.with_features(self.applications(), feature_set)),
        )
        return full_df.where(in_split)
