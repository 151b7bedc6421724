"""Drift detection using the population stability index (PSI) between a sample and a baseline.

The baseline's inner quantiles (the `cuts` column) are the edges of right-inclusive bins. Each sample is
aggregated to an array of bin counts, and PSI is computed from the two arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, MODEL, SCORE, TARGET
from riskframe.functions.labels import shift_label
from riskframe.functions.numeric import (
    numeric_columns,
    literal_at,
    quote_identifier,
    nullify_non_finite,
)
from riskframe.functions.periods import truncate_to_day, truncate_to_period
from riskframe.operators.history import BUREAU_PREFIX
from riskframe.operators.quantiles import (
    SLOT,
    VALUE,
    Distributions,
    map_slots_to_names,
    unpivot_numeric_columns,
)
from riskframe.session import (
    broadcast_if_small,
    columnar_snapshot,
    create_local_dataframe,
    snapshot,
)
from riskframe.settings import DriftSettings

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_SHARE = 1e-6


def select_monitored_features(
    features: DataFrame, settings: DriftSettings
) -> list[str]:
    """Select up to `max_features` numeric columns: preferred features first, then bureau features, then the rest."""
    numeric = numeric_columns(features, without=(APPLICANT_ID, TARGET))
    preferred = [name for name in settings.preferred_features if name in numeric]
    others = sorted(
        (n for n in numeric if n not in preferred),
        key=lambda n: not n.startswith(BUREAU_PREFIX),
    )
    return [*preferred, *others][: settings.max_features]


def inner_bin_edges() -> Column:
    """Return the distinct `quantiles`, excluding the minimum and maximum."""
    is_inner = "q -> q > array_min(quantiles) AND q < array_max(quantiles)"
    return F.expr(f"array_distinct(filter(quantiles, {is_inner}))").alias("cuts")


def with_bin(values: DataFrame, bins: int) -> DataFrame:
    """Add the `bin` index of each row's `value`, using its `cuts` as bin edges. Null values get a null bin."""
    edge_terms = "".join(
        f" + if({VALUE} > get(cuts, {index}), 1, 0)" for index in range(bins - 1)
    )
    return values.withColumn("bin", F.expr(f"if({VALUE} IS NULL, NULL, 0{edge_terms})"))


def bin_counts(bins: int) -> Column:
    """Return an aggregate of row counts per bin. Bins dropped due to duplicate edges stay empty in both samples."""
    return F.expr(
        f"array({', '.join(f'count_if(bin = {index})' for index in range(bins))})"
    )


def population_stability_index(expected: str, actual: str) -> Column:
    """Return the PSI between two columns of bin counts, or null if either sample is empty."""

    def total_sql(counts: str) -> str:
        return f"aggregate({counts}, 0L, (so_far, n) -> so_far + n)"

    def shares_sql(counts: str) -> str:
        return f"transform({counts}, in_bin -> greatest(in_bin / {total_sql(counts)}, {MIN_SHARE}D))"

    terms = f"zip_with({shares_sql(expected)}, {shares_sql(actual)}, (e, a) -> (a - e) * ln(a / e))"
    both_non_empty = f"{total_sql(expected)} > 0 AND {total_sql(actual)} > 0"
    return F.expr(
        f"if({both_non_empty}, aggregate({terms}, 0D, (so_far, term) -> so_far + term), NULL)"
    )


def compute_feature_drift(
    features: DataFrame, is_holdout: Column, settings: DriftSettings
) -> DataFrame:
    """Compute each monitored feature's holdout PSI against training, with summary statistics for both splits."""
    columns = select_monitored_features(features, settings)
    samples = columnar_snapshot(
        nullify_non_finite(features.select(is_holdout.alias("held"), *columns)), "drift"
    )
    # Use an even number of quantile intervals so that the middle quantile is the median.
    step = 1 + settings.bins % 2
    split_summary = (
        Distributions(samples, columns, ["held"])
        .summary(parts=settings.bins * step)
        .withColumn("median", F.get("quantiles", settings.bins * step // 2))
        .withColumn(
            "quantiles", F.filter("quantiles", lambda _, index: index % step == 0)
        )
        .select(
            SLOT,
            "held",
            "missing_rate",
            F.col("mean_value").alias("mean"),
            "median",
            inner_bin_edges(),
        )
    )
    stats = defaultdict(
        dict,
        {
            (columns[row[SLOT]], row.held): row.asDict()
            for row in split_summary.collect()
        },
    )
    bin_count_aggs = (
        _bin_counts_from_edges(name, stats[name, False].get("cuts") or [])
        for name in columns
    )
    for holdout, counts in (
        samples.groupBy("held").agg(F.array(*bin_count_aggs)).collect()
    ):
        for name, feature_counts in zip(columns, counts):
            stats[name, holdout]["counts"] = feature_counts

    dtypes = {
        "counts": "array<bigint>",
        "missing_rate": "double",
        "mean": "double",
        "median": "double",
    }
    rows = (
        (
            name,
            *(
                stats[name, holdout].get(key)
                for holdout in (False, True)
                for key in dtypes
            ),
        )
        for name in columns
    )
    fields = ", ".join(
        f"{split}_{name} {dtype}"
        for split in ("train", "holdout")
        for name, dtype in dtypes.items()
    )
    stats_df = create_local_dataframe(
        features.sparkSession, rows, f"feature string, {fields}"
    )
    stat_columns = [
        F.expr(column)
        for stat in ("missing_rate", "mean", "median")
        for column in (
            f"train_{stat}",
            f"holdout_{stat}",
            f"holdout_{stat} - train_{stat} AS {stat}_delta",
        )
    ]
    psi_df = stats_df.withColumn(
        "psi", population_stability_index("train_counts", "holdout_counts")
    )
    return psi_df.select(
        "feature", "psi", shift_label(F.col("psi")).alias("psi_label"), *stat_columns
    )


def _bin_counts_from_edges(column: str, edges: Sequence[float]) -> Column:
    """Return an aggregate that counts a column's non-null values in each bin defined by `edges`."""
    value = f"double({quote_identifier(column)})"
    cumulative_counts = [
        "0",
        *(f"count_if({value} <= {edge!r}D)" for edge in edges),
        f"count({value})",
    ]
    return F.expr(
        f"array({', '.join(f'{upper} - {lower}' for lower, upper in pairwise(cumulative_counts))})"
    )


def compute_baseline_bins(
    baseline: DataFrame, columns: Sequence[str], bins: int
) -> DataFrame:
    """Return one row per baseline `feature`, with its bin edges (`cuts`) and `expected` bin counts."""
    values = unpivot_numeric_columns(baseline, columns)
    bin_edges = snapshot(
        Distributions(baseline, columns).summary(bins).select(SLOT, inner_bin_edges())
    )
    counts = (
        with_bin(values.join(F.broadcast(bin_edges), SLOT), bins)
        .groupBy(SLOT)
        .agg(bin_counts(bins).alias("expected"))
    )
    return map_slots_to_names(
        counts.join(F.broadcast(bin_edges), SLOT), columns, "feature"
    )


def compute_cohort_drift(
    events: DataFrame, cohort: str, baseline: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Compute PSI per cohort and feature against the collected rows of `compute_baseline_bins`.

    `events` may be a streaming DataFrame.
    """
    feature_names = [entry["feature"] for entry in baseline]
    bins = max(len(entry["expected"] or [0]) for entry in baseline)
    values = unpivot_numeric_columns(events, feature_names, keep=[cohort])
    return (
        with_bin(
            values.withColumn(
                "cuts", literal_at((e["cuts"] for e in baseline), SLOT, "array<double>")
            ),
            bins,
        )
        .groupBy(cohort, SLOT)
        .agg(
            F.count("*").alias("event_count"),
            F.count(VALUE).alias("filled"),
            bin_counts(bins).alias("counts"),
        )
        .withColumn(
            "expected",
            literal_at((e["expected"] for e in baseline), SLOT, "array<bigint>"),
        )
        .select(
            cohort,
            literal_at(feature_names, SLOT).alias("feature"),
            "event_count",
            F.expr("(event_count - filled) / event_count AS missing_rate"),
            population_stability_index("expected", "counts").alias("psi"),
        )
        .withColumn("psi_label", shift_label(F.col("psi")))
    )


def compute_monthly_score_drift(
    scored: DataFrame, settings: DriftSettings
) -> DataFrame:
    """Compute score drift per model and month, using the model's scores before `stable_until` as the baseline."""
    is_after_baseline = truncate_to_day("scored_at") >= date.fromisoformat(
        str(settings.stable_until)
    )
    month = F.when(is_after_baseline, truncate_to_period("scored_at", "month")).alias(
        "cohort_month"
    )
    values = snapshot(scored.select(MODEL, month, F.col(SCORE).alias(VALUE)))
    summary = Distributions(
        values.where("cohort_month IS NULL"), [VALUE], [MODEL]
    ).summary(settings.bins)
    bin_edges = broadcast_if_small(snapshot(summary.select(MODEL, inner_bin_edges())))
    cohorts = snapshot(
        with_bin(values.join(bin_edges, MODEL, "left"), settings.bins)
        .groupBy(MODEL, "cohort_month")
        .agg(
            F.count("*").alias("score_count"),
            F.avg(VALUE).alias("mean"),
            bin_counts(settings.bins).alias("counts"),
        )
    )
    baseline = cohorts.where("cohort_month IS NULL").selectExpr(
        MODEL, "mean AS stable_mean", "counts AS expected"
    )
    return (
        cohorts.where("cohort_month IS NOT NULL")
        .join(baseline, MODEL, "left")
        .select(
            MODEL,
            "cohort_month",
            "score_count",
            F.expr("mean - stable_mean AS mean_delta"),
            population_stability_index("expected", "counts").alias("psi"),
        )
        .withColumn("psi_label", shift_label(F.col("psi")))
    )
