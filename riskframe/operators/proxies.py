"""Measure association between features and sensitive attributes, since dropping an attribute leaves its proxies.

The table is aggregated once per feature type, grouped by all attributes together. The groups of each attribute are
then rolled up from those aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import (
    numeric_columns,
    coalesce_zero,
    literal_at,
    snap_to_zero,
    text_columns,
)
from riskframe.operators.fairness import present_attributes, with_groups
from riskframe.operators.quantiles import (
    SLOT,
    VALUE,
    explode_with_slot,
    unpivot_numeric_columns,
)
from riskframe.session import run_in_parallel, create_local_dataframe, snapshot
from riskframe.settings import FairnessSettings

_PAIR_KEYS = ["attribute", SLOT]
_NOISE_TOLERANCE = 1e-4


def compute_proxy_associations(
    df: DataFrame, features: Sequence[str], fairness: FairnessSettings
) -> DataFrame:
    """Compute the `association` (0 to 1) of each attribute with every other feature, over rows that have both.

    Uses the correlation ratio for numeric features and Cramér's V for strings. Null if either variable is constant.
    """
    spark = df.sparkSession
    attributes = present_attributes(df, fairness)
    numeric_cols = numeric_columns(df.select(*features))
    string_cols = text_columns(df.select(*features))
    pairs = (
        (attribute, feature, measure)
        for attribute in attributes
        for measure, columns in (
            ("correlation_ratio", numeric_cols),
            ("cramers_v", string_cols),
        )
        for feature in columns
        if feature != attribute
    )
    correlation_df, cramers_v_df = run_in_parallel(
        spark,
        lambda: _compute_correlation_ratio(df, numeric_cols, fairness),
        lambda: _compute_cramers_v(df, string_cols, fairness),
    )
    pairs_df = create_local_dataframe(
        spark, pairs, "attribute string, feature string, measure string"
    )
    association = F.when(
        F.col("squared").isNotNull(), F.expr("sqrt(least(greatest(squared, 0), 1))")
    )
    return pairs_df.join(
        correlation_df.unionByName(cramers_v_df), ["attribute", "feature"], "left"
    ).select(
        *pairs_df.columns,
        coalesce_zero("size").alias("applicant_count"),
        snap_to_zero(association, _NOISE_TOLERANCE).alias("association"),
    )


def _compute_correlation_ratio(
    df: DataFrame, columns: Sequence[str], fairness: FairnessSettings
) -> DataFrame:
    attributes = present_attributes(df, fairness)
    agg_funcs = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    values_df = unpivot_numeric_columns(df, columns, keep=attributes).dropna(
        subset=VALUE
    )
    stats_df = snapshot(
        values_df.groupBy(*attributes, SLOT).agg(
            *(func(VALUE).alias(name) for name, func in agg_funcs.items())
        )
    )
    stats_df = with_groups(stats_df, fairness, [SLOT, *agg_funcs])
    pair_stats_df = stats_df.groupBy(_PAIR_KEYS).agg(
        F.expr("sum(n * mean) / sum(n) AS center"),
        F.expr("min(low) < max(high) AS varies"),
    )
    group_stats_df = (
        stats_df.join(F.broadcast(pair_stats_df), _PAIR_KEYS)
        .groupBy(*_PAIR_KEYS, "varies", "group_value")
        .agg(
            F.sum("n").alias("n"),
            F.expr("pow(sum(n * (mean - center)), 2) / sum(n) AS between"),
            F.expr("sum(n * (variance + pow(mean - center, 2))) AS total"),
        )
    )
    eta_squared = F.expr(
        "if(any(varies) AND count(*) > 1, try_divide(sum(between), sum(total)), NULL) AS squared"
    )
    return group_stats_df.groupBy(
        "attribute", literal_at(columns, SLOT).alias("feature")
    ).agg(F.sum("n").alias("size"), eta_squared)


def _compute_cramers_v(
    df: DataFrame, columns: Sequence[str], fairness: FairnessSettings
) -> DataFrame:
    attributes = present_attributes(df, fairness)
    values_df = explode_with_slot(
        df, F.array(*columns).cast("array<string>"), attributes
    ).dropna(subset=VALUE)
    contingency_df = with_groups(
        snapshot(values_df.groupBy(*attributes, SLOT, VALUE).count()),
        fairness,
        [SLOT, VALUE, "count"],
    )
    contingency_df = contingency_df.groupBy(*_PAIR_KEYS, "group_value", VALUE).agg(
        F.sum("count").alias("n")
    )
    group_totals_df = contingency_df.groupBy(*_PAIR_KEYS, "group_value").agg(
        F.sum("n").alias("in_group")
    )
    value_totals_df = contingency_df.groupBy(*_PAIR_KEYS, VALUE).agg(
        F.sum("n").alias("with_value")
    )
    min_dof = F.least(F.count_distinct("group_value"), F.count_distinct(VALUE)) - 1
    return (
        contingency_df.join(group_totals_df, [*_PAIR_KEYS, "group_value"])
        .join(value_totals_df, [*_PAIR_KEYS, VALUE])
        .groupBy("attribute", literal_at(columns, SLOT).alias("feature"))
        .agg(
            F.sum("n").alias("size"),
            F.try_divide(
                F.expr("sum(n / in_group * n / with_value) - 1"), min_dof
            ).alias("squared"),
        )
    )
