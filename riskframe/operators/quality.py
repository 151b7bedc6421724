"""Data quality checks for the raw tables: validation, missing values, profiling and join key audits."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, TARGET
from riskframe.functions.numeric import (
    literal_array,
    floating_columns,
    numeric_columns,
    coalesce_zero,
    literal_at,
    quote_identifier,
    text_columns,
)
from riskframe.operators.quantiles import (
    SLOT,
    VALUE,
    Distributions,
    map_slots_to_names,
    explode_with_slot,
)
from riskframe.settings import CleaningSettings, ValidationSettings
from riskframe.sources.schemas import require_columns

# Small enough for Spark to compile the aggregation. Aggregating all application columns at once is twice as slow.
_COLUMNS_PER_SCAN = 32
_ROWS_PER_TASK = 500_000
_DRAWS_PER_TASK = 100


class ValidationError(ValueError):
    """Raised when the application table fails a validation rule that training depends on."""


def run_validation_rules(
    applications: DataFrame, settings: ValidationSettings = ValidationSettings()
) -> DataFrame:
    """Return one row per validation rule with its `observed` value and its `passed` and `strict_only` flags."""
    require_columns(applications.columns, [APPLICANT_ID], "application_train")
    has_target = TARGET in applications.columns
    target = F.col(TARGET) if has_target else F.lit(None).cast("int")
    metrics_df = applications.agg(
        F.count("*").alias("rows"),
        F.count_distinct(APPLICANT_ID).alias("ids"),
        F.count_if(~target.isin(0, 1)).alias("other_targets"),
        F.avg(target).alias("default_rate"),
    )

    def build_rule(
        name: str,
        observed: Column,
        bounds: tuple[float, float],
        strict_only: bool = False,
    ) -> Column:
        return F.struct(
            F.lit(name).alias("rule_name"),
            observed.cast("double").alias("observed"),
            F.coalesce(observed.between(*bounds), F.lit(False)).alias("passed"),
            F.lit(strict_only).alias("strict_only"),
        )

    rules = F.array(
        build_rule("target_present", F.lit(int(has_target)), (1, 1)),
        build_rule("unique_id", F.col("rows") - F.col("ids"), (0, 0)),
        build_rule("binary_target", F.col("other_targets"), (0, 0)),
        build_rule("default_rate", F.col("default_rate"), settings.default_rate),
        build_rule("row_count", F.col("rows"), settings.row_count, strict_only=True),
        build_rule(
            "column_count",
            F.lit(len(applications.columns)),
            settings.column_count,
            strict_only=True,
        ),
    )
    return metrics_df.select(F.inline(rules))


def raise_on_failed_rules(results_df: DataFrame, strict: bool = False) -> None:
    """Raise a `ValidationError` listing any failed rules. Table size rules are only enforced if `strict`."""
    failed_rules = results_df.where(
        ~F.col("passed") & (F.lit(strict) | ~F.col("strict_only"))
    ).collect()
    if failed_rules:
        details = ", ".join(
            f"{row.rule_name} (observed {row.observed})" for row in failed_rules
        )
        raise ValidationError(f"application_train breaks these rules: {details}")


def build_missing_value_report(
    applications: DataFrame, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Report each column's null or NaN count, rate and rank, and whether it is kept for modelling."""
    columns = sorted(applications.columns)
    float_cols = set(floating_columns(applications))
    count_exprs = [
        (
            f"count(nanvl({quote_identifier(c)}, NULL))"
            if c in float_cols
            else f"count({quote_identifier(c)})"
        )
        for c in columns
    ]

    def count_column_batch(start: int) -> DataFrame:
        structs = [
            f"struct({count_exprs[slot]} AS filled, {slot} AS slot)"
            for slot in range(start, len(columns))
        ]
        return applications.selectExpr(
            "count(*) AS rows",
            f"array({', '.join(structs[:_COLUMNS_PER_SCAN])}) AS cells",
        )

    counts_df = reduce(
        DataFrame.union,
        map(count_column_batch, range(0, len(columns), _COLUMNS_PER_SCAN)),
    )
    sorted_counts_df = counts_df.selectExpr(
        "max(rows) AS rows", "sort_array(flatten(collect_list(cells))) AS cells"
    )
    missing_stats_df = sorted_counts_df.select(
        "rows", F.posexplode("cells").alias("index", "cell")
    ).select(
        literal_at(columns, F.col("cell.slot")).alias("column_name"),
        F.expr("rows - cell.filled").alias("missing_count"),
        F.expr("try_divide(rows - cell.filled, rows)").alias("missing_rate"),
        F.expr("index + 1").alias("missing_rank"),
    )
    column_name = F.col("column_name")
    is_text = F.array_contains(
        literal_array(text_columns(applications), "string"), column_name
    )
    should_drop = (
        F.col("missing_rate") > cleaning.max_missing_rate
    ) & ~column_name.isin(list(cleaning.always_keep))
    decision = (
        F.when(column_name == APPLICANT_ID, "id")
        .when(column_name == TARGET, "label")
        .when(should_drop, "dropped")
    )
    return missing_stats_df.select(
        column_name,
        F.when(is_text, "text").otherwise("numeric").alias("kind"),
        "missing_count",
        "missing_rate",
        "missing_rank",
        decision.otherwise("kept").alias("decision"),
    )


def get_dropped_columns(report: DataFrame) -> list[str]:
    """Return the columns that `build_missing_value_report` marked as dropped for having too many missing values."""
    return [row.column_name for row in report.where("decision = 'dropped'").collect()]


def profile_numeric_columns(applications: DataFrame) -> DataFrame:
    """Compute the count, missing rate, mean, exact median and range of each numeric column except ID and target."""
    columns = numeric_columns(applications, without=(APPLICANT_ID, TARGET))
    summary_df = Distributions(applications, columns).summary(parts=2)
    return map_slots_to_names(summary_df, columns, "column_name").select(
        "column_name",
        coalesce_zero("value_count").alias("value_count"),
        "missing_rate",
        "mean_value",
        F.get("quantiles", 1).alias("median_value"),
        "min_value",
        "max_value",
    )


def compute_class_weights(applications: DataFrame) -> DataFrame:
    """Compute each target class's share and balanced weight, plus the ratio of repaid to defaulted loans."""
    class_counts_df = applications.groupBy(TARGET).agg(
        F.count("*").alias("applicant_count")
    )
    totals_df = class_counts_df.agg(
        F.struct(
            F.sum("applicant_count").alias("rows"),
            F.count("*").alias("classes"),
            F.expr("sum(if(target = 0, applicant_count, 0))").alias("repaid"),
            F.expr("sum(if(target = 1, applicant_count, 0))").alias("defaults"),
        )
    )
    return class_counts_df.withColumn("total", totals_df.scalar()).selectExpr(
        TARGET,
        "applicant_count",
        "applicant_count / total.rows AS share",
        "total.rows / (total.classes * applicant_count) AS balanced_weight",
        "try_divide(total.repaid, total.defaults) AS scale_pos_weight",
    )


def audit_join_key(
    history: DataFrame, parent: DataFrame, key: str, rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Return a one-row audit of null keys, orphans, duplicates and key skew for a join of `history` to `parent`.

    Grouping by the full row first spreads a hot key across all tasks. Only the counts are matched to the parent.
    """
    require_columns(history.columns, [key], "The history table")
    row_counts_df = _count_distinct_rows(history, rows_per_task).select(key, "_copies")
    parent_keys_df = _count_distinct_rows(
        parent.select(key).where(F.col(key).isNotNull()), rows_per_task
    )
    per_key_df = (
        row_counts_df.unionByName(parent_keys_df.withColumn("_copies", F.lit(0)))
        .groupBy(F.col(key).alias("key"))
        .agg(
            F.sum("_copies").alias("rows"),
            F.expr("count_if(_copies > 0)").alias("distinct_rows"),
            F.expr("bool_or(_copies = 0)").alias("in_parent"),
        )
    )
    return per_key_df.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        "coalesce(sum(rows) FILTER (WHERE key IS NULL), 0) AS null_key_rows",
        "coalesce(sum(rows) FILTER (WHERE key IS NOT NULL AND NOT in_parent), 0) AS orphan_rows",
        "coalesce(sum(rows - distinct_rows), 0) AS repeated_rows",
        "count_if(key IS NOT NULL AND rows > 0) AS key_count",
        "coalesce(max(rows) FILTER (WHERE key IS NOT NULL), 0) AS max_rows_per_key",
        "count_if(rows = 0) AS parents_without_rows",
    )


def _count_distinct_rows(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Return each distinct row with its exact count in `_copies`, processing about `rows_per_task` rows per task.

    A highly compressed file can put millions of rows in one task, so rows are repartitioned before counting. Rows
    duplicated often enough to skew a task are identified by sampling and aggregated without repartitioning.
    """

    def count_occurrences(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))

    num_partitions = math.ceil(df.count() / rows_per_task)
    if num_partitions <= 1:
        return count_occurrences(df)
    row_hash = F.xxhash64(*df.columns)
    sample_counts_df = (
        df.sample(fraction=min(_DRAWS_PER_TASK / rows_per_task, 1.0), seed=0)
        .groupBy(row_hash)
        .count()
    )
    is_frequent = row_hash.isin(
        [
            value
            for value, _ in sample_counts_df.where(
                F.col("count") > _DRAWS_PER_TASK / 2
            ).collect()
        ]
    )
    return count_occurrences(
        df.where(~is_frequent).repartition(num_partitions, *df.columns)
    ).union(count_occurrences(df.where(is_frequent)))


def build_column_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each column's type, row, null and exact distinct counts, range and text length for source reconciliation.

    Columns of similar type are aggregated together, so there are three large shuffles for any number of tables.
    """
    column_metadata = [
        {"table_name": table_name, "column_name": name, "data_type": dtype}
        for table_name, df in tables.items()
        for name, dtype in df.dtypes
    ]

    def compute_stats(common_type: str, *dtypes: str) -> DataFrame | None:
        dfs = []
        for table_name, df in tables.items():
            slots = [
                i
                for i, c in enumerate(column_metadata)
                if c["table_name"] == table_name and c["data_type"] in dtypes
            ]
            if slots:
                array_col = F.expr(
                    f"array({', '.join(quote_identifier(column_metadata[slot]['column_name']) for slot in slots)})"
                )
                dfs.append(
                    df.select(
                        literal_array(slots, "int"),
                        array_col.cast(f"array<{common_type}>"),
                    )
                )
        return (
            _compute_value_statistics(
                reduce(DataFrame.union, dfs).toDF("slots", "cells")
            )
            if dfs
            else None
        )

    # Handle integers separately because doubles cannot represent every 64-bit ID exactly.
    stats_by_type = [
        compute_stats("bigint", "int", "bigint"),
        compute_stats("double", "float", "double"),
        compute_stats("string", "string"),
    ]
    column_stats_df = reduce(
        DataFrame.union,
        (stats_df for stats_df in stats_by_type if stats_df is not None),
    )
    metadata_df = column_stats_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(
            literal_array(
                column_metadata,
                "struct<table_name string, column_name string, data_type string>",
            )
        )
    )
    return metadata_df.join(
        F.broadcast(column_stats_df), F.col("pos") == F.col(SLOT), "left"
    ).select(
        "col.*",
        *(
            coalesce_zero(count_col).alias(count_col)
            for count_col in ("row_count", "null_count", "distinct_count")
        ),
        "min_value",
        "max_value",
        F.when(F.col("col.data_type") == "string", coalesce_zero("text_length")).alias(
            "text_length"
        ),
    )


def _compute_value_statistics(df: DataFrame) -> DataFrame:
    """Compute per-slot statistics from the `cells` and `slots` arrays, grouping by value first to spread the load."""
    values_df = explode_with_slot(df, F.col("cells"), keep=["slots"]).select(
        F.get("slots", SLOT).alias(SLOT), VALUE
    )
    dtype = dict(values_df.dtypes)[VALUE]
    if dtype == "bigint":
        return _compute_integer_statistics(values_df)
    numeric_sql, length_sql = (
        ("NULL", f"length({VALUE})") if dtype == "string" else (VALUE, "0")
    )
    value_counts_df = values_df.groupBy(SLOT, VALUE).agg(F.count("*").alias("rows"))
    return value_counts_df.groupBy(SLOT).agg(
        F.expr("sum(rows) AS row_count"),
        F.expr(f"sum(rows) FILTER (WHERE {VALUE} IS NULL) AS null_count"),
        F.expr(f"count({VALUE}) AS distinct_count"),
        F.expr(f"min(double({numeric_sql})) AS min_value"),
        F.expr(f"max(double({numeric_sql})) AS max_value"),
        F.expr(f"sum(rows * {length_sql}) AS text_length"),
    )


def _compute_integer_statistics(values_df: DataFrame) -> DataFrame:
    """Compute per-slot integer statistics using 64-bit bitmaps, so that consecutive IDs produce far fewer groups."""
    bitmaps_df = values_df.groupBy(SLOT, F.shiftright(VALUE, 6).alias("word")).agg(
        F.count("*").alias("rows"),
        F.expr(f"bit_or(shiftleft(1L, int({VALUE} & 63))) AS bits"),
        F.min(VALUE).alias("low"),
        F.max(VALUE).alias("high"),
    )
    return bitmaps_df.groupBy(SLOT).agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(rows) FILTER (WHERE word IS NULL) AS null_count"),
        F.expr("sum(bit_count(bits)) AS distinct_count"),
        F.expr("double(min(low)) AS min_value"),
        F.expr("double(max(high)) AS max_value"),
        F.expr("0L AS text_length"),
    )
