"""Compute exact quantiles and moments for many features at once, without a full sort.

Spark's `median` and `percentile` hold all distinct values of a group in one task's memory. Instead, a
first pass builds a histogram of narrow bins (bands) to locate the band containing each target rank. A
second pass, over only the columns that need it, shuffles the distinct values of those few bands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import (
    literal_array,
    finite_or_null,
    literal_at,
    quote_identifier,
)
from riskframe.operators.ranking import with_running_totals
from riskframe.session import MAX_BROADCAST_ROWS, snapshot

SLOT, VALUE = "slot", "value"

_MAX_PARTITIONS = 1_000_000
_BAND_BITS = 10
_MAX_ROWS_PER_TASK = 1_000_000


def explode_with_slot(
    df: DataFrame, array_col: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array into one row per element, with its index (`slot`) and `value`.

    Whole-stage codegen fuses adjacent operators into one method, which the JVM will not JIT-compile above 8 KB.
    A no-op `coalesce` splits the codegen stage, separating per-element work from reading the wide row.
    """
    wide_df = df.select(*keep, array_col.alias("cells")).coalesce(_MAX_PARTITIONS)
    return wide_df.select(*keep, F.posexplode_outer("cells").alias(SLOT, VALUE)).where(
        f"{SLOT} IS NOT NULL"
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `slot` (the index in `columns`) and `value` (null if not finite)."""
    array_col = F.expr(
        f"cast(array({', '.join(f'double({quote_identifier(name)})' for name in columns)}) AS array<double>)"
    )
    return explode_with_slot(df, array_col, keep).withColumn(
        VALUE, finite_or_null(VALUE)
    )


def map_slots_to_names(
    stats_df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Replace `slot` with the column name. Columns missing from `stats_df` get a row of nulls."""
    names_df = stats_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(literal_array(columns, "string")).alias(SLOT, output_col)
    )
    return names_df.join(stats_df, SLOT, "left").drop(SLOT)


class Distributions:
    """Distribution statistics for numeric columns, grouped by `by`. Grouping keys must not be null.

    Results include the `by` columns and `slot`, the index of the source column in `columns`.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = (),
        band_bits: int = _BAND_BITS,
    ) -> None:
        self._frame = df
        self._columns = columns
        self._band_bits = band_bits
        self._by = by = [*by, SLOT]
        bands_df = self._measure_bands()
        # The number of possible bands is fixed, so each window partition is bounded regardless of data size.
        running_window = (
            Window.partitionBy(*by)
            .orderBy("band")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        self._bands = snapshot(
            bands_df.select(
                "*",
                F.sum("n").over(running_window).alias("n_running"),
                F.sum("n").over(group_window).alias("n_total"),
                F.sum(F.expr("mean * n")).over(group_window).alias("value_total"),
            )
        )

    def summary(self, parts: int = 2) -> DataFrame:
        """Return per-group counts, moments and `quantiles` at 0, 1/parts, ..., 1 (null if there are no values)."""
        moments_df = self._bands.groupBy(*self._by).agg(
            F.sum("rows").alias("row_count"),
            F.sum("n").alias("value_count"),
            F.expr("sum(rows - n) / sum(rows)").alias("missing_rate"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.expr("try_divide(max(value_total), sum(n))").alias("mean_value"),
            F.expr(
                "try_divide(sum(n * (variance + pow(mean - try_divide(value_total, n_total), 2))), sum(n))"
            ).alias("variance"),
        )
        sorted_quantiles = F.sort_array(F.collect_list(F.struct("part", "quantile")))[
            "quantile"
        ]
        quantiles_df = (
            self.quantiles(parts)
            .groupBy(*self._by)
            .agg(sorted_quantiles.alias("quantiles"))
        )
        return moments_df.join(quantiles_df, self._by, "left")

    def quantiles(self, parts: int, tolerance: float = 0.0) -> DataFrame:
        """Return one row per non-empty group and `part`, from 0 to `parts`.

        `quantile` is linearly interpolated at position part * (n - 1) / parts of the n sorted values.
        Positions use integer arithmetic, so a quantile that falls on a value equals it exactly.
        `at_or_above` of the `value_count` values are >= the quantile, and `low` is the value at or just below it.

        A band holding at most a `tolerance` fraction of the values is approximated by its minimum.
        """
        neighbours_df = self._wanted_values(parts, tolerance).select(
            *self._by,
            VALUE,
            "n_total",
            F.expr("n_total - n_running + n").alias("reaching"),
            F.explode(F.sequence(*_quantile_index_range(parts))).alias("part"),
        )
        bounds_df = neighbours_df.groupBy(*self._by, "part").agg(
            F.min(VALUE).alias("low"),
            F.max(VALUE).alias("high"),
            F.max("reaching").alias("reaching_low"),
            F.min("reaching").alias("reaching_high"),
            F.max("n_total").alias("value_count"),
        )
        fraction_sql = f"(part * (value_count - 1) % {parts}) / {parts}"
        return bounds_df.withColumn(
            "quantile", F.expr(f"low + (high - low) * ({fraction_sql})")
        ).select(
            *self._by,
            F.col("part").cast("int"),
            "quantile",
            "low",
            F.expr("if(quantile <= low, reaching_low, reaching_high)").alias(
                "at_or_above"
            ),
            "value_count",
        )

    def _cells(self, slots: Sequence[int]) -> DataFrame:
        values_df = unpivot_numeric_columns(
            self._frame, [self._columns[slot] for slot in slots], keep=self._by[:-1]
        )
        return values_df.withColumns(
            {
                SLOT: literal_at(slots, SLOT, "int"),
                "band": _round_to_significant_bits(F.col(VALUE), self._band_bits),
            }
        )

    def _measure_bands(self) -> DataFrame:
        grouped = self._cells(range(len(self._columns))).groupBy(*self._by, "band")
        return grouped.agg(
            F.count("*").alias("rows"),
            F.count(VALUE).alias("n"),
            F.min(VALUE).alias("low"),
            F.max(VALUE).alias("high"),
            F.avg(VALUE).alias("mean"),
            F.var_pop(VALUE).alias("variance"),
        )

    def _cells_in(self, bands_df: DataFrame, slots: Sequence[int]) -> DataFrame:
        return self._cells(slots).join(bands_df, [*self._by, "band"])

    def _wanted_values(self, parts: int, tolerance: float) -> DataFrame:
        """Return the distinct values at or adjacent to a target rank, with `n`, `n_running` and `n_total`."""
        first_part, last_part = _quantile_index_range(parts)
        target_bands_df = self._bands.where(
            F.when(F.col("n") > 0, first_part <= last_part)
        )
        is_resolved = F.expr(f"low = high OR n <= n_total * {float(tolerance)!r}D")
        output_cols = [*self._by, VALUE, "n", "n_running", "n_total"]
        resolved_df = (
            target_bands_df.where(is_resolved)
            .withColumnRenamed("low", VALUE)
            .select(*output_cols)
        )
        unresolved_df = target_bands_df.where(~is_resolved)
        band_count, max_band_size, row_count, slots = unresolved_df.selectExpr(
            "count(*)", "max(n)", "sum(n)", "collect_set(slot)"
        ).first()
        if not band_count:
            return resolved_df

        keys = [*self._by, "band"]
        offsets_df = unresolved_df.select(
            *keys, F.expr("n_running - n AS below"), F.expr("n_total AS value_count")
        )
        offsets_df = (
            F.broadcast(offsets_df) if band_count <= MAX_BROADCAST_ROWS else offsets_df
        )
        band_values_df = self._cells_in(offsets_df, sorted(slots))
        counts_df = band_values_df.groupBy(*keys, "below", "value_count", VALUE).agg(
            F.count("*").alias("n")
        )
        if row_count <= _MAX_ROWS_PER_TASK:
            counts_df = counts_df.coalesce(1)
        if max_band_size <= _MAX_ROWS_PER_TASK:
            counts_df = counts_df.withColumn(
                "n_running", F.sum("n").over(Window.partitionBy(*keys).orderBy(VALUE))
            )
        else:
            counts_df = with_running_totals(counts_df, keys, [VALUE], ["n"])
        exact_df = counts_df.withColumns(
            {"n_running": F.expr("below + n_running"), "n_total": F.col("value_count")}
        )
        return resolved_df.unionByName(
            exact_df.where(first_part <= last_part).select(*output_cols)
        )


class OverlappingDistributions(Distributions):
    """Distribution statistics for overlapping samples, such as cross-validation training sets.

    `by` is one column: a bitmask in the input, where bit i marks the rows of sample i, and the sample index in results.
    Each value is aggregated once however many samples contain it, then the partial aggregates are merged per sample.
    """

    def _measure_bands(self) -> DataFrame:
        sample_col = self._by[0]
        # Shift by the band's minimum so that the partial moments merge without losing precision.
        band_min = F.min("low").over(Window.partitionBy(SLOT, "band"))
        partial_stats_df = (
            super()
            ._measure_bands()
            .withColumn("origin", band_min)
            .withColumn(sample_col, explode_set_bits(sample_col))
        )
        shifted_mean_sql = "try_divide(sum(n * (mean - origin)), sum(n))"
        second_moment_sql = (
            "try_divide(sum(n * (variance + pow(mean - origin, 2))), sum(n))"
        )
        return partial_stats_df.groupBy(*self._by, "band").agg(
            F.sum("rows").alias("rows"),
            F.sum("n").alias("n"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.expr(f"min(origin) + {shifted_mean_sql}").alias("mean"),
            F.expr(
                f"if(min(low) = max(high), 0, abs({second_moment_sql} - pow({shifted_mean_sql}, 2)))"
            ).alias("variance"),
        )

    def _cells_in(self, bands_df: DataFrame, slots: Sequence[int]) -> DataFrame:
        sample_col = self._by[0]
        values_df = self._cells(slots).withColumnRenamed(sample_col, "marks")
        return values_df.join(bands_df, [SLOT, "band"]).where(
            F.getbit("marks", sample_col) == 1
        )


def explode_set_bits(marks: str) -> Column:
    """Explode the integer bitmask column `marks` into one row per set bit, holding that bit's index."""
    highest_bit = F.length(F.bin(marks)) - 1
    return F.explode(
        F.filter(
            F.sequence(F.lit(0), highest_bit), lambda bit: F.getbit(marks, bit) == 1
        )
    )


def _round_to_significant_bits(value: Column, bits: int) -> Column:
    """Round to `bits` significant bits using Veltkamp splitting. The mapping is monotonically non-decreasing."""
    clamped = F.when(value > 1e290, 1e290).when(value < -1e290, -1e290).otherwise(value)
    scaled = clamped * (2.0 ** (53 - bits) + 1)
    return scaled - (scaled - clamped)


def _quantile_index_range(parts: int) -> tuple[Column, Column]:
    """Return the first and last quantile index less than one position away from a run of `n` sorted values."""
    first_sql = (
        f"if(n_running = n, 0, ((n_running - n - 1) * {parts}) div (n_total - 1) + 1)"
    )
    last_sql = (
        f"if(n_running = n_total, {parts}, (n_running * {parts} - 1) div (n_total - 1))"
    )
    return F.expr(first_sql), F.expr(last_sql)


def approximate_deciles(
    df: DataFrame, columns: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Approximate the nine inner deciles of each column, with a relative rank error of at most `tolerance`.

    A single pass is enough unless many distinct values fall into the same band.
    """
    deciles_df = (
        Distributions(df, columns, band_bits=_BAND_BITS + 3)
        .quantiles(parts=10, tolerance=tolerance)
        .groupBy(SLOT)
        .agg(
            F.max("value_count").alias("value_count"),
            F.sort_array(F.collect_list("low")).alias("deciles"),
        )
    )
    return (
        map_slots_to_names(deciles_df, columns, "feature")
        .selectExpr("*", "explode(sequence(1, 9)) AS part")
        .selectExpr(
            "feature",
            "part * 10 AS quantile_percent",
            "coalesce(value_count, 0) AS value_count",
            "deciles[part] AS approx_value",
        )
    )
