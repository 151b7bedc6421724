"""Compute exact row numbers and running totals without sending a whole group to one task.

A window partitioned by group sends each group to a single task, and a score log has only a few
groups. Instead, rows are range-partitioned on the full sort key, which splits a large group, or a long
run of tied scores, into evenly sized partitions. Totals are computed within each partition and then
offset by the group's totals from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.columns import APPLICANT_ID, SCORE
from riskframe.functions.numeric import coalesce_zero, integer_divide
from riskframe.session import broadcast_if_small, get_num_partitions, snapshot

_SLICE = "_slice"
_SERIAL = "_serial"
_EVERYTHING = "_everything"


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    counts: Sequence[str],
) -> DataFrame:
    """For each column `c` in `counts`, add `c_running` (cumulative sum including the current row) and `c_total`.

    `order` must uniquely identify a row within its group.
    """
    if not by:
        single_group_df = rows.withColumn(_EVERYTHING, F.lit(0))
        return with_running_totals(single_group_df, [_EVERYTHING], order, counts).drop(
            _EVERYTHING
        )

    # Range boundaries are sampled, so both uses below must read the same materialised copy.
    partitioned_df = snapshot(
        rows.repartitionByRange(*by, *order).withColumn(_SLICE, F.spark_partition_id())
    )
    keys = [*by, _SLICE]
    num_partitions = get_num_partitions(partitioned_df)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Hash partitioning would send several range partitions to one task and leave other tasks idle.
    local_totals_df = (
        partitioned_df.repartitionById(num_partitions, _SLICE)
        if num_partitions > 1
        else partitioned_df
    ).select(
        "*",
        *(F.sum(name).over(running_window).alias(f"{name}_running") for name in counts),
        *(F.sum(name).over(partition_window).alias(f"{name}_total") for name in counts),
    )
    if num_partitions <= 1:
        return local_totals_df.drop(_SLICE)
    return local_totals_df.join(
        F.broadcast(_compute_partition_offsets(partitioned_df, by, counts)),
        _offset_join_conditions(by),
        "left",
    ).select(
        *rows.columns,
        *(
            (F.col(f"{c}_running") + coalesce_zero(f"_{c}_before")).alias(
                f"{c}_running"
            )
            for c in counts
        ),
        *(
            F.coalesce(f"_{c}_overall", f"{c}_total").alias(f"{c}_total")
            for c in counts
        ),
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, by: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets and overall totals for groups that span multiple partitions.

    Only the first and last group in a partition can span others, so there are at most two rows per partition.
    """
    preceding_window, group_window = _build_partition_windows(by)
    partition_totals_df = partitioned_df.groupBy(*by, _SLICE).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    return partition_totals_df.select(
        *_offset_join_keys(by),
        *(
            F.sum(name).over(preceding_window).alias(f"_{name}_before")
            for name in counts
        ),
        *(F.sum(name).over(group_window).alias(f"_{name}_overall") for name in counts),
        F.count("*").over(group_window).alias("_slices"),
    ).where("_slices > 1")


def with_positions(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    store: Callable[[DataFrame], DataFrame] = snapshot,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    Sorted rows get consecutive IDs within their partition, so a position is the row ID plus an offset
    per group and partition. No window function runs over the input rows, and they are shuffled only once.
    `order` must uniquely identify a row within its group so that task retries assign the same IDs.
    `store` materialises the numbered rows, which are read twice.
    """
    sorted_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    helper_cols = {
        _EVERYTHING: F.lit(0),
        _SLICE: F.spark_partition_id(),
        _SERIAL: F.monotonically_increasing_id(),
    }
    partitioned_df = store(sorted_df.withColumns(helper_cols))
    group_keys = by or [_EVERYTHING]
    preceding_window, group_window = _build_partition_windows(group_keys)
    partition_stats_df = partitioned_df.groupBy(*group_keys, _SLICE).agg(
        F.count("*").alias("_rows"), F.min(_SERIAL).alias("_first")
    )
    offsets_df = partition_stats_df.select(
        *_offset_join_keys(group_keys),
        (
            coalesce_zero(F.sum("_rows").over(preceding_window)) - F.col("_first") + 1
        ).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    # Without grouping keys there is only one offset per partition, so broadcasting is always safe.
    offsets_df = (
        broadcast_if_small(store(offsets_df)) if by else F.broadcast(offsets_df)
    )
    return partitioned_df.join(offsets_df, _offset_join_conditions(group_keys)).select(
        *rows.columns,
        (F.col(_SERIAL) + F.col("_shift")).alias("position"),
        "group_size",
    )


def _build_partition_windows(by: Sequence[str]) -> tuple[WindowSpec, WindowSpec]:
    """Return windows over a group's preceding partitions and all its partitions, given one row per partition."""
    ordered_window = Window.partitionBy(*by).orderBy(_SLICE)
    start = Window.unboundedPreceding
    return ordered_window.rowsBetween(start, -1), ordered_window.rowsBetween(
        start, Window.unboundedFollowing
    )


def _offset_join_keys(by: Sequence[str]) -> list[Column]:
    return [F.col(key).alias(f"_carry_{key}") for key in (*by, _SLICE)]


def _offset_join_conditions(by: Sequence[str]) -> list[Column]:
    return [F.col(key).eqNullSafe(F.col(f"_carry_{key}")) for key in (*by, _SLICE)]


def rank_by_risk(
    rows: DataFrame, by: Sequence[str] = (), score: str = SCORE
) -> DataFrame:
    """Rank applicants by descending score, breaking ties by ascending applicant ID."""
    return with_positions(rows, by, [F.desc(score), APPLICANT_ID])


def risk_band(num_bands: int = 10) -> Column:
    """Assign a ranked row to one of `num_bands` equal-sized bands. Band 1 holds the top-ranked rows.

    Unlike `ntile`, which assigns all remainder rows to the first bands, this distributes them evenly.
    """
    if num_bands < 1:
        raise ValueError(f"The number of bands must be at least 1, not {num_bands}")
    return (
        integer_divide((F.col("position") - 1) * num_bands, F.col("group_size")) + 1
    ).cast("int")
