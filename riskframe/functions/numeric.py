"""Numeric helpers that represent all missing values as null.

Spark sorts NaN above every number and propagates it through sums, so NaN and infinities are converted to null
before any metric is computed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def quote_identifier(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in without
    ]


def text_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in without
    ]


def floating_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def finite_sql(name: str) -> str:
    """Return `finite_or_null` as a SQL string, which is much cheaper to build for hundreds of columns."""
    value = f"double({quote_identifier(name)})"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def finite_or_null(value: Column | str) -> Column:
    """Return the value as a double, or null if it is NaN or infinite."""
    if isinstance(value, str):
        return F.expr(finite_sql(value))
    return F.when(F.abs(value) < float("inf"), value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_cols = set(floating_columns(df))
    return df.selectExpr(
        *(
            (
                f"{finite_sql(c)} AS {quote_identifier(c)}"
                if c in float_cols
                else quote_identifier(c)
            )
            for c in df.columns
        )
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null if either operand is null, the denominator is 0 or the result overflows."""
    return finite_or_null(F.try_divide(numerator, denominator))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Round near-zero values to 0 so floating-point noise does not affect signs and ranks."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative counts with integer division, avoiding the precision loss of doubles."""
    return F.call_function("div", numerator, F.lit(denominator))


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Return `ceil(count * fraction)` using exact arithmetic, so 7% of 100 is 7, not 8."""
    if not 0 < fraction <= 1:
        raise ValueError(f"A capacity must lie in (0, 1], not {fraction}")
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    return integer_divide(
        count * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of any length and element type, sending the values to Spark in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_at(
    values: Iterable[object], index: Column | str, element_type: str = "string"
) -> Column:
    """Look up an element of a Python sequence by zero-based index, returning null if out of range."""
    return F.get(literal_array(values, element_type), index)
