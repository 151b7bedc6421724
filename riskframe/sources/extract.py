"""Parse raw CSV lines from the credit bureau extract into typed records.

Spark's CSV reader tolerates stray quotes and accepts numbers such as 1e5 or +7. These indicate a corrupt
extract, so lines are validated against a strict grammar and classified by error type.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskframe.columns import APPLICANT_ID, CREDIT_ID
from riskframe.functions.numeric import finite_or_null
from riskframe.sources.csv_files import QUOTED_FIELD_PATTERN
from riskframe.sources.schemas import BUREAU_SCHEMA, DOUBLE, TEXT, require_columns

ACCEPTED = "accepted"

_FIELD_PATTERN = rf'{QUOTED_FIELD_PATTERN}|[^",]*+'
_LINE_PATTERN = (
    rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(BUREAU_SCHEMA) - 1}}}(?:{_FIELD_PATTERN})\z"
)
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_extract(lines_df: DataFrame) -> DataFrame:
    """Parse each `raw_line` into `line_status` and the bureau columns, which are null for rejected lines.

    The status is the first match among blank, header, bad_shape, bad_number, missing_id and accepted.
    """
    require_columns(
        lines_df.columns,
        ["line_id", "file_name", "extracted_at", "raw_line"],
        "bureau_extract",
    )
    line = F.col("raw_line")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    string_cols = {
        f"_{name}": _unquote(F.get("_fields", index))
        for index, name in enumerate(BUREAU_SCHEMA.names)
    }
    typed_df = (
        lines_df.withColumn("_fields", F.when(line.rlike(_LINE_PATTERN), fields))
        .withColumns(string_cols)
        .withColumns({field.name: _cast_field(field) for field in BUREAU_SCHEMA})
    )
    cast_failures = [
        F.col(f"_{field.name}").isNotNull() & F.col(field.name).isNull()
        for field in BUREAU_SCHEMA
        if field.dataType != TEXT
    ]
    status = (
        F.when(line.isNull() | (line == ""), "blank")
        .when(line.startswith("SK_ID_CURR,"), "header")
        .when(F.col("_fields").isNull(), "bad_shape")
        .when(reduce(or_, cast_failures), "bad_number")
        .when(F.col(APPLICANT_ID).isNull() | F.col(CREDIT_ID).isNull(), "missing_id")
        .otherwise(ACCEPTED)
    )
    is_accepted = F.col("line_status") == ACCEPTED
    return typed_df.withColumn("line_status", status).select(
        *lines_df.columns,
        "line_status",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in BUREAU_SCHEMA.names),
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted records, including `line_id` and `extracted_at` for deduplicating by credit."""
    return parsed_df.where(F.col("line_status") == ACCEPTED).select(
        *BUREAU_SCHEMA.names, "line_id", "extracted_at"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected raw lines and their status, to be sent back to the bureau."""
    rejected_df = parsed_df.where(F.col("line_status") != ACCEPTED)
    return rejected_df.select("line_id", "file_name", "raw_line", "line_status")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _cast_field(field: StructField) -> Column:
    string_col = F.col(f"_{field.name}")
    if field.dataType == TEXT:
        return string_col
    if field.dataType == DOUBLE:
        return F.when(
            string_col.rlike(_DECIMAL_PATTERN),
            finite_or_null(string_col.try_cast(DOUBLE)),
        )
    return F.when(
        string_col.rlike(_INTEGER_PATTERN), string_col.try_cast(field.dataType)
    )
