"""Read and write standard CSV: a header row, comma delimiters, and quotes escaped by doubling."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from riskframe.functions.numeric import quote_identifier, nullify_non_finite
from riskframe.operators.ranking import with_positions
from riskframe.session import (
    broadcast_if_small,
    collect_bounded,
    columnar_snapshot,
    snapshot,
)
from riskframe.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    SCHEMAS,
    TEXT,
    require_columns,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Lowercase spellings written by pandas; Spark still recognizes NaN and Infinity.
_NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# Possessive quantifiers prevent backtracking, keeping matching linear and avoiding stack overflows on long fields.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_QUOTE_COUNT_EXPR = """(octet_length(value) - octet_length(replace(value, '"')))"""
_MAX_LINES_PER_RECORD = 100_000
_MAX_FILES = 200_000


def read_csv(
    spark: SparkSession, path: str, table: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file or directory using the table's declared schema, with lowercase column names.

    Each file's columns are matched by name, ignoring order and case; undeclared columns remain strings. Empty strings,
    NaN and infinities become null. Invalid values and stray quotes fail the job instead of being silently dropped.

    Spark cannot split CSV files with multiline fields, so all files are read as text lines to preserve parallelism,
    and multiline records are reassembled afterwards.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        f"""if(contains(value, '"'), {_QUOTE_COUNT_EXPR} % 2, 0) AS odd_quotes""",
    )
    parsed_dfs = []
    files_by_layout = _group_files_by_layout(lines_df)
    for (header, is_multiline), files in files_by_layout.items():
        column_names = [name.lower() for name in next(csv.reader([header]))]
        require_columns(column_names, required, f"{table} at {files[0]}")
        layout_df = (
            lines_df.where(F.col("file").isin(files))
            if len(files_by_layout) > 1
            else lines_df
        )
        records_df = (
            _merge_multiline_records(layout_df)
            if is_multiline
            else layout_df.where((F.col("split") > 0) | (F.col("value") != header))
        )
        parsed_dfs.append(_parse_records(records_df, column_names, table))
    if not parsed_dfs:
        raise ValueError(f"{table} at {path} has no header")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parsed_dfs)


def _with_line_id(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line", F.monotonically_increasing_id())


def _group_files_by_layout(lines_df: DataFrame) -> dict[tuple[str, bool], list[str]]:
    """Group file paths by header and by whether the file contains multiline records."""
    header = F.min_by("value", F.when(F.col("split") == 0, F.col("line")))
    # With collect_set, Spark uses a hash-based aggregate. With min_by alone, it would sort all lines.
    files_df = (
        _with_line_id(lines_df).groupBy("file").agg(header, F.collect_set("odd_quotes"))
    )
    files_by_layout = defaultdict(list)
    for file, first_line, quote_parities in sorted(
        collect_bounded(files_df, _MAX_FILES, "CSV files")
    ):
        files_by_layout[first_line, 1 in quote_parities].append(file)
    return files_by_layout


def _with_file_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add each line's 1-based `number` within its file and the file's `line_count`, without shuffling the lines."""
    materialized_df = columnar_snapshot(_with_line_id(lines_df), "lines")
    splits_df = materialized_df.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("line").alias("last")
    )
    file_window = Window.partitionBy("file")
    offsets_df = splits_df.select(
        "file",
        "split",
        (F.sum("lines").over(file_window.orderBy("split")) - F.col("last")).alias(
            "shift"
        ),
        F.sum("lines").over(file_window).alias("line_count"),
    )
    joined_df = materialized_df.join(
        broadcast_if_small(snapshot(offsets_df)), ["file", "split"]
    )
    return joined_df.selectExpr(
        "file", "value", "odd_quotes", "line + shift AS number", "line_count"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble multiline records and return one `value` per record, excluding the header.

    A line with an odd number of quotes opens or closes a multiline record. Only these boundary lines are sorted
    to pair them up; the lines between each pair are then joined by line number.
    """
    lines_df = _with_file_line_numbers(lines_df)
    boundaries_df = with_positions(
        snapshot(lines_df.where("odd_quotes = 1")), ["file"], ["number"]
    )
    boundaries_df = boundaries_df.withColumn("span", F.expr("(position - 1) div 2"))
    last_line = F.expr("if(count(*) = 2, max(number), max(line_count)) AS last")
    spans_df = snapshot(
        boundaries_df.groupBy("file", "span").agg(
            F.min("number").alias("first"), last_line, F.count("*").alias("ends")
        )
    )
    oversized_span = spans_df.where(
        F.col("last") - F.col("first") >= _MAX_LINES_PER_RECORD
    ).first()
    if oversized_span:
        raise ValueError(
            f"Stray quote in {oversized_span.file}, line {oversized_span.first}"
        )

    inner_lines_expr = "explode(sequence(first + 1, last + 1 - ends)) AS number"
    inner_lines_df = broadcast_if_small(
        spans_df.where("last - first >= ends").selectExpr(
            "file", "span", inner_lines_expr
        )
    )
    non_boundary_df = lines_df.where("odd_quotes = 0").select("file", "number", "value")
    join_keys = ["file", "number"]
    fragments_df = boundaries_df.select(*join_keys, "value", "span").unionByName(
        non_boundary_df.join(inner_lines_df, join_keys)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "value")))["value"]
    merged_df = (
        fragments_df.groupBy("file", "span")
        .agg(F.min("number"), F.array_join(sorted_lines, "\n"))
        .drop("span")
    )
    return (
        non_boundary_df.join(inner_lines_df, join_keys, "left_anti")
        .union(merged_df)
        .where("number > 1")
    )


def _parse_records(
    records: DataFrame, column_names: Sequence[str], table: str
) -> DataFrame:
    declared_types = {field.name: field.dataType for field in SCHEMAS[table]}
    column_types = {name: declared_types.get(name, TEXT) for name in column_names}
    schema = StructType(
        [
            StructField(name, DOUBLE if dtype == DOUBLE else TEXT)
            for name, dtype in column_types.items()
        ]
    )
    options = {
        name: str(value)
        for name, value in {
            **_CSV_OPTIONS,
            **_NON_FINITE_OPTIONS,
            "mode": "FAILFAST",
        }.items()
    }

    record = F.col("record")
    parse_error = F.raise_error(
        F.format_string(
            "Stray quote or return in %s: %s", "file", F.left(record, F.lit(200))
        )
    )
    is_malformed = (record.contains('"') | record.contains("\r")) & ~record.rlike(
        _RECORD_PATTERN
    )
    parsed_df = (
        records.where(~F.col("value").isin("", "\r"))
        .withColumn(
            "record",
            F.expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"),
        )
        .select(
            F.from_csv(
                F.when(is_malformed, parse_error).otherwise(record),
                schema.toDDL(),
                options,
            ).alias("fields")
        )
        .select("fields.*")
    )
    integer_cols = {
        name: _parse_integer(name, dtype)
        for name, dtype in column_types.items()
        if dtype in (INT, BIGINT)
    }
    return nullify_non_finite(parsed_df.withColumns(integer_cols))


def _parse_integer(name: str, kind: DataType) -> Column:
    """Cast a string column to an integer type. Accepts '12.0', as many tools export nullable integers that way."""
    quoted_name = quote_identifier(name)
    target_type = kind.simpleString()
    return F.expr(f"""coalesce(
            try_cast({quoted_name} AS {target_type}),
            try_cast(regexp_replace({quoted_name}, '[.]0+$', '') AS {target_type}),
            if(lower({quoted_name}) != 'nan', raise_error(concat('{name} is not a valid {target_type}: ', {quoted_name})), NULL)
        )""")


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a directory of CSV files, overwriting any existing output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
