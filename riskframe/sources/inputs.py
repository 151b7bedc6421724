"""Locate and read the lender's source tables by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import quote_identifier
from riskframe.sources.csv_files import read_csv
from riskframe.sources.files import Files
from riskframe.sources.schemas import SCHEMAS


class MissingTableError(FileNotFoundError):
    """Raised when a required input table cannot be found."""


class Inputs:
    """Reader for the tables in a data directory.

    Each table is a file or directory named `<name>.parquet` or, as a fallback, `<name>.csv` (case-insensitive).
    `paths` overrides individual table locations; overrides not ending in .csv or .csv.gz are read as Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        paths: Mapping[str, str] | None = None,
        formats: Sequence[str] = ("parquet", "csv"),
    ) -> None:
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self._paths = paths or {}
        self._formats = formats
        self._files = Files(spark)
        self._opened: dict[str, DataFrame] = {}

    def has(self, table: str) -> bool:
        return self._find(table) is not None

    def path(self, table: str) -> str:
        path = self._find(table)
        if path is None:
            raise MissingTableError(
                f"Table {table} not found at {' or '.join(self._candidates(table))}"
            )
        return path

    def stamps(self, tables: Iterable[str]) -> dict[str, tuple]:
        """Return a change-detection fingerprint for each table that exists."""
        return {
            table: (path, *self._files.stamp(path))
            for table in tables
            if (path := self._find(table))
        }

    def read(self, table: str) -> DataFrame:
        if table not in self._opened:
            path = self.path(table)
            is_csv = path.rstrip("/").endswith((".csv", ".csv.gz"))
            df = (
                read_csv(self.spark, path, table)
                if is_csv
                else self.spark.read.parquet(path)
            )
            self._opened[table] = _normalise_schema(df)
        return self._opened[table]

    def _find(self, table: str) -> str | None:
        exact_match = next(filter(self._files.exists, self._candidates(table)), None)
        if exact_match or table in self._paths:
            return exact_match
        file_names = (
            candidate.rpartition("/")[2] for candidate in self._candidates(table)
        )
        case_insensitive_globs = (
            "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in name)
            for name in file_names
        )
        return next(
            (
                path
                for pattern in case_insensitive_globs
                for path in self._files.matching(self.folder, pattern)
            ),
            None,
        )

    def _candidates(self, table: str) -> list[str]:
        if table in self._paths:
            return [self._paths[table]]
        formats = self._formats if table in SCHEMAS else ("parquet",)
        return [f"{self.folder}/{table}.{suffix}" for suffix in formats]


def _normalise_schema(df: DataFrame) -> DataFrame:
    """Lowercase column names and convert timestamp columns to TIMESTAMP_NTZ in UTC."""
    if any(name != name.lower() for name in df.columns):
        df = df.toDF(*(name.lower() for name in df.columns))
    utc_cols = {
        name: F.expr(
            f"timestampadd(MICROSECOND, unix_micros({quote_identifier(name)}), TIMESTAMP_NTZ '1970-01-01')"
        )
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return df.withColumns(utc_cols) if utc_cols else df
