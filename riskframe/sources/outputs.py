"""Read and write job outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.session import new_checkpoint_path, snapshot
from riskframe.sources.csv_files import write_csv
from riskframe.sources.files import Files
from riskframe.sources.versioned import VersionedTable


class Outputs:
    """A job's output directory. Defaults to a new directory under the checkpoint directory.

    - `tables/<name>.parquet`: tables, laid out so that `tables` can serve as another job's data directory
    - `stores/<name>`: versioned tables that support upserts
    - `reports/<name>.csv` and `reports/<name>.json`: CSV reports and nested JSON documents
    - `models/<name>`: trained models

    Writing to an existing name overwrites only that output.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_checkpoint_path(spark, "output")
        )
        self.files = Files(spark)

    def table_path(self, name: str) -> str:
        return f"{self.folder}/tables/{name}.parquet"

    def report_path(self, name: str) -> str:
        return f"{self.folder}/reports/{name}.csv"

    def document_path(self, name: str) -> str:
        return f"{self.folder}/reports/{name}.json"

    def model_path(self, name: str) -> str:
        return f"{self.folder}/models/{name}"

    def store(
        self, name: str, key: Sequence[str], sorted_by: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/stores/{name}", key, sorted_by=sorted_by
        )

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").parquet(self.table_path(name))
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def write_report(
        self, name: str, df: DataFrame, *sort_cols: Column | str
    ) -> DataFrame:
        """Write a CSV report, sorted by any `sort_cols`, and return its rows checkpointed to avoid recomputation."""
        checkpointed_df = snapshot(df)
        report_df = (
            checkpointed_df.orderBy(*sort_cols) if sort_cols else checkpointed_df
        )
        write_csv(report_df, self.report_path(name))
        return report_df

    def read_report(self, name: str) -> DataFrame:
        """Read a CSV report with all columns as strings."""
        return self.spark.read.csv(
            self.report_path(name), header=True, escape='"', multiLine=True
        )

    def write_document(self, name: str, document: Mapping[str, Any]) -> None:
        self.files.write_json(self.document_path(name), document)

    def read_document(self, name: str) -> dict[str, Any]:
        """Read a JSON document, returning an empty dict if it does not exist."""
        return self.files.read_json(self.document_path(name))
