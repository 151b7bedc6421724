"""Small-file utilities for any storage Spark supports, built on the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under `directory` that match a glob pattern."""
        escaped_dir = "".join(
            f"\\{char}" if char in "[]{}*?\\" else char for char in directory
        )
        fs, hadoop_path = self._locate(f"{escaped_dir}/{pattern}")
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def stamp(self, path: str) -> tuple[int, int | None]:
        """Return a fingerprint for change detection: the file count and a hash of file paths, sizes and mtimes."""
        files_df = self._spark.read.format("binaryFile").load(
            path, recursiveFileLookup=True
        )
        return tuple(
            files_df.selectExpr(
                "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        )

    def read_json(self, path: str) -> dict[str, Any]:
        """Read a JSON document, returning an empty dict if the file does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return {}
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, document: Mapping[str, Any]) -> None:
        """Write a JSON document via a temporary file and rename, to avoid a partial write if interrupted."""
        fs, hadoop_path = self._locate(path)
        text = json.dumps(document, indent=2, allow_nan=False)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        self._write(fs, temp_path, text)
        if not fs.rename(temp_path, hadoop_path):
            # HDFS and object stores cannot rename onto an existing file, so overwrite it directly.
            self._write(fs, hadoop_path, text)
            fs.delete(temp_path, False)

    def rename(self, path: str, new_path: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.rename(hadoop_path, self._hadoop.Path(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}")

    def remove_own(self, path: str) -> None:
        """Recursively delete a temporary directory that the caller created during this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    @staticmethod
    def _write(fs, hadoop_path, text: str) -> None:
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
