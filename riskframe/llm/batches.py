"""Helpers for processing Arrow batches as NumPy arrays in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


class TextBuffer(NamedTuple):
    """Multiple texts stored in one contiguous byte buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string or binary column to a `TextBuffer` without per-row copies. Nulls become empty texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row `i` holds the raw bytes of `values[offsets[i]:offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and wherever any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def iter_runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) indices of each run of consecutive equal rows."""
    return pairwise(
        [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(columns[0])]
    )


def iter_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows, each holding at most `max_bytes` plus one additional row.

    Spark reuses Python workers, and Arrow retains each worker's peak memory unless it is explicitly released.
    """
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    for start, stop in iter_runs(counts_to_offsets(lengths)[:-1] // max_bytes):
        yield slice(start, stop)
    pa.default_memory_pool().release_unused()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly `max_bytes` in its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], max_bytes)
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `key` so that no group is split across tables. A table may hold many small groups."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[-1]):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def make_text_udf(
    func: Callable[..., pa.Array | list], return_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on slices of a text column and any additional columns.

    `func` must return one value of SQL type `return_ddl` per row, as an Arrow array or a list.
    """
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        )
        return pa.chunked_array(
            [pa.array(chunk, arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    return F.arrow_udf(apply, return_type)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing existing columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})
