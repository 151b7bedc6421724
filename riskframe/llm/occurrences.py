"""Find the first occurrence of every seed in a corpus, scaling to one seed per word.

One row per seed would be many times larger than the text, so seeds are shuffled in serialized blocks: each row holds
all the records that one batch of the corpus has for one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import run_start_mask, to_binary_array, split_text_batches
from riskframe.llm.words import WordBatch, mix64, split_words

# A span of `length` words at word offset `start` in document `doc`.
_LOCATION_FIELDS = [("doc", "<i8"), ("start", "<i4"), ("length", "<i4")]
_SEED_DTYPE = np.dtype([("hash", "<u8"), *_LOCATION_FIELDS])
_HIT_DTYPE = np.dtype([*_LOCATION_FIELDS, ("source", "<i8"), ("source_start", "<i4")])
_BUCKET_TEXT_BYTES = 4 << 20
_RECORDS_PER_CACHE_BLOCK = 1 << 12
_BLOCK_SCHEMA = "bucket long, records binary"

SeedSampler = Callable[[WordBatch, np.ndarray], np.ndarray]


def build_seeds(
    hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    seeds = np.empty(len(hashes), _SEED_DTYPE)
    seeds["hash"], seeds["doc"], seeds["start"], seeds["length"] = (
        hashes,
        docs,
        starts,
        length,
    )
    return seeds


def map_hits(
    docs: DataFrame,
    sample: SeedSampler,
    func: Callable[[np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the hits in `docs` (doc, text): the seeds that also occur in a document with a smaller `doc`.

    All hits of a document are passed in the same call. `sample` extracts seeds from a batch of words and their `doc`
    keys. A hit has the seed's `doc`, `start` and `length`, and the `source` and `source_start` of its first occurrence.
    """

    def apply_per_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks in _opened(batches, _HIT_DTYPE, "bucket"):
            yield from func(_deserialize_blocks(blocks, _HIT_DTYPE))

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(
        (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BUCKET_TEXT_BYTES,
        shuffle_partitions,
    )
    seeds = docs.select("doc", "text").mapInArrow(
        partial(_partition_seeds, sample, buckets), f"{_BLOCK_SCHEMA}, is_later boolean"
    )
    seeds = seeds.repartition("bucket").sortWithinPartitions("bucket", "is_later")
    hits = seeds.mapInArrow(partial(_look_up, buckets), _BLOCK_SCHEMA)
    return (
        hits.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(apply_per_bucket, schema)
    )


def _partition_seeds(
    sample: SeedSampler, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield seed blocks bucketed by hash. Duplicates within a batch go into separate blocks, flagged `is_later`."""
    for batch in split_text_batches(batches):
        batch = batch.sort_by("doc")
        seeds = sample(split_words(batch["text"]), batch["doc"].to_numpy())
        if not len(seeds):
            continue
        hashes = np.ascontiguousarray(seeds["hash"])
        is_later = np.zeros(len(seeds), bool)
        order, sorted_hashes = _sort_by_hash(hashes)
        is_later[order[~run_start_mask(sorted_hashes)]] = True
        for blocks in _serialize_blocks(seeds, 2 * (hashes % buckets) + is_later):
            bucket, later_flag = np.divmod(blocks["bucket"].to_numpy(), 2)
            yield pa.record_batch(
                {
                    "bucket": bucket,
                    "records": blocks["records"],
                    "is_later": later_flag > 0,
                }
            )


def _look_up(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each seed to its first occurrence and yield hit blocks bucketed by document.

    Seeds flagged `is_later` are streamed rather than buffered, so a hot key cannot exhaust memory.
    """
    for (_, is_later), blocks in _opened(batches, _SEED_DTYPE, "bucket", "is_later"):
        for block_group in _coalesce_blocks(blocks) if is_later else [blocks]:
            seeds = _deserialize_blocks(block_group, _SEED_DTYPE)
            if not is_later:
                unique_hashes, first_indices, duplicate_indices = (
                    _split_first_occurrences(seeds)
                )
                lookup_seeds = seeds
                seeds = seeds.take(duplicate_indices)
            order, probe_hashes = _sort_by_hash(np.ascontiguousarray(seeds["hash"]))
            source_indices = np.empty(len(seeds), np.int64)
            source_indices[order] = first_indices.take(
                np.searchsorted(unique_hashes, probe_hashes)
            )
            source_seeds = lookup_seeds.take(source_indices)
            fields = (
                seeds["doc"],
                seeds["start"],
                seeds["length"],
                source_seeds["doc"],
                source_seeds["start"],
            )
            hits = np.rec.fromarrays(fields, _HIT_DTYPE).compress(
                source_seeds["doc"] < seeds["doc"]
            )
            yield from _serialize_blocks(
                hits, mix64(hits["doc"].astype(np.uint64)) % buckets
            )


def _sort_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort `hashes`, and the sorted hashes.

    Sorting values is several times faster than `argsort`, so each index is packed into the low bits of its hash. A
    second sort is needed only if two hashes differ in those bits alone.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        reorder = np.argsort(sorted_hashes, kind="stable")
        return order[reorder], sorted_hashes[reorder]
    return order, sorted_hashes


def _split_first_occurrences(
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, the index of each one's first occurrence, and the indices of duplicates."""
    order, hashes = _sort_by_hash(np.ascontiguousarray(seeds["hash"]))
    is_first = run_start_mask(hashes)
    tie_indices = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    tied_seeds = seeds.take(order[tie_indices])
    order[tie_indices] = order[tie_indices][
        np.lexsort((tied_seeds["start"], tied_seeds["doc"], tied_seeds["hash"]))
    ]
    return hashes[is_first], order[is_first], np.sort(order[~is_first])


def _serialize_blocks(
    records: np.ndarray, buckets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize `records` into one row per bucket. Bytes are transposed (byte shuffle), which compresses far better."""
    if len(records):
        buckets = buckets.astype(np.min_scalar_type(buckets.max()))
        order = np.argsort(buckets, kind="stable")
        buckets = buckets.take(order)
        data = np.frombuffer(records.take(order), np.uint8).reshape(len(records), -1)
        offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(records))
        payload = np.concatenate(
            [data[start:stop].T for start, stop in pairwise(offsets.tolist())],
            axis=None,
        )
        payload = to_binary_array(payload, offsets * records.itemsize)
        yield pa.record_batch(
            {"bucket": buckets[offsets[:-1]].astype(np.int64), "records": payload}
        )


def _opened(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, *keys: str
) -> Iterator[tuple]:
    """Group consecutive rows by `keys`, yielding each key and its blocks as byte matrices with a column per record."""

    def iter_keyed_blocks() -> Iterator[tuple[tuple, np.ndarray]]:
        for batch in batches:
            for key, data in zip(
                zip(*(batch[name].to_pylist() for name in keys)),
                batch["records"].to_pylist(),
            ):
                yield key, np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1)

    for key, group in groupby(iter_keyed_blocks(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
    pa.default_memory_pool().release_unused()


def _deserialize_blocks(blocks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Deserialize `blocks` into one record array, undoing the byte transposition in chunks that fit the CPU cache."""
    blocks, offset = list(blocks), 0
    data = np.empty((sum(block.shape[1] for block in blocks), dtype.itemsize), np.uint8)
    for block_group in _coalesce_blocks(blocks, _RECORDS_PER_CACHE_BLOCK):
        chunk = np.concatenate(block_group, axis=1)
        for byte_index, values in enumerate(chunk):
            data[offset : offset + len(values), byte_index] = values
        offset += chunk.shape[1]
    return data.ravel().view(dtype)


def _coalesce_blocks(
    blocks: Iterable[np.ndarray], min_records: int = 1 << 18
) -> Iterator[list[np.ndarray]]:
    buffered, count = [], 0
    for block in blocks:
        buffered.append(block)
        if (count := count + block.shape[1]) >= min_records:
            yield buffered
            buffered, count = [], 0
    if buffered:
        yield buffered
