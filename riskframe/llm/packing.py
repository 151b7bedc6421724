"""Sequence packing: concatenate all documents' tokens and split the stream into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import to_binary_array, split_text_batches
from riskframe.llm.staging import stored
from riskframe.llm.tokenizing import make_encoder
from riskframe.session import collect_bounded, create_local_dataframe

ID_BYTES = 4
_MAX_PARTITIONS = 10_000_000
_SLICE_BYTES = 6 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenise `docs` (doc_id, text), append `eos_id` to each, and split the token stream into sequences.

    The first pass tokenises and keeps a running total within each partition. Prefix sums of the partition totals then
    give every document its global offset, and the second pass splits at the sequence boundaries. No tokens are
    shuffled. Documents are packed in the row order of `docs`, so sort or shuffle it first to control the order.

    Returns one boundary record per segment of a document in a sequence: `doc_id`, `start` (token offset in the
    document), `length`, `doc_tokens`, `sequence_id`, `offset` (in the sequence) and `ids` (unsigned 32-bit,
    little-endian). All sequences but the last are full.

    A null or empty text produces only `eos_id`. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokens = stored(
        _tokenise_documents(
            docs, Path(tokenizer_path).read_text(encoding="utf-8"), eos_id
        ),
        "tokens",
    )
    with_offsets = tokens.join(
        F.broadcast(_compute_partition_offsets(tokens)), "partition"
    )
    with_offsets = with_offsets.withColumn(
        "first", F.col("partition_offset") + F.col("local_offset")
    )
    sequence_ids = F.expr(
        f"sequence(first div {sequence_length}, (first + doc_tokens - 1) div {sequence_length})"
    )

    sequence_start = F.col("sequence_id") * sequence_length - F.col("first")
    start = F.greatest(sequence_start, F.lit(0))
    length = F.least(sequence_start + sequence_length, "doc_tokens") - start
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
        F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `ids`, and the ordered `boundaries` of its segments.

    A short sequence is right-padded with `pad_id`, unless its length is a power of two.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, segment: F.concat(acc, segment["ids"])
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            ids,
            (padded_length * ID_BYTES).cast("int"),
            F.lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenise_documents(docs: DataFrame, tokenizer_json: str, eos_id: int) -> DataFrame:
    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = make_encoder(tokenizer_json)
        running_total = 0
        for batch in split_text_batches(batches, _SLICE_BYTES):
            encoded = encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                "<u4", copy=False
            )
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "partition": np.full(len(batch), TaskContext.get().partitionId()),
                    "local_offset": running_total + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )
            running_total += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        tokenise_partition,
        "doc_id long, partition long, local_offset long, doc_tokens long, ids binary",
    )


def _compute_partition_offsets(tokens: DataFrame) -> DataFrame:
    """Return each partition's global offset: the number of tokens in all preceding partitions."""
    totals = sorted(
        collect_bounded(
            tokens.groupBy("partition").sum("doc_tokens"), _MAX_PARTITIONS, "partitions"
        )
    )
    offsets = zip(
        (partition for partition, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    return create_local_dataframe(
        tokens.sparkSession, offsets, "partition long, partition_offset long"
    )
