"""Web archives: write pages as WARC files, read their records, and assemble the records of each capture."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskframe.llm.staging import eager_shuffle_cleanup, stored
from riskframe.llm.warc_format import (
    BLANK_LINE,
    RECORD_START,
    WarcRecord,
    parse_records,
    serialize_record,
)
from riskframe.sources.files import Files

RECORD_SCHEMA = (
    "record_id string, warc_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "date string, content_type string, http_head string, payload binary, payload_bytes long, payload_digest string"
)
PAGE_ID_FIELD = "page-id"
_RESPONSE_TYPES = ("response", "revisit", "resource")
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    captures_per_file: int = 10_000,
) -> None:
    """Write `pages` (page_id, url, html) as `*.warc.gz` files in `output_dir`, which must not exist yet.

    Each row becomes a capture: a response record with the UTF-8 html, plus concurrent request and metadata records.
    The metadata record holds the page id. Payloads of at least `min_revisit_bytes` are deduplicated: the copy with
    the largest page id is written in full, and the others become revisit records that refer to it.

    A null html is written as an empty payload, a null url as `about:blank`, and whitespace in a url is
    percent-encoded. Null page ids sort first. Record ids are derived from the row's content, so duplicate rows
    produce identical records and are read back as one capture. Other columns are ignored.
    """
    page_id = F.col("page_id").cast("long")
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    captures = (
        pages.select(
            page_id,
            url.alias("url"),
            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        )
        .withColumn("digest", F.unhex(F.sha1("payload")))
        .withColumn(
            "name",
            F.md5(
                F.concat_ws(" ", F.hex("digest"), F.isnull("page_id"), "page_id", "url")
            ),
        )
    )
    by_digest = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    latest = by_digest.agg(
        F.max(F.struct("page_id", "name")).alias("latest"), F.count("*").alias("copies")
    )
    originals = stored(
        latest.where("copies > 1").selectExpr("digest", "latest.name AS original"),
        "originals",
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encoded = captures.join(originals, "digest", "left").mapInArrow(
        partial(_encode_captures, date), "value binary"
    )
    # Spark's text writer commits files safely on any storage and writes bytes unchanged. It appends a line
    # separator to each row, which here restores the trailing zero byte that `_encode_captures` strips.
    writer = encoded.select(F.col("value").cast("string")).write.option(
        "maxRecordsPerFile", captures_per_file
    )
    with eager_shuffle_cleanup(pages.sparkSession):
        writer.text(output_dir, compression="none", lineSep="\0")
    files = Files(pages.sparkSession)
    for path in files.matching(output_dir, "part-*.txt"):
        files.rename(path, f"{path.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at `path` into one row per record. Each archive is read by a single task.

    Archives named `*.gz` are streamed one batch of records at a time, so they have no size limit.
    Other archives are loaded fully into memory and are limited to 2 GB.

    An HTTP block is split into `http_head` and `payload`; any other block goes entirely into `payload`. The payload
    size and, for responses, the base32 SHA-1 are computed from the bytes read. A record without an id gets one built
    from its file path and index. A corrupt archive fails the job with an error that names the file.
    """
    row_type = to_arrow_type(DataType.fromDDL(RECORD_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        chunks = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"])
        )
        for file_path, file_chunks in groupby(chunks, itemgetter(0)):
            contents = (content.as_py() for _, content in file_chunks)
            try:
                for index, record in enumerate(parse_records(next(contents), contents)):
                    rows.append(
                        (
                            record.header("warc-record-id") or f"<{file_path}#{index}>",
                            *_record_to_row(record),
                        )
                    )
                    buffered_bytes += len(record.block) + 100 * len(record.headers)
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
            except (ValueError, zlib.error) as error:
                raise ValueError(f"Damaged archive {file_path}: {error}") from error
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return _read_archive_chunks(spark, path).mapInArrow(parse_partition, RECORD_SCHEMA)


def _read_archive_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each archive as consecutive (`path`, `content`) rows within a single partition.

    Spark's text reader decompresses a gzipped file incrementally, leaves its bytes unchanged and never splits it
    across tasks. It would split a plain file, and a task could not tell a real record boundary from one embedded in
    a payload, so plain files are read whole.
    """
    file_path = F.col("_metadata.file_path").alias("path")
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    streamed = spark.read.text(path, lineSep=RECORD_START.decode()).where(is_gzipped)
    whole_files = spark.read.format("binaryFile").load(path).where(~is_gzipped)
    return whole_files.select(file_path, "content").union(
        streamed.select(file_path, F.col("value").cast("binary"))
    )


def assemble_captures(records: DataFrame, max_companions: int = 1000) -> DataFrame:
    """Group records into one row per capture: `capture_id`, `part`, `response`, `requests`, `metadata` and `others`.

    A record is assigned to the response, revisit or resource it is concurrent to. Either side may declare the link,
    and the two may be in different files. Without a direct link, a record inherits the response of its concurrent
    request. If several responses match, the one with the smallest id is used. A revisit gets the payload of the
    record it refers to, or null if that record is missing.

    Records are deduplicated by id. A record with no matching response gets its own row. A capture with more than
    `max_companions` companion records is split across rows; those with `part` above 0 have a null response.
    """
    records = stored(records.select(*DataType.fromDDL(RECORD_SCHEMA).names), "records")
    is_response = F.coalesce(F.col("warc_type").isin(*_RESPONSE_TYPES), F.lit(False))
    responses = records.where(is_response)
    companions = records.where(~is_response)

    owners = stored(_owners(responses, companions), "owners")
    part_counts = (
        owners.groupBy("owner")
        .agg(F.ceil(F.count("*") / max_companions).alias("parts"))
        .where("parts > 1")
    )
    owners = owners.join(part_counts, "owner", "left")
    assigned = companions.withColumn("record", F.struct("*")).join(
        owners, "record_id", "left"
    )
    grouped = assigned.groupBy(
        F.coalesce("owner", "record_id").alias("capture_id"),
        F.expr("nvl(pmod(xxhash64(record_id), parts), 0) AS part"),
    ).agg(F.sort_array(F.collect_set("record")).alias("records"))

    resolved = _resolve_revisit_payloads(responses.dropDuplicates(["record_id"]))
    response_rows = resolved.selectExpr(
        "record_id AS capture_id", "0L AS part", "struct(*) AS response"
    )
    return response_rows.join(grouped, ["capture_id", "part"], "full").select(
        "capture_id",
        "part",
        "response",
        _collect_records_where("warc_type <=> 'request'").alias("requests"),
        _collect_records_where("warc_type <=> 'metadata'").alias("metadata"),
        _collect_records_where(
            "warc_type NOT IN ('request', 'metadata') OR record.warc_type IS NULL"
        ).alias("others"),
    )


def _collect_records_where(condition: str) -> Column:
    """Filter the sorted `records` array by `condition`, deduplicating by record id."""
    is_first = "NOT record.record_id <=> get(records, place - 1).record_id"
    return F.expr(
        f"nvl(filter(records, (record, place) -> {is_first} AND (record.{condition})), array())"
    )


def _owners(responses: DataFrame, companions: DataFrame) -> DataFrame:
    """Map each `record_id` to its `owner`: the response it is concurrent to, directly or through one other record."""
    companion_links = companions.selectExpr(
        "record_id", "explode(concurrent_to) AS target"
    )
    from_responses = responses.selectExpr(
        "explode(concurrent_to) AS record_id", "record_id AS owner"
    )
    to_responses = companion_links.join(
        responses.selectExpr("record_id AS target"), "target", "semi"
    )
    links = from_responses.union(to_responses.select("record_id", "target"))
    direct = links.groupBy("record_id").agg(F.min("owner").alias("owner"))
    indirect = companion_links.join(direct, "record_id", "anti").join(
        direct.withColumnRenamed("record_id", "target"), "target"
    )
    return direct.union(indirect.groupBy("record_id").agg(F.min("owner")))


def _resolve_revisit_payloads(responses: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it refers to. Other responses bypass the join and its shuffle."""
    payload_cols = ("payload", "payload_bytes", "payload_digest")
    is_revisit = F.col("warc_type") == "revisit"
    originals = responses.where(~is_revisit)
    payloads = originals.select(F.col("record_id").alias("refers_to"), *payload_cols)
    return originals.unionByName(
        responses.where(is_revisit)
        .drop(*payload_cols)
        .join(payloads, "refers_to", "left")
    )


def _record_to_row(record: WarcRecord) -> tuple:
    warc_type = record.header("warc-type")
    content_type = record.header("content-type")
    http_head, payload = None, record.block
    if (content_type or "").startswith("application/http"):
        raw_head, _, payload = record.block.partition(BLANK_LINE)
        http_head = raw_head.decode(errors="replace")
    digest = (
        base64.b32encode(hashlib.sha1(payload).digest())
        if warc_type in _RESPONSE_TYPES
        else None
    )
    header_values = map(
        record.header, ("warc-refers-to", "warc-target-uri", "warc-date")
    )
    return (
        warc_type,
        record.headers.get("warc-concurrent-to", []),
        *header_values,
        content_type,
        http_head,
        payload,
        len(payload),
        digest,
    )


def _encode_captures(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise each capture without its last byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the gzip size field, so it is always zero for a small member.
    """
    for batch in batches:
        captures = (_serialize_capture(date, **row)[:-1] for row in batch.to_pylist())
        yield pa.record_batch({"value": pa.array(captures, pa.binary())})


def _serialize_capture(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: bytes,
    name: str,
    original: str | None,
) -> bytes:
    uri = _INVALID_URI_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)

    def build_record(
        warc_type: str,
        index: int,
        content_type: str,
        block: bytes,
        extra_headers: dict[str, str],
    ) -> bytes:
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": _make_record_id(name, index),
            "WARC-Date": date,
        }
        return serialize_record(
            {
                **headers,
                "WARC-Target-URI": uri,
                **extra_headers,
                "Content-Type": content_type,
            },
            block,
        )

    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    warc_type, response_headers = "response", {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}"
    }
    if original not in (None, name):
        warc_type, payload = "revisit", b""
        response_headers |= {
            "WARC-Refers-To": _make_record_id(original, 0),
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        }
    link_headers = {"WARC-Concurrent-To": _make_record_id(name, 0)}
    host = uri.partition("//")[2].partition("/")[0]
    request = f"GET {uri} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    fields = "" if page_id is None else f"{PAGE_ID_FIELD}: {page_id}\r\n"
    return (
        build_record(
            warc_type,
            0,
            "application/http;msgtype=response",
            http_head.encode() + payload,
            response_headers,
        )
        + build_record(
            "request",
            1,
            "application/http;msgtype=request",
            request.encode(),
            link_headers,
        )
        + build_record(
            "metadata", 2, "application/warc-fields", fields.encode(), link_headers
        )
    )


def _make_record_id(hex_id: str, index: int) -> str:
    """Build a version 8 UUID from a capture's 32-digit hex id and the record's index within the capture."""
    return f"<urn:uuid:{hex_id[:8]}-{hex_id[8:12]}-8{hex_id[12:15]}-{8 + index:x}{hex_id[15:18]}-{hex_id[18:30]}>"
