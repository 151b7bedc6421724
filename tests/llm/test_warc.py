"""Tests for reading and writing WARC files. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import random

import pytest

from riskframe.llm.queries import archived_pages, read_table
from riskframe.llm.staging import session_option
from riskframe.llm.warc import assemble_captures, read_warc, write_warc
from riskframe.llm.warc_format import parse_records
from tests.llm.corpus import create_partitioned_df, with_colliding_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(
    warc_type: str, record_id: str, *concurrent_ids: str, more: str = ""
) -> bytes:
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n\t{concurrent_id}\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\n{concurrent_headers}{more}Content-Length: {len(record_id)}"
    return f"{header}\r\n\r\n{record_id}\r\n\r\n".encode()


def compute_length_and_digest(html: str) -> tuple[int, str]:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def test_captures_are_assembled_across_files_and_link_directions(spark, tmp_path):
    first = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a"),
        make_warc_record("response", "b", "b-ask"),
    ]
    first.append(make_warc_record("request", "lost", "x"))
    second = [
        make_warc_record("request", "a-ask", "x", "a"),
        make_warc_record("request", "b-ask"),
        make_warc_record("metadata", "b-note", "b-ask"),
    ]
    third = [make_warc_record("revisit", "c", more="WARC-Refers-To: a\r\n")]
    third += [
        make_warc_record("metadata", f"note {number}", "c") for number in range(40)
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first * 2))
    (tmp_path / "2.warc.gz").write_bytes(b"".join(map(gzip.compress, second * 2)))
    (tmp_path / "3.warc.gz").write_bytes(gzip.compress(b"".join(third)))

    rows = assemble_captures(
        read_warc(spark, str(tmp_path)), max_companions=10
    ).collect()
    captures = {
        row.capture_id: (
            row.response and row.response.payload,
            *([record.record_id for record in records] for records in row[3:]),
        )
        for row in rows
        if row.capture_id != "c"
    }
    assert captures == {
        "a": (b"a", ["a-ask"], [], []),
        "b": (b"b", ["b-ask"], ["b-note"], []),
        "lost": (None, ["lost"], [], []),
        "info": (None, [], [], ["info"]),
    }
    split_capture_rows = [row for row in rows if row.capture_id == "c"]
    assert len(rows) == 8 and sum(len(row.metadata) for row in split_capture_rows) == 40
    assert [
        (row.part, row.response.payload) for row in split_capture_rows if row.response
    ] == [(0, b"a")]


@pytest.mark.parametrize(
    "archive",
    [
        make_warc_record("response", "abc")[:-6],
        gzip.compress(make_warc_record("response", "abc"))[:-3],
        b"junk\r\n\r\n",
    ],
)
def test_corrupt_archive_raises_value_error(archive):
    with pytest.raises(ValueError):
        list(parse_records(archive))


def test_streams_gzipped_archives_with_arbitrary_payloads(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        b"WARC/",
        b"WARC",
        b"WA",
        b"W",
        b"\r\n\r\n",
        b"\x1f\x8b\xff\0",
        make_warc_record("response", "quoted"),
    ]
    payloads = {
        str(n): b"".join(rng.choices([*fragments, rng.randbytes(40)], k=n * 9))
        for n in range(120)
    }
    header_template = "WARC/1.0\r\nWARC-Record-ID: {}\r\nContent-Length: {}\r\n\r\n"
    records = [
        header_template.format(record_id, len(payload)).encode() + payload + b"\r\n\r\n"
        for record_id, payload in payloads.items()
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[::2]))
    )
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    with (
        session_option(spark, "spark.sql.sources.binaryFile.maxLength", "1000"),
        session_option(spark, "spark.sql.files.maxPartitionBytes", "1000"),
        session_option(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "70"),
    ):
        result = (
            read_warc(spark, str(tmp_path)).select("record_id", "payload").collect()
        )
    assert sorted(result) == sorted(payloads.items())


@pytest.mark.parametrize(
    "archive",
    [
        gzip.compress(make_warc_record("response", "abc")[:-6]),
        gzip.compress(make_warc_record("response", "abc"))[:-3],
        b"not gzip at all",
    ],
    ids=["cut record", "cut member", "wrong format"],
)
def test_corrupt_gzipped_archive_error_includes_file_name(spark, tmp_path, archive):
    (tmp_path / "broken.warc.gz").write_bytes(archive)
    with pytest.raises(Exception, match="broken.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path):
    adversarial_html = "é\0\r\n\r\nWARC/1.1\r\n" * 50_000
    rows = [
        (1, "http://a.example/", adversarial_html),
        (9, "x\r\nWARC-Type: y", adversarial_html),
        (None, "z", adversarial_html),
        (3, None, None),
    ]
    rows += [(-2, "", ""), (4, "twice", "<p>"), (4, "twice", "<p>")]
    with_colliding_columns(
        create_partitioned_df(spark, rows, PAGES_SCHEMA), "payload"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    result = archived_pages(spark, str(tmp_path), f"{tmp_path}/archives").collect()
    assert len(result) == 6 and {row.page_id: row[1:] for row in result} == {
        1: (*compute_length_and_digest(adversarial_html), "revisit", 9),
        9: (*compute_length_and_digest(adversarial_html), "response", None),
        None: (*compute_length_and_digest(adversarial_html), "revisit", 9),
        3: (*compute_length_and_digest(""), "response", None),
        -2: (*compute_length_and_digest(""), "revisit", 3),
        4: (*compute_length_and_digest("<p>"), "response", None),
    }
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "archives").glob("part-*.warc.gz")
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(adversarial_html.encode()) == 1
    )


def test_small_payloads_are_not_deduplicated_and_empty_input_has_no_captures(
    spark, tmp_path
):
    pages = create_partitioned_df(
        spark,
        [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])],
        PAGES_SCHEMA,
    )
    write_warc(pages, f"{tmp_path}/some", min_revisit_bytes=3, captures_per_file=1)
    counts_by_type = dict(
        read_warc(spark, f"{tmp_path}/some").groupBy("warc_type").count().collect()
    )
    assert counts_by_type == {"request": 4, "metadata": 4, "response": 3, "revisit": 1}
    write_warc(create_partitioned_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/none")
    assert assemble_captures(read_warc(spark, f"{tmp_path}/none")).collect() == []


def test_sample_pages_round_trip(spark, small_dir):
    expected = {
        page.page_id: compute_length_and_digest(page.html)
        for page in read_table(spark, small_dir, "pages").collect()
    }
    assert {
        row.page_id: row[1:3] for row in archived_pages(spark, small_dir).collect()
    } == expected
