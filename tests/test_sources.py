"""Tests for reading CSV and Parquet tables and writing outputs. All file contents are synthetic."""

import math
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from riskframe.sources import csv_files
from riskframe.sources.csv_files import read_csv, write_csv
from riskframe.sources.files import Files
from riskframe.sources.inputs import Inputs, MissingTableError
from riskframe.sources.lookup import LookupTable
from riskframe.sources.outputs import Outputs
from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.versioned import VersionedTable
from tests.helpers import assert_same_rows, write_table


@pytest.mark.parametrize("table", SCHEMAS)
def test_tables_match_declared_schemas(spark, small_dir, table):
    assert Inputs(spark, small_dir).read(table).schema == SCHEMAS[table]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#",
        "null",
        "é",
        "é",
        "x" * 70_000,
    ]
    rows = [(2**62 + index, -index, text) for index, text in enumerate(texts)] * 2 + [
        (None, None, None)
    ]
    df = spark.createDataFrame(
        [*rows, (1, 1, "")], "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string"
    )
    write_csv(df, str(tmp_path / "t.csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "t.csv"), "bureau_balance").collect(),
        [*rows, (1, 1, None)],
    )


def test_csv_columns_are_matched_by_name_and_non_finite_numbers_become_null(
    spark, tmp_path
):
    lines = [
        "AMT_PAYMENT,Remark,SK_ID_CURR",
        "2.5,x,1",
        "nan,,2",
        "-inf,,3",
        "Infinity,,4",
        "NaN,,5",
        "",
    ]
    (tmp_path / "installments_payments.csv").write_bytes("\r\n".join(lines).encode())
    df = Inputs(spark, str(tmp_path)).read("installments_payments")
    assert df.dtypes == [
        ("amt_payment", "double"),
        ("remark", "string"),
        ("sk_id_curr", "bigint"),
    ]
    assert df.collect() == [(2.5, "x", 1), *((None, None, key) for key in range(2, 6))]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [5000, 2**27])
@pytest.mark.parametrize(
    "fields",
    [
        {'"a, ""b"""': 'a, "b"', " c ": " c ", '"a\rb"': "a\rb"},
        {
            '"a\r\nb"': "a\r\nb",
            '"\n\n""\r\n1,x\n"': '\n\n"\r\n1,x\n',
            "#": "#",
            '""': None,
            " é\\": " é\\",
        },
    ],
    ids=["one line each", "line breaks"],
)
def test_csv_values_are_independent_of_split_size(
    spark, tmp_path, fields, split_bytes, ending
):
    raw_rows = list(enumerate(list(fields) * 600))
    lines = ["SK_ID_BUREAU,STATUS", *(f"{key},{field}" for key, field in raw_rows), ""]
    (tmp_path / "t.csv").write_bytes(ending.join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    df = read_csv(session, str(tmp_path / "t.csv"), "bureau_balance")
    assert sorted(df.collect()) == [(key, fields[field]) for key, field in raw_rows]


def test_large_csv_is_split_when_read_with_small_files_with_different_headers(
    spark, tmp_path
):
    (tmp_path / "the large.csv").write_text("SK_ID_BUREAU,STATUS\n" + "1,C\n" * 50_000)
    for file_index in range(10):
        (tmp_path / f"{file_index}.csv").write_text(
            "status,sk_id_bureau\nX,2\n", encoding="utf-8-sig"
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    df = read_csv(session, str(tmp_path), "bureau_balance").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert sorted(df.groupBy("sk_id_bureau", "status").count().collect()) == [
        (1, "C", 50_000),
        (2, "X", 10),
    ]
    assert max(count for _, count in df.groupBy("task").count().collect()) <= 5001


@pytest.mark.parametrize("body", ['1,5" nail\n2,C\n', '1,5" nail\n2,6" nail\n'])
def test_stray_quote_raises_with_file_name(spark, tmp_path, body):
    (tmp_path / "t.csv").write_text(f"SK_ID_BUREAU,STATUS\n{body}")
    with pytest.raises(Exception, match="Stray quote.*t.csv"):
        read_csv(spark, str(tmp_path / "t.csv"), "bureau_balance").collect()


def test_only_multiline_record_boundaries_are_sorted(spark, tmp_path, monkeypatch):
    sorted_line_counts = []

    def spy_with_positions(lines_df, *args, original_fn=csv_files.with_positions):
        sorted_line_counts.append(lines_df.count())
        return original_fn(lines_df, *args)

    monkeypatch.setattr(csv_files, "with_positions", spy_with_positions)
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "SK_ID_BUREAU,STATUS\n" + "1,C\n" * 5000 + '2,"a\n1,C\nb"\n3,"\n"'
        )
    counts_df = (
        read_csv(spark, str(tmp_path), "bureau_balance")
        .groupBy("sk_id_bureau", "status")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (1, "C", 10_000),
        (2, "a\n1,C\nb", 2),
        (3, "\n", 2),
    ]
    assert sorted_line_counts == [8]


def test_unterminated_quote_raises_with_line_number(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'SK_ID_BUREAU,STATUS\n1,C\n2,"C\n' + "3,C\n" * 100_000
    )
    with pytest.raises(ValueError, match="Stray quote.*t.csv, line 3"):
        read_csv(spark, str(tmp_path / "t.csv"), "bureau_balance")


def test_rewriting_any_file_changes_directory_fingerprint(spark, tmp_path):
    fingerprints = set()
    for name in "ab":
        (tmp_path / name).write_text("old")
    for name in "ab":
        fingerprints.add(Files(spark).stamp(str(tmp_path)))
        (tmp_path / name).write_text("new")
    assert (
        len(fingerprints | {Files(spark).stamp(str(tmp_path)) for _ in range(2)}) == 3
    )


def test_lookup_scans_only_pages_containing_requested_keys(spark, tmp_path):
    table = LookupTable(
        spark.range(300_000).selectExpr("id * 7 % 300000 AS key", "id"),
        "key",
        str(tmp_path / "t"),
    )
    keys = range(7, 300_000, 20_000)
    matched_df = table.rows_of([*keys, 7, None, -1])
    assert (
        sorted(row.key for row in matched_df.collect()) == list(keys)
        and table.rows_of([None]).isEmpty()
    )
    scan = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert 0 < scan.metrics().apply("numOutputRows").value() < 20_000


def test_csv_integer_columns_accept_zero_fractional_part(spark, tmp_path):
    (tmp_path / "installments_payments.csv").write_text(
        "SK_ID_CURR,DAYS_INSTALMENT\n1,-1180.0\n2,\n3,20\n"
    )
    df = Inputs(spark, str(tmp_path)).read("installments_payments")
    assert df.dtypes[1] == ("days_instalment", "int")
    assert df.collect() == [(1, -1180), (2, None), (3, 20)]


@pytest.mark.parametrize("line", ["1,soon", "1,2.5", "1,99999999999", "1,2,3"])
def test_csv_record_not_matching_schema_raises(spark, tmp_path, line):
    (tmp_path / "installments_payments.csv").write_text(
        f"SK_ID_CURR,DAYS_INSTALMENT\n{line}\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|days_instalment"):
        Inputs(spark, str(tmp_path)).read("installments_payments").collect()


def test_table_file_name_matching_is_case_insensitive(spark, tmp_path):
    (tmp_path / "POS_CASH_balance.csv").write_text("SK_ID_CURR,SK_DPD\n1,2\n")
    inputs = Inputs(spark, str(tmp_path))
    assert inputs.read("pos_cash_balance").collect() == [(1, 2)] and not inputs.has(
        "bureau_balance"
    )


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    write_table(
        tmp_path,
        "log",
        pa.table({"AT": [datetime(2023, 12, 31, 23, 30, 0, 5, tzinfo=UTC)]}),
    )
    assert Inputs(spark, str(tmp_path)).read("log").first().at == datetime(
        2023, 12, 31, 23, 30, 0, 5
    )


def test_reports_and_documents_overwrite_existing_output(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    assert outputs.read_document("notes") == {}
    for size in (5, 2):
        outputs.write_report("ids", spark.range(size), "id")
        outputs.write_document("notes", {"nested": {"size": size}})
    assert sorted(outputs.read_report("ids").collect()) == [("0",), ("1",)]
    assert outputs.read_document("notes") == {"nested": {"size": 2}}


class TestVersionedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *records: spark.createDataFrame(
            list(records), "value double, key int"
        )

    def test_upsert_replaces_all_rows_for_matching_keys_and_preserves_others(
        self, spark, rows, tmp_path
    ):
        table = VersionedTable(spark, str(tmp_path), ["key"], compact_after=3)
        table.replace(
            rows(
                (1.0, 1), (1.5, 1), (math.nan, 2), (math.nan, 2), (3.0, 3), (0.0, None)
            )
        )
        unchanged_rows = [(math.nan, 2), (math.nan, 2), (0.0, None)]
        table.upsert(rows((None, 1), (4.0, 4)))
        table.upsert(rows((4.5, 4)), deleted=rows((None, 3)))
        assert_same_rows(table.read().collect(), [*unchanged_rows, (None, 1), (4.5, 4)])

        table.upsert(rows((3.5, 3)), deleted=rows((None, 4)))
        assert (tmp_path / "0000000003-full").exists()
        assert_same_rows(table.read().collect(), [*unchanged_rows, (None, 1), (3.5, 3)])
        assert_same_rows(
            table.read(as_of=1).collect(),
            [*unchanged_rows, (None, 1), (3.0, 3), (4.0, 4)],
        )
        assert sorted(table.keys_changed_since(1).collect()) == [(3,), (4,)]

    def test_failed_write_preserves_previous_version(self, spark, rows, tmp_path):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        with pytest.raises(MissingTableError):
            table.read()
        table.upsert(rows((1.0, 1)))
        with pytest.raises(Exception, match="power cut"):
            table.upsert(
                spark.range(4).selectExpr(
                    "if(id < 3, 9D, raise_error('power cut')) value", "int(id) key"
                )
            )
        assert table.read().collect() == [(1.0, 1)]
        table.upsert(rows((2.0, 2)))
        assert sorted(table.read().collect()) == [(1.0, 1), (2.0, 2)]

    def test_table_without_key_is_append_only(self, spark, rows, tmp_path):
        table = VersionedTable(spark, str(tmp_path), key=(), compact_after=2)
        table.replace(rows((1.0, 1)))
        for _ in range(2):
            table.upsert(rows((2.0, 1)))
        assert sorted(table.read().collect()) == [(1.0, 1), (2.0, 1), (2.0, 1)]

    @pytest.mark.parametrize("key", [["key"], []])
    def test_small_upserts_are_compacted_without_rewriting_large_snapshot(
        self, spark, tmp_path, key
    ):
        table = VersionedTable(spark, str(tmp_path), key, compact_after=3)
        table.replace(spark.range(50_000).selectExpr("id AS key", "0 AS value"))
        for i in range(1, 19):
            table.upsert(spark.sql(f"SELECT {i % 9}L AS key, {i} AS value"))
            table.retire()
            assert len(list(tmp_path.iterdir())) <= 9
        assert [path.name for path in tmp_path.glob("*-full")] == ["0000000000-full"]
        expected = (50_000, sum(range(10, 19))) if key else (50_018, sum(range(19)))
        assert table.read().selectExpr("count(*)", "sum(value)").first() == expected

    def test_upsert_with_same_version_is_idempotent(self, spark, rows, tmp_path):
        table = VersionedTable(spark, str(tmp_path), ["key"])
        for _ in range(2):
            table.upsert(rows((1.0, 1)), version=7)
        assert (table.version(), table.read().collect()) == (7, [(1.0, 1)])
