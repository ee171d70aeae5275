import base64
import gzip
import hashlib
import io
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from tallyhouse.llm.page_archive import archive_pages, read_archived_pages
from tallyhouse.llm.warc_format import read_records, serialize_record, split_http
from tallyhouse.llm.warc_source import WarcReader, read_warc, write_warc

PAGE_SCHEMA = "page_id long, url string, html string, payload string"
NOON = datetime(2025, 1, 2, 12)
# Synthetic pages. One attempts header injection through its URL, and one has a body that looks like WARC records.
ROWS = [
    (1, "http://a.example/\r\nWARC-Type: revisit", "<p>é</p>"),
    (5, None, "<p>é</p>"),
    (3, "http://b.example/", None),
    (2, "http://c.example/", ""),
    (4, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 9_000),
    (5, None, "<p>é</p>"),
    (None, "http://e.example/", "<p>é</p>"),
]


def record(record_number: int, record_type: str = "resource", **headers: str) -> bytes:
    block = hashlib.shake_128(bytes(record_number)).digest(20_000)
    return serialize_record(
        {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:{record_number}>",
            **headers,
        },
        block,
    )


def read_record_ids(warc_dir, *filters: datasource.Filter, **options: str) -> list[str]:
    reader = WarcReader(
        {"path": str(warc_dir), "pushdown": "true", **options},
        StructType().add("record_id", "string"),
    )
    assert reader.pushFilters(list(filters)) == []
    return sorted(
        i
        for part in reader.partitions()
        for batch in reader.read(part)
        for i in batch[0].to_pylist()
    )


def test_archive_round_trip_deduplicates_identical_payloads(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([(*row, "extra") for row in ROWS], PAGE_SCHEMA),
        str(tmp_path),
        NOON,
    )
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = {1: 5, 2: 3}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
                True,
            )
        )
    assert sorted(
        map(tuple, read_archived_pages(spark, str(tmp_path)).collect()), key=str
    ) == sorted(expected, key=str)
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\n")
        and warc_bytes.count("<p>é</p>".encode()) == 3
    )


def test_payloads_below_min_size_are_not_deduplicated(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([(*row, "") for row in ROWS[:4]], PAGE_SCHEMA),
        str(tmp_path),
        NOON,
        1,
    )
    revisits = (
        read_warc(spark, str(tmp_path)).where("record_type = 'revisit'").collect()
    )
    actual = [
        (row.headers["page-id"], row.record_date, row.payload) for row in revisits
    ]
    assert actual == [("1", "2025-01-02T12:00:00Z", b"")]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "new"), NOON)
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_predicate_pushdown_skips_decompressing_excluded_payloads(spark, tmp_path):
    # The first record's payload is deliberately corrupted, so decompressing it would fail.
    corrupt_record = bytearray(record(1, "metadata"))
    corrupt_record[-50] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + record(2) + record(3))
    records_df = read_warc(
        spark, str(tmp_path), "record_type = 'resource' AND length(payload) > 0"
    )
    filtered_df = records_df.where("record_id != '<urn:3>'")
    assert [row.record_id for row in filtered_df.collect()] == ["<urn:2>"]
    assert [
        row.record_id for row in records_df.where("record_id = '<urn:3>'").collect()
    ] == ["<urn:3>"]
    assert len(read_record_ids(tmp_path, payloads="false")) == 3
    with pytest.raises(ValueError, match="damaged"):
        read_record_ids(tmp_path)


def test_filter_does_not_leak_into_later_unfiltered_read(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(record(1, "metadata") + record(2))
    records_df = read_warc(spark, str(tmp_path))
    assert (
        records_df.where("record_type = 'resource'").count(),
        records_df.count(),
    ) == (1, 2)


@pytest.mark.parametrize("where", [None, "record_type != 'metadata'"])
def test_supports_self_union_and_self_join(spark, tmp_path, where):
    revisit = record(4, "revisit", **{"WARC-Refers-To": "<urn:2>"})
    (tmp_path / "a.warc.gz").write_bytes(
        record(1, "response") + record(2, "response") + record(3, "metadata")
    )
    (tmp_path / "b.warc.gz").write_bytes(revisit)
    records_df = read_warc(spark, str(tmp_path), where)
    responses, revisits = (
        records_df.where(f"record_type = '{warc_type}'")
        for warc_type in ("response", "revisit")
    )
    assert sorted(row.record_id for row in responses.union(revisits).collect()) == [
        "<urn:1>",
        "<urn:2>",
        "<urn:4>",
    ]
    joined_df = revisits.selectExpr(
        "refers_to AS record_id", "record_id AS revisit"
    ).join(responses, "record_id")
    assert [(row.revisit, row.record_type) for row in joined_df.collect()] == [
        ("<urn:4>", "response")
    ]


def test_failed_write_cleans_up_only_its_own_temp_files(spark, tmp_path):
    (tmp_path / "another-job.warc.gz.draft").write_bytes(b"")
    columns = (
        "'resource' record_type",
        "'today' record_date",
        "string(nullif(id, 5)) record_id",
    )
    with pytest.raises(PythonException, match="needs a record_type"):
        write_warc(
            spark.range(6, numPartitions=1).selectExpr(*columns),
            str(tmp_path),
            file_bytes=1,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["another-job.warc.gz.draft"]


def test_oversized_header_line_raises_instead_of_truncating():
    with pytest.raises(ValueError, match="header line is longer"):
        list(read_records(io.BytesIO(record(1, Note="x" * 2**24))))


def test_pushed_filters_use_sql_null_semantics_for_missing_headers(tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        record(1) + record(2, **{"WARC-Target-URI": "http://a.example/"})
    )
    uri = ("target_uri",)
    assert read_record_ids(
        tmp_path, datasource.Not(datasource.StringStartsWith(uri, "ftp"))
    ) == ["<urn:2>"]
    assert (
        read_record_ids(tmp_path, datasource.Not(datasource.In(uri, ("other", None))))
        == []
    )
    assert read_record_ids(
        tmp_path, datasource.IsNull(uri), datasource.GreaterThan(("content_length",), 9)
    ) == ["<urn:1>"]


def test_packs_files_into_partitions_and_ignores_temp_files(tmp_path):
    for i in range(5):
        (tmp_path / f"{i}.warc.gz").write_bytes(record(i))
    (tmp_path / "lost.warc.gz.draft").write_bytes(record(9))
    reader = WarcReader(
        {"path": str(tmp_path), "partition_bytes": "45000"}, StructType()
    )
    assert [len(part.value) for part in reader.partitions()] == [2, 2, 1]


@pytest.mark.parametrize(
    "repack",
    [
        b"".join,
        lambda r: gzip.compress(b"".join(r)),
        lambda r: b"".join(map(gzip.compress, r)),
    ],
)
def test_reads_uncompressed_and_single_or_multi_member_gzip_files(repack):
    stream = io.BytesIO(repack([gzip.decompress(record(i)) for i in range(3)]))
    blocks = [
        read_block()
        for headers, read_block in read_records(stream)
        if headers["warc-record-id"] != "<urn:1>"
    ]
    assert blocks == [hashlib.shake_128(bytes(i)).digest(20_000) for i in (0, 2)]


def test_truncated_file_raises_unless_corrupt_records_are_skipped(tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(record(1) + record(2)[:9_000])
    assert read_record_ids(tmp_path, on_damage="skip") == ["<urn:1>"]
    with pytest.raises(ValueError, match="ends inside"):
        read_record_ids(tmp_path, payloads="false")


def test_decodes_chunked_transfer_encoding():
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert (
        split_http(http_headers + b"3\r\nabc\r\n2;x=1\r\n\r\n\r\n0\r\n\r\n")[1]
        == b"abc\r\n"
    )
    assert split_http(http_headers + b"<p>joined already")[1] == b"<p>joined already"
