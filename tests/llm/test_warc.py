"""Tests for WARC I/O. All pages and archives are synthetic; some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from collections import Counter
from itertools import accumulate
from unittest.mock import patch

import pyarrow as pa
import pytest

from siltgate.llm import warc
from siltgate.llm.blocks import ARROW_BATCH_BYTES
from siltgate.llm.file_streams import GZIP_MAGIC, read_file_chunks
from siltgate.llm.queries import archived_pages
from siltgate.llm.warc import assemble_captures, read_records, write_archives
from siltgate.session import settings
from siltgate.sources.folders import FileSystemClient
from tests.comparing import to_multiset
from tests.llm.corpora import documents

COLUMNS = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\r\n"
PAGES = [
    (5, "http://example.com/a?b#c", "<p>same</p>"),
    (3, "https://example.org", "<p>same</p>"),
    (None, "http://example.com/none", "<p>same</p>"),
    (7, "http://example.com/x\r\nWARC-Type: request", WARC_LIKE_PAYLOAD),
    (7, "http://example.com/x\r\nWARC-Type: request", WARC_LIKE_PAYLOAD),
    (8, None, None),
    (9, "", ""),
    (10, "http://example.com/long", "😀" * 700_000),
]


def record(record_type, record_id, concurrent_to=(), block=b"", more=""):
    concurrent_headers = "".join(
        f"warc-concurrent-to: <{related_id}>\r\n" for related_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_through_archives(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    pages_df = documents(spark, PAGES, COLUMNS)
    write_archives(pages_df, str(archive_dir), min_revisit_bytes=1, pages_per_file=2)
    files = list(archive_dir.glob("*.warc.gz"))
    assert len(files) >= 4
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )

    captures = assemble_captures(read_records(spark, str(archive_dir))).collect()
    payloads = {capture.capture_id: capture.response.payload for capture in captures}
    actual, revisit_ids = Counter(), set()
    for _, response, request, (metadata,) in captures:
        page_metadata = json.loads(metadata.payload)
        html = payloads[response.refers_to or response.record_id].decode()
        actual[page_metadata.get("page_id"), page_metadata.get("url"), html] += 1
        revisit_ids |= (
            {page_metadata.get("page_id")}
            if response.record_type == "revisit"
            else set()
        )
        assert (
            request.http_head.startswith("GET /")
            and request.target_uri == response.target_uri
        )
    assert actual == Counter((page_id, url, html or "") for page_id, url, html in PAGES)
    assert revisit_ids == {5, None}


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd pages", "no pages"])
def test_lowest_page_id_per_payload_is_stored_as_response(spark, tmp_path, pages):
    documents(spark, pages, COLUMNS).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = {5: 3, None: 3, 9: 8}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((page_id, len(payload), digest, record_type, original_id))
    assert to_multiset(archived_pages(spark, str(tmp_path))) == to_multiset(expected)


def test_assembles_third_party_records_across_files(spark, tmp_path):
    content_type_header = "Content-Type: application/http;\r\n msgtype=response\r\n"
    first_archive = [
        record("warcinfo", "info"),
        record(
            "response",
            "r1",
            ["q1"],
            b"HTTP/1.1 200 OK\r\n\r\n\xff\x00",
            content_type_header,
        ),
        record("request", "q2", ["r2"]),
        record("request", "q3", ["r2"]),
        record("request", "lonely", ["gone"]),
    ]
    second_archive = [
        record("request", "q1"),
        record("metadata", "m1", ["q1"]),
        record("resource", "r2"),
    ]
    second_archive += [record("metadata", "m0", ["r1", "q1"])] * 2
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, first_archive)))
    second_archive.append(record("response", "cut", block=b"abc")[:-6])
    (tmp_path / "b.warc").write_bytes(b"".join(second_archive))

    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    actual = captures_df.select(
        "response.payload", "request.record_id", "metadata.record_id"
    ).collect()
    assert Counter(
        (payload, request_id, tuple(metadata_ids))
        for payload, request_id, metadata_ids in actual
    ) == Counter(
        [
            (b"\xff\x00", "<q1>", ("<m0>", "<m1>")),
            (b"", "<q2>", ("<q3>",)),
            (None, "<lonely>", ()),
            (None, None, ("<info>",)),
            (None, None, (None,)),
        ]
    )


@pytest.mark.usefixtures("as_if_large")
def test_splits_skewed_capture_across_rows_without_losing_records(spark):
    metadata_rows = [
        (f"m{i}", "metadata", ["hot" if i % 2 else "m1"]) for i in range(400)
    ]
    rows = [
        ("hot", "response", None),
        ("calm", "response", [None]),
        ("q", "request", ["calm"]),
    ]
    schema = "record_id string, record_type string, concurrent_to array<string>"
    records_df = spark.createDataFrame(rows + metadata_rows, schema)
    normal_row, *skewed_rows = (
        assemble_captures(records_df, records_per_row=20)
        .orderBy("capture_id")
        .collect()
    )
    assert (
        normal_row.response.record_id,
        normal_row.request.record_id,
        normal_row.metadata,
    ) == ("calm", "q", [])
    assert {row.capture_id for row in skewed_rows} == {"hot"}
    assert sum(row.response is not None for row in skewed_rows) == 1
    assert max(len(row.metadata) for row in skewed_rows) < 40
    assert sorted(
        tuple(entry) for row in skewed_rows for entry in row.metadata
    ) == sorted(metadata_rows)


def test_write_cleans_up_on_failure_and_rejects_existing_directory(spark, tmp_path):
    pages_df = documents(spark, PAGES[:2], COLUMNS)
    with patch.object(
        FileSystemClient, "move", side_effect=OSError("lost")
    ), pytest.raises(OSError):
        write_archives(pages_df, str(tmp_path / "archives"))
    assert not list(tmp_path.iterdir())
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


@pytest.mark.parametrize(
    "encoding, body, payload",
    [
        (
            b"Chunked",
            b"3\r\na\r\n\r\nA;x=y\r\n0123456789\r\n0\r\n\r\n",
            b"a\r\n0123456789",
        ),
        (b"chunked", b"0\r\n\r\n", b""),
        (b"chunked", b"<p>joined by the crawler</p>", None),
        (b"chunked", b"1\r\na\r\n" + b"f" * 40 + b"\r\ncut off", None),
        (b"identity", b"1\r\na\r\n0\r\n\r\n", None),
    ],
)
def test_decodes_only_complete_chunked_bodies(encoding, body, payload):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: %b\r\n\r\n%b" % (encoding, body)
    content = record(
        "response", "r", block=block, more="Content-Type: application/http\r\n"
    )
    (parsed,) = warc._records([content])
    assert parsed["payload"] == (body if payload is None else payload)


def decompress_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    write_archives(documents(spark, PAGES, COLUMNS), str(tmp_path / "archives"))
    files = tmp_path.glob("archives/*.warc.gz")
    members = [
        member
        for file in files
        for member in decompress_gzip_members(file.read_bytes())
    ]
    assert len(members) == 3 * len(PAGES)
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert header.endswith(b"\r\nContent-Length: %d" % (len(body) - 4))


@pytest.mark.parametrize("size", [0, 2**24 - 1, 2**24])
def test_line_separator_completes_final_gzip_member_of_any_size(size):
    (compressed,) = warc._compress(
        [pa.record_batch({"first": [b"a"], "last": [b"b" * size]})]
    )
    assert (
        gzip.decompress(compressed["members"][0].as_py() + b"\0") == b"a" + b"b" * size
    )


def test_reports_truncated_gzip_file_as_damaged():
    blocks = [random.Random(0).randbytes(9000), b"", bytes(600_000)]
    members = [gzip.compress(record("resource", "r", block=block)) for block in blocks]
    content = b"".join(members)
    end_offsets = list(accumulate(map(len, members)))
    for size in {
        *range(1, len(content), 7),
        *(end - delta for end in end_offsets for delta in range(10)),
    }:
        records = list(warc._records([content[:size]]))
        if size not in end_offsets:
            assert records.pop() == {"record_type": warc.DAMAGED}
        assert [parsed["payload"] for parsed in records] == blocks[: len(records)]
        assert len(records) >= sum(end <= size for end in end_offsets)
    padded_records = warc._records([b"".join(member + bytes(9) for member in members)])
    assert [parsed["payload"] for parsed in padded_records] == blocks


@pytest.mark.parametrize("split_bytes", ["5000", "1g"])
def test_streams_complete_files_with_small_splits_and_batches(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    embedded_record = b"\r\n\r\n" + record("request", "inner") + GZIP_MAGIC
    blocks = [
        rng.randbytes(rng.randrange(900)) + embedded_record * (n % 3)
        for n in range(200)
    ]
    raw_records = [record("resource", "r", block=block) for block in blocks]
    compressed = b"".join(
        gzip.compress(raw, compresslevel=n % 2) for n, raw in enumerate(raw_records)
    )
    files = {
        "plain 100%+.warc": b"".join(raw_records),
        "members.warc.gz": compressed,
        "one member.warc.gz": gzip.compress(b"".join(raw_records)),
        "cut.warc.gz": compressed + GZIP_MAGIC,
        "broken.warc": b"".join([*raw_records, b"no record\r\n", *raw_records]),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "empty.warc").touch()

    size_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        ARROW_BATCH_BYTES: "3000",
    }
    with settings(spark, size_conf | {"spark.sql.files.minPartitionNum": "1"}):
        records = read_records(spark, str(tmp_path)).collect()
    for name in files:
        payloads = [
            row.payload for row in records if row.archive == f"file:{tmp_path / name}"
        ]
        assert payloads == blocks + [None] * name.startswith(("cut", "broken"))
    assert len(records) == len(files) * len(blocks) + 2
    chunks_df = read_file_chunks(
        spark, str(tmp_path / "members.warc.gz"), ".warc.gz", GZIP_MAGIC
    )
    assert max(len(row.piece) for row in chunks_df.collect()) < 2000
