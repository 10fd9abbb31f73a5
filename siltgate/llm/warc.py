"""Write pages to web archives (WARC 1.1), read their records, and assemble them into captures."""

import base64
import hashlib
import posixpath
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    lit,
    lpad,
    md5,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substring,
    to_json,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltgate.functions.columns import is_true, quoted, union_all
from siltgate.llm.blocks import BLOCK_BYTES, Batches, prefer_small_batches
from siltgate.llm.file_streams import (
    GZIP,
    GZIP_MAGIC,
    Chunks,
    iter_files,
    open_content,
    read_file_chunks,
)
from siltgate.operators.joins import join_lookup
from siltgate.sources.folders import FileSystemClient
from siltgate.sources.scratch import materialize, materialize_with_metric, workspace

CRLF = "\r\n"
# Record types that hold fetched content. All other records are auxiliary to one of these.
MAIN_TYPES = ("response", "revisit", "resource")
DAMAGED = "damaged"
RECORD_SCHEMA = """
    archive string, record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, content_type string, http_head string,
    payload binary, payload_bytes long, payload_digest string
"""
# Standard WARC profile for a revisit that omits a payload stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]++)[ \t]*(?:;[^\r\n]*)?\r\n")
_BATCH_RECORDS = 2000
# Maps each archive file extension to a byte sequence that occurs in every record.
_DELIMITER_BY_SUFFIX = {".warc": b"\r\n\r\n", ".warc.gz": GZIP_MAGIC}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    pages_per_file: int = 2000,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files in a new ``folder``.

    Each page produces a response, a request and a metadata record with its id and URL as JSON.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is the
    response, and the others are revisits that refer to it. Each record is a separate gzip member, so
    indexing and replay tools can seek to it. The output folder is committed atomically.

    Null ``html`` is treated as empty, and long values are not truncated. In headers, a null URL
    becomes ``about:blank`` and control characters become ``%20``. Null ids sort last, ties are
    broken by URL, and a duplicate row writes the same capture again. Other columns are ignored.
    Empty input produces a folder with no records.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit(""))
    fs = FileSystemClient(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    metadata_json = to_json(struct("page_id", "url"))
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), metadata_json.alias("about")
    )
    pages = pages.withColumn("sha1", F.sha1("payload"))
    original_metadata = F.min(
        struct(col("page_id").isNull(), "page_id", "url", "about")
    )["about"]
    candidates = pages.where(octet_length("payload") >= min_revisit_bytes)
    duplicates = candidates.groupBy("sha1").agg(
        original_metadata.alias("original"), count("*").alias("copies")
    )
    duplicates = duplicates.where("copies > 1").drop("copies")
    prefer_small_batches(spark)
    parent_dir = posixpath.dirname(fs.absolute(folder))
    with workspace(spark) as scratch_dir, fs.temporary(parent_dir) as staging_dir:
        captures = join_lookup(pages, duplicates, ["sha1"], "left", scratch_dir)
        gzip_members = _build_capture_records(captures, captured_at).mapInArrow(
            _compress, "members binary"
        )
        # The text writer passes bytes through unchanged and commits each task's files exactly once.
        writer = gzip_members.select(col("members").cast("string")).write
        writer.option("maxRecordsPerFile", pages_per_file).text(
            staging_dir, "none", lineSep="\0"
        )
        for name in fs.names(staging_dir):
            fs.move(
                f"{staging_dir}/{name}",
                f"{staging_dir}/{name.removesuffix('.txt')}.warc.gz",
            )
        fs.move(staging_dir, folder)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files at ``path`` into one ``RECORD_SCHEMA`` row per record.

    HTTP messages are split into ``http_head`` and ``payload``, and chunked transfer encoding is
    decoded. ``payload_digest`` is the payload's base32 SHA-1, or the declared digest for a revisit.
    A truncated or invalid archive ends with a row of type ``damaged``. Files may be of any size:
    each is streamed through a single task that buffers a few megabytes at a time.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        for archive, chunks in iter_files(batches):
            for record in _records(chunks):
                rows.append(record | {"archive": archive})
                batch_bytes += record.get("payload_bytes", 0)
                if batch_bytes >= BLOCK_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    prefer_small_batches(spark)
    file_chunks = union_all(
        read_file_chunks(spark, path, *file_format)
        for file_format in _DELIMITER_BY_SUFFIX.items()
    )
    return file_chunks.mapInArrow(parse_archives, schema)


def assemble_captures(
    records: DataFrame, workspace_dir: str | None = None, records_per_row: int = 1000
) -> DataFrame:
    """Return a nested row per capture: ``capture_id``, ``response``, ``request`` and ``metadata``.

    ``response`` is a response, revisit or resource record, ``request`` is the request with the
    smallest id, and ``metadata`` is an array of the remaining records, ordered by id. Each has all
    columns of ``records``, which requires only ``record_id``, ``record_type`` and ``concurrent_to``.
    A capture may span multiple files. Records are matched to a capture by following
    ``concurrent_to`` links in either direction, directly or through one directly linked record. If
    several captures match, the one with the smallest id is used.

    Unmatched records, including those with a null id, are kept as captures without a response.
    Duplicate responses produce duplicate rows; other records are deduplicated by id. Empty input
    returns an empty result. Records are parsed once and materialized, in ``workspace_dir`` if given.

    A capture with more than ``records_per_row`` auxiliary records may not fit in a single row. It is
    split into rows of about that size that share a ``capture_id``; only one holds the response.
    """
    if records_per_row < 1:
        raise ValueError("records_per_row must be positive")
    records = materialize(records, workspace_dir)
    record = struct(*map(quoted, records.columns))
    is_main = is_true(col("record_type").isin(*MAIN_TYPES))
    main_records = records.where(is_main)
    aux_records = records.where(~is_main)
    aux_records = aux_records.select("record_id", "record_type", record.alias("record"))
    has_id = col("record_id").isNotNull()
    is_request = is_true("record_type = 'request'")
    entry = struct((~is_request).alias("is_other"), "record_id", "record")

    with workspace(records.sparkSession) as folder:
        assignments = _split_large_captures(
            _resolve_capture_ids(records, is_main, folder), records_per_row, folder
        )
        deduplicated = aux_records.where(has_id).dropDuplicates(["record_id"])
        deduplicated = deduplicated.join(assignments, "record_id", "left")
        grouped = deduplicated.groupBy(
            coalesce("capture_id", "record_id").alias("capture_id"), "part"
        )
        capture_entries = grouped.agg(sort_array(collect_list(entry)).alias("entries"))
        capture_entries = materialize(capture_entries, workspace_dir)

    responses = main_records.select(
        col("record_id").alias("capture_id"), record.alias("response")
    )
    is_first_part = is_true("part = 0")
    captures = union_all(
        [
            responses.join(capture_entries.where(is_first_part), "capture_id", "left"),
            capture_entries.where(~is_first_part),
            aux_records.where(~has_id).select(array(entry).alias("entries")),
        ]
    )
    first_entry = get("entries", 0)
    entries = coalesce("entries", array())
    metadata_entries = F.filter(entries, lambda item, i: item.is_other | (i > 0))
    request = when(~first_entry.is_other, first_entry.record)
    return captures.select(
        "capture_id", "response", request, metadata_entries["record"]
    ).toDF("capture_id", "response", "request", "metadata")


def _resolve_capture_ids(records: DataFrame, is_main: Column, folder: str) -> DataFrame:
    """Map each auxiliary ``record_id`` within two hops of a main record to its ``capture_id``."""

    def explode_links(df: DataFrame) -> DataFrame:
        return df.select("record_id", explode_outer("concurrent_to").alias("other"))

    def select_min_capture_id(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )

    records = records.where(col("record_id").isNotNull())
    main_records = records.where(is_main)
    links = explode_links(records.where(~is_main))
    main_ids = main_records.select(col("record_id").alias("other")).distinct()
    main_ids = main_ids.withColumn("is_main", lit(True))
    links_to_main = join_lookup(links, main_ids, ["other"], "left", folder)
    links_to_main = links_to_main.select(
        "record_id", expr("if(is_main, other, NULL) AS capture_id")
    )
    links_from_main = explode_links(main_records).select("other", "record_id").dropna()
    is_unmatched = col("capture_id").isNull()
    direct_matches = select_min_capture_id(links_to_main.union(links_from_main))
    direct_matches, num_unmatched = materialize_with_metric(
        direct_matches, count_if(is_unmatched), folder
    )
    matched = direct_matches.where(~is_unmatched)
    if not num_unmatched:
        return matched

    # Only records with no direct link to a main record need the second hop.
    undirected_links = links.union(links.select("other", "record_id")).dropna()
    unmatched_ids = direct_matches.where(is_unmatched).select("record_id")
    unmatched_links = join_lookup(
        undirected_links, unmatched_ids, ["record_id"], "left_semi", folder
    )
    capture_lookup = matched.withColumnRenamed("record_id", "other")
    indirect_matches = select_min_capture_id(
        join_lookup(unmatched_links, capture_lookup, ["other"], "inner", folder)
    )
    return matched.union(materialize(indirect_matches, folder))


def _split_large_captures(
    assignments: DataFrame, records_per_row: int, folder: str
) -> DataFrame:
    """Add a ``part`` salt, which is 0 unless the capture exceeds ``records_per_row`` records."""
    num_parts = ceil(count("*") / records_per_row).alias("parts")
    large_captures = assignments.groupBy("capture_id").agg(num_parts).where("parts > 1")
    assignments = join_lookup(
        assignments, large_captures, ["capture_id"], "left", folder
    ).fillna(1, ["parts"])
    return assignments.withColumn("part", pmod(xxhash64("record_id"), "parts")).drop(
        "parts"
    )


def _build_capture_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """Serialize each page into binary ``response``, ``request`` and ``metadata`` records."""
    uri = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20\x7f]", "%20")
    is_revisit = is_true(col("original") != col("about"))
    pages = pages.withColumns(
        {
            "uri": uri,
            "is_revisit": is_revisit,
            "own": md5(concat("sha1", "about")),
            "referred": when(is_revisit, md5(concat("sha1", "original"))),
        }
    )

    def format_record(
        index: int, record_type, content_type: str, block: Column, headers: Mapping
    ) -> Column:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id("own", index),
            "WARC-Date": captured_at,
            "WARC-Target-URI": col("uri"),
            **headers,
            "Content-Type": content_type,
            "Content-Length": octet_length(block),
        }
        lines = [_concat_parts(f"{name}: ", value) for name, value in headers.items()]
        return concat_ws(CRLF, lit("WARC/1.1"), *lines, lit(""), block, lit(CRLF))

    host, path = (
        regexp_extract("uri", r"^[^:/]+://([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    http_head = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "
    body = when(col("is_revisit"), "").otherwise(col("payload"))
    pages = pages.withColumns(
        {
            "answer": _concat_parts(http_head, octet_length("payload"), 2 * CRLF, body),
            "question": _concat_parts(
                "GET /", path, f" HTTP/1.1{CRLF}Host: ", host, 2 * CRLF
            ),
        }
    )
    record_type = when(col("is_revisit"), "revisit").otherwise("response")
    payload_headers = {
        "WARC-Payload-Digest": _concat_parts("sha1:", _base32(col("sha1"))),
        "WARC-Refers-To": _record_id("referred", 0),
        "WARC-Profile": when(col("is_revisit"), IDENTICAL_PAYLOAD_PROFILE),
    }
    link_headers = {"WARC-Concurrent-To": _record_id("own", 0)}
    record_texts = [
        format_record(
            0,
            record_type,
            "application/http;msgtype=response",
            col("answer"),
            payload_headers,
        ),
        format_record(
            1,
            "request",
            "application/http;msgtype=request",
            col("question"),
            link_headers,
        ),
        format_record(2, "metadata", "application/json", col("about"), link_headers),
    ]
    records = pages.select([text.cast("binary") for text in record_texts])
    return records.toDF("response", "request", "metadata")


def _compress(batches: Batches) -> Batches:
    """Gzip each row's records, dropping the final zero byte, which the line separator restores."""

    def compress_records(*records: bytes) -> bytes:
        compressed = b"".join(
            [zlib.compress(record, zlib.Z_BEST_SPEED, GZIP) for record in records]
        )
        # A gzip member ends with the high byte of its uncompressed size. At 16 MB or more that
        # byte is nonzero, so append an empty member.
        return (
            compressed + zlib.compress(b"", wbits=GZIP)
            if compressed[-1]
            else compressed
        )[:-1]

    for batch in batches:
        compressed = map(
            compress_records, *(column.to_pylist() for column in batch.columns)
        )
        yield pa.record_batch({"members": pa.array(compressed, pa.binary())})


def _concat_parts(*parts: str | Column) -> Column:
    """Concatenate ``parts`` into a string, returning null if any part is null."""
    return concat(*(lit(part).cast("string") for part in parts))


def _record_id(md5_col: str, index: int) -> Column:
    """Build a version 8 UUID from a capture's hash, with the record index as its last digit."""
    a, b, c, d, e = (
        substring(md5_col, *pos_len)
        for pos_len in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 11))
    )
    return _concat_parts("<urn:uuid:", a, "-", b, "-8", c, "-8", d, "-", e, f"{index}>")


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    groups = [
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    ]
    return translate(concat(*groups), _SPARK_DIGITS, _RFC_DIGITS)


def _records(chunks: Chunks) -> Iterator[dict]:
    stream = open_content(chunks)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("a record must start with its version")
    except (ValueError, EOFError, OSError, zlib.error):
        yield {"record_type": DAMAGED}


def _read_record(stream: BinaryIO) -> dict:
    """Parse the record after a version line. Only Content-Length determines where it ends."""
    lines = []
    while line := stream.readline().rstrip(b"\r\n"):
        if line[0] in b" \t" and lines:
            lines[-1] += b" " + line.strip()
        else:
            lines.append(line)
    split_lines = (line.decode(errors="replace").partition(":") for line in lines)
    header_pairs = [
        (name.lower(), value.strip(" \t")) for name, _, value in split_lines
    ]
    headers = dict(header_pairs)
    length = int(headers.get("content-length", ""))
    if not 0 <= length < 2**31 or len(payload := stream.read(length)) < length:
        raise EOFError("the block is cut off")

    http_head = None
    record_type = headers.get("warc-type")
    if headers.get("content-type", "").startswith("application/http"):
        http_head, payload, *_ = *_END_OF_HEAD.split(payload, maxsplit=1), b""
        payload = (
            _decode_chunked_body(payload) if _IS_CHUNKED.search(http_head) else payload
        )
    if record_type == "revisit":
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_pairs if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "content_type": headers.get("content-type"),
        "http_head": None if http_head is None else http_head.decode(errors="replace"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Return it unchanged if it is truncated or already decoded."""
    chunks, start = [], 0
    while size_match := _CHUNK_SIZE.match(body, start):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        end = size_match.end() + size
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        start = end + 2
    return body
