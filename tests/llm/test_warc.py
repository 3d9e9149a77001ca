import base64
import gzip
import hashlib
import tracemalloc
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from tests.llm.samples import generate_text, read_table_rows
from tillstream.llm import jobs, warc

NOON = datetime(2025, 3, 4, 12, tzinfo=UTC)
SCHEMA = (
    "page_id long, url string, html string, payload string, record_id string, size int"
)


def make_pages_df(spark, rows):
    return spark.createDataFrame([(*row, "extra", None, -1) for row in rows], SCHEMA)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_id: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Record-ID: {record_id}",
        *headers,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_warc_records(spark, folder) -> Counter:
    rows = warc.resolve_records(warc.read_chunks(spark, folder)).collect()
    assert len({row.record_id for row in rows}) == len(rows) and not any(
        r.error for r in rows
    )
    assert all(
        row.headers["warc-payload-digest"] == f"sha1:{row.payload_digest}"
        for row in rows
    )
    return Counter(
        (
            row.headers.get("page-id"),
            row.payload_bytes,
            (row.original_headers or {}).get("page-id"),
        )
        for row in rows
    )


def test_duplicate_payloads_become_revisits_of_highest_page_id(spark, tmp_path):
    # Synthetic pages, including one with a fake record boundary and one with an injected header.
    rows = [
        (1, "u1", "é"),
        (3, "u3", "é"),
        (2, None, "é"),
        (None, "u", "é"),
        (4, "u4", None),
    ]
    rows += [(5, "u5\r\nPage-ID: 99", ""), (6, "u6", "\r\n\r\nWARC/1.1\r\n")]
    rows += [(7, "u7", "abc")] * 2
    folder = str(tmp_path / "with space %20")
    warc.write_pages(make_pages_df(spark, rows), folder, NOON)
    assert read_warc_records(spark, folder) == Counter(
        [("1", 2, "3"), ("2", 2, "3"), (None, 2, "3"), ("3", 2, None), ("4", 0, "5")]
        + [("5", 0, None), ("6", 14, None), ("7", 3, None), ("7", 3, "7")]
    )


def test_small_payloads_are_not_deduplicated_and_files_roll_over(spark, out):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    ]
    manifest_df = warc.write_pages(
        make_pages_df(spark, rows), out, NOON, min_revisit_bytes=3, file_bytes=1
    )
    assert [row.records for row in manifest_df.collect()] == [1] * 5
    assert read_warc_records(spark, out) == Counter(
        [("1", 2, None), ("2", 2, None), ("2", 2, None), ("3", 3, "4"), ("4", 3, None)]
    )
    with pytest.raises(FileExistsError):
        warc.write_pages(make_pages_df(spark, rows), out, NOON)


def test_large_payload_streams_in_chunks_with_running_digest(spark, tmp_path):
    payload = generate_text(1, 50_000).encode()
    pages_df = make_pages_df(spark, [(1, "https://example.org/", payload.decode())])
    warc.write_pages(pages_df, str(tmp_path), NOON, chunk_bytes=7001)
    [archive] = tmp_path.glob("*.warc.gz")
    warc_header, http_header, body = gzip.decompress(archive.read_bytes()).split(
        b"\r\n\r\n", 2
    )
    assert (
        warc_header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and body == payload + b"\r\n\r\n"
    )
    assert b"WARC-Date: 2025-03-04T12:00:00Z" in warc_header
    assert warc_header.endswith(
        b"Content-Length: %d" % (len(http_header) + 4 + len(payload))
    )

    chunks = (
        warc.read_chunks(spark, str(tmp_path), chunk_bytes=50_000)
        .sort("chunk_no")
        .collect()
    )
    assert [(c.chunk_no, c.data, c.digest_so_far, c.is_last) for c in chunks] == [
        (
            chunk_no,
            payload[end - 50_000 : end],
            digest(payload[:end]),
            end >= len(payload),
        )
        for chunk_no, end in enumerate(range(50_000, len(payload) + 50_000, 50_000))
    ]


def test_read_memory_is_bounded_by_chunk_size(tmp_path):
    (tmp_path / "big.warc.gz").write_bytes(
        gzip.compress(make_warc_record("<big>", bytes(2**25)), 1)
    )
    tracemalloc.start()
    sizes = [
        len(chunk["data"])
        for chunk in warc._read_file(f"file:{tmp_path}/big.warc.gz", 2**16)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes) == 2**25 and peak_bytes < 2**21


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    # These archives are intentionally corrupted.
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("<1>", b"one", "Note: folded", "\tline", "Note: again")
        + b"stray\r\nbytes\r\n"
        + make_warc_record(
            "<2>", b"two", f"WARC-Payload-Digest: sha1:{digest(b'other')}"
        )
        + make_warc_record("<3>", b"three").replace(b"length: 5", b"length: x")
        + make_warc_record("<4>", b"four")
    )
    truncated = gzip.compress(make_warc_record("<6>", generate_text(1, 9000).encode()))[
        :-500
    ]
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_warc_record("<5>", b"")) + truncated
    )
    rows = warc.read_chunks(spark, str(tmp_path)).sort("file", "record_no").collect()
    assert rows[0].headers["note"] == "folded line, again"
    assert [(row.record_id, row.data, row.error is None) for row in rows] == [
        *[
            ("<1>", b"one", True),
            (None, b"", False),
            ("<2>", b"two", False),
            ("<3>", b"", False),
        ],
        *[("<4>", b"four", True), ("<5>", b"", True), ("<6>", b"", False)],
    ]


def test_empty_input(spark, out):
    assert warc.write_pages(make_pages_df(spark, []), out, NOON).collect() == []
    assert read_warc_records(spark, out) == Counter()


def test_round_trip_job_matches_source_table(spark, corpus):
    ids_by_payload = defaultdict(list)
    for page_id, html in read_table_rows(corpus, "pages", "page_id", "html"):
        ids_by_payload[(html or "").encode()].append(page_id)
    assert Counter(
        map(tuple, jobs.warc_round_trip(spark, corpus).collect())
    ) == Counter(
        (page_id, len(payload), digest(payload))
        + (("response", None) if page_id == max(ids) else ("revisit", max(ids)))
        for payload, ids in ids_by_payload.items()
        for page_id in ids
    )
