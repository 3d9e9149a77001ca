"""Write and read WARC archives (ISO 28500) as tables of chunks.

A payload is a sequence of size-limited rows numbered by `chunk_no`. The writer streams these rows
into a gzip member and the reader streams them back while updating a digest, so neither buffers a
whole record in memory. Tasks open the archives directly through `pyarrow.fs`.
"""

import base64
import gzip
import hashlib
import io
import itertools
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import bind_once, text_or_empty
from tillstream.llm.runtime import keep, map_partitions, get_shuffle_partitions
from tillstream.operators.joins import lookup_join
from tillstream.sources import files

CHUNK_BYTES = 2**20
FILE_BYTES = 2**30

CHUNKS_SCHEMA = (
    "file string, record_no long, record_id string, headers map<string, string>,"
    " http_headers binary, chunk_no long, data binary, bytes_so_far long, digest_so_far string,"
    " is_last boolean, error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_OK = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 4
# A header block larger than this is treated as corrupt.
_MAX_HEADER_BYTES = 2**24


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for every row of `page_id`, `url` and `html`, and return the list of files.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id becomes the response record and the others become revisit records. Null html is written as
    an empty payload. Null ids rank lowest, and the header for a null id or url is omitted. Among
    tied rows, including duplicates, exactly one becomes the response. Other columns are ignored,
    and empty input produces no files.
    """
    payload = text_or_empty("html").cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.concat_ws("/", F.sha2(payload, 256), "page_id").alias("payload_id"),
    )
    # Materialize record ids before anything references them, so a retry cannot change them.
    captures = keep(
        payloads.select(
            *("page_id", "url", "payload_id"),
            F.substring("payload_id", 1, 64).alias("sha256"),
            F.sha1("payload").alias("sha1"),
            F.octet_length("payload").alias("size"),
            _build_uuid_urn(
                F.lit(folder), "payload_id", F.monotonically_increasing_id()
            ).alias("record_id"),
        )
    )
    originals = (
        captures.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max(F.struct("page_id", "url", "record_id")).alias("original"))
    )
    records = _describe(lookup_join(captures, originals, ["sha256"]), captured_at)
    chunk_array = bind_once(F.col("payload"), partial(_split, chunk_bytes=chunk_bytes))
    chunks = payloads.select(
        "payload_id", F.posexplode(chunk_array).alias("chunk_no", "data")
    )
    return write_records(records, chunks, folder, file_bytes)


def write_records(
    records: DataFrame, chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write archives to a new or empty folder, and return `file`, `records` and `bytes` for each.

    `records` has `record_id`, `headers`, `http_headers`, `payload_id` and `payload_bytes`, and
    `chunks` has `payload_id`, `chunk_no` and `data`. Each file is written to a temporary path and
    renamed once complete, and a retried task rewrites the same files.
    """
    spark = records.sparkSession
    if files.children(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    unique_chunks = chunks.repartition("payload_id").dropDuplicates(
        ["payload_id", "chunk_no"]
    )
    record_chunks = records.join(unique_chunks, "payload_id", "left")
    return keep(
        map_partitions(
            record_chunks.sortWithinPartitions("payload_id", "record_id", "chunk_no"),
            partial(
                _write_files,
                folder=files.qualify_path(spark, folder),
                file_bytes=file_bytes,
            ),
            "file string, records long, bytes long",
        )
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a folder, if it exists, as `CHUNKS_SCHEMA` rows.

    Every chunk carries the running size and base32 SHA-1 of the payload. Each record has one chunk
    with `is_last` set, which is empty for an empty payload. Header names are lowercased. Corrupt
    data produces a final chunk with an `error`, and reading resumes at the next record if possible.
    """
    if not files.exists(spark, folder):
        return spark.createDataFrame([], CHUNKS_SCHEMA)
    warc_files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    paths = warc_files.select("path")
    num_partitions = max(1, min(paths.count(), get_shuffle_partitions(spark)))
    reader = partial(_read_files, chunk_bytes=chunk_bytes)
    return map_partitions(paths.repartition(num_partitions), reader, CHUNKS_SCHEMA)


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the size and digest of its full payload as read.

    Revisit records take these values, and `original_headers`, from the record they reference. If
    that record is missing, the values are null.
    """
    records = keep(
        chunks.filter("is_last").selectExpr(
            *("file", "record_no", "record_id", "headers", "error"),
            "headers['warc-type'] AS record_type",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = (
        records.filter(
            ~is_revisit & F.col("record_id").isNotNull() & F.col("error").isNull()
        )
        .selectExpr(
            "record_id AS original", "headers AS original_headers", *payload_cols
        )
        .dropDuplicates(["original"])
    )
    revisits = records.filter(is_revisit).withColumn(
        "original", F.col("headers")["warc-refers-to"]
    )
    resolved_revisits = lookup_join(
        revisits.drop(*payload_cols), originals, ["original"]
    ).drop("original")
    return records.filter(~is_revisit).unionByName(
        resolved_revisits, allowMissingColumns=True
    )


def _describe(captures: DataFrame, captured_at: datetime) -> DataFrame:
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = F.col("original.record_id") != F.col("record_id")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    header_map = F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values()))
    return captures.select(
        "record_id",
        F.map_filter(header_map, lambda _, value: value.isNotNull()).alias("headers"),
        F.format_string(_HTTP_OK, "size").cast("binary").alias("http_headers"),
        # Use a revisit's own id as its join key: it matches no chunk and, unlike null, avoids skew.
        F.when(is_revisit, F.col("record_id"))
        .otherwise(F.col("payload_id"))
        .alias("payload_id"),
        F.when(is_revisit, 0).otherwise(F.col("size")).alias("payload_bytes"),
    )


def _split(payload: Column, chunk_bytes: int) -> Column:
    last_pos = F.greatest(F.octet_length(payload), F.lit(1))
    starts = F.sequence(F.lit(1), last_pos, F.lit(chunk_bytes))
    return F.transform(starts, lambda start: F.substring(payload, start, chunk_bytes))


def _build_uuid_urn(*name_parts: Column | str) -> Column:
    """Build a name-based UUID URN with the version and variant digits set."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(
        F.md5(F.concat_ws("/", *name_parts)), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to base32, mapping every ten hex digits to eight base32 digits."""
    parts = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    return F.translate(
        F.concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, _, path = uri.partition(":")
    authority = path[2:].partition("/")[0] if path.startswith("//") else ""
    fs, root = FileSystem.from_uri(f"{scheme}://{authority}/")
    return fs, root.rstrip("/") + path.removeprefix(f"//{authority}")


def _write_files(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int):
    task, (fs, path) = TaskContext.get(), _resolve_filesystem(folder)
    rows = (row for batch in batches for row in batch.to_pylist())
    records = (chunks for _, chunks in itertools.groupby(rows, itemgetter("record_id")))
    for file_no, first_record in enumerate(records):
        name = f"part-{task.partitionId():05}-{file_no:03}.warc.gz"
        record_count = 0
        temp_path = f"{path}/_{name}.{task.taskAttemptId()}"
        fs.create_dir(path)
        with fs.open_output_stream(temp_path, None, CHUNK_BYTES) as out:
            for record in itertools.chain([first_record], records):
                _write_record(out, record)
                record_count, size = record_count + 1, out.tell()
                if size >= file_bytes:
                    break
        fs.move(temp_path, f"{path}/{name}")
        yield [f"{folder}/{name}"], [record_count], [size]


def _write_record(out: BinaryIO, chunks: Iterator[dict]) -> None:
    """Write a record as its own gzip member, so that an index can address it by file offset."""
    first_chunk = next(chunks)
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=31)
    http_headers = first_chunk["http_headers"] or b""
    remaining = first_chunk["payload_bytes"]
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in first_chunk["headers"]
        if name.lower() != "content-length"
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(http_headers) + remaining}", "", ""]
    )
    out.write(compressor.compress(warc_header.encode() + http_headers))
    for chunk in itertools.chain([first_chunk], chunks):
        out.write(compressor.compress(chunk["data"] or b""))
        remaining -= len(chunk["data"] or b"")
    if remaining:
        raise ValueError(
            f"The chunks of {first_chunk['record_id']} don't add up to its payload_bytes."
        )
    out.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_files(batches: Iterator[pa.RecordBatch], chunk_bytes: int):
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch["path"].to_pylist()):
        for row in _read_file(file, chunk_bytes):
            rows.append(row.values())
            buffered_bytes += len(row["data"]) + len(row["http_headers"]) + 1024
            if buffered_bytes >= CHUNK_BYTES:
                yield zip(*rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield zip(*rows)


def _read_file(file: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = _resolve_filesystem(file)
    with fs.open_input_stream(path, None, CHUNK_BYTES) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if file.endswith(".gz")
            else io.BufferedReader(raw)
        )
        is_recovering = False
        for record_no in itertools.count():
            chunk = dict(
                **dict(file=file, record_no=record_no, record_id=None, headers={}),
                **dict(http_headers=b"", chunk_no=0, data=b"", bytes_so_far=0),
                **dict(digest_so_far=None, is_last=True, error=None),
            )
            try:
                if not _find_record(stream, skip_damage=is_recovering):
                    return
                is_recovering = False
                yield from _read_record(stream, chunk, chunk_bytes)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                yield chunk | {"data": b"", "is_last": True, "error": str(exc)}
                if not isinstance(exc, ValueError):
                    return
                is_recovering = True


def _find_record(stream: BinaryIO, skip_damage: bool) -> bool:
    while line := stream.readline(CHUNK_BYTES):
        if line.startswith(b"WARC/"):
            return True
        if line.strip() and not skip_damage:
            raise ValueError("Stray bytes stand where a record should start.")
    return False


def _read_record(stream: BinaryIO, chunk: dict, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of one record, updating `chunk` in place so the caller can report errors."""
    headers = _parse_headers(_read_header_lines(stream, _MAX_HEADER_BYTES + 1))
    chunk.update(record_id=headers.get("warc-record-id"), headers=headers)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("The record has no valid Content-Length.")
    remaining = int(headers["content-length"])
    digest = hashlib.sha1()
    if headers.get("content-type", "").lower().startswith("application/http"):
        chunk["http_headers"] = b"".join(_read_header_lines(stream, remaining))
        remaining -= len(chunk["http_headers"])
    while remaining or not chunk["chunk_no"]:
        data = stream.read(min(chunk_bytes, remaining))
        if remaining and not data:
            raise EOFError("The file ends inside the record.")
        remaining -= len(data)
        digest.update(data)
        chunk["bytes_so_far"] += len(data)
        chunk["digest_so_far"] = base64.b32encode(digest.digest()).decode()
        error = None if remaining else _verify_digest(headers, digest.digest())
        yield chunk | {"data": data, "is_last": not remaining, "error": error}
        chunk["chunk_no"] += 1


def _read_header_lines(stream: BinaryIO, max_bytes: int) -> Iterator[bytes]:
    """Yield lines up to and including the first blank line, reading at most `max_bytes`."""
    bytes_read = 0
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES + 1) - bytes_read):
        bytes_read += len(line)
        if bytes_read > _MAX_HEADER_BYTES:
            raise ValueError("The headers don't end.")
        yield line
        if not line.strip(b"\r\n"):
            return


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining repeated fields with commas."""
    headers, name = {}, None
    for line in (line.decode(errors="replace") for line in lines if line.strip()):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = (part.strip() for part in line.partition(":"))
            name = name.lower()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _verify_digest(headers: dict[str, str], digest: bytes) -> str | None:
    algorithm, _, expected = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    has_external_payload = (
        headers.get("warc-type") == "revisit" or "warc-segment-number" in headers
    )
    encoded_digests = (base64.b32encode(digest).decode().lower(), digest.hex())
    if (
        algorithm == "sha1"
        and not has_external_payload
        and expected not in encoded_digests
    ):
        return "The payload doesn't match its digest."
    return None
