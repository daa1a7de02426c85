"""Read and write web pages as dictionary-compressed WARC files.

Each task streams its pages into size-limited files and trains a compression dictionary on the
first records of each file, so writes are fully distributed. Every task attempt uses unique file
names, and Spark commits an index of the records. Only files listed in the index are part of the
archive, so failed or retried tasks cannot introduce duplicate records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct

from tidetable.filesystem import Folder
from tidetable.llm.lookups import lookup_join
from tidetable.llm.tasks import map_rows
from tidetable.llm.warc_format import (
    Record,
    payload_digest,
    read_records,
    start_archive,
)
from tidetable.session import get_shuffle_partitions

FILE_BYTES = 256 << 20
TRAINING_BYTES = 4 << 20

_INDEX_DIR = "index"
_INDEX_SCHEMA = """page_id long, url string, record_type string, file string, offset long,
    length long"""
_RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string,
    refers_to_record string, payload_bytes long, payload_digest string"""
_PAGE_ID_HEADER = "Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_PLACEHOLDER_URL = "about:blank"


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive directory.

    Returns the index: each record's page, type and ``file``, and its frame's offset and length.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is stored as a response, and the others as revisits that reference it and omit the payload.

    Null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Invalid URL
    characters are percent-encoded. Null IDs sort lowest. Every row produces a record; rows tied for
    the largest ID are all responses and share a record ID. Extra columns are ignored, and empty
    input produces no WARC files. Executors access ``path`` through ``pyarrow.fs``.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    root = folder.path
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", sha2("payload", 256))
    responses = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("response"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )

    def write_files(rows: Iterator[dict]) -> Iterator[dict]:
        records = (_to_record(row, warc_date) for row in rows)
        while samples := _take_by_size(records, min(TRAINING_BYTES, file_bytes)):
            yield from _write_file(root, samples, records, warc_date, file_bytes)

    joined = lookup_join(
        captures, responses, ["content"], "left", ["page_id"], sieve=True
    )
    map_rows(joined, write_files, _INDEX_SCHEMA).write.parquet(f"{root}/{_INDEX_DIR}")
    return read_index(pages.sparkSession, root)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive index, which lists each record's file, offset and length."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/{_INDEX_DIR}")


def read_archive(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read an archive's responses and unresolved revisits; see ``resolve_revisits``.

    Sizes and digests are computed from the stored payloads, and are null for revisits. The read
    fails if a file is corrupt or its record count doesn't match the index.
    """
    root = Folder(spark, path).path

    def read_files(files: Iterator[dict]) -> Iterator[dict]:
        for entry in files:
            count = 0
            with _open(f"{root}/{entry['file']}") as file:
                for record in read_records(file):
                    if record.field("WARC-Type") in ("response", "revisit"):
                        count += 1
                        yield _to_row(record)
            if count != entry["count"]:
                raise ValueError(
                    f"{entry['file']} has {count} of its {entry['count']} records"
                )

    files = (
        read_index(spark, root)
        .groupBy("file")
        .count()
        .repartition(get_shuffle_partitions(spark))
    )
    return map_rows(
        files, read_files, _RECORD_SCHEMA + ", payload binary" * with_payloads
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's payload columns from the response it references.

    Adds the response's page ID as ``refers_to``. The input is scanned more than once.
    """
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    revisits = records.filter("record_type = 'revisit'").drop(*payload_cols)
    responses = records.filter("record_type = 'response'")
    referenced_ids = revisits.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    lookup = lookup_join(
        responses, referenced_ids, ["record_id"], "left_semi"
    ).selectExpr("record_id AS refers_to_record", "page_id AS refers_to", *payload_cols)
    resolved = lookup_join(
        revisits, lookup.distinct(), ["refers_to_record"], "left", ["page_id"]
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def fetch_record(file_uri: str, offset: int) -> Record:
    """Read a single record at its indexed offset, without scanning earlier records."""
    with _open(file_uri) as file:
        return next(read_records(file, offset))


def _to_record(row: dict, warc_date: str) -> tuple[dict, bytes]:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{row['content']}').urn}>"

    def encode_url(url: str | None) -> str:
        return quote(url or _PLACEHOLDER_URL, _URL_SAFE_CHARS)

    payload = row["payload"]
    response = row["response"]
    is_revisit = response is not None and response["page_id"] != row["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(row["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_url(row["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if row["page_id"] is not None:
        headers[_PAGE_ID_HEADER] = str(row["page_id"])
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(response["page_id"]),
            "WARC-Refers-To-Target-URI": encode_url(response["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    block = _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    entry = {
        "page_id": row["page_id"],
        "url": row["url"],
        "record_type": headers["WARC-Type"],
    }
    return entry, Record(headers, block).to_bytes()


def _to_row(record: Record) -> dict:
    page_id = record.field(_PAGE_ID_HEADER)
    url = record.field("WARC-Target-URI")
    row = {
        "page_id": None if page_id is None else int(page_id),
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_type": record.field("WARC-Type"),
        "record_id": record.field("WARC-Record-ID"),
    }
    if row["record_type"] == "revisit":
        return row | {"refers_to_record": record.field("WARC-Refers-To")}
    payload = record.payload
    digest = payload_digest(payload)
    if record.field("WARC-Payload-Digest") != f"sha1:{digest}":
        raise ValueError(f"the payload of {row['record_id']} doesn't match its digest")
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _take_by_size(
    records: Iterator[tuple[dict, bytes]], limit: int
) -> list[tuple[dict, bytes]]:
    batch = []
    for entry, record in records:
        batch.append((entry, record))
        if (limit := limit - len(record)) <= 0:
            break
    return batch


def _write_file(
    root: str,
    samples: list[tuple[dict, bytes]],
    remaining: Iterable[tuple[dict, bytes]],
    warc_date: str,
    file_bytes: int,
) -> Iterator[dict]:
    """Write one WARC file and yield an index row for each page record.

    All dictionary training ``samples`` are written first, followed by records from ``remaining``
    until the file reaches ``file_bytes``.
    """
    file_id = uuid.uuid4()
    filename = f"{file_id.hex}.warc.zst"
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{file_id.urn}>",
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    fs, path = _resolve_filesystem(f"{root}/{filename}")
    with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as file:
        compressor = start_archive(file, [record for _, record in samples])
        warcinfo = Record(
            headers, b"software: tidetable\r\nformat: WARC File Format 1.1\r\n"
        )
        file.write(compressor.compress(warcinfo.to_bytes()))
        for num_written, (entry, record) in enumerate(chain(samples, remaining), 1):
            offset = file.tell()
            length = file.write(compressor.compress(record))
            yield entry | {"file": filename, "offset": offset, "length": length}
            if num_written >= len(samples) and offset + length >= file_bytes:
                break


def _open(uri: str) -> BinaryIO:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path.

    Hadoop leaves paths unescaped and uses ``s3a``; PyArrow expects escaped paths and ``s3``.
    """
    scheme, separator, path = uri.partition(":/")
    if not separator:
        return FileSystem.from_uri(uri)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(path, '/:@')}"
    )
