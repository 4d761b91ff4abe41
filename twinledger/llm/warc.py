"""Write web pages as WARC archives and read archives of any size in parallel.

Tasks open files through PyArrow, so archives can be stored on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from twinledger.llm.corpus import utf8
from twinledger.llm.tasks import materialize, estimate_task_count
from twinledger.llm.warc_format import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from twinledger.operators.lookup import join_summary
from twinledger.operators.python_tasks import map_rows
from twinledger.sinks.workspace import list_folder, exists, make_folder, qualify_path
from twinledger.sources.byte_ranges import map_ranges, split_files
from twinledger.sources.listing import list_files
from twinledger.sources.storage import BUFFER_BYTES, open_for_reading, open_storage

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:blank"

# Using several splits per task reduces skew from the short splits at the end of each file.
SPLITS_PER_TASK = 4
MIN_SPLIT_BYTES = 1 << 16

# Headers extracted into top-level columns on read.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
}


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to archives in an empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id, then URL,
    becomes the response record and the others become revisit records that refer to it. The page id is stored in the
    ``Page-ID`` header. Returns ``file`` and ``records``.

    Null HTML becomes an empty payload, long payloads are not truncated, a null URL becomes ``about:blank``, and a null
    id sorts lowest. Duplicate rows produce duplicate records. Extra columns are ignored, and empty input writes no
    files. Each file is written atomically, and a retried task overwrites its own file.
    """
    spark = pages.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    folder = qualify_path(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    url = coalesce(col("url").cast("string"), lit(UNKNOWN_URI))
    page = struct(col("page_id").cast("long").alias("id"), url.alias("url"))
    # WARC identifies payloads by SHA-1, but SHA-1 has known collisions, so deduplicate on SHA-256 instead.
    pages = pages.select(page.alias("page"), utf8("html")).withColumn(
        "sha256", sha2("utf8", 256)
    )
    originals = pages.filter(F.length("utf8") >= min_revisit_bytes).groupBy("sha256")
    originals = originals.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    pages = pages.join(materialize(originals), "sha256", "left")
    pages = pages.select("page", coalesce("original", "page"), "sha256", "utf8")

    def write_archive(rows):
        if first_row := next(rows, None):
            path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            yield path, _write_atomically(
                path,
                (
                    _encode_page_record(*row, warc_date)
                    for row in chain([first_row], rows)
                ),
            )

    return materialize(map_rows(pages, write_archive, "file string, records long"))


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all ``*.warc.gz`` files at or under ``path``. Each record must be a separate gzip member.

    Returns ``file``, the ``offset`` and ``length`` of the member, ``headers``, ``payload``, and the `HEADER_COLUMNS`.
    No index is needed: each task scans its byte range for the gzip magic bytes, validates candidates by decoding them,
    and reads the records that start in the range. Hidden files are included. A corrupt file fails the job, and a path
    with no archives returns an empty DataFrame.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"there are no archives at {path}")
    files = (
        list_files(spark, [path])
        .filter("endswith(uri, '.warc.gz') and size > 0")
        .select("uri", "size")
    )
    total_bytes = files.agg(F.sum("size")).first()[0] or 1
    split_bytes = split_bytes or max(
        MIN_SPLIT_BYTES,
        total_bytes // (estimate_task_count(spark, total_bytes) * SPLITS_PER_TASK),
    )

    def read_ranges(ranges):
        for uri, file_size, start, length in ranges:
            with open_for_reading(uri) as file:
                try:
                    for record in read_records_in_range(
                        file, file_size, start, start + length
                    ):
                        yield uri, record.offset, record.end - record.offset, record.headers, record.payload
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(f"{uri}: {error}") from error

    schema = "file string, offset long, length long, headers map<string, string>, payload binary"
    records = map_ranges(
        split_files(files, split_bytes), ["uri", "start"], read_ranges, schema
    )
    return records.withColumns(
        {name: col("headers")[header] for name, header in HEADER_COLUMNS.items()}
    )


def build_page_catalog(records: DataFrame) -> DataFrame:
    """Resolve each response and revisit record from `read_warc` to the size and digest of its payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1 of the bytes read), ``record_type``, and
    ``refers_to`` (a revisit's original page). Size, digest and ``refers_to`` are null for a revisit whose response is
    missing from ``records``.
    """
    pages = records.filter(col("record_type").isin("response", "revisit")).select(
        col("headers")["page-id"].try_cast("long").alias("page_id"),
        "record_type",
        coalesce("refers_to", "record_id").alias("response_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    pages = materialize(pages)
    response = F.max(struct("page_id", "payload_bytes", "sha1")).alias("response")
    responses = (
        pages.filter("record_type = 'response'").groupBy("response_id").agg(response)
    )
    return join_summary(pages, responses, ["response_id"], "left").select(
        "page_id",
        "response.payload_bytes",
        _hex_to_base32(col("response.sha1")).alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("response.page_id")).alias(
            "refers_to"
        ),
    )


def _encode_page_record(
    page: dict, original: dict, sha256: str, payload: bytes, warc_date: str
) -> bytes:
    is_revisit = page != original
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, sha256, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": page["id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, sha256, warc_date)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = warc_date
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _record_id(page: dict, sha256: str, warc_date: str) -> str:
    """Return a deterministic record id, so that a revisit can refer to a response that has not been written yet."""
    name = f"{page['id']} {warc_date} {sha256} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    """Return the page URL with invalid URI characters, such as line breaks, percent-encoded."""
    return quote(page["url"], safe="%:/?#[]@!$&'()*+,;=")


def _write_atomically(uri: str, members: Iterator[bytes]) -> int:
    storage, path = open_storage(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    count = 0
    with storage.open_output_stream(temp_path, buffer_size=BUFFER_BYTES) as file:
        for member in members:
            file.write(member)
            count += 1
    storage.move(temp_path, path)
    return count


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to base32. Each group of 10 hex digits maps to 8 base32 digits."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
