"""Test WARC round trips with synthetic pages, and archive splits at arbitrary byte offsets."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from tests.helpers import write_tree
from tests.llm.made_up import (
    create_documents_df,
    generate_text,
    read_rows,
    collect_multiset,
)
from twinledger.llm.queries import archived_pages
from twinledger.llm.warc import build_page_catalog, read_warc, write_warc
from twinledger.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)

PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://b.example/é x\r\nWARC-Type: forged", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://d.example/", "a\r\n\r\nWARC/1.1\r\n\r\n\x00😀"),
    (4, "http://d.example/", "a\r\n\r\nWARC/1.1\r\n\r\n\x00😀"),
    (5, "http://long.example/", generate_text(5, 200_000)),
    *(
        (10 + i, f"http://many.example/{i}", generate_text(i % 40, 300))
        for i in range(100)
    ),
]


def create_pages_df(spark, rows):
    return create_documents_df(spark, rows, "page_id long, url string, html string")


def expected_catalog(rows, min_revisit_bytes=0):
    catalog = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, text in rows
            if (text or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("response", None)
            if page_id == canonical_id or len(payload) < min_revisit_bytes
            else ("revisit", canonical_id)
        )
        catalog[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    return catalog


def build_archive(blocks, level):
    return b"".join(
        encode_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_in_ranges(data, split_size):
    splits = (
        (start, min(len(data), start + split_size))
        for start in range(0, len(data), split_size)
    )
    return [
        record.block
        for split in splits
        for record in read_records_in_range(io.BytesIO(data), len(data), *split)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 50, 10_000])
def test_splits_yield_each_record_once_and_skip_nested_records(size):
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        build_archive([b"nested", b"records"], 6),
        gzip.compress(b"no record"),
        b"last",
    ]
    assert read_in_ranges(build_archive(blocks, level=0), size) == blocks


def test_large_nested_archive_is_not_treated_as_record_boundary():
    blocks = [
        b"first",
        build_archive([random.Random(seed).randbytes(3000) for seed in range(80)], 6),
        b"last",
    ]
    assert read_in_ranges(build_archive(blocks, level=0), 30_000) == blocks


@pytest.mark.parametrize("size", [700, 40_000, 1 << 20])
@pytest.mark.parametrize("place", [0, 100, 90_000, -5])
def test_corrupt_archive_raises(size, place):
    # Simulate corruption by inverting one byte.
    data = bytearray(
        build_archive([random.Random(seed).randbytes(3000) for seed in range(60)], 6)
    )
    data[place] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(bytes(data), size)


@pytest.mark.parametrize(("split_bytes", "min_revisit_bytes"), [(None, 0), (5000, 12)])
def test_round_trip(spark, tmp_path, split_bytes, min_revisit_bytes):
    output_dir = tmp_path / "my archives"
    files = write_warc(
        create_pages_df(spark, PAGES), str(output_dir), min_revisit_bytes
    ).collect()
    assert sum(row.records for row in files) == len(PAGES) and len(files) == len(
        list(output_dir.iterdir())
    )
    records_df = read_warc(spark, str(output_dir), split_bytes)
    assert collect_multiset(build_page_catalog(records_df)) == expected_catalog(
        PAGES, min_revisit_bytes
    )
    assert {
        row.payload for row in records_df.filter("record_type = 'revisit'").collect()
    } == {b""}
    assert b"\nWARC-Type: forged" not in b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, PAGES), str(output_dir))


def test_reads_third_party_archives_and_rejects_truncated_ones(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n  line\r\nCONTENT-LENGTH: 4\r\n\r\nbody\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(record) * 2)
    records_df = read_warc(spark, str(tmp_path), 9).selectExpr(
        "record_type", "headers['x-note']", "payload"
    )
    assert collect_multiset(records_df) == {("warcinfo", "folded line", b"body"): 2}
    (tmp_path / "short.warc.gz").write_bytes(gzip.compress(record)[:-3])
    with pytest.raises(Exception, match="short.warc.gz.*cut off"):
        read_warc(spark, str(tmp_path)).collect()


def test_reads_archives_with_underscore_or_dot_prefix(spark, tmp_path):
    names = ["a.warc.gz", "_b.warc.gz", ".c.warc.gz", "_day/d.warc.gz"]
    record = gzip.compress(b"WARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    input_dir = write_tree(
        tmp_path, {"notes.txt": b"no archive", **dict.fromkeys(names, record)}
    )
    assert collect_multiset(read_warc(spark, input_dir), "file") == Counter(
        (f"file:{input_dir}/{name}",) for name in names
    )
    assert read_warc(spark, f"{input_dir}/_b.warc.gz").count() == 1


def test_sample_pages_match_reference(spark, tiny):
    assert collect_multiset(archived_pages(spark, tiny)) == expected_catalog(
        read_rows(tiny, "pages", "page_id", "url", "html")
    )


def test_empty_input(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), f"{tmp_path}/none").isEmpty()
    assert build_page_catalog(read_warc(spark, f"{tmp_path}/none")).isEmpty()
