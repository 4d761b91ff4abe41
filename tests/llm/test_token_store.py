"""Test token store round trips and the Parquet layout that selective reads depend on."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_rows,
    collect_multiset,
)
from twinledger.llm.queries import stored_token_ids
from twinledger.llm.token_store import (
    StoreLayout,
    read_token_range,
    read_token_store,
    write_token_store,
)
from twinledger.llm.tokenization import TOKEN_ID_DTYPE

ROWS = [
    *make_edge_case_rows(),
    *((100 + seed, generate_text(seed, 150)) for seed in range(400)),
]
ENCODINGS = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}


@pytest.fixture(scope="module", params=ENCODINGS)
def store(request, spark, word_bpe, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / request.param)
    layout = StoreLayout(
        request.param, row_group_bytes=32 << 10, page_bytes=8 << 10, page_rows=16
    )
    write_token_store(
        create_documents_df(spark, ROWS), path, word_bpe, 2, layout, shards=3
    )
    return path


def test_round_trip_in_id_order(spark, store, word_bpe, library_ids):
    stored_rows = read_token_store(spark, store).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in ROWS), key=lambda i: (i is None, i)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    assert Counter((row.doc_id, *row.token_ids) for row in stored_rows) == Counter(
        (doc_id, *library_ids(word_bpe, text), 2) for doc_id, text in ROWS
    )
    doc_ids_per_file = (
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(Path(store, "documents").glob("part-*"))
    )
    assert sum(doc_ids_per_file, []) == [row.doc_id for row in stored_rows]


def test_files_have_configured_encoding_row_groups_and_page_indexes(store):
    footers = [
        pq.read_metadata(file) for file in Path(store, "documents").glob("part-*")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(footers) == 3 and len(row_groups) > 6
    for row_group in row_groups:
        doc_id_column = row_group.column(0)
        token_column = row_group.column(4)
        assert doc_id_column.has_column_index and token_column.has_offset_index
        assert (
            row_group.num_rows < 16
            or ENCODINGS[Path(store).name] in token_column.encodings
        )


def test_metadata_query_prunes_token_ids_and_pushes_down_filter(spark, store):
    plan = get_physical_plan(
        read_token_store(spark, store).filter("doc_id = 5").select("start")
    )
    assert "token_ids" not in plan and "EqualTo(doc_id,5)" in plan


def test_reads_arbitrary_token_ranges(spark, store):
    stream = [
        token
        for row in read_token_store(spark, store).orderBy("start").collect()
        for token in row.token_ids
    ]
    end = len(stream)
    for start, stop in [
        (0, 1),
        (50, 9000),
        (9, 9),
        (end - 120_000, end - 5),
        (end - 3, end + 9),
        (end, end + 9),
    ]:
        rows = read_token_range(spark, store, start, stop).orderBy("start").collect()
        assert [token for row in rows for token in row.token_ids] == stream[start:stop]
        assert all(
            row.token_ids == stream[row.start : row.start + row.n_tokens] != []
            for row in rows
        )


def test_sample_documents_match_reference(spark, tiny, word_bpe, library_ids):
    expected, start = Counter(), 0
    for doc_id, text in sorted(read_rows(tiny, "documents", "doc_id", "text")):
        token_ids = np.array([*library_ids(word_bpe, text), 2], TOKEN_ID_DTYPE)
        expected[doc_id, start, len(token_ids), zlib.crc32(token_ids)] += 1
        start += len(token_ids)
    assert collect_multiset(stored_token_ids(spark, tiny)) == expected


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, word_bpe, tmp_path):
    write_token_store(create_documents_df(spark, []), str(tmp_path), word_bpe, 2)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(create_documents_df(spark, []), str(tmp_path), word_bpe, 2)
