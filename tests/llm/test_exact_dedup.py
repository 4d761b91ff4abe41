"""Test streaming deduplication against reference SQL, across micro-batches, restarts and hash collisions."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests.helpers import unreadable
from tests.llm.made_up import (
    append_documents,
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    collect_multiset,
    run_reference_sql,
)
from twinledger.llm.exact_dedup import DuplicateIndex, drop_exact_duplicates
from twinledger.llm.queries import exact_duplicates
from twinledger.sinks.stored_table import StoredTable

DUPLICATE_ROWS = [
    (201, "a b c"),
    (200, "ab c"),
    (203, "a\tb\x0bc"),
    (None, "a b\nc"),
    (204, "a bc"),
    (205, "A b c"),
    (206, "é é"),
    (207, "éé  "),
    (208, generate_text(50, 90_000) + "\n"),
    *((300 + i, "very common") for i in range(400)),
]
ROWS = [*make_edge_case_rows(), *DUPLICATE_ROWS]


def reference_decisions(rows):
    groups, decisions = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for group in map(sorted, groups.values()):
        decisions.update(
            (doc_id, group[0][2], len(group), rank == 0)
            for rank, (*_, doc_id) in enumerate(group)
        )
    return decisions


def collect_decisions(index):
    return collect_multiset(
        index.decisions(), "doc_id", "keep_id", "group_size", "kept"
    )


def test_job_matches_reference_on_sample_data(spark, tiny):
    assert collect_multiset(exact_duplicates(spark, tiny)) == run_reference_sql(
        "exact_duplicates", tiny
    )


def test_deduplicates_new_files_against_state_after_crash_recovery(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    index = DuplicateIndex(
        session,
        append_documents(tmp_path, "0", ROWS[0::3]),
        f"{tmp_path}/state",
        files_per_batch=1,
    )
    index.catch_up()
    for part in (1, 2):
        append_documents(tmp_path, str(part), ROWS[part::3])
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        index.catch_up()
    index.catch_up()
    assert collect_multiset(index.decisions().drop("locator")) == run_reference_sql(
        "exact_duplicates", tmp_path
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(tmp_path, "state/index/progress/offsets/0").read_text()
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    rows = [*ROWS, *((1000 + i, f"text {i % 700}") for i in range(1000))]
    for part in range(3):
        index = DuplicateIndex(
            spark,
            append_documents(tmp_path, str(part), rows[part::3]),
            f"{tmp_path}/state",
            1,
        )
        index.catch_up()
    assert collect_multiset(index.decisions().drop("locator")) == run_reference_sql(
        "exact_duplicates", tmp_path
    )
    assert collect_decisions(index) == reference_decisions(rows)


def test_incremental_run_reads_only_new_files_and_files_with_first_occurrences(
    spark, tmp_path
):
    rows_by_file = {
        "first": [(5, "same")],
        "settled": [(1, "s ame"), (2, "two"), (3, "two")],
        "new": [(4, "same"), (6, "x")],
    }
    index = DuplicateIndex(spark, f"{tmp_path}/documents.parquet", f"{tmp_path}/state")
    for file_name in ("first", "settled"):
        append_documents(tmp_path, file_name, rows_by_file[file_name])
        index.catch_up()
    with unreadable([f"{index.docs_path}/settled"]):
        append_documents(tmp_path, "new", rows_by_file["new"])
        index.catch_up()
    with unreadable(Path(index.docs_path).iterdir()):
        assert collect_decisions(index) == reference_decisions(
            row for rows in rows_by_file.values() for row in rows
        )
    assert "Arrow" not in get_physical_plan(index.decisions())


def test_detects_overwritten_source_file_on_next_hash_match(spark, tmp_path):
    index = DuplicateIndex(
        spark,
        append_documents(tmp_path, "all", [(1, "same"), (2, "same")]),
        f"{tmp_path}/state",
    )
    index.catch_up()
    append_documents(tmp_path, "all", [(1, "else"), (2, "else")])
    append_documents(tmp_path, "more", [(3, "same")])
    with pytest.raises(Exception, match="has changed"):
        index.catch_up()


@pytest.mark.parametrize("stored", [False, True])
def test_keeps_one_row_per_text_and_preserves_columns(spark, tmp_path, stored):
    docs = create_documents_df(
        spark,
        [(2, "a b"), (1, "ab"), (3, "c"), (3, "c"), (None, "c"), (4, None), (5, "")],
    )
    if stored:
        docs.write.parquet(f"{tmp_path}/some docs")
        docs = spark.read.parquet(f"{tmp_path}/some docs")
    deduplicated_df = drop_exact_duplicates(docs)
    assert collect_multiset(deduplicated_df) == collect_multiset(
        create_documents_df(spark, [(2, "a b"), (3, "c"), (4, None)])
    )
    assert deduplicated_df.columns == docs.columns and set(docs.inputFiles()) <= set(
        deduplicated_df.inputFiles()
    )


def test_respects_filter_on_file_scan(spark, tmp_path):
    docs = spark.read.parquet(
        append_documents(tmp_path, "all", [(1, "a"), (2, "a"), (3, "a")])
    )
    assert collect_multiset(
        drop_exact_duplicates(docs.filter("doc_id > 1"))
    ) == Counter([(2, "a")])


def test_empty_input(spark, tmp_path):
    append_documents(tmp_path, "none", [])
    assert exact_duplicates(spark, str(tmp_path)).isEmpty()
