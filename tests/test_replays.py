"""Tests for a second replay of the HOT files: fixed and new differences, and layout drift inference."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.helpers import (
    create_data_dir,
    make_line_rows,
    make_hot_record,
    run_sql,
    read_table_rows,
)
from twinledger.plans.hot.extent_votes import FORMS, compute_extent_votes
from twinledger.plans.hot.extents import (
    _count_matches,
    _compute_partition_votes,
    layout_drift_inference,
)
from twinledger.plans.hot.replays import replay_difference_delta
from twinledger.statements import load_statement

JOB_BY_FINDING_LEVEL = {
    "section": "hot_missing_sections",
    "record": "hot_extra_records",
    "field": "hot_field_diffs",
}


@pytest.fixture(scope="module")
def replays(tiny, tmp_path_factory):
    """Map each replay table to a data directory that exposes it as `hot_lines`, which the SQL statements read."""
    layouts = read_table_rows(tiny, "layout_files")
    return {
        name: create_data_dir(
            tmp_path_factory.mktemp(name),
            layout_files=layouts,
            hot_lines=read_table_rows(tiny, name),
        )
        for name in ("hot_lines", "hot_trial_lines")
    }


def query_reference_findings(data_dir):
    comments = defaultdict(list)
    for level, job_name in JOB_BY_FINDING_LEVEL.items():
        for row in run_sql(data_dir, load_statement(job_name)).to_pylist():
            section_key = row["file_name"], row["agent_code"], row["section_name"]
            comments[
                *section_key,
                level,
                row.get("record_key", ""),
                row.get("field_name", ""),
            ].append(row["comment"])
    paired_files = run_sql(
        data_dir,
        "select file_name from hot_lines group by all having count(distinct side) = 2",
    )
    return comments, set(paired_files["file_name"].to_pylist())


def test_identical_replays_report_only_persisting_differences(spark, messy):
    delta_df = replay_difference_delta(spark, messy, later="hot_lines")
    assert {row.status for row in delta_df.collect()} == {"persisting"}


def values_match(form, old, new):
    old, new = old.rstrip(" "), new.rstrip(" ")
    if form == "number":
        return all(re.fullmatch(" *-?[0-9]+", text) for text in (old, new)) and int(
            old
        ) == int(new)
    if form == "date":
        return (
            bool(re.fullmatch("[0-9]{6}", old)) and new == old[4:] + old[2:4] + old[:2]
        )
    return bool(old) and (old.lower() == new.lower() if form == "case" else old == new)


def count_votes_by_extent(pairs, last):
    votes = Counter()
    for _, form, bounds in compute_extent_votes(*zip(*pairs), {"F": slice(None)}):
        for min_start, max_start, min_end, max_end in zip(*bounds):
            starts, ends = range(min_start, max_start + 1), range(
                min_end, min(max_end, last) + 1
            )
            votes.update((form, start, end) for start in starts for end in ends)
    return votes


def test_extent_votes_match_brute_force():
    rng = random.Random(4)
    tokens = ["0", "00", "7", "-", " ", "  ", "Ab", "aB", "É", "é", "240216", "160224"]
    old_values, new_values = (
        ["".join(rng.choices(tokens, k=size)) for _ in range(600)] for size in (2, 7)
    )
    pairs = [(old[:6], new) for old, new in zip(old_values, new_values)]
    extents = [
        (form, start, end)
        for form in FORMS
        for end in range(31)
        for start in range(end)
    ]
    assert count_votes_by_extent(pairs, last=30) == Counter(
        (form, start, end)
        for old, new in pairs
        for form, start, end in extents
        if values_match(form, old, new[start:end])
    )


def test_votes_are_summed_across_small_batches():
    batch = pa.record_batch(
        {"source": ["s"], "record_key": ["K"], "old": ["Kab"], "new": ["K-ab-"]}
    )
    (votes,) = _compute_partition_votes(
        iter([batch] * 200), {("s", "K"): {"F": slice(1, 3)}}
    )
    assert sorted(zip(votes[3].to_pylist(), *votes[4:])) == [
        ("case", 2, 2, 4, 4, 200),
        ("text", 2, 2, 4, 4, 200),
    ]


def test_match_counts_equal_reference_for_every_form(spark):
    values = [
        "",
        "0",
        "-0",
        "000",
        "7",
        " 07",
        "-7",
        "-007",
        "70",
        "7-",
        "- 7",
        "Ab",
        "aB",
        "240216",
        "160224",
    ]
    cases = {f"{old}|{new}": (old, new) for old in values for new in values}
    rows = [("s", key, old, new, old != new) for key, (old, new) in cases.items()]
    pairs_df = spark.createDataFrame(
        rows,
        "source string, record_key string, old string, new string, changed boolean",
    )
    proposals_df = pairs_df.selectExpr(
        "source",
        "record_key",
        "1 position",
        "6 length",
        "1 new_position",
        "6 new_length",
    )
    counts = _count_matches(pairs_df, proposals_df, FORMS).collect()
    assert {row.record_key: [row[form] for form in FORMS] for row in counts} == {
        key: [values_match(form, old, new) for form in FORMS]
        for key, (old, new) in cases.items()
        if old
    }


def test_detects_each_type_of_layout_drift(spark, tiny, tmp_path):
    def generate_records(drifted, index):
        amount = f"{'-' if index % 2 else '0'}{index * 37:010d}"
        day = f"{index % 28 + 1:02d}"
        if drifted:
            yield make_hot_record(
                "BKP84",
                (14, f"{day}0224"),
                (36, f"{int(amount):13d}"),
                (200, f"CARD{index}"),
            )
            yield make_hot_record(
                "BAR65", (41, f"name{index}"), (119, "ADT"), (122, f"{day}JAN80")
            )
        else:
            yield make_hot_record(
                "BKP84",
                (14, f"2402{day}"),
                (36, amount),
                (47, f"CARD{index}"),
                (78, "INVOICE"),
            )
            yield make_hot_record(
                "BAR65", (41, f"NAME{index}"), (119, f"{day}JAN80"), (126, "ADT")
            )

    def make_lines(drifted):
        records_per_side = (
            [
                record
                for index in range(50)
                for record in generate_records(side_drifted, index)
            ]
            for side_drifted in (False, drifted)
        )
        return [
            row
            for side, records in zip(("old", "new"), records_per_side)
            for row in make_line_rows("H", side, records)
        ]

    layouts = read_table_rows(tiny, "layout_files")
    data_dir = create_data_dir(
        tmp_path,
        layout_files=layouts,
        hot_lines=make_lines(False),
        hot_trial_lines=make_lines(True),
    )
    drifted_fields = layout_drift_inference(spark, data_dir).filter("drifted").collect()
    assert {row.source for row in drifted_fields} == {"hot_trial_lines"}
    assert {
        row.field_name: (row.new_position, row.new_length, row.form, row.explained)
        for row in drifted_fields
    } == {
        "DAIS": (14, 6, "date", 50),
        "FPAM": (36, 13, "number", 50),
        "FPAC": (200, 19, "text", 50),
        "INVN": (None, None, "lost", 0),
        "PXNM": (41, 49, "case", 50),
        "DOBR": (122, 7, "text", 50),
        "PXTP": (119, 3, "text", 50),
    }


def assert_valid_proposals(rows, replays):
    pairs_sql = f"""
        with records as ({load_statement("hot_stripped_records")})
        select a.record_key, f.field_name, list([substr(o.record, f.start, f.width), n.record]) as pairs
        from ({load_statement("hot_align_sequential")}) a
        join records o on (o.file_name, o.side, o.line_no) = (a.file_name, 'old', old_line_no)
        join records n on (n.file_name, n.side, n.line_no) = (a.file_name, 'new', new_line_no)
        join ({load_statement("layout_elements")}) f on f.layout_name = 'hot' and f.record_key = a.record_key
        where element['output'] is distinct from 'N' and trim(substr(o.record, f.start, f.width), ' ') <> ''
        group by all"""
    pairs_by_field = {
        (source, row["record_key"], row["field_name"]): row["pairs"]
        for source, data_dir in replays.items()
        for row in run_sql(data_dir, pairs_sql).to_pylist()
    }
    assert {tuple(row[:3]): row.pairs for row in rows} == {
        field: len(field_pairs) for field, field_pairs in pairs_by_field.items()
    }
    assert not any(
        row.drifted for row in rows if row.source == "hot_lines" and row.pairs >= 100
    )
    extents = sorted(
        (*row[:2], row.new_position, row.new_length)
        for row in rows
        if row.form != "lost"
    )
    assert all(
        left[:2] != right[:2] or left[2] + left[3] <= right[2]
        for left, right in pairwise(extents)
    )
    for row in rows:
        field_pairs, start = pairs_by_field[tuple(row[:3])], (row.new_position or 1) - 1
        assert row.explained == sum(
            values_match(row.form, old, new[start:][: row.new_length or 0])
            for old, new in field_pairs
        )
        if row.pairs >= 100 and row.explained < 0.95 * row.pairs:
            votes = count_votes_by_extent(
                field_pairs, last=max(len(new) for _, new in field_pairs)
            )
            assert (
                max(votes.values(), default=0) <= row.explained + 0.05 * row.pairs
            ), row
