"""Tests for listing, decoding and screening directory trees. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import os
import random
from itertools import zip_longest
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs
from pyspark import TaskContext

from tests.helpers import format_rows, make_hot_record, unreadable, write_tree
from twinledger.plans.files import trees
from twinledger.plans.files.trees import compare_screened_trees, screen_trees
from twinledger.plans.hot.differences import hot_field_diffs
from twinledger.plans.hot.report import HOT_REPORT
from twinledger.plans.imports.files import import_trees
from twinledger.plans.imports.tables import import_table
from twinledger.sinks.stored_table import StoredTable
from twinledger.sources import listing
from twinledger.sources.byte_ranges import map_ranges, split_files
from twinledger.sources.charsets import BYTE_ESCAPE_BASE, UTF8, Charset
from twinledger.sources.layouts import hot_layout
from twinledger.sources.line_store import LineStore
from twinledger.sources.storage import scan_folder
from twinledger.sources.tables import read_table
from twinledger.sources.text_files import Tree, list_trees, read_text_files


@pytest.mark.parametrize("folders_per_task", [1, 256])
def test_lists_all_files_without_collecting_to_driver(
    spark, tmp_path, monkeypatch, folders_per_task
):
    rng = random.Random(1)
    names = ["a", "_b", ".c", "d e%20", "é:f", "[g]*"]
    paths = {
        "/".join(rng.choices(names, k=rng.randint(1, 5))) + ".x": bytes(size)
        for size in range(80)
    }
    roots = [
        write_tree(tmp_path / "wide", paths),
        write_tree(tmp_path / "bare", {}),
        f"{tmp_path}/wide/{min(paths)}",
    ]
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", folders_per_task)
    with monkeypatch.context() as patch:
        for collect_method in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(spark.range(0)), collect_method, None)
        patch.setattr(listing, "open_storage", None)
        files_df = listing.list_files(spark, roots)
    expected = [
        (0, f"/{path}", f"file:{roots[0]}/{path}", len(content))
        for path, content in paths.items()
    ]
    single_file_row = 2, "", f"file:{roots[2]}", len(paths[min(paths)])
    assert sorted(map(tuple, files_df.collect())) == [
        *sorted(expected),
        single_file_row,
    ]


def list_relative_paths(root):
    return sorted(
        relative_path
        for _, _, relative_path, _ in listing._walk(
            iter([(0, f"file:{root}", "")]), further=1000
        )
    )


def test_follows_symlinks_unless_cyclic_or_broken(tmp_path):
    write_tree(tmp_path, {"tree/day/H": b"1", "archive/G": b"2"})
    links = {
        "tree/latest": "day",
        "tree/older": "../archive",
        "tree/copy": "day/H",
        "archive/tree": "../tree",
        "tree/day/here": ".",
        "tree/day/above": "../..",
        "tree/gone": "absent",
        "tree/itself": "itself",
    }
    for link, target in links.items():
        (tmp_path / link).symlink_to(target)
    assert list_relative_paths(tmp_path / "tree") == [
        "/copy",
        "/day/H",
        "/latest/H",
        "/older/G",
    ]


def test_file_names_with_different_bytes_do_not_collide(tmp_path):
    names = [b"\xc9", b"\xc8", "É".encode(), chr(BYTE_ESCAPE_BASE + 0xC9).encode()]
    paths = list_relative_paths(
        write_tree(tmp_path, {os.fsdecode(name): b"" for name in names})
    )
    assert len(set(paths)) == len(names) and "/É" in paths


def test_reads_files_with_non_utf8_names(spark, tmp_path, monkeypatch):
    paths = [
        b"Z\xfcrich/\xc9",
        b"Z\xfcrich/\xc8",
        b"Z\xfcrich/\xff/" + chr(BYTE_ESCAPE_BASE + 0xC9).encode(),
    ]
    root = write_tree(
        tmp_path, {os.fsdecode(path): path.hex().encode() for path in paths}
    )
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 1)
    lines = read_text_files(
        list_trees(spark, [Tree(root, "old", stands_for="")])
    ).collect()
    assert {UTF8.unmark(row.folder + row.file_name): row.line for row in lines} == {
        b"/" + path: path.hex() for path in paths
    }


@pytest.mark.parametrize("name", ["utf-8", "cp1252", "cp932", "cp037"])
@given(st.binary() | st.text().map(str.encode))
def test_byte_escaping_round_trips(name, data):
    assert Charset(name).unmark(Charset(name).mark(data)) == data


def test_scan_folder_is_consistent_across_filesystems(tmp_path):
    local_fs = fs.LocalFileSystem()
    root = write_tree(
        tmp_path, {"tree/_a": b"12", "tree/empty": b"", "tree/.day/b": b"3"}
    )
    expected = {".day": None, "_a": 2, "empty": 0}
    assert dict(scan_folder(local_fs, f"{root}/tree")) == expected
    assert dict(scan_folder(fs.SubTreeFileSystem(root, local_fs), "tree")) == expected


def test_skewed_file_sizes_are_balanced_across_tasks_by_bytes(spark):
    split_bytes = 128 << 20
    files_df = spark.range(5000).selectExpr(
        "id as name", f"if(id = 2500, 24L * {split_bytes}, 100) as size"
    )
    ranges_df = map_ranges(
        split_files(files_df, split_bytes),
        ["name", "start"],
        lambda ranges: (
            (TaskContext.get().partitionId(), length) for *_, length in ranges
        ),
        "task int, length long",
    )
    bytes_per_task = [
        length for _, length in ranges_df.groupBy("task").sum("length").collect()
    ]
    assert (
        sum(bytes_per_task) == 24 * split_bytes + 4999 * 100
        and max(bytes_per_task) < 4 * split_bytes
    )


@pytest.mark.parametrize("name", ["utf-8", "latin-1", "cp1252", "cp932", "cp037"])
@given(
    st.lists(
        st.one_of(
            st.binary(max_size=3),
            st.sampled_from([b"\x87\x90", chr(BYTE_ESCAPE_BASE + 200).encode()]),
        )
    )
)
def test_decoding_is_lossless(name, parts):
    charset, data = Charset(name), b"".join(parts)
    text = charset.decode_uniquely(data) or charset.mark(data)
    escape_to_byte = {
        chr(BYTE_ESCAPE_BASE + byte): bytes([byte]) for byte in range(256)
    }
    assert (
        b"".join(
            escape_to_byte.get(char) or char.encode(name)
            for char in text.encode().decode()
        )
        == data
    )


@pytest.mark.parametrize("name", ["utf-16", "utf-8-sig", "klingon"])
def test_rejects_charsets_without_single_byte_newline(name):
    with pytest.raises(ValueError):
        Charset(name)


@pytest.mark.parametrize("name", ["latin-1", "cp037"])
def test_lines_are_split_and_decoded_with_declared_charset(spark, tmp_path, name):
    lines = ["RENÉE", "", "RENÈE\x85\r", "end"]
    files_df = list_trees(
        spark, [Tree(write_tree(tmp_path, {"F": "\n".join(lines).encode(name)}), "old")]
    )
    lines_df = read_text_files(files_df, Charset(name), split_bytes=4).orderBy(
        "line_no"
    )
    assert [(row.line_no, row.line) for row in lines_df.collect()] == list(
        enumerate(lines, start=1)
    )


def test_undecodable_bytes_are_preserved_and_compared(spark, tiny, tmp_path):
    data_dir = f"{tmp_path}/data"
    header = make_hot_record("BFH01", (33, "?100"), (37, "XA")).encode()
    old, new = (header.replace(b"?", letter.encode("latin-1")) for letter in "ÉÈ")
    roots = write_tree(tmp_path / "old", {"H": b"\n" + old}), write_tree(
        tmp_path / "new", {"H": b"\n" + new}
    )
    import_table(read_table(spark, tiny, "layout_files"), data_dir, "layout_files")
    import_trees(spark, *roots, data_dir, "HOT")
    assert [row.field_name for row in hot_field_diffs(spark, data_dir).collect()] == [
        "TIME"
    ]
    undecodable_df = LineStore(spark, data_dir, "hot_lines").undecodable_lines()
    assert {
        row.side: (row.line_no, row.undecodable) for row in undecodable_df.collect()
    } == {"old": (2, old), "new": (2, new)}


def text_or_none(data):
    try:
        return data and data.decode()
    except UnicodeDecodeError:
        return None


def reference_screening(old, new):
    sizes = [None if content is None else len(content) for content in (old, new)]
    undecodable_counts = [
        (
            None
            if content is None
            else [*map(text_or_none, content.split(b"\n"))].count(None)
        )
        for content in (old, new)
    ]
    state = "old_only" if new is None else "new_only" if old is None else "identical"
    first_diff = (None,) * 3
    if None not in (old, new) and old != new:
        records = (
            [line.strip() for line in content.split(b"\n") if line.strip()]
            for content in (old, new)
        )
        diffs = [
            (record_no, *map(text_or_none, pair))
            for record_no, pair in enumerate(zip_longest(*records), 1)
            if pair[0] != pair[1]
        ]
        state, first_diff = (
            ("different", diffs[0]) if diffs else ("equivalent", first_diff)
        )
    return state, *sizes, *undecodable_counts, *first_diff


@pytest.mark.parametrize("stretch_bytes", [5, 1 << 20])
def test_screening_matches_whole_file_comparison(
    spark, tmp_path, monkeypatch, stretch_bytes
):
    monkeypatch.setattr(trees, "STRETCH_BYTES", stretch_bytes)
    rng = random.Random(2)
    fragments = [
        b"AB",
        b"C",
        b"\n",
        b"\n",
        b"\r\n",
        b" ",
        b"\n" * 7,
        b"\xc8",
        "é".encode(),
    ]
    old, new = {}, {}
    for number in range(300):
        parts = rng.choices(fragments, k=rng.randint(0, 14))
        old[f"{number}/_F"] = b"".join(parts)
        edit_index = rng.randint(0, len(parts))
        parts[edit_index : edit_index + rng.choice([0, 1, 9])] = rng.choice(
            [[], fragments[:1], fragments[5:7]]
        )
        new[f"{number}/_F"] = b"".join(parts)
    del old["0/_F"], new["1/_F"]
    screening_df = screen_trees(
        spark,
        write_tree(tmp_path / "o", old),
        write_tree(tmp_path / "n", new),
        str(tmp_path),
    )
    rows = screening_df.drop(
        "old_uri", "new_uri", "old_digest", "new_digest", "charset"
    ).collect()
    assert {row.path: tuple(row[1:]) for row in rows} == {
        f"/{path}": reference_screening(old.get(path), new.get(path))
        for path in old | new
    }
    assert len({row.state for row in rows}) == 5
    assert sorted(
        map(
            tuple,
            StoredTable(spark, f"{tmp_path}/tables/undecodable_lines").read().collect(),
        )
    ) == sorted(
        (side, f"/{path}", number, line)
        for side, files in (("old", old), ("new", new))
        for path, content in files.items()
        for number, line in enumerate(content.split(b"\n"), start=1)
        if text_or_none(line) is None
    )


def test_rerun_overwrites_screening_and_report_reads_only_differing_files(
    spark, tiny, tmp_path
):
    def write_hot_tree(side, **times):
        files = {
            f"{folder}/H": make_hot_record("BFH01", (33, time)).encode()
            for folder, time in times.items()
        }
        return write_tree(tmp_path / side, files)

    old_root = write_hot_tree(
        "old", same="0100", padded="0200", changed="0300", lost="0400"
    )
    assert (
        screen_trees(spark, old_root, write_hot_tree("new"), str(tmp_path))
        .where("state = 'old_only'")
        .count()
        == 4
    )
    screening_df = screen_trees(
        spark,
        old_root,
        write_hot_tree("new", same="0100", padded="0200 \r\n", changed="0301"),
        str(tmp_path),
    )
    with unreadable(Path(old_root, folder, "H") for folder in ("same", "padded")):
        report_df = compare_screened_trees(
            screening_df, HOT_REPORT, hot_layout(spark, tiny)
        )
        rows = format_rows(
            report_df.select(
                "path", "file_name", "field_name", "old_value", "new_value"
            )
        )
    assert rows == ["/changed/H|H|TIME|0300|0301", "/lost/H|H||Y|N"]
