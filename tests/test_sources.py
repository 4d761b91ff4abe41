"""Tests for reading text files, layouts and source system tables."""

from __future__ import annotations

import pytest

from tests.helpers import create_data_dir, run_sql
from twinledger.functions.sql import literal
from twinledger.plans.files.layout_tables import layout_fields, layout_validation
from twinledger.sinks.stored_table import StoredTable
from twinledger.sources.layout_xml import LayoutError, parse_layout
from twinledger.sources.layouts import Layout, hot_layout
from twinledger.sources.systems import UNION_TABLES, SourceTables, System
from twinledger.sources.text_files import (
    Tree,
    ingest_records,
    list_trees,
    read_text_files,
)
from twinledger.statements import load_statement

LAYOUT_XML = """<?xml version="1.0" encoding="UTF-8"?>
<file type="hot" length="2" contentnameposition="12"><formats><format name="default"><contents>
  <content name="BKS24" checkcanx="1" elementname="TRNC" comment="it's ${void}"><elements>
    <element name="SQNR" position="4" length="8" output="N"/>
    <element name="TRNC" position="14" length="4" oldvalue="  " newvalue="" comment="a &amp; b" docnum="true"/>
  </elements></content>
</contents></format></formats></file>"""

# Synthetic edits that make the layout invalid, as (substring, replacement) pairs.
CORRUPTIONS = {
    "cut off": ("</file>", ""),
    "attribute lacking": (' position="4"', ""),
    "attribute unknown": (' output="N"', ' Output="N"'),
    "not an integer": ('length="8"', 'length="8.0"'),
    "integer too large": ('length="8"', 'length="2147483648"'),
    "not a boolean": ('docnum="true"', 'docnum="True"'),
    "level left out": ("elements>", "element>"),
    "single child twice": ("</formats>", "</formats><formats/>"),
    "no children": (
        "</contents>",
        '<content name="X"><elements/></content></contents>',
    ),
    "child of a leaf": ('output="N"/>', 'output="N"><element/></element>'),
    "stray text": ("<formats>", "<formats>text"),
    "blank in a leaf": ('output="N"/>', 'output="N"> </element>'),
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_malformed_layout_is_rejected(damage):
    with pytest.raises(LayoutError):
        parse_layout(LAYOUT_XML.replace(*CORRUPTIONS[damage]))


def test_invalid_layout_does_not_affect_other_layouts(spark, tmp_path):
    xml_by_name = {
        "good": LAYOUT_XML,
        "hot": LAYOUT_XML.replace(*CORRUPTIONS["cut off"]),
        "empty": "",
    }
    data_dir = create_data_dir(
        tmp_path,
        layout_files=[
            {"layout_name": n, "xml_text": x} for n, x in xml_by_name.items()
        ],
    )

    results = {
        row[0]: (*row[1:4], bool(row.problem))
        for row in layout_validation(spark, data_dir).collect()
    }
    invalid_result = (False, None, None, True)
    assert results == {
        "good": (True, 1, 2, False),
        "hot": invalid_result,
        "empty": invalid_result,
    }
    assert [
        tuple(row)
        for row in layout_fields(spark, data_dir).filter("compared").collect()
    ] == [
        (
            "good",
            "default",
            "BKS24",
            "TRNC",
            14,
            4,
            True,
            "  ",
            "",
            "a & b",
            None,
            "it's ${void}",
            None,
            "TRNC",
            False,
            False,
            True,
            False,
            True,
            False,
            False,
        )
    ]
    with pytest.raises(LayoutError, match="'hot' is invalid"):
        hot_layout(spark, data_dir)
    with pytest.raises(LayoutError, match="missing"):
        hot_layout(spark, data_dir, "absent")


def test_layout_fields_match_reference_sql(spark, tiny):
    reference_sql = f"select layout_name, record_key, field_name, start, width from ({load_statement('layout_elements')})"
    fields_df = layout_fields(spark, tiny).filter(
        "layout_name in ('hot', 'hot_next', 'csi')"
    )
    actual = fields_df.select(
        "layout_name", "record_key", "field_name", "position", "length"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        tuple(row.values()) for row in run_sql(tiny, reference_sql).to_pylist()
    )


def test_layout_expressions(spark):
    layout = Layout(parse_layout(LAYOUT_XML), "default")
    records = [("BKS24", "BKS0000000124CANX"), ("BKS24", "BKS😀"), ("ZZZ", "ZZZ")]
    records_df = spark.createDataFrame(records, ["record_key", "record"])
    result_df = records_df.select(
        layout.values(),
        layout.cancelled(),
        layout.type_text("record_comment"),
        layout.field("NONE"),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (["00000001", "CANX"], True, "it's ${void}", None),
        (["😀", ""], False, "it's ${void}", None),
        (None, False, None, None),
    ]


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "",
        "it's",
        "back\\slash\\n",
        "${spark.master}",
        "50\\%",
        "line\nbreak\v",
        "-- /* ;",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


@pytest.mark.parametrize("split_bytes", [257, 1 << 27])
def test_line_order_is_preserved_for_any_split_size(spark, tmp_path, split_bytes):
    long_file = [["", f"  récord {i % 7}\t", " \f", "x\ry"][i % 4] for i in range(600)]
    files = {
        ("old", "a/b", "long"): long_file,
        ("new", "c d", "long"): long_file[5:],
        ("new", "e", "a+b %41"): ["one"],
    }
    for (side, folder, name), lines in files.items():
        (tmp_path / side / folder).mkdir(parents=True)
        line_ending = "\r\n" if side == "old" else "\n"
        (tmp_path / side / folder / name).write_bytes(line_ending.join(lines).encode())

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    records_df = ingest_records(
        session, f"{tmp_path}/old", f"{tmp_path}/new", f"{tmp_path}/out"
    )
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, records_df.collect())) == sorted(
        (name, side, f"{tmp_path}/{side}/{folder}/", position, line.strip())
        for (side, folder, name), lines in files.items()
        for position, line in enumerate(lines, start=1)
        if line.strip()
    )


@pytest.mark.parametrize("split_bytes", [2, 1 << 27])
def test_reads_hidden_files_and_preserves_byte_order_marks(
    spark, tmp_path, split_bytes
):
    text_by_path = {
        "_day/F": "a",
        "ok/_F": "\ufeffBFH1\n",
        "ok/.F": "\ufeff\n\ufeff\ufeffx",
        "ok/F": "b\n\n",
        "ok/F.gz": "",
    }
    for path, text in text_by_path.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(text, encoding="utf-8")
    lines_df = read_text_files(
        list_trees(spark, [Tree(str(tmp_path), "new", stands_for="")]),
        split_bytes=split_bytes,
    )
    assert sorted(
        (row.folder + row.file_name, row.line_no, row.line)
        for row in lines_df.collect()
    ) == [
        ("/_day/F", 1, "a"),
        ("/ok/.F", 1, "\ufeff"),
        ("/ok/.F", 2, "\ufeff\ufeffx"),
        ("/ok/F", 1, "b"),
        ("/ok/F", 2, ""),
        ("/ok/F.gz", 1, ""),
        ("/ok/_F", 1, "\ufeffBFH1"),
    ]


def test_ingest_overwrites_table_and_requires_both_root_dirs(spark, tmp_path):
    for side in ("old", "new"):
        (tmp_path / side).mkdir()
    for text in ("first", "second"):
        (tmp_path / "new" / "file").write_text(text)
        ingest_records(spark, f"{tmp_path}/old", f"{tmp_path}/new", f"{tmp_path}/out")
    stored_df = StoredTable(spark, f"{tmp_path}/out/tables/settlement_records").read()
    assert [row.record for row in stored_df.collect()] == ["second"]
    with pytest.raises(FileNotFoundError, match="old files"):
        ingest_records(
            spark, f"{tmp_path}/absent", f"{tmp_path}/new", f"{tmp_path}/out"
        )


def test_source_tables_are_unioned_with_side_column(spark, tmp_path):
    spark.sql("select 7 as TRANS_SEQ, 1.5 as BAL_PAY, 'x' as UNUSED").write.orc(
        f"{tmp_path}/old/bsd_ticket"
    )
    spark.sql("select 8 as trans_seq, 'TKTT' as trnc").write.json(
        f"{tmp_path}/elsewhere"
    )
    old_system = System("orc", {"path": f"{tmp_path}/old/{{table}}"})
    new_system = System(
        "json", {}, table_options={"bsd_ticket": {"path": f"{tmp_path}/elsewhere"}}
    )
    tickets_df = (
        SourceTables(spark, old_system, new_system, "bsd_ticket")
        .whole()
        .select("side", "trans_seq", "bal_pay", "trnc")
    )
    assert sorted(map(tuple, tickets_df.collect())) == [
        ("new", 8, None, "TKTT"),
        ("old", 7, 1.5, None),
    ]


def test_union_tables_include_source_table_column(spark, tmp_path):
    for index, source_table in enumerate(UNION_TABLES["ref_setup"][1]):
        spark.sql(f"select {index} as PCA_SEQ").write.json(
            f"{tmp_path}/ref_{source_table}"
        )
    system = System("json", {"path": f"{tmp_path}/{{table}}"})
    union_df = (
        SourceTables(spark, system, system, "ref_setup")
        .whole()
        .select("pca_seq", "source_table")
    )
    assert sorted(map(tuple, union_df.collect())) == list(
        enumerate(UNION_TABLES["ref_setup"][1])
    )
