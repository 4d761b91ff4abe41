"""Tests for incremental imports from fake source systems, and for partition pruning in daily reports."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import append_rows, format_rows, stopping, unreadable
from twinledger import Scope
from twinledger.jobs import JOBS
from twinledger.operators import lookup
from twinledger.operators.lookup import build_pushdown_filter
from twinledger.plans.imports.tables import (
    DAILY_TABLES,
    import_from_systems,
    import_table,
)
from twinledger.sources import journal
from twinledger.sources.journal import LOADS, POSTINGS, TICKETS, Journal
from twinledger.sources.schemas import SCHEMAS
from twinledger.sources.systems import UNION_TABLES, SourceTables, System
from twinledger.sources.tables import read_table


class FakeSourceSystems:
    """Old and new source systems that export each batch as a Parquet file, with rows numbered in arrival order."""

    def __init__(self, root, like):
        self.root = root
        self.like = like
        self.numbers = count(1)
        self.systems = [
            System(
                "parquet", {"path": f"{root}/{side}/{{table}}"}, arrival_column="ROW_NO"
            )
            for side in ("old", "new")
        ]
        for table_name in DAILY_TABLES:
            self.add(table_name, [])

    def add(self, table_name, rows):
        schema = pq.ParquetDataset(f"{self.like}/{table_name}.parquet").schema.append(
            pa.field("row_no", pa.int64())
        )
        prefix, source_tables = UNION_TABLES.get(table_name, ("", (table_name,)))
        for side, source_table in (
            (side, source_table)
            for side in ("old", "new")
            for source_table in source_tables
        ):
            source_rows = (
                row
                for row in rows
                if (row["side"], row.get("source_table", table_name))
                == (side, source_table)
            )
            table = pa.Table.from_pylist(
                [{"row_no": next(self.numbers)} | row for row in source_rows], schema
            )
            (folder := Path(self.root, side, prefix + source_table)).mkdir(
                parents=True, exist_ok=True
            )
            pq.write_table(
                table.drop_columns("side"), folder / f"{uuid.uuid4().hex}.parquet"
            )


@pytest.fixture
def exports(tmp_path, messy):
    return FakeSourceSystems(tmp_path / "exports", messy)


def load(side, load_seq, day, file_name="F", status="COMPLETE", period="20240202"):
    file_fields = {
        "orig_filename": file_name,
        "file_type": "RET",
        "file_status": status,
        "bill_period": period,
    }
    return {
        "side": side,
        "inputfile_log_seq": load_seq,
        "start_datetime": datetime(2024, 2, day),
    } | file_fields


def make_ticket(side, seq):
    keys = {
        "bsp_code": "XA",
        "trnn": "1",
        "doc_num": "D",
        "trnc": "TKTT",
        "sequence": 1,
    }
    return {
        "side": side,
        "inputfile_log_seq": seq,
        "trans_seq": seq,
        "bal_pay": Decimal(seq),
    } | keys


def posting(airline, period="20240202"):
    keys = {
        "source_table": "settle_summary",
        "side": "old",
        "bsp_code": "XA",
        "bill_period": period,
    }
    return keys | {"air_code": airline, "billed_amount": Decimal(1)}


def read_airline_codes(spark, data_dir):
    return "".join(
        format_rows(read_table(spark, data_dir, POSTINGS).select("air_code"))
    )


def test_import_reads_only_new_rows_and_interrupted_run_commits_nothing(
    spark, exports, tmp_path
):
    data_dir = f"{tmp_path}/data"
    exports.add(POSTINGS, [posting("A"), posting("B")])
    import_from_systems(spark, *exports.systems, data_dir, [POSTINGS])
    exports.add(POSTINGS, [posting("A"), posting("C")])
    with stopping(journal, "publish_folder"):
        import_from_systems(spark, *exports.systems, data_dir, [POSTINGS])
    assert read_airline_codes(spark, data_dir) == "AB"

    increment = SourceTables(spark, *exports.systems, POSTINGS).after(
        Journal(spark, data_dir, POSTINGS).marks()
    )
    assert (
        increment.marks == {"old/sta_settle_summary": 4} and increment.rows.count() == 2
    )
    assert (
        "GreaterThan(row_no,2)"
        in increment.rows._jdf.queryExecution().executedPlan().toString()
    )
    import_from_systems(spark, *exports.systems, data_dir, [POSTINGS])
    assert read_airline_codes(spark, data_dir) == "AABC"

    exports.add(POSTINGS, [posting("D") | {"row_no": None}])
    with pytest.raises(ValueError, match="no arrival number"):
        import_from_systems(spark, *exports.systems, data_dir, [POSTINGS])


def test_postings_without_arrival_numbers_require_batch_id_or_full_period(
    spark, exports, tmp_path
):
    def import_postings(airline_codes, batch_id=None):
        import_table(
            spark.createDataFrame(map(posting, airline_codes), SCHEMAS[POSTINGS]),
            str(tmp_path),
            POSTINGS,
            batch_id,
        )
        return read_airline_codes(spark, str(tmp_path))

    assert import_postings("AB") == "AB"
    with pytest.raises(ValueError, match="import the period whole"):
        import_postings("AC")
    assert (
        import_postings("AC", "tuesday") == import_postings("AC", "tuesday") == "AABC"
    )
    assert import_postings("AABCD") == "AABCD"
    with pytest.raises(ValueError, match="a second time"):
        import_from_systems(spark, *exports.systems, str(tmp_path), [POSTINGS])


def test_daily_import_resumes_from_bulk_load_high_water_mark(spark, exports, tmp_path):
    bulk_rows = [make_ticket("old", 1), make_ticket("new", 1), make_ticket("new", 2)]
    append_rows(tmp_path, TICKETS, bulk_rows)
    exports.add(TICKETS, [*bulk_rows, make_ticket("old", 2), make_ticket("new", 3)])
    old_system, new_system = (
        replace(
            system,
            arrival_column={TICKETS: "trans_seq"},
            stored_up_to={TICKETS: high_water_mark},
        )
        for system, high_water_mark in zip(exports.systems, (1, 2))
    )
    for _ in range(2):
        import_from_systems(spark, old_system, new_system, str(tmp_path), [TICKETS])
    stored_df = read_table(spark, str(tmp_path), TICKETS).select("side", "trans_seq")
    assert format_rows(stored_df) == ["new|1", "new|2", "new|3", "old|1", "old|2"]


def test_single_day_scope_prunes_day_and_period_partitions(
    spark, tiny, exports, tmp_path
):
    data_dir = tmp_path / "data"
    scope = Scope.parse(["XA"], ["2024-02-20"])
    import_table(read_table(spark, tiny, "ref_setup"), str(data_dir), "ref_setup")
    period = JOBS["bill_period_grid"](spark, tiny, scope).first().bill_period
    required_loads = [
        load("old", 1, 1, period=period),
        load("new", 50, 20, period=period),
    ]
    other_loads = [
        load(side, seq, seq, f"F{seq}", period="0")
        for seq in (5, 9)
        for side in ("old", "new")
    ]
    exports.add(LOADS, required_loads + other_loads)
    exports.add(
        TICKETS,
        [
            make_ticket(row["side"], row["inputfile_log_seq"])
            for row in required_loads + other_loads
        ],
    )
    exports.add(
        POSTINGS,
        [posting("A", period), posting("B", "0"), posting("C", ""), posting("D", "é/")],
    )
    import_from_systems(spark, *exports.systems, str(data_dir))

    with unreadable(
        [
            *data_dir.rglob("day=2024-02-0[59]/part-*"),
            *data_dir.rglob("period=0/part-*"),
        ]
    ):
        assert format_rows(
            JOBS["balance_report"](spark, str(data_dir), scope=scope).select(
                "new_trans_seq"
            )
        ) == ["50"]
        billing_df = JOBS["billing_run"](spark, str(data_dir), scope=scope)
        assert sum(row.difference_rows for row in billing_df.collect()) == 1
    assert format_rows(
        read_table(spark, str(data_dir), POSTINGS).select("bill_period")
    ) == ["", "0", period, "é/"]


def test_reimported_load_is_upserted_and_keeps_its_tickets(spark, exports, tmp_path):
    def import_and_count_pairs(loads, tickets, day):
        exports.add(LOADS, loads)
        exports.add(TICKETS, tickets)
        import_from_systems(
            spark, *exports.systems, f"{tmp_path}/data", [LOADS, TICKETS]
        )
        return JOBS["ticket_pairs"](
            spark, f"{tmp_path}/data", Scope.parse(days=[f"2024-02-{day}"])
        ).count()

    assert (
        import_and_count_pairs(
            [load("new", 2, 16, status="LOADING")],
            [make_ticket("old", 1), make_ticket("new", 2)],
            16,
        )
        == 0
    )
    assert (
        import_and_count_pairs(
            [
                load("old", 1, 10),
                load("new", 2, 16, status="FAILED"),
                load("new", 2, 17),
            ],
            [],
            17,
        )
        == 1
    )
    assert format_rows(
        read_table(spark, f"{tmp_path}/data", LOADS).select("side", "file_status")
    ) == [
        "new|COMPLETE",
        "old|COMPLETE",
    ]


@pytest.mark.parametrize("listed_values", [4096, 100])
def test_pushdown_filter_skips_row_groups_between_distant_keys(
    spark, tmp_path, monkeypatch, listed_values
):
    monkeypatch.setattr(lookup, "MAX_LISTED_VALUES", listed_values)
    load_seqs = [*range(100_000), None]
    pq.write_table(
        pa.table({"side": ["old"] * len(load_seqs), "load": load_seqs}),
        tmp_path / "t",
        row_group_size=1000,
    )
    requested = [None, 7, *range(99_000, 100_000, 3)]
    keys_df = spark.createDataFrame(
        [("new", 50_000), *(("old", seq) for seq in requested)],
        "side string, load long",
    )
    filtered_df = spark.read.parquet(f"{tmp_path}/t").filter(
        build_pushdown_filter(keys_df, ["side", "load"])
    )
    actual = {row.load for row in filtered_df.collect()}
    assert (
        actual == set(requested)
        if listed_values > len(requested)
        else set(requested) < actual
    )
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2001
