"""Incrementally updated input tables, stored as a base ``<table>.parquet`` plus one changelog folder per import.

A change is a row with a ``weight`` of 1, which inserts it, or -1, which retracts one copy of it. The changelog is
append-only, so a stream that reads the files sees corrections as well as new rows. Changes are partitioned by day or
period, and a retraction goes to the same partition as the original row, so each partition can be read independently.

Each import is written to a staging folder and renamed into place together with its high-water marks, which record how
far the sources have been read. As with a streaming checkpoint, this requires atomic renames and a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from twinledger.operators.increments import WEIGHT, net_changes
from twinledger.sinks.workspace import (
    list_folder,
    exists,
    publish_folder,
    read_bytes,
    write_bytes,
)
from twinledger.sources.schemas import SCHEMAS

MANIFEST = "_import.json"

_PARTITION_TYPES = {"day": "date", "period": "string"}
# Periods that are not safe to use as folder names go to the null partition.
_PERIOD_SQL = r"if(bill_period rlike '\\A[0-9A-Z-]{1,32}\\z', bill_period, null)"


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition columns as SQL expressions (``parts``), and sort columns in append order (``order``).

    If the table has a ``key``, a row replaces the previous row with that key. Otherwise, every row is kept.
    """

    parts: Mapping[str, str]
    order: tuple[str, ...]
    key: tuple[str, ...] = ()


CATALOG = "opr_report_log"
LOADS = "opr_inputfile_log"
TICKETS = "bsd_ticket"
POSTINGS = "sta_billing"
LOAD_KEY = ("side", "inputfile_log_seq")

PARTITION_SPECS = {
    CATALOG: PartitionSpec({"day": "date(create_date)"}, ("create_date",)),
    LOADS: PartitionSpec(
        {"period": _PERIOD_SQL, "day": "date(start_datetime)"}, LOAD_KEY, key=LOAD_KEY
    ),
    # Ticket rows have no load date, so the import looks it up.
    TICKETS: PartitionSpec({"day": "date(null)"}, LOAD_KEY),
    POSTINGS: PartitionSpec(
        {"period": _PERIOD_SQL}, ("source_table", "side", "bsp_code", "bill_period")
    ),
    "opr_job": PartitionSpec(
        {"day": "date(expected_starttime)"}, ("job_seq",), key=("job_seq",)
    ),
    "opr_status_change": PartitionSpec({"day": "date(received_at)"}, ("change_seq",)),
}


class Journal:
    """A changelog-backed table in ``data_dir``. ``name`` must be a key of `PARTITION_SPECS`."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._spark = spark
        self._stem = f"{data_dir}/{name}"
        self._schema = SCHEMAS[name]
        self.filing = PARTITION_SPECS[name]

    def exists(self) -> bool:
        """Return whether the table has been initialized, even if it is empty."""
        return bool(self._manifest()["number"]) or exists(
            self._spark, f"{self._stem}.parquet"
        )

    def marks(self) -> dict[str, int]:
        """Return the latest value of each high-water mark set by an import."""
        return self._manifest()["marks"]

    def read(self, parts: Column | None = None) -> DataFrame:
        """Read the current state of the table.

        ``parts`` is a predicate on ``day`` or ``period`` used for partition pruning. Rows whose partition is unknown
        are still returned, so callers must also filter on their own columns.
        """
        manifest = self._manifest()
        if not manifest["number"]:
            return self._plain()
        changes_df = self._changes(parts)
        return (
            net_changes(changes_df).filter(f"{WEIGHT} > 0")
            if manifest["removals"]
            else changes_df
        ).drop(WEIGHT)

    def removed(self) -> DataFrame | None:
        """Return all rows that have ever been retracted, or ``None`` if there are none."""
        return (
            self._changes(None).filter(f"{WEIGHT} < 0").drop(WEIGHT)
            if self._manifest()["removals"]
            else None
        )

    def append(self, changes_df: DataFrame, marks: Mapping[str, int]) -> None:
        """Atomically append an import. Missing partition columns are derived, and ``weight`` defaults to 1."""
        defaults = {**self.filing.parts, WEIGHT: "1"}
        input_cols = changes_df.columns
        changes_df = changes_df.withColumns(
            {
                name: F.expr(defaults[name])
                for name in defaults
                if name not in input_cols
            }
        )
        partition_cols = list(self.filing.parts)
        staging_path = f"{self._stem}.staging/{uuid.uuid4().hex}"
        sorted_df = changes_df.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, *self.filing.order
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(staging_path)

        manifest = self._manifest()
        manifest["number"] += 1
        manifest["marks"] |= marks
        if WEIGHT in input_cols and not manifest["removals"]:
            manifest["removals"] = (
                not self._imported(staging_path).filter(f"{WEIGHT} < 0").isEmpty()
            )
        write_bytes(
            self._spark, f"{staging_path}/{MANIFEST}", json.dumps(manifest).encode()
        )
        publish_folder(
            self._spark,
            staging_path,
            f"{self._stem}.imports/import={manifest['number']:010d}",
        )

    def _manifest(self) -> dict:
        folder = f"{self._stem}.imports"
        imports = [
            name
            for name in list_folder(self._spark, folder)
            if name.startswith("import=")
        ]
        if not imports:
            return {"number": 0, "marks": {}, "removals": False}
        return json.loads(read_bytes(self._spark, f"{folder}/{imports[-1]}/{MANIFEST}"))

    def _changes(self, parts: Column | None) -> DataFrame:
        changes_df = self._imported(f"{self._stem}.imports").drop("import")
        if exists(self._spark, f"{self._stem}.parquet"):
            partition_exprs = (
                f"{expr} as {name}" for name, expr in self.filing.parts.items()
            )
            changes_df = changes_df.unionByName(
                self._plain().selectExpr("*", f"1 as {WEIGHT}", *partition_exprs)
            )
        if parts is not None:
            changes_df = changes_df.filter(coalesce(parts, lit(True)))
        return changes_df.drop(*self.filing.parts)

    def _imported(self, folder: str) -> DataFrame:
        partition_schema = ", ".join(
            f"{name} {_PARTITION_TYPES[name]}" for name in self.filing.parts
        )
        return self._spark.read.schema(
            f"{self._schema}, {WEIGHT} int, {partition_schema}"
        ).parquet(folder)

    def _plain(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(f"{self._stem}.parquet")
