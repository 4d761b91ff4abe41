"""Full and incremental reads of the two source systems' tables, from any Spark data source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import StructType

from twinledger.functions.sides import NEW, OLD
from twinledger.sources.schemas import SCHEMAS

# Input tables that are a union of several source tables, mapped to those tables' common prefix and their suffixes.
UNION_TABLES = {
    "sta_billing": (
        "sta_",
        (
            "settle_summary",
            "settle_detail",
            "remit_summary",
            "air_statis",
            "parti_summary",
        ),
    ),
    "ref_setup": (
        "ref_",
        ("billperiod", "parti_typ", "pca", "pca_fmt", "glbpca_fmt", "inputchannel"),
    ),
}

ARRIVAL = "arrival"


@dataclass(frozen=True)
class System:
    """Spark data source settings for one system's tables, with ``{table}`` as a placeholder for the table name.

    ``System("orc", {"path": "/exports/old/{table}"})`` reads exported files, and
    ``System("jdbc", {"url": ..., "dbtable": "legacy.{table}"})`` reads a database. ``table_options`` holds
    per-table overrides, such as the partition column and bounds for reading a large table in parallel.

    ``arrival_column`` is a sequence number that the system assigns on each insert or update, higher than that of any
    previously visible row. Give one column name, or one per table. Tables that have it can be read incrementally.
    ``stored_up_to`` sets the initial high-water mark for each table that was backfilled by other means.
    """

    source_format: str
    options: Mapping[str, str] = field(repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(
        default_factory=dict, repr=False
    )
    arrival_column: str | Mapping[str, str] = ""
    stored_up_to: Mapping[str, int] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a source table, exposing its ``arrival_column``, if present, as `ARRIVAL`."""
        options = {**self.options, **self.table_options.get(table, {})}
        resolved_options = {
            name: value.replace("{table}", table) for name, value in options.items()
        }
        df = spark.read.format(self.source_format).options(**resolved_options).load()
        arrival_col = (
            self.arrival_column
            if isinstance(self.arrival_column, str)
            else self.arrival_column.get(table, "")
        )
        has_arrival_col = arrival_col.lower() in map(str.lower, df.columns)
        return (
            df.withColumn(ARRIVAL, F.col(arrival_col))
            if has_arrival_col
            else df.drop(ARRIVAL)
        )


class IncrementalBatch(NamedTuple):
    """New rows with their `ARRIVAL` numbers, and the high-water mark of each source that has new rows."""

    rows: DataFrame
    marks: dict[str, int]


class SourceTables:
    """The source tables of an input table: from both systems if it has a ``side``, otherwise only the new system."""

    def __init__(self, spark: SparkSession, old: System, new: System, name: str):
        self._schema = SCHEMAS[name]
        systems = (
            {OLD: old, NEW: new}
            if "side" in StructType.fromDDL(self._schema).names
            else {NEW: new}
        )
        prefix, suffixes = UNION_TABLES.get(name, ("", (name,)))
        self._sources, self._first_marks = {}, {}
        for (side, system), suffix in product(systems.items(), suffixes):
            table = prefix + suffix
            lineage_cols = {"side": lit(side), "source_table": lit(suffix)}
            self._sources[f"{side}/{table}"] = system.read(spark, table).withColumns(
                lineage_cols
            )
            if table in system.stored_up_to:
                self._first_marks[f"{side}/{table}"] = system.stored_up_to[table]

    def were_copied(self) -> bool:
        """Check whether every source table has an initial high-water mark from a backfill."""
        return self._first_marks.keys() == self._sources.keys()

    def are_numbered(self) -> bool:
        """Check whether every source table has an `ARRIVAL` column."""
        return all(ARRIVAL in df.columns for df in self._sources.values())

    def whole(self) -> DataFrame:
        """Return the union of all rows from all source tables."""
        return _union_with_schema(self._sources.values(), self._schema)

    def after(self, high_water_marks: Mapping[str, int]) -> IncrementalBatch:
        """Read the rows above each source's high-water mark. The predicate is pushed down to the source.

        The result is bounded by the new high-water marks, even if the sources grow during the read.
        """
        arrival, high_water_marks = F.col(ARRIVAL), {
            **self._first_marks,
            **high_water_marks,
        }
        incremental_dfs = {
            source: (
                df.filter((arrival > high_water_marks[source]) | arrival.isNull())
                if source in high_water_marks
                else df
            )
            for source, df in self._sources.items()
        }
        tagged_dfs = (
            df.withColumn("source", lit(source))
            for source, df in incremental_dfs.items()
        )
        arrivals_by_source = _union_with_schema(
            tagged_dfs, f"source string, {ARRIVAL} long"
        ).groupBy("source")
        new_marks = {}
        for source, max_arrival, null_count in arrivals_by_source.agg(
            F.max(arrival), count_if(arrival.isNull())
        ).collect():
            if null_count:
                raise ValueError(
                    f"{null_count} rows of {source} have no arrival number, and would never be imported"
                )
            new_marks[source] = max_arrival
        bounded_dfs = (
            df.filter(arrival <= new_marks[name] if name in new_marks else "false")
            for name, df in incremental_dfs.items()
        )
        return IncrementalBatch(
            _union_with_schema(bounded_dfs, f"{self._schema}, {ARRIVAL} long"),
            new_marks,
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match a schema. Names match case-insensitively, and missing columns become null."""
    quoted_columns = {name.lower(): f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"cast({quoted_columns.get(col.name, 'null')} as {col.dataType.simpleString()}) as {col.name}"
            for col in schema
        )
    )


def _union_with_schema(dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return reduce(DataFrame.union, (conform_to_schema(df, struct_type) for df in dfs))
