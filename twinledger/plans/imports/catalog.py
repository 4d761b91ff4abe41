"""Import the output catalog from daily deliveries and their corrections.

A delivery is a folder of ``*.parquet`` files containing catalog rows. If it has a ``delivery.json`` manifest such as
``{"day": "2024-02-16", "version": 2}``, it is a full snapshot of that day and replaces any lower version. Without a
manifest, its rows are appended, but only for days that no versioned delivery has covered.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, when

from twinledger.operators.increments import compute_changes
from twinledger.plans.files.catalog import LISTING_KEYS
from twinledger.plans.imports.tables import import_table
from twinledger.scope import Scope, parse_day
from twinledger.sinks.workspace import list_folder, exists, read_bytes
from twinledger.sources.journal import CATALOG, Journal
from twinledger.sources.roots import DEFAULT_ROOTS, Roots
from twinledger.sources.schemas import SCHEMAS
from twinledger.streaming.comparisons import (
    open_live_hot_tables,
    stream_hot_file_results,
)

DELIVERY_MANIFEST = "delivery.json"

_VERSION_KEY_PREFIX = "version of "


class Delivery(NamedTuple):
    """A delivery's ``folder``, plus the ``day`` and ``version`` from its manifest if it has one."""

    folder: str
    day: date | None = None
    version: int = 0

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Delivery:
        """Load the delivery in ``folder``. Raises ``FileNotFoundError`` if the folder does not exist."""
        if not exists(spark, folder):
            raise FileNotFoundError(f"there is no delivery at {folder}")
        if not exists(spark, f"{folder}/{DELIVERY_MANIFEST}"):
            return cls(folder)
        manifest = json.loads(read_bytes(spark, f"{folder}/{DELIVERY_MANIFEST}"))
        return cls(folder, parse_day(manifest["day"]), int(manifest["version"]))


def select_latest_deliveries(
    spark: SparkSession, deliveries: Sequence[Delivery], data_dir: str
) -> list[Delivery]:
    """Return each day's latest delivery if it is newer than the stored version, plus all unversioned deliveries."""
    stored_versions = _get_stored_versions(Journal(spark, data_dir, CATALOG))
    latest_by_day = {}
    for delivery in sorted(deliveries, key=lambda delivery: -delivery.version):
        if (
            delivery.day not in stored_versions
            or delivery.version > stored_versions[delivery.day]
        ):
            latest_by_day.setdefault(delivery.day, delivery)
    return [
        d
        for d in dict.fromkeys(deliveries)
        if not d.day or latest_by_day.get(d.day) == d
    ]


def get_delivery_scope(spark: SparkSession, deliveries: Sequence[Delivery]) -> Scope:
    """Return a scope covering every day in the deliveries' manifests or catalog rows."""
    create_dates = (
        _read_catalog_rows(spark, deliveries)
        .agg(collect_set(col("create_date").cast("date")))
        .first()[0]
    )
    return Scope(
        days=tuple(
            sorted(
                {
                    *create_dates,
                    *(delivery.day for delivery in deliveries if delivery.day),
                }
            )
        )
    )


def import_catalog(
    spark: SparkSession, deliveries: Sequence[Delivery], data_dir: str
) -> None:
    """Import the catalog rows of the deliveries returned by `select_latest_deliveries`.

    All days are replaced atomically together with their versions, and only changed rows are written. Raises
    ``ValueError`` if a versioned delivery contains a row created on a different day.
    """
    journal, deliveries = Journal(spark, data_dir, CATALOG), select_latest_deliveries(
        spark, deliveries, data_dir
    )
    if versioned := [delivery for delivery in deliveries if delivery.day]:
        df = reduce(
            DataFrame.union,
            (
                _read_catalog_rows(spark, [d]).withColumn("day", lit(d.day))
                for d in versioned
            ),
        )
        if (
            invalid_day := df.filter("not date(create_date) <=> day")
            .agg(F.min("day"))
            .first()[0]
        ):
            raise ValueError(
                f"the delivery for {invalid_day} holds rows that were not created on that day"
            )
        scope = Scope(days=tuple(delivery.day for delivery in versioned))
        df = _read_catalog_rows(spark, versioned)
        if journal.exists():
            df = compute_changes(
                journal.read(scope.has_day("day")).filter(scope.has_day("create_date")),
                df,
            )
        journal.append(
            df,
            {
                f"{_VERSION_KEY_PREFIX}{delivery.day}": delivery.version
                for delivery in versioned
            },
        )

    unversioned = [delivery for delivery in deliveries if not delivery.day]
    if unversioned or not journal.exists():
        is_versioned_day = Scope(days=tuple(_get_stored_versions(journal))).has_day(
            "create_date"
        )
        import_table(
            _read_catalog_rows(spark, unversioned).filter(
                ~is_versioned_day.eqNullSafe(True)
            ),
            data_dir,
            CATALOG,
        )


def apply_catalog_corrections(
    spark: SparkSession,
    folders: Sequence[str],
    data_dir: str,
    out_dir: str,
    roots: Roots = DEFAULT_ROOTS,
) -> tuple[int, int]:
    """Import the deliveries' catalog rows, then run `stream_hot_file_results` to process them.

    Returns the previous versions of the stream's output tables, for use with `get_listing_changes`. If the stream is
    already running, calling `import_catalog` is sufficient.
    """
    results_table, reports_table = open_live_hot_tables(spark, out_dir)
    previous_versions = results_table.version(), reports_table.version()
    import_catalog(spark, [Delivery.at(spark, folder) for folder in folders], data_dir)
    stream_hot_file_results(spark, data_dir, out_dir, roots=roots)
    return previous_versions


def get_listing_changes(
    spark: SparkSession, out_dir: str, since_versions: tuple[int, int]
) -> DataFrame:
    """Classify each HOT listing as 'kept', 'added' or 'withdrawn', and count its report rows before and after."""
    results_df, reports_df = (
        (table.read(version) if version else table.read().limit(0))
        .select(*LISTING_KEYS, lit(False).alias("after"))
        .union(table.read().select(*LISTING_KEYS, lit(True)))
        for table, version in zip(open_live_hot_tables(spark, out_dir), since_versions)
    )
    combined_df = results_df.withColumn("listed", lit(True)).union(
        reports_df.withColumn("listed", lit(False))
    )
    was_listed = expr("bool_or(listed and not after)")
    is_listed = expr("bool_or(listed and after)")
    return combined_df.groupBy(*LISTING_KEYS).agg(
        when(was_listed & is_listed, "kept")
        .when(is_listed, "added")
        .otherwise("withdrawn")
        .alias("action"),
        expr("count_if(not listed and not after) as rows_before"),
        expr("count_if(not listed and after) as rows_after"),
    )


def _read_catalog_rows(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> DataFrame:
    paths = (
        f"{delivery.folder}/{name}"
        for delivery in deliveries
        for name in list_folder(spark, delivery.folder)
    )
    return spark.read.schema(SCHEMAS[CATALOG]).parquet(
        *(path for path in paths if path.endswith(".parquet"))
    )


def _get_stored_versions(journal: Journal) -> dict[date, int]:
    markers = journal.marks()
    return {
        parse_day(key.removeprefix(_VERSION_KEY_PREFIX)): markers[key]
        for key in markers
        if key.startswith(_VERSION_KEY_PREFIX)
    }
