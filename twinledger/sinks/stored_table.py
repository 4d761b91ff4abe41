"""Versioned Parquet tables with atomic updates.

Every write is a regular Spark write to a new numbered folder, and is committed once Spark creates
the ``_SUCCESS`` marker. Nothing is overwritten, so failed writes are never visible and earlier
versions stay readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from twinledger.functions.sql import Expression
from twinledger.operators.lookup import join_summary
from twinledger.sinks.workspace import list_folder, exists, remove_temp_folder

FULL = "full"
UPSERT = "upsert"

# Compaction factor. Reads merge all upserts since the last full snapshot, so this many layers of one tier are compacted
# into one layer of the next. Each row is rewritten a logarithmic number of times, and the snapshot is never rewritten.
FOLD = 8

_LAYER_FOLDER_PATTERN = re.compile(rf"(\d+)-({FULL}|{UPSERT})(\d*)-\w+")


class _Layer(NamedTuple):
    number: int
    span: int  # number of upserts in the layer, ending at version `number`; 0 for a full snapshot
    path: str


class StoredTable:
    """A versioned table at ``path``. Upserts replace all rows with a matching ``key``; reads do not require a key.

    If ``history`` is set, the writer retains that many recent versions and deletes the folders it wrote itself that
    those versions no longer need. This keeps the folder count small for a continuously updated table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        history: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = tuple(key)
        self._history = history
        self._written: dict[str, tuple[int, StructType]] = {}

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        layers = self._layers()
        return layers[-1].number if layers else 0

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() > 0

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        self._add(rows.withColumn("_cleared", lit(False)), FULL)

    def upsert(self, rows: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Upsert ``rows`` by key and return them as read back from storage.

        Existing rows for the keys in ``cleared`` are also deleted, even if ``rows`` has no replacement for them.
        """
        if not self.key:
            raise ValueError(f"the table at {self.path} was opened without a key")
        changes_df = rows.withColumn("_cleared", lit(False))
        if cleared is not None:
            tombstones_df = cleared.select(*self.key, lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add(changes_df.withMetadata("_cleared", {"key": list(self.key)}), UPSERT)
        layers = self._layers()
        written_df = _drop_tombstones(self._load(layers[-1:]))
        while [layer.span for layer in layers[-FOLD:]] == [layers[-1].span] * FOLD:
            # Sorting by the non-key columns as well lets a skewed key span tasks.
            compacted_df = _get_latest_changes(self._load(layers[-FOLD:])).orderBy(
                *dict.fromkeys([*self.key, *rows.columns])
            )
            self._write(
                compacted_df,
                layers[-1].number,
                f"{UPSERT}{layers[-1].span * FOLD:010d}",
            )
            layers = self._layers()
        return written_df

    def read(self, version: int | None = None, where: Expression = "true") -> DataFrame:
        """Read the table as of ``version``, or the current version by default.

        ``where`` is a predicate on key columns. It is pushed down to every layer's scan to skip other keys' files.
        """
        layers = self._layers(version)
        if not layers:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        if version and layers[0].number + sum(layer.span for layer in layers) != min(
            version, self.version()
        ):
            raise FileNotFoundError(
                f"version {version} of the table at {self.path} has expired"
            )
        df = self._load(layers[:1]).filter(where)
        if layers[1:]:
            changes_df = self._load(layers[1:]).filter(where)
            changed_keys_df = changes_df.select(_key(changes_df)).distinct()
            unchanged_df = join_summary(
                df.select("*", _key(changes_df)), changed_keys_df, ["_key"], "left_anti"
            ).drop("_key")
            df = unchanged_df.unionByName(
                _get_latest_changes(changes_df) if layers[2:] else changes_df
            )
        return _drop_tombstones(df)

    def _layers(self, max_version: int | None = None) -> list[_Layer]:
        """Return the minimal set of committed layers that make up a version, oldest first."""
        layers = []
        for match in filter(
            None,
            map(
                _LAYER_FOLDER_PATTERN.fullmatch,
                reversed(list_folder(self.spark, self.path)),
            ),
        ):
            number = int(match[1])
            span = int(match[3] or match[2] == UPSERT)
            if (max_version is None or number <= max_version) and exists(
                self.spark, f"{self.path}/{match[0]}/_SUCCESS"
            ):
                layers.append(_Layer(number, span, f"{self.path}/{match[0]}"))
                max_version = number - span if span else 0
        return layers[::-1]

    def _load(self, layers: list[_Layer]) -> DataFrame:
        reader = self.spark.read
        if layers[-1].path in self._written:
            reader = reader.schema(self._written[layers[-1].path][1])
        return reader.parquet(*(layer.path for layer in layers))

    def _add(self, rows: DataFrame, kind: str) -> None:
        number = self.version() + 1
        self._write(
            rows.withColumn("_version", lit(number)),
            number,
            kind if number > 1 else FULL,
        )
        if self._history and number > self._history:
            self._expire(number - self._history + 1)

    def _expire(self, min_version: int) -> None:
        retained_paths = {layer.path for layer in self._layers(min_version)}
        for path, (number, _) in list(self._written.items()):
            if number <= min_version and path not in retained_paths:
                remove_temp_folder(self.spark, path)
                del self._written[path]

    def _write(self, rows: DataFrame, number: int, kind: str) -> None:
        path = f"{self.path}/{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self._written[path] = number, rows.schema


def _key(changes_df: DataFrame) -> Column:
    return struct(*changes_df.schema["_cleared"].metadata["key"]).alias(
        "_key"
    )  # struct equality is null-safe


def _get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the rows and tombstones from the latest upsert of each key."""
    keyed_df = changes_df.select("*", _key(changes_df))
    latest_versions_df = keyed_df.groupBy("_key").agg(
        F.max("_version").alias("_version")
    )
    return keyed_df.join(latest_versions_df, ["_key", "_version"], "left_semi").select(
        *changes_df.columns
    )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~col("_cleared")).drop("_cleared", "_version")


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored result."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
