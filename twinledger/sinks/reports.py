"""Human-readable CSV reports, partitioned by market and day: ``bsp_code=XA/run_date=2024-02-16``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, to_csv, xxhash64

from twinledger.concurrency import run_concurrently
from twinledger.scope import MARKET_DAY, Scope
from twinledger.session import shuffle_partitions, task_rows
from twinledger.sinks.workspace import list_folder

# Preserve leading and trailing whitespace, since it is often the difference being reported.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_csv_line(columns: Sequence[str]) -> Column:
    """Serialize the columns as a single CSV line."""
    return to_csv(expr(f"struct({', '.join(columns)})"), CSV_OPTIONS)


@dataclass(frozen=True)
class ReportFolder:
    """Reports under ``path``, partitioned by the ``levels`` columns, with one report per partition.

    A write overwrites the partitions in ``due_df`` and leaves all others unchanged. A due partition
    with no rows gets an empty report, so that a clean rerun does not leave stale findings behind.
    Each report is one file, except that very large ones are split into files ordered by name.
    """

    path: str
    levels: tuple[str, ...] = MARKET_DAY

    def write(
        self, df: DataFrame, due_df: DataFrame, sort_by: Sequence[str], header: bool
    ) -> None:
        """Write ``df`` as CSV. It is evaluated more than once, so it should be checkpointed."""
        header_line = ",".join(name for name in df.columns if name not in self.levels)

        def write_non_empty() -> None:
            self._writer(self._sorted(df, sort_by)).options(**CSV_OPTIONS).csv(
                self.path, header=header
            )

        self._write_all(write_non_empty, df, due_df, header_line if header else None)

    def write_lines(
        self, df: DataFrame, due_df: DataFrame, sort_by: Sequence[str]
    ) -> None:
        """Write the preformatted CSV in the ``line`` column, for reports with differing schemas."""

        def write_non_empty() -> None:
            self._writer(self._sorted(df, sort_by).select(*self.levels, "line")).text(
                self.path
            )

        self._write_all(write_non_empty, df, due_df, None)

    def due_in(self, scope: Scope, active_df: DataFrame) -> DataFrame:
        """Return the in-scope markets and days that are in ``active_df``, explicitly requested or already reported."""
        spark = active_df.sparkSession
        due_df = active_df.select(*MARKET_DAY)
        requested = [
            (market, str(day))
            for market in scope.markets or ()
            for day in scope.days or ()
        ]
        if extra_partitions := requested + self._written(spark):
            due_df = due_df.union(
                spark.createDataFrame(extra_partitions, list(MARKET_DAY)).selectExpr(
                    "bsp_code", "date(run_date)"
                )
            )
        return due_df.filter(scope.covers()).distinct()

    def _written(self, spark: SparkSession) -> list[tuple[str, str]]:
        return [
            (
                unquote(market_dir.removeprefix("bsp_code=")),
                day_dir.removeprefix("run_date="),
            )
            for market_dir in list_folder(spark, self.path)
            if market_dir.startswith("bsp_code=")
            for day_dir in list_folder(spark, f"{self.path}/{market_dir}")
            if day_dir.startswith("run_date=")
        ]

    def _write_all(
        self,
        write_non_empty: Callable[[], None],
        df: DataFrame,
        due_df: DataFrame,
        header: str | None,
    ) -> None:
        """Write the non-empty and empty reports concurrently, which is safe because their partitions are disjoint."""
        run_concurrently(
            df.sparkSession,
            filled=write_non_empty,
            empty=lambda: self._write_empty(df, due_df, header),
        )

    def _write_empty(
        self, df: DataFrame, due_df: DataFrame, header: str | None
    ) -> None:
        """Write empty reports. A single null creates a file with no data line, and its column name is the header."""
        non_empty_df = df.select(*self.levels).distinct()
        empty_reports_df = self._by_report(
            due_df.select(*self.levels).join(
                non_empty_df, list(self.levels), "left_anti"
            )
        )
        null_col = lit(None).cast("string").alias(header or "line")
        self._writer(empty_reports_df.select("*", null_col)).csv(
            self.path, header=bool(header), sep="\t"
        )

    def _sorted(self, df: DataFrame, sort_by: Sequence[str]) -> DataFrame:
        """Sort each report in a single task, or range-partition the rows if any report exceeds the task row limit."""
        # The hash is a tiebreaker that makes the order deterministic and lets a skewed key span tasks.
        sort_cols = [*self.levels, *map(asc_nulls_last, sort_by), xxhash64(*df.columns)]
        row_count = df.count()
        max_rows = task_rows(df.sparkSession)
        if (
            row_count <= max_rows
            or df.groupBy(*self.levels)
            .count()
            .filter(col("count") > max_rows)
            .isEmpty()
        ):
            return self._by_report(df).sortWithinPartitions(*sort_cols)
        return df.repartitionByRange(
            row_count // max_rows + 1, *sort_cols
        ).sortWithinPartitions(*sort_cols)

    def _by_report(self, df: DataFrame) -> DataFrame:
        """Repartition by report. The explicit count prevents coalescing, since even small files are slow to create."""
        return df.repartition(shuffle_partitions(df.sparkSession), *self.levels)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.partitionBy(*self.levels)
        return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
