"""Window functions ordered by line number that scale to files of any size.

The structure of a fixed-width file depends on line order, and a plain window would put each file
into a single task. `transform_by_file` therefore counts the lines of each file first and runs the
same transformation in one of two modes:

* Files that fit in one task are shuffled once, by name. Every later window and aggregation within
  a file, or between its two sides, reuses that partitioning.
* Larger files are split into chunks by line number. One window runs within each chunk, and a
  second, over a single summary row per chunk, carries values across chunks. If the summaries
  do not fit in one task either, they are chunked recursively.

Transformations are independent of the mode: they evaluate window functions such as `latest` and
`tally` through the `LineOrder` they receive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, when, xxhash64

from twinledger.functions.sql import Expression, column
from twinledger.session import shuffle_partitions, task_rows
from twinledger.sinks.workspace import checkpoint

CHUNKS_PER_TASK = 8

# Approximate maximum number of lines in a task shared by small groups. A task buffers its lines once per window sort,
# and also needs headroom for one group at the full row limit.
SHARED_TASK_LINES = 100_000

# Maximum number of lines collected into one array.
BLOCK_LINES = 2048

# Up to this many large groups are selected with a pushdown filter; beyond that, a join is used.
MAX_LONG_GROUPS = 1000

# Up to this many small files are selected with a broadcast join, to avoid shuffling the lines of other files.
MAX_BROADCAST_GROUPS = 100_000

FIRST_NON_NULL_SQL = "min_by({0}, if({0} is null, null, line_no))"
LAST_NON_NULL_SQL = "max_by({0}, if({0} is null, null, line_no))"


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function defined by SQL templates so that it can be evaluated chunk by chunk."""

    value: Expression
    function: str  # applied over rows, then again over the chunk summaries
    summary: str  # aggregates the rows of one chunk
    combine: str | None = (
        None  # merges a chunk's local result with the carried value; None for a whole-group frame
    )
    own_row: bool = True
    direction: str = "asc"

    def over(
        self, name: str, group: Sequence[str], order_by: str, own_row: bool
    ) -> str:
        """Build SQL that applies the function to column ``name`` over its window frame, partitioned by ``group``."""
        window = f"partition by {', '.join(group)}"
        if self.combine:
            # Look ahead by reversing the sort order: only an expanding frame is evaluated in linear time.
            frame_end = "current row" if own_row else "1 preceding"
            window += f" order by {order_by} {self.direction} rows between unbounded preceding and {frame_end}"
        return f"{self.function.format(name)} over ({window})"


def first_non_null(name: str) -> Column:
    """Aggregate a column to its first non-null value in line order."""
    return expr(FIRST_NON_NULL_SQL.format(name))


def last_non_null(name: str) -> Column:
    """Aggregate a column to its last non-null value in line order."""
    return expr(LAST_NON_NULL_SQL.format(name))


def running_first(value: Expression) -> ChunkedWindowFunction:
    """Return the first non-null value up to and including the current line."""
    return ChunkedWindowFunction(
        value, "first({}, true)", FIRST_NON_NULL_SQL, "coalesce({1}, {0})"
    )


def latest(value: Expression) -> ChunkedWindowFunction:
    """Return the last non-null value up to and including the current line (forward fill)."""
    return ChunkedWindowFunction(
        value, "last({}, true)", LAST_NON_NULL_SQL, "coalesce({}, {})"
    )


def previous(value: Expression) -> ChunkedWindowFunction:
    """Return the last non-null value before the current line."""
    return replace(latest(value), own_row=False)


def upcoming(value: Expression) -> ChunkedWindowFunction:
    """Return the first non-null value at or after the current line (backward fill)."""
    return replace(latest(value), summary=FIRST_NON_NULL_SQL, direction="desc")


def tally(condition: Expression = "true") -> ChunkedWindowFunction:
    """Return the running count of lines that match a condition, including the current line."""
    return replace(group_count(condition), combine="coalesce({}, 0) + coalesce({}, 0)")


def count_following(condition: Expression) -> ChunkedWindowFunction:
    """Count the lines after the current one that match a condition. May be null instead of 0 on the last line."""
    return replace(tally(condition), own_row=False, direction="desc")


def group_count(condition: Expression = "true") -> ChunkedWindowFunction:
    """Count the lines in the whole group that match a condition."""
    return ChunkedWindowFunction(
        when(column(condition), 1).otherwise(0), "sum({})", "sum({})"
    )


def group_min(value: Expression) -> ChunkedWindowFunction:
    """Return the minimum value over the whole group."""
    return ChunkedWindowFunction(value, "min({})", "min({})")


def group_max(value: Expression) -> ChunkedWindowFunction:
    """Return the maximum value over the whole group."""
    return ChunkedWindowFunction(value, "max({})", "max({})")


Transform = Callable[[DataFrame, "LineOrder"], DataFrame]


@dataclass(frozen=True)
class LineOrder:
    """Evaluates window functions over rows ordered by ``line_no``. Grouping columns must not be null."""

    keys: tuple[str, ...]  # columns that identify a file, covering both of its sides
    limit: int  # maximum rows of one group per task
    placed_by: tuple[
        str, ...
    ] = ()  # partitioning columns whose groups are known to fit in one task, if any
    tasks: int = (
        1  # number of partitions for those groups, or for the chunks in chunked mode
    )
    span: float = math.inf  # upper bound on the difference between any two line numbers

    @property
    def chunked(self) -> bool:
        """Whether groups may be too large for one task."""
        return not self.placed_by

    def place(self, rows: DataFrame) -> DataFrame:
        """Repartition by group unless chunked. Spark skips the shuffle if the rows are already partitioned that way."""
        return rows if self.chunked else rows.repartition(self.tasks, *self.placed_by)

    def spread(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Repartition large join inputs, which Spark would otherwise coalesce into as few tasks as there are cores."""
        return (
            rows.repartition(self.tasks, *by)
            if self.tasks > _effective_parallelism(rows.sparkSession)
            else rows
        )

    def settle(self, rows: DataFrame) -> DataFrame:
        """Checkpoint an expensive input in chunked mode, where `scan` reads it twice."""
        return checkpoint(rows) if self.chunked else rows

    def scan(
        self,
        rows: DataFrame,
        subgroup_cols: Sequence[str],
        **window_fns: ChunkedWindowFunction,
    ) -> DataFrame:
        """Add a column for each window function, partitioned by file and ``subgroup_cols``."""
        group = [*self.keys, *subgroup_cols]
        rows = rows.withColumns(
            {name: column(fn.value) for name, fn in window_fns.items()}
        )
        if self.chunked:
            # Truncate the lineage; otherwise each further scan would double the size of the query plan.
            return checkpoint(self._scan_chunks(rows, group, window_fns))
        return self.place(rows).withColumns(
            {
                name: expr(fn.over(name, group, "line_no", fn.own_row))
                for name, fn in window_fns.items()
            }
        )

    def gather(self, rows: DataFrame, columns: Sequence[str], marker: str) -> DataFrame:
        """Collect the lines of each side into segments, so that later scans process far fewer rows.

        A segment starts at every line whose ``marker`` column is non-null, and wherever else is needed to
        bound its size. Each has its first ``line_no`` and ``items``: structs of line_no and ``columns``.
        """
        block_id = expr(f"line_no div {min(BLOCK_LINES, self.limit)}")
        items = expr(
            f"sort_array(collect_list(struct(line_no, {', '.join(columns)}))) as items"
        )
        boundaries = f"filter(sequence(0, size(items)), at -> at in (0, size(items)) or items[at].{marker} is not null)"
        segments = "transform(sequence(1, size(cuts) - 1), n -> slice(items, cuts[n - 1] + 1, cuts[n] - cuts[n - 1]))"
        # Group by a hash first: Spark sorts on a prefix of the first key, and file names tend to share a prefix.
        return (
            self.place(rows.select(*self.keys, "side", "line_no", *columns))
            .groupBy(
                xxhash64(*self.keys, "side", block_id), *self.keys, "side", block_id
            )
            .agg(items)
            .selectExpr("*", f"{boundaries} as cuts")
            .selectExpr(*self.keys, "side", f"explode({segments}) as items")
            .selectExpr("*", "items[0].line_no as line_no")
        )

    def without_items(
        self, segments: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply scans that do not use ``items``. If chunked, drop and rejoin it so that each scan avoids writing it."""
        if not self.chunked:
            return transform(segments)
        segments = checkpoint(segments)
        join_keys = [*self.keys, "side", "line_no"]
        return transform(segments.drop("items")).join(
            segments.select(*join_keys, "items"), join_keys
        )

    def divide(
        self,
        rows: DataFrame,
        subgroup_cols: Sequence[str],
        transform: Transform,
        lines: str = "1",
    ) -> DataFrame:
        """Apply a transformation that processes each ``subgroup_cols`` group of a file independently.

        Most subgroups of a large file are small, and from here on those are processed without chunking.
        ``lines`` is a SQL expression for the number of lines that a row represents.
        """
        if not self.chunked:
            return transform(rows, self)
        group = (*self.keys, *subgroup_cols)
        return self.route(
            rows,
            group,
            rows.groupBy(*group).agg(expr(f"sum({lines}) as count")),
            transform,
        )

    def route(
        self,
        rows: DataFrame,
        group: tuple[str, ...],
        sizes: DataFrame,
        transform: Transform,
    ) -> DataFrame:
        """Transform each group whole if its ``count`` in ``sizes`` fits in one task, and in chunks otherwise."""
        group_id = xxhash64(*group)
        # Collect one row per large group, preceded by a single null-keyed row that totals all the small groups.
        large_group_key = when(
            col("count") > self.limit, struct("file_name", group_id)
        ).alias("long_group")
        line_counts = dict(
            sizes.groupBy(large_group_key)
            .sum("count")
            .orderBy("long_group")
            .take(MAX_LONG_GROUPS + 2)
        )
        unchunked_order = replace(
            self,
            placed_by=group,
            tasks=self._tasks_for(line_counts.pop(None, 0), rows.sparkSession),
        )
        if not line_counts:
            return transform(rows, unchunked_order)
        if len(line_counts) <= MAX_LONG_GROUPS:
            file_names, group_ids = zip(*line_counts)
            is_large = col("file_name").isin(*file_names) & group_id.isin(*group_ids)
            small_df = rows.filter(~is_large)
            large_df = rows.filter(is_large)
            large_line_count = sum(line_counts.values())
        else:
            large_sizes = checkpoint(
                sizes.filter(col("count") > self.limit).select(*group, "count")
            )
            large_groups = large_sizes.drop("count")
            large_line_count = large_sizes.agg(F.sum("count")).first()[0]
            small_df = rows.join(large_groups, list(group), "left_anti")
            large_df = checkpoint(rows.join(large_groups, list(group), "left_semi"))
        chunked_order = replace(
            self, tasks=math.ceil(large_line_count / SHARED_TASK_LINES)
        )
        return transform(small_df, unchunked_order).unionByName(
            transform(large_df, chunked_order)
        )

    def _tasks_for(self, lines: int, spark: SparkSession) -> int:
        """Derive the task count from the line count. Lines compress so well that AQE would leave too few tasks."""
        return max(
            lines // min(self.limit, SHARED_TASK_LINES), _effective_parallelism(spark)
        )

    def measured(self, rows: DataFrame) -> LineOrder:
        """Return this order with `span` computed from the rows, usually saving each chunked scan a write and a count."""
        if not self.chunked or self.span < math.inf:
            return self
        min_line_no, max_line_no = rows.agg(F.min("line_no"), F.max("line_no")).first()
        return replace(self, span=(max_line_no or 0) - (min_line_no or 0))

    @property
    def _chunk_lines(self) -> int:
        return max(self.limit // CHUNKS_PER_TASK, 2)

    def _carry(
        self,
        summaries: DataFrame,
        group: list[str],
        window_fns: dict[str, ChunkedWindowFunction],
    ) -> DataFrame:
        """Replace each chunk's summaries with the values carried over from the other chunks of its group."""
        fits_in_task = self.span / self._chunk_lines + 2 <= self.limit
        if not fits_in_task:
            summaries = checkpoint(summaries)
            fits_in_task = (
                summaries.groupBy(*group)
                .count()
                .filter(col("count") > self.limit)
                .isEmpty()
            )
        if fits_in_task:
            return summaries.withColumns(
                {
                    name: expr(fn.over(name, group, "_chunk", own_row=False))
                    for name, fn in window_fns.items()
                }
            )
        exclusive_fns = {
            name: replace(fn, own_row=False) for name, fn in window_fns.items()
        }
        carried = self._scan_chunks(
            summaries.withColumnRenamed("_chunk", "line_no"), group, exclusive_fns
        )
        return carried.withColumnRenamed("line_no", "_chunk")

    def _scan_chunks(
        self,
        rows: DataFrame,
        group: list[str],
        window_fns: dict[str, ChunkedWindowFunction],
    ) -> DataFrame:
        rows = rows.selectExpr("*", f"line_no div {self._chunk_lines} as _chunk")
        chunk_keys = [*group, "_chunk"]
        summaries = rows.groupBy(*chunk_keys).agg(
            *(
                expr(f"{fn.summary.format(name)} as {name}")
                for name, fn in window_fns.items()
            )
        )
        carried = self._carry(summaries, group, window_fns).select(
            *chunk_keys, struct(*window_fns).alias("_carried")
        )

        def build_result_col(name: str, fn: ChunkedWindowFunction) -> Column:
            if not fn.combine:
                return expr(f"_carried.{name}")
            return expr(
                fn.combine.format(
                    fn.over(name, chunk_keys, "line_no", fn.own_row), f"_carried.{name}"
                )
            )

        # The windows need the rows shuffled and sorted by chunk anyway, so a sort-merge join adds no cost.
        return (
            self.spread(rows, chunk_keys)
            .hint("merge")
            .join(self.spread(carried, chunk_keys), chunk_keys)
            .withColumns(
                {name: build_result_col(name, fn) for name, fn in window_fns.items()}
            )
            .drop("_chunk", "_carried")
        )


def _effective_parallelism(spark: SparkSession) -> int:
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def transform_by_file(
    lines: DataFrame, transform: Transform, task_lines: float = math.inf
) -> DataFrame:
    """Apply a transformation that processes each file, including both of its sides, independently.

    The lines of each file are counted eagerly to choose the execution mode. A transformation with high memory use
    per line can set ``task_lines`` to the size above which a file or section no longer fits in one task.
    """
    order = LineOrder(("file_name",), min(task_rows(lines.sparkSession), task_lines))
    sizes = lines.groupBy("file_name").count()
    return order.route(
        lines,
        order.keys,
        sizes,
        lambda rows, sub_order: transform(rows, sub_order.measured(rows)),
    )


def transform_selected_files(
    lines: DataFrame,
    files: DataFrame,
    transform: Transform,
    keys: Sequence[str] = ("file_name",),
    narrow: Callable[[DataFrame], DataFrame] = lambda files: files,
    task_lines: float = math.inf,
) -> DataFrame:
    """Like `transform_by_file`, but for each row of ``files``, which is joined to the lines on ``file_name``.

    ``files`` must be checkpointed, unique on ``keys``, and have the line ``count`` of each file name. For files that
    do not fit in one task, ``narrow`` may add further columns of ``lines``, which become additional join keys.
    """

    def join_and_transform(selected_files: DataFrame, order: LineOrder) -> DataFrame:
        # Shuffling by file name suits small files, but would put a large file into a single task.
        if not order.chunked:
            if selected_files.count() <= MAX_BROADCAST_GROUPS:
                return transform(
                    lines.join(broadcast(selected_files), "file_name"), order
                )
            # A shuffle hash join on the partitioning that is needed anyway avoids both a second shuffle and a sort.
            # Spark will not run the join with fewer tasks than the configured shuffle partitions.
            order = replace(
                order, tasks=max(order.tasks, shuffle_partitions(lines.sparkSession))
            )
            return transform(
                order.place(lines).join(
                    order.place(selected_files).hint("shuffle_hash"), "file_name"
                ),
                order,
            )
        selected_files = narrow(selected_files)
        join_keys = [name for name in selected_files.columns if name in lines.columns]
        if selected_files.count() <= MAX_LONG_GROUPS:
            rows = lines.join(broadcast(selected_files), join_keys)
        else:
            rows = checkpoint(lines.join(selected_files, join_keys))
        return transform(rows, order.measured(rows))

    limit = min(task_rows(lines.sparkSession), task_lines)
    return LineOrder(tuple(keys), limit).route(
        files, ("file_name",), files, join_and_transform
    )
