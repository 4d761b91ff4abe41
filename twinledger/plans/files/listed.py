"""Resolve catalog outputs to the lines to compare, skipping unnecessary file reads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from twinledger.concurrency import run_concurrently
from twinledger.plans.files.catalog import each_copy, find_copies
from twinledger.plans.files.quarantine import ScreeningResult, screen
from twinledger.plans.files.records import HOT, LINE_TABLES
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.layouts import Layout
from twinledger.sources.line_store import FILE_KEY, LineStore, Selection
from twinledger.sources.roots import Roots


class ListedFiles(NamedTuple):
    """The files matched to a set of catalog outputs.

    Attributes:
        copies: The checkpointed output of `find_copies`.
        screening: Returns a screening result that covers at least these files.
        lines_of: Returns the lines to compare for any subset of ``copies``.
    """

    copies: DataFrame
    screening: Callable[[], ScreeningResult]
    lines_of: Callable[[DataFrame], DataFrame]


def find_listed_files(
    outputs: DataFrame,
    data_dir: str,
    output_group: str,
    layout: Layout,
    keys: Sequence[str],
    roots: Roots,
    folder_filter: Selection,
    measured: bool = False,
) -> ListedFiles:
    """Find the copies of ``outputs`` in the folders selected by ``folder_filter`` and pair them per ``keys`` group.

    Files that were screened at import time are not screened again. If their digests show that two copies are equal,
    they are not read at all.
    """
    store = LineStore(outputs.sparkSession, data_dir, LINE_TABLES[output_group])
    if not store.index.exists():
        return find_in_lines(
            outputs,
            store.read(folder_filter),
            output_group,
            layout,
            keys,
            roots,
            measured,
        )

    entries = checkpoint(folder_filter(store.index.read()))
    is_screened = col("rules") == layout.screening_rules
    screening = ScreeningResult(
        entries.filter(is_screened), store.rejects(entries.filter(is_screened))
    )
    if store.has_plain_lines() or not entries.filter(~is_screened).isEmpty():
        unscreened = folder_filter(
            store.with_plain_lines(store.imported_lines(entries.filter(~is_screened)))
        )
        newly_screened = screen(unscreened, output_group, layout, measured=measured)
        screening = ScreeningResult(
            *(
                df.union(stored.select(*df.columns))
                for df, stored in zip(newly_screened, screening)
            )
        )

    def read_lines(copies: DataFrame) -> DataFrame:
        entries_to_read = checkpoint(
            entries.join(
                each_copy(copies.filter("compared")), list(FILE_KEY), "left_semi"
            )
        )
        return folder_filter(
            store.with_plain_lines(store.lines_including(entries_to_read))
        )

    return ListedFiles(
        checkpoint(find_copies(outputs, screening.present, keys, roots)),
        lambda: screening,
        read_lines,
    )


def find_in_lines(
    outputs: DataFrame,
    lines: DataFrame,
    output_group: str,
    layout: Layout,
    keys: Sequence[str],
    roots: Roots,
    measured: bool = False,
) -> ListedFiles:
    """Find and pair copies like `find_listed_files`, for lines that have no index or stored screening result.

    Every HOT file counts as present, so unless ``measured`` is set, HOT files are paired without reading their text
    and are screened lazily.
    """
    get_screening = cache(
        partial(screen, lines, output_group, layout, measured=measured)
    )
    if output_group == HOT and not measured:
        present_files = (
            lines.groupBy(*FILE_KEY).count().selectExpr("*", "string(null) as digest")
        )
    else:
        outputs = run_concurrently(
            outputs.sparkSession,
            outputs=partial(checkpoint, outputs),
            screening=get_screening,
        )["outputs"]
        present_files = get_screening().present
    return ListedFiles(
        checkpoint(find_copies(outputs, present_files, keys, roots)),
        get_screening,
        lambda _: lines,
    )
