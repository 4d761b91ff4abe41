"""Persistent timers that fire on clock time, even when a stream is idle, and survive restarts."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from twinledger.functions.time import timestamp_ntz_literal
from twinledger.operators.lookup import build_pushdown_filter, join_summary
from twinledger.sinks.stored_table import StoredTable


def make_offset_clock(start_time: datetime) -> Callable[[], datetime]:
    """Return a clock that starts at ``start_time`` and advances in real time."""
    monotonic_start = time.monotonic()
    return lambda: start_time + timedelta(seconds=time.monotonic() - monotonic_start)


class Timers:
    """Moves each row from ``pending`` to ``fired``, which has the same key, once the time in column ``at`` is reached.

    Upserting a pending row resets its timer. Polling reads no table data until a timer is due or one is set.
    """

    def __init__(self, pending: StoredTable, fired: StoredTable, at: str):
        self._pending = pending
        self._fired = fired
        self._at = at
        self._seen_version, self._next = 0, None

    def not_fired(self, rows: DataFrame, locator: str) -> DataFrame:
        """Return the rows whose key has not fired yet. The ``locator`` column prunes the scan of fired keys."""
        if not self._fired.exists():
            return rows
        return join_summary(
            rows,
            self._fired.read(where=build_pushdown_filter(rows, [locator])),
            self._fired.key,
            "left_anti",
        )

    def fire(self, now: datetime) -> None:
        """Fire all due timers. If interrupted between the two writes, a retry upserts the same rows again."""
        if self._seen_version == self._pending.version() and (
            self._next is None or now < self._next
        ):
            return
        pending = self._pending.read()
        is_due = col(self._at) <= timestamp_ntz_literal(now)
        due_count, next_due_at = pending.agg(
            count_if(is_due), F.min(when(~is_due, col(self._at)))
        ).first()
        if due_count or not self._fired.exists():
            self._fired.upsert(pending.filter(is_due))
            self._pending.replace(pending.filter(~is_due))
        self._seen_version, self._next = self._pending.version(), next_due_at
