"""Incrementally maintain results that depend on both an event feed and a log that is still being written.

Status changes and tickets reference loads and jobs, which may be logged before or after them, and corrected later. Both
inputs are read as streams, and their rows are persisted whether or not a match has arrived. Logged loads and jobs are
members of groups, such as the loads of one market and day. Each micro-batch recomputes only the groups it affects,
from only their members and events, and nothing is read while the streams are idle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from twinledger.operators.increments import WEIGHT
from twinledger.operators.lookup import build_pushdown_filter, join_summary
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import checkpoint, short_lived_scratch
from twinledger.streaming.follow import AVAILABLE_NOW, Pace, open_live_table


class GroupMonitor:
    """Keeps ``results``, keyed by group, up to date with ``events``, whose key starts with the ``subject`` columns.

    ``judge`` computes the results of a set of groups from their members and events. ``condense`` optionally reduces a
    batch's events to the relevant ones. The last ``subject`` column is an increasing sequence number. ``locator`` lists
    the group columns that increase with it, which are used to prune scans of the members table.
    """

    def __init__(
        self,
        subject: Sequence[str],
        locator: Sequence[str],
        events: StoredTable,
        results: StoredTable,
        judge: Callable[[DataFrame, DataFrame], DataFrame],
        condense: Callable[[DataFrame], DataFrame] = lambda events: events,
        after_batch: Callable[[], None] = lambda: None,
    ):
        self._spark = results.spark
        self._subject = list(subject)
        self._locator = list(locator)
        self._judge = judge
        self._condense = condense
        self._after_batch = after_batch
        self._group = list(results.key)
        self.events, self.results = events, results
        self.members = open_live_table(
            self._spark, f"{results.path}/members", [*self._group, *subject]
        )

    def follow(
        self, event_stream: DataFrame, member_stream: DataFrame, pace: Pace
    ) -> DataFrame:
        """Run `catch_up` on every trigger and return the results."""
        for _ in pace.turns():
            self.catch_up(event_stream, member_stream)
        return self.results.read()

    def catch_up(self, event_stream: DataFrame, member_stream: DataFrame) -> None:
        """Process all available events and member changes. Member rows must have a ``weight`` column."""
        events = event_stream.select(struct("*").alias("event"))
        members = member_stream.select(struct("*").alias("member"))
        combined = events.unionByName(members, allowMissingColumns=True)
        writer = combined.writeStream.foreachBatch(lambda batch, _: self._apply(batch))
        AVAILABLE_NOW.run(writer, f"{self.results.path}/progress")
        if not self.members.exists():
            self._apply(self._spark.createDataFrame([], combined.schema).limit(0))

    def judge_again(self, members: DataFrame) -> None:
        """Recompute the results of the groups that the given members belong to."""
        self._renew(members, logged=members.limit(0).withColumn(WEIGHT, lit(1)))

    def _apply(self, batch: DataFrame) -> None:
        """Process one micro-batch. Members are written last, so a replay after a restart recomputes the same groups."""
        with short_lived_scratch(self._spark):
            batch = checkpoint(batch, self._spark)
            events, logged = (
                batch.filter(f"{struct_col} is not null").select(f"{struct_col}.*")
                for struct_col in ("event", "member")
            )
            events = self.events.upsert(
                self._condense(events).sortWithinPartitions(*self._subject)
            )
            logged = logged.groupBy(*logged.drop(WEIGHT).columns).agg(
                F.sum(WEIGHT).alias(WEIGHT)
            )
            if self.members.exists():
                self._continue(events, checkpoint(logged.filter(f"{WEIGHT} != 0")))
            else:
                self.results.replace(self._judge(self._joining(logged), events))
                self.members.replace(self._joining(logged))
            self._after_batch()

    def _continue(self, events: DataFrame, logged: DataFrame) -> None:
        affected_keys = (
            events.select(*self._subject)
            .union(logged.select(*self._subject))
            .distinct()
        )
        existing_members = self.members.read(
            where=build_pushdown_filter(affected_keys, self._subject)
        ).join(affected_keys, self._subject, "left_semi")
        self._renew(
            existing_members.select(*self._group).union(logged.select(*self._group)),
            logged,
        )
        if not logged.isEmpty():
            self.members.upsert(
                self._joining(logged),
                cleared=existing_members.join(logged, self._subject, "left_semi"),
            )

    def _renew(self, groups: DataFrame, logged: DataFrame) -> None:
        affected_groups = checkpoint(groups.select(*self._group).distinct())
        if affected_groups.isEmpty():
            return
        existing_members = join_summary(
            self.members.read(
                where=build_pushdown_filter(affected_groups, self._locator)
            ),
            affected_groups,
            self._group,
            "left_semi",
        )
        members = checkpoint(
            self._joining(logged).unionByName(
                existing_members.join(logged, self._subject, "left_anti")
            )
        )
        events = self.events.read(where=build_pushdown_filter(members, self._subject))
        self.results.upsert(self._judge(members, events), cleared=affected_groups)

    def _joining(self, logged: DataFrame) -> DataFrame:
        return (
            logged.filter(f"{WEIGHT} > 0")
            .drop(WEIGHT)
            .sortWithinPartitions(*self._subject)
        )
