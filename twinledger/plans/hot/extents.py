"""Infer the layout under which the new system's records match the old ones.

All paired records are first validated against the current layout. For record types in which a field is mostly
unmatched, every pair votes for the positions at which its values occur. The votes are summed, each type's fields are
assigned non-overlapping extents, and the proposal is validated against all pairs again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, xxhash64

from twinledger.concurrency import run_as_completed
from twinledger.functions.sides import SIDES
from twinledger.operators.line_order import LineOrder
from twinledger.operators.lookup import build_pushdown_filter
from twinledger.operators.python_tasks import map_batches, map_rows
from twinledger.plans.hot.differences import compare_sections, get_paired_records
from twinledger.plans.hot.extent_votes import (
    CASE,
    DATE,
    FORMS,
    NUMBER,
    TEXT,
    TOLERANCE_PERCENT,
    FieldVotes,
    compute_extent_votes,
    assign_field_extents,
)
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.layouts import Layout, hot_layout
from twinledger.sources.tables import read_table

RECORD_TYPE_KEY = ("source", "record_key")
FIELD_COLUMNS = (*RECORD_TYPE_KEY, "field_name", "position", "length")
LOST = "lost"

# Pairs are searched in batches of about this many characters, to amortise each search's fixed cost per field.
SEARCH_BATCH_CHARS = 1 << 19

_BOUND_COLUMNS = ("first_start", "last_start", "first_end", "last_end")
_IS_NUMBER_SQL = r"{0} rlike '\\A *+-?[0-9]++\\z'"
_DIGITS_SQL = "trim(leading ' -0' from {})"
_SAME_NUMBER_SQL = f"""{_IS_NUMBER_SQL.format("now")} and {_DIGITS_SQL.format("was")} = {_DIGITS_SQL.format("now")}
    and (contains(was, '-') = contains(now, '-') or {_DIGITS_SQL.format("was")} = '')"""
# SQL predicate per form for whether the old value (``was``) matches the new value (``now``). Most values are
# unchanged, and those skip the conversion.
_MATCH_SQL_BY_FORM = {
    TEXT: "was = now",
    NUMBER: f"was < ':' and {_IS_NUMBER_SQL.format('was')} and (was = now or {_SAME_NUMBER_SQL})",
    CASE: "was = now or lower(was) = lower(now)",
    DATE: r"""octet_length(was) = 6 and now = right(was, 2) || substr(was, 3, 2) || left(was, 2)
        and was rlike '\\A[0-9]{6}\\z'""",
}


def infer_extents(sources: Mapping[str, DataFrame], layout: Layout) -> DataFrame:
    """Infer the ``new_position``, ``new_length`` and ``form`` of each compared field in each named table of HOT lines.

    ``pairs`` counts the paired records in which the old field is not blank, and ``explained`` those in which the
    proposal matches its value: as equal 'text', as an equal 'number', in another 'case', or as a 'date' with day and year
    swapped. A field that is not found is 'lost'. Anything but a text match at the layout's extent is marked ``drifted``.
    """

    def checkpoint_pairs(name: str) -> DataFrame:
        # Checkpoint each source separately, so a small one gets as many read tasks as a large one and a resolved one gets none.
        return checkpoint(
            compare_sections(sources[name], layout, _get_record_pairs)
        ).withColumn("source", lit(name))

    spark = next(iter(sources.values())).sparkSession
    futures = dict(
        run_as_completed(
            spark, {name: partial(checkpoint_pairs, name) for name in sources}
        )
    )
    pairs = reduce(DataFrame.union, (futures[name].result() for name in sources))
    fields = layout.compared_fields(spark).withColumn(
        "source", explode(lit(list(sources)))
    )
    current_extents = fields.selectExpr(
        *FIELD_COLUMNS, "position new_position", "length new_length"
    )
    baseline_counts = checkpoint(_count_matches(pairs, current_extents, [TEXT]))

    mismatched_types = baseline_counts.filter(f"{TEXT} * 2 <= pairs").select(
        *RECORD_TYPE_KEY
    )
    unresolved, resolved = (
        baseline_counts.join(mismatched_types, list(RECORD_TYPE_KEY), how)
        for how in ("left_semi", "left_anti")
    )
    # If the text mismatches are within tolerance, no other form can be selected, so the others are not counted.
    matches_as_text = expr(f"(pairs - {TEXT}) * 100 <= pairs * {TOLERANCE_PERCENT}")
    proposals = checkpoint(
        _propose_extents(pairs, unresolved).union(
            resolved.filter(~matches_as_text).select(*current_extents.columns)
        )
    )
    counts = _count_matches(
        pairs.filter(build_pushdown_filter(proposals, RECORD_TYPE_KEY)),
        proposals,
        FORMS,
    )
    counts = counts.unionByName(
        resolved.filter(matches_as_text), allowMissingColumns=True
    )

    best_count = f"greatest({', '.join(FORMS)})"
    in_place = f"new_position = position and new_length = length and {TEXT} > 0"
    is_stable = f"({in_place} and ({best_count} - {TEXT}) * 100 <= pairs * {TOLERANCE_PERCENT}) is true"
    form_cases = " ".join(f"when {form} then '{form}'" for form in FORMS)
    return counts.selectExpr(
        "*",
        f"not ({is_stable}) as drifted",
        f"if(drifted, {best_count}, {TEXT}) as explained",
    ).selectExpr(
        *FIELD_COLUMNS[:3],
        "pairs",
        *(
            f"if(explained > 0, {name}, null) as {name}"
            for name in ("new_position", "new_length")
        ),
        f"case explained when 0 then '{LOST}' {form_cases} end as form",
        "explained",
        "drifted",
    )


def layout_drift_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each HOT field's extent and form in the files of the new system and of its trial build."""
    sources = {
        name: read_table(spark, data_dir, name)
        for name in ("hot_lines", "hot_trial_lines")
    }
    return infer_extents(sources, hot_layout(spark, data_dir))


def _get_record_pairs(pieces: DataFrame, order: LineOrder, layout: Layout) -> DataFrame:
    record_columns = (f"{side}.record as {side}" for side in SIDES)
    return get_paired_records(pieces, order).selectExpr(
        "record_key", *record_columns, f"{layout.may_differ()} as changed"
    )


def _count_matches(
    pairs: DataFrame, proposals: DataFrame, forms: Sequence[str]
) -> DataFrame:
    """Add to each field's proposal its ``pairs`` count and the number of matches in each of ``forms``."""
    # There is a row for every field of every pair, so group by a single hash key instead of the name columns.
    proposals = proposals.withColumn("proposal", xxhash64(*proposals.columns))
    is_unchanged = "not changed and new_position = position and new_length = length"
    values = pairs.join(broadcast(proposals), list(RECORD_TYPE_KEY)).selectExpr(
        "proposal",
        "rtrim(substr(old, position, length)) as was",
        f"if({is_unchanged}, was, rtrim(substr(new, new_position, new_length))) as now",
    )
    # A filter on the values would be pushed down into the join and extract each substring a second time.
    match_counts = (
        expr(f"count_if(was != '' and ({_MATCH_SQL_BY_FORM[form]})) as {form}")
        for form in forms
    )
    counts = values.groupBy("proposal").agg(
        expr("count_if(was != '') as pairs"), *match_counts
    )
    return (
        proposals.distinct()
        .join(counts.filter("pairs > 0"), "proposal")
        .drop("proposal")
    )


def _propose_extents(pairs: DataFrame, fields: DataFrame) -> DataFrame:
    """Propose a ``new_position`` and ``new_length`` for ``fields``, which is bounded by the layout and safe to collect."""
    extents = defaultdict(dict)
    for source, key, name, position, length in fields.select(*FIELD_COLUMNS).collect():
        extents[source, key][name] = slice(position - 1, position - 1 + length)
    pairs_to_search = pairs.filter(
        build_pushdown_filter(fields, RECORD_TYPE_KEY)
    ).select(*RECORD_TYPE_KEY, *SIDES)
    key_schema = "source string, record_key string, field_name string"
    schema = f"{key_schema}, form string, {', '.join(f'{bound} long' for bound in _BOUND_COLUMNS)}, votes long"
    votes = map_batches(
        pairs_to_search,
        partial(_compute_partition_votes, extents=dict(extents)),
        schema,
    )
    votes = votes.groupBy(*FIELD_COLUMNS[:3], "form", *_BOUND_COLUMNS).agg(
        F.sum("votes").alias("votes")
    )

    field_votes = fields.select(*FIELD_COLUMNS, "pairs").join(
        votes, list(FIELD_COLUMNS[:3]), "left"
    )
    by_type = field_votes.repartition(*RECORD_TYPE_KEY).sortWithinPartitions(
        *FIELD_COLUMNS, "form"
    )
    return map_rows(
        by_type,
        _assign_partition_extents,
        f"{key_schema}, position int, length int, new_position int, new_length int",
    )


def _batch_by_record_type(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str, list[tuple[str, str]]]]:
    """Buffer pairs by source and record type across batches, flushing at `SEARCH_BATCH_CHARS` or the end of input."""
    buffers = defaultdict(list)
    buffered_chars = Counter()
    for batch in batches:
        for source, key, old, new in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            # Records are padded to the longest in their search batch, so bucket them by length.
            bucket = source, key, len(new).bit_length()
            buffers[bucket].append((old, new))
            buffered_chars[bucket] += len(old) + len(new)
            if buffered_chars[bucket] >= SEARCH_BATCH_CHARS:
                del buffered_chars[bucket]
                yield source, key, buffers.pop(bucket)
    for (source, key, _), records in buffers.items():
        yield source, key, records


def _compute_partition_votes(
    batches: Iterator[pa.RecordBatch], extents: Mapping[tuple, Mapping[str, slice]]
) -> Iterator[list]:
    for source, key, records in _batch_by_record_type(batches):
        if vote_groups := list(
            compute_extent_votes(*zip(*records), extents[source, key])
        ):
            names, forms, bounds = zip(*vote_groups)
            group_ids = np.repeat(
                np.arange(len(vote_groups)),
                [len(group_bounds[0]) for group_bounds in bounds],
            )
            votes = pa.table(
                [group_ids, *map(np.concatenate, zip(*bounds))],
                ["ballot", *_BOUND_COLUMNS],
            )
            votes = votes.group_by(votes.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            group_ids, *vote_columns = (
                votes[column].to_numpy()
                for column in ("ballot", *_BOUND_COLUMNS, "count_all")
            )
            key_columns = (pa.repeat(label, len(votes)) for label in (source, key))
            yield [
                *key_columns,
                *(pa.array(labels).take(group_ids) for labels in (names, forms)),
                *vote_columns,
            ]


def _assign_partition_extents(rows: Iterator[tuple]) -> Iterator[tuple]:
    for record_type, type_rows in groupby(rows, lambda row: row[:2]):
        fields = {}
        for (name, position, length, pairs), field_rows in groupby(
            type_rows, lambda row: row[2:6]
        ):
            by_form = groupby(field_rows, lambda row: row[6])
            votes = {
                form: np.array([row[7:] for row in form_rows])
                for form, form_rows in by_form
                if form
            }
            fields[name] = FieldVotes(position - 1, position - 1 + length, pairs, votes)
        new_extents = {
            name: (start + 1, end - start)
            for name, (start, end) in assign_field_extents(fields).items()
        }
        for name, field in fields.items():
            yield *record_type, name, field.start + 1, field.end - field.start, *new_extents.get(
                name, (None, None)
            )
