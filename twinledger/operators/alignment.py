"""Align an old and a new list of items in a single forward scan.

An item is a struct whose first field, ``line_no``, is its sort key. Its ``sign`` (signature) struct
holds every field that the scan compares between the heads of the two lists:

``tag``
    Heads with equal tags form a pair. Otherwise the new head is an extra if its tag appears nowhere
    in the old list, and the old head is an extra if it does.
``void`` (optional)
    If the tags differ and only the new head is void, the new head is always the extra.
``rank`` and ``span`` (optional)
    For numerically sorted lists: when the tags are equal, the head with the lower rank is an extra.
    Such heads are consumed together with the next ``span - 1`` items, which get no step of their own.

Once one list is exhausted, the remaining items of the other are emitted as leftovers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count_if, expr, sort_array

from twinledger.functions.sides import SIDES, is_side, when_side, own_side_col
from twinledger.operators.line_order import LineOrder, group_max, tally
from twinledger.sinks.workspace import ScratchTable, checkpoint

PAIR = "pair"
OLD_EXTRA = "old_extra"
NEW_EXTRA = "new_extra"
OLD_LEFTOVER = "old_leftover"
NEW_LEFTOVER = "new_leftover"

# Spark copies the accumulator of `aggregate` on every iteration. Steps are therefore encoded as a string, which
# is cheap to copy, and buffered in runs of this length, so that the full history is copied only once per run.
RUN_LENGTH = 512


def is_pair() -> Column:
    """Return whether an alignment step is a pair."""
    return expr(f"status = '{PAIR}'")


def is_leftover() -> Column:
    """Return whether an alignment step is a leftover from either side."""
    return expr(f"status in ('{OLD_LEFTOVER}', '{NEW_LEFTOVER}')")


def taken(side: str) -> Column:
    """Return the item that a step consumed from the given side, or null if it consumed none."""
    return expr(f"if(status = '{PAIR}' or side = '{side}', {side}, null)")


def with_item_fields(steps: DataFrame, *fields: str) -> DataFrame:
    """Add the given fields of each step's consumed item as columns, using the old item for pairs."""
    return steps.selectExpr(
        "*", *(f"if(side = 'old', old.{name}, new.{name}) as {name}" for name in fields)
    )


def assemble_lists(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate list segments into the arrays ``old`` and ``new``. Each list must fit in one task."""
    list_exprs = (
        f"flatten(sort_array(collect_list(if(side = '{side}', items, null)))) as {side}"
        for side in SIDES
    )
    return segments.groupBy(*keys).agg(*map(expr, list_exprs))


def align_lists(
    segments: DataFrame,
    order: LineOrder,
    subgroup_cols: Sequence[str],
    pair_filter: str | None = None,
) -> DataFrame:
    """Align the old and new sides of each list, where a list is a file's rows grouped by ``subgroup_cols``.

    Each input row has a ``side`` and an array of consecutive ``items``. Returns one row per alignment step:
    the list's key columns, its ``old_size`` and ``new_size``, ``step``, ``status``, the ``side`` consumed
    ('old' for a pair), and the heads ``old`` and ``new`` of both lists at that step.

    ``pair_filter`` is a SQL predicate on ``old`` and ``new``. Pairs that fail it are dropped, usually before
    being exploded into rows. ``step`` then still gives the order, but is exact only in lists that have extras.
    """
    keys = [*order.keys, *subgroup_cols]
    sign_fields = segments.schema["items"].dataType.elementType["sign"].dataType.names

    def align(rows: DataFrame, sub_order: LineOrder) -> DataFrame:
        if sub_order.chunked:
            return _align_in_chunks(
                rows,
                sub_order,
                subgroup_cols,
                _build_scan_sql(sign_fields, to_end=False),
            )
        return _align_whole_lists(
            sub_order.place(rows),
            keys,
            _build_scan_sql(sign_fields, to_end=True),
            pair_filter,
        )

    steps = order.divide(
        segments.select(*keys, "side", "items"),
        subgroup_cols,
        align,
        lines="size(items)",
    )
    if pair_filter:
        steps = steps.filter(~is_pair() | expr(pair_filter))
    return steps.selectExpr(
        "*", f"if(status in ('{NEW_EXTRA}', '{NEW_LEFTOVER}'), 'new', 'old') as side"
    )


def _build_scan_sql(sign_fields: Sequence[str], to_end: bool) -> str:
    """Build SQL that scans the arrays ``old`` and ``new``, given all ``old_tags``, with a cursor as accumulator.

    The SQL evaluates to the final cursor: ``old_used``, ``new_used`` and ``takes``, which encodes each step as
    ";status,old_used,new_used". Unless ``to_end`` is set, the scan stops when either array is exhausted.
    """

    def cursor_sql(old_used: str, new_used: str, encoded_steps: str) -> str:
        return f"named_struct('old_used', {old_used}, 'new_used', {new_used}, 'takes', {encoded_steps})"

    def advance_sql(status: str, old_count: str = "0", new_count: str = "0") -> str:
        encoded_steps = f"concat(at.takes, ';{status},', at.old_used, ',', at.new_used)"
        return cursor_sql(
            f"at.old_used + {old_count}", f"at.new_used + {new_count}", encoded_steps
        )

    # The first matching rule advances the cursor; if none matches, the new head is an extra.
    old_exhausted = "at.old_used >= size(old)"
    new_exhausted = "at.new_used >= size(new)"
    old_sign = "old[at.old_used].sign"
    new_sign = "new[at.new_used].sign"
    if to_end:
        rules = {
            f"{old_exhausted} and {new_exhausted}": "at",
            old_exhausted: advance_sql(NEW_LEFTOVER, new_count="1"),
            new_exhausted: advance_sql(OLD_LEFTOVER, old_count="1"),
        }
    else:
        rules = {f"{old_exhausted} or {new_exhausted}": "at"}
    same_tag = f"{old_sign}.tag = {new_sign}.tag"
    if "rank" in sign_fields:
        rules[f"{same_tag} and {old_sign}.rank < {new_sign}.rank"] = advance_sql(
            OLD_EXTRA, old_count=f"{old_sign}.span"
        )
        rules[f"{same_tag} and {old_sign}.rank > {new_sign}.rank"] = advance_sql(
            NEW_EXTRA, new_count=f"{new_sign}.span"
        )
        rules[same_tag] = advance_sql(PAIR, f"{old_sign}.span", f"{new_sign}.span")
    else:
        rules[same_tag] = advance_sql(PAIR, "1", "1")
    if "void" in sign_fields:
        rules[f"{new_sign}.void and not {old_sign}.void"] = advance_sql(
            NEW_EXTRA, new_count="1"
        )
    rules[f"array_contains(old_tags, {new_sign}.tag)"] = advance_sql(
        OLD_EXTRA, old_count="1"
    )
    branches = " ".join(
        f"when {condition} then {outcome}" for condition, outcome in rules.items()
    )

    max_steps = "(size(old) + size(new))"
    return f"""
        aggregate(
            sequence(0, ({max_steps} - 1) div {RUN_LENGTH}),
            {cursor_sql("0", "0", "''")},
            (done, run_no) -> aggregate(
                sequence(1, least({max_steps}, {RUN_LENGTH})),
                {cursor_sql("done.old_used", "done.new_used", "''")},
                (at, step_no) -> case {branches} else {advance_sql(NEW_EXTRA, new_count="1")} end,
                at -> {cursor_sql("at.old_used", "at.new_used", "done.takes || at.takes")}))"""


def _resolve_steps_sql(encoded_steps: str) -> str:
    """Build SQL that decodes the steps into an array of structs holding the status and both heads."""
    status, old_index, new_index = (
        f"split_part(take, ',', {part})" for part in (1, 2, 3)
    )
    step_struct = f"named_struct('status', {status}, 'old', get(old, int({old_index})), 'new', get(new, int({new_index})))"
    return f"transform(split(substr({encoded_steps}, 2), ';'), take -> {step_struct})"


def _align_whole_lists(
    segments: DataFrame, keys: list[str], scan_sql: str, pair_filter: str | None
) -> DataFrame:
    """Align lists that fit in one task. Most have equal signatures on both sides and are zipped without a scan."""
    pair_struct = f"named_struct('status', '{PAIR}', 'old', old, 'new', new)"
    zipped_pairs = f"zip_with(old, new, (old, new) -> {pair_struct})"
    if pair_filter:
        zipped_pairs = f"array_compact(zip_with(old, new, (old, new) -> if({pair_filter}, {pair_struct}, null)))"
    return (
        assemble_lists(segments, keys)
        .selectExpr(
            "*",
            "if(old.sign = new.sign, null, array_distinct(old.sign.tag)) as old_tags",
        )
        .selectExpr(
            *keys,
            "bigint(size(old)) as old_size",
            "bigint(size(new)) as new_size",
            f"posexplode(if(old_tags is null, {zipped_pairs}, {_resolve_steps_sql(f'{scan_sql}.takes')})) as (steps, take)",
        )
        .selectExpr(*keys, "old_size", "new_size", "steps + 1L as step", "take.*")
    )


def _align_in_chunks(
    segments: DataFrame, order: LineOrder, subgroup_cols: Sequence[str], scan_sql: str
) -> DataFrame:
    """Align lists that are too large for one task, one chunk at a time and all lists in parallel.

    Each chunk starts where the previous one ended, so every iteration is a separate Spark job.
    A cursor per list tracks the items consumed from each side and the steps emitted so far.
    """
    keys = [*order.keys, *subgroup_cols]
    list_cols = [*keys, "old_size", "new_size"]
    items = segments.selectExpr(*keys, "side", "explode(items) as item").selectExpr(
        "*", "item.line_no", "item.sign.tag"
    )
    items = order.scan(items, [*subgroup_cols, "tag"], in_old=group_max("side = 'old'"))
    items = order.scan(items, [*subgroup_cols, "side"], place=tally())
    sizes = items.groupBy(*keys).agg(
        *(count_if(is_side(side)).alias(f"{side}_size") for side in SIDES)
    )
    cursors = checkpoint(
        sizes.selectExpr("*", "0L as old_used", "0L as new_used", "0L as steps")
    )

    chunk_size = max(order.limit // 2, 1)
    is_active = expr("old_used < old_size and new_used < new_size")
    offset = col("place") - own_side_col("used")
    steps_table = ScratchTable(segments.sparkSession)
    while (
        cursor_filter := _build_cursor_filter(cursors.filter(is_active), chunk_size)
    ) is not None:
        chunk_items = (
            items.filter(cursor_filter)
            .join(cursors.filter(is_active), keys)
            .filter(offset.between(1, chunk_size))
        )
        steps = steps_table.append(_scan_chunks(chunk_items, list_cols, scan_sql))
        advanced_cursors = steps.groupBy(*list_cols).max("old_end", "new_end", "step")
        cursors = checkpoint(cursors.filter(~is_active).union(advanced_cursors))

    leftovers = (
        items.join(cursors, keys)
        .filter(offset > 0)
        .select(
            *list_cols,
            (col("steps") + offset).alias("step"),
            expr(f"if(side = 'old', '{OLD_LEFTOVER}', '{NEW_LEFTOVER}') as status"),
            *(when_side(side, "item").alias(side) for side in SIDES),
        )
    )
    return leftovers.unionByName(steps_table.read(leftovers.schema))


def _scan_chunks(items: DataFrame, list_cols: list[str], scan_sql: str) -> DataFrame:
    """Return the steps for each cursor's next chunk, with its new position in ``old_end`` and ``new_end``."""
    chunks = items.groupBy(*list_cols, "old_used", "new_used", "steps").agg(
        *(
            sort_array(collect_list(when_side(side, "item"))).alias(side)
            for side in SIDES
        ),
        expr("collect_set(if(in_old, tag, null)) as old_tags"),
    )
    # Extract the end positions first: any column read after an explode is copied into every output row.
    end_exprs = (f"{side}_used + walk.{side}_used as {side}_end" for side in SIDES)
    output_cols = [*list_cols, "old_end", "new_end"]
    return (
        chunks.selectExpr("*", f"{scan_sql} as walk")
        .selectExpr("*", *end_exprs)
        .selectExpr(
            *output_cols,
            "steps",
            f"posexplode({_resolve_steps_sql('walk.takes')}) as (more_steps, take)",
        )
        .selectExpr(*output_cols, "steps + more_steps + 1 as step", "take.*")
    )


def _build_cursor_filter(cursors: DataFrame, chunk_size: int) -> str | None:
    """Build a pushdown filter on ``place`` covering every cursor's next chunk, or None if there are no cursors."""
    min_used, max_used = cursors.selectExpr(
        "min(least(old_used, new_used))", "max(greatest(old_used, new_used))"
    ).first()
    return (
        None
        if min_used is None
        else f"place between {min_used + 1} and {max_used + chunk_size}"
    )
