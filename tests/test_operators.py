"""Test the generic operators against brute-force references, with groups below and above the task row limit."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.helpers import with_task_row_limit
from twinledger.operators import line_order
from twinledger.operators.alignment import align_lists
from twinledger.operators.batches import split_into_batches
from twinledger.operators.components import connected_components
from twinledger.operators.kernels import compute_lcs_tile
from twinledger.operators.line_order import (
    transform_by_file,
    group_count,
    group_max,
    latest,
    previous,
    tally,
    upcoming,
)
from twinledger.operators.similarity import find_similar_sets
from twinledger.operators.subsequence import compute_lcs_length


def reference_lcs_length(old, new):
    lengths = [0] * (len(new) + 1)
    for old_tag in old:
        prev_lengths, lengths = lengths, [0]
        for i, new_tag in enumerate(new):
            lengths.append(
                prev_lengths[i] + 1
                if old_tag == new_tag
                else max(prev_lengths[i + 1], lengths[i])
            )
    return lengths[-1]


def reference_forward_scan(old, new):
    """Return the forward-scan alignment statuses for two strings. Uppercase letters represent void items."""
    statuses = []
    old_remaining = list(old)
    new_remaining = list(new)
    while old_remaining and new_remaining:
        if old_remaining[0] == new_remaining[0]:
            statuses.append("pair")
            del old_remaining[0], new_remaining[0]
        elif new_remaining[0] not in old or (
            new_remaining[0].isupper() and old_remaining[0].islower()
        ):
            statuses.append("new_extra")
            del new_remaining[0]
        else:
            statuses.append("old_extra")
            del old_remaining[0]
    return (
        statuses
        + ["old_leftover"] * len(old_remaining)
        + ["new_leftover"] * len(new_remaining)
    )


def create_tags_df(spark, lists):
    rows = [
        (name, side, 3 * i, tag)
        for name, sides in lists.items()
        for side, tags in zip(("old", "new"), sides)
        for i, tag in enumerate(tags)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(
        rows, "file_name string, side string, line_no bigint, tag string"
    )


def generate_random_lists(count, length_limit):
    rng = random.Random(count)

    def generate_tags():
        return "".join(rng.choices("aabbcdE", k=rng.randrange(length_limit)))

    lists = {str(i): [generate_tags(), generate_tags()] for i in range(count)}
    return {name: sides for name, sides in lists.items() if any(sides)}


@pytest.mark.parametrize(
    ("limit", "long_groups"), [(1000, 1000), (100, 1000), (24, 1000), (24, 0)]
)
def test_window_aggregates_are_independent_of_chunking(
    spark, monkeypatch, limit, long_groups
):
    """A limit of 24 forces the long file's per-chunk summaries to be chunked as well."""
    monkeypatch.setattr(line_order, "MAX_LONG_GROUPS", long_groups)
    rng = random.Random(3)
    files = {
        name: [
            (line_no, rng.choice([None] * 8 + [1, 2, 3]))
            for line_no in sorted(rng.sample(range(-50, 200), size))
        ]
        for name, size in (("short", 10), ("long", 150))
    }
    lines_df = with_task_row_limit(spark, limit).createDataFrame(
        [(name, *line) for name, lines in files.items() for line in lines],
        "file_name string, line_no bigint, v int",
    )
    aggregates = {
        "latest": latest("v"),
        "previous": previous("v"),
        "upcoming": upcoming("v"),
        "twos": tally("v = 2"),
        "all_twos": group_count("v = 2"),
        "greatest": group_max("v"),
    }
    actual_df = transform_by_file(
        lines_df, lambda df, order: order.scan(df, [], **aggregates)
    ).select("file_name", "line_no", *aggregates)

    def compute_expected(lines, line_no):
        at_or_before, before, at_or_after = (
            [
                None,
                *(value for position, value in lines if value and in_frame(position)),
            ]
            for in_frame in (line_no.__ge__, line_no.__gt__, line_no.__le__)
        )
        values = [value for _, value in lines if value]
        return (
            at_or_before[-1],
            before[-1],
            (*at_or_after, None)[1],
            at_or_before.count(2),
            values.count(2),
            max(values, default=None),
        )

    assert {tuple(row) for row in actual_df.collect()} == {
        (name, line_no, *compute_expected(lines, line_no))
        for name, lines in files.items()
        for line_no, _ in lines
    }


@pytest.mark.parametrize(
    ("limit", "lists"),
    [
        (
            5000,
            {
                **generate_random_lists(300, 9),
                "many runs": ["ab" * 400, "ab" * 150 + "Ec" + "ab" * 300],
            },
        ),
        (
            8,
            {
                **generate_random_lists(40, 25),
                "old only": ["ab" * 9, ""],
                "new only": ["", "ab" * 9],
            },
        ),
        (8, {"old only": ["ab" * 9, ""]}),
    ],
)
def test_forward_scan_matches_reference(spark, limit, lists):
    tags_df = create_tags_df(with_task_row_limit(spark, limit), lists)
    items_df = tags_df.selectExpr(
        "*", "array(struct(line_no, struct(tag, tag = 'E' as void) as sign)) as items"
    )
    aligned_df = transform_by_file(
        items_df, lambda df, order: align_lists(df, order, [])
    )
    assert sorted(
        map(tuple, aligned_df.select("file_name", "step", "status").collect())
    ) == sorted(
        (name, step, status)
        for name, sides in lists.items()
        for step, status in enumerate(reference_forward_scan(*sides), 1)
    )


def test_lcs_kernel_matches_reference():
    for old, new in generate_random_lists(200, 90).values():
        assert compute_lcs_tile(old, new)[2] == reference_lcs_length(old, new)


def test_lcs_length_across_multiple_tiles(spark):
    lists = {**generate_random_lists(30, 22), "old only": ["ab" * 6, ""]}
    lengths_df = transform_by_file(
        create_tags_df(with_task_row_limit(spark, 7), lists),
        lambda df, order: compute_lcs_length(df, order, []),
    )
    assert dict(lengths_df.collect()) == {
        name: reference_lcs_length(*sides) for name, sides in lists.items()
    }


@pytest.mark.parametrize("limit", [10_000, 20])
def test_connected_components_of_chain_star_cycle_and_pairs(spark, limit):
    component_sizes = {
        "chain": 200,
        "hub": 100,
        "cycle": 3,
        **{f"pair{i}-": 2 for i in range(10)},
    }
    edges = [
        (f"{name}{i}", f"{name}{0 if name == 'hub' else i - 1}")
        for name, size in component_sizes.items()
        for i in range(1, size)
    ]
    edges += [("cycle0", "cycle2"), ("cycle2", "cycle0"), ("alone", "alone")]
    nodes_by_component = defaultdict(list)
    edges_df = with_task_row_limit(spark, limit).createDataFrame(edges, ["src", "dst"])
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        sorted(f"{name}{i}" for i in range(size))
        for name, size in component_sizes.items()
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similarity_join_is_exact_when_all_sets_share_a_member(spark, threshold):
    rng = random.Random(5)
    sets = {
        (side, f"{side}{i}"): {
            "everywhere",
            *map(str, rng.sample(range(12), rng.randrange(9))),
        }
        for side in ("old", "new")
        for i in range(40)
    }
    rows = [(*key, member) for key, members in sets.items() for member in members]
    actual_df = find_similar_sets(
        spark.createDataFrame(rows, ["side", "name", "member"]), threshold
    )
    expected = {
        (old_name, new_name, len(old & new) / len(old | new))
        for (old_side, old_name), old in sets.items()
        for (new_side, new_name), new in sets.items()
        if (old_side, new_side) == ("old", "new")
        and Fraction(len(old & new), len(old | new)) >= threshold
    }
    assert expected
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_batches_cover_each_row_once_in_ascending_ranges(spark):
    batches = split_into_batches(spark.range(-3, 8), "id", 3)
    ids_per_batch = [sorted(row.id for row in batch.collect()) for batch in batches]
    assert ids_per_batch == [[-3, -2, -1, 0], [1, 2, 3, 4], [5, 6, 7]]


def test_partitions_of_short_files_leave_headroom_for_a_long_file(spark):
    lines_df = spark.range(2_400_000).selectExpr(
        "string(id div 100) as file_name", "id % 100 as line_no"
    )
    partition_ids_df = transform_by_file(
        lines_df, lambda df, order: order.place(df)
    ).selectExpr("spark_partition_id() as task")
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2_400_000
    assert max(partition_sizes) <= 125_000
