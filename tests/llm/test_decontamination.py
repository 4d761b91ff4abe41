"""Test decontamination with synthetic benchmark questions injected verbatim, re-parameterised or as near misses."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_multiset,
)
from twinledger.llm import decontamination
from twinledger.llm.bloom import BloomFilter
from twinledger.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    find_shared_passages,
    flag_contamination,
)
from twinledger.llm.queries import benchmark_contamination
from twinledger.llm.templates import encode_texts

QUESTION_TEMPLATE = "{0} walks {2} {4} and {1} walks {3} {5}. If {6} adds {7} {8}, how far is {9} behind {10}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mira", "Oskar", 12, 7, "km", "km", "Mira", 3, "km", "Oskar", "Mira"
)
SHORT_QUESTION = "Name the deepest lake on earth."
APPLES_TEMPLATE = (
    "{} has {} apples and buys {} more from {}. How many apples does {} have?"
)
SWAP_TEMPLATE = "{} gives some of the red marbles to {} in the morning and {} hands {}all of the blue marbles to {} at night."
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "Who wrote Moby Dick?"),
    (4, None),
    (5, ", ".join(map(str, range(30)))),
    (6, "What is 127 + 58 * 3 - 41 + 9?"),
    (7, APPLES_TEMPLATE.format("Tom", 5, 3, "Ann", "Tom")),
    (8, "Zugzwang?"),
    (9, "Solve the equation 3x + 7 = 22 for x."),
    (10, "Die Katze jagt die Maus durch den Garten."),
    (11, " ... "),
    (12, SWAP_TEMPLATE.format("Tom", "Ann", "Ann", "", "Tom")),
    (13, "Jonas kauft 4 Äpfel und isst einen. Wie viele hat Jonas?"),
    (1, ORIGINAL_QUESTION),
]

# Case name -> (injected text, expected (item_id, changed_slots) or None if nothing should match).
CASES = {
    "verbatim": (ORIGINAL_QUESTION, (1, 0)),
    "other case and spacing": (ORIGINAL_QUESTION.upper().replace(" ", "\n  "), (1, 0)),
    "lower case without punctuation": (
        ORIGINAL_QUESTION.lower().replace(".", "").replace(",", ""),
        (1, 0),
    ),
    "most of the item": (" ".join(ORIGINAL_QUESTION.split()[3:]), (1, 0)),
    "short item": (SHORT_QUESTION, (2, 0)),
    "other numbers": (
        ORIGINAL_QUESTION.replace("12", "1,250.5").replace("7", "nine"),
        (1, 2),
    ),
    "everything changed": (
        QUESTION_TEMPLATE.format(
            "Jo Ann",
            "Li",
            "twenty five",
            4,
            "miles",
            "miles",
            "Jo Ann",
            1,
            "mile",
            "Li",
            "Jo Ann",
        ),
        (1, 6),
    ),
    "one name becomes three": (
        QUESTION_TEMPLATE.format("Ana", "Li", 5, 4, "m", "m", "Bo", 1, "m", "Li", "Cy"),
        None,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Li", "Li", 5, 4, "m", "m", "Li", 1, "m", "Li", "Li"),
        None,
    ),
    "one unit becomes two": (
        QUESTION_TEMPLATE.format(
            "Ana", "Li", 5, 4, "m", "kg", "Ana", 1, "m", "Li", "Ana"
        ),
        None,
    ),
    "slots of other kinds": (
        QUESTION_TEMPLATE.format(1, 2, "Ana", "Li", "m", "m", 1, "Bo", "m", 2, 1),
        None,
    ),
    "a few words": (" ".join(ORIGINAL_QUESTION.split()[:9]), None),
    "an item of four words": ("who wrote Moby-Dick", (3, 0)),
    "an item of one word": ("zugzwang", (8, 0)),
    "too few words around another name": ("Who wrote Emma?", None),
    "a name in place of a command": ("Baikal, the deepest lake on earth.", None),
    "arithmetic with other numbers": ("What is 6 + 77 * 12 - 5 + 300?", (6, 5)),
    "arithmetic with other operators": ("What is 127 - 58 + 3 * 41 - 9?", None),
    "after a heading and a dash": (
        "Problem - " + APPLES_TEMPLATE.format("Ben", 8, 2, "Sue", "Ben"),
        (7, 4),
    ),
    "after a capitalised word": (
        "Question " + APPLES_TEMPLATE.format("Ben", 8, 2, "Sue", "Ben"),
        (7, 4),
    ),
    "in the middle of a sentence": (
        "Now solve the equation 5x + 2 = 17 for x.",
        (9, 3),
    ),
    "other German nouns": ("Die Polizei jagt die Diebe durch den Wald.", None),
    "another German name": (
        "Lena kauft 9 Äpfel und isst einen. Wie viele hat Lena?",
        (13, 2),
    ),
    "a word put in": (
        SWAP_TEMPLATE.format("Ben", "Sue", "Sue", "back ", "Ben"),
        (12, 2),
    ),
    "two names become four around a word put in": (
        SWAP_TEMPLATE.format("Ben", "Sue", "Max", "back ", "Eva"),
        None,
    ),
    "the same list of numbers": (", ".join(map(str, range(30))), (5, 0)),
    "another list of numbers": (", ".join(map(str, range(100, 160))), None),
}


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_documents_df(spark, items, "item_id long, text string")


@pytest.fixture(scope="module")
def found(spark):
    texts = (
        f"{generate_text(i, 30)}. Exercise: {text} {generate_text(-i, 30)}"
        for i, (text, _) in enumerate(CASES.values())
    )
    return find_benchmark_items(
        create_documents_df(spark, list(enumerate(texts))), create_benchmark_df(spark)
    ).collect()


@pytest.mark.parametrize("case", CASES)
def test_injected_text_yields_expected_match(found, case):
    matches = [
        (row.item_id, row.changed_slots)
        for row in found
        if row.doc_id == list(CASES).index(case)
    ]
    assert matches == [CASES[case][1]] * bool(CASES[case][1])


def test_texts_differing_only_in_slot_values_share_a_template():
    texts = [
        "Mia runs 12 km",
        "Jo Ann runs twenty-five miles",
        "Mia swims 12 km",
        "Mia runs Oslo km",
    ]
    templates = [encode_texts(text.encode())[1].codes.tolist() for text in texts]
    assert [template == templates[0] for template in templates] == [
        True,
        True,
        False,
        False,
    ]


def test_slot_consistency_is_checked_per_variant_within_a_document(spark):
    docs = create_documents_df(
        spark,
        [
            (
                1,
                f"{CASES['everything changed'][0]} and {ORIGINAL_QUESTION.replace('Mira', 'Zoe')}",
            )
        ],
    )
    assert collect_multiset(
        flag_contamination(docs, create_benchmark_df(spark))
    ) == Counter([(1, True, 1, 1.0, True)])


@pytest.fixture
def pairs(monkeypatch):
    """Record the number of distinct ``(doc_id, form)`` candidate pairs produced by each ``_join_windows`` call."""
    join_windows = decontamination._join_windows
    pair_counts = []

    def join_windows_spy(*args):
        hits_df = join_windows(*args)
        pair_counts.append(hits_df.select("doc_id", "form").distinct().count())
        return hits_df

    monkeypatch.setattr(decontamination, "_join_windows", join_windows_spy)
    return pair_counts


def test_common_instruction_is_excluded_from_join_and_reported_as_shared_passage(
    spark, pairs
):
    instruction = "read the question below with care and then answer it as briefly as you possibly can"
    topics = [
        f"topic{first}{second}" for first in "abcdefghij" for second in "abcdefghij"
    ]
    items = [
        (item_id, f"{instruction} {topic} near {topic} when seen from far away")
        for item_id, topic in enumerate(topics)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 20).lower()} {instruction} elsewhere")
        for doc_id in range(200)
    ]
    rows += [
        (None, items[1][1]),
        (200, f"{instruction} topicac near"),
        (201, items[3][1].removeprefix(instruction)),
    ]
    docs = create_documents_df(spark, rows)
    matches_df = find_benchmark_items(docs, create_benchmark_df(spark, items))
    assert collect_multiset(matches_df, "doc_id", "item_id", "coverage") == Counter(
        [(None, 1, 1.0), (201, 3, 8 / 24)]
    )
    assert pairs[0] <= 9
    shared_passages_df = find_shared_passages(docs, create_benchmark_df(spark, items))
    assert collect_multiset(shared_passages_df, "n_items", "tokens") == {
        (100, len(instruction.split())): 202
    }


def test_items_with_same_template_are_joined_once(spark, pairs):
    items = [
        (i, APPLES_TEMPLATE.format("Tom", i, i + 1, "Ann", "Tom"))
        for i in range(10, 110)
    ]
    docs = create_documents_df(
        spark,
        [(1, APPLES_TEMPLATE.format("Ben", 500, 7, "Sue", "Ben")), (2, items[40][1])],
    )
    matches_df = find_benchmark_items(docs, create_benchmark_df(spark, items))
    assert (
        collect_multiset(matches_df, "doc_id", "item_id", "alike_items")
        == Counter([(1, 10, 100), (2, 50, 1)])
        and pairs[0] <= 5
    )


def test_common_instruction_alone_does_not_match_items_with_same_template(spark):
    instruction = "Read the question below with care and then answer it in one line as briefly as you can."
    items = [(i, f"{instruction} {i} birds sit on a wall") for i in range(100)]
    texts = [
        instruction,
        f"{instruction} 7 days later",
        f"{instruction} 300 birds sang",
        f"{instruction} 300 birds sit on a wall",
        items[7][1],
    ]
    matches_df = find_benchmark_items(
        create_documents_df(spark, list(enumerate(texts))),
        create_benchmark_df(spark, items),
    )
    assert collect_multiset(matches_df, "doc_id", "item_id") == Counter(
        [(3, 0), (4, 7)]
    )


UNITS = ["km", "kg", "mph", "ml", "oz", "cm"]


def generate_question_templates(count, seed):
    """Return random templates of words and numbered slots, and a function that fills one, consistently or not."""
    rng = random.Random(seed)
    words = generate_text(seed, 3000).replace(",", "").replace(".", "").split()
    slot_values = {
        "N": [f"Q{first}{second}" for first in "aeiou" for second in "xyz"],
        "#": list(map(str, range(1000))),
        "U": UNITS,
    }

    def generate_template():
        slots = [
            *["N0", "N1"] * 2,
            *rng.choices(["#0", "#1", "#2", "U0", "U1"], k=rng.randint(0, 4)),
        ]
        return [
            token
            for slot in rng.sample(slots, len(slots))
            for token in (slot, *rng.sample(words, 3))
        ]

    def fill_template(template, consistent=True):
        sampled_values = {
            slot_type: rng.sample(values, 4)
            for slot_type, values in slot_values.items()
        }
        filled = [
            (
                sampled_values[token[0]][int(token[1])]
                if token[0] in slot_values
                else token
            )
            for token in template
        ]
        if not consistent:
            filled[template.index("N0")], filled[template.index("N1")] = sampled_values[
                "N"
            ][2:]
        return " ".join(filled)

    return [generate_template() for _ in range(count)], fill_template


def reference_match_length(text, item):
    """Align the item with the text at every offset, verbatim and as a template, and return the best matched token count."""

    def mask_slot(word):
        return (
            "#"
            if word.isdigit()
            else "N" if word[0] == "Q" else "U" if word in UNITS else word
        )

    best_length = 0
    text_words = text.split()
    item_words = item.split()
    for encode in (str, mask_slot):
        text_codes, item_codes = list(map(encode, text_words)), list(
            map(encode, item_words)
        )
        for offset in range(-len(item_words), len(text_words)):
            starts = range(max(0, -offset), len(item_words) - 7)
            matching_starts = (
                i
                for i in starts
                if text_codes[offset + i : offset + i + 8] == item_codes[i : i + 8]
            )
            covered = {i + step for i in matching_starts for step in range(8)}
            if len(covered) > max(best_length, 12):
                slot_mappings = [
                    {
                        (item_words[i], text_words[offset + i])
                        for i in covered
                        if mask_slot(item_words[i]) == slot_type
                    }
                    for slot_type in "NU#"
                ]
                consistency_ratios = [
                    (
                        min(map(len, map(set, zip(*mapping)))) / len(mapping)
                        if mapping
                        else 1
                    )
                    for mapping in slot_mappings
                ]
                best_length = (
                    len(covered)
                    if min(consistency_ratios[:2]) == 1
                    and consistency_ratios[2] >= 0.75
                    else best_length
                )
    return best_length


def test_matches_brute_force_on_random_texts(spark):
    rng, (templates, fill_template) = random.Random(1), generate_question_templates(
        8, seed=1
    )
    items = [
        (item_id, fill_template(template)) for item_id, template in enumerate(templates)
    ]
    rows = []
    for doc_id in range(200):
        item_id = rng.randrange(len(items))
        words = rng.choice(
            [
                items[item_id][1],
                fill_template(templates[item_id]),
                fill_template(templates[item_id], consistent=False),
            ]
        ).split()
        words[rng.randrange(len(words))] = "other"
        rows.append(
            (doc_id, " ".join(["before", *words[rng.randint(0, 9) :], "after"]))
        )
    expected_coverage = {
        (doc_id, item_id): reference_match_length(text, item) / len(item.split())
        for doc_id, text in rows
        for item_id, item in items
    }
    matches = find_benchmark_items(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert {(row.doc_id, row.item_id): row.coverage for row in matches} == +Counter(
        expected_coverage
    )
    assert 40 < len(matches) < len(rows) - 40


def test_recall_and_false_positive_rates_on_generated_variants(spark, record_property):
    rng, (templates, fill_template) = random.Random(2), generate_question_templates(
        1000, seed=2
    )
    items = [
        (item_id, fill_template(template) + "?")
        for item_id, template in enumerate(templates[:500])
    ]

    def generate_document(template, consistent=True):
        words = fill_template(template, consistent).replace("Qax", "Mary Jane").split()
        if rng.random() < 0.3:
            words.insert(rng.randrange(len(words)), "really")
        heading = rng.choice(["", "Question ", "Problem - ", "Task 3: "])
        return f"{generate_text(len(words), 40)}. {heading}{' '.join(words)}?"

    positives = [generate_document(template) for template in templates[:500]]
    negatives = [
        *(
            generate_document(template, consistent=False)
            for template in templates[:500]
        ),
        *map(generate_document, templates[500:]),
    ]
    flagged_df = flag_contamination(
        create_documents_df(spark, list(enumerate(positives + negatives))),
        create_benchmark_df(spark, items),
    )
    flagged_groups = [
        row.doc_id // 500 for row in flagged_df.filter("contaminated").collect()
    ]
    recall, inconsistent_fp_rate, unrelated_fp_rate = (
        np.bincount(flagged_groups, minlength=3) / 500
    )
    record_property("flagged", (recall, inconsistent_fp_rate, unrelated_fp_rate))
    assert recall >= 0.9 and inconsistent_fp_rate <= 0.1 and unrelated_fp_rate == 0


def test_classifies_every_edge_case_row(spark):
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (60, SHORT_QUESTION),
        (60, SHORT_QUESTION),
        (50, f"{generate_text(1, 90_000)} {ORIGINAL_QUESTION} {SHORT_QUESTION}"),
    ]
    docs = create_documents_df(spark, [*make_edge_case_rows(), *contaminated_rows])
    expected_clean = Counter((doc_id, 0) for doc_id, _ in make_edge_case_rows())
    actual = collect_multiset(
        flag_contamination(docs, create_benchmark_df(spark)), "doc_id", "n_items"
    )
    assert actual == expected_clean + Counter([(None, 1), (60, 1), (60, 1), (50, 2)])
    assert collect_multiset(
        drop_contaminated(docs, create_benchmark_df(spark))
    ) == collect_multiset(create_documents_df(spark, make_edge_case_rows()))


def test_job_flags_exactly_the_sample_documents_containing_an_item(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    items = [text for (text,) in read_rows(data_dir, "benchmark", "text")]
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, any(item in text for item in items)) for doc_id, text in rows
    )
    assert any(contaminated for _, contaminated in expected)
    assert (
        collect_multiset(
            benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_empty_tables(spark):
    assert flag_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    assert find_benchmark_items(
        create_documents_df(spark, [(1, ORIGINAL_QUESTION)]),
        create_benchmark_df(spark, []),
    ).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(40_000).selectExpr(
        "xxhash64(id) as hash", "id < 20000 as member"
    )
    bloom_filter = BloomFilter.of(hashes_df.filter("member").select("hash"), 20_000)
    candidates = bloom_filter.candidates(hashes_df.toArrow()["hash"].to_numpy())
    assert (
        np.array_equal(candidates[:20_000], np.arange(20_000))
        and len(candidates) < 20_020
    )
