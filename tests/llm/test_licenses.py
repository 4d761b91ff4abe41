"""Test license detection on synthetic and standard notices, and base phrase matching against reference SQL."""

from __future__ import annotations

import random
import re
import time

import pytest

from tests.llm.made_up import (
    append_documents,
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    collect_multiset,
    run_reference_sql,
)
from twinledger.llm.license_rules import HINT, NAMED, RULES, Rule
from twinledger.llm.licenses import WORD_PATTERN, detect_licenses, summarize_licenses
from twinledger.llm.queries import license_labels

BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"

EXPECTED_LABELS = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "It comes with an Apache licence.": "apache",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "See creativecommons.org/licenses/by-nc-sa/2.5/": "cc-by-nc-sa-2.5",
    "A Creative Commons Attribution-ShareAlike work": "cc-by-sa",
    "under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": (
        "gpl,lgpl-2.1"
    ),
    "the GNU Affero GPL v3": "agpl-3.0",
    "LGPLv2.1 or GPLv2": "gpl-2.0,lgpl-2.1",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
    "SPDX-License-Identifier: ((GPL-2.0-or-later WITH Linux-syscall-note) OR ISC) AND Zlib": "gpl-2.0,isc,zlib",
    "SPDX-License-Identifier: ISC. Written at Harvard and MIT": "isc",
    "Das Angeln ist nur mit Lizenz erlaubt.": "",
    "Der Code steht unter der MIT-Lizenz.": "mit",
    "the simplified BSD license": "bsd-2-clause",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "This file is in the public domain.": "public-domain",
    "It is not licensed under the MIT license.": "",
    "It is not covered by the GNU General Public License, version 2.": "gpl",
    "Copyright (c) 2031 Example Ltd. ALL RIGHTS RESERVED": "copyright,reserved",
    "Tous droits réservés.": "reserved",
    "An Apache helicopter with a general, ein Auto mit Anhänger, and a permit license": "",
}


def test_assigns_expected_labels(spark):
    summaries = summarize_licenses(
        detect_licenses(create_documents_df(spark, list(enumerate(EXPECTED_LABELS))))
    ).collect()
    assert {
        list(EXPECTED_LABELS)[row.doc_id]: row.labels for row in summaries
    } == EXPECTED_LABELS
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in summaries
    )


def generate_matching_text(rule, rng):
    """Generate text that matches the rule's signature by expanding its regex groups at random."""

    def expand_group(group):
        repetitions = (
            rng.randint(int(group[3] or 0), int(group[4] or 1)) if group[2] else 1
        )
        return "".join(rng.choices(group[1].split("|"), k=repetitions))

    text = (
        "".join(rule.regexes)
        .replace(r"(?! \d\b)", "")
        .replace(r"\S+", "thing")
        .replace(r"\d", "7")
    )
    text = re.sub(r"\[(.*?)]", lambda char_class: rng.choice(char_class[1]), text)
    num_expanded = 1
    while num_expanded:
        text, num_expanded = re.subn(
            r"\(\?:([^()]*)\)(\?|\{(\d+),(\d+)})?", expand_group, text
        )
    return re.sub(r"(.)\?", lambda optional: rng.choice([optional[1], ""]), text)


def test_every_rule_matches_generated_text_and_is_not_always_suppressed(spark):
    rng = random.Random(0)
    rows = [
        (rule_id, generate_matching_text(rule, rng))
        for rule_id, rule in enumerate(RULES)
        for _ in range(3)
    ]
    labelled_rule_ids = set()
    for row in detect_licenses(create_documents_df(spark, rows)).collect():
        assert row.doc_id in {detection.rule for detection in row.detections}, RULES[
            row.doc_id
        ]
        if RULES[row.doc_id].label in {
            detection.label for detection in row.detections if not detection.suppressed
        }:
            labelled_rule_ids.add(row.doc_id)
    assert [
        rule for rule_id, rule in enumerate(RULES) if rule_id not in labelled_rule_ids
    ] == []


def test_windowed_detection_and_suppression_match_brute_force(spark):
    def suppresses(candidate, other):
        (rule, start, end), (other_rule, other_start, other_end) = candidate, other
        priority_diff = RULES[rule].tier.priority - RULES[other_rule].tier.priority
        contains = (
            start <= other_start
            and other_end <= end
            and (candidate[1:] != other[1:] or rule < other_rule)
        )
        return (
            start < other_end
            and other_start < end
            and (priority_diff > 0 or priority_diff == 0 and contains)
        )

    rng = random.Random(1)
    parts = [
        *EXPECTED_LABELS,
        *(generate_matching_text(rule, rng) for rule in RULES),
        *["filler " * 70] * 20,
    ]
    text = " ".join(rng.sample(parts, len(parts)))
    normalized_text = " ".join(re.findall(WORD_PATTERN, text.lower()))
    expected = {
        (
            rule_id,
            normalized_text.count(" ", 0, match.start(1)),
            normalized_text.count(" ", 0, match.end(1)) + 1,
        )
        for rule_id, rule in enumerate(RULES)
        for match in re.finditer(
            r"(?<!\S)(?={}({})(?!\S))".format(*rule.regexes), normalized_text
        )
    }
    detections = (
        detect_licenses(create_documents_df(spark, [(1, text)])).first().detections
    )
    assert len(RULES) > 300
    assert sorted(
        (detection.rule, detection.start, detection.end, detection.suppressed)
        for detection in detections
    ) == sorted(
        (*candidate, any(suppresses(other, candidate) for other in expected))
        for candidate in expected
    )


def test_runtime_scales_linearly_with_document_length(spark):
    def time_detection(text):
        start_time = time.perf_counter()
        assert (
            summarize_licenses(detect_licenses(create_documents_df(spark, [(1, text)])))
            .first()
            .score
            == 1
        )
        return time.perf_counter() - start_time

    notices = " ".join(generate_matching_text(rule, random.Random(2)) for rule in RULES)
    base_text = notices * (1 + 100_000 // len(notices))
    assert time_detection(base_text) * 20 > time_detection(base_text * 10)


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rules = [
        Rule("inner", "@b c", NAMED),
        Rule("outer", "a @b c", NAMED),
        Rule("same place", "@a b c", NAMED),
        Rule("overlapping", "c @d", NAMED),
        Rule("longer but weaker", "a b c d @e", HINT),
        Rule("weak but apart", "@f", HINT),
    ]
    summary = summarize_licenses(
        detect_licenses(create_documents_df(spark, [(1, "a b c d e f")]), rules)
    ).first()
    assert summary.labels == "outer,overlapping,weak but apart"


@pytest.mark.parametrize(
    "signature", ["no keyword", "(?:@optional )?word", "@this|that", "@two @keywords"]
)
def test_rule_requires_exactly_one_mandatory_keyword(signature):
    with pytest.raises(ValueError, match="keyword"):
        Rule("label", signature, HINT)


def test_rule_requires_bounded_match_length():
    assert (
        Rule("label", r"(?:the |one of the )?@word (?:\S+ ){1,4}end", HINT).max_words
        == 9
    )
    with pytest.raises(ValueError, match="any number"):
        Rule("label", r"@word (?:\S+ )*end", HINT)


def test_base_phrases_match_reference_sql_on_edge_cases(spark, tmp_path):
    texts = [
        "CC-BY cc\n\nby acc by cc bye cc_by",
        "general public licence, General…Public License, GENERAL (PUBLIC) LICENSE",
        "all rİghts reserved all rights reserved éall rights reserved",
        "all rights reserved cc by " * 20_000,
    ]
    append_documents(
        tmp_path, "odd", [*make_edge_case_rows(), *enumerate(texts, start=100)]
    )
    assert collect_multiset(
        license_labels(spark, tmp_path), *BASE_COLUMNS
    ) == run_reference_sql("license_phrase_places", tmp_path)


def test_job_matches_reference_sql_without_python_udfs_or_shuffle(spark, tiny):
    labelled_df = license_labels(spark, tiny)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(labelled_df))
    assert collect_multiset(labelled_df, *BASE_COLUMNS) == run_reference_sql(
        "license_phrase_places", tiny
    )


def test_handles_empty_input(spark):
    assert summarize_licenses(detect_licenses(create_documents_df(spark, []))).isEmpty()
