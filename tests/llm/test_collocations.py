"""Test collocation extraction against brute-force n-gram counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_rows,
    collect_multiset,
    run_reference_sql,
)
from twinledger.llm import bloom, collocations, stripes
from twinledger.llm.collocations import (
    PhraseConfig,
    find_collocations,
    rank_collocations,
)
from twinledger.llm.queries import top_collocations

SCHEMA = "lang string, text string"
COLUMNS = (
    "group",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "words",
    "score",
)


def count_phrases(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", clause)
            for n in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(n)))
                )
    return counts


def reference_collocations(rows, config, top_k):
    result = Counter()
    for lang, freq in count_phrases(rows, config.max_words).items():
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= config.min_count
        }
        subsumed = {
            candidate[start:end]
            for candidate in candidates
            for end in range(len(candidate) + 1)
            for start in range(end)
            if end - start < len(candidate)
            and 100 * freq[candidate]
            >= config.subsumed_percent * freq[candidate[start:end]]
        }
        scored = []
        for phrase in candidates - subsumed:
            split_counts = (
                (freq[phrase[:split]], freq[phrase[split:]])
                for split in range(1, len(phrase))
            )
            left_count, right_count = min(
                split_counts, key=lambda counts: 2_000_000 * freq[phrase] // sum(counts)
            )
            scored.append(
                (
                    -(2_000_000 * freq[phrase] // (left_count + right_count)),
                    -freq[phrase],
                    b" ".join(phrase),
                    left_count,
                    right_count,
                )
            )
        for rank, (neg_score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[:top_k], start=1
        ):
            result[
                lang,
                rank,
                phrase.decode(),
                -neg_count,
                left_count,
                right_count,
                total_words,
                -neg_score,
            ] += 1
    return result


def collect_ranked_collocations(docs, config, top_k):
    return collect_multiset(
        rank_collocations(find_collocations(docs, phrases=config), top_k), *COLUMNS
    )


def make_multilingual_rows():
    rng = random.Random(3)
    tokens = [*"aAbcdÉé", "😀", "￿", "\0", "\xa0", "x-y", "New York City", "a a a a a"]
    separators = [" "] * 12 + ["\t", "  ", ". ", "\x0b", "\r\n", "?"]
    texts = [
        "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(300))
        for _ in range(40)
    ]
    rows = [(rng.choice(["en", "de", "und", "", None]), text) for text in texts]
    return [
        *rows,
        *rows[:3],
        *[("fr", text) for text in EDGE_CASE_TEXTS] * 3,
        ("it", generate_text(1, 60_000)),
        ("la", None),
    ]


@pytest.mark.parametrize(
    "phrases, places",
    [(PhraseConfig(min_count=3), 10_000), (PhraseConfig(3, 1, 50), 5)],
)
def test_matches_brute_force(spark, phrases, places):
    rows = make_multilingual_rows()
    assert collect_ranked_collocations(
        create_documents_df(spark, rows, SCHEMA), phrases, places
    ) == reference_collocations(rows, phrases, places)


def test_results_unchanged_by_small_bands_buckets_fan_out_batches_and_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(stripes, "BUCKET_ENTRIES", 200)
    monkeypatch.setattr(stripes, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(stripes, "BAND_OCCURRENCES", 10)
    monkeypatch.setattr(bloom, "MAX_WORDS", 2)
    session = spark.newSession()
    rows = make_multilingual_rows()[:12]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    config = PhraseConfig(min_count=2)
    assert collect_ranked_collocations(
        create_documents_df(session, rows, SCHEMA), config, 300
    ) == reference_collocations(rows, config, 300)


def test_skewed_stripe_is_split_into_bands_that_sum_to_prefix_count(spark, monkeypatch):
    monkeypatch.setattr(stripes, "BAND_OCCURRENCES", 20)
    text = "".join(f"the w{i}. " * 2 for i in range(100)) + "the end. the"
    texts_df = spark.createDataFrame(
        [(b"en", text.encode())] * 2, "group binary, utf8 binary"
    )
    bands = [
        row.next
        for row in stripes.frequent_stripes(texts_df, 2, 3)
        .filter("prefix = 'the'")
        .collect()
    ]
    assert sum(map(Counter, bands), Counter()) == {
        **{f"w{i}": 4 for i in range(100)},
        stripes.OTHER: 4,
    }
    assert max(map(len, bands)) < 25


def test_subsumption_includes_dropped_phrases_and_ties_use_first_split(spark):
    rows = (
        [("en", "a b c d")] * 64
        + [("en", "b c d")] * 16
        + [("en", "b c")] * 20
        + [("en", "x y z")] * 30
    )
    collocations_df = find_collocations(create_documents_df(spark, rows, SCHEMA))
    assert collect_multiset(
        collocations_df, "phrase", "score", "left_count", "right_count"
    ) == Counter([("a b c d", 888_888, 64, 80), ("x y z", 1_000_000, 30, 30)])


def test_scores_are_exact_when_products_overflow_int64(spark, monkeypatch):
    bigram_count = 3 * 10**17 - 1
    unigram_count = 4 * 10**17
    stripe_data = {
        "group": ["en"] * 3,
        "prefix": ["", "a", "b"],
        "next": pa.array(
            [
                {"a": unigram_count, "b": unigram_count},
                {"b": bigram_count, "": unigram_count - bigram_count},
                {"": unigram_count},
            ],
            pa.map_(pa.string(), pa.int64()),
        ),
    }
    monkeypatch.setattr(
        collocations,
        "frequent_stripes",
        lambda *_: spark.createDataFrame(pa.table(stripe_data)),
    )
    assert collect_multiset(
        find_collocations(create_documents_df(spark, [], SCHEMA)), "phrase", "score"
    ) == {("a b", 749_999): 1}


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "one")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    docs = create_documents_df(spark, rows, SCHEMA).withColumn("group", lit(1))
    assert not collect_ranked_collocations(docs, PhraseConfig(min_count=1), 5)


def test_job_matches_reference_on_sample_data(spark, tiny):
    expected = reference_collocations(
        read_rows(tiny, "documents", "lang", "text"), PhraseConfig(), 2000
    )
    assert expected and collect_multiset(
        top_collocations(spark, tiny)
    ) == expected == run_reference_sql("top_collocations", tiny)
