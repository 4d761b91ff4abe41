"""Test language identification on held-out documents and its components against reference implementations."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_rows,
    collect_multiset,
)
from twinledger.llm import ftrl as ftrl_module
from twinledger.llm import language_id
from twinledger.llm.corpus import read_corpus_table
from twinledger.llm.ftrl import (
    EXAMPLE_SCHEMA,
    Ftrl,
    SparseWeights,
    calibrate_temperature,
    softmax,
)
from twinledger.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
    count_ngrams,
    train_language_model,
)
from twinledger.llm.queries import document_languages

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark, tiny):
    return train_language_model(read_corpus_table(spark, tiny, "documents"))


def test_held_out_accuracy_and_calibration(spark, data_root):
    languages = dict(read_rows(f"{data_root}/sf0.01", "documents", "doc_id", "lang"))
    rows = document_languages(spark, f"{data_root}/sf0.01").collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(b"%d" % i) % 5 == 0 for i in languages
    }
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_predictions_are_independent_of_held_out_labels_sources_and_partitioning(
    spark, tiny, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    overrides = {
        "lang": when(is_held_out, "zz").otherwise(col("lang")),
        "source": lit("other"),
    }
    docs = read_corpus_table(spark, tiny, "documents").withColumns(overrides)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_multiset(
        document_languages(spark, str(tmp_path))
    ) == collect_multiset(document_languages(spark, tiny))


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        create_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    expected_undetermined = {
        (doc_id, 0)
        for doc_id, text in make_edge_case_rows()
        if not any(map(str.isalpha, text or ""))
    }
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == expected_undetermined
    assert all(
        0 <= row.score <= 1 and row.lang_pred in (*model.languages, "und")
        for row in predictions
    )


def test_drops_only_unidentified_documents(spark, tiny, model):
    valid_rows = read_rows(tiny, "documents", "doc_id", "text")
    docs = create_documents_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, valid_rows[1][1]),
            (0, None),
            (None, "12 + 7"),
            (1, "未知の言語で書かれた文章"),
        ],
    )
    filtered_df = drop_unidentified(docs, model)
    assert collect_multiset(filtered_df) == collect_multiset(
        create_documents_df(
            spark, [*valid_rows, valid_rows[0], (None, valid_rows[1][1])]
        )
    )
    assert get_physical_plan(filtered_df).count(
        "predict("
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_learns_single_example_language_despite_class_imbalance(spark):
    rows = [
        (1, "жил да был", "ru"),
        (2, None, "de"),
        (3, "123", "fr"),
        (4, "abc", None),
    ]
    rows += [(5, generate_text(1, 30), "xx")] * 500
    trained_model = train_language_model(
        create_documents_df(spark, rows, LABELLED_SCHEMA), examples_per_language=10
    )
    assert trained_model.languages == ("ru", "xx")
    assert [
        trained_model.predict(text)[0] for text in ("был жил", generate_text(2, 30))
    ] == ["ru", "xx"]


@pytest.mark.parametrize("rows", [[], [(1, "words", None), (2, "42", "en")]])
def test_empty_model_predicts_undetermined_and_keeps_alphabetic_text(spark, rows):
    docs = create_documents_df(spark, rows, LABELLED_SCHEMA)
    empty_model = train_language_model(docs)
    assert collect_multiset(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == Counter([("und", 0)] * len(rows))
    assert [row.doc_id for row in drop_unidentified(docs, empty_model).collect()] == [
        1
    ] * bool(rows)


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    assert LanguageModel.load(spark, f"{tmp_path}/model").predict(
        generate_text(1, 9)
    ) == model.predict(generate_text(1, 9))


@pytest.mark.parametrize("at_once", [5, 1000])
def test_ngram_counts_are_independent_of_batch_size(monkeypatch, at_once):
    monkeypatch.setattr(language_id, "HASHED_AT_ONCE", at_once)
    padded = " a banana bandana, é "
    ngram_counts = Counter(
        padded[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(padded) - size + 1)
    )
    assert sorted(count_ngrams("A banana bandana, É")[1]) == sorted(
        ngram_counts.values()
    )


class ReferenceFtrl:
    """Reference implementation of per-coordinate FTRL updates, with state keyed by (feature, label)."""

    def __init__(self, ftrl, labels, examples):
        self.ftrl = ftrl
        self.labels = labels
        self.z = Counter()
        self.n = Counter()
        self.cells = {
            (feature, label) for label, vector in examples for feature in vector
        }

    def weight(self, cell):
        thresholded = math.copysign(
            max(abs(self.z[cell]) - self.ftrl.l1, 0), -self.z[cell]
        )
        return thresholded / (
            (self.ftrl.beta + math.sqrt(self.n[cell])) / self.ftrl.alpha + self.ftrl.l2
        )

    def probabilities(self, vector):
        exp_logits = [
            math.exp(sum(x * self.weight((f, label)) for f, x in vector.items()))
            for label in range(self.labels)
        ]
        return [value / sum(exp_logits) for value in exp_logits]

    def learn(self, examples):
        for label, vector in examples:
            probabilities = self.probabilities(vector)
            for cell in self.cells & {
                (feature, candidate_label)
                for feature in vector
                for candidate_label in range(self.labels)
            }:
                gradient = vector[cell[0]] * (
                    probabilities[cell[1]] - (cell[1] == label)
                )
                sigma = (
                    math.sqrt(self.n[cell] + gradient**2) - math.sqrt(self.n[cell])
                ) / self.ftrl.alpha
                self.z[cell] += gradient - sigma * self.weight(cell)
                self.n[cell] += gradient**2

    def mix(self, shards):
        initial_state, shard_states = (self.z, self.n), []
        for shard in shards:
            self.z, self.n = map(Counter, initial_state)
            self.learn(shard)
            shard_states.append((self.z, self.n))
        self.z, self.n = (
            Counter(
                {c: sum(state[c] for state in states) / len(states) for c in self.cells}
            )
            for states in zip(*shard_states)
        )


def test_ftrl_updates_match_reference_and_zero_out_weak_features():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.3, l2=0.1)
    examples = [(step % 3, {step % 3: 1.0, 3: 0.01}) for step in range(30)]
    reference = ReferenceFtrl(ftrl, 3, examples)
    reference.learn(examples)

    sparse_weights = SparseWeights.zeros(
        4, 3, np.array([3 * f + label for f, label in sorted(reference.cells)])
    )
    state = np.zeros((2, 6))
    ftrl.learn(
        sparse_weights,
        state,
        (
            (label, np.array([*vector]), np.array([*vector.values()]))
            for label, vector in examples
        ),
    )
    weights = ftrl.weights(*state)
    assert weights == pytest.approx(
        [reference.weight(cell) for cell in sorted(reference.cells)]
    )
    assert weights[:3].all() and not weights[3:].any()


def test_training_matches_python_reference(spark, monkeypatch):
    def count_char_ngrams(text):
        padded = f" {text.lower()} "
        return Counter(
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        )

    def compute_tfidf(text):
        idf = {
            ngram: 1 + math.log((1 + len(rows)) / (1 + doc_frequencies[ngram]))
            for ngram in count_char_ngrams(text)
        }
        values = {
            ngram: (1 + math.log(count)) * idf[ngram]
            for ngram, count in count_char_ngrams(text).items()
        }
        return {
            ngram: value / math.hypot(*values.values())
            for ngram, value in values.items()
        }

    monkeypatch.setattr(ftrl_module, "SHARD_EXAMPLES_PER_LABEL", 3)
    rng = random.Random(1)
    alphabets = {"aa": "aab c", "bb": "abB c", "cc": "abcc "}
    rows = [
        (0, "".join(rng.choices(alphabets[lang], k=25)), lang)
        for lang in [*alphabets] * 6
    ]
    docs = create_documents_df(spark, rows, LABELLED_SCHEMA)
    doc_frequencies = Counter(
        ngram for row in rows for ngram in count_char_ngrams(row[1])
    )
    hash_ordered_rows = sorted(
        docs.selectExpr(
            "xxhash64(lang, text) as draw", "pmod(xxhash64(draw), 2)", "lang", "text"
        ).collect()
    )
    examples = [
        (shard, ([*alphabets].index(lang), compute_tfidf(text)))
        for _, shard, lang, text in hash_ordered_rows
    ]
    reference = ReferenceFtrl(Ftrl(), 3, [example for _, example in examples])
    for _ in range(Ftrl.epochs):
        reference.mix(
            [
                [example for shard, example in examples if shard == shard_id]
                for shard_id in (0, 1)
            ]
        )

    trained_model = train_language_model(docs)
    for text in ("".join(rng.choices("abc ", k=30)) for _ in range(20)):
        score, language = max(
            zip(reference.probabilities(compute_tfidf(text)), alphabets)
        )
        assert trained_model.predict(text) == (language, pytest.approx(score, abs=1e-4))


def test_learns_300_languages_with_sparse_weights(spark):
    def sample_text(language):
        return "".join(
            rng.choices(
                random.Random(language).sample("abcdefghijklmnopqrstuvwxyz", 5), k=120
            )
        )

    rng = random.Random(0)
    docs = create_documents_df(
        spark,
        [(0, sample_text(i % 300), f"l{i % 300}") for i in range(3600)],
        LABELLED_SCHEMA,
    )
    trained_model = train_language_model(docs)
    assert (
        np.mean(
            [trained_model.predict(sample_text(i))[0] == f"l{i}" for i in range(300)]
        )
        > 0.97
    )
    assert len(trained_model.weights.values) < 300 * 250
    with pytest.raises(ValueError, match="raise max_weights"):
        train_language_model(docs, ftrl=Ftrl(max_weights=1000))


def test_breaks_prediction_ties_alphabetically(model):
    zero_weight_model = replace(
        model, weights=replace(model.weights, values=model.weights.values * 0)
    )
    assert zero_weight_model.predict("anything") == (
        min(model.languages),
        1 / len(model.languages),
    )


def test_calibration_recovers_temperature_of_overconfident_logits(spark):
    rng = np.random.default_rng(0)
    features = np.arange(3, dtype=np.int32)
    logits = rng.normal(size=(5000, 3)).astype(np.float32) * 2
    rows = [
        (
            0,
            int(rng.choice(3, p=softmax(row_logits))),
            features.tobytes(),
            row_logits.tobytes(),
        )
        for row_logits in logits
    ]
    scaled_weights = SparseWeights(3, np.arange(4), features, np.full(3, 4, np.float32))
    assert calibrate_temperature(
        spark.createDataFrame(rows, EXAMPLE_SCHEMA), scaled_weights
    ) == pytest.approx(4, rel=0.1)
