"""Language identification by logistic regression on TF-IDF weighted character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    arrow_udf,
    col,
    inline,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    xxhash64,
)

from twinledger.llm.corpus import document_id, utf8
from twinledger.llm.ftrl import (
    EXAMPLE_SCHEMA,
    Ftrl,
    SparseWeights,
    calibrate_temperature,
    softmax,
)
from twinledger.llm.tasks import materialize
from twinledger.operators.python_tasks import map_rows, prepare_workers

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS
CALIBRATION_INTERVAL = 5
HASHED_AT_ONCE = 1 << 18

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with per-feature ``idf``, sparse per-language ``weights`` and a calibrated ``temperature``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float = 1.0

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most probable language and its probability, breaking ties alphabetically."""
        if not self.languages or not _LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0
        probabilities = softmax(
            self.weights.logits(*compute_tf_idf(text, self.idf)) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        row = {
            "languages": pa.array([self.languages], pa.list_(pa.string())),
            "idf": [self.idf],
            **{
                name: [getattr(self.weights, name)]
                for name in ("starts", "labels", "values")
            },
            "temperature": [self.temperature],
        }
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by `save`."""
        row = spark.read.parquet(path).first()
        weight_arrays = (
            np.array(row.starts),
            np.array(row.labels, np.int32),
            np.array(row.values, np.float32),
        )
        weights = SparseWeights(len(row.languages), *weight_arrays)
        return cls(
            tuple(row.languages),
            np.array(row.idf, np.float32),
            weights,
            row.temperature,
        )


def train_language_model(
    docs: DataFrame, examples_per_language: int = 2000, ftrl: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all of these rows. The classifier is fitted on a sample of at most
    ``examples_per_language`` distinct, untruncated texts per language, a fifth of which is held out for calibration.
    Training is deterministic. If no rows qualify, the model has no languages. The number of languages is not limited,
    because each one only stores weights for the n-grams in its own texts.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select(col("lang").cast("string"), utf8()).withColumn(
        "draw", xxhash64("lang", "utf8")
    )
    text_counts = dict(
        labelled.groupBy("lang").agg(approx_count_distinct("draw")).collect()
    )
    languages = tuple(sorted(text_counts))
    if not languages:
        return LanguageModel(
            (),
            np.ones(NUM_FEATURES, np.float32),
            SparseWeights.zeros(NUM_FEATURES, 0, np.zeros(0, np.int64)),
        )
    idf = _compute_idf(labelled.select("utf8"))
    labels = {language: label for label, language in enumerate(languages)}

    def vectorize(rows):
        for language, text, sample_hash in rows:
            features, values = compute_tf_idf(text.decode(errors="replace"), idf)
            yield sample_hash, labels[language], features.tobytes(), values.tobytes()

    examples = materialize(
        map_rows(
            _sample_per_language(labelled, text_counts, examples_per_language),
            vectorize,
            EXAMPLE_SCHEMA,
        )
    )
    # Skip the holdout for languages with very few texts, which need all of them for training.
    holdout_labels = [
        label
        for label, language in enumerate(languages)
        if text_counts[language] >= 2 * CALIBRATION_INTERVAL
    ]
    is_holdout = col("label").isin(holdout_labels) & (
        pmod("draw", lit(CALIBRATION_INTERVAL)) == 0
    )
    weights = ftrl.fit(examples.filter(~is_holdout), NUM_FEATURES, len(languages))
    return LanguageModel(
        languages,
        idf,
        weights,
        calibrate_temperature(examples.filter(is_holdout), weights),
    )


def predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Apply `LanguageModel.predict` to the ``text`` column, returning a struct of ``lang_pred`` and ``score``."""
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_model.value.predict(text.as_py().decode(errors="replace"))
            for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return arrow_udf(predict, "lang_pred string, score double")(utf8())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row, based only on its full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    IDs may be null or duplicated, other columns are ignored, and empty input produces empty output.
    """
    predictions = docs.select(
        document_id(), predict_language(docs.sparkSession, model).alias("language")
    )
    return predictions.select("doc_id", "language.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a probability of at least ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so in that case only rows without any letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash the text's lowercase character n-grams and return the sorted feature indices with their counts."""
    text = f" {text.lower()} "
    if len(text) <= HASHED_AT_ONCE:
        return np.unique(_hash_ngrams(text), return_counts=True)
    counts = np.zeros(NUM_FEATURES, np.int64)
    for start in range(0, len(text), HASHED_AT_ONCE):
        features = _hash_ngrams(
            text[start : start + HASHED_AT_ONCE + MAX_NGRAM_LENGTH - 1]
        )
        counts += np.bincount(features, minlength=NUM_FEATURES)
    features = np.flatnonzero(counts).astype(np.int32)
    return features, counts[features]


def compute_tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's L2-normalized sparse TF-IDF vector, using log-scaled term frequencies."""
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the feature index of each n-gram that starts within the first `HASHED_AT_ONCE` characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = np.ones(len(code_points), np.uint32)
    features = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[: len(code_points) - offset] ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        features.append(hashes[:HASHED_AT_ONCE] >> 32 - FEATURE_BITS)
    return np.concatenate(features).view(np.int32)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(rows):
        doc_freqs = np.zeros(
            NUM_FEATURES + 1, np.int64
        )  # The last element holds the total document count.
        for (text,) in rows:
            doc_freqs[count_ngrams(text.decode(errors="replace"))[0]] += 1
            doc_freqs[NUM_FEATURES] += 1
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    counts = map_rows(
        texts, count_doc_freqs, "feature array<long>, documents array<long>"
    )
    counts = (
        counts.select(inline(arrays_zip("feature", "documents")))
        .groupBy("feature")
        .sum("documents")
    )
    features, sums = (column.to_numpy() for column in counts.toArrow().columns)
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[features] = sums
    return (
        1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    ).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language by lowest ``draw`` hash, prefiltering to keep the shuffle small."""
    fractions = map_from_arrays(
        lit(list(text_counts)),
        lit([1.25 * limit / count for count in text_counts.values()]),
    )
    candidates = labelled.filter(
        col("draw") / 2.0**64 + 0.5 <= fractions[col("lang")]
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= limit).drop("rank")
