"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. The four filter
stages return the retained rows unchanged, with all input columns regardless of their names. Any column may be null,
texts are never truncated, and empty input produces empty output. See the operators' docstrings for tie-breaking rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from twinledger.llm.corpus import read_corpus_table
from twinledger.llm.decontamination import drop_contaminated
from twinledger.llm.exact_dedup import drop_exact_duplicates
from twinledger.llm.language_id import drop_unidentified, train_language_model
from twinledger.llm.packing import pack_documents
from twinledger.llm.queries import PACKING_END_ID, WORD_TOKENIZER
from twinledger.llm.simhash import drop_near_duplicates
from twinledger.llm.tasks import WRITE_SETTINGS
from twinledger.llm.tokenization import resolve_tokenizer_path
from twinledger.session import settings
from twinledger.sinks.workspace import (
    exists,
    resolve_output_folder,
    publish_folder,
    short_lived_scratch,
)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled rows and drop texts with no letters or no probable language.

    Null and empty texts are dropped. Unlabelled rows are classified like any other row. If no row is labelled, every
    text that contains a letter is kept.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, including duplicate rows, keeping the longest.

    Ties are broken by smallest id (nulls last), then by row order. Null and empty texts are duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each connected component.

    Two texts are connected if their SimHashes are within Hamming distance 3. Texts with no words, including nulls,
    all have a zero fingerprint and therefore fall into the same group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each document segment with its token ids and their checksum.

    A null or empty text yields only the end token. Null document ids sort last, and duplicate rows are packed once
    per occurrence.
    """
    segments_df = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage writes to a staging directory that is renamed to ``<out_dir>/<name>`` on success and read by the next
    stage. Its scratch tables are deleted immediately. Rerunning with the output directory of an interrupted run
    resumes after the last completed stage, so a different input needs a different output directory.
    """
    output_root = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not exists(spark, f"{output_root}/{name}"):
            staging_path = f"{output_root}/_attempts/{name}-{uuid.uuid4().hex}"
            with short_lived_scratch(spark):
                stage_df = stage(spark, docs, sf_dir)
                with settings(spark, WRITE_SETTINGS):
                    stage_df.write.parquet(staging_path)
            publish_folder(spark, staging_path, f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
