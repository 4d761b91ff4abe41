"""Jobs that run each corpus operator on a data directory's ``documents``, ``benchmark``, ``pages`` or ``embeddings``.

Where an operator returns text or token ids, the job reports checksums instead.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from twinledger.llm.clustering import (
    KMeansConfig,
    cluster_embeddings,
    describe_clusters,
)
from twinledger.llm.collocations import find_collocations, rank_collocations
from twinledger.llm.corpus import read_corpus_table
from twinledger.llm.decontamination import flag_contamination
from twinledger.llm.exact_dedup import find_exact_duplicates
from twinledger.llm.language_id import identify_languages, train_language_model
from twinledger.llm.licenses import detect_licenses, summarize_licenses
from twinledger.llm.mixing import MixtureConfig, plan_mixture
from twinledger.llm.packing import pack_documents
from twinledger.llm.simhash import find_near_duplicate_groups
from twinledger.llm.substring_dedup import remove_repeated_substrings
from twinledger.llm.token_counts import count_tokens
from twinledger.llm.token_store import read_token_store, write_token_store
from twinledger.llm.tokenization import TOKEN_ID_DTYPE, resolve_tokenizer_path
from twinledger.llm.warc import build_page_catalog, read_warc, write_warc
from twinledger.operators.python_tasks import map_batches
from twinledger.sinks.workspace import resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
STORE_END_ID = 2
TOKEN_LIMIT = 512
NUM_FOLDS = 5
PHRASES_PER_LANGUAGE = 2000
SOURCE_WEIGHTS = 5, 2, 1
EMBEDDING_DIMENSIONS = 64


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say for every document whether it holds benchmark items, verbatim or with other numbers, names or units."""
    return flag_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each document piece."""
    pieces_df = pack_documents(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to Parquet, read them back, and return each document's offset and checksum."""
    path = f"{resolve_output_folder(spark, out_dir)}/tokens"
    write_token_store(
        _read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )

    def compute_checksums(batches):
        for batch in batches:
            *metadata, token_ids = batch.columns
            yield *metadata, [
                zlib.crc32(ids.values.to_numpy().astype(TOKEN_ID_DTYPE))
                for ids in token_ids
            ]

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(read_token_store(spark, path), compute_checksums, schema)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removal counts and a hash of its remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(
        _read_documents(spark, data_dir), width=100
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses and rights statements in its text."""
    return summarize_licenses(detect_licenses(_read_documents(spark, data_dir)))


def exact_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical copy of its text. Reruns with the same output directory hash only new files."""
    state_dir = f"{resolve_output_folder(spark, out_dir)}/duplicates"
    return find_exact_duplicates(
        spark, f"{data_dir}/documents.parquet", state_dir
    ).drop("locator")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict the language of every document."""
    docs_df = _read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df.filter(~_is_held_out()))
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of three.
    """
    groups_df = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those with more than 512 tokens."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, then read them back into a page catalog."""
    archive_dir = f"{resolve_output_folder(spark, out_dir)}/archives"
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return build_page_catalog(read_warc(spark, archive_dir))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's 2000 most cohesive phrases of two to four words."""
    ranked_df = rank_collocations(
        find_collocations(_read_documents(spark, data_dir)), PHRASES_PER_LANGUAGE
    )
    return ranked_df.selectExpr(
        "group as lang",
        "rank",
        "phrase",
        "count as a",
        "left_count as l",
        "right_count as r",
        "words as n",
        "score",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mixture with source weights cycling through 5, 2, 1, and report the words used per document."""
    plan_df = plan_mixture(
        _read_documents(spark, data_dir), MixtureConfig(SOURCE_WEIGHTS)
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the embeddings (16 clusters, three iterations) and return each vector's distance and the inertias."""
    clustering = cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"),
        KMeansConfig(EMBEDDING_DIMENSIONS),
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
        "centroid_sha256"
    )
    clusters_df = describe_clusters(clustering).select(
        "cluster", "cluster_inertia", "inertia", digest
    )
    return clustering.assignments.join(broadcast(clusters_df), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Select one holdout fold by the CRC-32 of the id cast to string. Rows with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))
