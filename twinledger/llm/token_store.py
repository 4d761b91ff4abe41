"""Store a tokenized corpus as Parquet, supporting document lookups, token range reads and metadata-only scans.

``<path>/documents`` has one file per shard, sorted by document id, with each document's token ids in an array column.
``<path>/shards`` holds each shard's offset in the token stream. It is written last and serves as the commit marker.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from twinledger.llm.corpus import count_corpus_bytes, identity, utf8
from twinledger.llm.tasks import WRITE_SETTINGS, estimate_task_count
from twinledger.llm.tokenization import encode_documents, broadcast_tokenizer
from twinledger.operators.python_tasks import map_rows
from twinledger.session import settings

DOCUMENT_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, token_ids array<int>"
)
SHARD_SCHEMA = "shard int, shard_start long, shard_tokens long"
MAX_BROADCAST_SHARDS = 4_000_000  # 12 bytes each


@dataclass(frozen=True)
class StoreLayout:
    """Parquet layout settings. A selective read decodes at least a page and at most a row group.

    ``dictionary`` encoding bit-packs token ids to the width needed for a row group's vocabulary; ``delta`` bit-packs
    their differences and needs no dictionary page. The ascending metadata columns are always delta-encoded.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = (
        2 << 20
    )  # Spark decodes one row group at a time, expanding it about 20x
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )

    def writer_options(self) -> dict[str, object]:
        """Return the options for Spark's Parquet writer, which adds column and offset indexes for all pages."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much for the default page size check interval of 100 rows or more.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    layout: StoreLayout = StoreLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize the documents, append ``eos_id`` to each, and write them to a new token store.

    A null or empty text is stored as just the EOS token, and each text is one row regardless of length. Null ids sort
    last, and ties on id are broken by text hash. Duplicate rows are preserved, extra columns are ignored, and empty
    input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_shard(rows):
        shard, offset = TaskContext.get().partitionId(), 0
        for doc_id, token_ids in encode_documents(rows, tokenizer.value, eos_id):
            yield doc_id, shard, offset, len(token_ids), token_ids.view(np.int32)
            offset += len(token_ids)

    documents = map_rows(
        _range_partition_by_id(docs, shards), encode_shard, DOCUMENT_SCHEMA
    )
    with settings(spark, WRITE_SETTINGS):
        documents.write.options(**layout.writer_options()).parquet(f"{path}/documents")

    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    # The unpartitioned window is safe because it has only one row per file.
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.select(
        "shard", shard_start.alias("shard_start"), "shard_tokens"
    ).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids`` for each document.

    Filters on ``doc_id`` are pushed down to skip files, row groups and pages. ``token_ids`` is read only if selected.
    """
    return _with_global_offsets(_read_documents(spark, path), _read_shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the `read_token_store` rows that overlap the token range ``[start, stop)``, sliced to that range."""
    shards = _read_shards(spark, path)
    shards = shards.filter(
        (col("shard_start") < stop) & (col("shard_start") + col("shard_tokens") > start)
    )
    first, last = shards.agg(F.min(struct("*")), F.max(struct("*"))).first()
    documents = _read_documents(spark, path)
    shard = col("shard")
    offset = col("start_in_shard")
    if first is None or start >= stop:
        return _with_global_offsets(documents.limit(0), shards)

    # Page index pushdown only works with literals, so look up the first document's offset in the metadata columns.
    preceding_docs = documents.filter(
        (shard == first.shard) & (offset <= max(0, start - first.shard_start))
    )
    first_offset = preceding_docs.agg(F.max(offset)).first()[0]
    documents = documents.filter(
        (shard > first.shard) | ((shard == first.shard) & (offset >= first_offset))
    )
    documents = documents.filter(
        (shard < last.shard)
        | ((shard == last.shard) & (offset < stop - last.shard_start))
    )

    slice_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
    token_ids = F.slice(
        "token_ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
    )
    return _with_global_offsets(documents, shards).withColumns(
        {"start": slice_start, "n_tokens": length, "token_ids": token_ids}
    )


def _range_partition_by_id(docs: DataFrame, shards: int | None) -> DataFrame:
    """Return ``doc_id`` and ``utf8``, range-partitioned by id. Partition boundaries do not affect read results."""
    shards = shards or estimate_task_count(docs.sparkSession, count_corpus_bytes(docs))
    sort_keys = asc_nulls_last("doc_id"), "text_hash"
    keyed_docs = docs.select(*identity(), spark_partition_id().alias("origin"), utf8())
    return (
        keyed_docs.repartitionByRange(shards, *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "utf8")
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{path}/documents")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    if shards.count() <= MAX_BROADCAST_SHARDS:
        shards = broadcast(shards)
    global_offset = col("shard_start") + col("start_in_shard")
    return documents.join(shards, "shard").select(
        "doc_id", global_offset.alias("start"), "n_tokens", "token_ids"
    )
