"""Shared document schema conventions and helpers for corpus operators.

A document table has an integer ``doc_id`` and a string ``text``. Operators select these first, so
other columns never collide with their own. IDs may be null or duplicated: the document key is the ID
plus a hash of the text, and rows with the same key are treated as the same document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from twinledger.operators.lookup import join_summary

DOCUMENT_KEY = ("doc_id", "text_hash")
PASSAGE_LENGTH = 1 << 18


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def utf8(name: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary").alias("utf8")


def identity() -> tuple[Column, Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return document_id(), xxhash64(text_or_empty()).alias("text_hash")


def count_corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which is used to choose the number of tasks."""
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def join_on_document_key(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames on `DOCUMENT_KEY`. The join is null-safe: null IDs match each other."""
    join_key = struct(*DOCUMENT_KEY)
    results = results.withColumn("document", join_key).drop(*DOCUMENT_KEY)
    return join_summary(
        rows.withColumn("document", join_key), results, ["document"], how
    ).drop("document")


def nest_original_columns(docs: DataFrame) -> DataFrame:
    """Select `DOCUMENT_KEY` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*identity(), struct("*").alias("row"))


def runs(rows: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """Batch consecutive rows, ending each batch once the total length of the rows' last fields reaches ``size``."""
    batch, batch_length = [], 0
    for row in rows:
        batch.append(row)
        batch_length += max(1, len(row[-1]))
        if batch_length >= size:
            yield batch
            batch, batch_length = [], 0
    if batch:
        yield batch


def passages[Text: (str, bytes)](
    text: Text, boundary: str = r"(?<=\S)[ \t\n\r]"
) -> Iterator[Text]:
    """Split a long text into chunks before ``boundary`` matches, so its words need not all be in memory at once."""
    start = 0
    while len(text) - start > PASSAGE_LENGTH:
        match = re.compile(
            boundary if isinstance(text, str) else boundary.encode()
        ).search(text, start + PASSAGE_LENGTH)
        if not match:
            break
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
