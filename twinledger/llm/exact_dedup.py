"""Exact deduplication of an append-only document directory, as a stateful stream that runs entirely in the JVM.

Texts are duplicates if they are identical after removing ASCII whitespace. The longest original text in each group is
kept, with ties broken by the smallest ID. The RocksDB state has one entry per digest and no TTL. It stores the number
of copies, plus the ID and *locator* (file and row) of the first-seen and retained rows, but no text. When a batch
repeats a digest, the new texts and the first-seen text are fetched by locator and compared in full, so a hash collision
never drops a document. Each match is verified once, and texts with a unique digest are never shuffled.

The state directory contains ``sightings`` (one record per ingested row), ``index`` (the repeated digests and the stream
checkpoint) and ``strays`` (hash collisions: rows whose content differs from the first-seen row of their digest).
Duplicates and file names compress so well that their tables look small enough to broadcast, so joins use merge hints.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    length,
    lit,
    lower,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from twinledger.llm.corpus import document_id, text_or_empty
from twinledger.llm.locators import fetch_rows, row_locator
from twinledger.llm.tasks import materialize
from twinledger.operators.lookup import join_summary
from twinledger.session import DISK_STATE_SETTINGS, settings, task_bytes
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import (
    ScratchTable,
    checkpoint,
    scratch_folder,
    short_lived_scratch,
)
from twinledger.sources.tables import BYTES_PER_BATCH, stream_files
from twinledger.streaming.follow import AVAILABLE_NOW

TEXT_SCHEMA = "doc_id long, text string"
# The fields of ``rank`` are ordered by precedence: the row with the smallest rank in each group is kept.
OCCURRENCE_SCHEMA = """sha256 binary,
    rank struct<shortness: int, unnamed: boolean, doc_id: long, locator: struct<file: string, row: long>>"""

WHITESPACE = " \t\n\x0b\x0c\r"
WAVES_PER_BATCH = 8


@dataclass(frozen=True)
class DuplicateIndex:
    """Incremental index of duplicates in the Parquet files at ``docs_path``. Files may be added but not modified.

    The state key is the first ``digest_bytes`` of the SHA-256. Shorter keys shrink the state and never change the result.
    """

    spark: SparkSession
    docs_path: str
    state_dir: str
    digest_bytes: int = 32
    files_per_batch: int | None = None

    def catch_up(self) -> None:
        """Ingest new files. After a failure, the next call resumes from the last completed batch."""
        texts = self._stream(self.docs_path, TEXT_SCHEMA)
        occurrences = texts.select("doc_id", "text", row_locator(texts)).select(
            *_occurrence_columns()
        )
        AVAILABLE_NOW.run(
            occurrences.writeStream.option("path", self._sightings).format("parquet"),
            f"{self.state_dir}/read",
        )

        new_rows = self._stream(self._sightings, OCCURRENCE_SCHEMA).select(
            self._digest.alias("digest"), "rank"
        )
        # This is the batch timestamp, so a later batch never replaces the first-seen row.
        timestamped = new_rows.withColumn("time", current_timestamp())
        first_seen = F.min(struct("time", "rank"))["rank"].alias("first")
        groups = (
            timestamped.groupBy("digest")
            .agg(*_duplicate_group_aggregates(), first_seen)
            .filter("group_size > 1")
        )
        combined = groups.unionByName(new_rows, allowMissingColumns=True)
        with settings(self.spark, DISK_STATE_SETTINGS):
            writer = combined.writeStream.outputMode("update").foreachBatch(
                lambda batch, _: self._check_hits(batch)
            )
            AVAILABLE_NOW.run(writer, f"{self._index.path}/progress")

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``locator`` per ingested row.

        Null text is treated as empty, and long texts are compared in full. Null IDs sort last in a tie. Remaining ties
        are broken by file and row position, so exactly one row per group is kept. Other columns are never read, and
        empty input produces an empty result.
        """
        rows = (
            self.spark.read.schema(OCCURRENCE_SCHEMA)
            .parquet(self._sightings)
            .withColumn("digest", self._digest)
        )
        if self._index.exists():
            rows = join_summary(
                rows.hint("merge"), self._index.read(), ["digest"], "left"
            ).fillna({"group_size": 1})
            rows = rows.withColumn("keeper", coalesce("keeper", "rank"))
        else:
            rows = rows.withColumns(
                {"keeper": col("rank"), "group_size": lit(1).cast("long")}
            )
        if self._strays.exists():
            collisions = self._strays.read()
            affected = rows.join(collisions, "digest", "left_semi").join(
                collisions, ["digest", "rank"], "left"
            )
            affected = affected.select(
                "digest", "sha256", "rank", struct("digest", "variant").alias("text")
            )
            regrouped = join_summary(
                affected.hint("merge"),
                affected.groupBy("text").agg(*_duplicate_group_aggregates()),
                ["text"],
            )
            rows = rows.join(collisions, "digest", "left_anti").unionByName(
                regrouped.drop("text")
            )
        return rows.select(
            "rank.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("rank") == col("keeper")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
            "rank.locator",
        )

    @property
    def _sightings(self) -> str:
        return f"{self.state_dir}/sightings"

    @property
    def _index(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.state_dir}/index", ["digest"])

    @property
    def _strays(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.state_dir}/strays", ["rank"])

    @property
    def _digest(self) -> Column:
        return substring("sha256", 1, self.digest_bytes)

    def _stream(self, path: str, schema: str) -> DataFrame:
        """Open a file stream whose batch size scales with the cluster, so that a backlog keeps all cores busy."""
        batch_bytes = (
            WAVES_PER_BATCH
            * self.spark.sparkContext.defaultParallelism
            * task_bytes(self.spark)
        )
        return stream_files(
            self.spark,
            path,
            schema,
            self.files_per_batch,
            max(batch_bytes, BYTES_PER_BATCH),
        )

    def _check_hits(self, batch: DataFrame) -> None:
        """Compare batch rows that have a repeated digest with that digest's first-seen row, and upsert the results."""
        with short_lived_scratch(self.spark):
            batch = checkpoint(batch, self.spark)
            groups = batch.filter("rank is null")
            new_rows = batch.filter("rank is not null").select("digest", "rank")
            hits = join_summary(
                new_rows.hint("merge"), groups.select("digest"), ["digest"], "left_semi"
            )
            candidates = materialize(
                hits.union(groups.select("digest", "first")).distinct()
            )
            colliding_digests = materialize(
                _find_digest_collisions(self._with_content(candidates))
            )
            if not colliding_digests.isEmpty():
                self._set_apart(
                    *(
                        df.join(colliding_digests, "digest", "left_semi")
                        for df in (candidates, groups)
                    )
                )
            self._index.upsert(groups.select("digest", "keeper", "group_size"))

    def _set_apart(self, candidates: DataFrame, groups: DataFrame) -> None:
        """Upsert rows whose content differs from their digest's first-seen row.

        Each row's ``variant`` is the rank of the first colliding row with the same content.
        """
        known = groups.select(
            "digest", col("first").alias("rank"), lit(0).alias("seniority")
        )
        if self._strays.exists():
            stored_collisions = self._strays.read().join(groups, "digest", "left_semi")
            known = known.union(stored_collisions.select("digest", "variant", lit(1)))
        rows = known.union(candidates.select("digest", "rank", lit(2)))
        rows = materialize(
            rows.groupBy("digest", "rank").agg(F.min("seniority").alias("seniority"))
        )
        rows = self._with_content(rows).hint("merge").join(rows, ["digest", "rank"])
        representatives = rows.groupBy("content").agg(
            F.min(struct("seniority", "rank")).alias("eldest")
        )
        collisions = join_summary(
            rows.hint("merge"),
            representatives.filter("eldest.seniority > 0"),
            ["content"],
        )
        self._strays.upsert(
            collisions.select("digest", "rank", col("eldest.rank").alias("variant"))
        )

    def _with_content(self, occurrences: DataFrame) -> DataFrame:
        """Re-read distinct (``digest``, ``rank``) rows from their source files, adding the normalised ``content``."""
        table = ScratchTable(self.spark)
        for texts in fetch_rows(occurrences.select("rank.locator"), TEXT_SCHEMA):
            table.append(
                texts.select(*_occurrence_columns(), _normalise_text().alias("content"))
            )
        fetched = table.read(
            StructType.fromDDL(f"{OCCURRENCE_SCHEMA}, content string")
        ).withColumn("digest", self._digest)
        checksum = count("*"), bit_xor(xxhash64("digest", "rank"))
        if fetched.agg(*checksum).first() != occurrences.agg(*checksum).first():
            raise ValueError(
                f"a file of {self.docs_path} has changed since it was taken in"
            )
        return fetched


def find_exact_duplicates(
    spark: SparkSession, docs_path: str, state_dir: str | None = None
) -> DataFrame:
    """Update a `DuplicateIndex` and return its decisions. Without ``state_dir``, the index is built from scratch."""
    index = DuplicateIndex(spark, docs_path, state_dir or scratch_folder(spark))
    index.catch_up()
    return index.decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `DuplicateIndex.decisions` marks as kept, preserving all input columns."""
    spark = docs.sparkSession
    path = _ensure_parquet_path(docs)
    join_keys = xxhash64("locator.file").alias("file"), col("locator.row").alias(
        "position"
    )
    duplicates = materialize(
        find_exact_duplicates(spark, path).filter(~col("kept")).select(*join_keys)
    )
    source = spark.read.schema(docs.schema).parquet(path)
    source = source.select(row_locator(source), struct("*").alias("row"))
    return (
        source.select(*join_keys, "row")
        .join(duplicates, duplicates.columns, "left_anti")
        .select("row.*")
    )


def _normalise_text() -> Column:
    text = text_or_empty()
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def _occurrence_columns() -> tuple[Column, Column]:
    """Derive the `OCCURRENCE_SCHEMA` columns from ``doc_id``, ``text`` and ``locator``."""
    negative_length = -length(text_or_empty())
    is_null_id = isnull("doc_id")
    rank = struct(
        negative_length.alias("shortness"),
        is_null_id.alias("unnamed"),
        document_id(),
        "locator",
    )
    return unhex(sha2(_normalise_text(), 256)).alias("sha256"), rank.alias("rank")


def _duplicate_group_aggregates() -> tuple[Column, Column]:
    return F.min("rank").alias("keeper"), count("*").alias("group_size")


def _find_digest_collisions(hits: DataFrame) -> DataFrame:
    """Return digests with more than one distinct content. Each task shuffles one copy, however large the group is."""
    contents = hits.select("digest", "content").distinct()
    return contents.groupBy("digest").count().filter("count > 1").select("digest")


def _ensure_parquet_path(docs: DataFrame) -> str:
    """Return the source path if ``docs`` is a plain Parquet scan; otherwise write a scratch copy and return its path."""
    spark = docs.sparkSession
    files = docs.inputFiles()
    if files:
        first_file = unquote(files[0])
        for uri in [first_file] * (len(files) == 1) + [first_file.rpartition("/")[0]]:
            for path in {
                uri,
                uri.removeprefix("file://"),
                uri.replace("file://", "file:"),
            }:
                if docs.sameSemantics(spark.read.schema(docs.schema).parquet(path)):
                    return path
    path = f"{scratch_folder(spark)}/documents"
    docs.write.parquet(path)
    return path
