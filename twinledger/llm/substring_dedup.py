"""Exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Finding duplicate windows of ``width`` bytes does not require ordering suffixes beyond that depth, so no full suffix
array is built. Spark partitions the suffixes into buckets by anchor (see `stretches`), and each task runs an MSD radix
sort on its buckets to depth ``width`` (see `suffix_sort`). The groups that remain equal are exactly the duplicate
windows. Hashes are used only for partitioning; equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from twinledger.llm.arrays import is_run_start
from twinledger.llm.corpus import count_corpus_bytes, document_id, utf8, text_or_empty
from twinledger.llm.stretches import (
    MIN_WIDTH,
    WindowSpans,
    split_into_spans,
    expected_windows_per_span,
)
from twinledger.llm.tasks import materialize, estimate_task_count
from twinledger.operators.lookup import join_summary
from twinledger.operators.python_tasks import map_batches, map_rows

POSITION_SCHEMA = "doc long, tie long, start int, windows int"
SPAN_SCHEMA = f"anchor long, {POSITION_SCHEMA}, content binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

MAX_DOC_ID = (1 << 63) - 1
SPANS_PER_CHUNK = 4096
# Bounds on the hot-anchor threshold, which is otherwise half the spans per task. A bucket with more distinct spans
# than the threshold is partitioned by individual window to limit skew.
CROWD_LIMITS = 256, 8192
HOT_ANCHOR_SAMPLE_HITS = 32
MAX_HOT_ANCHORS = (
    1 << 21
)  # 16 MB; any further hot anchors are sorted as ordinary buckets


def remove_repeated_substrings(
    docs: DataFrame, width: int = 100, passes: int = 3
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ID, or at a smaller offset in the same document. Substrings never cross
    documents, may overlap, and are matched against the original input. For each row, returns ``doc_id``, ``n_bytes``,
    the maximal ``removed`` byte ranges, and the ``kept`` bytes, which may not be valid UTF-8.

    The shuffle is about four times the size of the text. It is split into ``passes`` over disjoint shares of the
    buckets. Each pass rereads the texts, so that only one share is on disk at a time.

    Null text is treated as empty, and long texts are never truncated. Null IDs sort last, and ties on ID are broken by
    a hash. Identical rows count as one document, and each receives its result. Other columns are ignored, and empty
    input produces empty output.
    """
    if width < MIN_WIDTH or passes < 1:
        raise ValueError(
            f"the width must be at least {MIN_WIDTH}, and there must be a pass"
        )
    spark = docs.sparkSession
    doc_key = coalesce(document_id(), lit(MAX_DOC_ID))
    tiebreaker = xxhash64(document_id(), text_or_empty())
    texts = docs.select(
        document_id(), doc_key.alias("doc"), tiebreaker.alias("tie"), utf8()
    )

    spans_per_pass = (
        count_corpus_bytes(docs) / expected_windows_per_span(width) / passes
    )
    num_tasks = estimate_task_count(
        spark, spans_per_pass * (expected_windows_per_span(width) + width)
    )
    hot_threshold = int(np.clip(spans_per_pass / num_tasks / 2, *CROWD_LIMITS))
    hot_anchors = spark.sparkContext.broadcast(
        _crowded_anchors(texts, width, hot_threshold)
    )

    def find_duplicates(share: int) -> DataFrame:
        spans = map_batches(
            texts,
            lambda batches: _emit_spans(
                batches, width, share, passes, hot_anchors.value
            ),
            SPAN_SCHEMA,
        )
        buckets = spans.repartition(num_tasks, "anchor").sortWithinPartitions(
            "anchor", "doc", "tie", "start"
        )
        return materialize(
            map_batches(
                buckets,
                lambda batches: _find_duplicate_windows(batches, width),
                POSITION_SCHEMA,
            )
        )

    duplicates = reduce(DataFrame.union, map(find_duplicates, range(passes)))
    byte_range = array("start", col("start") + col("windows") + (width - 1))
    ranges = duplicates.groupBy("doc", "tie").agg(
        flatten(sort_array(collect_set(byte_range))).alias("ranges")
    )
    texts_with_ranges = join_summary(texts, ranges, ["doc", "tie"], "left").select(
        "doc_id", "utf8", "ranges"
    )
    return map_rows(
        texts_with_ranges,
        lambda rows: (_remove_ranges(*row) for row in rows),
        RESULT_SCHEMA,
    )


def _crowded_anchors(texts: DataFrame, width: int, crowd: int) -> np.ndarray:
    """Return the hot anchors, which have about ``crowd`` or more distinct spans: common phrases in varying contexts.

    They are estimated from a sample. Sampling error affects only load balancing, never the result.
    """

    def extract_spans(batches):
        for batch in batches:
            for spans in split_into_spans(batch, width):
                yield from (
                    chunk.columns()
                    for chunk in spans.split_repeats()[0].chunks(SPANS_PER_CHUNK)
                )

    sample = map_batches(
        texts.filter(pmod("tie", lit(crowd)) < HOT_ANCHOR_SAMPLE_HITS),
        extract_spans,
        SPAN_SCHEMA,
    )
    counts = sample.groupBy("anchor").agg(
        count_distinct(xxhash64("content")).alias("stretches")
    )
    hot_anchors = counts.filter(col("stretches") >= HOT_ANCHOR_SAMPLE_HITS // 2)
    return (
        hot_anchors.orderBy(desc("stretches"))
        .limit(MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _emit_spans(
    batches: Iterator[pa.RecordBatch],
    width: int,
    share: int,
    num_shares: int,
    crowded: np.ndarray,
) -> Iterator[tuple]:
    """Yield the spans to shuffle, deduplicating within each batch first so that copies do not skew a bucket."""
    for batch in batches:
        for spans in split_into_spans(batch, width, share, num_shares):
            distinct, duplicates = spans.split_repeats()
            yield _to_duplicate_rows(duplicates)
            is_hot = np.isin(distinct.anchor, crowded)
            for chunk in distinct[~is_hot].chunks(SPANS_PER_CHUNK):
                yield chunk.columns()
            for chunk in distinct[is_hot].chunks(SPANS_PER_CHUNK):
                windows, duplicates = (
                    chunk.single_windows().anchored_by_content().split_repeats()
                )
                yield _to_duplicate_rows(duplicates)
                yield from (part.columns() for part in windows.chunks(SPANS_PER_CHUNK))


def _to_duplicate_rows(duplicates: WindowSpans) -> tuple:
    """Convert known duplicates to rows with null content, which pass through any bucket."""
    doc_key, tiebreaker, start, windows = duplicates.merged_places()
    return (
        tiebreaker ^ start,
        doc_key,
        tiebreaker,
        start,
        windows,
        [None] * len(doc_key),
    )


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    """Yield the positions of duplicate windows, given spans sorted by anchor and then by corpus position."""
    carryover = []
    for batch in batches:
        yield batch.filter(batch["content"].is_null()).columns[1:-1]
        batch = pa.concat_batches([*carryover, batch.drop_null()])
        if not len(batch):
            continue
        spans = WindowSpans.from_batch(batch, width)
        distinct, duplicates = _drop_singleton_buckets(spans).split_repeats()
        yield duplicates.merged_places()
        distinct = _drop_singleton_buckets(distinct[np.argsort(distinct.anchor)])
        yield distinct.single_windows().split_repeats()[1].merged_places()
        last_bucket, _ = spans[spans.anchor == spans.anchor[-1]].split_repeats()
        carryover = [pa.record_batch(list(last_bucket.columns()), schema=batch.schema)]


def _drop_singleton_buckets(spans: WindowSpans) -> WindowSpans:
    """Drop spans that are the only member of their bucket. The input must be sorted by anchor."""
    is_bucket_start = is_run_start(spans.anchor)
    return spans[~(is_bucket_start & np.roll(is_bucket_start, -1))]


def _remove_ranges(doc_id: int | None, text: bytes, ranges: list[int] | None) -> tuple:
    """Remove byte ranges from a text and return its result row. ``ranges`` is flat start/end pairs sorted by start."""
    if not ranges:
        return doc_id, len(text), [], text
    starts, max_ends = np.array(ranges[::2]), np.maximum.accumulate(ranges[1::2])
    is_new_range = np.concatenate([[True], starts[1:] > max_ends[:-1]])
    starts, ends = (
        starts[is_new_range].tolist(),
        max_ends[np.roll(is_new_range, -1)].tolist(),
    )
    kept_bytes = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return doc_id, len(text), list(zip(starts, ends)), kept_bytes
