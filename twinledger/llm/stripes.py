"""N-gram counting with the stripes pattern: each frequent prefix maps to the counts of the words that follow it.

Each task builds stripes for its own texts, which are then shuffled by prefix and summed element-wise. Prefixes grow by
one word per pass over the corpus. An n-gram can only be frequent if both of its (n-1)-grams are, so each pass counts
only the candidates that survived the previous one (Apriori pruning).

Most stripes have a few short entries, so they are shuffled as compressed bundles, one per bucket of prefixes. If a
corpus needs so many buckets that the bundles would be tiny, the shuffle runs in stages with partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh64_intdigest

from twinledger.llm.arrays import HASH_MULTIPLIER, is_run_start
from twinledger.llm.bloom import BloomFilter
from twinledger.llm.tasks import materialize, estimate_task_count
from twinledger.operators.python_tasks import map_batches

SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
# Catch-all key for rare words and segment ends, so that a stripe's counts sum to the count of its prefix.
OTHER = ""

# Stripes are pre-aggregated over this many bytes of text before the shuffle.
CHUNK_BYTES = 1 << 23
# A prefix with more than BAND_OCCURRENCES occurrences is hot, and its stripe is split into bands to limit skew. The
# threshold is raised if there could be more than MAX_HOT_PREFIXES hot prefixes. Neither setting affects the result.
BAND_OCCURRENCES = 1 << 16
MAX_HOT_PREFIXES = 1 << 20
# A task aggregates one bucket of about BUCKET_ENTRIES entries at a time, and writes to at most MAX_FAN_OUT buckets.
BUCKET_ENTRIES = 1 << 20
MAX_FAN_OUT = 256
BUNDLED_ENTRY_BYTES = 8
# Low estimate of the text bytes per distinct word in a chunk, used to choose the bucket count for the first pass.
BYTES_PER_NEW_WORD = 24

_STRIPE_SCHEMA = (
    "prefix_hash long, band long, group binary, prefix binary, next map<binary, long>"
)
_BUNDLE_SCHEMA = "bucket int, bundle binary"
_NORMALIZATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS + b"\t", b"\n" * len(SEGMENT_DELIMITERS) + b" "
).lower()
_SPARK_HASH_SEED = 42
_HASH_ROTATION_BITS = 13


def frequent_stripes(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Build stripes for n-grams of up to ``max_words`` words from the binary columns ``group`` and ``utf8``.

    Each row has a ``group``, a space-separated ``prefix``, and ``next``: a map from each word that follows the prefix
    at least ``min_count`` times to its count, with the remainder under `OTHER`. The empty prefix and every prefix that
    meets ``min_count`` have a stripe. A large stripe is split into several rows (bands) with disjoint sets of words.
    """
    buckets = (
        texts.agg(F.sum(F.length("utf8"))).first()[0] or 0
    ) // BYTES_PER_NEW_WORD // BUCKET_ENTRIES + 1
    prefix_filter = _PrefixFilter(
        length=0, buckets=buckets, frequent=None, crowded={}, usual_bands=buckets
    )
    levels = []
    while True:
        levels.append(_build_level_stripes(texts, prefix_filter, min_count))
        if len(levels) == max_words or not (
            prefix_filter := _build_next_filter(levels[-1], len(levels))
        ):
            break
    stripes = reduce(DataFrame.union, levels)
    return stripes.selectExpr(
        "string(group) as group",
        "string(prefix) as prefix",
        "cast(next as map<string, long>)",
    )


@dataclass(frozen=True)
class _PrefixFilter:
    """Candidate frequent prefixes of ``length`` words, with the band and bucket counts for their stripes."""

    length: int
    buckets: int
    frequent: BloomFilter | None
    crowded: dict[int, int]
    usual_bands: int = 1

    def bands(self, hashes: np.ndarray) -> np.ndarray:
        return np.array(
            [self.crowded.get(prefix, self.usual_bands) for prefix in hashes.tolist()],
            np.int64,
        )


class _TokenizedTexts(NamedTuple):
    """The vocabulary of a batch of texts, with the vocabulary ID, segment index and text index of each token."""

    vocabulary: pa.Array
    ids: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray


def _build_level_stripes(
    texts: DataFrame, prefix_filter: _PrefixFilter, min_count: int
) -> DataFrame:
    filter_bc = texts.sparkSession.sparkContext.broadcast(prefix_filter)
    stages = max(1, math.ceil(math.log(prefix_filter.buckets, MAX_FAN_OUT)))
    fan_out = math.ceil(prefix_filter.buckets ** (1 / stages))
    serialize = partial(_serialize_bundles, buckets=fan_out**stages)

    def count_stripes(batches):
        sender = TaskContext.get().partitionId()
        return (
            serialize(_count(chunk, filter_bc.value), fan_out ** (stages - 1), sender)
            for chunk in _iter_chunks(batches)
        )

    def merge_partial(batches, span):
        return (
            serialize(_add(stripes), span, bucket)
            for bucket, stripes in _deserialize_bundles(batches)
        )

    def merge_final(batches):
        return (
            _add(_add(stripes), min_count).columns
            for _, stripes in _deserialize_bundles(batches)
        )

    def shuffle_by_bucket(bundles: DataFrame) -> DataFrame:
        num_tasks = estimate_task_count(
            texts.sparkSession,
            prefix_filter.buckets * BUCKET_ENTRIES * BUNDLED_ENTRY_BYTES,
        )
        return bundles.repartitionById(
            min(num_tasks, prefix_filter.buckets), col("bucket")
        ).sortWithinPartitions("bucket")

    bundles = map_batches(texts, count_stripes, _BUNDLE_SCHEMA)
    for stage in reversed(range(stages - 1)):
        bundles = map_batches(
            shuffle_by_bucket(bundles),
            partial(merge_partial, span=fan_out**stage),
            _BUNDLE_SCHEMA,
        )
    stripes = materialize(
        map_batches(shuffle_by_bucket(bundles), merge_final, _STRIPE_SCHEMA)
    )
    filter_bc.destroy()
    return stripes


def _build_next_filter(stripes: DataFrame, length: int) -> _PrefixFilter | None:
    """Build the next pass's prefix filter from the frequent n-grams in ``stripes``, or return None if there are none."""
    rotated = f"(shiftleft(prefix_hash, {_HASH_ROTATION_BITS}) | shiftrightunsigned(prefix_hash, {64 - _HASH_ROTATION_BITS}))"
    ngrams = stripes.selectExpr("prefix_hash", "explode(next) as (word, count)").filter(
        F.length("word") > 0
    )
    ngrams = ngrams.selectExpr(f"{rotated} ^ xxhash64(word) as hash", "count")
    num_ngrams, occurrences = ngrams.agg(count("*"), F.sum("count")).first()
    if not num_ngrams:
        return None
    band_size = max(BAND_OCCURRENCES, occurrences // MAX_HOT_PREFIXES)
    hot_prefixes = ngrams.filter(col("count") > band_size).selectExpr(
        "hash", f"count div {band_size} + 1"
    )
    bloom_filter = BloomFilter.of(ngrams.select("hash"), num_ngrams, bits_per_key=16)
    return _PrefixFilter(
        length,
        occurrences // BUCKET_ENTRIES + 1,
        bloom_filter,
        dict(hot_prefixes.collect()),
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _tokenize(texts: list[bytes]) -> _TokenizedTexts:
    data = np.frombuffer(
        b"\n".join([*texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    is_delimiter = data == ord("\n")
    boundaries = np.flatnonzero(
        np.diff(~is_delimiter & (data != ord(" ")), prepend=False)
    )
    starts = boundaries[::2].copy()
    # The slices between consecutive boundaries alternate between words and separators.
    buffers = [None, pa.py_buffer(np.append(boundaries, len(data))), pa.py_buffer(data)]
    slices = pa.Array.from_buffers(pa.large_binary(), len(boundaries), buffers)
    words = slices.take(np.arange(0, len(boundaries), 2)).dictionary_encode()

    def assign_ids(ends: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.arange(len(ends), dtype=np.int32),
            np.diff(np.searchsorted(starts, ends), prepend=0),
        )

    vocabulary = pa.concat_arrays(
        [words.dictionary.cast(pa.binary()), pa.array([OTHER], pa.binary())]
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return _TokenizedTexts(
        vocabulary,
        words.indices.to_numpy(),
        assign_ids(np.flatnonzero(is_delimiter)),
        assign_ids(text_ends),
    )


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.array(
        [xxh64_intdigest(value, _SPARK_HASH_SEED) for value in values.to_numpy(False)],
        np.uint64,
    )


def _count(chunk: pa.Table, prefix_filter: _PrefixFilter) -> pa.RecordBatch:
    """Build the stripes for one chunk of texts."""
    groups = chunk["group"].combine_chunks().dictionary_encode()
    tokens = _tokenize(chunk["utf8"].to_pylist())
    length = prefix_filter.length
    word_hashes = _hash_values(tokens.vocabulary)
    group_ids = groups.indices.to_numpy()[tokens.texts]
    hashes = _hash_values(groups.dictionary)[group_ids]
    for offset in range(length):
        hashes = hashes[: max(0, len(tokens.ids) - offset)]
        hashes = (
            hashes << _HASH_ROTATION_BITS | hashes >> 64 - _HASH_ROTATION_BITS
        ) ^ word_hashes[tokens.ids[offset:]]
    hashes = hashes.view(np.int64)

    positions, next_ids = np.arange(len(hashes)), tokens.ids
    if length:
        positions = prefix_filter.frequent.candidates(hashes)
        positions = positions[
            tokens.pieces[positions] == tokens.pieces[positions + length - 1]
        ]
        extendable = np.flatnonzero(
            (np.diff(positions) == 1) & (np.diff(tokens.pieces[positions]) == 0)
        )
        next_ids = np.full(len(positions), len(tokens.vocabulary) - 1, np.int32)
        next_ids[extendable] = tokens.ids[positions[extendable] + length]

    # Group prefixes by their actual words. Hashes are used only for filtering and partitioning.
    prefix_ids = _dense_ids(group_ids[positions])
    for offset in range(length):
        prefix_ids = _dense_ids(
            prefix_ids * len(tokens.vocabulary) + tokens.ids[positions + offset]
        )
    prefix_positions = positions[_representative_indices(prefix_ids)]
    band_counts = prefix_filter.bands(hashes[prefix_positions])
    first_rows = np.cumsum(band_counts) - band_counts
    rows = (
        first_rows[prefix_ids]
        + word_hashes.view(np.int64)[next_ids] % band_counts[prefix_ids]
    )

    entries, counts = np.unique(
        rows * len(tokens.vocabulary) + next_ids, return_counts=True
    )
    rows, count_maps = _build_count_maps(entries, counts, tokens.vocabulary)
    row_prefix_ids = np.searchsorted(first_rows, rows, "right") - 1
    positions = prefix_positions[row_prefix_ids]
    prefix_words = [
        tokens.vocabulary.take(tokens.ids[positions + offset])
        for offset in range(length)
    ]
    prefixes = (
        pc.binary_join_element_wise(*prefix_words, b" ")
        if prefix_words
        else pa.repeat(b"", len(positions))
    )
    columns = (
        hashes[positions],
        rows - first_rows[row_prefix_ids],
        groups.dictionary.take(group_ids[positions]),
        prefixes,
        count_maps,
    )
    return pa.record_batch(
        dict(zip(("prefix_hash", "band", "group", "prefix", "next"), columns))
    )


def _dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive integer IDs starting at zero."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _representative_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each ID produced by `_dense_ids`."""
    indices = np.zeros(ids.max(initial=-1) + 1, np.int64)
    indices[ids] = np.arange(len(ids))
    return indices


def _build_count_maps(
    entries: np.ndarray, counts: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, pa.MapArray]:
    """Return the distinct rows and their word-count maps, given sorted ``row * len(vocabulary) + word_id`` entries."""
    rows, word_ids = np.divmod(entries, len(vocabulary))
    run_starts = np.flatnonzero(is_run_start(rows))
    offsets = np.append(run_starts, len(rows)).astype(np.int32)
    return rows[run_starts], pa.MapArray.from_arrays(
        offsets, vocabulary.take(word_ids), pa.array(counts)
    )


def _serialize_bundles(
    stripes: pa.RecordBatch, span: int, sender: int, buckets: int
) -> tuple[np.ndarray, list[bytes]]:
    """Serialize stripes into one Parquet bundle per range of ``span`` buckets, and return target buckets and bundles.

    ``sender`` determines which bucket within each range receives the bundle.
    """
    bucket_hashes = (
        stripes["prefix_hash"].to_numpy().view(np.uint64) * HASH_MULTIPLIER >> 16
    ).view(np.int64)
    targets = (
        bucket_hashes + stripes["band"].to_numpy()
    ) % buckets // span * span + sender % span
    order = np.argsort(targets, kind="stable")
    run_starts = np.flatnonzero(is_run_start(targets[order]))
    bundles = []
    for start, end in pairwise([*run_starts, len(order)]):
        sink = pa.BufferOutputStream()
        table = pa.table(stripes.take(order[start:end]))
        pq.write_table(
            table, sink, compression="zstd", store_schema=False, write_statistics=False
        )
        bundles.append(sink.getvalue().to_pybytes())
    return targets[order[run_starts]], bundles


def _deserialize_bundles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["bundle"])
    )
    for bucket, bucket_rows in groupby(rows, lambda row: row[0]):
        tables = [
            pq.ParquetFile(bundle.as_buffer()).read(use_threads=False)
            for _, bundle in bucket_rows
        ]
        yield bucket, pa.concat_tables(tables).combine_chunks().to_batches()[0]


def _add(stripes: pa.RecordBatch, min_count: int = 1) -> pa.RecordBatch:
    """Sum stripes element-wise by prefix, group and band. Input entries below ``min_count`` are counted as `OTHER`."""
    stripe_ids = _dense_ids(stripes["prefix"])
    for column in ("group", "band"):
        stripe_ids = _dense_ids(stripe_ids * len(stripes) + _dense_ids(stripes[column]))
    words, counts = stripes["next"].values.flatten()
    words = pa.concat_arrays(
        [pa.array([OTHER], pa.binary()), words]
    ).dictionary_encode()
    counts = counts.to_numpy()
    rows = np.repeat(stripe_ids, np.diff(stripes["next"].offsets.to_numpy()))
    entries = rows * len(words.dictionary) + np.where(
        counts >= min_count, words.indices.to_numpy()[1:], 0
    )
    order = np.argsort(entries)
    run_starts = np.flatnonzero(is_run_start(entries[order]))
    _, count_maps = _build_count_maps(
        entries[order[run_starts]],
        np.add.reduceat(counts[order], run_starts),
        words.dictionary,
    )
    return (
        stripes.drop_columns("next")
        .take(_representative_indices(stripe_ids))
        .append_column("next", count_maps)
    )
