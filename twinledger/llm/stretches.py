"""Co-locate identical text windows in the same task without shuffling each window individually.

A window's *anchor* (its minimizer) is the smallest hash among its short substrings, so equal windows have equal anchors.
Adjacent windows usually share an anchor and are shuffled together as one *span* of text (a super-k-mer in
the minimum substring partitioning of Li et al., 2013). The windows in a span are all distinct,
because the anchor first occurs at a different offset in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from twinledger.llm.arrays import (
    HASH_MULTIPLIER,
    expand_counts,
    is_run_start,
    view_unaligned_uint64,
)
from twinledger.llm.suffix_sort import find_equal_prefixes

ANCHOR_BYTES = 24
MIN_WIDTH = 8
WINDOWS_PER_BLOCK = (
    1 << 15
)  # Hash one block at a time so the data fits in the CPU cache
MAX_BUFFERED_SPANS = 1 << 18


@dataclass(frozen=True)
class WindowSpans:
    """A columnar batch of spans, each made of ``windows`` consecutive windows of ``width`` bytes.

    ``at`` is the span's offset in ``data``, and ``start`` is the offset of its first window in its document. Documents
    are sorted by ``doc``, with ``tie`` as the tiebreaker.
    """

    data: bytes
    width: int
    at: np.ndarray
    anchor: np.ndarray
    doc: np.ndarray
    tie: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch, width: int) -> WindowSpans:
        """Build spans from an Arrow record batch. This is the inverse of `columns`."""
        data, offsets = _flatten_binary(batch["content"])
        return cls(
            data,
            width,
            offsets[:-1],
            *(column.to_numpy() for column in batch.columns[:-1]),
        )

    def __len__(self) -> int:
        return len(self.at)

    def __getitem__(self, index: np.ndarray | slice) -> WindowSpans:
        columns = self.at, self.anchor, *self.places()
        return WindowSpans(
            self.data, self.width, *(column[index] for column in columns)
        )

    def chunks(self, size: int) -> Iterator[WindowSpans]:
        """Iterate over the spans in chunks of at most ``size``."""
        return (self[offset : offset + size] for offset in range(0, len(self), size))

    def places(self) -> tuple[np.ndarray, ...]:
        """Return the position columns: ``doc``, ``tie``, ``start`` and ``windows``."""
        return self.doc, self.tie, self.start, self.windows

    def columns(self) -> tuple:
        """Return the ``anchor``, the position columns from `places`, and the ``content`` of each span."""
        ends = self.at + self.windows + self.width - 1
        return (
            self.anchor,
            *self.places(),
            [
                self.data[offset:end]
                for offset, end in zip(self.at.tolist(), ends.tolist())
            ],
        )

    def merged_places(self) -> tuple[np.ndarray, ...]:
        """Return the position columns from `places`, merging adjacent spans within each document."""
        doc, tiebreaker, start, window_counts = self._in_corpus_order().places()
        run_starts = np.flatnonzero(
            is_run_start(
                doc, tiebreaker, start - np.cumsum(window_counts) + window_counts
            )
        )
        return (
            doc[run_starts],
            tiebreaker[run_starts],
            start[run_starts],
            np.add.reduceat(window_counts, run_starts),
        )

    def single_windows(self) -> WindowSpans:
        """Explode the spans into one span per window."""
        span_indices, window_offsets = expand_counts(self.windows)
        exploded = self[span_indices]
        return replace(
            exploded,
            at=exploded.at + window_offsets,
            start=exploded.start + window_offsets,
            windows=np.ones_like(window_offsets),
        )

    def anchored_by_content(self) -> WindowSpans:
        """Replace the anchor of each single-window span with a hash of its full content."""
        words = view_unaligned_uint64(self.data)
        hashes = np.zeros(len(self), np.uint64)
        for offset in range(0, self.width, 8):
            hashes = (
                hashes ^ hashes >> 29 ^ words[self.at + min(offset, self.width - 8)]
            ) * HASH_MULTIPLIER
        return replace(self, anchor=hashes.view(np.int64))

    def split_repeats(self) -> tuple[WindowSpans, WindowSpans]:
        """Split the spans into the first occurrence of each distinct content and its duplicates later in the corpus."""
        sorted_spans = self._in_corpus_order()
        lengths = sorted_spans.windows + sorted_spans.width - 1
        duplicate_indices, first_indices = find_equal_prefixes(
            sorted_spans.data, sorted_spans.at, lengths, sorted_spans.anchor ^ lengths
        )
        is_first = np.ones(len(sorted_spans), bool)
        is_first[duplicate_indices] = False
        # A duplicated input row yields the same position twice, which does not count as a repeat.
        position_differs = np.any(
            [
                column[duplicate_indices] != column[first_indices]
                for column in (sorted_spans.doc, sorted_spans.tie, sorted_spans.start)
            ],
            0,
        )
        return sorted_spans[is_first], sorted_spans[duplicate_indices[position_differs]]

    def _in_corpus_order(self) -> WindowSpans:
        return self[np.lexsort((self.start, self.tie, self.doc))]


def expected_windows_per_span(width: int) -> float:
    """Return the expected number of windows in a span."""
    return (width - _anchor_bytes(width) + 2) / 2


def split_into_spans(
    batch: pa.RecordBatch, width: int, bucket: int = 0, num_buckets: int = 1
) -> Iterator[WindowSpans]:
    """Split a batch of ``doc``, ``tie`` and ``utf8`` into spans, yielding those whose anchor falls into ``bucket``."""
    data, doc_boundaries = _flatten_binary(batch["utf8"])
    doc = batch["doc"].to_numpy()
    tiebreaker = batch["tie"].to_numpy()
    past_last_window = np.maximum(doc_boundaries[:-1], doc_boundaries[1:] - width + 1)
    forced_splits = np.sort(np.concatenate([doc_boundaries, past_last_window]))
    block_starts = range(0, len(data) - width + 1, WINDOWS_PER_BLOCK)
    buffer, num_buffered = [], 0
    for block_start in block_starts:
        anchors, is_span_start = _compute_anchors(
            data[block_start : block_start + WINDOWS_PER_BLOCK + width - 1], width
        )
        is_span_start[
            forced_splits[
                slice(
                    *np.searchsorted(
                        forced_splits, [block_start, block_start + len(is_span_start)]
                    )
                )
            ]
            - block_start
        ] = True
        local_offsets = np.flatnonzero(is_span_start)
        offsets = block_start + local_offsets
        span_anchors = anchors[local_offsets]
        window_counts = np.diff(local_offsets, append=len(is_span_start))
        doc_indices = np.searchsorted(doc_boundaries, offsets, "right") - 1
        keep_mask = (offsets < past_last_window[doc_indices]) & (
            (span_anchors >> 20) % num_buckets == bucket
        )
        buffer.append(
            np.stack([offsets, span_anchors, doc_indices, window_counts])[:, keep_mask]
        )
        num_buffered += buffer[-1].shape[1]
        if num_buffered >= MAX_BUFFERED_SPANS or block_start == block_starts[-1]:
            offsets, span_anchors, doc_indices, window_counts = np.concatenate(
                buffer, axis=1
            )
            buffer, num_buffered = [], 0
            yield WindowSpans(
                data,
                width,
                offsets,
                span_anchors,
                doc[doc_indices],
                tiebreaker[doc_indices],
                offsets - doc_boundaries[doc_indices],
                window_counts,
            )


def _compute_anchors(block: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each window in a block, and whether its first occurrence moved since the previous window."""
    words = view_unaligned_uint64(block)
    anchor_length = _anchor_bytes(width)
    hashes = np.zeros(len(block) - anchor_length + 1, np.uint64)
    for offset in range(0, anchor_length, 8):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    hashes = hashes.view(np.int64)
    min_hashes = hashes
    num_covered = 1
    num_substrings = width - anchor_length + 1
    while num_covered < num_substrings:
        step = min(num_covered, num_substrings - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered += step
    is_span_start = is_run_start(min_hashes)
    is_span_start[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    return min_hashes, is_span_start


def _anchor_bytes(width: int) -> int:
    return min(ANCHOR_BYTES, max(8, width // 16 * 8))


def _flatten_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a binary column as one contiguous buffer, and the offsets at which its values begin and end."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]
