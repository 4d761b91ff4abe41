"""Pack documents into fixed-capacity training sequences, preserving document order.

The token stream is cut at the positions that minimize total cost. The cost of a sequence is its padding, which is zero
if its length is a power of two. A cut is free at a document boundary, has a small penalty at a sentence boundary and a
large one mid-sentence. Dynamic programming finds the optimal cuts in linear time, because the best previous cut is
either a sliding-window minimum or a power of two away.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from tokenizers import decoders

from twinledger.llm.arrays import expand_counts, sorted_union
from twinledger.llm.corpus import runs
from twinledger.llm.shards import shard_by_doc_id
from twinledger.llm.tokenization import (
    TOKEN_ID_DTYPE,
    encode_documents,
    load_tokenizer,
    broadcast_tokenizer,
)
from twinledger.operators.python_tasks import map_rows

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SEQUENCES_PER_SHARD = 1 << 32
FORCED_CUT_STEP = 16

_SENTENCE_END_PATTERN = re.compile(r"""[.!?…。！？\n]["'”’»)\]]*$""")

type Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and cut penalties, with penalties measured in padding tokens.

    Cuts are optimal within a batch of whole documents totaling about ``run_tokens`` tokens, which is what a task holds
    in memory. Each batch starts a new sequence, which wastes at most one sequence in two thousand.
    """

    capacity: int = 2048
    sentence_end_penalty: int = 32
    mid_sentence_penalty: int = 256
    run_tokens: int = 1 << 22

    def __post_init__(self):
        if (
            self.capacity < 1
            or not 0 <= self.sentence_end_penalty <= self.mid_sentence_penalty
        ):
            raise ValueError(
                "the capacity must be positive, and the penalties must rise from zero"
            )


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    shards: int | None = None,
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each, and split them into pieces assigned to sequences.

    Each output row holds ``length`` token ids from position ``start`` of a document with ``doc_tokens`` tokens, placed
    at ``offset`` in sequence ``sequence_id``; ``ids`` stores them as little-endian unsigned 32-bit integers. Sorting
    the pieces by sequence and offset yields the documents in id order. Sequence ids are increasing but have gaps between
    shards. The output is deterministic as long as `shard_by_doc_id` assigns the rows to the same shards.

    A null or empty text yields only the EOS token, and a long text spans several sequences. Null ids sort last, and
    texts with the same id are ordered by hash. Duplicate rows are packed once per occurrence, other columns are ignored,
    and empty input yields no pieces.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def pack_shard(rows):
        documents = encode_documents(rows, tokenizer_broadcast.value, eos_id)
        sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_SHARD
        for batch in runs(documents, config.run_tokens):
            is_sentence_end = np.concatenate(
                [
                    _build_sentence_end_mask(tokenizer_broadcast.value).take(
                        ids, mode="clip"
                    )
                    for _, ids in batch
                ]
            )
            doc_boundaries = np.cumsum([0, *(len(ids) for _, ids in batch)])
            positions, penalties = find_candidate_cuts(
                doc_boundaries, np.flatnonzero(is_sentence_end) + 1, config
            )
            cuts = np.array(
                find_optimal_cuts(
                    positions.tolist(), penalties.tolist(), config.capacity
                )
            )
            yield from _split_into_pieces(batch, doc_boundaries, cuts, sequence_id)
            sequence_id += len(cuts) - 1

    return map_rows(shard_by_doc_id(docs_df, shards), pack_shard, PIECE_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``capacity``, unless their length is a power of two and so already fills a length bucket.
    The pieces may be in any order and have extra columns; empty input yields no sequences.
    """
    sorted_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        sorted_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    return sequences_df.withColumn(
        "ids",
        rpad(
            "ids",
            padded_bytes.cast("int"),
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ),
    )


def find_candidate_cuts(
    doc_boundaries: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions of a batch in ascending order, and their penalties.

    Mid-sentence cuts are allowed only if the sentence exceeds the capacity, or if keeping it whole could cost more in
    padding than the cut penalty.
    """
    boundaries = sorted_union(doc_boundaries, sentence_ends)
    sentence_lengths = np.diff(boundaries)
    step = min(FORCED_CUT_STEP, config.capacity)
    too_long = sentence_lengths > min(config.capacity, config.mid_sentence_penalty)
    sentence_indices, step_indices = expand_counts(
        np.where(too_long, (sentence_lengths - 1) // step, 0)
    )
    positions = sorted_union(
        boundaries, boundaries[sentence_indices] + (step_indices + 1) * step
    )
    penalties = np.full(len(positions), config.mid_sentence_penalty)
    penalties[np.searchsorted(positions, boundaries)] = config.sentence_end_penalty
    penalties[np.searchsorted(positions, doc_boundaries)] = 0
    return positions, penalties


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Select the cut positions that minimize padding plus penalties.

    The result includes the first and last positions, and consecutive cuts are at most ``capacity`` apart.

    Including the tokens before a cut in its cost makes every padded sequence cost ``capacity``, however full it is.
    The best predecessor is then the cheapest cut within range, found at the front of a monotonic queue. A sequence
    whose length is a power of two costs only its length, and is chosen only if it is strictly cheaper.
    """
    unpadded_steps = _find_power_of_two_steps(np.array(positions), capacity)
    costs, predecessors, queue = [0], [0], deque([0])
    for cut in range(1, len(positions)):
        while positions[cut] - positions[queue[0]] > capacity:
            queue.popleft()
        best_predecessor = queue[0]
        cost = costs[queue[0]] + capacity
        while unpadded_steps and unpadded_steps[-1][1] == cut:
            start_cut, _ = unpadded_steps.pop()
            if (
                unpadded_cost := costs[start_cut]
                + positions[cut]
                - positions[start_cut]
            ) < cost:
                best_predecessor, cost = start_cut, unpadded_cost
        cost += penalties[cut]
        costs.append(cost)
        predecessors.append(best_predecessor)
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(cut)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def _find_power_of_two_steps(
    positions: np.ndarray, capacity: int
) -> list[tuple[int, int]]:
    """Return the index pairs of positions whose distance is a power of two below ``capacity``, by descending end."""
    index_by_position = np.full(positions[-1] + capacity, -1, np.int32)
    index_by_position[positions] = np.arange(len(positions))
    ends = index_by_position[
        positions[:, None] + (1 << np.arange((capacity - 1).bit_length()))
    ]
    starts = np.nonzero(ends >= 0)[0]
    ends = ends[ends >= 0]
    order = np.argsort(ends, kind="stable")[::-1]
    return list(zip(starts[order].tolist(), ends[order].tolist()))


def _split_into_pieces(
    batch: list[Document],
    doc_boundaries: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> Iterator[tuple]:
    edges = sorted_union(doc_boundaries, cuts)
    doc_indices = np.searchsorted(doc_boundaries, edges[:-1], "right") - 1
    sequence_indices = np.searchsorted(cuts, edges[:-1], "right") - 1
    columns = (
        doc_indices,
        edges[:-1] - doc_boundaries[doc_indices],
        np.diff(edges),
        sequence_indices,
        edges[:-1] - cuts[sequence_indices],
    )
    for doc_index, start, length, sequence_index, offset in zip(
        *(column.tolist() for column in columns)
    ):
        doc_id, ids = batch[doc_index]
        yield doc_id, start, length, len(
            ids
        ), first_sequence_id + sequence_index, offset, ids[
            start : start + length
        ].tobytes()


@lru_cache(maxsize=1)
def _build_sentence_end_mask(definition: str) -> np.ndarray:
    """Build a mask of sentence-ending tokens, indexed by token id. The last entry covers out-of-vocabulary ids."""
    tokenizer = load_tokenizer(definition)
    decoder = decoders.ByteLevel()
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    vocabulary = tokenizer.get_vocab()
    is_sentence_end = np.zeros(max(vocabulary.values()) + 2, bool)
    for token, token_id in vocabulary.items():
        is_sentence_end[token_id] = bool(
            _SENTENCE_END_PATTERN.search(
                decoder.decode([token.removesuffix(word_suffix)])
            )
        )
    return is_sentence_end
