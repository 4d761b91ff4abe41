"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct
from xxhash import xxh64_intdigest

from twinledger.llm.corpus import (
    DOCUMENT_KEY,
    nest_original_columns,
    identity,
    join_on_document_key,
    passages,
    utf8,
)
from twinledger.llm.hamming_join import HASH_BITS, find_hamming_edges
from twinledger.llm.tasks import materialize
from twinledger.operators.components import connected_components
from twinledger.operators.lookup import join_summary
from twinledger.operators.python_tasks import map_rows

SHINGLE_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash as a signed long: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and A-Z is lowercased. Repeated shingles count once per occurrence. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts = np.zeros(HASH_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, HASH_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within a Hamming distance of ``max_distance``.

    For each input row, returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest id in its
    group), ``group_size``, and ``leads`` (whether it is the group's representative). Identical fingerprints are
    deduplicated before the search.

    Null and empty texts have fingerprint zero and are linked like any other; long texts are not truncated. Null ids sort
    last, so ``component_id`` is null only if every id in the group is null, and texts with the same id are ordered by
    hash. Identical rows each get the same result. Other columns are ignored, and empty input yields no rows.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle must have a word, not {shingle_words}")

    def compute_fingerprints(rows):
        return (
            (doc_id, text_hash, fingerprint(text, shingle_words))
            for doc_id, text_hash, text in rows
        )

    texts_df = docs_df.select(*identity(), utf8())
    fingerprints_df = materialize(
        map_rows(
            texts_df,
            compute_fingerprints,
            "doc_id long, text_hash long, fingerprint long",
        )
    )
    edges_df = find_hamming_edges(fingerprints_df.select("fingerprint"), max_distance)
    components_df = connected_components(
        edges_df.select(col("src").cast("string"), col("dst").cast("string"))
    )
    components_df = components_df.select(
        col("node").cast("long").alias("fingerprint"), col("component").cast("long")
    )
    members_df = join_summary(fingerprints_df, components_df, ["fingerprint"], "left")
    members_df = materialize(
        members_df.withColumn("component", coalesce("component", "fingerprint"))
    )

    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    groups_df = members_df.groupBy("component").agg(
        F.min(sort_key).alias("leader"), count("*").alias("group_size")
    )
    return join_summary(members_df, groups_df, ["component"]).select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "group_size",
        (sort_key == col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one representative row per group found by `find_near_duplicate_groups`, preserving all columns."""
    groups_df = find_near_duplicate_groups(docs_df, shingle_words, max_distance).filter(
        col("group_size") > 1
    )
    duplicate_keys_df = materialize(
        groups_df.groupBy(*DOCUMENT_KEY, "leads")
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    deduplicated_df = join_on_document_key(
        nest_original_columns(docs_df), duplicate_keys_df, "left_anti"
    )
    repeated_representatives_df = duplicate_keys_df.filter("leads")
    if not repeated_representatives_df.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            join_on_document_key(
                nest_original_columns(docs_df), repeated_representatives_df, "left_semi"
            ).dropDuplicates([*DOCUMENT_KEY])
        )
    return deduplicated_df.select("row.*")


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of a text, one iterator per passage."""
    words, has_full_shingle = [], False
    for passage in passages(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + passage.lower().split()
        )
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
