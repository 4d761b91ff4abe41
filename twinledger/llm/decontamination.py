"""Detect benchmark questions in a corpus, including variants with changed numbers, names or units.

Documents and benchmark items are encoded both verbatim and as `templates`. Their token windows are joined by hash, and
the resulting `occurrences` are verified slot by slot. Items with equivalent encodings are deduplicated into one *form*
and joined once. A document is paired with a form only through windows that other forms lack, so a passage shared by
many items and many documents produces no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    greatest,
    sequence,
    size,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from twinledger.llm.bloom import BloomFilter
from twinledger.llm.corpus import (
    DOCUMENT_KEY,
    nest_original_columns,
    identity,
    join_on_document_key,
    runs,
    utf8,
)
from twinledger.llm.occurrences import WindowHit, MatchConfig, find_best_occurrence
from twinledger.llm.tasks import materialize
from twinledger.llm.templates import WORD, TextEncoding, encode_item, encode_texts
from twinledger.operators.lookup import join_summary
from twinledger.operators.python_tasks import map_rows

BATCH_BYTES = 1 << 16

# ``variant`` is an index into the result of `encode_item`. ``shape`` identifies a form ignoring its slot values, and
# ``family`` is the form of the item's template.
_FORM_SCHEMA = "utf8 binary, variant int, form long, shape long, family long"
_ITEM_WINDOW_SCHEMA = "form long, variant int, item_position int, window long, kinds array<int>, was array<binary>"
_TARGET_WINDOW_SCHEMA = f"{_ITEM_WINDOW_SCHEMA}, sharers long, own array<boolean>, tokens int, needed int, is_anchor boolean"
_DOCUMENT_WINDOW_SCHEMA = (
    "window long, doc_id long, text_hash long, position long, now array<binary>"
)
_IS_VERBATIM = "variant = 0"


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that the document contains.

    Returns ``doc_id``, ``text_hash``, ``item_id``, the item's ``coverage`` from 0 to 1, and ``changed_slots``, the
    number of its values that were substituted. Items that the match cannot distinguish, such as those generated from
    one template, produce one row with the smallest ID and their count in ``alike_items``. The occurrence with the
    highest coverage is reported, with ties broken by preferring verbatim matches, then fewer changed slots.

    Items of any length are supported. Null and empty texts match nothing, and long texts are searched in full. IDs may
    be null, duplicate rows count once, other columns are ignored, and the result is empty if either input is empty.
    """
    forms = _build_distinct_forms(benchmark)
    target_windows = _build_target_windows(forms, matching)
    hits = _join_windows(
        _extract_candidate_windows(docs, target_windows), target_windows
    )
    hits = hits.select(
        *DOCUMENT_KEY, "form", "tokens", "needed", *WindowHit._fields
    ).repartition(*DOCUMENT_KEY, "form")

    def score_candidates(rows):
        for (*pair_key, num_tokens, required_tokens), group in groupby(
            rows, lambda row: row[:5]
        ):
            if best := find_best_occurrence(
                (WindowHit(*row[5:]) for row in group), required_tokens, matching
            ):
                yield *pair_key, best[0] / num_tokens, best[1]

    schema = (
        "doc_id long, text_hash long, form long, coverage double, changed_slots int"
    )
    matches = map_rows(
        hits.sortWithinPartitions(*DOCUMENT_KEY, "form", "position", "item_position"),
        score_candidates,
        schema,
    )
    matches = matches.join(forms.drop("utf8"), "form").repartition(*DOCUMENT_KEY)
    is_verbatim = expr(_IS_VERBATIM)
    verbatim_coverage = F.max(when(is_verbatim, col("coverage")).otherwise(0)).over(
        Window.partitionBy(*DOCUMENT_KEY, "family")
    )
    matches = matches.withColumn(
        "stands", is_verbatim | (col("coverage") > verbatim_coverage)
    ).filter("stands")
    ranking_key = struct(
        "coverage", is_verbatim, -col("changed_slots"), "changed_slots", "alike_items"
    )
    best_matches = matches.groupBy(*DOCUMENT_KEY, "item_id").agg(
        F.max(ranking_key).alias("best")
    )
    return best_matches.select(
        *DOCUMENT_KEY,
        "item_id",
        "best.coverage",
        "best.changed_slots",
        "best.alike_items",
    )


def find_shared_passages(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find documents that quote text shared by several items, such as an instruction or a reading passage.

    Returns one row per document and ``passage``, an ID for the set of ``n_items`` items that share the text. ``tokens``
    is the number of matched document tokens, at least ``min_tokens``. Edge cases follow `find_benchmark_items`.
    """
    shared_windows = _build_target_windows(
        _build_distinct_forms(benchmark), matching
    ).filter(f"{_IS_VERBATIM} and sharers > 1")
    passages = (
        shared_windows.select("window", "kinds", "form")
        .distinct()
        .groupBy("window", "kinds")
    )
    passages = materialize(
        passages.agg(bit_xor("form").alias("passage"), F.count("*").alias("n_items"))
    )
    positions = explode(
        sequence("position", col("position") + size("kinds") - 1)
    ).alias("place")
    matches = (
        _extract_candidate_windows(docs, passages)
        .join(passages, "window")
        .select(*DOCUMENT_KEY, "passage", "n_items", positions)
    )
    matches = matches.groupBy(*DOCUMENT_KEY, "passage", "n_items").agg(
        count_distinct("place").alias("tokens")
    )
    return matches.filter(col("tokens") >= matching.min_tokens)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Aggregate the results of `find_benchmark_items` for every row of ``docs``, including duplicate rows.

    Returns ``doc_id``, ``contaminated``, ``n_items``, the maximum ``coverage``, and ``reparameterised``, which is true
    if any matched item has changed slots.
    """
    summary = find_benchmark_items(docs, benchmark, matching).groupBy(*DOCUMENT_KEY)
    summary = summary.agg(
        F.count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.max("changed_slots").alias("changed"),
    )
    joined = join_on_document_key(docs.select(*identity()), summary).fillna(
        0, ["n_items", "coverage", "changed"]
    )
    contaminated = col("n_items") > 0
    reparameterised = col("changed") > 0
    return joined.select(
        "doc_id",
        contaminated.alias("contaminated"),
        "n_items",
        "coverage",
        reparameterised.alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows matched by `find_benchmark_items`, preserving all input columns."""
    contaminated_keys = materialize(
        find_benchmark_items(docs, benchmark, matching).select(*DOCUMENT_KEY).distinct()
    )
    return join_on_document_key(
        nest_original_columns(docs), contaminated_keys, "left_anti"
    ).select("row.*")


def _build_distinct_forms(benchmark: DataFrame) -> DataFrame:
    """Return one row per form, with its lowest-ID item and the number of items that share it as ``alike_items``."""

    def encode_forms(rows):
        for (text,) in rows:
            literal, template, _ = variants = encode_item(text)
            for variant, encoding in enumerate(variants):
                shape = _digest((template if variant else literal).codes.tolist())
                yield text, variant, _hash_form(encoding), shape, _hash_form(template)

    items = benchmark.select("item_id", utf8()).distinct()
    encoded_items = map_rows(
        items.select("utf8").distinct(), encode_forms, _FORM_SCHEMA
    ).join(items, "utf8")
    first_item = F.min(struct("item_id", "utf8", "variant", "shape", "family")).alias(
        "first"
    )
    forms = encoded_items.groupBy("form").agg(
        first_item, count_distinct(struct("item_id")).alias("alike_items")
    )
    return materialize(forms.select("form", "first.*", "alike_items"))


def _hash_form(encoding: TextEncoding) -> int:
    """Hash an encoding by its codes, its fixed values and the equality pattern of its slots."""
    tokens = zip(encoding.kinds(), encoding.values(0, len(encoding.codes)))
    slot_ids = {}
    slots = [
        value if kind == WORD else slot_ids.setdefault(value, len(slot_ids))
        for kind, value in tokens
    ]
    return _digest([encoding.as_template, encoding.codes.tolist(), slots])


def _digest(values: list) -> int:
    return xxh64_intdigest(repr(values).encode()) >> 1


def _build_target_windows(forms: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return all windows of the forms, with schema `_TARGET_WINDOW_SCHEMA`.

    ``sharers`` is the number of shapes that contain the window or the number of items that contain its verbatim text,
    whichever is greater. An instruction therefore counts as shared even among items from a single template.
    """

    def extract_windows(rows):
        for form, variant, shape, text in rows:
            literal, *_ = variants = encode_item(text)
            encoding, kinds = variants[variant], variants[variant].kinds()
            hashes_by_encoding = (
                enc.window_hashes([min(len(enc.codes), matching.width)])
                for enc in (encoding, literal)
            )
            for (width, hashes), (_, literal_hashes) in zip(*hashes_by_encoding):
                literal_hashes = literal_hashes.take(
                    encoding.words_before(), mode="clip"
                ).tolist()
                for i, (window_hash, literal_hash) in enumerate(
                    zip(hashes.tolist(), literal_hashes)
                ):
                    yield form, variant, i, window_hash, kinds[
                        i : i + width
                    ], encoding.values(i, width), shape, literal_hash

    texts = forms.select("form", "variant", "shape", "utf8")
    item_windows = materialize(
        map_rows(
            texts, extract_windows, f"{_ITEM_WINDOW_SCHEMA}, shape long, quoted long"
        )
    )
    shape_counts = item_windows.groupBy("window").agg(
        count_distinct("shape").alias("shapes")
    )
    with_counts = join_summary(
        join_summary(item_windows, shape_counts, ["window"]),
        shape_counts.toDF("quoted", "items"),
        ["quoted"],
    )
    with_counts = with_counts.select(
        *item_windows.columns[:-2], greatest("shapes", "items").alias("sharers")
    )
    by_form = with_counts.repartition("form").sortWithinPartitions(
        "form", "item_position"
    )
    return materialize(
        map_rows(
            by_form, partial(_choose_anchors, matching=matching), _TARGET_WINDOW_SCHEMA
        )
    )


def _choose_anchors(windows: Iterator[tuple], matching: MatchConfig) -> Iterator[tuple]:
    """Flag each form's distinctive tokens (``own``), how many must match (``needed``), and its anchor windows.

    Every match contains at least one anchor.
    """
    for (_, variant), rows in groupby(windows, lambda row: row[:2]):
        rows = list(rows)
        *_, kinds, _, share_counts = zip(*rows)
        width = len(kinds[0])
        all_kinds = [*kinds[0], *(window[-1] for window in kinds[1:])]
        if variant and all_kinds.count(WORD) < matching.min_words:
            continue
        is_distinctive = np.convolve(np.array(share_counts) > 1, np.ones(width)) == 0
        is_anchor = np.convolve(is_distinctive, np.ones(width), "valid") > 0
        required_tokens = matching.needed(is_distinctive.sum())
        if is_distinctive.sum() < width:
            is_distinctive = (
                np.convolve(is_anchor | ~is_distinctive.any(), np.ones(width)) > 0
            )
            is_anchor[np.argmin(share_counts)] |= not is_anchor.any()
            required_tokens = int(is_distinctive.sum())
        for i, row in enumerate(rows):
            yield *row, is_distinctive[i : i + width], len(
                is_distinctive
            ), required_tokens, bool(is_anchor[i])


def _extract_candidate_windows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the document windows that may be in ``wanted``. A Bloom filter drops the rest before the shuffle."""
    count, widths = wanted.agg(F.count("*"), collect_set(size("kinds"))).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(wanted.select("window"), count)
    )

    def extract_windows(rows):
        for batch in runs(rows, BATCH_BYTES):
            for encoding in encode_texts(*(text for *_, text in batch)):
                for width, hashes in encoding.window_hashes(widths):
                    offsets = bloom.value.candidates(hashes)
                    for offset, doc_index, position in zip(
                        *(
                            array.tolist()
                            for array in (offsets, *encoding.locate(offsets))
                        )
                    ):
                        yield int(hashes[offset]), *batch[doc_index][
                            :-1
                        ], position, encoding.values(offset, width)

    return map_rows(
        docs.select(*identity(), utf8()), extract_windows, _DOCUMENT_WINDOW_SCHEMA
    ).distinct()


def _join_windows(found: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join document and form windows by hash. Non-anchor windows are joined only for pairs with an anchor hit."""
    anchors = wanted.filter("is_anchor")
    non_anchors = wanted.filter("not is_anchor")
    if non_anchors.isEmpty():
        return found.join(anchors, "window")
    found = materialize(
        found.withColumn("document", struct(*DOCUMENT_KEY)).drop(*DOCUMENT_KEY)
    )  # Struct keys are null-safe
    anchor_hits = materialize(found.join(anchors, "window"))
    remaining_windows = (
        anchor_hits.select("document", "form").distinct().join(non_anchors, "form")
    )
    return anchor_hits.unionByName(
        found.join(remaining_windows, ["document", "window"])
    ).select("*", "document.*")
