"""Detect license and rights statements using ordered signature rules. Runs entirely in the JVM, with no shuffle.

A rule's regex runs only on the passages that contain its keyword. When detections overlap, the higher-priority one
suppresses the other. Ties go to the detection that contains the other, and then to the earlier rule.

Every rule inspects a bounded number of words, and ``reach`` is the maximum over all rules. Passages are twice that
long, and each detection is compared only with nearby ones, so runtime is linear in the length of the text.
"""

from __future__ import annotations

import json
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    map_keys,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    translate,
)

from twinledger.llm.corpus import document_id, text_or_empty
from twinledger.llm.license_rules import RULES, Rule

# Java matches this character class twice as fast as the equivalent negated class of all other ASCII characters.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]++"

_RULES_BY_KEYWORD_SCHEMA = """map<string, array<struct<
    rule: int, label: string, priority: int, confidence: double, base: boolean, regex: string>>>"""

# Rules run on text with position markers, e.g. "<0>all<1>rights<+2>reserved<+3>", so each match includes its offsets.
# Passages are sliding windows that overlap by half. Plus signs mark the second half, where no match may start.
_POSITION_PATTERN = r"(?:<\+?\d+>)"
_PASSAGES_SQL = """
    if(size(keywords) = 0, array(), transform(
        filter(
            transform(sequence(0, size(words) - 1, {reach}), first -> struct(
                first as first, array_intersect(keywords, slice(words, first + 1, 2 * {reach})) as keywords)),
            passage -> size(passage.keywords) > 0),
        passage -> struct(passage.keywords as keywords, concat(
            array_join(transform(slice(words, passage.first + 1, 2 * {reach}), (word, at) ->
                concat(if(at < {reach}, '<', '<+'), passage.first + at, '>', word)), ''),
            '<+', least(size(words), passage.first + 2 * {reach}), '>') as text)))"""

# The single-element array ensures that passages are concatenated once per keyword rather than once per rule.
_DETECTIONS_SQL = """
    sort_array(flatten(zip_with(keywords, rules, (keyword, gated) -> transform(
        array(array_join(filter(passages, passage -> array_contains(passage.keywords, keyword)).text, '')),
        near -> flatten(transform(gated, r -> transform(regexp_extract_all(near, r.regex, 1), found -> struct(
            bigint(substring_index(found, '>', 1)) as start, bigint(substring_index(found, '<', -1)) as end,
            r.rule as rule, r.label as label, r.priority as priority, r.confidence as confidence, r.base as base))))
    )[0])))"""

# Bucket detections into runs by `start div reach`. Overlapping detections fall in the same run or in adjacent runs.
_RUNS_SQL = """
    transform(
        array(filter(sequence(0, size(detections)), at ->
            at in (0, size(detections)) or detections[at].start div {reach} > detections[at - 1].start div {reach})),
        cuts -> transform(slice(cuts, 2, size(cuts)), (cut, n) -> slice(detections, cuts[n] + 1, cut - cuts[n])))[0]"""

_RESOLVED_SQL = """
    flatten(transform(runs, (run, n) -> transform(run, d -> struct(
        d.start as start, d.end as end, d.rule as rule, d.label as label, d.confidence as confidence, d.base as base,
        exists(slice(runs, greatest(1, n), 3), near -> exists(near, other ->
            other.start < d.end and d.start < other.end and (
                other.priority > d.priority
                or other.priority = d.priority and other.start <= d.start and d.end <= other.end
                    and (other.end - other.start > d.end - d.start or other.rule < d.rule)))
        ) as suppressed))))"""


def detect_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``detections`` for each row, with detections ordered by position in the text.

    Text is tokenized on ASCII punctuation and whitespace, with A-Z lowercased and words indexed from 0. Each detection
    has its ``start`` and exclusive ``end`` word offsets, the index of its ``rule``, that rule's ``label``,
    ``confidence`` and ``base`` flag, and whether it is ``suppressed``.

    Null and empty texts have no words, and long texts are scanned in full. Each row is processed independently
    regardless of its ID, other columns are ignored, and empty input produces empty output.
    """
    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    texts = docs.select(
        document_id(),
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
    )
    rules_by_keyword = _build_keyword_rule_map(rules)
    max_words = max((rule.max_words for rule in rules), default=1)
    texts = (
        texts.withColumn(
            "keywords", array_intersect("words", map_keys(rules_by_keyword))
        )
        .withColumn(
            "rules", transform("keywords", lambda keyword: rules_by_keyword[keyword])
        )
        .withColumn("passages", expr(_PASSAGES_SQL.format(reach=max_words)))
    )
    # The explode is an optimizer barrier. Without it, Spark would inline the passages and rebuild them for each keyword.
    texts = texts.withColumn("passages", explode(array("passages"))).withColumn(
        "detections", expr(_DETECTIONS_SQL)
    )
    texts = texts.withColumn("runs", expr(_RUNS_SQL.format(reach=max_words)))
    return texts.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        expr(_RESOLVED_SQL).alias("detections"),
    )


def summarize_licenses(detections: DataFrame) -> DataFrame:
    """Summarize the output of `detect_licenses` for each row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe base phrase matches, suppressed or not.
    ``labels`` also includes all other unsuppressed detections, and ``score`` is the highest confidence across both
    sets, or 0 if there are none.
    """
    reported = F.filter(
        "detections", lambda d: d["base"] | (~d["suppressed"] & d["label"].isNotNull())
    )
    rows = detections.withColumns(
        {"base": F.filter("detections", lambda d: d["base"]), "reported": reported}
    )
    return rows.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _format_labels(col("base.label")).alias("base_labels"),
        _format_labels(col("reported.label")).alias("labels"),
        coalesce(array_max("reported.confidence"), lit(0.0)).alias("score"),
    )


def _build_keyword_rule_map(rules: Sequence[Rule]) -> Column:
    rules_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        context_pattern, match_pattern = (
            regex.replace(r"\S", "[^<>]").replace(" ", _POSITION_PATTERN)
            for regex in rule.regexes
        )
        prefix = (
            rf"\d++>{context_pattern.removesuffix(_POSITION_PATTERN)}<\+?"
            if context_pattern
            else ""
        )
        rules_by_keyword[rule.keyword].append(
            {
                "rule": index,
                "label": rule.label,
                "priority": rule.tier.priority,
                "confidence": rule.tier.confidence,
                "base": rule.base,
                "regex": rf"<(?={prefix}(\d++>(?:{match_pattern})<\+?\d+)>)",
            }
        )
    return from_json(lit(json.dumps(rules_by_keyword)), _RULES_BY_KEYWORD_SCHEMA)


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
