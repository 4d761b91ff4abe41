"""Detect layout drift from field differences.

If the new system moved, widened or reformatted a field, the report shows a difference in nearly
every record although no value changed. Each differing value is tested against a set of candidate
explanations, and one that fits most of a field's differences is proposed as a correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    explode,
    expr,
    first,
    greatest,
    inline,
    instr,
    isnotnull,
    isnull,
    last,
    lead,
    length,
    like,
    lit,
    max_by,
    regexp_replace,
    rtrim,
    sequence,
    struct,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

from twinledger.functions.sides import SIDES
from twinledger.operators.line_order import LineOrder
from twinledger.plans.hot.differences import compare_sections, get_paired_records
from twinledger.plans.hot.signoff import FIELD_KEY
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.layouts import Layout, hot_layout
from twinledger.sources.tables import read_table

SHIFTED = "shifted"
UNEXPLAINED = "values_differ"

# A value of only blanks or zeros can match almost anywhere, so it is not evidence of a shift.
INFORMATIVE_CHAR_PATTERN = "[^ 0]"


def _detect_format_change(old: Column, new: Column) -> Column:
    """Return the name of the format change that turns the old value into the new one, or null if none does."""
    old_text, new_text = trim(old), trim(new)

    def equal_ignoring(pattern: str) -> Column:
        return regexp_replace(old_text, pattern, "") == regexp_replace(
            new_text, pattern, ""
        )

    reversed_date = regexp_replace(old_text, r"\A(\d\d)(\d\d)(\d\d)\z", "$3$2$1")
    mask_pattern = translate(regexp_replace(new_text, r"[%_\\]", r"\\$0"), "X*", "__")
    return (
        when(old_text == new_text, "repadded")
        .when(old_text == "", "filled")
        .when(new_text == "", "blanked")
        .when(upper(old_text) == upper(new_text), "case_changed")
        .when(equal_ignoring(r"(?<![0-9])0+(?=[0-9])"), "zero_padding_changed")
        .when(reversed_date == new_text, "date_reversed")
        .when(like(old_text, mask_pattern), "masked")
        .when(equal_ignoring(r"[^\p{L}\p{N}]"), "punctuation_changed")
        .when(old_text.startswith(new_text), "truncated")
        .when(new_text.contains(old_text), "extended")
    )


def _get_differing_values(
    pieces: DataFrame, order: LineOrder, layout: Layout
) -> DataFrame:
    """Return one row per differing value, with its ``rule`` and both records.

    Each pair also gets a row with a null rule. If the pair differs, ``steady`` lists its unchanged informative fields.
    """
    entries = array_append(coalesce(layout.differences(), array()), lit(None))
    values = get_paired_records(pieces, order).select(
        "record_key", "old", "new", inline(entries)
    )
    record_columns = {
        f"{side}_record": when(isnotnull("rule"), col(f"{side}.record"))
        for side in SIDES
    }
    unchanged = when(
        isnull("rule") & expr(layout.may_differ()),
        layout.unchanged_fields(INFORMATIVE_CHAR_PATTERN),
    )
    return values.withColumns({**record_columns, "steady": unchanged}).drop(*SIDES)


def _count_explanations(values: DataFrame) -> DataFrame:
    """Count the differences per field that each ``drift`` and ``shift`` explains. `UNEXPLAINED` matches all of them."""
    old = col("old_value")
    new = col("new_value")
    rule = col("rule")

    def build_explanation(drift: Column, shift: Column) -> Column:
        return struct(drift.alias("drift"), shift.alias("shift"))

    def is_moved_to(position: Column) -> Column:
        """Check whether the value moved here. A position that already held it is another field with equal content."""
        old_text, new_text = (
            rtrim(substring(f"{side}_record", position, rule["length"]))
            for side in SIDES
        )
        return (new_text == rtrim(old)) & (old_text != new_text)

    is_informative = old.rlike(INFORMATIVE_CHAR_PATTERN)
    first_match = instr("new_record", rtrim(old))
    positions = when(
        is_informative & (first_match > 0),
        F.filter(sequence(first_match, length("new_record")), is_moved_to),
    )
    shifted = transform(
        positions.otherwise(array()),
        lambda pos: build_explanation(lit(SHIFTED), pos - rule["position"]),
    )
    in_place = array(
        *(
            build_explanation(drift, lit(0))
            for drift in (lit(UNEXPLAINED), _detect_format_change(old, new))
        )
    )
    return (
        values.select(
            "*",
            "rule.field_name",
            is_informative.alias("telling"),
            inline(concat(in_place, shifted)),
        )
        .dropna(subset="drift")
        .groupBy(*FIELD_KEY, "drift", "shift")
        .agg(
            F.sum("count").alias("support"),
            expr("sum(if(telling, count, 0)) as telling"),
        )
    )


def _select_best_explanations(counts: DataFrame, min_share: float) -> DataFrame:
    """Return each field's difference count and its ``best`` explanation that meets the thresholds, if any."""
    drift = col("drift")
    support = col("support")
    shift = col("shift")
    field_window = Window.partitionBy(*FIELD_KEY)
    tested_count = when(
        drift == SHIFTED, F.max("telling").over(field_window)
    ).otherwise(F.max("support").over(field_window))
    meets_thresholds = (
        (drift != UNEXPLAINED)
        & (support >= col("enough"))
        & (col("share") >= min_share)
    )
    rank_key = struct(drift == SHIFTED, "share", -F.abs(shift), shift, drift)
    return (
        counts.withColumn("share", support / tested_count)
        .groupBy(*FIELD_KEY)
        .agg(
            F.max("support").alias("differences"),
            expr("max(telling) >= max(enough) as conclusive"),
            max_by(
                struct("drift", "shift", "support", "share"),
                when(meets_thresholds, rank_key),
            ).alias("best"),
        )
    )


def _add_shift_and_growth(fields: DataFrame) -> DataFrame:
    """Add each field's ``shift`` and its ``growth``, the length change implied by the next field's new position.

    A field with too little evidence inherits the shift of the preceding field, unless that field was reordered.
    """
    window = Window.partitionBy("record_key").orderBy("position")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(0, Window.unboundedFollowing)
    has_evidence = col("conclusive") | (col("steady") >= col("enough"))
    observed_shift = when(col("best.drift") == SHIFTED, col("best.shift")).when(
        has_evidence, 0
    )
    new_position = col("position") + col("shift")
    observed_position = col("position") + observed_shift
    fields = fields.withColumns(
        {
            "overtook": observed_position
            < last(observed_position, True).over(preceding),
            "gap": coalesce(
                lead("position").over(window) - col("position") - col("length"), lit(0)
            ),
        }
    )
    backfilled_shift = when(
        last("overtook", True).over(window), first(observed_shift, True).over(following)
    )
    fields = fields.withColumn(
        "shift",
        coalesce(
            backfilled_shift.otherwise(last(observed_shift, True).over(window)), lit(0)
        ),
    )
    distance_to_next = (
        lead(new_position).over(
            Window.partitionBy("record_key").orderBy(new_position, "position")
        )
        - new_position
    )
    return fields.withColumn(
        "growth", coalesce(distance_to_next - col("gap") - col("length"), lit(0))
    )


def infer_drift(
    lines: DataFrame,
    layout: Layout,
    min_support: int = 3,
    min_coverage: float = 0.01,
    min_share: float = 0.8,
) -> DataFrame:
    """Return one row per field that differs or whose extent should change, with the best explanation.

    ``support`` counts the differences that the explanation fits, and ``share`` is their fraction of those it
    could have fitted. Support must also reach ``min_coverage`` of all pairs of the record type, so that a few
    corrupt lines do not trigger a proposal. A field is 'widened' or 'narrowed' if the next one shifted differently.
    """
    values = compare_sections(lines, layout, _get_differing_values)
    values = checkpoint(values.groupBy(*values.columns).count())
    pairs = values.filter("rule is null")
    support_threshold = greatest(F.sum("count") * min_coverage, lit(min_support)).alias(
        "enough"
    )
    thresholds = pairs.groupBy("record_key").agg(support_threshold)
    counts = _count_explanations(values.filter("rule is not null")).join(
        thresholds, "record_key"
    )
    unchanged_counts = (
        pairs.withColumn("field_name", explode("steady"))
        .groupBy(*FIELD_KEY)
        .agg(F.sum("count").alias("steady"))
    )
    fields = layout.compared_fields(lines.sparkSession).join(thresholds, "record_key")
    fields = fields.join(
        _select_best_explanations(counts, min_share), list(FIELD_KEY), "left"
    ).join(unchanged_counts, list(FIELD_KEY), "left")

    fields = _add_shift_and_growth(fields)
    shift = col("shift")
    growth = col("growth")
    extent_change = (
        when(growth > 0, "widened")
        .when(growth < 0, "narrowed")
        .when(shift != 0, SHIFTED)
    )
    return fields.filter(isnotnull("differences") | extent_change.isNotNull()).select(
        *FIELD_KEY,
        coalesce(extent_change, "best.drift", lit(UNEXPLAINED)).alias("drift"),
        coalesce("differences", lit(0)).alias("differences"),
        coalesce("best.support", lit(0)).alias("support"),
        col("best.share").alias("share"),
        "position",
        "length",
        (col("position") + shift).alias("proposed_position"),
        greatest(col("length") + growth, lit(0)).alias("proposed_length"),
    )


def trial_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the change, such as a shift or masking, that explains each field's differences in a trial build."""
    return infer_drift(
        read_table(spark, data_dir, "hot_trial_lines"), hot_layout(spark, data_dir)
    )
