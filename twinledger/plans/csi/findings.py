"""Column expressions that format each type of CSI difference for the report.

All expressions expect a row with the ``side``, ``family``, ``record_key``, ``record`` and
``document`` columns of the affected record.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

from twinledger.functions.findings import text_struct
from twinledger.functions.sides import SIDES, is_side, when_side, to_yn_flag
from twinledger.functions.text import slice_chars
from twinledger.plans.csi.payments import OUTSIDE_PAYMENT
from twinledger.sources.layouts import Layout

FINDING_FIELDS = (
    "error_type",
    "error_description",
    "record_name",
    "document_number",
    "old_value",
    "new_value",
    "field_name",
)

# Description and error codes for a payment missing from one side. A payment submitted only by the new
# system is a known difference with its own code if characters 158-168 hold a zero amount.
MISSING_PAYMENT = "lack of payment"
MISSING_PAYMENT_CODE = "D_CSI_pymt"
ZERO_PAYMENT_CODE = "D_CSI_72"
ZERO_AMOUNT = "00000000000"

# A leading colon prevents spreadsheets from parsing the value as a number.
TEXT_PREFIX = ":"

_finding_struct = partial(text_struct, FINDING_FIELDS)


def with_text_prefix(value: Column) -> Column:
    """Prepend `TEXT_PREFIX` to the value."""
    return concat(lit(TEXT_PREFIX), value)


def _record_name() -> Column:
    """Extract the record's key and sequence number."""
    return slice_chars("record", 1, 11)


def missing_payment_finding(is_skipped: Column, key_range: Column) -> Column:
    """Build the finding for a payment missing from the other side, evaluated on its first record.

    ``is_skipped`` is true if the other side continues with later payments, and false if it has no more.
    """
    is_zero_payment = (
        is_skipped & is_side("new") & (slice_chars("record", 158, 168) == ZERO_AMOUNT)
    )
    return _finding_struct(
        error_type=when(is_zero_payment, ZERO_PAYMENT_CODE).otherwise(
            MISSING_PAYMENT_CODE
        ),
        error_description=lit(MISSING_PAYMENT),
        record_name=when(is_skipped, key_range),
        document_number=with_text_prefix(col("document")),
        **{
            f"{side}_value": when(
                is_skipped, when_side(side, _record_name())
            ).otherwise(to_yn_flag(is_side(side)))
            for side in SIDES
        },
    )


def extra_record_finding(layout: Layout, is_leftover: Column) -> Column:
    """Build the finding for an unmatched record, including the full record when ``is_leftover`` is true."""
    return _finding_struct(
        error_type=layout.type_text("record_comment"),
        error_description=layout.type_text("record_comment_desc"),
        record_name=when(is_leftover, col("record")).otherwise(_record_name()),
        **{
            f"{side}_value": when(is_leftover, to_yn_flag(is_side(side)))
            for side in SIDES
        },
    )


def field_diff_findings(layout: Layout) -> Column:
    """Build an array with one finding per differing field of a record pair; null or empty if none differ."""
    finding_sql = f"""
        struct(coalesce(it.rule.comment, '') as error_type,
               coalesce(it.rule.comment_desc, '') as error_description,
               record_key as record_name,
               if(document = {OUTSIDE_PAYMENT}, '', '{TEXT_PREFIX}' || document) as document_number,
               '{TEXT_PREFIX}' || it.old_value as old_value,
               '{TEXT_PREFIX}' || it.new_value as new_value,
               it.rule.field_name)"""
    return layout.differences(finding_sql)
