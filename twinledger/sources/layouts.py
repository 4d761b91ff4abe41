"""Compile record layouts into column expressions.

A layout is a single configuration document with a few hundred fields. Compiling it into the query plan keeps
parsing inside the JVM and avoids a join.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline

from twinledger.functions.sides import SIDES
from twinledger.functions.sql import literal, build_in_predicate
from twinledger.sources.layout_xml import Field, LayoutError, ParsedLayout, parse_layout
from twinledger.sources.tables import read_table

CANCELLED = "CANX"
KEY_PREFIX_LENGTH = 3

RULE_SCHEMA = {
    "field_name": "string",
    "position": "int",
    "length": "int",
    "old_value": "string",
    "new_value": "string",
    "comment": "string",
    "comment_desc": "string",
}


def record_key(position: int, length: int) -> str:
    """Return SQL for the key of a ``record``: its prefix plus, if ``position`` is positive, the substring there."""
    prefix = f"substr(record, 1, {KEY_PREFIX_LENGTH})"
    return (
        f"{prefix} || substr(record, {position}, {length})" if position > 0 else prefix
    )


class Layout:
    """Builds expressions that parse the ``record`` column according to each row's record type.

    With a ``format_name``, the ``record_key`` column selects the type within that format. Without
    one, the ``family`` column also selects the format. A pair is a row with two records of the same
    type, ``old.record`` and ``new.record``.
    """

    def __init__(self, parsed: ParsedLayout, format_name: str | None = None):
        self._parsed = parsed
        self._format_name = format_name
        self.record_key = record_key(parsed.key_position, parsed.key_length)
        self._type = "record_key" if format_name else "family || '/' || record_key"
        self._types = {
            (
                fields[0].record_key
                if format_name
                else f"{fields[0].format_name}/{fields[0].record_key}"
            ): fields
            for fields in parsed.record_types
            if format_name in (None, fields[0].format_name)
        }
        if not self._types:
            raise LayoutError(f"there is no format {format_name!r}")

    @property
    def digest(self) -> str:
        """Hash of the layout, which changes whenever comparison results could change."""
        return sha256(json.dumps(self._parsed).encode()).hexdigest()

    @property
    def screening_rules(self) -> str:
        """Hash of the settings that determine which records are rejected. Excludes fields and comments."""
        rules = self._parsed.key_position, self._parsed.key_length, sorted(self._types)
        return sha256(json.dumps(rules).encode()).hexdigest()

    def in_format(self, format_name: str) -> Layout:
        """Return a copy of the layout that parses every record with the given format."""
        return Layout(self._parsed, format_name)

    def comparing(self, all_fields: bool) -> Layout:
        """Return a copy of the layout. With ``all_fields``, it also compares fields that are normally excluded."""
        types = self._parsed.record_types
        types = [
            [field._replace(compared=field.compared or all_fields) for field in fields]
            for fields in types
        ]
        return Layout(self._parsed._replace(record_types=types), self._format_name)

    def knows(self) -> Column:
        """Check whether the layout defines the record's type."""
        return expr(build_in_predicate(self._type, self._types))

    def knows_in_all(self, format_names: Collection[str]) -> Column:
        """Check whether all the given formats define a type for the record's key."""
        formats_by_key = defaultdict(set)
        for field, *_ in self._parsed.record_types:
            formats_by_key[field.record_key].add(field.format_name)
        return expr(
            build_in_predicate(
                "record_key",
                (
                    key
                    for key in formats_by_key
                    if formats_by_key[key].issuperset(format_names)
                ),
            )
        )

    def is_short(self) -> Column:
        """Check whether the record is too short to have any content after its key."""
        limit = KEY_PREFIX_LENGTH + self._parsed.key_position + self._parsed.key_length
        return expr(f"substr(record, {max(limit, 0) + 1}, 1) = ''")

    def type_is(self, flag: str) -> Column:
        """Check whether the record's type has a flag set: ``check_canx``, ``in_group`` or ``group_end``."""
        return expr(
            build_in_predicate(
                self._type,
                (
                    key
                    for key, fields in self._types.items()
                    if getattr(fields[0], flag)
                ),
            )
        )

    def type_text(self, attribute: str) -> Column:
        """Return the ``record_comment`` or ``record_comment_desc`` of the record's type, or null if it has none."""

        def build_literal_sql(fields: list[Field]) -> str | None:
            value = getattr(fields[0], attribute)
            return None if value is None else literal(value)

        return expr(self._by_type(build_literal_sql, "string"))

    def field(self, name: str, *record_keys: str) -> Column:
        """Extract the named field, untrimmed. Null if the record's type lacks it or is excluded by ``record_keys``."""
        return self._first_field(
            lambda field: field.field_name == name
            and (not record_keys or field.record_key in record_keys)
        )

    def flagged_field(self, flag: str, record_col: str = "record") -> Column:
        """Extract the field marked with a flag such as ``is_airline``. Null if the record's type has none."""
        return self._first_field(lambda field: getattr(field, flag), record_col)

    def cancelled(self) -> Column:
        """Check whether the cancellation field of the record's type equals `CANCELLED`."""
        cancel_value = self._first_field(
            lambda field: field.field_name == field.cancel_field
        )
        return cancel_value.eqNullSafe(CANCELLED)

    def values(self) -> Column:
        """Extract all fields of the record as an array, in layout order."""
        spans = self._lookup({"position": "int", "length": "int"}, lambda field: True)
        return expr(
            f"transform({spans}[{self._type}], span -> substr(record, span.position, span.length))"
        )

    def compared_fields(self, spark: SparkSession) -> DataFrame:
        """Return one row per compared field, with its ``record_key`` and the columns of `RULE_SCHEMA`."""
        types_df = spark.range(1, numPartitions=1).selectExpr(
            f"explode({self._rules()}) as (record_key, rules)"
        )
        return types_df.select("record_key", inline("rules"))

    def may_differ(self) -> str:
        """Return SQL for a cheap pre-filter: whether a pair differs at a position that any record type compares."""
        spans = _compared_spans(
            field for fields in self._types.values() for field in fields
        )
        predicates = [
            f"substr(old.record, {start}, {end - start}) != substr(new.record, {start}, {end - start})"
            for start, end in spans
        ]
        if spans and spans[-1][0] > 0:
            # Compare the suffix first: extracting it needs no character count, and it short-circuits most pairs.
            predicates[-1] = (
                f"substr(old.record, {spans[-1][0]}) != substr(new.record, {spans[-1][0]}) and {predicates[-1]}"
            )
        return " or ".join(predicates) or "false"

    def keys_with(self, flag: str) -> list[str]:
        """Return the keys of the record types that have a field with a flag such as ``is_airline``."""
        return sorted(
            {
                field.record_key
                for fields in self._types.values()
                for field in fields
                if getattr(field, flag)
            }
        )

    def differences(self, element_sql: str = "it") -> Column:
        """Return an array of the fields that differ between the records of a pair; null or empty if none do.

        ``element_sql`` builds each array element from ``it``, a struct of the field's ``rule`` (see
        `RULE_SCHEMA`), ``old_value`` and ``new_value``.
        """
        old_value, new_value = (
            f"substr({side}.record, rule.position, rule.length)" for side in SIDES
        )
        diffs_sql = f"""transform(filter({self._rules()}[{self._type}], rule -> {old_value} != {new_value}),
            rule -> named_struct('rule', rule, 'old_value', {old_value}, 'new_value', {new_value}))"""
        return expr(
            f"if({self.may_differ()}, transform({diffs_sql}, it -> {element_sql}), null)"
        )

    def unchanged_fields(self, pattern: str) -> Column:
        """Return the names of the compared fields that are equal in both records of a pair and match the regex."""
        old_value, new_value = (
            f"substr({side}.record, rule.position, rule.length)" for side in SIDES
        )
        predicate = (
            f"{old_value} = {new_value} and {old_value} rlike {literal(pattern)}"
        )
        return expr(
            f"filter({self._rules()}[{self._type}], rule -> {predicate}).field_name"
        )

    def _first_field(
        self, predicate: Callable[[Field], bool], record_col: str = "record"
    ) -> Column:
        def build_substr_sql(fields: list[Field]) -> str | None:
            substr_exprs = (
                f"substr({record_col}, {field.position}, {field.length})"
                for field in fields
                if predicate(field)
            )
            return next(substr_exprs, None)

        return expr(self._by_type(build_substr_sql, "string"))

    def _by_type(
        self, build_sql: Callable[[list[Field]], str | None], data_type: str
    ) -> str:
        """Build a CASE expression over the record types. Types with identical SQL share a branch."""
        keys_by_sql = defaultdict(list)
        for key, fields in self._types.items():
            keys_by_sql[build_sql(fields)].append(key)
        branches = " ".join(
            f"when {build_in_predicate(self._type, keys)} then {sql}"
            for sql, keys in keys_by_sql.items()
            if sql
        )
        return f"case {branches} end" if branches else f"cast(null as {data_type})"

    def _rules(self) -> str:
        return self._lookup(RULE_SCHEMA, lambda field: field.compared)

    def _lookup(
        self, schema: dict[str, str], predicate: Callable[[Field], bool]
    ) -> str:
        """Build SQL for a map from record type to an array of its fields. Spark constant-folds the map."""
        fields_by_type = {
            key: [
                {
                    name: value
                    for name in schema
                    if (value := getattr(field, name)) is not None
                }
                for field in fields
                if predicate(field)
            ]
            for key, fields in self._types.items()
        }
        struct_ddl = ", ".join(
            f"{name}: {data_type}" for name, data_type in schema.items()
        )
        return f"from_json({literal(json.dumps(fields_by_type))}, 'map<string, array<struct<{struct_ddl}>>>')"


def _compared_spans(fields: Iterable[Field]) -> list[tuple[int, int]]:
    """Merge the positions of the compared fields into half-open ``(start, end)`` intervals."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(
        (field.position, field.position + field.length)
        for field in fields
        if field.compared
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def load_layout(
    layout_files_df: DataFrame, name: str, format_name: str | None = None
) -> Layout:
    """Load a layout by name. Raises `LayoutError` if it is missing, ambiguous or invalid."""
    matches = (
        layout_files_df.filter(col("layout_name") == name).select("xml_text").take(2)
    )
    if len(matches) != 1:
        raise LayoutError(f"layout {name!r} is {'ambiguous' if matches else 'missing'}")
    try:
        return Layout(parse_layout(matches[0].xml_text), format_name)
    except LayoutError as error:
        raise LayoutError(f"layout {name!r} is invalid: {error}") from error


def hot_layout(spark: SparkSession, data_dir: str, name: str = "hot") -> Layout:
    """Load the active HOT layout, or another one by name."""
    return load_layout(read_table(spark, data_dir, "layout_files"), name, "default")


def csi_layout(spark: SparkSession, data_dir: str, name: str = "csi") -> Layout:
    """Load the active CSI layout, which has one format per file family."""
    return load_layout(read_table(spark, data_dir, "layout_files"), name)
