"""Validate and flatten XML record layouts.

This module is pickled by value and sent to the executors, so it must not import the rest of the package.
"""

import re
import sys
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

XML_WHITE_SPACE = " \t\r\n"
BOOLEANS = {"true": True, "1": True, "false": False, "0": False}


class LayoutError(ValueError):
    """Raised when a layout is missing, is not well-formed, or violates the layout schema."""


class ElementRule(NamedTuple):
    """The allowed children and attributes of an XML element."""

    child: str | None
    repeated: bool
    required: dict[str, type]
    optional: dict[str, type]


# The layout schema: element nesting and attribute types.
SCHEMA = {
    "file": ElementRule(
        "formats", False, {"type": str, "length": int, "contentnameposition": int}, {}
    ),
    "formats": ElementRule("format", True, {}, {}),
    "format": ElementRule("contents", False, {"name": str}, {}),
    "contents": ElementRule("content", True, {}, {}),
    "content": ElementRule(
        "elements",
        False,
        {"name": str},
        {
            "elementname": str,
            "comment": str,
            "commentdesc": str,
            "checkcanx": bool,
            "group": bool,
            "groupend": bool,
        },
    ),
    "elements": ElementRule("element", True, {}, {}),
    "element": ElementRule(
        None,
        False,
        {"name": str, "position": int, "length": int},
        {
            "output": str,
            "oldvalue": str,
            "newvalue": str,
            "comment": str,
            "commentdesc": str,
            "desc": str,
            "agent": bool,
            "airline": bool,
            "docnum": bool,
            "csidate": bool,
        },
    ),
}


class Field(NamedTuple):
    """A field definition, including the attributes of its record type."""

    format_name: str
    record_key: str
    field_name: str
    position: int
    length: int
    compared: bool
    old_value: str | None
    new_value: str | None
    comment: str | None
    comment_desc: str | None
    record_comment: str | None
    record_comment_desc: str | None
    cancel_field: str | None
    is_agent: bool
    is_airline: bool
    is_docnum: bool
    is_csidate: bool
    check_canx: bool
    in_group: bool
    group_end: bool


class ParsedLayout(NamedTuple):
    """The position and length of the record key's optional second part, and the fields of each record type."""

    key_position: int
    key_length: int
    record_types: list[list[Field]]


def parse_layout(xml_text: str) -> ParsedLayout:
    """Parse a layout, preserving document order. Raises `LayoutError` if it is invalid."""
    root = _parse_and_validate_xml(xml_text)
    record_types = [
        [
            _parse_field(record_format, content, element)
            for element in content.iter("element")
        ]
        for record_format in root.iter("format")
        for content in record_format.iter("content")
    ]
    return ParsedLayout(
        int(root.get("contentnameposition")), int(root.get("length")), record_types
    )


def check_layouts(xml_texts: pa.Array) -> pa.Array:
    """Validate layouts, returning for each an error (``problem``) or its ``document`` without prolog and comments."""

    def validate(xml_text):
        try:
            return None, ElementTree.tostring(
                _parse_and_validate_xml(xml_text), "unicode"
            )
        except LayoutError as error:
            return str(error), None

    return pa.array(
        map(validate, xml_texts.to_pylist()),
        pa.struct({"problem": pa.string(), "document": pa.string()}),
    )


def _parse_and_validate_xml(xml_text: str) -> ElementTree.Element:
    try:
        root = ElementTree.fromstring(xml_text)
    except (ElementTree.ParseError, ValueError) as error:
        raise LayoutError(f"not well-formed XML: {error}") from error
    _validate_element(root, "file")
    return root


def _validate_element(node: ElementTree.Element, expected_tag: str | None) -> None:
    if node.tag != expected_tag:
        raise LayoutError(
            f"<{node.tag}> stands where {f'<{expected_tag}>' if expected_tag else 'nothing'} belongs"
        )
    rule = SCHEMA[expected_tag]
    for name in sorted(rule.required.keys() - node.attrib.keys()):
        raise LayoutError(f"<{node.tag}> lacks the attribute {name}")
    for name, value in node.attrib.items():
        expected_type = rule.required.get(name) or rule.optional.get(name)
        if expected_type is None:
            raise LayoutError(f"<{node.tag}> has the unknown attribute {name}")
        if not _matches_type(value.strip(XML_WHITE_SPACE), expected_type):
            raise LayoutError(
                f"{name}={value!r} of <{node.tag}> is not a valid {expected_type.__name__}"
            )
    allowed_chars = XML_WHITE_SPACE if rule.child else ""
    if any(
        (text or "").strip(allowed_chars)
        for text in (node.text, *(child.tail for child in node))
    ):
        raise LayoutError(f"<{node.tag}> holds text")
    if rule.child and (len(node) == 0 or (len(node) > 1 and not rule.repeated)):
        quantifier = "at least" if rule.repeated else "exactly"
        raise LayoutError(f"<{node.tag}> must hold {quantifier} one <{rule.child}>")
    for child in node:
        _validate_element(child, rule.child)


def _matches_type(value: str, expected_type: type) -> bool:
    if expected_type is int:
        return (
            bool(re.fullmatch(r"[+-]?[0-9]{1,100}", value))
            and -(2**31) <= int(value) < 2**31
        )
    return expected_type is str or value in BOOLEANS


def _parse_bool_attribute(node: ElementTree.Element, name: str) -> bool:
    return BOOLEANS[node.get(name, "false").strip(XML_WHITE_SPACE)]


def _parse_field(
    record_format: ElementTree.Element,
    content: ElementTree.Element,
    element: ElementTree.Element,
) -> Field:
    return Field(
        format_name=record_format.get("name"),
        record_key=content.get("name"),
        field_name=element.get("name"),
        position=int(element.get("position")),
        length=int(element.get("length")),
        compared=element.get("output") != "N",
        old_value=element.get("oldvalue"),
        new_value=element.get("newvalue"),
        comment=element.get("comment"),
        comment_desc=element.get("commentdesc"),
        record_comment=content.get("comment"),
        record_comment_desc=content.get("commentdesc"),
        cancel_field=content.get("elementname"),
        is_agent=_parse_bool_attribute(element, "agent"),
        is_airline=_parse_bool_attribute(element, "airline"),
        is_docnum=_parse_bool_attribute(element, "docnum"),
        is_csidate=_parse_bool_attribute(element, "csidate"),
        check_canx=_parse_bool_attribute(content, "checkcanx"),
        in_group=_parse_bool_attribute(content, "group"),
        group_end=_parse_bool_attribute(content, "groupend"),
    )
