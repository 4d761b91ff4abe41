"""Expose the validation results and field definitions of the XML layouts as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode, from_xml, inline

from twinledger.sources.layout_xml import SCHEMA, check_layouts
from twinledger.sources.tables import read_table

XML_OPTIONS = {"attributePrefix": "_", "ignoreSurroundingSpaces": "false"}


def _element_schema(tag: str) -> str:
    """Build the Spark DDL type of an XML element, with all attributes typed as strings."""
    rule = SCHEMA[tag]
    fields = [f"_{name}: string" for name in (*rule.required, *rule.optional)]
    if rule.child:
        fields.append(
            f"{rule.child}: {f'array<{_element_schema(rule.child)}>' if rule.repeated else _element_schema(rule.child)}"
        )
    return f"struct<{', '.join(fields)}>"


def inspect_layouts(layout_files: DataFrame) -> DataFrame:
    """Return each layout with either its validation error (``problem``) or its parsed ``formats``.

    Only the strict validation runs in a Python UDF.
    """
    validate_udf = arrow_udf(check_layouts, "problem string, document string")
    validated = layout_files.select(
        "layout_name", inline(array(validate_udf("xml_text")))
    )
    formats = from_xml("document", _element_schema("file"), XML_OPTIONS)["formats"][
        "format"
    ]
    return validated.select("layout_name", "problem", formats.alias("formats"))


def layout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every layout against the layout schema and report the error for each invalid one."""
    record_types = "flatten(formats.contents.content)"
    return inspect_layouts(read_table(spark, data_dir, "layout_files")).selectExpr(
        "layout_name",
        "problem is null as valid",
        f"bigint(array_size({record_types})) as record_types",
        f"bigint(array_size(flatten({record_types}.elements.element))) as fields",
        "problem",
    )


def layout_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the position, flags and known-difference rule of every field in the valid layouts."""

    def parse_flag(attribute: str) -> str:
        return f"coalesce({attribute} rlike 'true|1', false)"

    fields = (
        inspect_layouts(read_table(spark, data_dir, "layout_files"))
        .withColumn("format", explode("formats"))
        .withColumn("content", explode("format.contents.content"))
        .withColumn("element", explode("content.elements.element"))
    )
    return fields.selectExpr(
        "layout_name",
        "format._name as format_name",
        "content._name as record_key",
        "element._name as field_name",
        "int(element._position) as position",
        "int(element._length) as length",
        "not (element._output <=> 'N') as compared",
        "element._oldvalue as old_value",
        "element._newvalue as new_value",
        "element._comment as comment",
        "element._commentdesc as comment_desc",
        "content._comment as record_comment",
        "content._commentdesc as record_comment_desc",
        "content._elementname as cancel_field",
        *(
            f"{parse_flag(f'element._{name}')} as is_{name}"
            for name in ("agent", "airline", "docnum", "csidate")
        ),
        f"{parse_flag('content._checkcanx')} as check_canx",
        f"{parse_flag('content._group')} as in_group",
        f"{parse_flag('content._groupend')} as group_end",
    )
