"""Migrate restored tables to the schema that the new release expects."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from twinledger.functions.money import total
from twinledger.functions.sides import NEW, OLD, is_side
from twinledger.functions.sql import literal
from twinledger.functions.time import timestamp_ntz_literal
from twinledger.operators.increments import exclude_stored_rows
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import make_folder, resolve_output_folder, qualify_path
from twinledger.sources.schemas import SCHEMAS
from twinledger.sources.tables import read_table

DEFAULT_PATCH_TIME = datetime(2024, 2, 16)


def patch_funds(
    funds_df: DataFrame, agents_df: DataFrame, user: str, as_of: datetime
) -> DataFrame:
    """Backfill each fund membership's insurance calculation method from its agent, and update the audit columns.

    Raises ``ValueError`` if a membership matches more than one agent.
    """
    duplicate_agents_df = (
        agents_df.groupBy("agent_seq").count().filter(col("count") > 1)
    )
    ambiguous_row = (
        funds_df.join(duplicate_agents_df, "agent_seq", "left_semi")
        .select("agent_seq")
        .first()
    )
    if ambiguous_row:
        raise ValueError(f"agent_seq {ambiguous_row.agent_seq} matches several agents")
    patched_df = funds_df.drop("ins_cal_method").join(
        agents_df.select("agent_seq", "ins_cal_method"), "agent_seq", "left"
    )
    return patched_df.select(
        "fund_agt_seq",
        "agent_seq",
        "fund_code",
        "ins_cal_method",
        lit("MOD").alias("last_act_typ"),
        lit(user).alias("last_act_user"),
        timestamp_ntz_literal(as_of).alias("last_act_date"),
    )


def restore_and_patch_funds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user: str = "patch",
    as_of: datetime = DEFAULT_PATCH_TIME,
) -> DataFrame:
    """Restore the working trust fund table from its snapshot, then add and backfill its new column."""
    funds_table = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/tables/trust_funds"
    )
    funds_table.replace(read_table(spark, data_dir, "ref_instrustfund_agt"))
    funds_table.replace(
        patch_funds(
            funds_table.read(), read_table(spark, data_dir, "ref_agent"), user, as_of
        )
    )
    return funds_table.read()


def add_flag_column(
    spark: SparkSession,
    table_name: str,
    column_name: str = "bop_flag",
    default: str = "N",
) -> None:
    """Add a string column with a default value to a catalog table, unless it already exists.

    This is a metadata-only change: existing files are not rewritten, and their rows return the default on read.
    """
    if column_name not in spark.table(table_name).columns:
        spark.sql(
            f"ALTER TABLE {table_name} ADD COLUMN {column_name} STRING DEFAULT {literal(default)}"
        )


def append_by_name(df: DataFrame, table_name: str) -> None:
    """Append rows to a catalog table, matching columns by name. Missing columns take their default values."""
    df.sparkSession.sql(
        f"INSERT INTO {table_name} BY NAME SELECT * FROM {{rows}}", rows=df
    )


def statistics_schema_patch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add a flag column with a default to the stored statistics table between two loads, and return its totals.

    The table is registered in the catalog under a name derived from its path. Rerunning with the
    same folder appends only new postings.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/tables/billing_statistics"
    table_name = f"billing_statistics_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    location = literal(qualify_path(spark, path))
    make_folder(spark, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({SCHEMAS['sta_billing']}) USING parquet LOCATION {location}"
    )

    def load_postings(side: str) -> None:
        postings_df = read_table(spark, data_dir, "sta_billing").filter(is_side(side))
        append_by_name(
            exclude_stored_rows(
                postings_df,
                spark.table(table_name).filter(is_side(side)),
                "bill_period",
            ),
            table_name,
        )

    load_postings(OLD)
    add_flag_column(spark, table_name)
    load_postings(NEW)
    return (
        spark.table(table_name)
        .groupBy("source_table", "side", "bsp_code", "bop_flag")
        .agg(
            count("*").alias("row_count"), total("billed_amount").alias("billed_amount")
        )
    )
