"""Build the run calendar: one row per market and day, with its bill period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, sequence, struct, when

from twinledger.scope import FULL_SCOPE, MARKET_DAY, Scope
from twinledger.sources.tables import filter_by_source_table, read_table


def _explode_date_range(start_col: str, end_col: str) -> Column:
    """Explode an inclusive date range into one row per day; null or reversed bounds yield no rows."""
    return explode(
        when(col(start_col) <= col(end_col), sequence(start_col, end_col))
    ).alias("run_date")


def build_market_days(setup: DataFrame) -> DataFrame:
    """Cross every market that has bill periods with every day from the earliest period to the latest."""
    calendar = filter_by_source_table(setup, "billperiod").agg(
        collect_set("bsp_code").alias("markets"),
        F.min("start_date").alias("first_day"),
        F.max("end_date").alias("last_day"),
    )
    days = calendar.select("markets", _explode_date_range("first_day", "last_day"))
    return days.select(explode("markets").alias("bsp_code"), "run_date")


def build_period_grid(setup: DataFrame) -> DataFrame:
    """Add ``bill_period`` to `build_market_days`: the earliest period covering each day, or null if none does."""
    period_by_day = (
        filter_by_source_table(setup, "billperiod")
        .filter(col("bill_period").isNotNull())
        .select(
            "bsp_code",
            "start_date",
            "bill_period",
            _explode_date_range("start_date", "end_date"),
        )
        .groupBy(*MARKET_DAY)
        .agg(
            F.min(struct("start_date", "bill_period"))["bill_period"].alias(
                "bill_period"
            )
        )
    )
    return build_market_days(setup).join(period_by_day, list(MARKET_DAY), "left")


def bill_period_grid(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each market and day in scope with the bill period it falls in."""
    return build_period_grid(read_table(spark, data_dir, "ref_setup")).filter(
        scope.covers()
    )
