"""Selection of loaded tickets and pairing of each new ticket with its old counterpart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from twinledger.functions.sides import NEW, OLD, is_side
from twinledger.operators.lookup import build_pushdown_filter, join_summary
from twinledger.scope import FULL_SCOPE, Scope
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.journal import LOAD_KEY, LOADS, TICKETS, Journal
from twinledger.sources.tables import read_table

FILE_KEYS = ("orig_filename", "bill_period")
TICKET_KEYS = ("bsp_code", "trnn", "doc_num", "trnc", "sequence")
PAIRING_KEYS = (*FILE_KEYS, *TICKET_KEYS)
PAIR_KEYS = ("old_trans_seq", "new_trans_seq")


def filter_ticket_loads(loads_df: DataFrame) -> DataFrame:
    """Return the completed loads of ticket (RET) files."""
    return loads_df.filter(
        (col("file_type") == "RET") & (col("file_status") == "COMPLETE")
    )


def select_loaded_tickets(
    tickets_df: DataFrame, loads_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct tickets of completed loads, with ``columns`` and the load's file, period and process date.

    Tickets from other loads are filtered out first. Rows are then deduplicated so that later joins do not fan out.
    """
    selected_columns = dict.fromkeys([*LOAD_KEY, "trans_seq", *columns])
    completed_loads_df = filter_ticket_loads(loads_df).select(
        *LOAD_KEY, *FILE_KEYS, col("start_datetime").cast("date").alias("process_date")
    )
    return (
        tickets_df.select(*selected_columns)
        .join(completed_loads_df, list(LOAD_KEY))
        .distinct()
    )


def pair_tickets(
    tickets_df: DataFrame,
    loads_df: DataFrame,
    old: Sequence[str] = (),
    new: Sequence[str] = (),
) -> DataFrame:
    """Inner join old and new tickets on `PAIRING_KEYS`.

    Returns the join keys, the new load's ``process_date``, both ``trans_seq`` values, and the ``old``
    and ``new`` columns prefixed with their side.
    """

    def select_side(side: str, columns: Sequence[str]) -> DataFrame:
        valid_df = tickets_df.filter(is_side(side)).dropna(subset=TICKET_KEYS)
        loaded_df = select_loaded_tickets(
            valid_df, loads_df.filter(is_side(side)), [*TICKET_KEYS, *columns]
        )
        return loaded_df.dropna(subset=FILE_KEYS).select(
            *PAIRING_KEYS,
            *(["process_date"] if side == NEW else []),
            *(
                col(name).alias(f"{side}_{name}")
                for name in dict.fromkeys(["trans_seq", *columns])
            ),
        )

    return select_side(OLD, old).join(select_side(NEW, new), list(PAIRING_KEYS))


def read_loaded_tickets(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the input tables and apply `select_loaded_tickets`."""
    loads_df = read_table(spark, data_dir, "opr_inputfile_log")
    return select_loaded_tickets(
        read_table(spark, data_dir, "bsd_ticket"), loads_df, columns
    )


def read_pairs(
    spark: SparkSession,
    data_dir: str,
    old: Sequence[str] = (),
    new: Sequence[str] = (),
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Read the input tables and apply `pair_tickets`.

    If ``scope`` is limited to specific days, only the new loads from those days are read, along with the old loads
    of the same files, which may be from any day.
    """
    if not scope.limits_days():
        tickets_df = read_table(spark, data_dir, TICKETS).filter(scope.has_market())
        return pair_tickets(tickets_df, read_table(spark, data_dir, LOADS), old, new)
    journal = Journal(spark, data_dir, LOADS)
    new_loads_df = filter_ticket_loads(journal.read(scope.has_day("day"))).filter(
        is_side(NEW) & scope.has_day("start_datetime")
    )
    period_loads_df = journal.read(
        build_pushdown_filter(
            new_loads_df.selectExpr("bill_period as period"), ["period"]
        )
    )
    old_loads_df = (
        filter_ticket_loads(period_loads_df)
        .filter(is_side(OLD))
        .join(new_loads_df, list(FILE_KEYS), "left_semi")
    )
    loads_df = checkpoint(new_loads_df.unionByName(old_loads_df))
    tickets_df = read_table(
        spark,
        data_dir,
        TICKETS,
        build_pushdown_filter(_candidate_partition_days(loads_df, journal), ["day"]),
    )
    return pair_tickets(
        tickets_df.filter(
            scope.has_market() & build_pushdown_filter(loads_df, LOAD_KEY)
        ),
        loads_df,
        old,
        new,
    )


def _candidate_partition_days(loads_df: DataFrame, journal: Journal) -> DataFrame:
    """Return the ``day`` partitions that may hold the loads' tickets, including load dates from before a correction."""
    if (removed_df := journal.removed()) is not None:
        loads_df = loads_df.unionByName(
            removed_df.filter(build_pushdown_filter(loads_df, LOAD_KEY))
        )
    return loads_df.selectExpr("date(start_datetime) as day")


def ticket_pairs(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Pair each new ticket with the old ticket from the same input file and transaction."""
    return read_pairs(spark, data_dir, scope=scope).select(
        *PAIR_KEYS,
        "bsp_code",
        "process_date",
        *FILE_KEYS,
        "trnn",
        "doc_num",
        "trnc",
        "sequence",
    )


def _flag_opposite_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``: true if ``lookup_df`` has a row with the same keys on the opposite side, otherwise null."""
    opposite_side = when(is_side(OLD), NEW).otherwise(OLD).alias("side")
    flags_df = (
        lookup_df.select(opposite_side, *keys)
        .distinct()
        .withColumn(flag_column, lit(True))
    )
    return join_summary(df, flags_df, ["side", *keys], "left")


def unpaired_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded tickets that have no counterpart and are therefore never compared, with the cause."""
    loads_df = filter_ticket_loads(read_table(spark, data_dir, "opr_inputfile_log"))
    tickets_df = read_loaded_tickets(spark, data_dir, [*TICKET_KEYS, "bal_pay"])
    unpaired_df = _flag_opposite_matches(
        tickets_df, tickets_df, PAIRING_KEYS, "paired"
    ).filter(isnull("paired"))
    unpaired_df = _flag_opposite_matches(
        unpaired_df,
        tickets_df,
        [key for key in PAIRING_KEYS if key != "trnc"],
        "has_document",
    )
    unpaired_df = _flag_opposite_matches(unpaired_df, loads_df, FILE_KEYS, "has_file")
    cause = (
        when(expr(" or ".join(f"{key} is null" for key in PAIRING_KEYS)), "null_key")
        .when(isnull("has_file"), "no_file")
        .when(col("has_document"), "trnc_changed")
        .otherwise("absent")
    )
    return unpaired_df.select(
        "side",
        "trans_seq",
        "bsp_code",
        "orig_filename",
        "doc_num",
        "trnc",
        "bal_pay",
        cause.alias("cause"),
    )
