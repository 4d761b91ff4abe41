"""Analysis of ticket differences: trends, affected agents, size distribution and likely causes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from twinledger.functions.money import total
from twinledger.operators.lookup import join_summary
from twinledger.operators.ranking import top_n_per_group
from twinledger.plans.balance.report import (
    COMPARED_COLUMNS,
    unpivot_differing_measures,
    is_reported,
    measure_diff,
    measure_differs,
)
from twinledger.plans.balance.tickets import read_pairs
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.schemas import TICKET_MEASURES

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

PATTERN_COLUMNS = (
    "air_code",
    "bsp_code",
    "int_dom",
    "nrid",
    "sysprovider_code",
    "trnc",
)
MAX_PATTERN_ITEMS = 3


def balance_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily and rolling seven-day rate of differing tickets."""
    daily_df = (
        read_pairs(spark, data_dir, COMPARED_COLUMNS, COMPARED_COLUMNS)
        .filter(col("process_date").isNotNull())
        .groupBy("bsp_code", "process_date")
        .agg(count("*").alias("pairs"), count_if(is_reported()).alias("differing"))
    )
    week_window = (
        Window.partitionBy("bsp_code")
        .orderBy(unix_date("process_date"))
        .rangeBetween(-6, 0)
    )
    return daily_df.withColumns(
        {
            "rate": col("differing") / col("pairs"),
            "week_rate": F.sum("differing").over(week_window)
            / F.sum("pairs").over(week_window),
        }
    )


def top_difference_agents(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top agents per market and currency, ranked by gross difference in balance payable."""
    group_keys = ["bsp_code", "curr_code"]
    diff = expr(measure_diff("bal_pay"))
    agents_df = (
        read_pairs(
            spark, data_dir, old=["bal_pay"], new=["bal_pay", "agent_code", "curr_code"]
        )
        .withColumnsRenamed(
            {"new_agent_code": "agent_code", "new_curr_code": "curr_code"}
        )
        .filter(measure_differs("bal_pay"))
        .dropna(subset=["agent_code", "curr_code"])
        .groupBy(*group_keys, "agent_code")
        .agg(
            count("*").alias("pairs"),
            total(diff).alias("net_diff"),
            total(F.abs(diff)).alias("gross_diff"),
        )
    )
    top_agents_df = top_n_per_group(
        agents_df, group_keys, [desc("gross_diff"), "agent_code"], places
    )
    return top_agents_df.select(
        *group_keys, "place", "agent_code", "pairs", "net_diff", "gross_diff"
    )


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and the maximum of the absolute differences per measure and currency.

    The sketch uses doubles, so several large decimal amounts can map to the same estimate. A second pass
    counts the exact amounts matching each estimate and picks the one closest to the target rank.
    """
    group_keys = ["curr_code", "measure"]
    pairs_df = read_pairs(
        spark, data_dir, TICKET_MEASURES, [*TICKET_MEASURES, "curr_code"]
    )
    diffs_df = unpivot_differing_measures(pairs_df).withColumnRenamed(
        "new_curr_code", "curr_code"
    )
    abs_diffs_df = checkpoint(
        diffs_df.select(struct(*group_keys).alias("group"), F.abs("diff").alias("size"))
    )
    abs_diff = col("size")
    abs_diff_double = col("size").cast("double")
    estimates = col("estimates")
    estimates_df = abs_diffs_df.groupBy("group").agg(
        percentile_approx(abs_diff_double, list(QUANTILES.values())).alias("estimates"),
        count("*").alias("differences"),
    )

    # Each distinct amount that matches an estimate gets its own bucket; amounts between two estimates share one.
    bucket = F.size(F.filter(estimates, lambda estimate: estimate < abs_diff_double))
    matched_amount = when(array_contains(estimates, abs_diff_double), abs_diff)
    buckets = join_summary(abs_diffs_df, estimates_df, ["group"]).groupBy(
        "group", "estimates", "differences", bucket, matched_amount
    )
    buckets = buckets.agg(F.max(abs_diff).alias("size"), count("*").alias("count"))
    ranked_df = buckets.withColumn(
        "rank", F.sum("count").over(Window.partitionBy("group").orderBy("size"))
    )

    def resolve_quantile(index: int, probability: float) -> Column:
        candidate = when(abs_diff_double == estimates[index], abs_diff)
        return coalesce(
            F.min(when(col("rank") >= col("differences") * probability, candidate)),
            F.max(candidate),
        )

    quantile_columns = (
        resolve_quantile(i, p).alias(name)
        for i, (name, p) in enumerate(QUANTILES.items())
    )
    result_df = ranked_df.groupBy("group", "differences").agg(
        *quantile_columns, F.max(abs_diff).alias("largest")
    )
    return result_df.select("group.*", "differences", *QUANTILES, "largest")


def difference_patterns(
    spark: SparkSession,
    data_dir: str,
    min_differing: int = 3,
    min_per_mille: int = 1,
    min_lift: int = 3,
) -> DataFrame:
    """Find combinations of ticket attributes for which a measure differs unusually often.

    Pairs are pre-aggregated by the full set of attributes, so only the aggregated counts are exploded
    into patterns.
    """
    pairs_df = read_pairs(
        spark, data_dir, [*TICKET_MEASURES, *PATTERN_COLUMNS], TICKET_MEASURES
    )
    item_columns = (
        concat(lit(f"{name}="), f"old_{name}").alias(name) for name in PATTERN_COLUMNS
    )
    counts_df = checkpoint(
        pairs_df.groupBy(*item_columns).agg(
            count("*").alias("pairs"),
            *(
                expr(f"count_if({measure_differs(name)}) as {name}")
                for name in TICKET_MEASURES
            ),
        )
    )

    def sum_by_measure(df: DataFrame, *keys: str) -> DataFrame:
        sums_df = df.groupBy(*keys).agg(
            *(expr(f"sum({name}) as {name}") for name in ("pairs", *TICKET_MEASURES))
        )
        return sums_df.unpivot(
            [*keys, "pairs"], list(TICKET_MEASURES), "measure", "differing"
        )

    pattern_exprs = (
        " || ' & ' || ".join(columns)
        for size in range(1, MAX_PATTERN_ITEMS + 1)
        for columns in combinations(PATTERN_COLUMNS, size)
    )
    patterns_df = counts_df.withColumn(
        "pattern", expr(f"explode(array({', '.join(pattern_exprs)}))")
    )
    baseline_df = sum_by_measure(counts_df).toDF(
        "all_pairs", "measure", "all_differing"
    )

    diff_count = col("differing")
    observed = diff_count.cast("decimal(19,0)") * col("all_pairs")
    expected = col("pairs").cast("decimal(19,0)") * col("all_differing")
    return (
        sum_by_measure(patterns_df.dropna(subset="pattern"), "pattern")
        .join(baseline_df, "measure")
        .filter(
            (diff_count >= min_differing)
            & (diff_count * 1000 >= col("all_pairs") * min_per_mille)
        )
        .filter(observed >= expected * min_lift)
        .select(
            "pattern",
            "measure",
            "pairs",
            "differing",
            (diff_count / col("pairs")).alias("confidence"),
            try_divide(observed.cast("double"), expected.cast("double")).alias("lift"),
        )
    )
