"""Predict, from the old ticket alone, the probability that the new system calculates it differently."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull

from twinledger.models.registry import (
    DECIMALS,
    DEFAULT_HOLD_OUT_FROM,
    constant_model,
    save_model,
)
from twinledger.plans.balance.report import COMPARED_COLUMNS, is_reported
from twinledger.plans.balance.tickets import PAIR_KEYS, read_pairs
from twinledger.sinks.workspace import checkpoint, resolve_output_folder

NAME = "difference_risk"

# Commission rates have low cardinality, so they are treated as categorical.
CODE_COLUMNS = (
    "bsp_code",
    "trnc",
    "sysprovider_code",
    "air_code",
    "nrid",
    "nr_method",
    "int_dom",
    "cotp1",
    "cort1",
)
AMOUNT_COLUMNS = ("tdam", "tax_total", "coam1", "actual_cc_total", "actual_ca_total")
INPUT_COLUMNS = (*CODE_COLUMNS, *AMOUNT_COLUMNS)

# Defects often depend on the interaction of two features, such as card sales from a specific provider.
FEATURE_CROSSES = (
    ("sysprovider_code", "actual_cc_total"),
    ("sysprovider_code", "trnc"),
    ("actual_cc_total", "actual_ca_total"),
    ("bsp_code", "trnc"),
    ("bsp_code", "int_dom"),
    ("trnc", "coam1"),
)


def _feature_expressions() -> dict[str, str]:
    """Return the SQL expression for each categorical feature. Amounts are reduced to their sign."""
    base_features = {
        name: f"coalesce(trim(string({name})), '')" for name in CODE_COLUMNS
    }
    base_features |= {
        name: f"string(sign(coalesce({name}, 0)))" for name in AMOUNT_COLUMNS
    }
    crossed_features = {
        f"{a}_and_{b}": f"{base_features[a]} || '/' || {base_features[b]}"
        for a, b in FEATURE_CROSSES
    }
    return {
        f"trait_{name}": expr
        for name, expr in (base_features | crossed_features).items()
    }


def _with_features(tickets: DataFrame) -> DataFrame:
    return tickets.selectExpr(
        "*", *(f"{expr} as {name}" for name, expr in _feature_expressions().items())
    )


def train(tickets: DataFrame) -> PipelineModel:
    """Train a ``differs`` classifier on old tickets' `INPUT_COLUMNS`. Single-class data yields a constant model."""
    positive_rate = tickets.agg(avg(col("differs").cast("double"))).first()[0] or 0.0
    if positive_rate in (0.0, 1.0):
        return constant_model(f"double({positive_rate}) as risk")
    # Aggregate tickets with identical features and label into one weighted example to keep iterations cheap.
    examples = (
        _with_features(tickets)
        .groupBy(*_feature_expressions(), col("differs").cast("double").alias("label"))
        .count()
    )
    hasher = FeatureHasher(
        inputCols=list(_feature_expressions()), outputCol="features", numFeatures=2**13
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.002, standardization=False, maxIter=25
    )
    return Pipeline(stages=[hasher, regression]).fit(checkpoint(examples))


def predict(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add a ``risk`` column to old tickets, whether or not they have been replayed yet."""
    predictions = model.transform(_with_features(tickets))
    risk = (
        col("risk")
        if "risk" in predictions.columns
        else vector_to_array("probability")[1]
    )
    return predictions.select(*tickets.columns, F.round(risk, DECIMALS).alias("risk"))


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``held_out_pairs`` and their ROC AUC.

    Risk scores are rounded to four decimals to bound the number of rows in the window.
    """
    risk_buckets = predictions.groupBy(F.round("risk", 4).alias("risk")).agg(
        count_if("differs").cast("double").alias("hits"),
        count_if(~col("differs")).alias("misses"),
    )
    negatives_below = (
        F.sum("misses").over(Window.partitionBy(isnull("risk")).orderBy("risk"))
        - col("misses") / 2
    )
    return risk_buckets.withColumn("outranked", negatives_below).agg(
        F.sum(col("hits") + col("misses")).cast("bigint").alias("held_out_pairs"),
        F.expr(
            "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) as area_under_roc"
        ),
    )


def difference_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hold_out_from: date = DEFAULT_HOLD_OUT_FROM,
) -> DataFrame:
    """Train the risk model on ticket pairs before ``hold_out_from``, save it, and score all pairs."""
    pairs = checkpoint(
        read_pairs(
            spark, data_dir, [*COMPARED_COLUMNS, *INPUT_COLUMNS], COMPARED_COLUMNS
        )
        .dropna(subset="process_date")
        .select(
            *PAIR_KEYS,
            (col("process_date") >= hold_out_from).alias("held_out"),
            is_reported().alias("differs"),
            *(col(f"old_{name}").alias(name) for name in INPUT_COLUMNS),
        )
    )
    model = train(pairs.filter(~col("held_out")))
    predictions = predict(model, pairs).drop(*INPUT_COLUMNS)
    save_model(
        model,
        area_under_roc(predictions.filter("held_out")),
        resolve_output_folder(spark, out_dir),
        NAME,
    )
    return predictions
