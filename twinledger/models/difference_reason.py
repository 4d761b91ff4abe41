"""Predict the reason for each balance difference from the subset labelled by analysts.

The reason depends on which measures differ and whether they differ by more than a few cents. A decision
tree is trained on binary features using only counts, so the result does not depend on row order.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    when,
)

from twinledger.functions.sql import literal
from twinledger.models.registry import DEFAULT_HOLD_OUT_FROM, constant_model, save_model
from twinledger.plans.balance.report import COMPARED_COLUMNS, is_reported, measure_diff
from twinledger.plans.balance.tickets import PAIR_KEYS, read_pairs
from twinledger.sinks.workspace import checkpoint, resolve_output_folder
from twinledger.sources.schemas import TICKET_MEASURES

NAME = "difference_reason"

SMALL_DIFF_THRESHOLD = 0.05


def _with_features(pairs: DataFrame) -> DataFrame:
    feature_exprs = [
        *(
            f"abs({measure_diff(name)}) > {threshold}"
            for name in TICKET_MEASURES
            for threshold in (0, SMALL_DIFF_THRESHOLD)
        ),
        *(f"not old_{name} <=> new_{name}" for name in ("nr_method", "reject_flag")),
    ]
    # Mark the features as binary so that the tree skips the random sampling it uses to find split thresholds.
    metadata = {
        "ml_attr": {
            "attrs": {"binary": [{"idx": i} for i in range(len(feature_exprs))]},
            "num_attrs": len(feature_exprs),
        }
    }
    features = array_to_vector(
        expr(f"cast(array({', '.join(feature_exprs)}) as array<double>)")
    )
    return pairs.select("*", features.alias("features", metadata=metadata))


def train(labelled_pairs: DataFrame) -> PipelineModel | None:
    """Train a ``review_reason`` classifier on the old and new `COMPARED_COLUMNS`. Return None if there are no labels."""
    reasons = sorted(labelled_pairs.agg(collect_set("review_reason")).first()[0])
    if not reasons:
        return None
    if len(reasons) == 1:
        return constant_model(
            f"{literal(reasons[0])} as predicted_reason", "1d as confidence"
        )
    indexer = StringIndexerModel.from_labels(
        reasons, inputCol="review_reason", outputCol="label"
    )
    tree = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=3).fit(
        indexer.transform(_with_features(labelled_pairs))
    )
    return PipelineModel(
        [
            tree,
            IndexToString(
                inputCol="prediction", outputCol="predicted_reason", labels=reasons
            ),
        ]
    )


def predict(model: PipelineModel | None, pairs: DataFrame) -> DataFrame:
    """Add ``predicted_reason`` and ``confidence`` columns. Both are null if ``model`` is None."""
    if model is None:
        return pairs.selectExpr(
            "*", "string(null) as predicted_reason", "double(null) as confidence"
        )
    predictions = model.transform(_with_features(pairs))
    if "confidence" not in predictions.columns:
        predictions = predictions.withColumn(
            "confidence", array_max(vector_to_array("probability"))
        )
    return predictions.select(*pairs.columns, "predicted_reason", "confidence")


def difference_reason_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hold_out_from: date = DEFAULT_HOLD_OUT_FROM,
) -> DataFrame:
    """Train on analyst labels before ``hold_out_from``, save the model, and predict a reason for every difference."""
    pairs = checkpoint(
        read_pairs(
            spark, data_dir, COMPARED_COLUMNS, [*COMPARED_COLUMNS, "review_reason"]
        )
        .filter(is_reported())
        .withColumnRenamed("new_review_reason", "review_reason")
        .withColumn("held_out", col("process_date") >= hold_out_from)
    )
    model = train(pairs.filter(~col("held_out") & isnotnull("review_reason")))
    predictions = predict(model, pairs).select(
        *PAIR_KEYS, "held_out", "review_reason", "predicted_reason", "confidence"
    )
    if model is not None:
        is_correct = when(
            col("held_out"),
            (col("predicted_reason") == col("review_reason")).cast("int"),
        )
        metrics = predictions.dropna(subset="review_reason").agg(
            count_if(~col("held_out")).alias("training_rows"),
            count_if("held_out").alias("held_out_rows"),
            avg(is_correct).alias("accuracy"),
        )
        save_model(model, metrics, resolve_output_folder(spark, out_dir), NAME)
    return predictions
