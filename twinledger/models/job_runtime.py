"""Predict job run times, used as a baseline for slow-job detection and wait timeouts.

Job type, market and frequency affect duration multiplicatively, so the model is linear in log duration.
"""

from __future__ import annotations

from datetime import date
from math import log

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayname, exp, isnotnull, lit

from twinledger.functions.time import seconds_between
from twinledger.models.registry import DECIMALS, DEFAULT_HOLD_OUT_FROM, save_model
from twinledger.operators.lookup import join_summary
from twinledger.sinks.workspace import checkpoint, resolve_output_folder
from twinledger.sources.tables import read_table

NAME = "job_runtime"

FEATURE_COLUMNS = ("bsp_code", "job_name", "job_type", "frequency_type", "weekday")


def compute_run_times(status_changes: DataFrame) -> DataFrame:
    """Return the ``seconds`` between each job's last start and its last completion."""

    def select_status_times(status: str, alias: str) -> DataFrame:
        matching = status_changes.filter(
            (col("status") == status) & isnotnull("job_seq")
        )
        return matching.select("job_seq", col("changed_at").alias(alias))

    end_times = (
        select_status_times("COMPLETED", "end")
        .groupBy("job_seq")
        .agg(F.max("end").alias("end"))
    )
    return (
        join_summary(select_status_times("RUNNING", "start"), end_times, ["job_seq"])
        .filter(col("start") < col("end"))
        .groupBy("job_seq")
        .agg(F.min(seconds_between("start", "end")).alias("seconds"))
    )


def _with_weekday(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("weekday", dayname(col("expected_starttime").cast("date")))


def train(jobs: DataFrame) -> PipelineModel | None:
    """Fit a model of ``seconds`` on the job table's columns. Return None if there are no jobs."""
    training_df = checkpoint(
        _with_weekday(jobs)
        .groupBy(*FEATURE_COLUMNS)
        .agg(avg(F.log("seconds")).alias("label"), count("*").alias("jobs"))
    )
    if training_df.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS), outputCol="features", numFeatures=2**14
    )
    regression = LinearRegression(
        weightCol="jobs",
        regParam=0.002,
        standardization=False,
        solver="l-bfgs",
        maxIter=25,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def predict(model: PipelineModel | None, jobs: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, which is null if there is no model. The jobs need not have run yet."""
    if model is None:
        return jobs.withColumn("predicted_seconds", lit(None).cast("double"))
    predicted_seconds = exp(F.round("prediction", DECIMALS)).alias("predicted_seconds")
    return model.transform(_with_weekday(jobs)).select(*jobs.columns, predicted_seconds)


def job_runtime_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hold_out_from: date = DEFAULT_HOLD_OUT_FROM,
) -> DataFrame:
    """Train on jobs before ``hold_out_from``, save the model, and return actual and predicted run times per job."""
    jobs = checkpoint(
        read_table(spark, data_dir, "opr_job")
        .dropna(subset="expected_starttime")
        .join(
            compute_run_times(read_table(spark, data_dir, "opr_status_change")),
            "job_seq",
        )
        .withColumn("held_out", col("expected_starttime").cast("date") >= hold_out_from)
    )
    model = train(jobs.filter(~col("held_out")))
    predictions = predict(model, jobs).select(
        "job_seq", "held_out", "seconds", "predicted_seconds"
    )
    if model is not None:
        within_factor_two = F.abs(F.log("predicted_seconds") - F.log("seconds")) <= log(
            2
        )
        metrics = predictions.filter("held_out").agg(
            count("*").alias("held_out_jobs"),
            avg(within_factor_two.cast("int")).alias("within_factor_two"),
        )
        save_model(model, metrics, resolve_output_folder(spark, out_dir), NAME)
    return predictions
