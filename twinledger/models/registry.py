"""Model registry: save and load versioned models along with their holdout metrics."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from twinledger.sinks.stored_table import StoredTable, overwrite_table

log = logging.getLogger(__name__)

# Models are trained on data before this date and evaluated on the rest.
DEFAULT_HOLD_OUT_FROM = date(2024, 3, 8)

# The low-order bits of distributed sums depend on task order, so results are rounded for reproducibility.
DECIMALS = 6


def constant_model(*output_exprs: str) -> PipelineModel:
    """Build a model that adds the same SQL outputs to every row, for training data with a single label value."""
    return PipelineModel(
        [SQLTransformer(statement=f"select *, {', '.join(output_exprs)} from __THIS__")]
    )


def save_model(
    model: PipelineModel, metrics: DataFrame, out_dir: str, name: str
) -> None:
    """Save a new model version, then make it current by overwriting the single-row metrics table."""
    version = uuid.uuid4().hex
    model.save(f"{out_dir}/models/{name}/{version}")
    saved_metrics = overwrite_table(
        metrics.withColumn("edition", lit(version)), f"{out_dir}/models/{name}/quality"
    )
    log.info("%s: %s", name, saved_metrics.first().asDict())


def load_model_quality(spark: SparkSession, out_dir: str, name: str) -> Row:
    """Return the holdout metrics and current version (``edition``) of the named model."""
    return StoredTable(spark, f"{out_dir}/models/{name}/quality").read().first()


def load_model(spark: SparkSession, out_dir: str, name: str) -> PipelineModel:
    """Load the current version of the named model."""
    return PipelineModel.load(
        f"{out_dir}/models/{name}/{load_model_quality(spark, out_dir, name).edition}"
    )
