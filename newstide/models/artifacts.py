"""Paths and writers for training artifacts: fitted models and evaluation metrics."""

import json
import logging
from collections.abc import Mapping

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from newstide.files import write_text

log = logging.getLogger(__name__)


def model_path(output_dir: str, name: str) -> str:
    """Return the directory of the saved model ``name``."""
    return f"{output_dir}/{name}_model"


def metrics_path(output_dir: str, name: str) -> str:
    """Return the path of the JSON file with the held-out metrics for the model ``name``."""
    return f"{output_dir}/{name}_metrics.json"


def save_model(model: MLWritable, output_dir: str, name: str) -> None:
    """Save a fitted model, overwriting any previous version."""
    model.write().overwrite().save(model_path(output_dir, name))


def report_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], output_dir: str, name: str
) -> None:
    """Log a model's held-out metrics and write them as JSON alongside the model."""
    log.info("%s: %s", name, metrics)
    write_text(spark, metrics_path(output_dir, name), json.dumps(metrics))
