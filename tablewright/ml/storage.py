"""Versioned storage for fitted pipelines. As with datasets, each save adds a version and keeps the earlier ones."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tablewright.runtime.workspace import get_output_dir, generate_run_stamp
from tablewright.sources.folders import resolve_data_paths, replace

_log = logging.getLogger(__name__)


def save_model(
    spark: SparkSession, model: PipelineModel, model_dir: str | None = None
) -> str:
    """Save `model` in `model_dir` (default: a new directory under the output directory) and return the version path."""
    version_path = replace(
        spark,
        model_dir or f"{get_output_dir(spark)}/models/{generate_run_stamp()}",
        model.save,
    )
    _log.info("saved the model in %s", version_path)
    return version_path


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model in `model_dir`, or a specific version given a path returned by `save_model`."""
    (version_path,) = resolve_data_paths(spark, model_dir)
    return PipelineModel.load(version_path)
