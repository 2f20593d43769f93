"""Streaming fraud scoring for job postings."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.ml.storage import load_model, save_model
from tablewright.ml.supervised import positive_probability
from tablewright.plans.postings.fraud import fraud_flags
from tablewright.sources.folders import find_latest_versions
from tablewright.streaming.files import (
    FILES_PER_BATCH,
    read_parquet_stream,
    write_available_now,
)

SCHEMA = "job_id bigint, description string"


def flag_postings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score newly arrived postings with the model from `fraud_model_release`, and return all stored scores.

    The first run pins the model by saving a copy in `output_dir`. Later runs use that copy even if the model in
    `model_dir` has since been retrained, so the output table never mixes scores from different models.
    """
    pinned_model_dir = f"{output_dir}/model"
    if find_latest_versions(spark, pinned_model_dir):
        model = load_model(spark, pinned_model_dir)
    else:
        model = load_model(spark, model_dir)
        save_model(spark, model, pinned_model_dir)
    return write_available_now(
        score_postings(
            read_parquet_stream(spark, input_dir, SCHEMA, files_per_batch), model
        ),
        output_dir,
    )


def score_postings(postings_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Return fraud flags for batch or streaming postings. `scored` is false if the description is null."""
    predictions_df = model.transform(postings_df)
    has_description = col("description").isNotNull()
    probability = when(has_description, positive_probability(predictions_df))
    return predictions_df.select(
        "job_id", has_description.alias("scored"), *fraud_flags(probability)
    )
