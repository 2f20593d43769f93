"""Streaming ingestion and cleaning of daily trending video files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, try_sum, year

from tablewright.functions.numbers import whole_number
from tablewright.plans.videos.fields import SCHEMA, trending_day
from tablewright.streaming.files import (
    FILES_PER_BATCH,
    read_parquet_stream,
    write_available_now,
)


def ingest_videos(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Append new trending files to a table partitioned by year, and return daily totals over the full table.

    The stream is stateless and has no watermark, so late-arriving rows are never dropped.
    """
    typed_df = (
        read_parquet_stream(spark, input_dir, SCHEMA, files_per_batch)
        .withColumns({"trending_day": trending_day(), "views": whole_number("views")})
        .withColumn("year", year("trending_day"))
    )
    stored_df = write_available_now(typed_df, output_dir, partition_by=["year"])
    return stored_df.groupBy("trending_day").agg(
        count("*").alias("entries"), try_sum("views").alias("total_views")
    )
