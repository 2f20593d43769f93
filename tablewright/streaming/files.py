"""Stream files from an input directory to a Parquet table with exactly-once semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

FILES_PER_BATCH = 1_000


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in `input_dir` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def write_available_now(
    stream_df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append all data that has arrived since the last call to `output_dir/table` and return the full table.

    The checkpoint in `output_dir/progress` records each micro-batch's input files before it runs, and the sink's log
    records committed batches. After a crash, the uncommitted batch is replayed and readers ignore its orphaned files.
    """
    table_path = f"{output_dir}/table"
    query = (
        stream_df.writeStream.format("parquet")
        .option("checkpointLocation", f"{output_dir}/progress")
        .partitionBy(*partition_by)
        .trigger(availableNow=True)
        .start(table_path)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(table_path)
