"""Load named Parquet tables from a data directory and create small DataFrames from literal rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.folders import get_size_bytes
from tablewright.sources.parquet import read_parquet

# Below this size, processing the table in a single task is faster than shuffling it.
_MIN_REPARTITION_BYTES = 2**20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table stored as the file or directory `name.parquet` in `data_dir`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with `load_table`, repartitioning it if needed for expensive per-row processing.

    Parquet splits only at row group boundaries, so a table with few row groups would leave most cores idle. Such a
    table is repartitioned across all cores. One with enough parallelism already, like any large table, is not shuffled.
    """
    df = load_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if (
        df.rdd.getNumPartitions() > cores
        or get_size_bytes(spark, f"{data_dir}/{name}.parquet") < _MIN_REPARTITION_BYTES
    ):
        return df
    num_nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(cores) if 2 * num_nonempty_partitions < cores else df


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with the rows embedded in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
