"""Read and write partitioned and unpartitioned Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.names import column
from tablewright.sources.folders import resolve_data_paths, replace


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read datasets, each given by path, URI or glob pattern, into a single DataFrame.

    Partition columns are discovered from directory names. Pass `schema` to set their types explicitly, or Spark
    will read the partition values '0469' and '469' as the same number.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(
        *(data_path for path in paths for data_path in resolve_data_paths(spark, path))
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str,
    values: Sequence,
    *,
    schema: StructType | str | None = None
) -> DataFrame:
    """Read the rows whose `partition_col` is in `values`. Partition pruning skips all other files."""
    return read_parquet(spark, path, schema=schema).filter(
        column(partition_col).isin(list(values))
    )


def write_parquet(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> str:
    """Replace the dataset at `path` with a new version partitioned by `partition_by`, and return its directory.

    Each task writes its own rows. Repartitioning by key first would send all rows of a skewed key to a single task.
    """
    return replace(df.sparkSession, path, df.write.partitionBy(*partition_by).parquet)
