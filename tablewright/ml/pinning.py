"""Deterministic partitioning and caching for iterative model training."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tablewright.functions.names import column
from tablewright.runtime.workspace import checkpoint

# Below the minimum, scheduling overhead exceeds a task's run time. The maximum is 128 MB of doubles.
_MIN_VALUES_PER_TASK = 150_000
_MAX_VALUES_PER_TASK = 16_000_000


def choose_task_count(
    spark: SparkSession, num_values: int, work: int | None = None, fewest: int = 2
) -> int:
    """Return the number of tasks, at least `fewest`, for one pass over `num_values` values.

    `work` is the compute cost as an equivalent number of values. It adds tasks only up to the default parallelism.
    """
    parallelism = min(
        (work or num_values) // _MIN_VALUES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    return max(fewest, parallelism, math.ceil(num_values / _MAX_VALUES_PER_TASK))


@contextmanager
def pinned(df: DataFrame, key: str, tasks: int) -> Iterator[DataFrame]:
    """Yield `df` without its `key` column, cached in `tasks` balanced partitions until the context exits.

    Seeded algorithms depend on partitioning and row order. Partitioning and sorting by a hash of the key makes a fit
    independent of the input file layout; only identical rows may share a key. The result is checkpointed, so a lost
    executor's partitions are recovered exactly.
    """
    partitioned_df = (
        df.repartition(tasks, column(key))
        .sortWithinPartitions(xxhash64(column(key)))
        .drop(key)
    )
    cached_df = checkpoint(partitioned_df).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
