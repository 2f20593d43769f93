"""Skew-aware equi-joins, plus union helpers.

Adaptive query execution can split a skewed join, but not a full outer join, the null-supplying side of an outer join,
or a key whose few input rows fan out into many. This module therefore detects hot keys from a sample and salts them.
Sampling only affects partitioning: the result is always the same as a regular join.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewright.functions.names import column
from tablewright.runtime.concurrency import run_concurrently

_SAMPLE_FRACTION = 0.01
_SAMPLE_SEED = 1
# Keys with fewer rows are too small to cause a straggler task.
_MIN_SALTED_ROWS = 2_000
# Caps the size of the broadcast table of salted keys. Any remaining keys are joined without salting.
_MAX_SALTED_KEYS = 10_000


@dataclass(frozen=True)
class LookupStep:
    """A step in `chain_lookups`: join `table` where its `key` equals the input column `via`."""

    table: DataFrame
    key: str
    via: str
    how: str = "inner"


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an 'inner', 'left', 'right' or 'full' join, handling key skew on either or both sides."""
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unknown kind of join: {how!r}")
    return _salted_join(left, right, list(keys), how, right_may_repeat=True)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a 'left' or 'inner' join to a lookup table with few rows per key. Only `df` is checked for skew."""
    return _salted_join(df, lookup_df, list(keys), how, right_may_repeat=False)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key has no match in `right`."""
    return _salted_join(
        left,
        right.select(*map(column, keys)).distinct(),
        list(keys),
        "left_anti",
        right_may_repeat=False,
    )


def chain_lookups(df: DataFrame, *steps: LookupStep) -> DataFrame:
    """Apply lookup joins in order. A step can join on a column added by an earlier step."""
    for step in steps:
        df = lookup_join(
            df, step.table.withColumnRenamed(step.key, step.via), [step.via], step.how
        )
    return df


def append(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates.

    Mismatched column types are rejected because Spark would silently coerce them, hiding swapped columns.
    """
    expected_types = [dtype for _, dtype in first_df.dtypes]
    for other_df in other_dfs:
        actual_types = [dtype for _, dtype in other_df.dtypes]
        if actual_types != expected_types:
            raise ValueError(
                f"cannot append columns of types {actual_types} to {expected_types}"
            )
    return reduce(lambda acc, df: acc.union(df), other_dfs, first_df)


def append_checked(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union with `append` and verify that the output row count equals the sum of the input row counts."""
    union_df = append(first_df, *other_dfs)
    output_count, *input_counts = run_concurrently(
        first_df.sparkSession, lambda df: df.count(), [union_df, first_df, *other_dfs]
    )
    if output_count != sum(input_counts):
        raise ValueError(
            f"tables of {input_counts} rows gave {output_count} when appended; one of them changed meanwhile"
        )
    return union_df


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, right_may_repeat: bool
) -> DataFrame:
    """Split each hot key into salt buckets on both sides, and join each pair of left and right buckets separately."""
    unsalted_df = left.join(right, keys, how)
    if _is_broadcast_join(unsalted_df):
        return unsalted_df
    salt_counts_df = _compute_salt_counts(
        left, right if right_may_repeat else right.limit(0), keys
    )
    if salt_counts_df is None:
        return unsalted_df
    joined_df = _add_salt(left, salt_counts_df, keys, "left", "right").join(
        _add_salt(right, salt_counts_df, keys, "right", "left"),
        [*keys, "_left_piece", "_right_piece"],
        how,
    )
    if how in ("left", "right", "full"):
        # A row is replicated only if its key was seen on the other side, so unmatched replicas are spurious.
        left_copied = col("_left_copied")
        right_copied = col("_right_copied")
        joined_df = joined_df.filter(
            (left_copied.isNotNull() & right_copied.isNotNull())
            | ~coalesce(left_copied, right_copied)
        )
    return joined_df.drop(
        "_left_piece", "_right_piece", "_left_copied", "_right_copied"
    )


def _is_broadcast_join(joined_df: DataFrame) -> bool:
    """Return whether the outermost join is planned as a broadcast hash join. Any other plan may need a shuffle."""
    plan = joined_df._jdf.queryExecution().sparkPlan().toString()
    outermost_join = re.search(r"\b(BroadcastHash|SortMerge|ShuffledHash)Join\b", plan)
    return outermost_join is not None and outermost_join.group(1) == "BroadcastHash"


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Return per-side salt bucket counts for keys that exceed the average task load, or None if there are none."""
    spark = left.sparkSession
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    join_key = struct(*map(column, keys)).alias("_key")
    keys_df = left.select(join_key, lit(True).alias("_left")).union(
        right.select(join_key, lit(False).alias("_left"))
    )
    counts_df = (
        keys_df.sample(_SAMPLE_FRACTION, _SAMPLE_SEED)
        .groupBy("_key")
        .agg(count_if("_left").alias("left"), count_if(~col("_left")).alias("right"))
    )
    left_rows = col("left") / _SAMPLE_FRACTION
    right_rows = col("right") / _SAMPLE_FRACTION
    avg_rows_per_task = counts_df.select(
        F.sum(left_rows + right_rows) / num_tasks
    ).scalar()
    # A key's load is the larger of its input and output row counts.
    skew_factor = (
        greatest(left_rows + right_rows, left_rows * right_rows) / avg_rows_per_task
    )
    hot_keys = (
        counts_df.filter(left_rows + right_rows >= _MIN_SALTED_ROWS)
        .withColumn("shares", skew_factor)
        .filter(col("shares") > 1)
        .orderBy(desc("shares"))
        .take(_MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return None
    salt_counts = [
        (
            row["_key"],
            *_choose_salt_grid(
                row.left, row.right, min(num_tasks, math.ceil(row.shares))
            ),
        )
        for row in hot_keys
    ]
    schema = (
        StructType([counts_df.schema["_key"]])
        .add("_left_pieces", "long")
        .add("_right_pieces", "long")
    )
    return spark.createDataFrame(salt_counts, schema)


def _choose_salt_grid(
    left_size: int, right_size: int, num_tasks: int
) -> tuple[int, int]:
    """Choose a salt bucket count for each side in proportion to its size, which minimizes replication.

    Targets four bucket pairs for each task the key should span, since hash partitioning distributes them unevenly.
    """
    grid_size = 4 * num_tasks
    if not right_size:
        return grid_size, 1
    left_buckets = min(
        grid_size, max(1, round(math.sqrt(grid_size * left_size / right_size)))
    )
    return left_buckets, grid_size // left_buckets


def _add_salt(
    df: DataFrame,
    salt_counts_df: DataFrame,
    keys: list[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row to a salt bucket on its own side and replicate it for every bucket on the other side."""
    hashable_cols = [
        column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Unlike a random salt, this is stable across task retries. The partition ID still spreads out duplicate rows.
    salt = xxhash64(spark_partition_id(), *hashable_cols)
    keys_not_null = reduce(and_, (column(key).isNotNull() for key in keys))
    num_replicas = coalesce(when(keys_not_null, col(f"_{other_side}_pieces")), lit(1))
    return df.join(
        broadcast(salt_counts_df), struct(*map(column, keys)) == col("_key"), "left"
    ).select(
        *map(column, df.columns),
        pmod(salt, coalesce(col(f"_{side}_pieces"), lit(1))).alias(f"_{side}_piece"),
        explode(sequence(lit(0), num_replicas - 1)).alias(f"_{other_side}_piece"),
        (num_replicas > 1).alias(f"_{side}_copied"),
    )
