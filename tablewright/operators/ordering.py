"""Global ranks and running totals that avoid the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from tablewright.functions.names import column
from tablewright.runtime.workspace import checkpoint

# `monotonically_increasing_id` stores the per-partition row index in the low 33 bits and the partition ID above them.
_ROW_BITS = 33


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top `k` rows by `order_by`, prepending a 1-based `place`. Each task emits only its local top `k`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def is_first(df: DataFrame, order_by: Sequence[Column]) -> Column:
    """Return a predicate that matches the first row of `df` when sorted by `order_by`.

    Comparing the whole row makes both uses of `df` read the same columns, so Spark can reuse its shuffle.
    """
    row = struct(*map(column, df.columns))
    return row.eqNullSafe(df.orderBy(*order_by).limit(1).select(row).scalar())


def add_row_numbers(sorted_df: DataFrame, output_col: str = "place") -> DataFrame:
    """Add a 1-based global row number to a DataFrame whose last operation is `orderBy` or ORDER BY.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions. The sort order
    should end in a unique key, which also lets Spark split a skewed value across partitions.
    """
    indexed_df = checkpoint(
        sorted_df.withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return indexed_df.withColumn(
        output_col, partition_offset + col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    ).drop("_slot")


def add_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column],
    weight: Column,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of `weight` for each `within` group.

    The data is range-partitioned, and each partition's window sum is offset by the totals of the preceding
    partitions, so large groups are spread across tasks. `order_by` must be unique within a group, and
    the `within` columns must not be null.
    """
    group_keys = [column(name) for name in within]
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    offsets_df = (
        partitioned_df.groupBy("_range", *group_keys)
        .agg(F.sum(weight).alias("_total"))
        .select(
            "_range",
            *group_keys,
            _exclusive_prefix_sum(col("_total"), group_keys, [col("_range")]).alias(
                "_lift"
            ),
        )
    )
    local_sum = _exclusive_prefix_sum(weight, [col("_range"), *group_keys], order_by)
    # Assign one range per task; the window's default hash partitioning would give some tasks several ranges.
    repartitioned_df = partitioned_df.repartitionById(
        max(1, partitioned_df.rdd.getNumPartitions()), col("_range")
    )
    return (
        repartitioned_df.withColumn(output_col, local_sum)
        .join(offsets_df, ["_range", *within])
        .select(
            *map(column, df.columns),
            (column(output_col) + col("_lift")).alias(output_col),
        )
    )


def _exclusive_prefix_sum(
    weight: Column, partition_by: Sequence[Column], order_by: Sequence[Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window) - weight
