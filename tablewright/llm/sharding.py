"""Size-balanced sharding, using range partitioning on sampled splitters.

Keys are sampled with probability proportional to record size, and the sample's quantiles split the key space into many
small ranges. Exact range sizes are then computed, and oversized ranges are resampled and split again. Each shard is a
run of consecutive ranges, so its balance depends on exact sizes and is not subject to sampling error.
"""

from dataclasses import dataclass
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from tablewright.functions.names import ColumnOrName, column, constant
from tablewright.llm.columns import bisect_array, unused_column_name
from tablewright.runtime.workspace import materialize

_SAMPLES_PER_RANGE = 8
# Sentinels that sort before and after all records of a key; real tie-breakers lie strictly between them.
_BEFORE, _AFTER = -1, 2**62


def assign_shards(
    records: DataFrame,
    shards: int,
    *,
    key: ColumnOrName,
    size: ColumnOrName,
    id_column: str = "doc_id",
    tolerance: float = 0.01,
    max_range_size: int = 2**32,
) -> DataFrame:
    """Add a `shard` number and a consecutive `slot` index within the shard, both zero-based and ordered by `key`.

    Each shard's total `size` is within `tolerance` of the mean, or within the largest record's size if that is greater.
    Records with the same key share a shard unless their total exceeds the range size limit (`tolerance` of a shard,
    capped at `max_range_size`), in which case the key is split by id. Tasks process ranges rather than whole shards,
    regardless of shard count, and only range bounds and a few samples per range are collected to the driver.

    `key` must be an integer or string, and nulls sort first. A null or negative size counts as 0. Rows with the same
    key and id count as one record of their combined size, but each gets its own slot. Existing `shard` or `slot`
    columns are replaced. The result is independent of input partitioning. Empty input returns an empty result.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    key_type = records.select(column(key)).schema[0].dataType
    if not isinstance(key_type, (IntegralType, StringType)):
        raise ValueError(
            f"the key must be a whole number or a text, not {key_type.simpleString()}"
        )
    tie_breaker = shiftrightunsigned(xxhash64(column(id_column)), 2)
    sort_key = struct(column(key).alias("key"), tie_breaker.alias("tie"))
    record_size = greatest(column(size).cast("bigint"), lit(0))
    sizes_df = materialize(
        records.select(sort_key.alias("place"), record_size.alias("size")), "shard-keys"
    )
    total_size = max(1, sizes_df.agg(F.sum("size")).first()[0] or 0)
    size_limit = min(tolerance * total_size / shards, max_range_size)
    splitters, ranges = _balance_ranges(
        sizes_df, _Splitters([], key_type.simpleString()), size_limit
    )

    sort_column = unused_column_name(records, "_place")
    range_column = unused_column_name(records, "_range")
    assignments = constant(
        _assign_ranges_to_shards(ranges, len(splitters.places) + 1, shards, total_size),
        "array<struct<shard:int,slot:bigint>>",
    )
    assignment = assignments[col(range_column)]
    offset_in_range = (
        row_number().over(
            Window.partitionBy(range_column).orderBy(sort_column, record_size)
        )
        - 1
    )
    return (
        records.withColumn(sort_column, sort_key)
        .withColumn(range_column, splitters.range_of(col(sort_column)))
        .withColumns(
            {"shard": assignment["shard"], "slot": assignment["slot"] + offset_in_range}
        )
        .drop(sort_column, range_column)
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=S/block=B` and sorted by slot."""
    block_column = unused_column_name(sharded_df, "block")
    partitioned_df = sharded_df.withColumn(
        block_column, floor(col("slot") / rows_per_file)
    ).repartition("shard", block_column)
    partitioned_df.sortWithinPartitions(
        "shard", block_column, "slot"
    ).write.partitionBy("shard", block_column).parquet(output_dir)


@dataclass(frozen=True)
class _Splitters:
    """Sorted (key, tie-breaker) lower bounds of every range after the first."""

    places: list[tuple]
    key_type: str

    def range_of(self, sort_key: Column) -> Column:
        bounds = [{"key": key, "tie": tie_breaker} for key, tie_breaker in self.places]
        return bisect_array(
            bounds,
            f"struct<key:{self.key_type},tie:bigint>",
            lambda splitter: splitter <= sort_key,
        )

    def plus(self, new_splitters: set[tuple]) -> "_Splitters":
        return _Splitters(
            sorted(
                {*self.places, *new_splitters},
                key=lambda splitter: (splitter[0] is not None, splitter),
            ),
            self.key_type,
        )


def _balance_ranges(
    sizes_df: DataFrame, splitters: _Splitters, size_limit: float
) -> tuple[_Splitters, list[Row]]:
    """Split ranges until each is no larger than `size_limit` or contains a single record."""
    for attempt in count():
        ranged_df = sizes_df.withColumn("range", splitters.range_of(col("place")))
        totals = F.count("*").alias("rows"), F.sum("size").alias("size")
        bounds = F.min("place").alias("first"), F.max("place").alias("last")
        ranges = sorted(
            ranged_df.groupBy("range").agg(*totals, *bounds).collect(),
            key=lambda row: row.range,
        )
        oversized_ranges = {
            row.range: row
            for row in ranges
            if row.size > size_limit and row.first != row.last
        }
        if not oversized_ranges:
            return splitters, ranges
        is_oversized = constant(
            [index in oversized_ranges for index in range(ranges[-1].range + 1)],
            "array<boolean>",
        )
        samples = _weighted_sample(
            ranged_df.filter(is_oversized[col("range")]),
            size_limit / 2 / _SAMPLES_PER_RANGE,
            attempt,
        )
        new_splitters = (
            _choose_splitters(row, samples.get(index, []), size_limit / 2)
            for index, row in oversized_ranges.items()
        )
        splitters = splitters.plus(set().union(*new_splitters))


def _weighted_sample(
    ranged_df: DataFrame, size_per_sample: float, seed: int
) -> dict[int, list[Row]]:
    """Sample about one sort key per `size_per_sample`, weighted by the size it represents, sorted within each range."""
    uniform_draw = shiftrightunsigned(xxhash64("place", lit(seed)), 11) / 2**53
    grouped_samples = ranged_df.filter(
        uniform_draw * size_per_sample < col("size")
    ).groupBy("range", "place")
    rows = grouped_samples.agg(
        F.sum(greatest("size", lit(size_per_sample))).alias("weight")
    ).collect()
    rows.sort(key=lambda row: (row.place.key is not None, tuple(row.place)))
    return {index: list(group) for index, group in groupby(rows, lambda row: row.range)}


def _choose_splitters(
    oversized_range: Row, sample: list[Row], target_weight: float
) -> set[tuple]:
    """Choose a splitter per `target_weight` of the sample, plus one that splits the range even with an empty sample."""
    is_single_key = oversized_range.first.key == oversized_range.last.key
    splitters = {
        (
            tuple(oversized_range.last)
            if is_single_key
            else (oversized_range.first.key, _AFTER)
        )
    }
    running_weight = 0.0
    for (key, tie_breaker), weight in ((row.place, row.weight) for row in sample):
        if running_weight and running_weight + weight > target_weight:
            # Isolate a key that spans two quantiles in its own range, so its size is measured separately.
            splitters.add(
                (
                    key,
                    (
                        tie_breaker
                        if is_single_key
                        else _AFTER if (key, _BEFORE) in splitters else _BEFORE
                    ),
                )
            )
            running_weight = 0.0
        running_weight += weight
    return splitters


def _assign_ranges_to_shards(
    ranges: list[Row], num_ranges: int, num_shards: int, total_size: int
) -> list[dict | None]:
    """Map each range to the shard containing its midpoint and to its starting slot in that shard."""
    assignments: list[dict | None] = [None] * num_ranges
    cumulative_size = 0
    shard_row_counts = [0] * num_shards
    for row in ranges:
        shard = min(
            num_shards - 1,
            (2 * cumulative_size + row.size) * num_shards // (2 * total_size),
        )
        assignments[row.range] = {"shard": shard, "slot": shard_row_counts[shard]}
        cumulative_size += row.size
        shard_row_counts[shard] += row.rows
    return assignments
