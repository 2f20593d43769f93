"""Tests that pinned DataFrames keep the same partition layout regardless of input partitioning or cache loss."""

from pyspark.sql.functions import col, lit, spark_partition_id

from tablewright.ml.pinning import pinned, choose_task_count
from tests.support import collect_rows


def collect_partition_layout(df):
    return collect_rows(df.select(spark_partition_id(), "x"))


def test_layout_is_stable_across_input_partitioning_and_cache_loss(spark, tmp_path):
    source_df = spark.range(500).withColumn("x", col("id") * 2)
    source_df.repartition(7).write.parquet(f"{tmp_path}/source")
    with pinned(source_df, "id", tasks=3) as pinned_df:
        expected = collect_partition_layout(pinned_df)
    with pinned(spark.read.parquet(f"{tmp_path}/source"), "id", tasks=3) as pinned_df:
        assert collect_partition_layout(pinned_df) == expected
        pinned_df.unpersist(blocking=True)
        assert collect_partition_layout(pinned_df) == expected
        assert "ReliableCheckpointRDD" in pinned_df.rdd.toDebugString().decode()


def test_pinned_unpersists_on_exit(spark):
    with pinned(spark.range(5).withColumn("x", lit(1)), "id", tasks=2) as pinned_df:
        assert pinned_df.storageLevel.useMemory
    assert not pinned_df.storageLevel.useMemory


def test_choose_task_count_bounds_partition_size(spark):
    assert 10**13 / choose_task_count(spark, 10**13) <= 16_000_000
    assert choose_task_count(spark, 10**13, work=10**16) == choose_task_count(
        spark, 10**13
    )
