import zlib

import pytest
from pyspark.sql.functions import col, lit, when

from tablewright.llm.jobs import document_shards
from tablewright.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import load_document_texts
from tests.support import assert_same_rows, data_dir


def assert_contiguous_slots(sharded_pdf):
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_document_shards_are_balanced_by_byte_size(spark):
    sharded_pdf = (
        document_shards(spark, data_dir("sf0.01")).toPandas().set_index("doc_id")
    )
    texts = {id_: text.encode() for id_, text in load_document_texts("sf0.01").items()}
    assert sharded_pdf["size"].to_dict() == {
        id_: len(text) + 1 for id_, text in texts.items()
    }
    assert sharded_pdf.text_crc32.to_dict() == {
        id_: zlib.crc32(text) for id_, text in texts.items()
    }
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(8))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= sharded_pdf["size"].max()
    assert_contiguous_slots(sharded_pdf)


def test_only_skewed_key_is_split_across_shards(spark):
    key = when(col("id") % 3 == 0, 500).otherwise(col("id") % 1000)
    input_df = spark.range(6000).select(
        col("id").alias("doc_id"), key.alias("k"), (col("id") % 7 + 1).alias("n")
    )
    sharded_df = assign_shards(input_df, 5, key="k", size="n", tolerance=0.05)
    sharded_pdf = sharded_df.toPandas().sort_values(["shard", "slot"])
    shard_sizes = sharded_pdf.groupby("shard").n.sum()
    assert (shard_sizes / shard_sizes.mean() - 1).abs().max() <= 0.05
    assert sharded_pdf.k.is_monotonic_increasing
    shards_per_key = sharded_pdf.groupby("k").shard.nunique()
    assert list(shards_per_key[shards_per_key > 1].index) == [500]
    assert_contiguous_slots(sharded_pdf)
    assert_same_rows(
        sharded_df,
        assign_shards(input_df.repartition(3), 5, key="k", size="n", tolerance=0.05),
    )


def test_sharding_handles_nulls_duplicates_and_column_name_collisions(
    spark, table, tmp_path
):
    rows = [
        (None, None, None),
        (1, "é", -5),
        (2, "b", 9),
        (2, "b", 9),
        (None, "b", 3),
        (3, "", 10**12),
        (4, None, 1),
    ]
    input_df = table("doc_id long, place string, size long", rows).withColumns(
        {name: lit("mine") for name in ("_place", "_range", "range", "Shard", "block")}
    )
    sharded_df = assign_shards(input_df, 3, key="place", size="size")
    assert_same_rows(sharded_df.drop("shard", "slot"), input_df.drop("Shard"))
    assert_contiguous_slots(sharded_df.toPandas())
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=2)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )


def test_assign_shards_handles_empty_input_and_rejects_unsupported_key_type(table):
    empty_df = table("doc_id long, x double", [])
    assert assign_shards(empty_df, 8, key="doc_id", size=lit(1)).collect() == []
    with pytest.raises(ValueError, match="whole number or a text"):
        assign_shards(empty_df, 8, key="x", size=lit(1))
