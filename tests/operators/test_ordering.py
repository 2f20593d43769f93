"""Tests that row numbers and prefix sums match a global window, including across multiple partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, lit, row_number

from tablewright.operators.ordering import (
    is_first,
    add_row_numbers,
    top_k,
    add_prefix_sum,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def rows(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 7) AS g", "nullif(hash(id) % 20, 5) AS x"
    )


def test_row_numbers_match_global_window(rows):
    order_by = [desc_nulls_first("x"), col("id")]
    numbered_df = add_row_numbers(rows.orderBy(*order_by))
    assert numbered_df.rdd.getNumPartitions() == 8
    assert_same_rows(
        numbered_df,
        rows.withColumn("place", row_number().over(Window.orderBy(*order_by))),
    )


@pytest.mark.parametrize("within", [[], ["g"]])
def test_prefix_sum_matches_window_sum(rows, within):
    order_by = [desc("x"), col("id")]
    expected = F.sum("id").over(Window.partitionBy(*within).orderBy(*order_by)) - col(
        "id"
    )
    assert_same_rows(
        add_prefix_sum(rows, order_by, col("id"), "before", within),
        rows.withColumn("before", expected),
    )


def test_empty_input(rows):
    empty_df = rows.filter("id < 0")
    assert add_row_numbers(empty_df.orderBy("id")).isEmpty()
    assert add_prefix_sum(empty_df, [col("id")], lit(1), "before").isEmpty()


def test_top_k_avoids_full_sort(rows):
    top_df = top_k(rows.select("id"), [desc("id")], 2)
    assert collect_rows(top_df) == [(1, 2_999), (2, 2_998)]
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_df
    ) and "Exchange" not in get_physical_plan(top_df)


def test_is_first_matches_exactly_one_row(rows):
    assert collect_rows(
        rows.filter(is_first(rows, [desc("g"), col("id")])).select("id")
    ) == [(13,)]
