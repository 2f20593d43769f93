"""Tests that skew joins and fuzzy joins return the same rows as the equivalent plain joins."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tablewright.operators.fuzzy import fuzzy_join
from tablewright.operators.joins import (
    LookupStep,
    append,
    append_checked,
    skew_join,
    chain_lookups,
    lookup_join,
    anti_join,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def create_skewed_df(spark, value_col, **rows_per_key):
    """Create 1,000 rows with unique keys, plus the given number of rows for each extra key (`none` means null)."""
    dfs = [
        spark.range(1_000).select(
            col("id").cast("string").alias("k"), col("id").alias(value_col)
        )
    ]
    for key, count in rows_per_key.items():
        dfs.append(
            spark.range(count).select(
                lit(None if key == "none" else key).cast("string"), col("id") % 50
            )
        )
    return append(*dfs)


def count_row_occurrences(df):
    return df.groupBy(*df.columns).count()


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_plain_join(spark, no_broadcast, how):
    left_df = create_skewed_df(
        spark, "a", left_heavy=9_000, right_heavy=2, left_only=9_000, none=9_000, rare=1
    )
    right_df = create_skewed_df(
        spark, "b", left_heavy=3, right_heavy=9_000, right_only=9_000, none=9_000
    )
    joined_df = skew_join(left_df, right_df, ["k"], how)
    assert "_left_piece" in get_physical_plan(joined_df)
    assert_same_rows(
        count_row_occurrences(joined_df),
        count_row_occurrences(left_df.join(right_df, "k", how)),
    )


def test_hot_key_on_both_sides_is_spread_across_partitions(
    spark, no_broadcast, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = skew_join(
        create_skewed_df(spark, "a", hot=2_000),
        create_skewed_df(spark, "b", hot=2_000),
        ["k"],
        "full",
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000**2 + 1_000
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_duplicate_rows_are_spread_across_partitions(
    spark, table, no_broadcast, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    duplicates_df = spark.range(0, 60_000, numPartitions=40).select(
        when(col("id") >= 0, "same").alias("k")
    )
    joined_df = lookup_join(
        duplicates_df, table("k string, name string", [("same", "x")]), ["k"]
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 20_000
    )


def test_lookup_and_anti_joins_handle_hot_keys(spark, no_broadcast):
    df = create_skewed_df(spark, "a", found=9_000, lost=9_000, none=9_000)
    lookup_df = create_skewed_df(spark, "b", found=1, none=1)
    assert_same_rows(
        count_row_occurrences(lookup_join(df, lookup_df, ["k"])),
        count_row_occurrences(df.join(lookup_df, "k", "left")),
    )
    assert_same_rows(
        count_row_occurrences(anti_join(df, lookup_df, ["k"])),
        count_row_occurrences(df.join(lookup_df, "k", "left_anti")),
    )


def test_small_lookup_table_is_broadcast_without_salting(spark, table):
    plan = get_physical_plan(
        lookup_join(
            create_skewed_df(spark, "a", hot=9_000), table("k string", ["hot"]), ["k"]
        )
    )
    assert "BroadcastHashJoin" in plan and "_left_piece" not in plan


def test_chained_lookups_support_different_join_key_names(table):
    orders_df = table("order int, buyer int", [(1, 10), (2, 11), (3, 12), (4, None)])
    buyers_df = table("id int, town_id int", [(10, 100), (11, 999)])
    towns_df = table("id int, town string", [(100, "Ely")])
    joined_df = chain_lookups(
        orders_df,
        LookupStep(buyers_df, "id", via="buyer"),
        LookupStep(towns_df, "id", via="town_id", how="left"),
    )
    assert_same_rows(joined_df.select("order", "town"), [(1, "Ely"), (2, None)])


def test_append_keeps_duplicates_and_rejects_swapped_columns(table):
    df = table("id int, name string", [(1, "a")])
    assert collect_rows(append_checked(df, df.toDF("other", "names"))) == [
        (1, "a"),
        (1, "a"),
    ]
    with pytest.raises(ValueError, match="cannot append"):
        append(df, df.select("name", "id"))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(previous[j] + (x != y), previous[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 4])
def test_fuzzy_join_matches_brute_force(table, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abcdA é😀"

    def add_typos(word):
        for _ in range(rng.randint(0, max_edits + 1)):
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", *alphabet])
                + word[position + rng.randint(0, 1) :]
            )
        return word

    entries = ["".join(rng.choices(alphabet, k=size % 18)) for size in range(54)]
    texts = [add_typos(rng.choice(entries)) for _ in range(400)] + [None, "z" * 40]
    expected = []
    for row_id, text in enumerate(texts):
        candidates = (
            []
            if text is None
            else [(entry, edit_distance(text, entry)) for entry in set(entries)]
        )
        expected += [
            (row_id, text, *match)
            for match in [m for m in candidates if m[1] <= max_edits] or [(None, None)]
        ]
    df = table("id int, text string", list(enumerate(texts)))
    dictionary_df = table("word string", [*entries, None])
    assert_same_rows(fuzzy_join(df, "text", dictionary_df, "word", max_edits), expected)
