"""Tests that samples and splits are unbiased, deterministic and mutually independent."""

import pytest
from pyspark.sql.functions import expr

from tablewright.operators.sampling import (
    assign_fold,
    is_test_row,
    sample,
    sample_by_label,
)
from tests.support import collect_rows

ROWS = 40_000


def test_sample_depends_on_seed_not_partitioning(spark):
    source_df = spark.range(ROWS)
    cases = [(source_df, 1), (source_df.repartition(3), 1), (source_df, 2)]
    baseline, repartitioned, reseeded = (
        set(collect_rows(sample(df, "id", 0.1, seed))) for df, seed in cases
    )
    assert baseline == repartitioned
    assert len(baseline) == pytest.approx(0.1 * ROWS, rel=0.05)
    assert len(baseline & reseeded) == pytest.approx(0.01 * ROWS, rel=0.2)


def test_split_fold_and_sample_are_independent_with_same_seed(spark):
    sampled_df = sample(spark.range(ROWS), "id", 0.5, seed=7)
    grouped = sampled_df.groupBy(
        is_test_row("id", 0.3, seed=7), assign_fold("id", 2, seed=7)
    )
    counts = collect_rows(grouped.count())
    assert len(counts) == 4
    for is_test, _, count in counts:
        assert count == pytest.approx(ROWS * 0.25 * (0.3 if is_test else 0.7), rel=0.06)


def test_stratified_sampling_keeps_all_rows_of_rare_class(spark):
    df = spark.range(ROWS).withColumn(
        "label", expr("array('common', 'rare', 'junk', NULL)[id % 4]")
    )
    sampled_df = sample_by_label(df, "id", "label", {"common": 0.4, "rare": 1}, seed=1)
    label_counts = dict(collect_rows(sampled_df.groupBy("label").count()))
    assert label_counts == {
        "common": pytest.approx(0.1 * ROWS, rel=0.05),
        "rare": ROWS / 4,
    }


def test_sample_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample(spark.range(1), "id", 10, seed=1)
