"""Tests comparing quantiles, summary statistics and correlations with NumPy and pandas."""

import statistics

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import correlation, quantiles, summaries
from tests.support import assert_same_rows

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(1)
    skewed = rng.lognormal(0, 2, 30_000)
    zero_inflated = np.where(
        rng.random(skewed.size) < 0.4, 0, skewed + rng.normal(size=skewed.size)
    )
    discrete = np.floor(rng.random(skewed.size) * 4) - skewed.clip(0, 2).round()
    return pd.DataFrame(
        {"flat": 0.1, "steps": discrete, "tail": skewed, "zeros": zero_inflated}
    )


@pytest.fixture
def numbers(spark, table, frame):
    """`frame` as a Spark DataFrame with IDs, plus null, NaN and infinite values that every statistic must ignore."""
    rows = [(-1, None, NAN, INF, -INF), (-2, NAN, None, None, NAN)]
    invalid_df = table("id bigint, a double, b double, c double, d double", rows)
    return spark.createDataFrame(frame.reset_index(names="id")).union(invalid_df)


@pytest.mark.parametrize("rows_in_one_task", [0, 100_000])
def test_exact_quantiles(numbers, frame, monkeypatch, rows_in_one_task):
    monkeypatch.setattr(quantiles, "MAX_ROWS_IN_ONE_TASK", rows_in_one_task)
    probabilities = [0.99, 0.0, 0.01, 0.25, 0.25001, 1.0]
    actual = quantiles.exact_quantiles(
        numbers, dict.fromkeys(frame, len(frame)), probabilities
    )
    for name in frame:
        assert actual[name] == pytest.approx(
            frame[name].quantile(probabilities).tolist(), rel=1e-12
        )


def test_approximate_quantiles_stay_within_rank_error_bound(numbers, frame):
    probabilities = [0.01, 0.5, 0.99]
    for name, count, estimates in quantiles.approximate_quantiles(
        numbers, list(frame), probabilities
    ).collect():
        assert count == len(frame)
        tolerance = count * quantiles.RELATIVE_ERROR + 1
        for probability, estimate in zip(probabilities, estimates, strict=True):
            min_rank = (frame[name] < estimate).sum() + 1
            max_rank = (frame[name] <= estimate).sum()
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_summary_statistics_and_skewness(numbers, frame):
    extended_df = numbers.selectExpr("*", "-tail AS left", "double(NULL) AS empty")
    profile = summaries.profile_skewness(extended_df, [*frame, "left", "empty"])
    profile = profile.toPandas().set_index("feature")
    skewed = frame["tail"]
    skewness = ((skewed - skewed.mean()) ** 3).mean() / skewed.std(ddof=0) ** 3
    expected = [
        len(skewed),
        skewed.mean(),
        skewed.std(),
        skewed.min(),
        skewed.max(),
        skewness,
    ]
    assert profile.loc["tail"].tolist()[:6] == pytest.approx(expected)
    assert profile.loc[["tail", "left", "flat", "empty"], "calls_for"].tolist() == [
        "log",
        "exp",
        "none",
        "none",
    ]
    assert profile.loc[["flat", "empty"], "skewness"].isna().all()
    assert profile.loc["empty", ["value_count", "has_negative"]].tolist() == [0, False]


def test_integer_summaries_preserve_precision_for_large_values(table):
    small = [3, 1, 1, 8, 20, -4]
    huge = [10**18 - value for value in small * 4]
    rows = [
        (small[n] if n < 6 else None, value, 5 if n == 0 else None, None)
        for n, value in enumerate(huge)
    ]
    df = table("small int, huge bigint, single int, empty int", rows)
    assert_same_rows(
        summaries.summarize_integers(df, df.columns),
        [
            (
                "small",
                6,
                5,
                statistics.fmean(small),
                statistics.stdev(small),
                -4,
                1.0,
                6.75,
                20,
            ),
            (
                "huge",
                24,
                5,
                1e18,
                statistics.stdev(huge),
                min(huge),
                1e18,
                1e18,
                max(huge),
            ),
            ("single", 1, 1, 5.0, None, 5, 5.0, 5.0, 5),
            ("empty", 0, 0, *[None] * 6),
        ],
    )


def test_column_validation(table):
    df = table(
        "whole double, real double, word string, empty int",
        [(1.0, 1.0, "7d", None), (4.0, 2.5, None, None)],
    )
    assert_same_rows(
        summaries.validate_columns(df),
        [
            ("whole", "integer", 2, 2, 1.0, 1.0, 4.0, 4.0),
            ("real", "number", 2, 2, 1.0, 1.0, 2.5, 2.5),
            ("word", "text", 2, 1, *[None] * 4),
            ("empty", "text", 2, 0, *[None] * 4),
        ],
    )


@pytest.mark.parametrize("aggregated_columns", [0, 12])
def test_pearson(numbers, frame, monkeypatch, aggregated_columns):
    monkeypatch.setattr(correlation, "MAX_AGGREGATED_COLUMNS", aggregated_columns)
    pairs = correlation.compute_pearson_correlations(numbers, list(frame)).collect()
    assert len(pairs) == 6
    for a, b, row_count, covar_pop, covar_samp, pearson, strength in pairs:
        assert row_count == len(frame)
        assert (covar_pop, covar_samp) == pytest.approx(
            (frame[a].cov(frame[b], ddof=0), frame[a].cov(frame[b]))
        )
        if a == "flat":
            assert (pearson, strength) == (None, None)
        else:
            assert pearson == pytest.approx(frame[a].corr(frame[b]))
            assert (
                strength == list(correlation.STRENGTH_THRESHOLDS)[int(abs(pearson) * 5)]
            )


@pytest.mark.parametrize("aggregated_columns", [0, 12])
def test_pearson_is_null_with_fewer_than_two_rows(
    table, monkeypatch, aggregated_columns
):
    monkeypatch.setattr(correlation, "MAX_AGGREGATED_COLUMNS", aggregated_columns)
    single_row_df = table("a double, b int", [(1.0, 2)])
    assert_same_rows(
        correlation.compute_pearson_correlations(single_row_df, ["b", "a"]),
        [("a", "b", 1, 0.0, None, None, None)],
    )
    assert_same_rows(
        correlation.compute_pearson_correlations(single_row_df.limit(0), ["a", "b"]),
        [("a", "b", 0, None, None, None, None)],
    )


def test_spearman_with_many_ties(numbers, frame, no_broadcast):
    ranks = frame.rank()
    for a, b, row_count, spearman in correlation.compute_spearman_correlations(
        numbers, "id", list(frame)
    ).collect():
        assert row_count == len(frame)
        assert spearman == (
            None if a == "flat" else pytest.approx(ranks[a].corr(ranks[b]))
        )
