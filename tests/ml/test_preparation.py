"""Tests for feature indexing, skewness correction, scaling and selection."""

import numpy as np
import pandas as pd
import pytest

from tablewright.ml import categories
from tablewright.ml.preparation import fit_preparation
from tablewright.ml.selection import chi_square_p_value, rank_by_chi_square
from tablewright.ml.storage import load_model, save_model
from tablewright.ml.tasks import NO_HOLDOUT_SPLIT, build_classification_task
from tablewright.runtime.bounds import TooManyRowsError
from tests import brute_force
from tests.support import assert_same_rows


def test_skewness_transform_depends_on_column_distribution(spark, caplog):
    rng = np.random.default_rng(2)
    skewed_values = rng.exponential(size=500)
    pdf = pd.DataFrame(
        {
            "right": skewed_values,
            "left.of (mean)": -skewed_values,
            "even": rng.random(500),
            "log_undefined": skewed_values - 5,
            "exp_overflows": 1_000 - skewed_values,
            "rare_flag": (np.arange(500) == 7).astype(int),
            "constant": 3.0,
        }
    )
    df = spark.createDataFrame(pdf)
    prepared_pdf = fit_preparation(df, df.columns).as_columns(df).toPandas()
    np.testing.assert_allclose(
        prepared_pdf, pdf.apply(brute_force.treated_and_scaled), atol=1e-12
    )
    assert prepared_pdf["right"].min() == 0 and prepared_pdf["right"].max() == 1
    assert "negative values in left.of (mean), log_undefined" in caplog.text


@pytest.mark.parametrize("listed_categories", [0, 1_000])
def test_saved_preparation_transforms_new_rows(
    spark, table, tmp_path, monkeypatch, listed_categories
):
    monkeypatch.setattr(categories, "MAX_LISTED_CATEGORIES", listed_categories)
    schema = "kind string, size int, town string"
    # The fullwidth letter sorts before the emoji by code point, but after it in UTF-16.
    train_df = table(
        schema, [("b", 0, "x"), ("b", 10, "y"), ("😀", 4, "y"), ("Ａ", 6, "y")]
    )
    preparation = fit_preparation(train_df, train_df.columns, scale=(0, 1_000))
    assert preparation.features == ("size", "kind", "town")

    save_model(spark, preparation.pipeline(), str(tmp_path))
    transformed_df = load_model(spark, str(tmp_path)).transform(
        table(schema, [("Ａ", 20, "x"), ("unseen", 5, None)])
    )
    actual = {
        row.kind: row.features.toArray().tolist() for row in transformed_df.collect()
    }
    assert actual == {"Ａ": [2_000, 500, 1_000], "unseen": [500, 1_500, 2_000]}


def test_preparation_supports_feature_subset(table):
    df = table("a int, b int, c int", [(1, 2, 3), (4, 5, 6)])
    subset_preparation = fit_preparation(df, df.columns, scale=None).keeping(["c", "a"])
    assert_same_rows(subset_preparation.as_columns(df), [(3.0, 1.0), (6.0, 4.0)])


def test_classes_are_indexed_by_frequency_then_name(spark, table):
    df = table("y string", ["b", "c", "c", "B", None])
    classes = build_classification_task(df, "y", "y", NO_HOLDOUT_SPLIT).classes
    assert_same_rows(
        classes.balance(df),
        [("c", 2, 0.0), ("B", 1, 1.0), ("b", 1, 2.0), (None, 1, 3.0)],
    )
    with pytest.raises(TooManyRowsError):
        build_classification_task(spark.range(5_000), "id", "id")


def test_chi_square_includes_empty_cells(spark):
    label, noise = np.random.default_rng(4).integers(0, [[3], [9]], (2, 300))
    pdf = pd.DataFrame(
        {
            "y": label,
            "noise": noise,
            "signal": label // 2,
            "flat": "x",
            "own": range(300),
        }
    )
    results = rank_by_chi_square(
        spark.createDataFrame(pdf), ["noise", "signal", "flat", "own"], "y"
    )
    assert (results[0].feature, results[0].p_value) == ("signal", 1e-6)
    assert results[-1] == ("flat", 0.0, 0, 1.0)
    for feature, statistic, dof, _ in results:
        assert (statistic, dof) == pytest.approx(
            brute_force.chi_square(pd.crosstab(pdf[feature], label))
        )


def test_chi_square_p_value_matches_reference_tables():
    cases = [
        (3.841458821, 1),
        (9.210340372, 2),
        (4.351460191, 5),
        (124.3421134, 100),
        (2e6 - 2 / 3, 2_000_000),
    ]
    assert [chi_square_p_value(*case) for case in cases] == pytest.approx(
        [0.05, 0.01, 0.5, 0.05, 0.5], rel=1e-7
    )


def test_chi_square_uses_quantile_bins_for_continuous_features(spark):
    df = spark.range(20_000).selectExpr(
        "id DIV 5000 AS quarter", "double(hash(id)) AS noise", "exp(id / 1000) AS x"
    )
    signal, noise = rank_by_chi_square(df, ["noise", "x"], "quarter", bins=4)
    assert (signal.feature, signal.degrees, signal.statistic) == (
        "x",
        9,
        pytest.approx(3 * 20_000, rel=0.02),
    )
    assert noise.p_value > 0.001
