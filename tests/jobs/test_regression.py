"""Tests for the concrete strength and listing price regression jobs."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewright.ml.storage import load_model
from tablewright.plans.concrete import mixes, strength
from tablewright.plans.concrete.fields import INPUTS
from tablewright.plans.rentals import prices
from tablewright.plans.rentals.fields import typed_listings
from tablewright.sources.tables import load_table
from tests import brute_force
from tests.support import assert_same_rows, read_pandas

COLUMNS = list(INPUTS)


@pytest.fixture(scope="module")
def usable(rough):
    return (
        read_pandas(rough, "concrete_mixes").dropna(subset=COLUMNS).set_index("mix_id")
    )


@pytest.fixture(scope="module")
def predict(usable):
    def build_features(pdf):
        return pdf[COLUMNS].assign(age=np.log(pdf.age + 1))

    labelled = usable.dropna()
    coefficients = brute_force.least_squares(build_features(labelled), labelled.csmpa)
    return lambda pdf: (
        brute_force.add_intercept_column(build_features(pdf)) @ coefficients
    ).tolist()


def test_linear_inference_matches_reference_ols(spark, rough, usable):
    labelled = usable.dropna()
    x = brute_force.add_intercept_column(labelled[COLUMNS])
    y = labelled.csmpa
    coefficients = brute_force.least_squares(labelled[COLUMNS], y)
    dof = len(y) - 9
    sse = ((y - x @ coefficients) ** 2).sum()
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sse / dof)
    # With t = sqrt(dof) * tan(angle), the Student's t density is proportional to a power of cos(angle).
    angles = np.linspace(
        np.arctan(np.append(abs(coefficients / std_errors), 0) / dof**0.5),
        np.pi / 2,
        20_001,
    )
    tail_areas = np.trapezoid(np.cos(angles) ** (dof - 1), angles, axis=0)

    result = strength.linear_inference(spark, rough).toPandas()
    np.testing.assert_allclose(
        result[["coefficient", "std_error"]].T, [coefficients, std_errors], rtol=1e-7
    )
    np.testing.assert_allclose(
        result.p_value, np.maximum(tail_areas[:-1] / tail_areas[-1], 1e-6), rtol=1e-5
    )
    expected_metrics = [len(y), (sse / len(y)) ** 0.5, 1 - sse / len(y) / y.var(ddof=0)]
    np.testing.assert_allclose(
        result[["used_rows", "rmse", "r2"]], [expected_metrics] * 9
    )


def test_untested_and_entered_mixes_are_scored_by_same_model(
    spark, rough, usable, predict
):
    untested = usable[usable.csmpa.isna()]
    entered = usable.head(2).assign(cement=900.0)
    expected = [
        (origin, *pair)
        for origin, pdf in (("untested", untested), ("entered", entered))
        for pair in zip(pdf.index, predict(pdf), strict=True)
    ]
    estimates = mixes.concrete_estimates(
        spark, rough, entered=spark.createDataFrame(entered.reset_index())
    )
    assert_same_rows(estimates, expected)


def test_linear_what_if_ranks_highest_cement_first(
    spark, rough, usable, predict, reports
):
    expected = [
        (mix_id, rank, cement, prediction)
        for rank, cement in enumerate((690.0, 680.0, 670.0, 660.0, 650.0), start=1)
        for mix_id, prediction in zip(
            usable.index, predict(usable.assign(cement=cement)), strict=True
        )
    ]
    assert_same_rows(
        mixes.concrete_cement_what_if(spark, rough, report=reports), expected
    )
    assert set(reports["observed_ranges"].feature) == {"cement", "csmpa"}


def test_forest_what_if_stays_within_observed_cement_range(spark, rough, usable):
    trials = mixes.concrete_forest_what_if(spark, rough, count=2).toPandas()
    assert len(trials) == 2 * len(usable)
    assert trials[trials.place == 1].cement.max() <= usable.cement.max() + 10
    assert trials[trials.place == 1].cement.median() > usable.cement.median()


@pytest.mark.slow
def test_all_regressors_explain_most_strength_variance(spark, data, reports):
    leaderboard = strength.concrete_leaderboard(spark, data, report=reports).toPandas()
    assert len(leaderboard) == 4 and leaderboard.test_r2.min() > 0.5
    ((_, total, dropped, _),) = reports["dropped"].to_numpy()
    assert (
        set(leaderboard.used_rows)
        == {total - dropped}
        == {len(read_pandas(data, "concrete_mixes").dropna())}
    )
    assert len(reports["input_correlations"]) == 28


@pytest.mark.slow
def test_all_tree_models_select_cement_and_age_features(spark, data, reports):
    for model, ranking in (
        strength.concrete_top_factors(spark, data, report=reports)
        .toPandas()
        .groupby("model")
    ):
        selected = ranking.feature[ranking.selected].tolist()
        assert {"cement", "age"} < set(
            selected
        ) and ranking.importance.sum() == pytest.approx(1)
        assert reports[f"{model}_selection"].columns.tolist() == [
            "mix_id",
            "csmpa",
            *selected,
        ]


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def board(spark, data, model_dir):
    return (
        prices.home_price_leaderboard(spark, data, model_dir=model_dir)
        .toPandas()
        .set_index("model")
    )


@pytest.mark.slow
def test_price_leaderboard_meets_r2_threshold_and_saves_linear_model(
    spark, data, board, model_dir
):
    assert len(board) == 4 and board.test_r2.max() > 0.2
    listings = (
        typed_listings(load_table(spark, data, "rental_listings"))
        .select("price", *prices.INPUTS)
        .dropna()
    )
    sse_row = (
        load_model(spark, model_dir)
        .transform(listings)
        .selectExpr("sum(pow(prediction - price, 2))")
        .first()
    )
    used_rows, test_rows, train_rmse, test_rmse, _ = board.loc["linear"]
    assert sse_row[0] == pytest.approx(
        (used_rows - test_rows) * train_rmse**2 + test_rows * test_rmse**2
    )


@pytest.mark.slow
def test_reloaded_price_model_matches_fitted_rmse_and_beats_mean_baseline(
    spark, data, board, reports
):
    residuals = prices.home_price_residuals(spark, data, report=reports).toPandas()
    np.testing.assert_allclose(
        residuals.difference, residuals.predicted - residuals.price
    )
    held_out = residuals[residuals.held_out]
    assert (held_out.difference**2).mean() ** 0.5 == pytest.approx(
        board.test_rmse["boosted_trees"]
    )
    assert (
        held_out.difference.abs().mean()
        < (held_out.price - residuals.price.mean()).abs().mean()
    )
    mean_errors = reports["held_out_errors"].set_index("feature").mean_value
    assert mean_errors["difference_percent"] == pytest.approx(
        held_out.difference_percent.mean()
    )


@pytest.mark.slow
def test_high_cardinality_feature_does_not_drop_listings(spark, data, tmp_path):
    unique_category = col("listing_id").cast("string")
    listings = load_table(spark, data, "rental_listings").withColumn(
        "neighbourhood_group", unique_category
    )
    listings.write.parquet(f"{tmp_path}/rental_listings.parquet")
    scored = prices.home_price_residuals(spark, str(tmp_path)).where(
        "abs(predicted) < 1e6"
    )
    valid_listings = typed_listings(listings).dropna(subset=["price", *prices.INPUTS])
    assert_same_rows(scored.select("listing_id"), valid_listings.select("listing_id"))
