"""Regression jobs that predict the nightly price of a listing."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.metrics import residuals
from tablewright.ml.preparation import Preparation, fit_preparation
from tablewright.ml.storage import load_model, save_model
from tablewright.ml.supervised import train_regressors
from tablewright.ml.tasks import Task, build_regression_task
from tablewright.operators.missing import filter_complete_rows
from tablewright.operators.summaries import describe
from tablewright.plans.rentals.fields import typed_listings
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.runtime.workspace import materialize
from tablewright.sources.tables import load_table

INPUTS = (
    "minimum_nights",
    "number_of_reviews",
    "availability_365",
    "room_type",
    "neighbourhood_group",
)


def home_price_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    thorough: bool = False,
    model_dir: str | None = None,
    report: Reporter = store_report,
) -> DataFrame:
    """Return training and test errors for four tuned price regressors, saving the linear model to `model_dir`.

    Set `thorough` to search larger hyperparameter grids, including tree depth.
    """
    task, preprocessor = _prepare_task(spark, data_dir)
    report("input_correlations", lambda: preprocessor.correlations(task.training))
    trained_models = train_regressors(task, preprocessor, thorough=thorough)
    report("weights", trained_models.weights)
    save_model(spark, trained_models.pipeline("linear"), model_dir)
    return trained_models.errors()


def home_price_residuals(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    report: Reporter = store_report,
) -> DataFrame:
    """Predict the price of each complete listing with gradient-boosted trees, adding raw and percentage residuals.

    The model is saved to `model_dir` and reloaded for scoring.
    """
    task, preprocessor = _prepare_task(spark, data_dir)
    trained_models = train_regressors(task, preprocessor, ["boosted_trees"])
    model = load_model(
        spark, save_model(spark, trained_models.pipeline("boosted_trees"), model_dir)
    )
    predictions = (
        model.transform(task.rows)
        .withColumnRenamed("prediction", "predicted")
        .select(
            "listing_id",
            "price",
            "held_out",
            "predicted",
            *residuals("price", "predicted"),
        )
    )
    report(
        "held_out_errors",
        lambda: describe(
            predictions.filter("held_out"), ["difference", "difference_percent"]
        ),
    )
    return predictions


def _prepare_task(spark: SparkSession, data_dir: str) -> tuple[Task, Preparation]:
    listings = typed_listings(load_table(spark, data_dir, "rental_listings")).select(
        "listing_id", "price", *INPUTS
    )
    # Materialize before filtering so that each numeric string is parsed only once.
    task = build_regression_task(
        filter_complete_rows(materialize(listings, "listings")), "listing_id", "price"
    )
    return task, fit_preparation(task.training, INPUTS, scale=None)
