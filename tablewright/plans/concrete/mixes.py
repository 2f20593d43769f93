"""Strength prediction for untested mixes. The linear model uses the ingredients and ln(age + 1) as features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, log1p

from tablewright.ml.linear import LinearFormula, fit_formula
from tablewright.ml.preparation import fit_preparation
from tablewright.ml.supervised import train_regressors
from tablewright.ml.tasks import NO_HOLDOUT_SPLIT, build_regression_task
from tablewright.ml.what_if import find_best_scenarios
from tablewright.operators.missing import filter_complete_rows
from tablewright.operators.summaries import describe
from tablewright.plans.concrete.fields import INGREDIENTS, INPUTS, KEY, STRENGTH, TABLE
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import load_repartitioned, load_table

_TERMS = (*INGREDIENTS, "log_age")
_CEMENT_AMOUNTS = range(50, 700, 10)


def concrete_estimates(
    spark: SparkSession, data_dir: str, *, entered: DataFrame | None = None
) -> DataFrame:
    """Predict the strength of untested mixes and of any user-supplied in `entered` (`mix_id` and the eight inputs)."""
    mixes = load_table(spark, data_dir, TABLE)
    untested = mixes.filter(col(STRENGTH).isNull() | isnan(STRENGTH))
    to_score = untested.select(lit("untested").alias("origin"), KEY, *INPUTS)
    if entered is not None:
        to_score = to_score.unionByName(
            entered.select(lit("entered").alias("origin"), KEY, *INPUTS)
        )
    return _prepare_mixes(to_score).select(
        "origin", KEY, _fit_strength_formula(mixes).predict().alias("predicted_csmpa")
    )


def concrete_cement_what_if(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    report: Reporter = store_report
) -> DataFrame:
    """Return the top `count` cement amounts per mix by predicted strength, holding the other features constant.

    The candidate amounts extrapolate beyond the data, so check the results against the `observed_ranges` report.
    """
    mixes = load_repartitioned(spark, data_dir, TABLE)
    report(
        "observed_ranges",
        lambda: describe(mixes, ["cement", STRENGTH]).select(
            "feature", "min_value", "max_value"
        ),
    )
    scenarios = find_best_scenarios(
        _prepare_mixes(mixes),
        KEY,
        _fit_strength_formula(mixes),
        "cement",
        _CEMENT_AMOUNTS,
        count,
    )
    return scenarios.withColumnRenamed("prediction", "predicted_csmpa")


def concrete_forest_what_if(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Run the `concrete_cement_what_if` analysis with a random forest.

    The linear model always favors the maximum amount. Forest predictions plateau, showing where cement stops helping.
    """
    mixes = filter_complete_rows(load_repartitioned(spark, data_dir, TABLE), INPUTS)
    task = build_regression_task(
        filter_complete_rows(mixes, [STRENGTH]), KEY, STRENGTH, NO_HOLDOUT_SPLIT
    )
    forest = train_regressors(
        task, fit_preparation(task.training, INPUTS), ["random_forest"]
    ).pipeline("random_forest")
    scenarios = find_best_scenarios(
        mixes, KEY, forest, "cement", _CEMENT_AMOUNTS, count
    )
    return scenarios.withColumnRenamed("prediction", "predicted_csmpa")


def _prepare_mixes(mixes: DataFrame) -> DataFrame:
    """Add `log_age` and drop incomplete rows. Shared by training and scoring to keep their features consistent."""
    return filter_complete_rows(mixes.withColumn("log_age", log1p("age")), _TERMS)


def _fit_strength_formula(mixes: DataFrame) -> LinearFormula:
    return fit_formula(_prepare_mixes(mixes), _TERMS, STRENGTH)
