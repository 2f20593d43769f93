"""Ordinary least squares: coefficient significance tests, and predictions as column expressions."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tablewright.functions.arrays import to_dense_vector
from tablewright.functions.names import column
from tablewright.ml.inspection import INTERCEPT
from tablewright.ml.selection import MIN_P_VALUE
from tablewright.operators.missing import filter_complete_rows
from tablewright.sources.tables import create_literal_table


@dataclass(frozen=True)
class LinearFormula:
    """A fitted linear function of named columns. Evaluates to null if there were no training rows."""

    slopes: Mapping[str, float]
    intercept: float | None

    def predict(self, **overrides: Column) -> Column:
        """Return the prediction expression, with `overrides` replacing the input columns of the same name."""
        terms = (
            overrides.get(name, column(name)) * slope
            for name, slope in self.slopes.items()
        )
        return sum(terms, lit(self.intercept).cast("double"))


def fit_formula(df: DataFrame, input_cols: Sequence[str], target: str) -> LinearFormula:
    """Fit least squares with an intercept on the rows where all inputs and the target are finite."""
    model = _fit_least_squares(df, input_cols, target)
    if model is None:
        return LinearFormula({}, None)
    return LinearFormula(
        dict(zip(input_cols, model.coefficients.toArray().tolist(), strict=True)),
        model.intercept,
    )


def coefficient_tests(
    df: DataFrame, input_cols: Sequence[str], target: str
) -> DataFrame:
    """Return each least-squares coefficient with its standard error, two-sided p-value and goodness-of-fit metrics.

    Standard errors and p-values are null if the inputs are linearly dependent or leave no degrees of freedom.
    """
    names = [*input_cols, INTERCEPT]
    estimates = std_errors = p_values = [None] * len(names)
    fit_metrics = (0, None, None)
    model = _fit_least_squares(df, input_cols, target)
    if model is not None:
        summary = model.summary
        estimates = [*model.coefficients.toArray().tolist(), model.intercept]
        fit_metrics = (summary.numInstances, summary.rootMeanSquaredError, summary.r2)
        if summary.degreesOfFreedom > 0:
            with suppress(UnsupportedOperationException):
                std_errors = summary.coefficientStandardErrors
                p_values = [max(p_value, MIN_P_VALUE) for p_value in summary.pValues]
    return create_literal_table(
        df.sparkSession,
        [
            (*stats, *fit_metrics)
            for stats in zip(names, estimates, std_errors, p_values, strict=True)
        ],
        "feature string, coefficient double, std_error double, p_value double, "
        "used_rows bigint, rmse double, r2 double",
    )


def _fit_least_squares(
    df: DataFrame, input_cols: Sequence[str], target: str
) -> LinearRegressionModel | None:
    valid_df = filter_complete_rows(df, [*input_cols, target])
    if valid_df.isEmpty():
        return None
    train_df = valid_df.select(
        to_dense_vector(input_cols).alias("features"),
        column(target).cast("double").alias("label"),
    )
    return LinearRegression(solver="normal").fit(train_df)
