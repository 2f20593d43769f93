"""Distribution statistics for the zero-inflated, long-tailed card usage columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tablewright.operators.columns import numeric_columns
from tablewright.operators.correlation import compute_spearman_correlations
from tablewright.operators.quantiles import approximate_quantiles
from tablewright.operators.summaries import describe
from tablewright.plans.cards.fields import KEY, TABLE, USAGE
from tablewright.sources.tables import load_table

_PERCENTILES = (1, 25, 50, 75, 99)
_MONETARY_COLUMNS = (
    "balance",
    "purchases",
    "cash_advance",
    "credit_limit",
    "payments",
    "minimum_payments",
)


def card_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and skewness of all numeric-typed columns in one pass."""
    cardholders = load_table(spark, data_dir, TABLE)
    return describe(cardholders, numeric_columns(cardholders))


def approx_card_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and outlier bounds (1st and 99th percentiles) of each usage column in one pass."""
    quantiles = approximate_quantiles(
        load_table(spark, data_dir, TABLE), USAGE, [pct / 100 for pct in _PERCENTILES]
    )
    return quantiles.select(
        "*", posexplode(lit(list(_PERCENTILES))).alias("at", "percent")
    ).select(
        "feature",
        "percent",
        "value_count",
        col("quantiles")[col("at")].alias("estimate"),
    )


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations of the monetary columns. Unlike Pearson, this is robust to outliers."""
    return compute_spearman_correlations(
        load_table(spark, data_dir, TABLE), KEY, _MONETARY_COLUMNS
    )
