"""What-if analysis: score each row with alternative values for one input feature."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    desc,
    explode,
    expr,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from tablewright.functions.names import column, double_array_sql
from tablewright.ml.linear import LinearFormula


def find_best_scenarios(
    df: DataFrame,
    key: str,
    model: LinearFormula | Transformer,
    feature_col: str,
    values: Sequence[float],
    keep: int,
) -> DataFrame:
    """Score each row with `feature_col` set to each of `values` and its current value, and keep the top predictions.

    Returns up to `keep` rows per unique `key`, with the 1-based rank (`place`), the candidate value and its
    `prediction`. Ties go to the smaller value.
    """
    candidates = array_union(
        expr(double_array_sql(values)), array(column(feature_col).cast("double"))
    )
    if isinstance(model, LinearFormula):
        ranked_df = _rank_scenarios_in_array(
            df, key, model, feature_col, candidates, keep
        )
    else:
        # Each window partition is bounded by the number of candidate values.
        rank_window = Window.partitionBy(column(key)).orderBy(
            desc("prediction"), column(feature_col)
        )
        scored_df = model.transform(df.withColumn(feature_col, explode(candidates)))
        ranked_df = scored_df.withColumn(
            "place", row_number().over(rank_window)
        ).filter(col("place") <= keep)
    return ranked_df.select(column(key), "place", column(feature_col), "prediction")


def _rank_scenarios_in_array(
    df: DataFrame,
    key: str,
    formula: LinearFormula,
    feature_col: str,
    candidates: Column,
    keep: int,
) -> DataFrame:
    """Score and rank scenarios within an array, so only the top `keep` are exploded and no shuffle is needed."""
    scenarios = transform(
        candidates,
        lambda x: struct(
            (-formula.predict(**{feature_col: x})).alias("negated"), x.alias("value")
        ),
    )
    return df.select(
        column(key), posexplode(F.slice(sort_array(scenarios), 1, keep))
    ).select(
        column(key),
        (col("pos") + 1).alias("place"),
        col("col.value").alias(feature_col),
        (-col("col.negated")).alias("prediction"),
    )
