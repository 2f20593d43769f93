"""Frequent itemsets and association rules for shopper traits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, size

from tablewright.functions.recode import Band, assign_band
from tablewright.operators.patterns import (
    mine_attribute_itemsets,
    build_basket,
    tag_item,
)
from tablewright.operators.summaries import value_counts
from tablewright.plans.cards.fields import TABLE
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import load_table

# Maps each trait to its integer source column and the inclusive bounds of its middle band.
_MIDDLE_BANDS = {
    "age": ("age", 30, 55),
    "income": ("income", 40, 70),
    "spending": ("spending_score", 30, 60),
}


def shopper_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.2,
    report: Reporter = store_report,
) -> DataFrame:
    """Mine frequent itemsets over gender and banded age, income and spending."""
    shoppers_df = load_table(spark, data_dir, TABLE)
    traits = _build_trait_items()
    report(
        "traits",
        lambda: value_counts(
            shoppers_df.select(explode(build_basket(traits.values())).alias("trait")),
            "trait",
        ),
    )
    return mine_attribute_itemsets(shoppers_df, traits, min_support).table.select(
        array_join("items", ",").alias("itemset"),
        size("items").alias("item_count"),
        "freq",
    )


def shopper_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.2,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Mine association rules between shopper traits, with support, confidence and lift, for targeting offers."""
    itemsets = mine_attribute_itemsets(
        load_table(spark, data_dir, TABLE), _build_trait_items(), min_support
    )
    return itemsets.rules(min_confidence).withColumn(
        "antecedent", array_join("antecedent", ",")
    )


def _build_trait_items() -> dict[str, Column]:
    trait_values = {"gender": col("gender")}
    for trait, (source_col, lower, upper) in _MIDDLE_BANDS.items():
        bands = [
            Band("low", high=lower - 1),
            Band("mid", lower, upper),
            Band("high", low=upper + 1),
        ]
        trait_values[trait] = assign_band(source_col, bands, other="other")
    return {
        trait: tag_item(f"{trait}=", value) for trait, value in trait_values.items()
    }
