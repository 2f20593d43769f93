"""Frequent pattern mining on survey responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, desc, exists, size, transform

from tablewright.functions.recode import any_in, first_match
from tablewright.operators.patterns import (
    mine_attribute_itemsets,
    build_basket,
    mine_frequent_sequences,
    recommend,
    tag_item,
)
from tablewright.plans.personality.fields import TABLE, valid_answer
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import load_repartitioned, load_table

_AGREE = ("4", "5")
_DISAGREE = ("1", "2")
# Survey items where agreement indicates an outgoing or a relaxed personality, respectively.
_OUTGOING_ITEMS = ("ext1", "ext5", "ext7", "ext9")
_RELAXED_ITEMS = ("est2",)


def personality_type_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.3,
    min_confidence: float = 0.1,
    report: Reporter = store_report,
) -> DataFrame:
    """Assign each respondent an extraversion type and a mood type, and predict other types with association rules."""
    extraversion_cases = [
        (any_in(_OUTGOING_ITEMS, _AGREE), "extrovert"),
        (any_in(_OUTGOING_ITEMS, _DISAGREE), "introvert"),
    ]
    mood_cases = [
        (any_in(_RELAXED_ITEMS, _AGREE), "chill"),
        (any_in(_RELAXED_ITEMS, _DISAGREE), "highstrung"),
    ]
    respondents = load_table(spark, data_dir, TABLE).select(
        "response_id",
        first_match(extraversion_cases, "neutrovert").alias("vert"),
        first_match(mood_cases, "neutral").alias("mood"),
    )
    type_columns = {name: col(name) for name in ("vert", "mood")}
    itemsets = mine_attribute_itemsets(respondents, type_columns, min_support)
    rules = itemsets.rules(min_confidence)
    report("itemsets", lambda: itemsets.table.orderBy(desc("freq"), "items"))
    report("rules", lambda: rules)
    predictions = recommend(
        respondents.withColumn("items", build_basket(type_columns.values())),
        "response_id",
        rules,
    )
    return predictions.select(
        "response_id", *type_columns, array_join("recommended", ",").alias("predicted")
    )


def personality_sequences(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.3, max_items: int = 10
) -> DataFrame:
    """Mine frequent sequential patterns, such as 'e2,o4>o4', from the five pairs of extraversion items.

    Each even item is reverse-keyed relative to the preceding odd item, so answers are tagged 'o' (odd) or 'e' (even).
    """
    pairs = [
        build_basket(
            [
                tag_item("o", valid_answer(f"ext{odd}")),
                tag_item("e", valid_answer(f"ext{odd + 1}")),
            ]
        )
        for odd in range(1, 10, 2)
    ]
    sequences = load_repartitioned(spark, data_dir, TABLE).select(
        array(*pairs).alias("sequence")
    )
    return mine_frequent_sequences(sequences, min_support, max_items).select(
        array_join(
            transform("sequence", lambda items: array_join(items, ",")), ">"
        ).alias("pattern"),
        "freq",
        "percent",
        size("sequence").alias("set_count"),
        exists("sequence", lambda items: size(items) == 2).alias("has_pair"),
    )
