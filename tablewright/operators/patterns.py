"""Frequent itemsets, association rules, recommendations and sequential patterns. Items are strings."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    forall,
    grouping_id,
    lit,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from tablewright.functions.names import column, constant
from tablewright.functions.numbers import rounded_percent_sql
from tablewright.operators.joins import append, skew_join, lookup_join
from tablewright.runtime.bounds import collect_if_small
from tablewright.runtime.workspace import checkpoint, materialize

# Maximum number of rules to broadcast; larger rule sets are joined to the baskets.
MAX_SHIPPED_RULES = 20_000


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets: `table` holds their sorted `items` and `freq`, and `baskets` is the total basket count."""

    table: DataFrame
    baskets: int

    def rules(self, min_confidence: float) -> DataFrame:
        """Generate rules from an `antecedent` itemset to one `consequent`, with `support`, `confidence` and `lift`."""
        candidates_df = self.table.filter(size("items") > 1).select(
            "*", explode("items").alias("consequent")
        )
        antecedents_df = self.table.selectExpr(
            "items AS antecedent", "freq AS antecedent_freq"
        )
        consequents_df = self.table.filter(size("items") == 1).selectExpr(
            "items[0] AS consequent", "freq AS consequent_freq"
        )
        confidence = col("freq") / col("antecedent_freq")
        return (
            candidates_df.selectExpr(
                "array_remove(items, consequent) AS antecedent", "consequent", "freq"
            )
            .join(antecedents_df, "antecedent")
            .filter(confidence >= min_confidence)
            .join(consequents_df, "consequent")
            .select(
                "antecedent",
                "consequent",
                (col("freq") / self.baskets).alias("support"),
                confidence.alias("confidence"),
                (confidence * self.baskets / col("consequent_freq")).alias("lift"),
            )
        )


def tag_item(prefix: str, value: Column) -> Column:
    """Prefix a value so that equal values of different attributes are distinct items. Null values stay null."""
    return concat(lit(prefix), value)


def build_basket(items: Sequence[Column]) -> Column:
    """Return an array of the distinct non-null items in ascending order."""
    return sort_array(array_except(array(*items), array(lit(None).cast("string"))))


def build_baskets_from_pairs(
    pairs_df: DataFrame, key: str, min_support: float
) -> DataFrame:
    """Group (`key`, `item`) rows into materialized baskets with a distinct `item_count` and the frequent `items`.

    Items below `min_support` cannot appear in any frequent pattern. They are counted in `item_count` but omitted
    from `items`, which keeps the array small even for keys with very many items.
    """
    distinct_pairs_df = materialize(
        pairs_df.select(column(key), "item").distinct(), "basket-items"
    )
    min_count = _min_support_count(
        min_support, distinct_pairs_df.select(column(key)).distinct().count()
    )
    frequent_items_df = materialize(
        distinct_pairs_df.groupBy("item").count().filter(col("count") >= min_count),
        "frequent-items",
    )
    basket_items = collect_list(when(col("count").isNotNull(), col("item")))
    baskets_df = (
        lookup_join(distinct_pairs_df, frequent_items_df, ["item"])
        .groupBy(column(key))
        .agg(count("*").alias("item_count"), sort_array(basket_items).alias("items"))
    )
    return materialize(baskets_df, "baskets")


def mine_frequent_itemsets(baskets_df: DataFrame, min_support: float) -> Itemsets:
    """Mine the itemsets that meet `min_support` using FP-growth. `items` must not contain duplicates."""
    basket_count = baskets_df.count()
    fp_growth = FPGrowth(
        minSupport=_adjust_support_for_mllib(min_support, basket_count)
    )
    itemsets_df = fp_growth.fit(baskets_df.select("items")).freqItemsets
    return Itemsets(
        materialize(itemsets_df.withColumn("items", sort_array("items")), "itemsets"),
        basket_count,
    )


def mine_attribute_itemsets(
    df: DataFrame, items: Mapping[str, Column], min_support: float
) -> Itemsets:
    """Mine frequent itemsets from baskets with one item per attribute, for a few attributes with disjoint items.

    Identical baskets are pre-aggregated and a cube over their counts gives every subset, so `df` is scanned once.
    """
    basket_counts_df = df.groupBy(
        *(item.alias(name) for name, item in items.items())
    ).count()
    attribute_columns = [column(name) for name in items]
    rolled_up_count = bit_count(grouping_id())
    subsets_df = checkpoint(
        basket_counts_df.cube(*attribute_columns)
        .agg(
            F.sum("count").alias("freq"),
            (len(items) - rolled_up_count).alias("attributes"),
        )
        .select(build_basket(attribute_columns).alias("items"), "freq", "attributes")
        .filter(size("items") == col("attributes"))
        .drop("attributes")
    )
    basket_count = subsets_df.agg(F.max("freq")).first()[0] or 0
    is_frequent = (size("items") > 0) & (
        col("freq") >= _min_support_count(min_support, basket_count)
    )
    return Itemsets(subsets_df.filter(is_frequent), basket_count)


def mine_recommendation_rules(
    baskets_df: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    """Mine a pruned set of association rules that gives the same `recommend` output as the full set.

    Each rule has an `antecedent`, a `consequent`, the `freq` of baskets containing both, and the `antecedent_freq`.

    A longer antecedent can add a recommendation only if its prefix meets `min_support` but not `min_confidence`, so
    only those prefixes are extended. Mining all rules takes 2^n steps when n items frequently co-occur.
    """
    min_count = _min_support_count(min_support, baskets_df.count())
    basket_counts_df = checkpoint(baskets_df.groupBy("items").count())
    candidates_df = basket_counts_df.select(
        "*", explode("items").alias("last")
    ).withColumn("antecedent", array("last"))
    rule_dfs = []
    while True:
        # A null consequent is a sentinel that counts all baskets containing the antecedent.
        counts_df = checkpoint(
            candidates_df.withColumn(
                "consequent",
                explode(array_append(array_except("items", "antecedent"), lit(None))),
            )
            .groupBy("antecedent", "consequent")
            .agg(F.sum("count").alias("freq"))
            .filter(col("freq") >= min_count)
        )
        antecedents_df = counts_df.filter("consequent IS NULL").selectExpr(
            "antecedent", "freq AS antecedent_freq"
        )
        rules_df = counts_df.filter("consequent IS NOT NULL").join(
            antecedents_df, "antecedent"
        )
        meets_confidence = col("freq") / col("antecedent_freq") >= min_confidence
        rule_dfs.append(
            rules_df.filter(meets_confidence).select(
                "antecedent", "consequent", "freq", "antecedent_freq"
            )
        )
        low_confidence_df = (
            rules_df.filter(~meets_confidence).select("antecedent").distinct()
        )
        if low_confidence_df.isEmpty():
            return append(*rule_dfs)
        candidates_df = (
            lookup_join(
                candidates_df,
                materialize(low_confidence_df, "antecedents"),
                ["antecedent"],
                "inner",
            )
            .withColumn(
                "last", explode(F.filter("items", lambda item: item > col("last")))
            )
            .withColumn("antecedent", array_append("antecedent", col("last")))
        )


def mine_minimal_rules(
    baskets_df: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    """Mine the association rules for which no proper subset of the `antecedent` implies the same `consequent`.

    The schema matches `Itemsets.rules`. For n items that always co-occur, this gives n(n - 1) rules instead of n 2^n.
    """
    rules_df = materialize(
        mine_recommendation_rules(baskets_df, min_support, min_confidence), "rules"
    )
    basket_count = baskets_df.count()
    supersets_df = rules_df.filter(size("antecedent") > 1).selectExpr(
        "antecedent", "consequent", "explode(antecedent) AS item"
    )
    subsets_df = rules_df.selectExpr(
        "antecedent AS part", "consequent", "antecedent[0] AS item"
    )
    is_proper_subset = (col("part") != col("antecedent")) & (
        size(array_except("part", "antecedent")) == 0
    )
    redundant_df = skew_join(supersets_df, subsets_df, ["consequent", "item"]).filter(
        is_proper_subset
    )
    consequents_df = (
        baskets_df.select(explode("items").alias("consequent"))
        .groupBy("consequent")
        .count()
    )
    confidence = col("freq") / col("antecedent_freq")
    return (
        rules_df.join(redundant_df, ["antecedent", "consequent"], "left_anti")
        .join(consequents_df, "consequent")
        .select(
            "antecedent",
            "consequent",
            (col("freq") / basket_count).alias("support"),
            confidence.alias("confidence"),
            (confidence * basket_count / col("count")).alias("lift"),
        )
    )


def recommend(baskets_df: DataFrame, key: str, rules_df: DataFrame) -> DataFrame:
    """Add `recommended`: the sorted consequents of matching rules, excluding those already in the basket's `items`.

    Rules are indexed by the first item of their antecedent, so each basket is checked only against candidate rules.
    """
    indexed_rules_df = rules_df.selectExpr(
        "antecedent[0] AS item", "antecedent", "consequent"
    )
    rule_rows = collect_if_small(indexed_rules_df, MAX_SHIPPED_RULES)
    recommendations_df = (
        _apply_joined_rules(baskets_df, key, indexed_rules_df)
        if rule_rows is None
        else _apply_broadcast_rules(baskets_df, rule_rows)
    )
    return recommendations_df.withColumn(
        "recommended", sort_array(array_except("recommended", "items"))
    )


def mine_frequent_sequences(
    sequences_df: DataFrame, min_support: float, max_items: int
) -> DataFrame:
    """Mine the patterns that meet `min_support` from `sequence`, an array of itemsets, using PrefixSpan.

    Returns each pattern as a `sequence` of sorted itemsets, with its `freq` and its support as a rounded `percent`.
    """
    sequence_count = sequences_df.count()
    # Disable local processing of projected databases so sequences sharing a prefix are never collected in one task.
    prefix_span = PrefixSpan(
        minSupport=_adjust_support_for_mllib(min_support, sequence_count),
        maxPatternLength=max_items,
        maxLocalProjDBSize=1,
    )
    return prefix_span.findFrequentSequentialPatterns(sequences_df).select(
        transform("sequence", lambda items: sort_array(items)).alias("sequence"),
        "freq",
        expr(rounded_percent_sql("freq", str(sequence_count))).alias("percent"),
    )


def _apply_broadcast_rules(
    baskets_df: DataFrame, rule_rows: Sequence[Row]
) -> DataFrame:
    rules_by_item = defaultdict(list)
    for item, antecedent, consequent in rule_rows:
        rules_by_item[item].append({"rest": antecedent[1:], "consequent": consequent})
    rule_index = constant(
        rules_by_item,
        "map<string, array<struct<rest: array<string>, consequent: string>>>",
    )
    candidates = flatten(
        array_compact(transform("items", lambda item: try_element_at(rule_index, item)))
    )
    matching_rules = F.filter(
        candidates,
        lambda rule: forall(rule["rest"], lambda item: array_contains("items", item)),
    )
    return baskets_df.withColumn("recommended", matching_rules["consequent"])


def _apply_joined_rules(
    baskets_df: DataFrame, key: str, indexed_rules_df: DataFrame
) -> DataFrame:
    recommendations_df = (
        skew_join(
            baskets_df.select(column(key), "items", explode("items").alias("item")),
            indexed_rules_df,
            ["item"],
        )
        .filter(size(array_except("antecedent", "items")) == 0)
        .groupBy(column(key))
        .agg(collect_set("consequent").alias("recommended"))
    )
    return baskets_df.join(recommendations_df, key, "left").withColumn(
        "recommended", coalesce("recommended", array())
    )


def _min_support_count(min_support: float, total: int) -> int:
    """Return the exact minimum count that meets `min_support`. In floating point, 7% of 100 would round up to 8."""
    return max(1, math.ceil(Fraction(str(min_support)) * total))


def _adjust_support_for_mllib(min_support: float, total: int) -> float:
    """Adjust the support so that MLlib's floating-point `ceil(support * total)` equals `_min_support_count`."""
    return (_min_support_count(min_support, total) - 0.5) / max(total, 1)
