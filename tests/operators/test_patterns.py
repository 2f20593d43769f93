"""Tests comparing itemsets, association rules, recommendations and sequential patterns with brute-force results."""

import random

import pytest
from pyspark.sql.functions import array_contains, when

from tablewright.operators import patterns
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

_rng = random.Random(3)
ITEM_PROBABILITIES = {"a": 0.8, "b": 0.6, "c": 0.5, "d": 0.3, "e": 0.2, "f": 0.1}
BASKETS = [
    [item for item, prob in ITEM_PROBABILITIES.items() if _rng.random() < prob]
    for _ in range(99)
] + [[]]
FREQUENT_ITEMSETS = brute_force.itemsets(BASKETS, least=7)
RULES = list(brute_force.rules(FREQUENT_ITEMSETS, len(BASKETS), 0.5))


@pytest.fixture
def baskets(table):
    return table("id int, items array<string>", list(enumerate(BASKETS)))


def test_both_miners_find_all_frequent_itemsets_and_rules(baskets):
    attributes = {
        item: when(array_contains("items", item), item) for item in ITEM_PROBABILITIES
    }
    for itemsets in (
        patterns.mine_frequent_itemsets(baskets, 0.07),
        patterns.mine_attribute_itemsets(baskets, attributes, 0.07),
    ):
        assert_same_rows(
            itemsets.table,
            [(list(items), count) for items, count in FREQUENT_ITEMSETS.items()],
        )
        assert_same_rows(itemsets.rules(0.5), RULES)


def test_min_support_threshold_is_inclusive(table):
    baskets_df = table("items array<string>", [["x"]] * 7 + [["y"]] * 6 + [[]] * 87)
    assert collect_rows(patterns.mine_frequent_itemsets(baskets_df, 0.07).table) == [
        (["x"], 7)
    ]


@pytest.mark.parametrize("shipped_rules", [0, 20_000])
def test_recommendations(baskets, table, monkeypatch, shipped_rules):
    monkeypatch.setattr(patterns, "MAX_SHIPPED_RULES", shipped_rules)
    rules_df = table(
        "antecedent array<string>, consequent string", [rule[:2] for rule in RULES]
    )
    expected = [
        (
            key,
            items,
            sorted(
                {
                    item
                    for antecedent, item, *_ in RULES
                    if set(antecedent) <= set(items)
                }
                - set(items)
            ),
        )
        for key, items in enumerate(BASKETS)
    ]
    assert_same_rows(patterns.recommend(baskets, "id", rules_df), expected)
    assert_same_rows(
        patterns.recommend(baskets, "id", rules_df.limit(0)),
        [(*row[:2], []) for row in expected],
    )


@pytest.mark.parametrize(
    ("min_confidence", "needed_for_g"), [(0.1, 1), (0.7, 2), (0.95, 3)]
)
def test_recommendation_rules_subsume_all_other_rules(
    table, min_confidence, needed_for_g
):
    baskets_with_g = [items + ["g"] * set("abc").issubset(items) for items in BASKETS]
    rules = brute_force.rules(
        brute_force.itemsets(baskets_with_g, least=7),
        len(baskets_with_g),
        min_confidence,
    )
    all_rules = {(frozenset(rule[0]), rule[1]) for rule in rules}
    rules_df = patterns.mine_recommendation_rules(
        table("items array<string>", baskets_with_g), 0.07, min_confidence
    )
    mined_rules = {
        (frozenset(antecedent), consequent)
        for antecedent, consequent, *_ in collect_rows(rules_df)
    }
    assert mined_rules <= all_rules
    assert all(
        any(
            mined_lhs <= lhs and rhs == mined_rhs
            for mined_lhs, mined_rhs in mined_rules
        )
        for lhs, rhs in all_rules
    )
    assert min(len(lhs) for lhs, rhs in mined_rules if rhs == "g") == needed_for_g


def test_minimal_rules_exclude_redundant_rules(table):
    baskets_with_g = [items + ["g"] * set("ace").issubset(items) for items in BASKETS]
    rules = list(
        brute_force.rules(
            brute_force.itemsets(baskets_with_g, least=4), len(baskets_with_g), 0.62
        )
    )
    minimal_rules = [
        rule
        for rule in rules
        if not any(set(lhs) < set(rule[0]) and rhs == rule[1] for lhs, rhs, *_ in rules)
    ]
    assert 1 < max(len(rule[0]) for rule in minimal_rules) and len(minimal_rules) < len(
        rules
    )
    assert_same_rows(
        patterns.mine_minimal_rules(
            table("items array<string>", baskets_with_g), 0.04, 0.62
        ),
        minimal_rules,
    )


def test_items_that_always_cooccur_yield_only_pairwise_rules(table):
    baskets_df = table("items array<string>", [[f"tag{i:02d}" for i in range(30)]] * 20)
    metrics_df = patterns.mine_minimal_rules(baskets_df, 0.05, 0.1).select(
        "support", "confidence", "lift"
    )
    assert collect_rows(metrics_df) == [(1.0, 1.0, 1.0)] * (30 * 29)


def test_duplicate_large_baskets_avoid_combinatorial_explosion(table):
    large_basket = [f"tag{i:02d}" for i in range(60)]
    baskets_df = table(
        "id int, items array<string>",
        list(enumerate([large_basket] * 10 + [["other"]] * 19 + [large_basket[:1]])),
    )
    recommendations_df = patterns.recommend(
        baskets_df, "id", patterns.mine_recommendation_rules(baskets_df, 0.05, 0.1)
    )
    assert collect_rows(recommendations_df.filter("size(recommended) > 0")) == [
        (29, large_basket[:1], large_basket[1:])
    ]


def test_large_basket_retains_only_frequent_items(table):
    rare_pairs = [(0, f"rare{i}") for i in range(500)]
    pairs_df = table(
        "id int, item string", [*rare_pairs, (0, "x"), (0, "x"), (1, "x"), (2, "y")]
    )
    assert_same_rows(
        patterns.build_baskets_from_pairs(pairs_df, "id", 0.5),
        [(0, 501, ["x"]), (1, 1, ["x"]), (2, 1, [])],
    )


def test_frequent_sequences_match_brute_force(table):
    sequences = [BASKETS[start : start + start % 4] for start in range(40)]
    actual_df = patterns.mine_frequent_sequences(
        table("sequence array<array<string>>", sequences), 0.3, max_items=3
    )
    expected = [
        (list(map(list, pattern)), count, count * 2.5)
        for pattern, count in brute_force.mine_sequence_patterns(
            sequences, least=12
        ).items()
        if sum(map(len, pattern)) <= 3
    ]
    assert_same_rows(actual_df, expected)
