import random
from functools import reduce
from itertools import combinations
from operator import xor

import pytest
from pyspark.sql.functions import lit

from tablewright.llm.components import connected_components
from tablewright.llm.jobs import simhash_groups
from tablewright.llm.simhash import (
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    load_document_texts,
    reference_connected_components,
    reference_duplicate_groups,
    plain_simhash,
    prose,
)
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize("shown", [0, *build_covering_masks(3)[:2], -1 << 5])
def test_masks_cover_every_three_bit_difference(shown):
    masks = build_covering_masks(3, shown)
    assert len(masks) == 15 and all(mask & shown == shown != mask for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if not shown >> bit & 1], 3
    ):
        assert any(not mask & sum(bits) for mask in masks)


def test_simhash_matches_reference_on_edge_case_and_long_texts(table):
    texts = [*EDGE_CASE_TEXTS, prose(1, 70_000)]
    actual = table("text string", texts).select(simhash("text")).collect()
    assert [row[0] % 2**64 for row in actual] == list(map(plain_simhash, texts))


def test_simhash_groups_match_pairwise_reference(spark):
    texts = load_document_texts()
    expected = [
        (id_, f"{plain_simhash(texts[id_]):016x}", min_id)
        for id_, min_id in reference_duplicate_groups(texts).items()
    ]
    assert any(id_ != min_id for id_, _, min_id in expected)
    assert_same_rows(simhash_groups(spark, data_dir("sf0.001")), expected)


def test_oversized_buckets_preserve_connected_components(table):
    rng = random.Random(1)
    bit_masks = [1 << bit for bit in rng.sample(range(62), 24)]
    fingerprints = {
        reduce(xor, rng.sample(bit_masks, rng.randint(2, 7)), 12345) for _ in range(600)
    }
    expected_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3
    ]
    edges = find_near_duplicate_edges(
        table("fingerprint long", fingerprints), 3, max_bucket=20
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_connected_components_on_path_and_star_graphs(table):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 300)),
    ]
    components_df = connected_components(
        table("x long, y long", [*edges, *edges, (700, 700), (None, 1)])
    )
    assert_same_rows(
        components_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_deduplication_handles_null_ids_duplicate_ids_and_column_name_collisions(table):
    a, b, c = (prose(seed, 40) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a.replace("a", "A")),
        (5, b),
        (None, c),
        (None, c),
        (9, None),
        (8, " "),
    ]
    docs_df = table("doc_id long, text string", rows).withColumns(
        {
            name: lit(name)
            for name in ("id", "row", "rank", "fingerprint", "component_id", "copy")
        }
    )
    groups_df = find_near_duplicate_groups(docs_df).drop("fingerprint")
    assert_same_rows(
        groups_df,
        [
            (5, 5),
            (5, 5),
            (None, 5),
            (7, 5),
            (5, 5),
            (None, None),
            (None, None),
            (9, 8),
            (8, 8),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(5, a), (5, b), (None, c), (8, " ")]
    )


def test_find_near_duplicate_groups_handles_empty_input(table):
    assert (
        find_near_duplicate_groups(table("doc_id long, text string", [])).collect()
        == []
    )
