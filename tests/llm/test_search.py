import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablewright.llm.jobs import nearest_embeddings
from tablewright.llm.search import ItemBlock, quantize, top_inner_products
from tablewright.plans import get_job_sql
from tests.support import assert_matches_sql, assert_same_rows, data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def reference_search(queries, items, k):
    for query_id, query in queries:
        scored = sorted(
            (-int(np.dot(query, item)), id_) for id_, item in items if id_ != query_id
        )
        yield from (
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        )


def test_nearest_embeddings_match_reference_sql(spark):
    input_dir = data_dir("sf0.1")
    assert_matches_sql(
        nearest_embeddings(spark, input_dir), get_job_sql(nearest_embeddings), input_dir
    )


@pytest.mark.parametrize("largest", [1, 2**29])
def test_search_handles_multiple_blocks_ties_and_scores_beyond_double_precision(
    table, largest
):
    vectors = np.random.default_rng(0).integers(-1, 2, (300, 6)) * largest
    vectors[:, 0] += np.arange(300) % 2
    rows = list(enumerate(vectors.tolist()))
    result_df = top_inner_products(
        table(VECTORS_SCHEMA, rows[::2]),
        table(VECTORS_SCHEMA, rows),
        7,
        block_components=500,
    )
    assert_same_rows(result_df, reference_search(rows[::2], rows, 7))


def test_bounds_prune_most_inner_products():
    rng = np.random.default_rng(1)
    stddevs = 1000 * 0.8 ** np.arange(32) * rng.lognormal(size=(20_000, 1))
    vectors = rng.normal(scale=stddevs).astype(int)
    block = ItemBlock(np.arange(len(vectors)), vectors)
    _, _, scores = block.best(vectors[:50], 10, None)
    assert np.array_equal(
        scores.reshape(50, 10), -np.sort(-vectors[:50] @ vectors.T)[:, :10]
    )
    assert block.scored < 0.01 * 50 * len(vectors)


def test_search_handles_edge_case_vectors_and_skips_invalid_rows(table):
    valid_rows = [(1, [0.5, -0.1]), (2, [1.0]), (2, [1.0]), (3, []), (4, [0.0, 0.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [math.inf, 0.0]),
    ]
    invalid_rows += [(9, [1e30]), (10, [1e12]), (None, [9.0])]
    vectors_df = table(
        "vec_id long, embedding array<float>", valid_rows + invalid_rows
    ).withColumns(
        {"embedding": quantize("embedding", 4), "id": lit("x"), "score": lit("y")}
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id != 3 and vec_id != 4"), vectors_df, 10
    )
    first_query_rows = [(1, 1, 2, 8), (1, 2, 2, 8), (1, 3, 3, 0), (1, 4, 4, 0)]
    assert_same_rows(
        result_df, [*first_query_rows, (2, 1, 1, 8), (2, 2, 3, 0), (2, 3, 4, 0)]
    )


def test_empty_input_or_only_self_match_returns_no_rows(table):
    empty_df = table(VECTORS_SCHEMA, [])
    single_row_df = table(VECTORS_SCHEMA, [(1, [1])])
    for queries_df, items_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, items_df, 3).collect() == []
