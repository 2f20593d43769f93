import random
import re
from functools import reduce

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tablewright.llm.winnowing import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    add_fingerprints,
    format_fingerprint,
    jaccard_similarity,
    shared_positions,
    winnow,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import get_physical_plan


def reference_winnow(text, ngram_size, window_size, token_pattern):
    token_hashes = [
        xxh64_intdigest(token.encode(), 42)
        for token in re.findall(token_pattern, (text or "").lower(), re.ASCII)
    ]
    ngrams = (
        [
            token_hashes[pos : pos + ngram_size]
            for pos in range(max(1, len(token_hashes) - ngram_size + 1))
        ]
        if token_hashes
        else []
    )
    unsigned_hashes = [
        reduce(lambda acc, x: (acc << 1 | acc >> 63) % 2**64 ^ x, ngram, 0)
        for ngram in ngrams
    ]
    sort_keys = [
        ((hash_value + 2**63) % 2**64 - 2**63, -pos)
        for pos, hash_value in enumerate(unsigned_hashes)
    ]
    minima = {
        min(sort_keys[pos : pos + window_size])
        for pos in range(max(1, len(sort_keys) - window_size + 1))
        if sort_keys
    }
    return sorted((-neg_pos, hash_value) for hash_value, neg_pos in minima)


@pytest.mark.parametrize(
    "gram, window, tokens",
    [(4, 8, WORD_PATTERN), (1, 1, WORD_PATTERN), (5, 11, CHARACTER_PATTERN)],
)
def test_rolling_hashes_and_rightmost_minima_match_reference(
    table, gram, window, tokens
):
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 50,
        prose(0, 20_000),
        *(prose(1, num_words) for num_words in range(40)),
    ]
    docs_df = table("text string", texts).withColumn("fingerprint", lit("old"))
    actual = add_fingerprints(
        docs_df, gram=gram, window=window, tokens=tokens
    ).collect()
    expected = [reference_winnow(text, gram, window, tokens) for text in texts]
    assert [list(map(tuple, row.fingerprint)) for row in actual] == expected


def test_detects_eleven_word_overlaps_and_ignores_three_word_overlaps(table):
    rng, rows = random.Random(0), []
    for trial in range(200):
        overlap, offset = [
            f"shared{trial}x{i}" for i in range(11 if trial % 2 else 3)
        ], rng.randrange(30)
        words_a = [
            *(f"a{i}" for i in range(offset)),
            *overlap,
            *(f"b{i}" for i in range(20)),
        ]
        words_b = [
            *(f"c{i}" for i in range(rng.randrange(30))),
            *overlap,
            *(f"d{i}" for i in range(20)),
        ]
        rows.append((" ".join(words_a), " ".join(words_b), offset, len(overlap)))
    pairs_df = table("a string, b string, lead int, run int", rows).withColumns(
        {"a": winnow("a"), "b": winnow("b")}
    )
    for offset, overlap, positions in pairs_df.select(
        "lead", "run", shared_positions("a", "b")
    ).collect():
        assert bool(positions) == (overlap == 11) and all(
            offset <= pos <= offset + overlap - 4 for pos in positions
        )


def test_jaccard_similarity_and_fingerprint_formatting(table):
    a, b = prose(1, 600), prose(2, 600)
    rows = [
        (a, a.replace(" ", "\n ")),
        (a, b),
        (a, a[: len(a) // 2] + b[: len(b) // 2]),
        (None, ""),
        (a, None),
    ]
    pairs_df = table("a string, b string", rows).select(
        winnow("a").alias("a"), winnow("b").alias("b")
    )
    actual = pairs_df.select(
        jaccard_similarity("a", "b"), format_fingerprint("a") == format_fingerprint("b")
    ).collect()
    assert [row[0] for row in actual] == [1, 0, pytest.approx(1 / 3, abs=0.07), 1, 0]
    assert [row[1] for row in actual] == [True, False, False, True, False]


def test_fingerprinting_avoids_python_udfs_and_shuffles_and_handles_empty_input(
    spark, table
):
    plan = get_physical_plan(
        add_fingerprints(spark.range(9).select(col("id").cast("string").alias("text")))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert add_fingerprints(table("text string", [])).collect() == []
