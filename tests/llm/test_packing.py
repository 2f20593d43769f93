import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from tablewright.llm.jobs import WORD_TOKENIZER, packed_documents
from tablewright.llm.packing import (
    assemble_sequences,
    chunk_documents,
    minimum_slack_patterns,
    pack_chunks,
)
from tablewright.llm.tokens import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, load_document_texts, prose
from tests.support import assert_same_rows, data_dir


def check_and_count_sequence_tokens(packed_pdf, capacity):
    """Assert that sequence IDs and offsets are contiguous, then return the token count of each sequence."""
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    assert (
        packed_pdf.groupby("sequence_id").length.cumsum() - packed_pdf.length
        == packed_pdf.offset
    ).all()
    token_counts = packed_pdf.groupby("sequence_id").length.sum()
    assert (
        list(token_counts.index) == list(range(len(token_counts)))
        and token_counts.max() <= capacity
    )
    return token_counts


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_every_pattern_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for pattern in minimum_slack_patterns(remaining, 20):
        longest, *others = sorted(remaining.elements(), reverse=True)
        sums = {
            longest + sum(subset)
            for size in range(len(others) + 1)
            for subset in combinations(others, size)
        }
        assert sum(pattern.pieces.elements()) == max(
            total for total in sums if total <= 20
        )
        remaining.subtract(
            {
                length: count * pattern.repeats
                for length, count in pattern.pieces.items()
            }
        )
    assert not any(remaining.values())


def test_packing_plan_stays_small_for_billions_of_chunks():
    counts = {length: 10**10 // (length + 100) for length in range(1, 513)}
    plan = list(minimum_slack_patterns(counts, 512))
    assert len(plan) < 4 * 512
    assert sum(pattern.repeats for pattern in plan) * 512 < 1.0001 * sum(
        length * n for length, n in counts.items()
    )


def test_packed_documents_match_reference_and_minimize_sequence_count(spark):
    packed_pdf = packed_documents(spark, data_dir("sf0.01")).toPandas()
    texts = load_document_texts("sf0.01")
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    expected = []
    for id_, encoded in zip(
        texts,
        tokenizer.encode_batch(list(texts.values()), add_special_tokens=False),
        strict=True,
    ):
        ids = np.array([*encoded.ids, 2], "<u4")
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (id_, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert_same_rows(
        packed_pdf[
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        ].values.tolist(),
        expected,
    )
    token_counts = check_and_count_sequence_tokens(packed_pdf, 4096)
    assert len(token_counts) == -(-token_counts.sum() // 4096)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).withColumn(
        "length", when(col("id") % 3 == 0, 5).otherwise(col("id") % 32 + 1)
    )
    packed_df = pack_chunks(chunks_df, 32, rows_per_cell=50)
    assert check_and_count_sequence_tokens(packed_df.toPandas(), 32).mean() > 31
    assert_same_rows(
        packed_df, pack_chunks(chunks_df.repartition(3), 32, rows_per_cell=50)
    )


def test_sequences_preserve_token_ids_of_edge_case_documents(table):
    tokenizer_json = read_tokenizer(WORD_TOKENIZER)
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, prose(0, 9000))]
    docs_df = (
        table("doc_id long, text string", rows)
        .withColumns({"ids": lit(1), "cut": lit(2)})
        .coalesce(2)
    )
    packed_df = pack_chunks(
        chunk_documents(docs_df, tokenizer_json, capacity=64, end_id=2), 64
    )
    assembled = assemble_sequences(packed_df, 64, pad_id=70_000).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    for chunk in packed_df.collect():
        assert (
            sequences[chunk.sequence_id][chunk.offset :][: chunk.length].tobytes()
            == chunk.ids
        )
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    actual_counts = Counter(np.stack(list(sequences.values())).ravel().tolist())
    del actual_counts[70_000]
    assert actual_counts == Counter(
        id_ for encoding in encodings for id_ in [*encoding.ids, 2]
    )


def test_pack_chunks_handles_invalid_lengths_and_empty_input(table):
    packed_df = pack_chunks(
        table(
            "length int, offset string, lot int",
            [(None, "x", 1), (0, "x", 1), (4, "x", 1)],
        ),
        4,
    )
    assert_same_rows(
        packed_df, [(None, 1, None, None), (0, 1, None, None), (4, 1, 0, 0)]
    )
    assert pack_chunks(table("length int", []), 4).collect() == []
    with pytest.raises(ValueError, match="longer than 4"):
        pack_chunks(table("length int", [9]), 4)
