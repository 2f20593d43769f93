import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tablewright.llm.jobs import BYTE_TOKENIZER, token_counts
from tablewright.llm.lengths import (
    compute_truncation_stats,
    length_histogram,
    compute_length_quantiles,
)
from tablewright.llm.tokens import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, load_document_texts, prose
from tests.support import assert_same_rows, data_dir


def reference_token_lengths(texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def reference_length_limits(lengths):
    for limit in range(max(lengths) + 1):
        truncated_docs = sum(n > limit for n in lengths)
        kept_tokens = sum(min(n, limit) for n in lengths)
        coverage = 1 - truncated_docs / len(lengths)
        yield limit, lengths.count(limit), truncated_docs, coverage, kept_tokens, sum(
            lengths
        ) - kept_tokens, len(lengths), sum(lengths)


def test_token_counts_match_reference_on_sample_data(spark):
    assert_same_rows(
        token_counts(spark, data_dir("sf0.001")),
        reference_length_limits(
            reference_token_lengths(load_document_texts().values())
        ),
    )


def test_handles_edge_case_duplicate_and_long_texts(table):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "one",
        prose(0, 1500),
        prose(0, 9000),
        prose(1, 9000),
    ]
    docs = table("text string", texts).withColumn("length", lit(-1)).coalesce(2)
    histogram = length_histogram(docs, read_tokenizer(BYTE_TOKENIZER))
    lengths = reference_token_lengths(texts)
    assert_same_rows(
        compute_truncation_stats(histogram), reference_length_limits(lengths)
    )
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.51, 0.99, 1.0]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    assert_same_rows(
        compute_length_quantiles(histogram, probabilities),
        zip(probabilities, quantiles, strict=True),
    )


def test_empty_input_returns_no_rows(table):
    histogram = length_histogram(
        table("text string", []), read_tokenizer(BYTE_TOKENIZER)
    )
    assert (
        compute_truncation_stats(histogram).collect()
        == compute_length_quantiles(histogram, [0.5]).collect()
        == []
    )
