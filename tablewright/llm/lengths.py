"""Corpus token statistics, all derived from a single exact histogram of document lengths.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram stays small at any scale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from tablewright.functions.names import constant
from tablewright.llm.tokens import token_count
from tablewright.runtime.workspace import materialize

# Lengths per block. Suffix sums are computed within each block, and once across the block totals.
_BLOCK_SIZE = 4096


def length_histogram(
    docs: DataFrame, tokenizer: str, *, text: str = "text"
) -> DataFrame:
    """Count documents by token length and return an eagerly materialized (length, documents) histogram.

    Null and empty texts have length 0. Duplicate rows are counted separately, and other columns are ignored. Empty
    input produces an empty histogram, and all statistics derived from it are empty too.
    """
    lengths = docs.select(token_count(text, tokenizer).alias("length"))
    return materialize(
        lengths.groupBy("length").agg(count("*").alias("documents")), "length-histogram"
    )


def compute_truncation_stats(histogram: DataFrame) -> DataFrame:
    """Compute truncation statistics for every `context_limit` from 0 to the maximum document length.

    `documents` counts documents of exactly that length, and `longer_documents` those that would be truncated.
    `kept_tokens` and `lost_tokens` sum to `total_tokens`. `fitting_share` is the fraction of `total_documents` that
    fit without truncation, so each limit is the q-quantile for q in (previous `fitting_share`, `fitting_share`].
    """
    sums = _add_suffix_sums(histogram)
    ranges = sums.select(
        "*", explode(sequence("shortest", "length", lit(_BLOCK_SIZE))).alias("section")
    )
    limits = sequence("section", least(col("section") + _BLOCK_SIZE - 1, "length"))
    limit = col("context_limit")
    total_docs = col("total_documents")
    docs_at_limit = when(limit == col("length"), col("documents")).otherwise(0)
    longer_docs = col("documents_from") - docs_at_limit
    lost_tokens = col("tokens_from") - limit * col("documents_from")
    return ranges.select("*", explode(limits).alias("context_limit")).select(
        limit,
        docs_at_limit.alias("documents"),
        longer_docs.alias("longer_documents"),
        ((total_docs - longer_docs) / total_docs).alias("fitting_share"),
        (col("total_tokens") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        total_docs,
        "total_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return nearest-rank quantiles as (share, length): the minimum length covering at least `share` of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares must be from 0 to 1")
    total_docs = col("total_documents")
    rank = greatest(ceil(col("share").cast("decimal(13,12)") * total_docs), lit(1))
    shorter_docs = total_docs - col("documents_from")
    df = _add_suffix_sums(histogram).select(
        "*", explode(constant(list(probabilities), "array<double>")).alias("share")
    )
    return df.filter(
        (shorter_docs < rank) & (rank <= shorter_docs + col("documents"))
    ).select("share", "length")


def _add_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add document and token counts at or above each length, grand totals, and the `shortest` limit each row covers."""

    def suffix_sum(value: Column | str, order_col: str, *partition_cols: str) -> Column:
        return F.sum(value).over(
            Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        )

    tokens = col("length") * col("documents")
    bucketed = histogram.select(
        "length", "documents", floor(col("length") / _BLOCK_SIZE).alias("block")
    )
    totals = (
        F.sum("documents").alias("documents"),
        F.sum(tokens).alias("tokens"),
        F.max("length").alias("top"),
    )
    blocks = bucketed.groupBy("block").agg(*totals)
    blocks = blocks.select(
        "block",
        (suffix_sum("documents", "block") - col("documents")).alias("documents_above"),
        (suffix_sum("tokens", "block") - col("tokens")).alias("tokens_above"),
        lag("top", 1, -1).over(Window.orderBy("block")).alias("length_below"),
        F.sum("documents").over(Window.partitionBy()).alias("total_documents"),
        F.sum("tokens").over(Window.partitionBy()).alias("total_tokens"),
    )
    prev_length = coalesce(
        lag("length").over(Window.partitionBy("block").orderBy("length")),
        "length_below",
    )
    return bucketed.join(blocks, "block").select(
        "length",
        "documents",
        (prev_length + 1).alias("shortest"),
        (col("documents_above") + suffix_sum("documents", "length", "block")).alias(
            "documents_from"
        ),
        (col("tokens_above") + suffix_sum(tokens, "length", "block")).alias(
            "tokens_from"
        ),
        "total_documents",
        "total_tokens",
    )
