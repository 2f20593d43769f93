"""Pipeline that turns raw documents into packed training sequences.

The stages filter out toxic documents, drop near-duplicates, remove repeated passages, then tokenize and pack the
remaining text. Each stage is materialized as Parquet in the shared directory and read back by the next, so losing an
executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tablewright.llm.jobs import (
    SEQUENCE_TOKENS,
    chunk_with_checksums,
    train_toxicity_model,
)
from tablewright.llm.packing import pack_chunks
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.toxicity import drop_toxic
from tablewright.runtime.workspace import materialize
from tablewright.sources.tables import load_repartitioned


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `data_dir`. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id document per SimHash group. Duplicate rows form one group, as do all texts without words."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier in the corpus and recompute `n_chars`.

    Documents whose entire text is removed are dropped. Texts that were already null or empty are kept.
    """
    deduplicated_df = remove_repeats(docs, width=100)
    return deduplicated_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids` and position in a sequence. Null text is treated as empty."""
    return pack_chunks(chunk_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. An empty table produces an empty result."""
    docs = load_repartitioned(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
