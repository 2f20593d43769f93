"""Document vectorization and min/max statistics for stored embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, array_size, col

from tablewright.functions.arrays import argmax, remove_nan
from tablewright.functions.words import UNICODE_LETTERS, words
from tablewright.ml.text import fit_scaled_word_vectors
from tablewright.runtime.workspace import materialize
from tablewright.sources.tables import load_repartitioned, load_table


def document_word_vectors(
    spark: SparkSession, data_dir: str, *, size: int = 3
) -> DataFrame:
    """Embed each document as the mean of its learned word vectors, scaling each dimension (`v0`, ...) to [0, 1]."""
    documents = load_repartitioned(spark, data_dir, "documents").filter(
        col("text").isNotNull()
    )
    tokenized = materialize(
        documents.select("doc_id", words("text", UNICODE_LETTERS).alias("words")),
        "words",
    )
    with_counts = tokenized.withColumn("word_count", F.size("words"))
    return fit_scaled_word_vectors(tokenized, "doc_id", size).as_columns(
        with_counts, keep=["doc_id", "word_count"]
    )


def vector_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and argmax of each embedding, ignoring null and NaN elements."""
    vector = col("embedding").cast("array<double>")
    return load_table(spark, data_dir, "embeddings").select(
        "vec_id",
        array_size(vector).alias("element_count"),
        array_min(remove_nan(vector)).alias("min_value"),
        array_max(remove_nan(vector)).alias("max_value"),
        argmax(vector).alias("max_index"),
    )
