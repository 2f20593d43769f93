"""Field parsing, tokenization, TF-IDF vectorization and CSV export for job postings."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_zip, col, posexplode, size

from tablewright.functions.arrays import get_delimited_field, pieces
from tablewright.functions.numbers import whole_number
from tablewright.functions.words import normalize, remove_stop_words, words
from tablewright.ml.terms import Vocabulary, term_counts
from tablewright.ml.text import NUM_HASH_BUCKETS, fit_tfidf
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.runtime.workspace import materialize, new_scratch_path
from tablewright.sources.delimited import read_csv, write_csv
from tablewright.sources.tables import load_repartitioned, load_table


def posting_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and tokenize each description, returning the text with and without English stop words."""
    return (
        _load_described_postings(spark, data_dir)
        .select("job_id", normalize("description").alias("normalized"))
        .withColumn("tokens", pieces("normalized", " "))
        .withColumn("kept", remove_stop_words("tokens"))
        .select(
            "job_id",
            "normalized",
            array_join("kept", " ").alias("filtered"),
            size("tokens").alias("token_count"),
            size("kept").alias("kept_count"),
        )
    )


def term_weights(
    spark: SparkSession, data_dir: str, *, report: Reporter = store_report
) -> DataFrame:
    """Compute term counts and TF-IDF weights per description, with no document frequency cutoffs."""
    tokenized = _load_described_postings(spark, data_dir).select(
        "job_id", words("description").alias("words")
    )
    counts = materialize(term_counts(tokenized, "job_id"), "term-counts")
    vocabulary = Vocabulary.fit(counts, tokenized.count())
    report("vocabulary", lambda: vocabulary.table)
    return vocabulary.weigh(counts)


def hashed_term_vectors(
    spark: SparkSession, data_dir: str, *, buckets: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Compute term counts and TF-IDF weights per description and hash bucket. Feature hashing needs no vocabulary."""
    tokenized = materialize(
        _load_described_postings(spark, data_dir).select(
            "job_id", words("description").alias("words")
        ),
        "words",
    )
    counts = vector_to_array(col("counts"))
    weights = vector_to_array(col("features"))
    bucket_values = arrays_zip(counts.alias("count"), weights.alias("tfidf"))
    return (
        fit_tfidf(tokenized, buckets)
        .transform(tokenized)
        .select(
            "job_id",
            size("words").alias("word_count"),
            posexplode(bucket_values).alias("bucket", "cell"),
        )
        .selectExpr(
            "job_id",
            "bucket",
            "word_count",
            "CAST(cell.count AS INT) AS bucket_count",
            "cell.tfidf",
        )
    )


def posting_places_and_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's location into country, region and city, and its salary range into numeric bounds."""
    return load_table(spark, data_dir, "job_postings").select(
        "job_id",
        get_delimited_field("job_location", ",", 0).alias("country"),
        get_delimited_field("job_location", ",", 1).alias("region"),
        get_delimited_field("job_location", ",", 2).alias("city"),
        whole_number(get_delimited_field("salary_range", "-", 0)).alias("salary_from"),
        whole_number(get_delimited_field("salary_range", "-", 1)).alias("salary_to"),
    )


def posting_csv_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all postings as CSV to `output_dir`, overwriting any previous export, and read back the text columns."""
    postings = load_table(spark, data_dir, "job_postings")
    export_path = write_csv(
        postings, output_dir or new_scratch_path(spark, "postings-csv")
    )
    return read_csv(spark, export_path).select(
        "job_id", "title", "description", "fraudulent"
    )


def _load_described_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "job_postings").filter(
        col("description").isNotNull()
    )
