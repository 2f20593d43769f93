"""Jobs that run the corpus operators on the standard tables and return compact, auditable results.

Each job returns sizes, positions and checksums instead of text and token ids. Call the operators directly to get those.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from tablewright.llm import bpe
from tablewright.llm.chat import rotate_perspectives
from tablewright.llm.columns import to_utf8
from tablewright.llm.lengths import compute_truncation_stats, length_histogram
from tablewright.llm.packing import chunk_documents, pack_chunks
from tablewright.llm.repeats import find_repeats
from tablewright.llm.search import quantize, top_inner_products
from tablewright.llm.sharding import assign_shards
from tablewright.llm.simhash import find_near_duplicate_groups
from tablewright.llm.tokens import count_token_ids, read_tokenizer
from tablewright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tablewright.sources.tables import load_repartitioned, load_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size.

    The shard key is a hash of the text, which randomizes document order and keeps exact duplicates adjacent.
    """
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(to_utf8("text")).cast("bigint") + 1).alias("size"),
        crc32(to_utf8("text")).alias("text_crc32"),
        xxhash64(to_utf8("text")).alias("text_hash"),
    )
    sharded = assign_shards(docs, shards, key="text_hash", size="size")
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = load_repartitioned(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, radius=radius
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(
    spark: SparkSession, data_dir: str, *, width: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the deduplicated text."""
    repeats = find_repeats(
        load_repartitioned(spark, data_dir, "documents").select("doc_id", "text"),
        width=width,
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length(to_utf8("kept"))).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(to_utf8("kept"), 256).alias("kept_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top `k` neighbors by inner product for each vector whose id is a multiple of `query_every`.

    Components are quantized in steps of 1/1024 so that the scores are exact.
    """
    vectors = load_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 1024)
    )
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return top_inner_products(queries, vectors, k).withColumnRenamed(
        "item_id", "vec_id"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token training sequences, returning one row per chunk with its checksum."""
    chunks = chunk_with_checksums(
        load_repartitioned(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels for 20% of the documents are held out for evaluation."""
    scored = score_toxicity(
        load_repartitioned(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant as the assistant, with masks for training."""
    return rotate_perspectives(load_table(spark, data_dir, "conversations"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = BYTE_TOKENIZER,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in the corpus, and the documents and tokens retained at each context limit."""
    docs = load_repartitioned(spark, data_dir, "documents")
    return compute_truncation_stats(
        length_histogram(docs, read_tokenizer(tokenizer, tokenizer_dir))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE, returning checksums of the token ids and decoded text."""
    round_trip = bpe.encode_and_decode(
        "text", read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    )
    docs = load_repartitioned(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    return docs.select(
        "doc_id",
        count_token_ids(col("coded.ids")).alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def chunk_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks for packing, each with its token `ids` and their CRC-32."""
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(
        docs, tokenizer, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the holdout set."""
    labels = load_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(load_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )
