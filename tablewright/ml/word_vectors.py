"""Document embeddings computed by averaging word2vec vectors.

MLlib's `Word2Vec` trains each partition independently and averages the results, but collects the full vocabulary in
one process to do so. Here each task holds only the words in its own shard, and the vocabulary stays distributed.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    rint,
    xxhash64,
)

from tablewright.functions.names import column
from tablewright.ml.batches import matrix_to_lists, lists_to_matrix
from tablewright.ml.stages import ConstantVector, TableStage, param
from tablewright.ml.terms import count_term_occurrences
from tablewright.runtime.bounds import require_model_fits
from tablewright.runtime.workspace import materialize, new_scratch_path

MEAN_VECTOR = "mean_vector"
SEED = 1
TOKENS_PER_SHARD = 1_000_000
# Size limit for broadcasting the vectors of the most frequent words. The rest use a regular join.
COMMON_BYTES = 16 * 2**20
_WINDOW_SIZE = 5
_NEGATIVE_SAMPLES = 5
_LEARNING_RATE = 0.025
_WARM_START_EPOCHS = 4
_BYTES_PER_TOKEN = 50
_BYTES_PER_WORD = 64
_BYTES_PER_COORDINATE = 8
# Multiples of a small power of two sum exactly, so results do not depend on summation order.
_FIXED_POINT_SCALE = 2.0**20


class MeanWordVector(TableStage):
    """Averages the stored vectors for an array of words. Out-of-vocabulary words and empty arrays map to zero."""

    size = param("size", "the number of coordinates")
    rareUpTo = param(
        "rareUpTo", "words with more uses than this are few enough to broadcast"
    )

    def getVectors(self) -> DataFrame:
        """Return each `word` and its `vector`, in the same format as `Word2VecModel.getVectors`."""
        return self.read_table(SparkSession.active()).select(
            "word", array_to_vector(col("vector")).alias("vector")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        words = column(self.getInputCol())
        size = self.getOrDefault("size")
        vocab_df = self.read_table(dataset.sparkSession)
        is_rare = col("uses") <= self.getOrDefault("rareUpTo")
        frequent_df = broadcast(vocab_df.filter(~is_rare))
        hash_cols = {f"_digest_{i}": xxhash64(lit(i), words) for i in range(2)}
        hashed_df = dataset.withColumns(hash_cols)
        tokens_df = hashed_df.select(*hash_cols, explode(words).alias("word"))
        rare_df = tokens_df.join(frequent_df, "word", "left_anti").join(
            vocab_df.filter(is_rare), "word", "left"
        )
        mean = array(*(avg(coalesce(col("vector")[i], lit(0.0))) for i in range(size)))
        means_df = (
            tokens_df.join(frequent_df, "word")
            .unionByName(rare_df)
            .groupBy(*hash_cols)
            .agg(mean.alias("_mean"))
        )
        vector = array_to_vector(coalesce("_mean", array_repeat(lit(0.0), size))).alias(
            self.getOutputCol()
        )
        return hashed_df.join(means_df, list(hash_cols), "left").select(
            *map(column, dataset.columns), vector
        )


def fit_word_vectors(texts: DataFrame, key: str, size: int) -> list[Transformer]:
    """Train word2vec with no minimum word count and return stages that add the `mean_vector` of `words`.

    The vocabulary can be any size. Raises if a single shard and its vocabulary do not fit in one task.
    """
    (num_tokens,) = texts.agg(F.sum(array_size("words"))).first()
    if not num_tokens:
        return [
            ConstantVector(inputCol="words", outputCol=MEAN_VECTOR, values=[0.0] * size)
        ]
    num_shards = math.ceil(num_tokens / TOKENS_PER_SHARD)
    sharded_df = (
        texts.filter(array_size("words") > 0)
        .select("words", xxhash64(column(key), "words").alias("place"))
        .withColumn("shard", pmod("place", lit(num_shards)))
    )
    max_broadcast_words = COMMON_BYTES // (
        _BYTES_PER_WORD + _BYTES_PER_COORDINATE * size
    )
    initial_vectors = _train_initial_vectors(
        sharded_df.filter("shard = 0"), size, max_broadcast_words // 2
    )
    weighted_means = (
        F.sum(col("uses") * col("vector")[i]) / F.sum("uses") for i in range(size)
    )
    vector = array(
        *(
            rint(mean * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE
            for mean in weighted_means
        )
    )
    shard_vectors_df = _train_shards(
        sharded_df.repartition(num_shards, "shard"), size, initial_vectors
    )
    path = new_scratch_path(texts.sparkSession, "word-vectors")
    shard_vectors_df.groupBy("word").agg(
        F.sum("uses").alias("uses"), vector.alias("vector")
    ).write.parquet(path)
    cutoff_frequency = _get_cutoff_frequency(
        texts.sparkSession.read.parquet(path), max_broadcast_words
    )
    return [
        MeanWordVector(
            inputCol="words",
            outputCol=MEAN_VECTOR,
            table=path,
            size=size,
            rareUpTo=cutoff_frequency,
        )
    ]


def _train_initial_vectors(shard: DataFrame, size: int, top_n: int) -> pa.Table:
    """Pretrain on one shard and return the most frequent words' vectors, a warm start that keeps all shards aligned."""
    shard = materialize(shard, "words")
    vocab_size, num_tokens = (
        count_term_occurrences(shard).agg(count("*"), F.sum("uses")).first()
    )
    task_bytes = (num_tokens or 0) * _BYTES_PER_TOKEN + vocab_size * (
        _BYTES_PER_WORD + 4 * _BYTES_PER_COORDINATE * size
    )
    require_model_fits(
        shard.sparkSession,
        task_bytes,
        f"word2vec over a shard of {vocab_size:,} distinct words",
    )
    return (
        _train_shards(shard, size, None, _WARM_START_EPOCHS)
        .orderBy(desc("uses"), "word")
        .limit(top_n)
        .toArrow()
    )


def _train_shards(
    sharded_df: DataFrame, size: int, start: pa.Table | None, epochs: int = 1
) -> DataFrame:
    """Train each shard independently, returning the count (`uses`), `vector` and `context` vector of each `word`."""

    def train_shard(shard: pa.Table) -> pa.Table:
        texts = shard.sort_by("place")["words"].combine_chunks()
        tokens = texts.flatten().dictionary_encode()
        words = tokens.dictionary
        ids = tokens.indices.to_numpy().astype(np.intp)
        rng = np.random.default_rng([SEED, shard["shard"][0].as_py()])
        vectors = (rng.random((size, len(words)), np.float32) - 0.5) / size
        weights = {"vector": vectors, "context": np.zeros_like(vectors)}
        if start:
            word_indices = pc.index_in(start["word"], words)
            for name, matrix in weights.items():
                pretrained = (
                    start[name].filter(word_indices.is_valid()).combine_chunks()
                )
                matrix[:, word_indices.drop_null().to_numpy()] = lists_to_matrix(
                    pretrained, size
                ).T
        for _ in range(epochs):
            _train_skip_gram_epoch(
                ids, pc.list_parent_indices(texts).to_numpy(), *weights.values(), rng
            )
        rounded = {
            name: np.rint(matrix.T * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE
            for name, matrix in weights.items()
        }
        return pa.table(
            {"word": words, "uses": np.bincount(ids)}
            | {name: matrix_to_lists(rounded[name]) for name in weights}
        )

    schema = "word string, uses bigint, vector array<float>, context array<float>"
    shard_vectors_df = sharded_df.groupBy("shard").applyInArrow(train_shard, schema)
    return shard_vectors_df.withColumn("vector", col("vector").cast("array<double>"))


def _train_skip_gram_epoch(
    ids: np.ndarray,
    doc_ids: np.ndarray,
    word_vectors: np.ndarray,
    context_vectors: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Run one epoch of skip-gram with negative sampling over the word `ids`. Both matrices have one column per word."""
    unigram_table = np.repeat(
        np.arange(word_vectors.shape[1]), np.rint(np.bincount(ids) ** 0.75).astype(int)
    )
    offsets = np.r_[-_WINDOW_SIZE:0, 1 : _WINDOW_SIZE + 1][:, None]
    labels = np.repeat(np.float32([1, -1]), [len(offsets), _NEGATIVE_SAMPLES])[:, None]
    pairs_per_word = np.zeros(word_vectors.shape[1], np.float32)

    def apply_gradients(
        matrix: np.ndarray,
        word_ids: np.ndarray,
        grads: np.ndarray,
        pair_counts: np.ndarray,
        lr: float,
    ) -> None:
        # Reduce the learning rate for words that appear in many pairs in a batch, to avoid overshooting.
        np.add.at(pairs_per_word, word_ids, pair_counts)
        step_sizes = lr / (1 + lr * pairs_per_word[word_ids])
        pairs_per_word[word_ids] = 0
        for row, grad in zip(matrix, grads, strict=True):
            np.add.at(row, word_ids, step_sizes * grad.ravel())

    batch_size = min(max(len(ids) // 1_000, 32), 1_024)
    for batch_start in range(0, len(ids), batch_size):
        pos = np.arange(batch_start, min(batch_start + batch_size, len(ids)))
        context_pos = np.clip(pos + offsets, 0, len(ids) - 1)
        window_sizes = rng.integers(1, _WINDOW_SIZE + 1, len(pos))
        is_pair = (
            (context_pos == pos + offsets)
            & (doc_ids[context_pos] == doc_ids[pos])
            & (abs(offsets) <= window_sizes)
        )
        target_ids = np.vstack(
            [ids[context_pos], rng.choice(unigram_table, (_NEGATIVE_SAMPLES, len(pos)))]
        )
        pair_counts = np.vstack(
            [is_pair, *[is_pair.sum(axis=0)] * _NEGATIVE_SAMPLES], dtype=np.float32
        )
        center_vectors = word_vectors.take(ids[pos], axis=1)
        target_vectors = context_vectors.take(target_ids, axis=1)
        errors = (
            pair_counts
            * (
                labels
                - np.tanh(np.einsum("cw,cow->ow", center_vectors, target_vectors) / 2)
            )
            / 2
        )
        lr = _LEARNING_RATE * (1 - batch_start / len(ids))
        apply_gradients(
            word_vectors,
            ids[pos],
            np.einsum("ow,cow->cw", errors, target_vectors),
            pair_counts.sum(axis=0),
            lr,
        )
        apply_gradients(
            context_vectors,
            target_ids.ravel(),
            errors * center_vectors[:, None],
            pair_counts.ravel(),
            lr,
        )


def _get_cutoff_frequency(vocabulary: DataFrame, top_n: int) -> int:
    """Return the frequency of the most frequent word outside the `top_n`, or 0 if there is none."""
    for frequency, num_words in (
        vocabulary.groupBy("uses").count().orderBy(desc("uses")).take(top_n + 1)
    ):
        top_n -= num_words
        if top_n < 0:
            return frequency
    return 0
