"""Topic modeling with latent Dirichlet allocation (LDA)."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, lit, unwrap_udt

from tablewright.functions.arrays import argmax
from tablewright.functions.names import column
from tablewright.ml.pinning import pinned, choose_task_count
from tablewright.ml.stages import ConstantVector
from tablewright.ml.terms import count_term_occurrences
from tablewright.ml.topic_bounds import (
    LEARNING_OFFSET,
    TopicWeights,
    log_likelihoods,
    sweep_likelihoods,
)
from tablewright.runtime.bounds import require_model_fits
from tablewright.runtime.workspace import checkpoint
from tablewright.sources.tables import create_literal_table

SEED = 1
# Every node holds the vocabulary in memory, plus several term-topic matrices during training.
_BYTES_PER_TERM = 200
_BYTES_PER_WEIGHT = 32
# Topic inference takes dozens of passes over each document's words.
_WORK_PER_WORD = 10


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model with `k` topics. `model` is None if the corpus had no tokens."""

    k: int
    terms: Sequence[str]
    counter: CountVectorizerModel | None
    model: LDAModel | None

    def top_terms(self, spark: SparkSession, num_terms: int) -> DataFrame:
        """Return the top terms per `topic`, with the 1-based rank (`place`), `term` and probability (`weight`)."""
        rows = []
        if self.model is not None:
            matrix = self.model.topicsMatrix().toArray()
            for topic, weights in enumerate((matrix / matrix.sum(axis=0)).T):
                top_indices = np.argsort(-weights[: len(self.terms)], kind="stable")[
                    :num_terms
                ]
                rows += [
                    (topic, rank, self.terms[i], weights[i])
                    for rank, i in enumerate(top_indices, start=1)
                ]
        return create_literal_table(
            spark, rows, "topic int, place int, term string, weight double"
        )

    def assign(self, texts: DataFrame) -> DataFrame:
        """Add the topic distribution (`shares`) of `words` and the dominant `topic`. Ties go to the lowest index."""
        return assign_topics(self.pipeline(), texts).drop("known_words")

    def pipeline(self, *preprocessors: Transformer) -> PipelineModel:
        """Build a persistable pipeline for `assign_topics`: stages that produce `words`, the vectorizer and LDA."""
        if self.model is not None:
            return PipelineModel([*preprocessors, self.counter, self.model])
        zero_features = ConstantVector(
            inputCol="words", outputCol="features", values=[0.0]
        )
        uniform_topics = ConstantVector(
            inputCol="words",
            outputCol="topicDistribution",
            values=[1 / self.k] * self.k,
        )
        return PipelineModel([*preprocessors, zero_features, uniform_topics])


def get_topic_count(pipeline: PipelineModel) -> int:
    """Return the number of topics in a pipeline built by `TopicModel.pipeline`."""
    last_stage = pipeline.stages[-1]
    return (
        last_stage.getK()
        if isinstance(last_stage, LDAModel)
        else len(last_stage.getOrDefault("values"))
    )


def assign_topics(pipeline: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add `words`, the in-vocabulary count (`known_words`), the topic distribution (`shares`) and dominant `topic`."""
    term_counts = unwrap_udt("features")["values"]
    return (
        pipeline.transform(texts)
        .select(
            *map(column, dict.fromkeys([*texts.columns, "words"])),
            aggregate(term_counts, lit(0.0), lambda acc, count: acc + count)
            .cast("int")
            .alias("known_words"),
            vector_to_array(col("topicDistribution")).alias("shares"),
        )
        .withColumn("topic", argmax("shares"))
    )


@dataclass(frozen=True)
class Corpus:
    """Cached term count vectors, with the number of documents (`texts`), `tokens` and distinct terms (`vocabulary`)."""

    spark: SparkSession
    texts: int
    tokens: int = 0
    vocabulary: int = 0
    terms: Sequence[str] = ()
    counter: CountVectorizerModel | None = None
    rows: DataFrame | None = None

    def fit(self, k: int, iterations: int = 10) -> TopicModel:
        """Fit `k` topics with online variational Bayes, which samples a mini-batch of documents per iteration.

        With Spark's defaults (5% subsampling and a low learning rate), ten iterations barely move the model from its
        random initialization, so this uses corpus-sized batches and a high learning rate.
        """
        _check_model_memory(self.spark, self.vocabulary, k)
        lda = LDA(
            k=k,
            maxIter=iterations,
            seed=SEED,
            subsamplingRate=1.0,
            learningOffset=LEARNING_OFFSET,
        )
        return TopicModel(
            k, self.terms, self.counter, lda.fit(self.rows) if self.tokens else None
        )

    def bounds(self, *topic_models: TopicModel) -> DataFrame:
        """Return each model's number of `topics`, `log_likelihood` lower bound and `log_perplexity` upper bound."""
        weights = [
            TopicWeights(
                fitted.model.topicsMatrix().toArray().T,
                fitted.model.estimatedDocConcentration().toArray(),
            )
            for fitted in topic_models
            if fitted.model is not None
        ]
        scores = iter(log_likelihoods(self.rows, weights) if weights else ())
        return self._bounds_table(
            [
                (fitted.k, None if fitted.model is None else next(scores))
                for fitted in topic_models
            ]
        )

    def sweep(self, topic_counts: Sequence[int], iterations: int = 10) -> DataFrame:
        """Fit a model for each topic count and return their `bounds`. The fits share passes over the corpus."""
        _check_model_memory(self.spark, self.vocabulary, max(topic_counts, default=0))
        if not self.tokens:
            return self._bounds_table([(k, None) for k in topic_counts])
        likelihoods = sweep_likelihoods(
            self.rows, self.vocabulary, topic_counts, iterations, SEED
        )
        return self._bounds_table(list(zip(topic_counts, likelihoods, strict=True)))

    def _bounds_table(
        self, likelihoods: Sequence[tuple[int, float | None]]
    ) -> DataFrame:
        rows = [
            (k, bound, None if bound is None else -bound / self.tokens)
            for k, bound in likelihoods
        ]
        return create_literal_table(
            self.spark, rows, "topics int, log_likelihood double, log_perplexity double"
        )


@contextmanager
def corpus_of(texts: DataFrame, key: str) -> Iterator[Corpus]:
    """Yield the `words` of `texts` as a corpus of count vectors, cached until the context exits.

    Each distinct term gets its own feature index. Raises if the vocabulary is too large for a single node.
    """
    spark = texts.sparkSession
    term_counts_df = checkpoint(count_term_occurrences(texts))
    vocab_size, num_tokens = term_counts_df.agg(F.count("*"), F.sum("uses")).first()
    if not num_tokens:
        yield Corpus(spark, texts.count())
        return
    _check_model_memory(spark, vocab_size, topics=0)
    # Break ties by term. CountVectorizer orders ties arbitrarily, which makes even a seeded fit nondeterministic.
    terms = [row.term for row in term_counts_df.orderBy(desc("uses"), "term").collect()]
    vectorizer = CountVectorizerModel.from_vocabulary(terms, "words", "features")
    vectors_df = vectorizer.transform(texts).select(column(key), "features")
    with pinned(
        vectors_df,
        key,
        choose_task_count(spark, num_tokens, work=num_tokens * _WORK_PER_WORD),
    ) as cached_df:
        yield Corpus(
            spark,
            cached_df.count(),
            num_tokens,
            vocab_size,
            terms,
            vectorizer,
            cached_df,
        )


def _check_model_memory(spark: SparkSession, vocab_size: int, topics: int) -> None:
    model_bytes = vocab_size * (_BYTES_PER_TERM + _BYTES_PER_WEIGHT * topics)
    require_model_fits(
        spark, model_bytes, f"a topic model of {vocab_size:,} distinct words"
    )
