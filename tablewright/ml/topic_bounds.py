"""Log-likelihood bounds for topic models, with multiple models sharing each pass over the corpus.

Results match Spark's online `LDA` with the same seed. Spark infers topics one document at a time and, for the bound,
re-exponentiates the full topic-word matrix for each one. Here the cost of a document depends only on its own words.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    monotonically_increasing_id,
    spark_partition_id,
    unwrap_udt,
)

from tablewright.ml.batches import matrix_to_lists, lists_to_matrix
from tablewright.ml.dirichlet import (
    kl_divergence,
    exp_digamma,
    dirichlet_expectation,
    newton_step,
    sample_initial_parameters,
)

LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
_TOLERANCE = 1e-3
_EPSILON = 1e-100
# The default seed of `LocalLDAModel`, which it uses to score documents regardless of the training seed.
_SCORING_SEED = 1_421_925_485
# Per-task memory limits: model weights per pass, words per batch, and word-topic pairs per inference step.
_WEIGHTS_PER_PASS = 4_000_000
_WORDS_PER_BATCH = 500_000
_PAIRS_AT_ONCE = 100_000


class TopicWeights(NamedTuple):
    """Topic model parameters: the topic-word matrix (`topics`) and the document-topic `prior`."""

    topics: np.ndarray
    prior: np.ndarray


class _DocumentBatch:
    """Deduplicated documents with their sample counts (`times`). `owners` maps `words` and `counts` to documents."""

    def __init__(self, batch: pa.Table):
        self.ids, first_indices, self.times = np.unique(
            batch["id"].to_numpy(), return_index=True, return_counts=True
        )
        words, counts = (
            batch[name].take(first_indices).combine_chunks()
            for name in ("words", "counts")
        )
        self.partition = batch["partition"][0].as_py()
        self.lengths = words.value_lengths().to_numpy()
        self.words = words.flatten().to_numpy().astype(np.intp)
        self.counts = counts.flatten().to_numpy()
        self.owners = np.repeat(np.arange(len(first_indices)), self.lengths)


def log_likelihoods(rows: DataFrame, models: Sequence[TopicWeights]) -> list[float]:
    """Return each model's lower bound on the log-likelihood of the sparse word counts in `features`."""
    doc_bounds = _total(_extract_word_counts(rows), models, _compute_document_bounds)[
        :, 0
    ]
    topic_divergences = [
        kl_divergence(topics, np.full(topics.shape[1], 1 / len(topics)))
        for topics, _ in models
    ]
    return (doc_bounds - topic_divergences).tolist()


def sweep_likelihoods(
    rows: DataFrame, vocabulary: int, ks: Sequence[int], iterations: int, seed: int
) -> list[float]:
    """Fit a model for each topic count in `ks`, using corpus-sized batches, and return their `log_likelihoods`."""
    models_per_pass = max(1, _WEIGHTS_PER_PASS // (vocabulary * max(ks, default=1)))
    k_groups = (
        ks[start : start + models_per_pass]
        for start in range(0, len(ks), models_per_pass)
    )
    return [
        bound
        for k_group in k_groups
        for bound in log_likelihoods(
            rows, _fit(rows, vocabulary, k_group, iterations, seed)
        )
    ]


def _fit(
    rows: DataFrame, vocabulary: int, ks: Sequence[int], iterations: int, seed: int
) -> list[TopicWeights]:
    """Fit the models with online variational Bayes (Hoffman, Blei and Bach), also learning the document-topic prior."""
    rng = rows.sparkSession._jvm.java.util.Random(seed)
    seeds = deque(rng.nextLong() for _ in range(1 + 2 * iterations))
    initial_topics = sample_initial_parameters(
        [seeds.popleft()], max(ks) * vocabulary
    ).reshape(-1, vocabulary)
    models = [TopicWeights(initial_topics[:k], np.full(k, 1 / k)) for k in ks]
    texts = _extract_word_counts(rows)
    steps = 0
    for _ in range(iterations):
        batch_df = texts.sample(True, 1.0, seeds.popleft())
        sums = _total(batch_df, models, partial(_compute_sufficient_stats, seeds[0]))
        if sums is not None:
            seeds.popleft()
            steps += 1
            update = partial(
                _update_topic_weights, (LEARNING_OFFSET + steps) ** -_LEARNING_DECAY
            )
            models = list(map(update, models, np.split(sums, np.cumsum(ks)[:-1])))
    return models


def _update_topic_weights(
    rate: float, model: TopicWeights, sums: np.ndarray
) -> TopicWeights:
    counts = sums[:, :-2]
    log_proportions = sums[:, -2]
    num_docs = sums[0, -1]
    if not num_docs:
        return model
    topics = (1 - rate) * model.topics + rate * (counts + 1 / len(counts))
    prior = model.prior + rate * newton_step(model.prior, log_proportions / num_docs)
    return TopicWeights(topics, prior if (prior > 0).all() else model.prior)


def _extract_word_counts(rows: DataFrame) -> DataFrame:
    vector = unwrap_udt("features")
    id_cols = monotonically_increasing_id().alias("id"), spark_partition_id().alias(
        "partition"
    )
    return rows.select(
        *id_cols, vector["indices"].alias("words"), vector["values"].alias("counts")
    )


def _total(
    texts: DataFrame, models: Sequence[TopicWeights], batch_fn: Callable
) -> np.ndarray | None:
    """Apply `batch_fn` to each document batch with all models and sum the matrices. Return None for empty input."""
    weights = [
        (np.exp(dirichlet_expectation(topics)), prior) for topics, prior in models
    ]
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch_fn(doc_batch, broadcast_weights.value)
            for doc_batch in _combine_batches(batches)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"line": np.arange(len(total)), "sums": matrix_to_lists(total)}
            )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = lists_to_matrix(partials["sums"].combine_chunks())
        # Sort first so that floating-point rounding does not depend on the order in which partial sums arrive.
        return pa.table(
            {
                "line": partials["line"][:1],
                "sums": matrix_to_lists(np.sort(sums, axis=0).sum(axis=0)[None]),
            }
        )

    schema = "line bigint, sums array<double>"
    try:
        merged = (
            texts.mapInArrow(sum_partition, schema)
            .groupBy("line")
            .applyInArrow(merge_partial_sums, schema)
            .toArrow()
        )
    finally:
        broadcast_weights.destroy()
    return (
        lists_to_matrix(merged.sort_by("line")["sums"].combine_chunks())
        if len(merged)
        else None
    )


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_DocumentBatch]:
    """Combine Arrow batches so that the few slowly converging documents can be processed together."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(len(buffered["words"].flatten()) + len(buffered) for buffered in buffer)
            >= _WORDS_PER_BATCH
        ):
            yield _DocumentBatch(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _DocumentBatch(pa.Table.from_batches(buffer))


def _compute_sufficient_stats(
    seed: int, texts: _DocumentBatch, models: Sequence[tuple]
) -> np.ndarray:
    """Return one row per model and topic: expected word counts, summed log topic proportion, and document count."""
    initial_posteriors = sample_initial_parameters(
        [seed + texts.partition], max(len(prior) for _, prior in models)
    )
    doc_weights = texts.times * (texts.lengths > 0)
    stats = []
    for topics, prior in models:
        posteriors = _infer_posteriors(
            texts,
            topics,
            prior,
            np.repeat(initial_posteriors[:, : len(prior)], len(doc_weights), axis=0),
        )
        log_proportions = np.ascontiguousarray(dirichlet_expectation(posteriors).T)
        proportions = np.exp(log_proportions)
        ratios = (
            doc_weights[texts.owners]
            * texts.counts
            / (_compute_word_likelihoods(texts, topics, proportions) + _EPSILON)
        )
        counts = [
            np.bincount(texts.words, proportion[texts.owners] * ratios, topics.shape[1])
            for proportion in proportions
        ]
        stats.append(
            np.column_stack(
                [
                    topics * counts,
                    log_proportions @ doc_weights,
                    np.full(len(prior), doc_weights.sum()),
                ]
            )
        )
    return np.vstack(stats)


def _compute_document_bounds(
    texts: _DocumentBatch, models: Sequence[tuple]
) -> np.ndarray:
    initial_posteriors = sample_initial_parameters(
        (_SCORING_SEED + texts.ids).tolist(), max(len(prior) for _, prior in models)
    )
    bounds = []
    for topics, prior in models:
        posteriors = _infer_posteriors(
            texts, topics, prior, initial_posteriors[:, : len(prior)].copy()
        )
        word_bounds = texts.counts * np.log(
            _compute_word_likelihoods(
                texts, topics, np.exp(dirichlet_expectation(posteriors)).T
            )
        )
        bounds.append(
            [word_bounds.sum() - kl_divergence(posteriors[texts.lengths > 0], prior)]
        )
    return np.array(bounds)


def _compute_word_likelihoods(
    texts: _DocumentBatch, topics: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    return sum(
        proportion[texts.owners] * topic[texts.words]
        for proportion, topic in zip(proportions, topics, strict=True)
    )


def _infer_posteriors(
    texts: _DocumentBatch, topics: np.ndarray, prior: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    """Update the document-topic `posteriors` in place until each one converges.

    Documents of similar length are padded and updated together. Unconverged documents are regrouped after each round.
    """
    word_topics = np.ascontiguousarray(topics.T)
    offsets = np.cumsum(texts.lengths) - texts.lengths
    longest_first = np.argsort(-texts.lengths, kind="stable")
    unconverged = texts.lengths > 0
    while len(pending := longest_first[unconverged[longest_first]]):
        while len(pending):
            positions = np.arange(texts.lengths[pending[0]])
            chunk, pending = np.split(
                pending, [math.ceil(_PAIRS_AT_ONCE / (len(positions) * len(prior)))]
            )
            is_word = positions < texts.lengths[chunk, None]
            flat_indices = offsets[chunk, None] + positions * is_word
            weights = word_topics.take(texts.words[flat_indices], axis=0)
            counts = texts.counts[flat_indices] * is_word
            posteriors[chunk], unconverged[chunk] = _update_posteriors(
                weights, counts, prior, posteriors[chunk]
            )
    return posteriors


def _update_posteriors(
    weights: np.ndarray, counts: np.ndarray, prior: np.ndarray, posteriors: np.ndarray
) -> tuple:
    """Update the posteriors until at least a third converge. Return them with a mask of the unconverged ones."""
    unconverged = np.ones(len(counts), bool)
    mean_weights = np.full(len(prior), 1 / len(prior))
    while 3 * np.count_nonzero(unconverged) > 2 * len(counts):
        proportions = exp_digamma(posteriors)
        ratios = counts / ((weights @ proportions[:, :, None])[:, :, 0] + _EPSILON)
        updated = proportions * (ratios[:, None] @ weights)[:, 0] + prior
        converged_indices = np.flatnonzero(~unconverged)
        updated[converged_indices] = posteriors[converged_indices]
        posteriors, unconverged = (
            updated,
            abs(updated - posteriors) @ mean_weights > _TOLERANCE,
        )
    return posteriors, unconverged
