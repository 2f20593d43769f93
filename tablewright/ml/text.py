"""Text vectorization with hashed counts, TF-IDF and word vectors, and a comparison of them across classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import IDF, HashingTF, MinMaxScaler, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.functions.names import column
from tablewright.functions.words import ASCII_LETTERS, english_stop_words
from tablewright.ml.categories import Classes
from tablewright.ml.metrics import Metric, Objective
from tablewright.ml.preparation import Preparation
from tablewright.ml.stages import ConstantVector, WordTokenizer
from tablewright.ml.supervised import train_classifiers
from tablewright.ml.tasks import DEFAULT_SPLIT, Split, Task, build_labelled_task
from tablewright.ml.word_vectors import MEAN_VECTOR, fit_word_vectors
from tablewright.operators.joins import append
from tablewright.runtime.concurrency import run_concurrently
from tablewright.runtime.workspace import materialize

NUM_HASH_BUCKETS = 20


def build_word_tokenizer(
    text_col: str,
    alphabet: str = ASCII_LETTERS,
    stop_words: Sequence[str] | None = None,
) -> Transformer:
    """Build a stage that tokenizes `text_col` into `words`, removing English stop words by default."""
    resolved_stop_words = english_stop_words() if stop_words is None else stop_words
    return WordTokenizer(
        inputCol=text_col,
        outputCol="words",
        alphabet=alphabet,
        stopWords=list(resolved_stop_words),
    )


def build_text_encoder(tokenizer: Transformer, classes: Classes) -> PipelineModel:
    """Combine tokenization, stop-word removal and label indexing into a fitted pipeline that can be saved and reused."""
    return PipelineModel([tokenizer, classes.indexer()])


def build_text_task(
    df: DataFrame,
    key: str,
    tokenizer: Transformer,
    classes: Classes,
    split: Split = DEFAULT_SPLIT,
) -> Task:
    """Build a task that predicts `classes` from `words`. Documents are materialized so they are tokenized only once."""
    encoded_df = build_text_encoder(tokenizer, classes).transform(df)
    materialized_df = materialize(
        encoded_df.select(column(key), column(classes.target), "label", "words"),
        "words",
    )
    return build_labelled_task(materialized_df, key, classes, split)


def hashed_counts(num_buckets: int = NUM_HASH_BUCKETS) -> Preparation:
    """Build preprocessing that hashes `words` into term frequency vectors. No fitting is required."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_buckets
    )
    return Preparation((hashing_tf,), _numbered_names("bucket_", num_buckets))


def fit_tfidf(docs_df: DataFrame, num_buckets: int = NUM_HASH_BUCKETS) -> Preparation:
    """Fit TF-IDF, weighting hashed `counts` by ln((N + 1) / (D + 1)), where a bucket occurs in D of N documents."""
    hashing_tf = _build_hashing_tf(num_buckets)
    return Preparation(
        (hashing_tf, _fit_idf(hashing_tf.transform(docs_df), num_buckets)),
        _numbered_names("bucket_", num_buckets),
    )


def fit_scaled_word_vectors(docs_df: DataFrame, key: str, size: int) -> Preparation:
    """Fit mean word vectors for `words`, min-max scaled to [0, 1] over `docs_df`. Constant dimensions map to 0.5."""
    stages = fit_word_vectors(docs_df, key, size)
    return Preparation(
        (*stages, _fit_scaler(PipelineModel(stages).transform(docs_df), size)),
        _numbered_names("v", size),
    )


def build_word_vector_task(task: Task, size: int) -> tuple[Task, Preparation]:
    """Return the vectorized task and its scaler. Use instead of `fit_scaled_word_vectors` when scoring all rows.

    The vectors are materialized, so the word lookup and the broadcast of frequent words happen only once. Models
    for the returned task are trained on all rows that are not held out.
    """
    encoder = PipelineModel(fit_word_vectors(task.training, task.key, size))
    vectors_df = materialize(encoder.transform(task.rows).drop("words"), "text-vectors")
    vector_task = replace(
        task, rows=vectors_df, training=vectors_df.filter("NOT held_out")
    )
    return vector_task, Preparation(
        (_fit_scaler(vector_task.training, size),), _numbered_names("v", size)
    )


def compare_representations(
    task: Task,
    vector_size: int,
    objective: Objective,
    metric_fns: Mapping[str, Metric],
    model_names: Sequence[str] = (),
) -> DataFrame:
    """Return held-out metrics for each text `representation` and each standard classifier named (default: all).

    The training documents are vectorized once and materialized for fitting the IDF weights, scalers and models.
    """
    # Filter first: Spark cannot push a later filter down into the word vector lookup, so it would process unscored rows.
    task = replace(task, rows=task.rows.filter("held_out"))
    counts_task = _vectorize_task(task, [_build_hashing_tf(NUM_HASH_BUCKETS)], "counts")

    def evaluate_representation(name: str) -> DataFrame:
        if name == "word_vectors":
            vector_task = _vectorize_task(
                task,
                fit_word_vectors(task.training, task.key, vector_size),
                MEAN_VECTOR,
            )
            final_stage = _fit_scaler(vector_task.training, vector_size)
            feature_names = _numbered_names("v", vector_size)
        else:
            passthrough = SQLTransformer(
                statement="SELECT *, counts AS features FROM __THIS__"
            )
            final_stage = (
                _fit_idf(counts_task.training, NUM_HASH_BUCKETS)
                if name == "tfidf"
                else passthrough
            )
            vector_task = counts_task
            feature_names = _numbered_names("bucket_", NUM_HASH_BUCKETS)
        trained_models = train_classifiers(
            vector_task,
            Preparation((final_stage,), feature_names),
            model_names,
            objective,
        )
        return trained_models.held_out_scores(**metric_fns).select(
            lit(name).alias("representation"), "*"
        )

    return append(
        *run_concurrently(
            task.rows.sparkSession,
            evaluate_representation,
            ["word_vectors", "hashed_counts", "tfidf"],
        )
    )


def _vectorize_task(task: Task, stages: list[Transformer], vector_col: str) -> Task:
    encoder = PipelineModel(stages)
    output_cols = [column(task.key), "label", "held_out", "fold", vector_col]
    training_df = materialize(
        encoder.transform(task.training).select(*output_cols), "text-vectors"
    )
    return replace(
        task,
        rows=encoder.transform(task.rows).select(*output_cols),
        training=training_df,
    )


def _build_hashing_tf(num_buckets: int) -> Transformer:
    return HashingTF(inputCol="words", outputCol="counts", numFeatures=num_buckets)


def _fit_idf(counts_df: DataFrame, num_buckets: int) -> Transformer:
    if counts_df.isEmpty():
        return ConstantVector(
            inputCol="counts", outputCol="features", values=[0.0] * num_buckets
        )
    return IDF(inputCol="counts", outputCol="features").fit(counts_df)


def _fit_scaler(vectors_df: DataFrame, size: int) -> Transformer:
    if vectors_df.isEmpty():
        return ConstantVector(
            inputCol=MEAN_VECTOR, outputCol="features", values=[0.5] * size
        )
    return MinMaxScaler(inputCol=MEAN_VECTOR, outputCol="features").fit(vectors_df)


def _numbered_names(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}{i}" for i in range(count))
