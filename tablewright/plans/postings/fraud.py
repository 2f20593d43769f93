"""Fraud detection based on job posting descriptions.

The classes are imbalanced, so models are tuned for F1 on the rare fraud class and trained on all fraudulent
training rows plus a sample of the genuine ones. The test set is never undersampled.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from tablewright.ml import metrics
from tablewright.ml.categories import Classes
from tablewright.ml.storage import save_model
from tablewright.ml.supervised import (
    TrainedModels,
    positive_probability,
    train_classifiers,
)
from tablewright.ml.tasks import Task
from tablewright.ml.text import (
    compare_representations,
    hashed_counts,
    build_text_task,
    build_word_tokenizer,
)
from tablewright.operators.missing import profile_missing_values
from tablewright.operators.ordering import add_row_numbers
from tablewright.operators.sampling import sample_by_label
from tablewright.operators.summaries import value_counts
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.runtime.workspace import checkpoint
from tablewright.sources.tables import load_repartitioned, load_table

_CLASSES = Classes("fraudulent", ("0", "1"))
_GENUINE_FRACTION = 0.4
_SAMPLE_SEED = 10
_FRAUD_THRESHOLD = 0.5
_FOREST_MODEL = "random_forest"
_CONFUSION_METRICS = {
    "tp": metrics.confusion_count(actual=1, predicted=1),
    "fp": metrics.confusion_count(actual=0, predicted=1),
    "fn": metrics.confusion_count(actual=1, predicted=0),
    "tn": metrics.confusion_count(actual=0, predicted=0),
    "f1": metrics.positive_f1,
}


def posting_undersample(
    spark: SparkSession,
    data_dir: str,
    *,
    genuine_share: float = _GENUINE_FRACTION,
    seed: int = _SAMPLE_SEED,
    report: Reporter = store_report,
) -> DataFrame:
    """Return all fraudulent postings and a random sample of genuine ones, dropping rows with invalid labels."""
    postings = load_table(spark, data_dir, "job_postings").select(
        "job_id", "fraudulent", "title"
    )
    sampled = _undersample(postings, genuine_share, seed)
    report("labels_before", lambda: value_counts(postings, "fraudulent"))
    report("labels_after", lambda: value_counts(sampled, "fraudulent"))
    return sampled


def fraud_model_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    vector_size: int = 30,
    models: Sequence[str] = (),
    report: Reporter = store_report,
) -> DataFrame:
    """Compare test confusion counts and F1 of three text representations across `models` (default: all eight)."""
    postings = load_repartitioned(spark, data_dir, "job_postings")
    task = _build_task(postings.filter(_has_valid_label()))
    report("missing_values", lambda: profile_missing_values(postings))
    report("labels_raw", lambda: value_counts(postings, "fraudulent"))
    report("labels_valid", lambda: value_counts(task.rows, "fraudulent"))
    report("labels_undersampled", lambda: value_counts(task.training, "fraudulent"))
    return compare_representations(
        task, vector_size, metrics.MAXIMIZE_POSITIVE_F1, _CONFUSION_METRICS, models
    )


def fraud_review_queue(
    spark: SparkSession, data_dir: str, *, report: Reporter = store_report
) -> DataFrame:
    """Rank all postings that have a description by descending fraud probability for manual review.

    Postings with invalid labels are ranked too. They are excluded from training, so they are marked as held out.
    """
    trained = _train_forest(load_repartitioned(spark, data_dir, "job_postings"))
    report(
        "invalid_labels",
        lambda: value_counts(
            trained.task.rows.filter(~_has_valid_label()), "fraudulent"
        ),
    )
    report("held_out_f1", lambda: _compute_test_confusion_counts(trained))
    scored = trained.scored(_FOREST_MODEL)
    queue = scored.select(
        "job_id",
        when(_has_valid_label(), col("label").cast("int")).alias("actual"),
        (col("held_out") | ~_has_valid_label()).alias("held_out"),
        *fraud_flags(positive_probability(scored)),
    )
    # A global sort reads its input twice, first to sample range partition bounds. Checkpoint to avoid rescoring.
    return add_row_numbers(
        checkpoint(queue).orderBy(desc("p_fraud"), "job_id"), "review_rank"
    )


def fraud_model_release(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Save the review queue model to `model_dir` as a pipeline for raw postings, and return its test metrics."""
    trained = _train_forest(load_repartitioned(spark, data_dir, "job_postings"))
    save_model(
        spark,
        PipelineModel(
            [
                build_word_tokenizer("description"),
                *trained.pipeline(_FOREST_MODEL).stages,
            ]
        ),
        model_dir,
    )
    return _compute_test_confusion_counts(trained)


def fraud_flags(probability: Column) -> list[Column]:
    """Return the fraud probability as `p_fraud` and a `flagged` column that is true above the threshold."""
    return [
        probability.alias("p_fraud"),
        (probability > _FRAUD_THRESHOLD).alias("flagged"),
    ]


def _has_valid_label() -> Column:
    return col("fraudulent").isNotNull() & col("fraudulent").isin(*_CLASSES.names)


def _undersample(
    postings: DataFrame,
    genuine_share: float = _GENUINE_FRACTION,
    seed: int = _SAMPLE_SEED,
) -> DataFrame:
    return sample_by_label(
        postings, "job_id", "fraudulent", {"0": genuine_share, "1": 1.0}, seed
    )


def _build_task(postings: DataFrame) -> Task:
    with_description = postings.filter(col("description").isNotNull())
    task = build_text_task(
        with_description, "job_id", build_word_tokenizer("description"), _CLASSES
    )
    return replace(task, training=_undersample(task.training))


def _train_forest(postings: DataFrame) -> TrainedModels:
    return train_classifiers(
        _build_task(postings),
        hashed_counts(),
        [_FOREST_MODEL],
        metrics.MAXIMIZE_POSITIVE_F1,
    )


def _compute_test_confusion_counts(trained: TrainedModels) -> DataFrame:
    test_df = trained.scored(_FOREST_MODEL).filter(col("held_out") & _has_valid_label())
    return test_df.agg(
        *(
            metric(col("label"), col("prediction")).alias(name)
            for name, metric in _CONFUSION_METRICS.items()
        )
    )
