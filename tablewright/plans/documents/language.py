"""Binary text classification of documents as English or non-English."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.words import UNICODE_LETTERS
from tablewright.ml import metrics
from tablewright.ml.categories import Classes
from tablewright.ml.supervised import train_classifiers
from tablewright.ml.tasks import Task
from tablewright.ml.text import (
    compare_representations,
    build_text_task,
    build_word_tokenizer,
    build_word_vector_task,
)
from tablewright.operators.missing import (
    DropPolicy,
    filter_complete_rows,
    compute_drop_impact,
    profile_missing_values,
)
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import load_repartitioned

_REQUIRED_COLUMNS = ("text", "lang")


def text_model_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    vector_size: int = 3,
    models: Sequence[str] = (),
    report: Reporter = store_report,
) -> DataFrame:
    """Compare the test accuracy of three text representations across eight classifiers, or the given `models`."""
    documents = load_repartitioned(spark, data_dir, "documents")
    task = _build_task(documents)
    report("missing_values", lambda: profile_missing_values(documents))
    report(
        "dropped",
        lambda: compute_drop_impact(
            documents, {"without_text_or_lang": DropPolicy(_REQUIRED_COLUMNS)}
        ),
    )
    report("labels", lambda: task.classes.balance(task.rows))
    eval_metrics = {
        "test_rows": metrics.row_count,
        "correct": metrics.correct,
        "accuracy": metrics.accuracy,
    }
    return compare_representations(
        task, vector_size, metrics.MAXIMIZE_ACCURACY, eval_metrics, models
    )


def text_outcome_predictions(
    spark: SparkSession, data_dir: str, *, vector_size: int = 3
) -> DataFrame:
    """Predict whether each document is English using a decision tree trained on word vectors.

    `confirmed` marks true positives in the test set: held-out English documents predicted as English.
    """
    task, preparation = build_word_vector_task(
        _build_task(load_repartitioned(spark, data_dir, "documents")), vector_size
    )
    return (
        train_classifiers(task, preparation, ["decision_tree"])
        .scored("decision_tree")
        .selectExpr(
            "doc_id",
            "is_english AS actual",
            "held_out",
            "prediction <=> 1 AS predicted",
        )
        .withColumn("confirmed", col("held_out") & col("predicted") & col("actual"))
    )


def _build_task(documents: DataFrame) -> Task:
    labelled = filter_complete_rows(documents, _REQUIRED_COLUMNS).select(
        "doc_id", "text", (col("lang") == "en").alias("is_english")
    )
    return build_text_task(
        labelled,
        "doc_id",
        build_word_tokenizer("text", UNICODE_LETTERS),
        Classes.of_flag("is_english"),
    )
