"""Supervised learning tasks: labelled rows split into a training set and a held-out set."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tablewright.functions.names import column
from tablewright.ml.categories import MAX_CLASSES, Classes, order_by_frequency
from tablewright.ml.pinning import pinned, choose_task_count
from tablewright.ml.preparation import Preparation
from tablewright.ml.tuning import TrainingData
from tablewright.operators.sampling import (
    SPLIT_SEED,
    TEST_FRACTION,
    assign_fold,
    is_test_row,
)
from tablewright.runtime.bounds import collect_at_most


@dataclass(frozen=True)
class Split:
    """Split configuration: the held-out fraction and the number of cross-validation folds for the remaining rows."""

    test_share: float = TEST_FRACTION
    folds: int = 2
    seed: int = SPLIT_SEED


DEFAULT_SPLIT = Split()
NO_HOLDOUT_SPLIT = Split(test_share=0.0)


@dataclass(frozen=True)
class Task:
    """A dataset whose `rows` each have a unique `key`, a `label`, a `held_out` flag and a `fold`.

    Preprocessing and models are fitted on `training` only. `classes` is None for a numeric label.
    """

    rows: DataFrame
    row_count: int
    key: str
    training: DataFrame
    classes: Classes | None
    split: Split

    @contextmanager
    def examples(self, preparation: Preparation) -> Iterator[TrainingData]:
        """Yield the preprocessed training data, cached until the context exits."""
        # With the class count in the metadata, a classifier skips a pass and handles classes missing from its fold.
        metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": self.classes.count}}
            if self.classes
            else {}
        )
        label = col("label").alias("label", metadata=metadata)
        prepared_df = preparation.transform(self.training).select(
            column(self.key), label, "features", "fold"
        )
        num_values = round(self.row_count * (1 - self.split.test_share)) * len(
            preparation.features
        )
        with pinned(
            prepared_df,
            self.key,
            choose_task_count(prepared_df.sparkSession, num_values),
        ) as cached_df:
            fold_sizes = dict(cached_df.groupBy("fold").count().collect())
            yield TrainingData(
                cached_df,
                tuple(fold_sizes.get(fold, 0) for fold in range(self.split.folds)),
            )


def build_classification_task(
    df: DataFrame,
    key: str,
    target: str | Classes,
    split: Split = DEFAULT_SPLIT,
    max_classes: int = MAX_CLASSES,
) -> Task:
    """Build a classification task from the given classes or those in the training set, dropping null targets.

    Raises an error if more than `max_classes` are found, since such a column is more likely an ID than a label.
    """
    if isinstance(target, Classes):
        return build_labelled_task(
            target.indexer().transform(_drop_null_targets(df, target.target)),
            key,
            target,
            split,
        )
    non_null_df = _drop_null_targets(df, target)
    # Group held-out rows under null so that one pass yields both the training classes and the total row count.
    training_class = when(
        ~is_test_row(key, split.test_share, split.seed), column(target).cast("string")
    )
    class_counts = dict(
        collect_at_most(
            non_null_df.groupBy(training_class).count(),
            max_classes + 1,
            f"classes of {target}",
        )
    )
    classes = Classes(target, tuple(order_by_frequency(class_counts)))
    return build_labelled_task(
        classes.indexer().transform(non_null_df),
        key,
        classes,
        split,
        sum(class_counts.values()),
    )


def build_regression_task(
    df: DataFrame, key: str, target: str, split: Split = DEFAULT_SPLIT
) -> Task:
    """Build a regression task for a numeric column, dropping rows with a null target."""
    return build_labelled_task(
        _drop_null_targets(df, target).withColumn(
            "label", column(target).cast("double")
        ),
        key,
        None,
        split,
    )


def build_labelled_task(
    df: DataFrame,
    key: str,
    classes: Classes | None,
    split: Split,
    row_count: int | None = None,
) -> Task:
    """Build a task from rows that already have a `label`. Triggers a count unless `row_count` is given."""
    split_df = df.withColumns(
        {
            "held_out": is_test_row(key, split.test_share, split.seed),
            "fold": assign_fold(key, split.folds, split.seed),
        }
    )
    return Task(
        split_df,
        df.count() if row_count is None else row_count,
        key,
        split_df.filter("NOT held_out"),
        classes,
        split,
    )


def _drop_null_targets(df: DataFrame, target: str) -> DataFrame:
    return df.filter(column(target).isNotNull())
