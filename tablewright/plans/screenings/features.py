"""Feature preprocessing and feature selection for screening classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.ml import categories
from tablewright.ml.preparation import fit_preparation
from tablewright.ml.selection import rank_by_chi_square
from tablewright.ml.storage import save_model
from tablewright.ml.tasks import NO_HOLDOUT_SPLIT, build_classification_task
from tablewright.operators.missing import filter_complete_rows
from tablewright.operators.sampling import SPLIT_SEED, TEST_FRACTION, is_test_row
from tablewright.plans.screenings.fields import INPUTS, KEY, TABLE, TARGET, TEXT_INPUTS
from tablewright.runtime.reporting import Reporter, store_report
from tablewright.sources.tables import create_literal_table, load_table


def screening_features(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    report: Reporter = store_report
) -> DataFrame:
    """Return each complete screening's label and 17 features, indexed, corrected for skewness and scaled to [0, 1].

    If `model_dir` is set, the fitted preprocessing pipeline is saved there for use on new rows.
    """
    task = build_classification_task(
        filter_complete_rows(load_table(spark, data_dir, TABLE)),
        KEY,
        TARGET,
        NO_HOLDOUT_SPLIT,
    )
    preprocessor = fit_preparation(task.rows, INPUTS)
    if model_dir:
        save_model(spark, preprocessor.pipeline(), model_dir)
    labelled_df = task.rows.withColumn("label", col("label").cast("int"))
    report("classes", lambda: task.classes.balance(task.rows))
    report(
        "vectors",
        lambda: preprocessor.transform(labelled_df).select(KEY, "label", "features"),
    )
    return preprocessor.as_columns(labelled_df, keep=[KEY, "label"])


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the label and each categorical feature by descending frequency.

    Use `ml.categories.fit_category_indexers` to apply the same indices to new rows.
    """
    return categories.category_index(
        load_table(spark, data_dir, TABLE), [*TEXT_INPUTS, TARGET]
    )


def chi_square_selection(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank features by a chi-square test against the label and flag the top `count` as selected."""
    ranked_results = rank_by_chi_square(
        filter_complete_rows(load_table(spark, data_dir, TABLE)), INPUTS, TARGET
    )
    return create_literal_table(
        spark,
        [
            (*result, rank, rank <= count)
            for rank, result in enumerate(ranked_results, start=1)
        ],
        "feature string, statistic double, degrees int, p_value double, place int, selected boolean",
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign each screening to the 'train' or 'test' split, independently of partitioning and row order."""
    split_col = when(is_test_row(KEY, test_share, seed), "test").otherwise("train")
    return load_table(spark, data_dir, TABLE).select(
        KEY, TARGET, split_col.alias("side")
    )
