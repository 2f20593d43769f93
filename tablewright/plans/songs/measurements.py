"""Exploratory analysis of audio feature distributions and genre separability."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.ml.metrics import area_under_roc
from tablewright.ml.preparation import fit_preparation
from tablewright.ml.silhouette import compute_silhouette_scores
from tablewright.operators.correlation import compute_pearson_correlations
from tablewright.operators.missing import filter_complete_rows
from tablewright.operators.summaries import profile_skewness
from tablewright.plans.songs.fields import FEATURES, KEY, TABLE, TARGET
from tablewright.sources.tables import load_table


def skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's skewness, its recommended transformation and whether it has negative values."""
    profile = profile_skewness(load_table(spark, data_dir, TABLE), FEATURES)
    return profile.select(
        "feature", "value_count", "skewness", "calls_for", "min_value", "has_negative"
    )


def song_features_treated(
    spark: SparkSession, data_dir: str, *, low: float = 0.0, high: float = 1.0
) -> DataFrame:
    """Apply the skewness correction and feature scaling used by the genre models to each complete song."""
    songs = filter_complete_rows(
        load_table(spark, data_dir, TABLE), [TARGET, *FEATURES]
    )
    return fit_preparation(songs, FEATURES, scale=(low, high)).as_columns(
        songs, keep=[KEY, TARGET]
    )


def song_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations to detect collinear features."""
    correlations = compute_pearson_correlations(
        load_table(spark, data_dir, TABLE), FEATURES
    )
    return correlations.select(
        "feature_a", "feature_b", "used_rows", "pearson", "strength"
    )


def score_auc(
    spark: SparkSession, data_dir: str, *, score: str = "f09", genre: str = "BigRoom"
) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for `genre`, using the `score` column as the only predictor."""
    return area_under_roc(
        load_table(spark, data_dir, TABLE), col(TARGET) == genre, score
    )


def genre_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's silhouette score on features scaled to [0, 1]."""
    songs = filter_complete_rows(
        load_table(spark, data_dir, TABLE), [TARGET, *FEATURES]
    )
    scaled_df = fit_preparation(songs, FEATURES, treat_skew=False).transform(songs)
    return compute_silhouette_scores(
        scaled_df, TARGET, vector_to_array(col("features"))
    ).withColumnRenamed("members", "genre_songs")
