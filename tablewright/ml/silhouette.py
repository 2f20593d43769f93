"""Exact silhouette scores under squared Euclidean distance, without computing pairwise distances.

A row's mean squared distance to a group equals its squared distance to the centroid plus the group's total variance,
so each row only needs to be compared with one summary per group.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    avg,
    col,
    greatest,
    least,
    lit,
    when,
)

from tablewright.functions.names import column, string_array_literal
from tablewright.functions.numbers import ratio_or_zero
from tablewright.ml.batches import map_matrix
from tablewright.operators.ordering import add_row_numbers
from tablewright.runtime.workspace import checkpoint

# Maximum number of group summaries sent to the tasks at once; additional groups require additional passes.
GROUPS_PER_PASS = 2_000


def compute_silhouette_scores(df: DataFrame, group: str, features: Column) -> DataFrame:
    """Return each non-null `group` with its size (`members`), mean `silhouette` and the mean over all rows (`overall`).

    A row scores 0 if it is the only member of its group or there is no other group. `features` must be an
    array of finite doubles.
    """
    name = column(group).cast("string")
    points_df = df.filter(name.isNotNull()).select(
        column(group), features.alias("_point")
    )
    moments = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector(col("_point"))
    )
    summaries_df = add_row_numbers(
        points_df.groupBy(name.alias("name"))
        .agg(moments.alias("moments"))
        .orderBy("name")
    )

    points_df = points_df.withColumns(
        {"_own": lit(float("inf")), "_nearest": lit(float("inf"))}
    )
    for start in range(0, summaries_df.count(), GROUPS_PER_PASS):
        summaries = summaries_df.filter(
            col("place").between(start + 1, start + GROUPS_PER_PASS)
        ).collect()
        distances = _mean_distances(name, summaries)
        points_df = (checkpoint(points_df) if start else points_df).withColumns(
            {
                "_own": least("_own", distances[0]),
                "_nearest": least("_nearest", distances[1]),
            }
        )

    intra_dist = col("_own")
    nearest_dist = col("_nearest")
    max_dist = greatest(intra_dist, nearest_dist)
    score = when(
        max_dist < float("inf"), ratio_or_zero(nearest_dist - intra_dist, max_dist)
    ).otherwise(0.0)
    agg_exprs = [F.count("*").alias("members"), avg(score).alias("silhouette")]
    group_scores = checkpoint(points_df.groupBy(column(group)).agg(*agg_exprs))
    overall = group_scores.select(
        F.sum(col("members") * col("silhouette")) / F.sum("members")
    ).scalar()
    return group_scores.withColumn("overall", overall)


def _mean_distances(name: Column, summaries: Sequence[Row]) -> Column:
    """Return a row's mean intra-group and nearest-group distances, or infinity where `summaries` has no such group."""
    counts = np.array([summary.moments["count"] for summary in summaries])
    centroids = np.array([summary.moments.mean.toArray() for summary in summaries])
    variances = (
        np.array([summary.moments.variance.toArray().sum() for summary in summaries])
        * (counts - 1)
        / counts
    )

    def compute_distances(batch: np.ndarray) -> np.ndarray:
        points = batch[:, :-1]
        group_indices = batch[:, -1]
        intra_dist, nearest_dist = np.full((2, len(batch)), np.inf)
        for index, (count, centroid, variance) in enumerate(
            zip(counts, centroids, variances, strict=True), start=1
        ):
            distance = ((points - centroid) ** 2).sum(axis=1) + variance
            is_member = group_indices == index
            nearest_dist = np.where(
                is_member, nearest_dist, np.minimum(nearest_dist, distance)
            )
            if count > 1:
                intra_dist[is_member] = distance[is_member] * count / (count - 1)
        return np.column_stack([intra_dist, nearest_dist])

    group_index = array_position(
        string_array_literal(summary.name for summary in summaries), name
    ).cast("double")
    return map_matrix(array_append("_point", group_index), compute_distances)
