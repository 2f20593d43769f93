"""Tests for k-means, Gaussian mixtures and silhouette scores on synthetic clusters."""

import numpy as np
import pandas as pd
import pytest

from tablewright.functions.arrays import to_double_array
from tablewright.ml import clustering, silhouette
from tablewright.ml.mixtures import fit_mixture
from tablewright.ml.points import points_of
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan

XY = ["x", "y"]


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(7)
    labels = rng.choice(4, 6_000, p=[0.4, 0.3, 0.2, 0.1])
    noise = rng.normal(size=(6_000, 2)) @ [[1, 0.5], [0, 1]]
    coordinates = np.array([[0, 0], [0, 30], [45, 0], [45, 30]])[labels] + noise
    return (
        pd.DataFrame(1e6 + 1_000 * coordinates, columns=XY)
        .assign(group=labels)
        .reset_index(names="id")
    )


@pytest.fixture(scope="module")
def blobs(spark, frame):
    return spark.createDataFrame(frame)


@pytest.fixture(scope="module")
def points(blobs):
    with points_of(blobs, "id", XY, clusters=80) as cached_points:
        yield cached_points


def assert_recovers_groups(assigned_pdf):
    assert (
        len(assigned_pdf[["group", "cluster"]].drop_duplicates())
        == assigned_pdf.cluster.nunique()
        == 4
    )


@pytest.mark.parametrize("method", [clustering.kmeans, clustering.bisecting_kmeans])
def test_recovers_ground_truth_clusters(points, blobs, method):
    model = method(points, 4)
    assigned_pdf = model.assign(blobs).toPandas()
    assert_recovers_groups(assigned_pdf)
    squared_distances = brute_force.squared_distances(assigned_pdf[XY], model.centres)
    np.testing.assert_allclose(assigned_pdf.distance, squared_distances.min(axis=1))


def test_cost_sweep_elbow_matches_true_cluster_count(points, frame):
    costs = clustering.sweep_costs(points, clustering.kmeans, range(2, 10))
    assert points.total_cost == pytest.approx(brute_force.within_cluster_sse(frame[XY]))
    assert costs[4] == pytest.approx(
        brute_force.within_cluster_sse(frame[XY], frame.group)
    )
    assert clustering.find_elbow(costs) == 4
    assert clustering.find_elbow({2: 9.0, 3: 6.0, 4: 3.0}) == 2


def test_mixture_log_likelihood_matches_reference(points, blobs, frame):
    mixtures = {k: fit_mixture(points, k, iterations=100) for k in (1, 4)}
    for mixture in mixtures.values():
        density = 0
        for weight, mean, covariance in zip(
            mixture.weights, mixture.means, mixture.covariances, strict=True
        ):
            deviations = frame[XY].to_numpy() - (points.centre + mean * points.scale)
            unscaled_cov = covariance * np.outer(points.scale, points.scale)
            exponent = -0.5 * (
                deviations @ np.linalg.inv(unscaled_cov) * deviations
            ).sum(axis=1)
            density += (
                weight
                * np.exp(exponent)
                / np.sqrt(np.linalg.det(2 * np.pi * unscaled_cov))
            )
        assert mixture.log_likelihood() == pytest.approx(
            np.log(density).sum(), rel=1e-10
        )

    single_component_cov = (
        mixtures[1].covariance_table(blobs.sparkSession).toPandas().covariance
    )
    np.testing.assert_allclose(
        single_component_cov, frame[XY].cov(ddof=0).to_numpy().ravel(), rtol=1e-9
    )
    assigned_pdf = mixtures[4].assign(blobs).toPandas()
    assert_recovers_groups(assigned_pdf)
    np.testing.assert_allclose(assigned_pdf.probabilities.map(sum), 1)


def test_log_likelihood_avoids_interpreted_higher_order_functions(points, monkeypatch):
    mixture = fit_mixture(points, 4)
    dataframe_cls = type(points.rows)
    plans = []
    collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or collect(df),
    )
    assert np.isfinite(mixture.log_likelihood())
    (plan,) = plans
    assert "lambdafunction" not in plan


@pytest.mark.parametrize("distinct_rows", [0, 1, 2])
def test_fewer_distinct_rows_than_clusters(spark, distinct_rows):
    df = spark.range(50 * distinct_rows).selectExpr(
        "id", "double(id DIV 50) AS x", "7D AS y"
    )
    with points_of(df, "id", XY) as points:
        for method in (clustering.kmeans, clustering.bisecting_kmeans):
            assert clustering.sweep_costs(points, method, [3]) == {3: pytest.approx(0)}
        mixture = fit_mixture(points, 3)
        assert np.isfinite(mixture.log_likelihood())
        for model in (clustering.kmeans(points, 3), mixture):
            assert (
                model.assign(df).select("cluster").distinct().count() == distinct_rows
            )


@pytest.mark.parametrize("groups_per_pass", [3, 2_000])
def test_silhouette_scores_match_pairwise_reference(
    spark, frame, monkeypatch, groups_per_pass
):
    monkeypatch.setattr(silhouette, "GROUPS_PER_PASS", groups_per_pass)
    singletons_and_duplicates = pd.DataFrame(
        {"x": [5.0, 0.1, 0.1, 0.1, 0.1], "y": 0.3, "group": [4, 5, 5, 5, 6]}
    )
    sample_pdf = pd.concat(
        [
            frame.head(200).assign(
                group=lambda pdf: np.where(pdf.id % 9, pdf.group, 0)
            ),
            singletons_and_duplicates,
        ]
    )
    scores = pd.Series(
        brute_force.silhouette_scores(sample_pdf[XY], sample_pdf.group),
        index=sample_pdf.group,
    )
    expected = [
        (int(label), len(group), float(group.mean()), float(scores.mean()))
        for label, group in scores.groupby(level=0)
    ]
    assert_same_rows(
        silhouette.compute_silhouette_scores(
            spark.createDataFrame(sample_pdf), "group", to_double_array(XY)
        ),
        expected,
    )


def test_silhouette_score_is_zero_for_single_cluster(blobs):
    assert (
        silhouette.compute_silhouette_scores(
            blobs.where("group = 0"), "group", to_double_array(XY)
        )
        .first()
        .overall
        == 0
    )
