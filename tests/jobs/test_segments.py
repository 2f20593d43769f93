"""Tests for the card holder and order line clustering jobs."""

import numpy as np
import pytest

from tablewright.plans.cards import segments, usage
from tablewright.plans.cards.fields import USAGE
from tablewright.plans.orders.reports import order_line_mixture
from tests import brute_force
from tests.support import assert_same_rows, read_pandas


@pytest.fixture(scope="module")
def raw(data):
    return read_pandas(data, "card_holders").set_index("cust_id")[list(USAGE)]


@pytest.fixture(scope="module")
def holders(raw):
    return raw.fillna(raw.mean())


def test_segment_profiles_match_cluster_assignments(spark, data, holders, reports):
    result = (
        segments.card_segments(spark, data, report=reports)
        .toPandas()
        .set_index("cust_id")
        .loc[holders.index]
    )
    centres = reports["centres"].pivot(
        index="cluster", columns="feature", values="centre"
    )[holders.columns]
    np.testing.assert_allclose(
        result.distance,
        brute_force.squared_distances(holders, centres).min(axis=1),
        atol=1e-6,
    )
    np.testing.assert_allclose(result.minimum_payments, holders.minimum_payments)
    assert brute_force.within_cluster_sse(
        holders, result.segment
    ) < 0.2 * brute_force.within_cluster_sse(holders)
    assert reports["silhouette"].overall[0] == pytest.approx(
        brute_force.silhouette_scores(holders, result.segment).mean()
    )

    profiles = (
        segments.card_segment_profiles(spark, data)
        .toPandas()
        .pivot(index="segment", columns="feature")
    )
    for statistic in ("min", "mean", "max"):
        expected = holders.groupby(result.segment).agg(statistic)
        np.testing.assert_allclose(
            profiles[f"{statistic}_value"][holders.columns], expected
        )


def test_fewer_holders_than_segments(spark, data, tmp_path):
    read_pandas(data, "card_holders").head(2).to_parquet(
        tmp_path / "card_holders.parquet"
    )
    result = segments.card_segments(spark, str(tmp_path))
    assert_same_rows(result.select("segment", "distance"), [(0, 0.0), (1, 0.0)])


def test_bisecting_kmeans_segments(spark, data, holders):
    result = (
        segments.card_bisecting_segments(spark, data)
        .toPandas()
        .set_index("cust_id")
        .loc[holders.index]
    )
    assert set(result.segment) == set(range(15))
    assert result.segment_size.equals(
        result.groupby("segment").segment_size.transform("size")
    )
    assert brute_force.within_cluster_sse(
        holders, result.segment
    ) < 0.35 * brute_force.within_cluster_sse(holders)


@pytest.mark.slow
def test_clustering_cost_decreases_with_larger_k(spark, data, holders):
    sweep = segments.card_cost_sweep(spark, data).toPandas().set_index("k")
    np.testing.assert_allclose(
        sweep.total_cost, brute_force.within_cluster_sse(holders)
    )
    cost_ratios = sweep[
        ["kmeans_cost", "bisecting_cost"]
    ] / brute_force.within_cluster_sse(holders)
    assert (
        cost_ratios.index.tolist() == list(range(2, 50))
        and cost_ratios.stack().between(0, 1).all()
    )
    assert (
        cost_ratios.loc[49] < cost_ratios.loc[2]
    ).all() and cost_ratios.kmeans_cost.loc[15:].max() < 0.2


def test_auto_k_selects_elbow_and_clusters_all_holders(
    spark, data, raw, holders, reports
):
    sweep = segments.auto_k_clusters(spark, data, report=reports).toPandas()
    (elbow,) = sweep[sweep.chosen].itertuples()
    chord = np.linspace(sweep.sample_cost.iloc[0], sweep.sample_cost.iloc[-1], 8)
    assert (
        elbow.Index == (chord - sweep.sample_cost).idxmax()
        and sweep.full_cost.count() == 1
    )
    clustered = reports["holders"].set_index("cust_id").loc[raw.index]
    np.testing.assert_allclose(clustered[raw.columns], raw)
    assert (
        brute_force.within_cluster_sse(holders, clustered.cluster)
        <= elbow.full_cost * (1 + 1e-9)
        < elbow.total_cost
    )
    assert elbow.silhouette == pytest.approx(
        brute_force.silhouette_scores(holders, clustered.cluster).mean()
    )
    assert (len(reports["sizes"]), reports["sizes"].members.sum()) == (
        elbow.k,
        elbow.holders,
    )


def test_mixtures_fit_better_than_single_gaussian(spark, data, holders):
    sweep = segments.card_mixture_sweep(spark, data).toPandas()
    covariance = holders[list(segments.MIXTURE_FEATURES)].cov(ddof=0)
    single_log_likelihood = (
        -len(holders) / 2 * (np.linalg.slogdet(2 * np.pi * covariance)[1] + 3)
    )
    np.testing.assert_allclose(
        sweep.single_log_likelihood, single_log_likelihood, rtol=1e-10
    )
    assert (
        len(sweep) == 48
        and sweep.log_likelihood.between(single_log_likelihood, 0).all()
    )


@pytest.mark.parametrize(
    "job", [segments.card_mixture_sweep, segments.card_segments, order_line_mixture]
)
def test_clustering_is_deterministic_with_duplicate_points(spark, rough, job):
    assert_same_rows(job(spark, rough), job(spark, rough))


def test_order_line_mixture_is_independent_of_input_partitioning(
    spark, rough, tmp_path
):
    spark.read.parquet(f"{rough}/lineitem.parquet").repartition(5).write.parquet(
        f"{tmp_path}/lineitem.parquet"
    )
    assert_same_rows(
        order_line_mixture(spark, str(tmp_path)), order_line_mixture(spark, rough)
    )


def test_order_line_mixture_matches_input_counts_and_means(spark, rough, reports):
    lines = read_pandas(rough, "lineitem")
    feature_values = {"quantity": lines.l_quantity, "amount": lines.l_extendedprice}
    feature_values["unit_price"] = feature_values["amount"] / feature_values["quantity"]
    for feature, components in (
        order_line_mixture(spark, rough, report=reports).toPandas().groupby("feature")
    ):
        assert (
            len(components) == 5
            and components.weight.sum() == pytest.approx(1)
            and (components.members > 0).sum() >= 2
        )
        assert {components.members.sum()} == set(components.total_lines) == {len(lines)}
        size_weighted_mean = (components.members * components.mean_value).sum() / len(
            lines
        )
        actual_means = [
            components.overall_mean.max(),
            components.weight @ components.model_mean,
            size_weighted_mean,
        ]
        np.testing.assert_allclose(actual_means, feature_values[feature].mean())
    assert (
        len(reports["lines"]),
        len(reports["covariances"]),
        len(reports["fit"]),
    ) == (len(lines), 45, 1)


def test_approx_quantiles_are_within_rank_error_bound(spark, data, raw):
    rows = usage.approx_card_quantiles(spark, data).collect()
    assert len(rows) == 17 * 5
    for feature, percentile, count, estimate in rows:
        ranks = np.flatnonzero(np.sort(raw[feature].dropna()) == estimate) + 1
        assert (
            count == raw[feature].count()
            and abs(ranks - count * percentile / 100).min() <= 1e-4 * count + 1
        )
