"""Compute k-means and bisecting k-means costs for multiple values of k, sharing each pass over the data.

The results match the training costs of Spark's `KMeans` and `BisectingKMeans` with the same seed.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.ml.batches import lists_to_matrix
from tablewright.ml.blocks import Blocks, blocks_of
from tablewright.ml.points import Points

_TOLERANCE = 1e-4
_EPSILON = np.finfo(float).eps
_MAX_LEVELS = 62


class _Cluster(NamedTuple):
    size: float
    centre: np.ndarray
    cost: float


def kmeans_costs(
    points: Points, initial_centres: Mapping[int, np.ndarray], iterations: int
) -> dict[int, float]:
    """Run Lloyd's algorithm from each set of initial centres and return the final cost for each k."""
    active_centres, costs = dict(initial_centres), {}
    with _build_point_blocks(points) as blocks:
        for _ in range(iterations):
            if not active_centres:
                break
            models = list(active_centres.values())
            sums = blocks.total(partial(_sum_by_nearest_centre, models)).reshape(
                -1, blocks.width
            )
            sums_by_model = np.split(
                sums, np.cumsum([len(centres) for centres in models])[:-1]
            )
            for k, centres, model_sums in zip(
                list(active_centres), models, sums_by_model, strict=True
            ):
                costs[k], sizes = float(model_sums[:, 0].sum()), model_sums[:, 1:2]
                active_centres[k] = np.divide(
                    model_sums[:, 2:], sizes, out=centres.copy(), where=sizes > 0
                )
                if (
                    ((active_centres[k] - centres) ** 2).sum(axis=1) <= _TOLERANCE**2
                ).all():
                    del active_centres[k]
    return costs


def bisecting_costs(
    points: Points, k_values: Sequence[int], iterations: int, seed: int
) -> dict[int, float]:
    """Return the bisecting k-means cost for each k, splitting level by level. Node n has children 2n and 2n + 1.

    Fully split levels are shared across all values of k. On the final level for a given k, only the largest
    clusters are split.
    """
    rng = points.rows.sparkSession._jvm.java.util.Random(seed)
    with _build_point_blocks(points) as blocks:
        leaves, planes = {
            1: _cluster_from_sums(blocks.total(partial(np.sum, axis=0)))
        }, {}
        costs = dict.fromkeys(k_values, leaves[1].cost)
        for level in range(_MAX_LEVELS):
            nodes = [node for node in leaves if node >= 2**level]
            indivisible = [
                node
                for node in nodes
                if leaves[node].cost <= _EPSILON * leaves[node].size
            ]
            divisible = _scala_map_key_order(
                points.rows,
                _partition_hash_order(points.rows, nodes),
                without=indivisible,
            )
            largest_first = sorted(divisible, key=lambda node: -leaves[node].size)
            plans = {
                k: (
                    divisible
                    if splits_needed >= len(divisible)
                    else _scala_map_key_order(
                        points.rows, largest_first[:splits_needed]
                    )
                )
                for k in k_values
                if (splits_needed := k - 1 - len(planes)) > 0
            }
            directions = [
                np.array([rng.nextDouble() for _ in points.features]) for _ in divisible
            ]
            splits = sorted(
                {
                    (node, index)
                    for plan in plans.values()
                    for index, node in enumerate(plan)
                }
            )
            initial_planes = {
                (node, index): _build_hyperplane(leaves[node].centre, directions[index])
                for node, index in splits
            }
            fitted_planes, children = _bisect(
                blocks, planes, initial_planes, iterations
            )
            costs |= {
                k: sum(
                    leaf.cost for leaf in _split_leaves(leaves, plan, children).values()
                )
                for k, plan in plans.items()
            }
            if not divisible or max(k_values) <= 1 + len(planes) + len(divisible):
                break
            leaves = _split_leaves(leaves, divisible, children)
            planes |= {
                node: fitted_planes[node, index] for index, node in enumerate(divisible)
            }
    return costs


def _build_point_blocks(points: Points) -> AbstractContextManager[Blocks]:
    """Build blocks of [squared norm, 1, *coordinates] rows, which sum to a cluster's sufficient statistics."""

    def augment_points(batch: pa.RecordBatch) -> np.ndarray:
        matrix = lists_to_matrix(batch["point"])
        return np.column_stack([(matrix**2).sum(axis=1), np.ones(len(matrix)), matrix])

    return blocks_of(points.rows, augment_points, len(points.features) + 2)


def _sum_by_nearest_centre(
    models: Sequence[np.ndarray], block: np.ndarray
) -> np.ndarray:
    """Return the total squared distance, count and coordinate sum of the assigned points, per model and centre."""
    matrix = np.ascontiguousarray(block[:, 2:])
    sums = []
    for centres in models:
        # Compare centres relative to their median to avoid precision loss from a distant origin or an outlier.
        origin = np.sort(centres, axis=0)[len(centres) // 2]
        normals = centres - origin
        planes = np.column_stack(
            [-(normals * (centres + origin)).sum(axis=1) / 2, normals]
        )
        nearest = (block[:, 1:] @ planes.T).argmax(axis=1)
        membership = np.zeros((len(centres), len(block)))
        membership[nearest, np.arange(len(block))] = 1
        residuals = matrix - centres.take(nearest, axis=0)
        costs = np.bincount(
            nearest, np.einsum("rf,rf->r", residuals, residuals), len(centres)
        )
        sums.append(np.column_stack([costs, membership @ block[:, 1:]]))
    return np.vstack(sums)


def _bisect(
    blocks: Blocks,
    above: Mapping[int, np.ndarray],
    initial_planes: Mapping[tuple, np.ndarray],
    iterations: int,
):
    """Run 2-means from each initial hyperplane. Return the final hyperplanes and the child clusters of each split."""
    planes, children, active_splits = dict(initial_planes), {}, list(initial_planes)
    for _ in range(iterations):
        if not active_splits:
            break
        nodes = dict.fromkeys(node for node, _ in active_splits)
        candidates = {
            node: np.array(
                [planes[split] for split in active_splits if split[0] == node]
            )
            for node in nodes
        }
        sums = blocks.total(partial(_sum_by_plane_side, above, candidates)).reshape(
            -1, 2, blocks.width
        )
        previous_planes = dict(planes)
        for split, split_sums in zip(active_splits, sums, strict=True):
            children[split] = {
                2 * split[0] + side: _cluster_from_sums(stats)
                for side, stats in enumerate(split_sums)
                if stats[1]
            }
            if len(children[split]) == 2:
                left, right = (child.centre for child in children[split].values())
                planes[split] = _build_hyperplane((left + right) / 2, right - left)
        active_splits = [
            split
            for split in active_splits
            if (planes[split] != previous_planes[split]).any()
        ]
    return planes, children


def _sum_by_plane_side(
    above: Mapping[int, np.ndarray], tried: Mapping[int, np.ndarray], block: np.ndarray
) -> np.ndarray:
    """Sum each cluster's rows on either side of its candidate hyperplanes in `tried`.

    The ancestor hyperplanes in `above` route rows to their clusters.
    """
    rows_by_node, sums = {1: block}, []
    for node in sorted(above):
        rows = rows_by_node.pop(node)
        is_right = rows[:, 1:] @ above[node] > 0
        rows_by_node[2 * node], rows_by_node[2 * node + 1] = rows.compress(
            ~is_right, axis=0
        ), rows.compress(is_right, axis=0)
    for node, planes in tried.items():
        is_right = (planes @ rows_by_node[node][:, 1:].T > 0).astype(float)
        sums.append(
            np.hstack(
                [(1 - is_right) @ rows_by_node[node], is_right @ rows_by_node[node]]
            )
        )
    return np.vstack(sums)


def _split_leaves(
    leaves: Mapping[int, _Cluster], plan: Sequence[int], children: Mapping[tuple, dict]
) -> dict[int, _Cluster]:
    unsplit = {node: leaf for node, leaf in leaves.items() if node not in plan}
    return unsplit | {
        child: cluster
        for index, node in enumerate(plan)
        for child, cluster in children[node, index].items()
    }


def _build_hyperplane(point: np.ndarray, normal: np.ndarray) -> np.ndarray:
    return np.r_[-point @ normal, normal]


def _cluster_from_sums(sums: np.ndarray) -> _Cluster:
    sum_of_squares = sums[0]
    size = sums[1]
    centre = sums[2:] / sums[1]
    cost = float(sum_of_squares - size * (centre**2).sum())
    return _Cluster(size, centre, max(cost, 0.0))


def _partition_hash_order(df: DataFrame, nodes: Sequence[int]) -> list[int]:
    """Sort a level's nodes by partition and then by hash, matching the iteration order of `BisectingKMeans`."""
    spark = df.sparkSession
    num_partitions = int(
        spark.conf.get("spark.default.parallelism", None) or df.rdd.getNumPartitions()
    )
    murmur3 = spark._jvm.org.apache.commons.codec.digest.MurmurHash3.hash32x86
    sort_keys = {
        node: (
            node % num_partitions,
            murmur3((node % 2**32).to_bytes(4, "little")) % 64,
        )
        for node in nodes
    }
    return sorted(nodes, key=sort_keys.get)


def _scala_map_key_order(
    df: DataFrame, nodes: Sequence[int], without: Sequence[int] = ()
) -> list[int]:
    """Return nodes in Scala map key order, which determines their random directions and breaks ties in cluster size.

    Any order gives a valid split, but this one reproduces the cost of `BisectingKMeans` for the same k.
    """
    scala_map = df.sparkSession._jvm.scala.Predef.Map().empty()
    for node in nodes:
        scala_map = scala_map.updated(node, node)
    for node in without:
        scala_map = scala_map.removed(node)
    return list(map(int, scala_map.keys().mkString(" ").split()))
