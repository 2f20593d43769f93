"""Exact top-k inner product search, using upper bounds to prune most candidates.

Queries and items are hash-partitioned into blocks, and each pair of blocks is one bounded unit of work. Items are
scanned by descending norm, so a query terminates early once its norm times the next item's norm is below its k-th best
score. Until then, a partial inner product is computed over the leading axes of the block's singular value
decomposition; by Cauchy-Schwarz, the remaining axes add at most the product of the two residual norms. Only pairs whose
upper bound reaches the k-th best score are scored exactly, in integer arithmetic. (Li et al., "FEXIPRO", 2017.)
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType

from tablewright.functions.names import ColumnOrName, column
from tablewright.llm.ragged import run_start_mask

# Fraction of a block's squared norm that the leading axes must capture.
_LEADING_ENERGY_RATIO = 0.9
_QUERY_BATCH_SIZE = 256
_MAX_ITEM_BATCH_SIZE = 2048
_PAIRS_AT_ONCE = 2**15
# Bounds are widened by this fraction of the product of the two norms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Map each component x to floor(`scale` * x) in double precision, or to null if null, non-finite or too large."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(column(vector), quantize_component)


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    exclude_same_id: bool = True,
    block_components: int = 2**20,
) -> DataFrame:
    """Return (query_id, rank, item_id, score) for up to `k` items with the highest inner product per query.

    Ids and components must be integers; see `quantize`. Ties are broken by ascending item id. A row is skipped if its
    id, vector or any component is null, or if its squared norm exceeds 2^62, since scores could overflow 64 bits.
    Shorter vectors are zero-padded. Duplicate items are separate candidates; queries are deduplicated by id, keeping
    the lexicographically smallest vector. Other columns are ignored. The result is empty if either input is empty.

    Each block holds about `block_components` values. Nothing is broadcast, so both tables can be of any size.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries_df = (
        _filter_valid_vectors(queries, id_column, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    valid_items_df = _filter_valid_vectors(items, id_column, vector)
    num_query_blocks, num_item_blocks = (
        _block_count(df, vector, block_components) for df in (queries, items)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_column: str,
        num_blocks: int,
        other_block_column: str,
        num_other_blocks: int,
    ):
        block_id = (
            pmod(xxhash64("id", "vector"), lit(num_blocks))
            .cast("int")
            .alias(block_column)
        )
        other_block_id = explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(
            other_block_column
        )
        return df.select("id", "vector", block_id, other_block_id).groupBy(
            "query_block", "item_block"
        )

    def search_block_pair(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        return _search_blocks(query_rows, item_rows, k, exclude_same_id)

    candidates_df = (
        group_by_block_pair(
            valid_queries_df,
            "query_block",
            num_query_blocks,
            "item_block",
            num_item_blocks,
        )
        .cogroup(
            group_by_block_pair(
                valid_items_df,
                "item_block",
                num_item_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(
            search_block_pair, "query_id bigint, item_id bigint, score bigint"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "item_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "item_id", "score"
    ).filter(F.col("rank") <= k)


class ItemBlock:
    """Items sorted by descending norm and projected onto their SVD basis. `scored` counts the pairs scored exactly."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms, kind="stable")
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]
        _, singular_values, axes = np.linalg.svd(np.linalg.qr(self._vectors, mode="r"))
        energy = np.cumsum(singular_values**2)
        self._axes = axes.T
        self._leading = 1 + int(
            np.searchsorted(energy, _LEADING_ENERGY_RATIO * energy[-1])
        )
        self._reduced = self._reduce(self._vectors)
        self.scored = 0

    def best(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return (query index, item id, score) arrays for the top `k` items of each query."""
        reduced = self._reduce(queries)
        norms = np.linalg.norm(queries, axis=1)
        thresholds = np.full(len(queries), -np.inf)
        active_idx = np.arange(len(queries))
        top_k, start = (np.empty(0, np.int64),) * 3, 0
        while start < len(self._ids):
            upper_bounds = norms[active_idx] * self._lengths[start]
            can_improve = (
                upper_bounds * (1 + _ROUNDING_TOLERANCE) >= thresholds[active_idx]
            )
            active_idx = active_idx[can_improve]
            tolerance = _ROUNDING_TOLERANCE * upper_bounds[can_improve]
            if not len(active_idx):
                break
            # Start small and double the batch size, since the first batches have no threshold to prune against.
            stop = start + min(max(start, 2 * k), _MAX_ITEM_BATCH_SIZE)
            query_idx, item_idx = np.nonzero(
                reduced[active_idx] @ self._reduced[start:stop].T
                >= (thresholds[active_idx] - tolerance)[:, None]
            )
            query_idx = active_idx[query_idx]
            item_idx = start + item_idx
            start = stop
            if excluded_ids is not None:
                keep_mask = self._ids[item_idx] != excluded_ids[query_idx]
                query_idx = query_idx[keep_mask]
                item_idx = item_idx[keep_mask]
            candidates = (
                query_idx,
                self._ids[item_idx],
                self._scores(queries, query_idx, item_idx),
            )
            top_k, ranks = _top_k_per_query(
                *map(np.concatenate, zip(top_k, candidates, strict=True)), k
            )
            thresholds[top_k[0][ranks == k - 1]] = top_k[2][ranks == k - 1]
        return top_k

    def _reduce(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading coordinates and residual norm. The dot product of two such rows bounds their score."""
        rotated = vectors @ self._axes
        return np.column_stack(
            [
                rotated[:, : self._leading],
                np.linalg.norm(rotated[:, self._leading :], axis=1),
            ]
        )

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        self.scored += len(query_idx)
        scores = np.empty(len(query_idx), np.int64)
        for start in range(0, len(query_idx), _PAIRS_AT_ONCE):
            pair_slice = slice(start, start + _PAIRS_AT_ONCE)
            scores[pair_slice] = np.einsum(
                "ij,ij->i",
                queries[query_idx[pair_slice]],
                self._vectors[item_idx[pair_slice]],
            )
        return scores


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    data_type = df.select(column(vector)).schema[0].dataType
    if not (
        isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, IntegralType)
    ):
        raise ValueError(f"{vector} must be an array of integers; quantize it first")
    vectors_df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector).cast("array<bigint>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors_df.filter(F.col("id").isNotNull() & (squared_norm <= 2.0**62))


def _block_count(df: DataFrame, vector: str, block_components: int) -> int:
    num_rows, max_dim = df.select(
        count(column(vector)), F.max(size(column(vector)))
    ).first()
    return 1 + num_rows * max(1, max_dim or 0) // block_components


def _search_blocks(
    query_rows: pa.Table, item_rows: pa.Table, k: int, exclude_same_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_rows) and len(item_rows):
        queries, items = np.split(
            _to_padded_matrix(query_rows["vector"], item_rows["vector"]),
            [len(query_rows)],
        )
        block = ItemBlock(item_rows["id"].to_numpy(), items)
        query_ids = query_rows["id"].to_numpy()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_slice = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, item_ids, scores = block.best(
                queries[query_slice],
                k,
                query_ids[query_slice] if exclude_same_id else None,
            )
            results.append([query_ids[query_slice][query_idx], item_ids, scores])
    return pa.table(list(np.hstack(results)), ["query_id", "item_id", "score"])


def _to_padded_matrix(*columns: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors from all columns as the rows of one zero-padded matrix."""
    chunks = [chunk for col in columns for chunk in col.chunks]
    dims = np.concatenate([chunk.value_lengths().to_numpy() for chunk in chunks])
    matrix = np.zeros((len(dims), max(1, dims.max())), np.int64)
    value_mask = np.arange(matrix.shape[1]) < dims[:, None]
    matrix[value_mask] = np.concatenate(
        [chunk.flatten().to_numpy() for chunk in chunks]
    )
    return matrix


def _top_k_per_query(
    query_idx: np.ndarray, item_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[tuple, np.ndarray]:
    """Return the top `k` rows for each query and their zero-based ranks."""
    order = np.lexsort((item_ids, -scores, query_idx))
    positions = np.arange(len(order))
    ranks = positions - np.maximum.accumulate(
        np.where(run_start_mask(query_idx[order]), positions, 0)
    )
    top_idx = order[ranks < k]
    return (query_idx[top_idx], item_ids[top_idx], scores[top_idx]), ranks[ranks < k]
