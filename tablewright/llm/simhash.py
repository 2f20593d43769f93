"""Near-duplicate document detection, using SimHash fingerprints and covering locality-sensitive hashing.

For a radius r, there is a family of 2^(r+1) - 1 bit masks such that any two fingerprints within Hamming distance r are
equal under at least one mask (Pagh, "Locality-sensitive Hashing without False Negatives", 2016). Comparing only the
fingerprints that match under some mask therefore produces no false negatives.

Fingerprints are deduplicated before bucketing. An oversized bucket is split with another mask family over the bits its
mask excluded. Each task emits a spanning forest of the edges it finds instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, struct, xxhash64
from xxhash import xxh64_intdigest

from tablewright.functions.names import ColumnOrName, column, constant
from tablewright.llm.columns import (
    pack_row_struct,
    map_bytes,
    unpack_row_struct,
    to_utf8,
)
from tablewright.llm.components import connected_components, label_local_components
from tablewright.llm.ragged import Ragged, run_start_mask, rebatch_by_key
from tablewright.operators.joins import lookup_join, anti_join
from tablewright.runtime.workspace import materialize
from tablewright.sources.tables import create_literal_table

_SEED = 42
_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_COLUMNS = ["mask", "key"]


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A text with fewer than
    `shingle_words` words is a single shingle. A text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_batch(texts: Ragged) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.lower().split(), shingle_words)
            for text in texts.to_binary().to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_bytes(to_utf8(text), lambda: fingerprint_batch, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 3
) -> DataFrame:
    """Return (id, fingerprint, component_id) per row, connecting rows whose `simhash` differs in at most `radius` bits.

    `component_id` is the minimum id in the row's connected component. Rows with null ids are included, and a component
    made up only of such rows has a null id. Texts without words all have fingerprint 0 and so share a component.
    Duplicate rows are preserved and other columns are ignored. Empty input returns an empty result.
    """
    members_df = _assign_components(docs, id_column, text, shingle_words, radius)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("id").alias("component_id")
    )
    labeled_df = lookup_join(members_df, component_ids_df, ["component"], "inner")
    return labeled_df.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each component of `find_near_duplicate_groups`.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by hashes of the text and the row.
    """
    members_df = _assign_components(docs, id_column, text, shingle_words, radius)
    sort_key = struct(col("id").isNull().alias("unnamed"), "id", "checksum")
    representatives_df = (
        members_df.groupBy("component")
        .agg(F.min(sort_key).alias("rank"))
        .select("rank.*")
    )
    # The window and the join use the same non-nullable keys, so the texts are shuffled only once.
    join_keys = ["id_hash", "checksum"]
    id_hash = xxhash64("id")
    keyed_df = docs.select(
        pack_row_struct(docs), *_identity_columns(id_column, text)
    ).withColumn("id_hash", id_hash)
    row_number = F.row_number().over(
        Window.partitionBy(join_keys).orderBy(xxhash64(col("row").cast("string")))
    )
    distinct_df = keyed_df.withColumn("copy", row_number).filter("copy = 1")
    return unpack_row_struct(
        distinct_df.join(
            representatives_df.withColumn("id_hash", id_hash), join_keys, "left_semi"
        )
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks that extend `base_mask` such that any `radius` other bits are all excluded by at least one mask.

    Each bit outside `base_mask` is assigned a non-zero binary vector of length `radius` + 1, and mask v includes the
    bits whose vector has an odd dot product with v. Any `radius` vectors are orthogonal to some non-zero v. Unit
    vectors are assigned first, so every mask adds at least one bit even when few bits remain.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    assignments = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    masks = (
        base_mask
        | sum(1 << bit for bit, vector in assignments if (vector & v).bit_count() % 2)
        for v in vectors
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket: int = 2048
) -> DataFrame:
    """Return edges (a, b) between `fingerprint` values that give the same components as all pairs within `radius` bits.

    Pairwise comparisons are limited to buckets of at most `max_bucket` fingerprints.
    """
    if not 0 <= radius <= 7 or max_bucket < 2**radius:
        raise ValueError(
            "radius must be from 0 to 7, and max_bucket at least 2 to that power"
        )
    spark = fingerprints_df.sparkSession
    initial_masks = explode(
        constant(build_covering_masks(radius), "array<bigint>")
    ).alias("mask")
    pending_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .select("fingerprint", initial_masks)
    )
    bucketed_df = None
    while True:
        keyed_df = pending_df.withColumn(
            "key", col("fingerprint").bitwiseAND(col("mask"))
        )
        bucket_sizes_df = keyed_df.groupBy(_BUCKET_COLUMNS).count()
        oversized_buckets_df = materialize(
            bucket_sizes_df.filter(col("count") > max_bucket).drop("count"),
            "overfull-buckets",
        )
        masks = [
            row.mask for row in oversized_buckets_df.select("mask").distinct().collect()
        ]
        within_limit_df = (
            anti_join(keyed_df, oversized_buckets_df, _BUCKET_COLUMNS)
            if masks
            else keyed_df
        )
        bucketed_df = (
            within_limit_df
            if bucketed_df is None
            else bucketed_df.unionByName(within_limit_df)
        )
        if not masks:
            break
        refinements = [
            (mask, refined_mask)
            for mask in masks
            for refined_mask in build_covering_masks(radius, mask)
        ]
        over_limit_df = lookup_join(
            keyed_df, oversized_buckets_df, _BUCKET_COLUMNS, "inner"
        )
        refined_df = over_limit_df.join(
            broadcast(
                create_literal_table(spark, refinements, "mask bigint, finer bigint")
            ),
            "mask",
        )
        pending_df = materialize(
            refined_df.select("fingerprint", col("finer").alias("mask")).distinct(),
            "finer-buckets",
        )
    sorted_df = bucketed_df.repartition(*_BUCKET_COLUMNS).sortWithinPartitions(
        _BUCKET_COLUMNS
    )
    return sorted_df.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "a bigint, b bigint"
    )


def _identity_columns(id_column: str, text: str) -> list[Column]:
    return [column(id_column).alias("id"), xxhash64(to_utf8(text)).alias("checksum")]


def _assign_components(
    docs: DataFrame, id_column: str, text: str, shingle_words: int, radius: int
) -> DataFrame:
    """Return (id, checksum, fingerprint, component) per row, labeling each component with its minimum fingerprint."""
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(*_identity_columns(id_column, text), fingerprint), "simhashes"
    )
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, radius)
    ).toDF("fingerprint", "component")
    components_df = materialize(components_df, "linked-fingerprints")
    members_df = lookup_join(
        fingerprints_df, components_df, ["fingerprint"]
    ).withColumn("component", coalesce("component", "fingerprint"))
    return materialize(members_df, "simhash-components")


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        stop = min(num_shingles, start + _SHINGLE_BATCH_SIZE)
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + offset : stop + offset]
                    for offset in range(shingle_size)
                ),
                strict=True
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, stop - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, _BUCKET_COLUMNS):
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        left, right = _find_close_pairs(
            fingerprints,
            run_start_mask(*(batch[name].to_numpy() for name in _BUCKET_COLUMNS)),
            radius,
        )
        roots = nodes[
            label_local_components(len(nodes), node_idx[left], node_idx[right])
        ]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _find_close_pairs(
    fingerprints: np.ndarray, is_bucket_start: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-bucket index pairs within `radius` bits, comparing rows 1, 2, ... apart in all buckets at once."""
    fingerprints = fingerprints.view(np.uint64)
    is_boundary = np.append(is_bucket_start, True)
    row_idx = np.arange(len(fingerprints))
    left = []
    right = []
    for offset in count(1):
        row_idx = row_idx[~is_boundary[row_idx + offset]]
        match_idx = row_idx[
            np.bitwise_count(fingerprints[row_idx] ^ fingerprints[row_idx + offset])
            <= radius
        ]
        left.append(match_idx)
        right.append(match_idx + offset)
        if not len(row_idx):
            return np.concatenate(left), np.concatenate(right)
