"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Packing depends only on chunk lengths, which take at most `capacity` distinct values. The plan is therefore built from
a length histogram, regardless of corpus size: fill one sequence as tightly as the remaining lengths allow, repeat
that pattern as often as the counts permit, and continue with the remainder. Chunks of each length are then ranked
across the cluster, and a chunk's rank determines its sequence and offset.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tablewright.functions.names import column, constant
from tablewright.llm.columns import (
    pack_row_struct,
    map_bytes,
    unpack_row_struct,
    to_valid_utf8,
)
from tablewright.llm.memo import ID_BYTES
from tablewright.llm.ragged import Ragged, concat_ranges
from tablewright.llm.tokens import build_encoder, count_token_ids
from tablewright.runtime.workspace import materialize
from tablewright.sources.tables import create_literal_table

_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, repeats bigint, first_sequence bigint, offset bigint, copies bigint"


@dataclass(frozen=True)
class PackingPattern:
    """The chunk counts by length for one sequence, and the number of sequences that use this pattern."""

    pieces: Counter
    repeats: int


def chunk_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Returns (id, start, length, doc_tokens, ids). A document that fits in one sequence is never split. Null or empty
    text yields only `end_id`. Each row is a document, even if its id is null or duplicated. Other columns are ignored.
    """

    def build_chunker():
        encode = build_encoder(tokenizer)
        return lambda texts: _pieces(encode(texts), capacity, end_id)

    chunk_struct = map_bytes(
        to_valid_utf8(text), build_chunker, "struct<tokens:bigint,pieces:array<binary>>"
    )
    chunked_docs = docs.select(column(id_column).alias("id"), chunk_struct.alias("cut"))
    chunks = chunked_docs.select(
        "id", "cut.tokens", posexplode_outer("cut.pieces").alias("index", "ids")
    )
    return chunks.select(
        col("id").alias(id_column),
        (col("index").cast("bigint") * capacity).alias("start"),
        count_token_ids("ids").alias("length"),
        col("tokens").alias("doc_tokens"),
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    *,
    length: str = "length",
    rows_per_cell: int = 4096,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, both starting at 0 with no gaps.

    Chunks of equal length are ordered by row hash, so the result is independent of input order and partitioning. To
    handle skew, each length is ranked in salted buckets with a target size of up to `rows_per_cell` rows. Duplicate
    rows are placed separately. Chunks whose length is null or below 1 get nulls; chunks longer than `capacity` raise
    ValueError. Existing `sequence_id` and `offset` columns are overwritten. Empty input produces empty output.
    """
    spark = chunks.sparkSession
    hashable_cols = [
        column(name)
        for name, dtype in chunks.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    size = greatest(column(length).cast("bigint"), lit(0))
    row_hash = xxhash64(*hashable_cols)
    hashed = materialize(
        chunks.select(
            pack_row_struct(chunks), size.alias("length"), row_hash.alias("lot")
        ),
        "pieces",
    )
    counts = dict(hashed.groupBy(least("length", lit(capacity + 1))).count().collect())
    if capacity + 1 in counts:
        raise ValueError(
            f"{counts[capacity + 1]} pieces are longer than {capacity}; cut them first"
        )

    totals = (counts.get(n, 0) for n in range(capacity + 1))
    num_buckets = constant(
        [1 + max(math.isqrt(total), total // rows_per_cell) for total in totals],
        "array<int>",
    )
    salted = hashed.withColumn(
        "cell", pmod("lot", num_buckets[col("length").cast("int")])
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "cell")
        .count()
        .select("length", "cell", preceding_rows.alias("lift"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "cell").orderBy("lot")) - 1
    )
    ranked = salted.withColumn("in_cell", rank_in_bucket).join(
        bucket_offsets, ["length", "cell"]
    )

    # Plan size depends only on `capacity`, up to a logarithmic factor in the counts.
    plan = minimum_slack_patterns({n: counts[n] for n in counts if n}, capacity)
    placements = create_literal_table(
        spark, _iter_placements(plan), _PLACEMENT_SCHEMA
    ).withColumnRenamed("length", "seat_length")
    slot = col("lift") + col("in_cell") - col("first_rank")
    join_cond = (
        (col("length") == col("seat_length"))
        & (slot >= 0)
        & (slot < col("repeats") * col("copies"))
    )
    return unpack_row_struct(
        ranked.join(broadcast(placements), join_cond, "left"),
        sequence_id=col("first_sequence") + call_function("div", slot, col("copies")),
        offset=col("offset") + slot % col("copies") * col("length"),
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per packed sequence, with its token `ids` padded to `capacity` and its chunk `lengths`."""
    chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    padding = pad_id.to_bytes(ID_BYTES, "little")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(chunks)
    )
    return sequences.select(
        "sequence_id",
        rpad(ids, capacity * ID_BYTES, lit(padding)).alias("ids"),
        col("pieces.length").alias("lengths"),
    )


def minimum_slack_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that cover a length histogram. Each includes the longest remaining chunk and minimizes slack."""
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        chunk_counts = _find_best_fill(remaining, capacity - longest)
        remaining[longest] += 1
        chunk_counts[longest] += 1
        repeats = min(
            remaining[length] // copies for length, copies in chunk_counts.items()
        )
        for length, copies in chunk_counts.items():
            remaining[length] -= repeats * copies
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(chunk_counts, repeats)


def _find_best_fill(remaining: dict[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths with the largest sum not exceeding `capacity`, using bitset subset sum.

    Lengths are tried in descending order, in bundles of 1, 2, 4, ... copies. The search stops at the first exact fit,
    which saves short chunks for the gaps that only they can fill.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, copies in _iter_bundles(remaining, capacity):
        steps.append((length, copies, sums))
        sums |= (sums << length * copies) & capacity_mask
        if sums >> capacity:
            break
    total, selected = sums.bit_length() - 1, Counter()
    for length, copies, prev_sums in reversed(steps):
        if not prev_sums >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def _iter_bundles(
    remaining: dict[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    for length in filter(capacity.__ge__, remaining):
        available = min(remaining[length], capacity // length)
        copies = 1
        while available:
            yield length, copies
            available -= copies
            copies = min(2 * copies, available)


def _iter_placements(plan: Iterator[PackingPattern]) -> Iterator[tuple]:
    """Yield one row per pattern and length, mapping a range of chunk ranks to sequences and offsets."""
    sequence_id, next_rank = 0, Counter()
    for pattern in plan:
        offset = 0
        for length, copies in sorted(pattern.pieces.items(), reverse=True):
            yield length, next_rank[
                length
            ], pattern.repeats, sequence_id, offset, copies
            next_rank[length] += pattern.repeats * copies
            offset += length * copies
        sequence_id += pattern.repeats


def _pieces(ids: Ragged, capacity: int, end_id: int) -> pa.Array:
    with_eos = Ragged.of_lengths(
        np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
    )
    counts = -(-with_eos.lengths // capacity)
    offsets = np.append(
        concat_ranges(with_eos.offsets[:-1], counts, capacity), len(with_eos.values)
    )
    chunks = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)), Ragged(with_eos.values, offsets).to_binary()
    )
    return pa.StructArray.from_arrays(
        [pa.array(with_eos.lengths), chunks], ["tokens", "pieces"]
    )
