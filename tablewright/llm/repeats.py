"""Exact substring deduplication across a corpus, using a depth-limited suffix sort.

A window is the first `width` bytes of a suffix. Sorting suffixes to that depth groups equal windows, and all but the
first in each group are duplicates. Shuffling every suffix would cost `width` times the corpus size, so instead:

1. The most significant sort digit is the window's anchor (see `suffixes.segment_by_anchor`). About 35 adjacent windows
   share an anchor and are shuffled together as one segment. Anchors are counted first, without the text: a segment
   whose anchor occurs only once cannot contain duplicates and is filtered out.
2. The remaining segments are shuffled by anchor with their bytes, and each task sorts its suffixes on the remaining
   digits. Only first occurrences are emitted, so duplicate segments can be dropped at any stage, including before
   the shuffle. A skewed anchor with too many windows for one task is split by a hash of the whole window.
3. Windows that entered step 2 but were not emitted as first occurrences are removed from each document.

Hashes are used only for partitioning. Window equality is always determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tablewright.functions.names import column
from tablewright.llm.columns import SLICE_BYTES, pack_row_struct, unpack_row_struct
from tablewright.llm.ragged import (
    Ragged,
    run_start_mask,
    slice_by_weight,
    concat_ranges,
    rebatch_by_key,
)
from tablewright.llm.suffixes import mark_first_occurrences, segment_by_anchor
from tablewright.operators.joins import lookup_join
from tablewright.runtime.workspace import materialize

_ANCHOR_SCHEMA = "anchor bigint, doc bigint, start int, windows int, again boolean"
_SEGMENT_SCHEMA = "anchor bigint, doc bigint, tie bigint, start int, bytes binary"
_FIRST_OCCURRENCE_SCHEMA = "doc bigint, tie bigint, start int, windows int"
_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
)
_WINDOWS_PER_SORT = 2**16
_MAX_GROUP_WINDOWS = 2**20
# A batch position is encoded as row * _ROW_STRIDE + offset, so runs from different rows are never adjacent.
_ROW_STRIDE = np.int64(2**32)
_Runs = tuple[np.ndarray, np.ndarray]


def find_repeats(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 100,
    whole_characters: bool = False,
    max_group_windows: int = _MAX_GROUP_WINDOWS,
) -> DataFrame:
    """Replace the text column with its length (`n_bytes`), duplicate ranges (`spans`) and remaining bytes (`kept`).

    A byte is removed if it is part of a `width`-byte substring that also starts earlier, either in a document with a
    smaller integer id or at a lower offset in the same document. Substrings never cross documents, may overlap, and
    are matched against the original input. `spans` lists the maximal removed ranges as zero-based, end-exclusive
    (start, end) pairs. A span may split a character unless `whole_characters` trims it to character boundaries.

    A null text has zero bytes and stays null. Rows with the same id and text are treated as one document and get the
    same result. Different texts with the same id are ordered by text hash, and a row with a null id is assigned one
    above 2^62 from that hash. Other columns are passed through unless they collide with the three output columns.
    Empty input returns an empty result. `docs` is read twice and must return the same rows both times.
    """
    result_df = _deduplicate_substrings(
        docs, id_column, text, width, whole_characters, max_group_windows
    )
    return unpack_row_struct(
        result_df, n_bytes=col("n_bytes"), spans=col("spans"), kept=col("kept")
    )


def remove_repeats(
    docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", width: int = 100
) -> DataFrame:
    """Remove the spans found by `find_repeats`, trimmed to character boundaries, and drop rows left with no text.

    Rows whose text was already null or empty are retained, as are all other columns.
    """
    result_df = _deduplicate_substrings(
        docs, id_column, text, width, True, _MAX_GROUP_WINDOWS
    )
    retained_df = result_df.filter((col("n_bytes") == 0) | (length("kept") > 0))
    return unpack_row_struct(retained_df, **{text: col("kept").cast("string")}).select(
        *map(column, docs.columns)
    )


def _deduplicate_substrings(
    docs: DataFrame,
    id_column: str,
    text: str,
    width: int,
    whole_characters: bool,
    max_group_windows: int,
) -> DataFrame:
    if width < 1:
        raise ValueError("width must be positive")
    text_hash = xxhash64(column(text))
    doc_id = coalesce(
        column(id_column).cast("bigint"),
        shiftrightunsigned(text_hash, 2).bitwiseOR(2**62),
    )
    text_bytes = column(text).cast("binary").alias("bytes")
    # Every join below uses all of these columns and a non-nullable join key, so Spark shuffles the texts only once.
    texts_df = docs.select(
        doc_id.alias("doc"),
        text_hash.alias("tie"),
        text_bytes,
        pack_row_struct(docs.drop(text)),
    )

    shared_df = _find_shared_segments(texts_df, width)
    segments_df = _attach_segment_bytes(
        texts_df, shared_df, width, max_group_windows
    ).repartition("anchor")
    first_occurrences_df = segments_df.sortWithinPartitions("anchor").mapInArrow(
        partial(_sort_suffixes, width=width), _FIRST_OCCURRENCE_SCHEMA
    )
    first_by_doc_df = first_occurrences_df.groupBy("doc").agg(
        collect_list(struct("tie", "start", "windows")).alias("firsts")
    )
    candidates_df = _collect_candidates(shared_df).join(first_by_doc_df, "doc", "left")

    remove_spans = partial(
        _remove_repeated_spans, width=width, whole_characters=whole_characters
    )
    result_schema = StructType(
        [texts_df.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return texts_df.join(candidates_df, "doc", "left").mapInArrow(
        remove_spans, result_schema
    )


def _find_shared_segments(texts_df: DataFrame, width: int) -> DataFrame:
    """Return (anchor, doc, start, windows) for segments that may contain a duplicate window."""
    anchors_df = texts_df.select("doc", "bytes").mapInArrow(
        partial(_list_anchors, width=width), _ANCHOR_SCHEMA
    )
    # One segment per anchor and batch is enough to detect matches; partition the rest by document to avoid skew.
    anchor_window = Window.partitionBy("anchor", when(col("again"), col("doc")))
    flagged_df = anchors_df.withColumn(
        "shared", col("again").isNotNull() | (count("*").over(anchor_window) > 1)
    )
    return materialize(
        flagged_df.filter("shared").drop("again", "shared"), "shared-stretches"
    )


def _collect_candidates(shared_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return shared_df.groupBy("doc").agg(
        collect_set(struct("start", "windows")).alias("candidates"), *extra_aggs
    )


def _attach_segment_bytes(
    texts_df: DataFrame, shared_df: DataFrame, width: int, max_group_windows: int
) -> DataFrame:
    """Attach bytes to the shared segments, splitting those with a skewed anchor into re-keyed single windows."""

    def load_segments(candidates_df: DataFrame, crowded: bool) -> DataFrame:
        return texts_df.join(candidates_df, "doc").mapInArrow(
            partial(_extract_segments, width=width, crowded=crowded), _SEGMENT_SCHEMA
        )

    skew_flags_df = shared_df.groupBy("anchor").agg(
        (F.sum("windows") > max_group_windows).alias("is_crowded")
    )
    skewed_df = materialize(skew_flags_df.filter("is_crowded"), "crowded-anchors")
    if skewed_df.isEmpty():
        return load_segments(
            _collect_candidates(shared_df).withColumn(
                "crowded", array().cast("array<bigint>")
            ),
            False,
        )
    flagged_df = lookup_join(shared_df, skewed_df, ["anchor"])
    skewed_anchors = collect_set(when(col("is_crowded"), col("anchor"))).alias(
        "crowded"
    )
    grouped_segments = load_segments(
        _collect_candidates(flagged_df.filter("is_crowded"), skewed_anchors), True
    ).groupBy("anchor", "bytes")
    distinct_df = grouped_segments.agg(
        F.min(struct("doc", "tie", "start")).alias("first")
    ).select("anchor", "first.*", "bytes")
    windows_df = distinct_df.mapInArrow(
        partial(_split_into_windows, width=width), _SEGMENT_SCHEMA
    )
    return load_segments(_collect_candidates(flagged_df, skewed_anchors), False).union(
        windows_df
    )


def _list_anchors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor and location of every segment, without its bytes.

    `again` is true if the anchor appeared earlier in the batch, false if this is the first occurrence of an anchor
    that is known to recur, and null otherwise.
    """
    for batch in _slice_batches(batches):
        segments = segment_by_anchor(Ragged.from_binary(batch["bytes"]), width)
        _, first_idx, group_ids, counts = np.unique(
            segments.anchor, return_index=True, return_inverse=True, return_counts=True
        )
        seen_before = pa.array(
            first_idx[group_ids] != np.arange(len(group_ids)),
            mask=(counts[group_ids] == 1) & ~segments.recurs,
        )
        extent = segments.start.astype(np.int32), segments.windows.astype(np.int32)
        columns = [
            segments.anchor,
            batch["doc"].take(segments.row),
            *extent,
            seen_before,
        ]
        yield pa.record_batch(columns, ["anchor", "doc", "start", "windows", "again"])


def _extract_segments(
    batches: Iterator[pa.RecordBatch], width: int, crowded: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate segments with skewed anchors if `crowded` is true, or all other candidate segments if not."""
    for batch in _slice_batches(batches):
        texts = Ragged.from_binary(batch["bytes"])
        starts, ends = _get_candidate_runs(batch["candidates"], texts, width)
        passages = _extract_substrings(
            texts.values, _to_byte_offsets(texts, starts), ends - starts + width - 1
        )
        segments = segment_by_anchor(Ragged.from_binary(passages), width)
        is_selected = (
            np.isin(segments.anchor, batch["crowded"].flatten().to_numpy()) == crowded
        )
        positions = (starts[segments.row] + segments.start)[is_selected]
        data = _extract_substrings(
            texts.values,
            _to_byte_offsets(texts, positions),
            segments.windows[is_selected] + width - 1,
        )
        yield _deduplicate_segments(
            _build_segment_batch(
                segments.anchor[is_selected],
                batch,
                *np.divmod(positions, _ROW_STRIDE),
                data,
            )
        )


def _split_into_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each window's first occurrence in a batch as its own segment, anchored by a hash of all its bytes."""
    for batch in _slice_batches(batches, 2 * _WINDOWS_PER_SORT):
        batch, row_idx, offsets = _find_first_occurrences(batch, width)
        segment_bytes = Ragged.from_binary(batch["bytes"])
        data = _extract_substrings(
            segment_bytes.values, segment_bytes.offsets[row_idx] + offsets, width
        )
        anchors = np.fromiter(
            map(xxh3_64_intdigest, data.to_pylist()), np.uint64, len(data)
        ).view(np.int64)
        yield _build_segment_batch(
            anchors, batch, row_idx, batch["start"].to_numpy()[row_idx] + offsets, data
        )


def _sort_suffixes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows. The input segments must be sorted by anchor."""
    for batch in rebatch_by_key(batches, ["anchor"]):
        bounds = np.append(
            np.flatnonzero(run_start_mask(batch["anchor"].to_numpy())), len(batch)
        )
        window_counts = np.add.reduceat(
            Ragged.from_binary(batch["bytes"]).lengths - (width - 1), bounds[:-1]
        )
        for group_slice in slice_by_weight(window_counts, _WINDOWS_PER_SORT):
            segments, row_idx, offsets = _find_first_occurrences(
                batch[bounds[group_slice.start] : bounds[group_slice.stop]], width
            )
            run_starts = np.flatnonzero(
                run_start_mask(row_idx, offsets - np.arange(len(offsets)))
            )
            source_rows = segments.select(["doc", "tie", "start"]).take(
                row_idx[run_starts]
            )
            starts = source_rows["start"].to_numpy() + offsets[run_starts]
            lengths = np.diff(run_starts, append=len(row_idx))
            columns = [
                source_rows["doc"],
                source_rows["tie"],
                starts.astype(np.int32),
                lengths.astype(np.int32),
            ]
            yield pa.record_batch(columns, ["doc", "tie", "start", "windows"])


def _find_first_occurrences(
    batch: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the distinct segments, plus the segment index and offset of each window's first occurrence."""
    batch = _deduplicate_segments(batch)
    segment_bytes = Ragged.from_binary(batch["bytes"])
    window_counts = segment_bytes.lengths - (width - 1)
    starts = concat_ranges(segment_bytes.offsets[:-1], window_counts)
    row_idx = np.repeat(np.arange(len(batch)), window_counts)
    is_first = mark_first_occurrences(
        segment_bytes.values, starts, batch["anchor"].to_numpy()[row_idx], width
    )
    return (
        batch,
        row_idx[is_first],
        starts[is_first] - segment_bytes.offsets[row_idx[is_first]],
    )


def _deduplicate_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort segments in corpus order and deduplicate them by bytes, keeping the first occurrence."""
    order = np.lexsort([batch[name].to_numpy() for name in ("start", "tie", "doc")])
    _, first_idx = np.unique(
        batch["bytes"].dictionary_encode().indices.to_numpy()[order], return_index=True
    )
    return batch.take(order[np.sort(first_idx)])


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], width: int, whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        texts = Ragged.from_binary(batch["bytes"])
        starts, ends = _find_repeated_spans(batch, texts, width)
        if whole_characters:
            starts, ends = _trim_to_char_boundaries(texts, starts, ends)
        row_idx, start_offsets = np.divmod(starts, _ROW_STRIDE)
        bounds = np.searchsorted(row_idx, np.arange(len(texts) + 1))
        span_structs = pa.StructArray.from_arrays(
            [start_offsets, ends % _ROW_STRIDE], ["start", "end"]
        )
        spans = pa.ListArray.from_arrays(bounds, span_structs)

        endpoints = _to_byte_offsets(texts, np.column_stack([starts, ends]).ravel())
        keep_mask = np.repeat(
            np.arange(len(endpoints) + 1) % 2 == 0,
            np.diff(endpoints, prepend=0, append=len(texts.values)),
        )
        removed_before = np.concatenate([[0], np.cumsum(ends - starts)])[bounds]
        retained_bytes = Ragged(
            texts.values[keep_mask], texts.offsets - removed_before
        ).to_binary()
        retained_bytes = pc.if_else(batch["bytes"].is_valid(), retained_bytes, None)
        yield pa.record_batch(
            [batch["row"], texts.lengths, spans, retained_bytes],
            ["row", "n_bytes", "spans", "kept"],
        )


def _find_repeated_spans(batch: pa.RecordBatch, texts: Ragged, width: int) -> _Runs:
    first_occurrences = batch["firsts"].flatten()
    row_idx = batch["firsts"].value_parent_indices().to_numpy()
    is_same_text = (
        first_occurrences.field("tie").to_numpy() == batch["tie"].to_numpy()[row_idx]
    )
    starts = (row_idx * _ROW_STRIDE + first_occurrences.field("start").to_numpy())[
        is_same_text
    ]
    ends = starts + first_occurrences.field("windows").to_numpy()[is_same_text]
    # First occurrences are a subset of the candidates, so pairing their sorted endpoints gives the set difference.
    endpoints = np.sort(
        np.concatenate(
            [*_get_candidate_runs(batch["candidates"], texts, width), starts, ends]
        )
    )
    starts, ends = _merge_intervals(endpoints[0::2], endpoints[1::2])
    return _merge_intervals(starts, ends + width - 1)


def _get_candidate_runs(candidates: pa.ListArray, texts: Ragged, width: int) -> _Runs:
    """Return candidate window runs clipped to each text. Texts with the same id share a list, which is harmless."""
    flattened = candidates.flatten()
    row_idx = candidates.value_parent_indices().to_numpy()
    starts = flattened.field("start").to_numpy()
    ends = np.minimum(
        starts + flattened.field("windows").to_numpy(),
        texts.lengths[row_idx] - (width - 1),
    )
    return _merge_intervals(
        row_idx * _ROW_STRIDE + starts, row_idx * _ROW_STRIDE + ends
    )


def _trim_to_char_boundaries(
    texts: Ragged, starts: np.ndarray, ends: np.ndarray
) -> _Runs:
    is_continuation_byte = np.append(texts.values & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts + (
            is_continuation_byte[_to_byte_offsets(texts, starts)] & (starts < ends)
        )
        ends = ends - (
            is_continuation_byte[_to_byte_offsets(texts, ends)] & (starts < ends)
        )
    return _merge_intervals(starts, ends)


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> _Runs:
    """Merge overlapping or adjacent intervals and return them sorted, dropping empty ones."""
    starts, ends = np.sort(starts[starts < ends]), np.sort(ends[starts < ends])
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def _to_byte_offsets(texts: Ragged, positions: np.ndarray) -> np.ndarray:
    row_idx, offsets = np.divmod(positions, _ROW_STRIDE)
    return texts.offsets[row_idx] + offsets


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    raw = data.tobytes()
    return pa.array(
        [
            raw[start:end]
            for start, end in zip(
                starts.tolist(), (starts + lengths).tolist(), strict=True
            )
        ],
        pa.binary(),
    )


def _build_segment_batch(
    anchors: np.ndarray,
    source: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    data: pa.Array,
) -> pa.RecordBatch:
    columns = [
        anchors,
        source["doc"].take(row_idx),
        source["tie"].take(row_idx),
        starts.astype(np.int32),
        data,
    ]
    return pa.record_batch(columns, ["anchor", "doc", "tie", "start", "bytes"])


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_weight(
            Ragged.from_binary(batch["bytes"]).lengths, max_bytes
        ):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()
