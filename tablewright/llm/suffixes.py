"""Task-local suffix operations: compute window anchors (minimizers) and sort suffixes up to the window width."""

from dataclasses import dataclass

import numpy as np

from tablewright.llm.ragged import Ragged, run_start_mask, concat_ranges

_DIGIT_BYTES = 8
# Positions hashed per block, kept small so that the intermediate arrays fit in the CPU cache.
_BLOCK_SIZE = 2**15
_MAX_SEGMENT_WINDOWS = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Segments:
    """Runs of consecutive windows. Two windows in a segment can be equal only if its anchor `recurs` within it."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def mark_first_occurrences(
    data: np.ndarray, starts: np.ndarray, leading_digits: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask over `starts` marking the first listed occurrence of each `width`-byte window of `data`.

    Uses a most-significant-digit radix sort. The first digit comes from `leading_digits`, which must match for equal
    windows, and each subsequent digit is the next eight bytes. Each pass reorders only the groups whose digits differ
    and drops singleton groups. The groups remaining at depth `width` are exactly the duplicate windows, and because
    every pass is stable, each group starts with its first occurrence.
    """
    words = _eight_byte_view(
        np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)]), ">u8"
    )
    order = np.argsort(leading_digits, kind="stable")
    is_group_start = run_start_mask(leading_digits[order])
    for depth in range(0, width, _DIGIT_BYTES):
        is_candidate = ~(is_group_start & np.append(is_group_start[1:], True))
        order = order[is_candidate]
        is_group_start = is_group_start[is_candidate]
        digits = words[starts[order] + depth] >> np.uint64(
            8 * max(0, depth + _DIGIT_BYTES - width)
        )
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(order) + 1, bool)
        needs_sort[group_ids[run_start_mask(digits) & ~is_group_start]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        sorted_idx = unsorted_idx[
            np.lexsort((digits[unsorted_idx], group_ids[unsorted_idx]))
        ]
        order[unsorted_idx], digits[unsorted_idx] = (
            order[sorted_idx],
            digits[sorted_idx],
        )
        is_group_start |= run_start_mask(digits)
    is_first = np.ones(len(starts), bool)
    is_first[order[~is_group_start]] = False
    return is_first


def segment_by_anchor(texts: Ragged, width: int) -> Segments:
    """Group all `width`-byte windows into segments of consecutive windows with the same anchor.

    A window's anchor is its minimizer: the minimum hash among its substrings of about a third of its width. It depends
    only on the window's bytes, so equal windows have equal anchors, and adjacent windows usually share one.
    """
    change_points, anchors, expiries = _scan_anchors(texts.values, width)
    row_ends = texts.offsets[1:] - (width - 1)
    starts = np.sort(
        np.concatenate([change_points, texts.offsets[:-1][texts.lengths >= width]]),
        kind="stable",
    )
    starts = starts[run_start_mask(starts)]
    row_idx = np.searchsorted(texts.offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(texts.values))[: len(starts)], row_ends[row_idx]
    )
    # If a run continues after its anchor leaves the sliding window, the anchor must occur in it again.
    recurs = np.searchsorted(expiries, ends - 1) > np.searchsorted(expiries, starts)

    segment_counts = -(-np.maximum(ends - starts, 0) // _MAX_SEGMENT_WINDOWS)
    row_idx, ends, recurs = (
        np.repeat(values, segment_counts) for values in (row_idx, ends, recurs)
    )
    starts = concat_ranges(starts, segment_counts, _MAX_SEGMENT_WINDOWS)
    segment_anchors = anchors[np.searchsorted(change_points, starts, side="right") - 1]
    window_counts = np.minimum(ends - starts, _MAX_SEGMENT_WINDOWS)
    return Segments(
        row_idx, starts - texts.offsets[row_idx], window_counts, segment_anchors, recurs
    )


def _scan_anchors(
    data: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets where the anchor changes, those anchors, and the offsets of windows starting at an anchor."""
    ngram_size = 1 << (max(1, width // 3).bit_length() - 1)
    num_windows = len(data) - width + 1
    words = _eight_byte_view(
        np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)]), "<u8"
    )
    blocks = [np.empty((3, 0), np.int64)]
    for start in range(0, num_windows, _BLOCK_SIZE):
        size = min(_BLOCK_SIZE, num_windows - start)
        hashes = _hash_ngrams(words[start : start + size + width - 1], ngram_size)
        min_hashes = _sliding_minimum(hashes, width - ngram_size + 1)[:size]
        change_points = np.flatnonzero(run_start_mask(min_hashes))
        blocks.append(
            (
                start + change_points,
                min_hashes[change_points],
                start + np.flatnonzero(hashes[:size] == min_hashes),
            )
        )
    change_points, anchors, expiries = map(np.concatenate, zip(*blocks, strict=True))
    is_new_anchor = run_start_mask(anchors)
    return change_points[is_new_anchor], anchors[is_new_anchor], expiries


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram at each position by doubling the bytes covered. `ngram_size` must be a power of two."""
    hashes = _mix(
        (words << np.uint64(8 * max(0, _DIGIT_BYTES - ngram_size))) + _HASH_MULTIPLIER
    )
    covered = _DIGIT_BYTES
    while covered < ngram_size:
        hashes = _mix(hashes[:-covered] * _HASH_MULTIPLIER + hashes[covered:])
        covered *= 2
    return hashes.view(np.int64)


def _mix(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(31)
    values *= _HASH_MULTIPLIER
    return values


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _eight_byte_view(padded: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view whose element `i` is the integer stored in bytes `i` through `i + 7`."""
    return np.ndarray(len(padded) - _DIGIT_BYTES + 1, dtype, padded, strides=(1,))
