"""Rows of unequal length held in two flat arrays, the form in which tasks work on texts and token ids."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Row `i` is `values[offsets[i]:offsets[i + 1]]`. The offsets start at 0 and end at the number of values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: str = "u1") -> "Ragged":
        """The rows of a text or binary array as numbers of type `dtype`. A null is an empty row."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.lengths[rows]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64) * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """`counts[i]` numbers from `starts[i]` on, `step` apart, for one `i` after another."""
    numbers = np.repeat(starts - step * (np.cumsum(counts) - counts), counts)
    numbers += np.arange(0, step * len(numbers), step)
    return numbers


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each position is the first of a run of equal keys."""
    first = np.ones(len(keys[0]), bool)
    first[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return first


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows in slices that weigh at most `limit`. A heavier row is a slice of its own."""
    ends, start = np.cumsum(weights), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - weights[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Batches that arrive sorted by numeric `keys`, cut anew so that no key lies in two of them."""
    waiting = None
    for batch in filter(len, batches):
        rows = batch if waiting is None else pa.concat_batches([waiting, batch])
        last_group = int(
            np.flatnonzero(run_start_mask(*(rows[key].to_numpy() for key in keys)))[-1]
        )
        if last_group:
            yield rows[:last_group]
        waiting = rows[last_group:]
    if waiting is not None:
        yield waiting
