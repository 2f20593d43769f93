"""Per-task cache of word encodings, to avoid re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tablewright.llm.ragged import Ragged

ID_TYPE = "<u4"
ID_BYTES = 4
_MAX_CACHED_WORDS = 2**18


class CachedWordEncoder:
    """Encodes texts word by word with an LFU cache. Only cache misses are passed to `encode_words`."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], Ragged],
        capacity: int = _MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = Ragged(np.empty(0, ID_TYPE), np.zeros(1, np.int64))
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: Ragged, word_start_mask: np.ndarray) -> Ragged:
        """Return the token ids of each text, given a per-byte mask of word starts."""
        word_offsets = np.append(np.flatnonzero(word_start_mask), len(texts.values))
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, Ragged(texts.values, word_offsets).to_binary()]
        ).dictionary_encode()
        self._words, cache_indices = (
            encoded.dictionary,
            encoded.indices.to_numpy()[num_cached:],
        )
        if len(self._words) > num_cached:
            self._ids = self._ids.followed_by(
                self._encode_words(self._words[num_cached:])
            )
        ids = self._ids.take(cache_indices)
        self._count_and_forget(cache_indices)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(word_offsets, texts.offsets)]
        )

    def _count_and_forget(self, cache_indices: np.ndarray) -> None:
        counts = np.bincount(cache_indices, minlength=len(self._words))
        counts[: len(self._uses)] += self._uses
        self._uses = counts
        # Weight entries by token count, so long words use more of the cache capacity.
        weights = 1 + self._ids.lengths // 8
        if weights.sum() > self._capacity:
            by_frequency = np.argsort(-counts, kind="stable")
            retained = by_frequency[
                np.cumsum(weights[by_frequency]) <= self._capacity * 3 // 4
            ]
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                counts[retained],
            )
