"""The word boundaries of byte-level BPE, found for a whole batch at once.

They are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

applied between special tokens. In other words, a word is a run of letters, digits, other signs or white space, the
last white space before a word is taken from its run, and a contraction is a word of its own.
"""

import re
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, normalizers

from tablewright.llm.ragged import Ragged, run_start_mask

_UNKNOWN, _OTHER, _LETTER, _DIGIT, _WHITE = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _WHITE: r"\s"}
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class Pretokenizer:
    """Splits UTF-8 texts within a task."""

    def __init__(self, special_tokens: Sequence[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._class_of = np.full(0x110000, _UNKNOWN, np.uint8)
        self._classify(np.arange(128))

    def word_starts(self, texts: Ragged) -> np.ndarray:
        """For each byte, whether a word starts there."""
        data, size = texts.values, len(texts.values)
        specials = self._special_spans(texts)
        fixed = np.zeros(size + 1, bool)
        fixed[texts.offsets] = fixed[specials.ravel()] = True
        kind = self._classes(data)
        starts = fixed.copy()
        starts[:size] |= run_start_mask(kind)

        after_white = 1 + np.flatnonzero(
            (kind[:-1] == _WHITE) & (kind[1:] != _WHITE) & ~fixed[1:size]
        )
        last_white = after_white - 1
        for _ in range(2):
            last_white -= data[last_white] & 0xC0 == 0x80
        starts[last_white] = True
        starts[after_white[data[last_white] == ord(" ")]] = False

        quotes = np.flatnonzero((data == ord("'")) & starts[:size])
        for contraction in _CONTRACTIONS:
            found = quotes
            for shift, byte in enumerate(contraction[1:], 1):
                found = found[~fixed[found + shift]]
                found = found[data[found + shift] == byte]
            starts[found + 1], starts[found + len(contraction)] = False, True

        for start, end in specials:
            starts[start + 1 : end] = False
        return starts[:size]

    def _special_spans(self, texts: Ragged) -> np.ndarray:
        spans = []
        if self._special and self._special.search(texts.values):
            for start, end in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
                spans += [
                    match.span()
                    for match in self._special.finditer(texts.values, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """For each byte, the class of the character that it belongs to."""
        kind = np.frombuffer(
            bytearray(data).translate(self._class_of[:256].tobytes()), np.uint8
        )
        wide = np.flatnonzero(data >= 0x80)
        points = np.frombuffer(data[wide].tobytes().decode().encode("utf-32-le"), "<u4")
        self._classify(np.unique(points[self._class_of[points] == _UNKNOWN]))
        kind[wide] = np.repeat(
            self._class_of[points], 2 + (points >= 0x800) + (points >= 0x10000)
        )
        return kind

    def _classify(self, points: np.ndarray) -> None:
        """Classes come from the library's own regular expressions, as Python's follow another Unicode version."""
        self._class_of[points] = _OTHER
        for kind, pattern in _CLASS_PATTERNS.items():
            members = normalizers.Replace(Regex(f"[^{pattern}]"), "").normalize_str(
                "".join(map(chr, points))
            )
            self._class_of[list(map(ord, members))] = kind
