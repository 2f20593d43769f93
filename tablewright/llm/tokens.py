"""Tokenize text using any tokenizer file from the `tokenizers` library.

Token IDs are stored in binary columns as little-endian uint32 values, the format that trainers memory-map.
"""

import json
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import floor, length
from tokenizers import Tokenizer

from tablewright.functions.names import ColumnOrName, column
from tablewright.llm.bpe import BytePairCodec, is_byte_level
from tablewright.llm.columns import map_bytes, to_valid_utf8
from tablewright.llm.memo import ID_BYTES, ID_TYPE, CachedWordEncoder
from tablewright.llm.merges import (
    MAX_VECTORIZED_BYTES,
    MergeRules,
    bytes_to_unicode,
    is_plain_bpe,
)
from tablewright.llm.ragged import Ragged

# Normalizers and split pattern used by lowercasing tokenizers with an end-of-word suffix.
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# These tokenizers only lowercase a sequence of Latin-1 letters and never split it during pre-tokenization.
_PLAIN_WORD_PATTERN = r"\A[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. `folder` defaults to the TOKENIZER_DIR environment variable.

    The file is read only on the driver, and its contents are sent to the tasks.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_ids(text: ColumnOrName, tokenizer: str) -> Column:
    """Return the token IDs that `tokenizers` produces, without added special tokens, truncation or padding.

    Null text produces no IDs. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return map_bytes(
        to_valid_utf8(text),
        partial(_build_task_encoder, tokenizer, Ragged.to_binary),
        "binary",
    )


def token_count(text: ColumnOrName, tokenizer: str) -> Column:
    """Count the tokens that `token_ids` produces for each text."""
    return map_bytes(
        to_valid_utf8(text),
        partial(_build_task_encoder, tokenizer, lambda ids: pa.array(ids.lengths)),
        "bigint",
    )


def count_token_ids(ids: ColumnOrName) -> Column:
    """Count the token IDs in each value of a binary column."""
    return floor(length(column(ids)) / ID_BYTES)


def build_encoder(tokenizer: str) -> Callable[[Ragged], Ragged]:
    """Build the function that encodes texts as token IDs within a task.

    Two common BPE variants use a per-word cache, which encodes each distinct word once and is several times faster.
    All other tokenizers encode the full text.
    """
    config = json.loads(tokenizer)
    if is_byte_level(config):
        return BytePairCodec(tokenizer).encode
    library = Tokenizer.from_str(tokenizer)
    library.no_truncation()
    library.no_padding()
    if not _is_word_end_bpe(config):
        return partial(_encode_with_library, library)
    cached_encoder = CachedWordEncoder(_WordEndEncoder(config["model"], library).encode)
    return lambda texts: cached_encoder.encode(texts, _find_word_starts(texts))


class _WordEndEncoder:
    """Vectorized BPE encoder that falls back to `tokenizers` for words that need normalizing or splitting."""

    def __init__(self, model: dict, library: Tokenizer):
        self._library = library
        self._merges = MergeRules(model)
        self._inner_ids = np.array(
            [model["vocab"][char] for char in bytes_to_unicode()]
        )
        self._final_ids = np.array(
            [
                model["vocab"][char + model["end_of_word_suffix"]]
                for char in bytes_to_unicode()
            ]
        )

    def encode(self, distinct_words: pa.Array) -> Ragged:
        words = distinct_words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain &= Ragged.from_binary(words).lengths <= MAX_VECTORIZED_BYTES
        ids = _encode_with_library(
            self._library, Ragged.from_binary(words.filter(~is_plain))
        )
        if is_plain.any():
            normalized = Ragged.from_binary(
                pc.utf8_lower(pc.ascii_ltrim_whitespace(words.filter(is_plain)))
            )
            symbols = self._inner_ids[normalized.values]
            last_indices = normalized.offsets[1:] - 1
            symbols[last_indices] = self._final_ids[normalized.values[last_indices]]
            ids = ids.followed_by(
                self._merges.apply_side_by_side(Ragged(symbols, normalized.offsets))
            )
        source_indices = (
            np.where(
                is_plain, np.cumsum(is_plain) + (~is_plain).sum(), np.cumsum(~is_plain)
            )
            - 1
        )
        return Ragged(ids.values.astype(ID_TYPE), ids.offsets).take(source_indices)


def _build_task_encoder(
    tokenizer: str, present: Callable[[Ragged], pa.Array]
) -> Callable[[Ragged], pa.Array]:
    encode = build_encoder(tokenizer)
    return lambda texts: present(encode(texts))


def _encode_with_library(library: Tokenizer, texts: Ragged) -> Ragged:
    encodings = (
        library.encode(text.decode(), add_special_tokens=False)
        for text in texts.to_binary().to_pylist()
    )
    ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
    return Ragged.of_lengths(
        np.concatenate([np.empty(0, ID_TYPE), *ids]), list(map(len, ids))
    )


def _find_word_starts(texts: Ragged) -> np.ndarray:
    """Return a mask of safe split points for end-of-word BPE: spaces, line feeds, and '.' or ',' after a-z."""
    previous = texts.values[:-1]
    current = texts.values[1:]
    ends_clause = (
        ((current == ord(".")) | (current == ord(",")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    is_start = np.zeros(len(texts.values) + 1, bool)
    is_start[1:-1] = (current == ord(" ")) | (current == ord("\n")) | ends_clause
    is_start[texts.offsets] = True
    return is_start[:-1]


def _is_word_end_bpe(config: dict) -> bool:
    match config:
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {"type": "ByteLevel", "add_prefix_space": False},
                ]
            },
            "model": {"end_of_word_suffix": str()},
        }:
            preserves_added_tokens = all(
                re.fullmatch(r"<[\w|/]+>", token["content"])
                for token in config["added_tokens"]
            )
            has_standard_preprocessing = (normalizers, pattern) == (
                _WORD_END_NORMALIZERS,
                _WORD_END_PATTERN,
            )
            return (
                has_standard_preprocessing
                and preserves_added_tokens
                and is_plain_bpe(config)
            )
    return False
