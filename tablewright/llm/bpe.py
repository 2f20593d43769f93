"""Byte-level BPE codec with a speculate-and-verify encoder.

A token sequence is the BPE encoding of a word if and only if each adjacent pair is compatible: encoding the pair's
bytes in isolation yields the same two tokens. The encoder therefore tokenizes each word by greedy longest match,
verifies all adjacent pairs in a batch at once, and falls back to the merge rules only for words that fail the check.
"""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from tablewright.functions.names import ColumnOrName, column
from tablewright.llm.columns import map_bytes, to_valid_utf8
from tablewright.llm.memo import ID_TYPE, CachedWordEncoder
from tablewright.llm.merges import (
    MAX_VECTORIZED_BYTES,
    MergeRules,
    bytes_to_unicode,
    is_plain_bpe,
)
from tablewright.llm.pretokenizer import Pretokenizer
from tablewright.llm.ragged import Ragged, concat_ranges


def encode(text: ColumnOrName, tokenizer_json: str) -> Column:
    """Encode the full text with a byte-level BPE tokenizer into a binary column of token ids (see `tokens`).

    The ids match the reference library with `add_special_tokens=False`: special tokens that appear literally in the
    text map to their ids. Null or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Other
    tokenizer types raise ValueError.
    """
    return _apply_codec(
        to_valid_utf8(text),
        tokenizer_json,
        lambda codec, texts: codec.encode(texts).to_binary(),
        "binary",
    )


def decode(ids: ColumnOrName, tokenizer_json: str) -> Column:
    """Decode a binary column of token ids to text, including special tokens.

    Null yields an empty string. As in the reference library, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(codec: BytePairCodec, data: Ragged) -> pa.Array:
        return codec.decode(Ragged.from_binary(data.to_binary(), ID_TYPE))

    return _apply_codec(
        coalesce(column(ids), lit(b"")), tokenizer_json, decode_batch, "string"
    )


def encode_and_decode(text: ColumnOrName, tokenizer_json: str) -> Column:
    """Return a struct of the token `ids` and the text `decoded` from them, computed in a single UDF pass."""

    def round_trip_batch(codec: BytePairCodec, texts: Ragged) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids.to_binary(), codec.decode(ids)], ["ids", "decoded"]
        )

    return _apply_codec(
        to_valid_utf8(text),
        tokenizer_json,
        round_trip_batch,
        "struct<ids:binary,decoded:string>",
    )


def is_byte_level(config: dict) -> bool:
    """Check whether a tokenizer config is byte-level BPE with standard pre-tokenization and no extra options."""
    match config:
        case {
            "normalizer": None,
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            },
        }:
            return is_plain_bpe(config) and not config["model"].get(
                "end_of_word_suffix"
            )
    return False


class BytePairCodec:
    """Task-local BPE encoder and decoder."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        characters = bytes_to_unicode()
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        special = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        regular = {
            id_: token for token, id_ in vocabulary.items() if id_ not in special
        }
        id_to_bytes = {
            id_: token.translate(char_to_byte).encode("latin-1")
            for id_, token in regular.items()
        } | special
        # The last row is an empty sentinel for all unknown ids.
        self._spelling = Ragged.from_binary(
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary())
        )
        self._byte_ids = np.array([vocabulary[character] for character in characters])
        self._merges = MergeRules(config["model"])
        self._trie = _Trie(
            self._spelling,
            np.array([*self._byte_ids, *self._merges.reachable(), *special]),
        )
        self._pretokenizer = Pretokenizer(list(special.values()))
        self._memo = CachedWordEncoder(self._encode_words)

    def encode(self, texts: Ragged) -> Ragged:
        return self._memo.encode(texts, self._pretokenizer.word_starts(texts))

    def decode(self, ids: Ragged) -> pa.Array:
        token_bytes = self._spelling.take(
            np.minimum(ids.values, len(self._spelling) - 1)
        )
        data = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets]).to_binary()
        try:
            return data.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in data.to_pylist()]
            )

    def speculate(self, words: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each word's greedy tokenization and a mask of the words for which it equals the BPE encoding."""
        greedy = self._trie.longest_matches(words)
        word_idx = greedy.owners
        pairs = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        valid = np.ones(len(words), bool)
        valid[
            word_idx[
                pairs[
                    ~self._merges.compatible(
                        greedy.values[pairs], greedy.values[pairs + 1]
                    )
                ]
            ]
        ] = False
        return greedy, valid

    def _encode_words(self, unique_words: pa.Array) -> Ragged:
        words = Ragged.from_binary(unique_words)
        ids, valid = self.speculate(words)
        row_idx = np.arange(len(words))
        short = words.lengths <= MAX_VECTORIZED_BYTES
        for failed, merge in (
            (~valid & short, self._merges.apply_side_by_side),
            (~valid & ~short, self._merges.apply),
        ):
            if failed.any():
                failed_words = words.take(np.flatnonzero(failed))
                row_idx[failed] = len(ids) + np.arange(len(failed_words))
                ids = ids.followed_by(
                    merge(
                        Ragged(
                            self._byte_ids[failed_words.values], failed_words.offsets
                        )
                    )
                )
        ids = ids.take(row_idx)
        return Ragged(ids.values.astype(ID_TYPE), ids.offsets)


class _Trie:
    """Byte trie over the vocabulary. Each edge is keyed by (parent, byte), and its index is the child node's id."""

    def __init__(self, vocab: Ragged, ids: np.ndarray):
        node = np.zeros(len(ids), np.int64)
        edges = [np.array([-1])]
        terminals = []
        lengths = vocab.lengths
        for depth in range(lengths[ids].max()):
            level_edges, node = np.unique(
                node * 256 + vocab.values[vocab.offsets[ids] + depth],
                return_inverse=True,
            )
            node += sum(map(len, edges))
            edges.append(level_edges)
            is_terminal = lengths[ids] == depth + 1
            terminals.append((node[is_terminal], ids[is_terminal]))
            node, ids = node[~is_terminal], ids[~is_terminal]
        self._edges = pd.Index(np.concatenate(edges))
        self._token_at = np.full(len(self._edges), -1)
        for nodes, tokens in terminals:
            self._token_at[nodes] = tokens
        self._lengths = lengths

    def longest_matches(self, words: Ragged) -> Ragged:
        """Tokenize each word by greedy longest match. Very long words are chunked for vectorized matching."""
        chunk_counts = -(-words.lengths // MAX_VECTORIZED_BYTES)
        pos = concat_ranges(words.offsets[:-1], chunk_counts, MAX_VECTORIZED_BYTES)
        end = np.minimum(
            pos + MAX_VECTORIZED_BYTES, np.repeat(words.offsets[1:], chunk_counts)
        )
        token_by_offset = np.full(len(words.values), -1, np.int32)
        while len(pos):
            token_by_offset[pos] = token = self._longest(words.values, pos, end)
            pos = pos + self._lengths[token]
            pos, end = pos[pos < end], end[pos < end]
        starts = np.flatnonzero(token_by_offset >= 0)
        return Ragged(
            token_by_offset[starts].astype(np.int64),
            np.searchsorted(starts, words.offsets),
        )

    def _longest(
        self, data: np.ndarray, pos: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        best_match = np.empty(len(pos), np.int64)
        active = np.arange(len(pos))
        node = np.zeros(len(pos), np.int64)
        while len(active):
            node = self._edges.get_indexer(node * 256 + data[pos])
            token = np.where(node < 0, -1, self._token_at[node])
            best_match[active[token >= 0]] = token[token >= 0]
            can_extend = (node >= 0) & (pos + 1 < end[active])
            active = active[can_extend]
            node = node[can_extend]
            pos = pos[can_extend] + 1
        return best_match


def _apply_codec(
    data: Column,
    tokenizer_json: str,
    batch_fn: Callable[[BytePairCodec, Ragged], pa.Array],
    result_type: str,
) -> Column:
    if not is_byte_level(json.loads(tokenizer_json)):
        raise ValueError(
            "expected a plain byte-level BPE tokenizer; tokens.token_ids takes any kind"
        )
    return map_bytes(
        data, lambda: partial(batch_fn, BytePairCodec(tokenizer_json)), result_type
    )
