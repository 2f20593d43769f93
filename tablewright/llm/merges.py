"""Vectorized application and validation of BPE merge rules."""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from tablewright.llm.ragged import Ragged, run_start_mask

# Vectorized encoding advances every word by one token or merge per step, so longer words would stall the batch.
MAX_VECTORIZED_BYTES = 256
_NO_MERGE_RANK = 2**30


def bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character. Visible characters map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def is_plain_bpe(config: dict) -> bool:
    """Return whether the tokenizer always applies its BPE merges and matches special tokens literally."""
    model = config["model"]
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("lstrip", "rstrip", "single_word")
    ]
    return model.get("type") == "BPE" and not any(options)


class MergeRules:
    """BPE merge rules from the `model` section of a tokenizer config, ranked in the order they are listed."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        self._left, self._right, self._result = rules.reshape(-1, 3).T
        self._tokens = max(vocab.values()) + 1
        self._pairs = pd.Index(self._left * self._tokens + self._right)
        self._made_at = np.full(self._tokens, -1)
        self._made_at[self._result] = np.arange(len(rules))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._tokens + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def reachable(self) -> np.ndarray:
        """Return the merged tokens whose bytes encode back to the same token. No other merged token can be emitted."""
        ranks = np.arange(len(self._result))
        parts_rank_earlier = (
            np.maximum(self._made_at[self._left], self._made_at[self._right]) < ranks
        )
        if not (parts_rank_earlier & (self._made_at[self._result] == ranks)).all():
            raise ValueError(
                "every token must come from one merge, which ranks after those of its parts"
            )
        valid = np.ones(self._tokens, bool)
        valid[self._result] = self.compatible(self._left, self._right, ranks)
        while not (parts_valid := valid[self._left] & valid[self._right])[
            valid[self._result]
        ].all():
            valid[self._result] &= parts_valid
        return self._result[valid[self._result]]

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        cutoff: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below `cutoff`.

        Undoes the merges that built the two tokens in reverse order. At each step, the two tokens at the boundary must
        not have a rule that ranks before the merge just undone. On a rank tie, the leftmost merge is applied first.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        limit = cutoff
        while len(active):
            crosses_boundary = self.rank(left, right) < limit
            is_compatible[active[crosses_boundary]] = False
            unresolved = ~crosses_boundary & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            active = active[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return is_compatible

    def apply_side_by_side(self, words: Ragged) -> Ragged:
        """Apply exact, vectorized BPE to short words. Each step applies every word's leftmost lowest-rank merge."""
        ids = words.values.copy()
        rows = words.owners
        finished = []
        rank = np.append(
            np.where(
                rows[1:] == rows[:-1], self.rank(ids[:-1], ids[1:]), _NO_MERGE_RANK
            ),
            _NO_MERGE_RANK,
        )
        while len(ids):
            starts = np.flatnonzero(run_start_mask(rows))
            min_rank, pos = np.divmod(
                np.minimum.reduceat(rank << 32 | np.arange(len(ids)), starts), 2**32
            )
            active = np.repeat(
                min_rank < _NO_MERGE_RANK, np.diff(starts, append=len(ids))
            )
            finished.append((ids[~active], rows[~active]))
            pos = pos[min_rank < _NO_MERGE_RANK]
            ids[pos], active[pos + 1] = self._result[rank[pos]], False
            prev_pos = np.maximum(pos - 1, 0)
            next_pos = np.minimum(pos + 2, len(ids) - 1)
            has_prev = (prev_pos < pos) & (rows[prev_pos] == rows[pos])
            has_next = (next_pos > pos + 1) & (rows[next_pos] == rows[pos])
            rank[prev_pos[has_prev]] = self.rank(
                ids[prev_pos[has_prev]], ids[pos[has_prev]]
            )
            rank[pos] = np.where(
                has_next, self.rank(ids[pos], ids[next_pos]), _NO_MERGE_RANK
            )
            ids = ids[active]
            rows = rows[active]
            rank = rank[active]
        ids, rows = map(np.concatenate, zip(*finished, strict=True))
        return Ragged.of_lengths(
            ids[np.argsort(rows, kind="stable")],
            np.bincount(rows, minlength=len(words)),
        )

    def apply(self, words: Ragged) -> Ragged:
        """Apply exact BPE to words of any length, one at a time, using a heap of candidate merges."""
        merged = [
            self._merge_word(word.tolist())
            for word in np.split(words.values, words.offsets[1:-1])
        ]
        return Ragged.of_lengths(np.concatenate(merged), list(map(len, merged)))

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = zip(self._left.tolist(), self._right.tolist(), strict=True)
        return dict(zip(pairs, enumerate(self._result.tolist()), strict=True))

    def _merge_word(self, word: list[int]) -> list[int]:
        ids, rules = [None, *word, None], self._rules
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (rule, pos)
            for pos in range(len(word))
            if (rule := rules.get((ids[pos], ids[pos + 1])))
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if rules.get((ids[pos], ids[right_pos])) != rule:
                continue
            ids[pos], ids[right_pos] = rule[1], None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for start in (prev_pos[pos], pos):
                if new_rule := rules.get((ids[start], ids[next_pos[start]])):
                    heapq.heappush(heap, (new_rule, start))
        return [id_ for id_ in ids if id_ is not None]
