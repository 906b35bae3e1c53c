"""Byte-pair encoding of one piece of text by dynamic programming over its prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. Each prefix
therefore has one valid last token: the suffix token that is compatible with the last token of the
preceding prefix. Backtracking through this table gives the encoding, and extending the text only
appends entries.
"""

import math
from collections.abc import Callable, Hashable, Sequence
from functools import partial
from itertools import pairwise

_PIECE_START = -1
_MOST_VERDICTS = 2**20


def merge_stages(
    token: bytes, ranks: dict[bytes, int]
) -> list[tuple[float, bytes, bytes]]:
    """Return (next merge rank, first part, last part) for each stage of merging a token's bytes."""
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    stages = []
    merge_ranks = [ranks.get(a + b, math.inf) for a, b in pairwise(parts)] + [math.inf]
    while True:
        min_rank = min(merge_ranks)
        stages.append((min_rank, parts[0], parts[-1]))
        if min_rank == math.inf:
            return stages
        pos = merge_ranks.index(min_rank)
        parts[pos] += parts.pop(pos + 1)
        del merge_ranks[pos]
        if pos > 0:
            merge_ranks[pos - 1] = ranks.get(parts[pos - 1] + parts[pos], math.inf)
        if pos + 1 < len(parts):
            merge_ranks[pos] = ranks.get(parts[pos] + parts[pos + 1], math.inf)


class _MemoDict(dict):
    """A dictionary that computes and caches the values of missing keys."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self[key] = self._compute(key)
        return value


class PrefixEncoder:
    """A BPE encoder that builds last-token tables. Caches are bounded regardless of input size."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(len(token) + 1)
        }
        self._states = _MemoDict(self._new_state)
        self._merges = _MemoDict(lambda token: merge_stages(self._tokens[token], ranks))
        self._may_follow = _MemoDict(
            lambda token: _MemoDict(partial(self._fits, token))
        )
        self._verdicts = 0

    def last_tokens(self, piece: bytes, known: Sequence[int] = ()) -> list[int]:
        """Return the last token of every prefix of the piece, resuming from the `known` entries."""
        table = [_PIECE_START, *known]
        transitions, _ = self._states[b""]
        for byte in piece[: len(known)]:
            transitions, _ = transitions[byte]
        for byte in piece[len(known) :]:
            transitions, candidates = transitions[byte]
            for token, length, may_follow in candidates:
                if may_follow[table[-length]]:
                    table.append(token)
                    break
        return table[1:]

    def token_ids(self, piece: bytes, table: Sequence[int]) -> list[int]:
        """Backtrack through the table for token ids. A piece in the vocabulary is one token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, end, tokens = [], len(table), self._tokens
        while end:
            ids.append(token := table[end - 1])
            end -= len(tokens[token])
        return ids[::-1]

    def _new_state(self, prefix: bytes) -> tuple[_MemoDict, list[tuple]]:
        """Build the automaton state for `prefix`, the text's longest suffix that starts a token.
        Returns its transitions by byte and its suffix tokens, longest first.
        """

        def get_next_state(byte: int) -> tuple[_MemoDict, list[tuple]]:
            candidate = prefix + bytes([byte])
            while candidate not in self._beginnings:
                candidate = candidate[1:]
            return self._states[candidate]

        suffixes = (prefix[start:] for start in range(len(prefix)))
        matches = [
            (self._ranks[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._ranks
        ]
        return _MemoDict(get_next_state), [
            (token, size, self._may_follow[token]) for token, size in matches
        ]

    def _fits(self, token: int, prev_token: int) -> bool:
        """Check whether BPE encodes the two tokens' concatenated bytes as the same two tokens.

        Replays both tokens' merges in rank order. The pair is compatible unless a merge across
        their boundary takes priority at some stage.
        """
        self._verdicts += 1
        if self._verdicts % _MOST_VERDICTS == 0:
            for cache in self._may_follow.values():
                cache.clear()
        right = self._merges[token]
        if prev_token == _PIECE_START or right[-1][1] != self._tokens[token]:
            return right[-1][1] == self._tokens[token]
        left = self._merges[prev_token]
        left_stage = 0
        right_stage = 0
        while True:
            (left_rank, _, last), (right_rank, first, _) = (
                left[left_stage],
                right[right_stage],
            )
            cross_rank = self._ranks.get(last + first, math.inf)
            if cross_rank < left_rank and cross_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_stage += 1
            else:
                right_stage += 1
