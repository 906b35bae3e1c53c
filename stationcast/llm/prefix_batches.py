"""Vectorized version of the `prefix_bpe` dynamic programme for a column of short pieces.

All pieces advance by one byte per step, and a prefix shared by adjacent pieces is computed once.
"""

import math
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.prefix_bpe import merge_stages
from stationcast.llm.words import run_offsets, raw_bytes

# Sentinel rank meaning that no merge is possible.
_NO_MERGE_RANK = 2**31 - 1


def build_token_table(ranks: dict[bytes, int]) -> pa.Array:
    """Return the tokens indexed by id, with nulls for unused ids and one trailing null."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


class BatchEncoder(NamedTuple):
    """A BPE encoder stored as flat arrays whose size depends only on the vocabulary.

    Tokens are matched with an Aho-Corasick automaton, whose state is the longest suffix of the
    text that is a token prefix. `edges` maps a state and byte to the next state, `fallback` holds
    the failure links, and `longest` the longest token that is a suffix of each state. Per token,
    `shorter` is the next shorter suffix token, and `first_stage` the offset of its `merge_stages`
    in `stages`. `splits` indexes the mergeable token pairs, and `joined` holds their merge ranks.
    """

    tokens: pa.Array
    lengths: np.ndarray
    edges: pd.Index
    fallback: np.ndarray
    longest: np.ndarray
    shorter: np.ndarray
    first_stage: np.ndarray
    stages: np.ndarray
    splits: pd.Index
    joined: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Self:
        """Build an encoder from a vocabulary, which must have a token for every byte."""
        tokens = build_token_table(ranks)
        stages = []
        mergeable = {}
        splits = {}
        lengths, shorter, first_stage = np.zeros((3, len(tokens)), np.int64)
        for token, rank in ranks.items():
            lengths[rank], first_stage[rank] = len(token), len(stages)
            for merge, first, last in merge_stages(token, ranks):
                stages.append(
                    (
                        _NO_MERGE_RANK if merge == math.inf else merge,
                        ranks[first],
                        ranks[last],
                    )
                )
            if first == token:
                mergeable[token] = rank
            for pos in range(1, len(token)):
                if token[:pos] in ranks and token[pos:] in ranks:
                    splits[ranks[token[:pos]] * len(tokens) + ranks[token[pos:]]] = rank

        prefixes = {token[:end] for token in ranks for end in range(1, len(token) + 1)}
        states = {b"": 0}
        edges = [-1]
        fallback = [0]
        longest = [-1]
        for prefix in sorted(prefixes, key=len):
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            states[prefix] = len(edges)
            edges.append(states[prefix[:-1]] << 8 | prefix[-1])
            fallback.append(states[suffix])
            longest.append(mergeable.get(prefix, longest[states[suffix]]))
        shorter[list(ranks.values())] = [
            longest[fallback[states[token]]] for token in ranks
        ]
        return cls(
            tokens,
            lengths,
            pd.Index(edges),
            np.array(fallback),
            np.array(longest),
            shorter,
            first_stage,
            np.array(stages).T.copy(),
            pd.Index(list(splits), np.int64),
            np.array([*splits.values(), _NO_MERGE_RANK]),
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids. A piece in the vocabulary encodes as a single token."""
        data, offsets = raw_bytes(pieces)
        table = self.last_tokens(data, offsets)
        starts, positions = offsets[:-1], offsets[1:] - 1
        exact_ids = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens).fill_null(-1).to_numpy()
        )
        table[positions[exact_ids >= 0]] = exact_ids[exact_ids >= 0]
        is_token_end = np.zeros(len(data), bool)
        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            is_token_end[positions] = True
            positions -= self.lengths[table[positions]]
        ends = np.flatnonzero(is_token_end)
        token_offsets = np.searchsorted(ends, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(token_offsets, table[ends])

    def last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token of the prefix ending at each byte of the concatenated pieces."""
        table = np.empty(len(data), np.int32)
        states = np.zeros(1, np.int64)
        positions = offsets[:-1]
        ends = offsets[1:]
        prefix = np.zeros(len(offsets) - 1, np.int64)
        for length in count(1):
            if not (active := positions < ends).any():
                return table
            positions = positions[active]
            ends = ends[active]
            prefix = prefix[active]
            is_new = np.diff(prefix << 8 | data[positions], prepend=-1) != 0
            states = self._advanced(states[prefix[is_new]], data[positions[is_new]])
            prefix = np.cumsum(is_new) - 1
            table[positions] = self._valid_tokens(
                states, table, positions[is_new], length
            )[prefix]
            positions += 1

    def _advanced(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        next_states = np.empty_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = found = self.edges.get_indexer(
                states << 8 | next_bytes[pending]
            )
            pending = pending[found < 0]
            states = self.fallback[states[found < 0]]
        return next_states

    def _valid_tokens(
        self,
        states: np.ndarray,
        table: np.ndarray,
        positions: np.ndarray,
        prefix_length: int,
    ) -> np.ndarray:
        """Find each prefix's longest suffix token that is compatible with the preceding token."""
        tokens = self.longest[states]
        pending = np.arange(len(states))
        while len(pending):
            lengths = self.lengths[tokens[pending]]
            # A token spanning the prefix has no predecessor; a single byte is the last candidate.
            needs_check = (lengths > 1) & (lengths < prefix_length)
            pending = pending[needs_check]
            prev_tokens = table[positions[pending] - lengths[needs_check]]
            pending = pending[
                self._clash(prev_tokens.astype(np.int64), tokens[pending])
            ]
            tokens[pending] = self.shorter[tokens[pending]]
        return tokens

    def _clash(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Flag incompatible token pairs, where BPE would merge across the token boundary."""
        merge_ranks, first, last = self.stages
        pair_indices, pairs = pd.factorize(prev_tokens * len(self.tokens) + tokens)
        left, right = (
            self.first_stage[side] for side in np.divmod(pairs, len(self.tokens))
        )
        incompatible = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            left_rank = merge_ranks[left]
            right_rank = merge_ranks[right]
            boundary_key = last[left] * len(self.tokens) + first[right]
            cross_rank = self.joined[self.splits.get_indexer(boundary_key)]
            incompatible[pending] = crossed = (cross_rank < left_rank) & (
                cross_rank <= right_rank
            )
            active = np.flatnonzero(
                ~crossed & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            )
            on_left = (left_rank <= right_rank)[active]
            pending = pending[active]
            left = left[active] + on_left
            right = right[active] + ~on_left
        return incompatible[pair_indices]
