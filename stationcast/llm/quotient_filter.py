"""A counting quotient filter over full-width fingerprints, built and read in bulk."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

FILTER_SCHEMA = (
    "remainder_bits int, occupieds binary, run_ends binary, remainders binary, "
    "counted binary, counters binary"
)


def _pack_bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _set_bit_indices(packed: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints, each split into a quotient and a remainder.

    `occupieds` has a bit per quotient. The `remainders` of one quotient form a sorted run, whose
    last slot is marked in `run_ends`, so the n-th run belongs to the n-th occupied quotient. Only
    slots with a count above 1 are marked in `counted` and have an entry in `counters`. The filter
    is immutable, so it reserves no free slots. Fingerprints are stored losslessly.
    """

    remainder_bits: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    counted: bytes
    counters: bytes

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build a filter from sorted, distinct, unsigned fingerprints of the given bit width."""
        quotient_bits = min(max(len(fingerprints), 1).bit_length(), bits)
        remainder_bits = bits - quotient_bits
        quotients = (fingerprints >> np.uint64(remainder_bits)).astype(np.int64)
        remainders = (fingerprints & np.uint64(2**remainder_bits - 1)).astype("<u8")
        occupieds = np.zeros(2**quotient_bits, bool)
        occupieds[quotients] = True
        return cls(
            remainder_bits,
            _pack_bits(occupieds),
            _pack_bits(np.diff(quotients, append=-1) != 0),
            remainders.view(np.uint8)
            .reshape(-1, 8)[:, : (remainder_bits + 7) // 8]
            .tobytes(),
            _pack_bits(counts > 1),
            counts[counts > 1].astype("<i8").tobytes(),
        )

    @classmethod
    def merge(cls, filters: Iterable[Self], bits: int) -> Self:
        """Merge filters of any size into one, summing the counts per fingerprint."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # A stable sort merges runs that are already sorted.
        order = np.argsort(fingerprints, kind="stable")
        distinct, group_starts = np.unique(fingerprints[order], return_index=True)
        return cls.build(distinct, np.add.reduceat(counts[order], group_starts), bits)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        run_lengths = np.diff(_set_bit_indices(self.run_ends), prepend=-1)
        quotients = np.repeat(_set_bit_indices(self.occupieds), run_lengths).astype(
            np.uint64
        )
        width = (self.remainder_bits + 7) // 8
        slots = np.zeros((len(quotients), 8), np.uint8)
        slots[:, :width] = np.frombuffer(self.remainders, np.uint8).reshape(
            len(quotients), width
        )
        counts = np.ones(len(quotients), np.int64)
        counts[_set_bit_indices(self.counted)] = np.frombuffer(self.counters, "<i8")
        return (
            quotients << np.uint64(self.remainder_bits) | slots.view("<u8").ravel(),
            counts,
        )
