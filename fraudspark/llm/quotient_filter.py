"""A counting quotient filter over 64-bit fingerprints (Pandey et al., SIGMOD 2017), built and read in bulk."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from fraudspark.llm.ragged import run_starts

FILTER_SCHEMA = "quotient_bits int, occupied binary, run_ends binary, remainders binary, counts binary"
MAX_LOAD = 0.95


class QuotientFilter(NamedTuple):
    """A filter that indexes each fingerprint by its high bits (quotient) and stores its low bits (remainder).

    Remainders with the same quotient form a sorted run, which starts at the home slot or right after the previous
    run. The n-th set bits of ``occupied`` and ``run_ends`` belong to the same run. Fingerprints are stored
    losslessly, so filters of any size merge exactly. Counts are stored in a separate array, not in the slots.
    """

    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray) -> "QuotientFilter":
        """Build a filter from distinct fingerprints in ascending order and their counts."""
        quotient_bits = max(int(len(fingerprints) / MAX_LOAD).bit_length(), 1)
        home_slots = (fingerprints >> (64 - quotient_bits)).astype(np.int64)
        ranks = np.arange(len(home_slots))
        slots = np.maximum.accumulate(home_slots - ranks) + ranks

        n_slots = max(2**quotient_bits, slots.max(initial=0) + 1)
        occupied, run_ends = np.zeros((2, n_slots), bool)
        remainders, counters = np.zeros((2, n_slots), np.uint64)
        occupied[home_slots] = True
        run_ends[slots[np.diff(home_slots, append=-1) != 0]] = True
        remainders[slots] = fingerprints << quotient_bits >> quotient_bits
        counters[slots] = counts
        arrays = np.packbits(occupied), np.packbits(run_ends), remainders, counters
        return cls(quotient_bits, *(array.tobytes() for array in arrays))

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge the sorted entries of one or more filters, summing the counts of equal fingerprints."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="mergesort")
        group_starts = run_starts(fingerprints[order])
        return cls.build(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts."""
        counts = np.frombuffer(self.counts, np.uint64)
        slots = np.flatnonzero(counts)
        quotients = _set_bit_positions(self.occupied)[
            _set_bit_positions(self.run_ends).searchsorted(slots)
        ].astype(np.uint64)
        return (
            quotients << (64 - self.quotient_bits)
            | np.frombuffer(self.remainders, np.uint64)[slots],
            counts[slots],
        )


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
