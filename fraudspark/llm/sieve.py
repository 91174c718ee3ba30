"""A size-bounded Bloom filter for dropping rows with no join match before a shuffle."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

MAX_WORDS = 2**22
# Each key sets four bits in one word. Its six-bit fields at these offsets select the bits; its low bits select the word.
_BIT_FIELDS = (32, 38, 44, 50)


@dataclass(frozen=True)
class Sieve:
    """A broadcast Bloom filter over 64-bit hashes, with no false negatives and about 1 in 10,000 false positives.

    Its size is capped at 32 MiB, so inserting tens of millions of hashes only raises the false positive rate.
    """

    words: Broadcast

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Sieve":
        """Build the filter from a hash column of a materialized DataFrame."""
        words = np.zeros(min(2 ** df.count().bit_length(), MAX_WORDS), np.int64)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        word_index = col(column).bitwiseAND(len(words) - 1).alias("place")
        nonzero_words = (
            df.groupBy(word_index)
            .agg(bit_or(expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        words, hashes = self.words.value, hashes.view(np.int64)
        bitmasks = reduce(
            np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _BIT_FIELDS)
        )
        return words[hashes & (len(words) - 1)] & bitmasks == bitmasks
