"""A size-bounded Bloom filter for dropping most non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, shiftright

# Caps the filter at 32 MB. Beyond this many keys, the false positive rate increases.
MOST_CELLS = 1 << 22

# A key's high bits select a 64-bit word, and its low bits select three bits within that word.
_BIT_SHIFTS = (0, 6, 12)
_WORD_INDEX_SHIFT = 18


@dataclass(frozen=True)
class BloomFilter:
    """Membership test for well-mixed 64-bit keys, with false positives but no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> BloomFilter:
        """Build a filter from the keys in ``column`` using Spark. ``rows`` should be cheap to count."""
        num_words = min(max(rows.count(), 1), MOST_CELLS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(({column} >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        word_index = pmod(shiftright(column, _WORD_INDEX_SHIFT), lit(num_words))
        indices, masks = (
            rows.groupBy(word_index).agg(bit_or(expr(mask_expr))).toArrow().columns
        )
        words = np.zeros(num_words, np.int64)
        words[indices.to_numpy()] = masks.to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask over signed ``keys`` that is false where a key is definitely absent."""
        words = self.cells[(keys >> _WORD_INDEX_SHIFT) % len(self.cells)]
        return np.all(
            [words >> (keys >> shift & 63) & 1 for shift in _BIT_SHIFTS], axis=0
        )
