"""A size-bounded Bloom filter that lets tasks skip keys that are definitely not in a table."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod

KEYS_PER_BLOCK = 4
MAX_BLOCKS = 1 << 22

# Each key maps to one 64-bit block. The key's 6-bit fields at these offsets select the bits to set.
_SHIFTS = (40, 48, 56)


@dataclass(frozen=True)
class KeyFilter:
    """Blocked Bloom filter with no false negatives; false positives increase with table size."""

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "KeyFilter":
        """Build a filter from the 64-bit hashes in the ``key`` column."""
        blocks = np.zeros(min(df.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS), np.int64)
        bit_masks = [
            expr(f"shiftleft(1L, int(shiftright(key, {n}) & 63))") for n in _SHIFTS
        ]
        block_masks = (
            df.groupBy(pmod("key", lit(len(blocks))).cast("int").alias("block"))
            .agg(bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("bits"))
            .toArrow()
        )
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the table."""
        blocks = self.blocks[keys % len(self.blocks)]
        return (
            reduce(np.bitwise_and, (blocks >> ((keys >> n) & 63) for n in _SHIFTS), 1)
            > 0
        )
