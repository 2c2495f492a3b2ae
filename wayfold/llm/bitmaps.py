"""Fixed-size bitmaps of hashed keys, built by Spark and read with numpy inside tasks.

A bitmap answers "may this key be in the set?" without a shuffle.  It has a fixed size
whatever the data, so it can be sent to every task; a fuller bitmap answers "maybe" more
often and never forgets a key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**26 bits are 8 MB.
BITS = 26
_BLOCK_BITS = 15


def slot(keys: np.ndarray) -> np.ndarray:
    """The bitmap position of 64-bit keys that are already well mixed."""
    return keys >> np.uint64(64 - BITS)


def slot_column(key: Column) -> Column:
    """As :func:`slot`, for a BIGINT column."""
    return F.shiftrightunsigned(key, 64 - BITS)


def build_bitmap(slots: DataFrame) -> np.ndarray:
    """The bytes of the bitmap with every value of the column ``slot`` set; at most 8 MB reach the driver."""
    at = F.col("slot") + 1
    blocks = (
        slots.groupBy(F.bitmap_bucket_number(at).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
        .collect()
    )
    out = np.zeros((1 << (BITS - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), np.uint8)
    for row in blocks:
        out[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def has(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot is set."""
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
