"""A bitmap of fixed size over the keys of a table, to skip rows early.

It lets through every key of the table and, as it fills up, more and more others. So it only
saves work: whatever passes is joined exactly afterwards. Its size never depends on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def bitmap(keys: DataFrame, key: Column) -> np.ndarray:
    """2 MB of bits with those of all ``key`` values (bigint) set."""
    bit = F.pmod(key, F.lit(BITS)) + 1
    parts = (
        keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .where("bucket is not null")
        .collect()
    )
    bits = np.zeros(BITS // 8, dtype=np.uint8)
    for bucket, part in parts:
        bits[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, dtype=np.uint8)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` the bitmap lets through."""
    bit = (keys.view(np.uint64) & np.uint64(BITS - 1)).astype(np.int64)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` that the bitmap of the doc_ids in ``wanted`` lets through."""
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(wanted, F.xxhash64("doc_id")))

    @F.pandas_udf("boolean")
    def known(ids):
        return ids.map(lambda _: True) if ids.empty else type(ids)(passes(bits.value, ids.to_numpy(dtype=np.int64)))

    return docs.where(known(F.xxhash64("doc_id")))
