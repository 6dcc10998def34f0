"""Blocked Bloom filters made and read by SQL expressions alone.

The filter is an array of 64-bit blocks. A key sets four bits of the one block
its hash picks, so a test reads a single array element. A filter is read as a
scalar subquery: Spark works it out once and hands the value to each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _bits(key: Column) -> Column:
    """Four bits within a block, from parts of the hash that don't pick the block."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, at).cast("int").bitwiseAND(63))
            for at in (36, 42, 48, 54)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(key.bitwiseAND((1 << 32) - 1), F.lit(blocks)).cast("int")


def build(keys: DataFrame, key: str, max_blocks: int = 1 << 18) -> tuple[DataFrame, int]:
    """(one-row frame with the filter, number of blocks) for a column of 64-bit hashes.

    There are about 12 bits per key, up to ``max_blocks`` (2 MB by default); beyond
    that more absent keys pass, which costs time in the exact join but no result.
    """
    blocks = min(max_blocks, max(16, keys.count() * 12 // 64 + 1))
    filled = keys.where(F.col(key).isNotNull()).groupBy(_block(F.col(key), blocks).alias("block")).agg(
        F.bit_or(_bits(F.col(key))).alias("bits"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("bits"))
    whole = filled.union(every).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    return whole.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "bits"))), lambda x: x["bits"]).alias("bloom")), blocks


def may_hold(bloom: DataFrame, blocks: int, key: Column) -> Column:
    """False only for keys that are surely absent."""
    return F.get(bloom.scalar(), _block(key, blocks)).bitwiseAND(_bits(key)) == _bits(key)
