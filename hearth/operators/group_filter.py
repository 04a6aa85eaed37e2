"""Tells rows of chosen groups from all others without shuffling whole rows.

Most households have one record. Jobs that only need to look at the others mark
them in a bitmap of fixed size, which every task gets, and let the rest pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the filter: 8 MB, at any number of groups. Above some ten million marked
#: groups more and more of the others pass as marked too.
SLOTS = 1 << 26
_PER_ROW = 1 << 15


class GroupFilter:
    """The groups of ``key`` that meet an aggregate ``condition``, and a few others by chance."""

    def __init__(self, table: DataFrame, key: str, condition: Column):
        self._key = key
        chosen = table.groupBy(key).agg(condition.alias("chosen")).where("chosen").select(self._slot().alias("slot"))
        self._bits = chosen.groupBy(F.floor(F.col("slot") / _PER_ROW).alias("_filter_row")).agg(
            F.bitmap_construct_agg(F.col("slot") % _PER_ROW).alias("_filter_bits")
        )

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(SLOTS))

    def mark(self, table: DataFrame, name: str) -> DataFrame:
        """``table`` with a column that is true for all rows of chosen groups, and for few others."""
        at = self._slot() % _PER_ROW
        byte = F.conv(F.hex(F.substring("_filter_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
        joined = table.withColumn("_filter_row", F.floor(self._slot() / _PER_ROW)).join(F.broadcast(self._bits), "_filter_row", "left")
        return joined.withColumn(name, marked).drop("_filter_row", "_filter_bits")
