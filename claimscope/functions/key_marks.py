"""Telling the rows that have one of some keys from all others, without shuffling the rows.

Often a few keys of a large frame need a closer look: ids that occur twice, members that nobody knows. ``mark_keys``
sets one bit for each such key in a table of fixed size, which is broadcast, so every row is looked up where it lies.
A row that is not marked has none of the keys for certain. A marked row may have one, as two keys can share a bit, so
marked rows are still to be joined or compared by the key itself. The more keys there are, the more rows are marked;
results do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64 bits each: 33 million bits in all, some 10 MB.
WORDS = 1 << 19


def _word(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(WORDS))


def _bit(hashed: Column) -> Column:
    return F.pmod(F.floor(hashed / F.lit(WORDS)), F.lit(64)).cast("int")


def mark_keys(df: DataFrame, key: str, hashes: DataFrame, mark: str) -> DataFrame:
    """``df`` with a boolean column ``mark``: false where the row's ``key`` is certainly not among some keys.

    ``hashes`` has one column with the ``xxhash64`` of each of these keys, null included.
    """
    hashed, own = F.col(hashes.columns[0]), F.xxhash64(key)
    bits = hashes.groupBy(_word(hashed).alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit(hashed))).alias("_bits"))
    found = df.join(F.broadcast(bits), _word(own) == F.col("_word"), "left")
    return found.select(*df.columns, F.coalesce(F.getbit("_bits", _bit(own)) == 1, F.lit(False)).alias(mark))
