"""Finding the few rows of a large table whose key is also on other rows.

A change batch touches few of the stored events, and few events are delivered twice. So only
key hashes are shuffled to find the keys in question. They are marked in a table of bits that is
broadcast; it has at most WORDS rows, however many keys there are. Two keys may share a bit, so
`split` can give too many rows as possible matches, but never too few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore import schemas

# Rows of the broadcast table, of 64 bits each; a power of two.
WORDS = 1 << 20


def hashes(rows: DataFrame) -> DataFrame:
    """The hash of every row's key."""
    return rows.select(F.xxhash64(schemas.KEY).alias("_hash"))


def repeated(key_hashes: DataFrame) -> DataFrame:
    """The hashes that are on more than one row."""
    return key_hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")


def _word(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(F.lit(WORDS - 1))


def _bit(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 32).bitwiseAND(F.lit(63)).cast("int")


def split(rows: DataFrame, key_hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be among the hashed ones, and rows whose key surely isn't."""
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("_hash")))
    bits = F.coalesce(F.bit_or(mark), F.lit(0).cast("long"))  # never NULL, so both results share one broadcast
    marks = key_hashes.groupBy(_word(F.col("_hash")).alias("_word")).agg(bits.alias("_bits"))
    own = F.xxhash64(schemas.KEY)
    looked_up = rows.join(F.broadcast(marks), _word(own) == F.col("_word"), "left")
    among = F.coalesce(F.getbit("_bits", _bit(own)) == 1, F.lit(False))
    return looked_up.where(among).select(*rows.columns), looked_up.where(~among).select(*rows.columns)
