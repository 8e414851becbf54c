"""Reproducible shuffling of a corpus into shards by a keyed permutation of row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.blocks import with_copies
from lakeshore.llm.shingles import mix
from lakeshore.llm.workspace import read_documents

ROUNDS = 6
# Rows numbered together in one sorted bucket.
BUCKET_ROWS = 10_000


class RowPermutation:
    """A keyed permutation of 0..n-1, computed per number.

    A Feistel network permutes the smallest range of an even number of bits that holds n;
    results outside 0..n-1 are sent through it again until they fall inside.
    """

    def __init__(self, n: int, seed: int):
        self.n = n
        self.half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
        self.mask = (np.uint64(1) << self.half) - np.uint64(1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * 1000))

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys:
            left, right = right, left ^ (mix(right ^ key) & self.mask)
        return left << self.half | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ (mix(left ^ key) & self.mask), left
        return left << self.half | right

    def _walk(self, numbers, step) -> np.ndarray:
        out = step(np.asarray(numbers, np.int64).astype(np.uint64))
        outside = out >= self.n
        while outside.any():
            out[outside] = step(out[outside])
            outside = out >= self.n
        return out.astype(np.int64)

    def place(self, rows) -> np.ndarray:
        """Shuffled position of each row number."""
        return self._walk(rows, self._forward)

    def row_at(self, places) -> np.ndarray:
        """Row number at each shuffled position."""
        return self._walk(places, self._backward)


def _numbered(rows: DataFrame) -> DataFrame:
    """Each row as one struct, `row`, and its `row_number`, from 0 without gaps, by content.

    The order follows the hash of all columns, then their values, so it doesn't depend on
    files or partitions. Equal rows are counted before they are numbered: one row that
    repeats a billion times is one entry until the end.
    """
    buckets = rows.count() // BUCKET_ROWS + 1
    bucket = F.pmod(F.xxhash64("row"), F.lit(buckets)).alias("bucket")
    whole = rows.select(F.struct(*rows.columns).alias("row"))
    groups = (whole.groupBy("row").agg(F.count("*").alias("copies"))
              .withColumn("bucket", bucket))
    # Counted before the grouping, so that only bucket numbers are shuffled for it.
    sizes = whole.select(bucket).groupBy("bucket").agg(F.count("*").alias("n"))
    # One row per ten thousand rows of input.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    first = groups.withColumn("first", F.coalesce(F.sum("copies").over(within), F.lit(0)))
    return (with_copies(first.join(starts, "bucket"), "copies")
            .select("row", (F.col("start") + F.col("first") + F.col("copy")).alias("row_number")))


def shard_rows(rows: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """Add row_number, shard and slot to rows, shuffled over `shards` shards.

    Shards differ by at most one row and slots have no gaps. The same rows, seed and number
    of shards always give the same result, and `RowPermutation` tells where a row number
    lies, or which one lies at a slot, without the data. Nulls are values like any other;
    equal rows get places of their own. An empty table stays empty. Columns that already have
    one of the three names are replaced. Map columns have no order and aren't supported.
    """
    permutation = RowPermutation(rows.count(), seed)

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permutation.place(number.to_numpy()))

    own = [F.col("row")[name].alias(name) for name in rows.columns
           if name not in ("row_number", "shard", "slot")]
    return _numbered(rows).withColumn("place", place("row_number")).select(
        *own, "row_number", (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / F.lit(shards)).cast("long").alias("slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document over eight shards of equal row counts."""
    rows = shard_rows(read_documents(spark, source_dir), 8)
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return rows.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"), "row_number", "shard", "slot",
                       F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))
