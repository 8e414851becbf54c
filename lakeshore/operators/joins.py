"""Lookups that stay balanced when one key holds a large share of the rows.

One org holds about a tenth of all events, and one key may hold far more. A plain
shuffle join sends all of a key's rows to one task. Here the keys whose share of the
big side exceeds `hot_share` are found first: there are at most 1 / hot_share of them,
which bounds what is broadcast. Rows of those keys are spread over `buckets` salt values
(a deterministic hash of the row, so a retried task salts the same way), and only those
keys' lookup rows are replicated once per salt value. Other keys join unsalted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(big: DataFrame, key: str, hot_share: float) -> DataFrame:
    """Keys holding more than `hot_share` of the big side's rows (at most 1 / hot_share)."""
    return hot_keys_of(big, [key], hot_share)[key]


def hot_keys_of(rows: DataFrame, keys: list[str], hot_share: float,
                total_rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """Hot keys of several columns in one pass: a grouping-sets aggregation counts every
    key column at once (combined map-side), so the key columns are scanned once.

    The share is taken of `total_rows` when given (for example the unfiltered source,
    whose count Parquet answers from file footers), else of `rows`.
    """
    total = (total_rows if total_rows is not None else rows).agg(F.count(F.lit(1))).scalar()
    counted = (rows.select(*keys).groupingSets([[k] for k in keys], *keys)
               .agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_set")))
    hot = counted.where(F.col("_n") > total * F.lit(hot_share))
    out = {}
    for i, key in enumerate(keys):
        # grouping_id sets bit (len - 1 - j) for every key j that is not grouped.
        gid = sum(1 << (len(keys) - 1 - j) for j in range(len(keys)) if j != i)
        out[key] = (hot.where((F.col("_set") == gid) & F.col(key).isNotNull())
                    .select(F.col(key).alias("_hot_key")))
    return out


def skew_safe_lookup(big: DataFrame, lookup: DataFrame, big_key: str, lookup_key: str,
                     buckets: int = 32, hot_share: float = 0.01,
                     hot: DataFrame | None = None) -> DataFrame:
    """`big` left-joined to `lookup` on big_key == lookup_key, with hot keys salted.

    `hot` may give the hot keys (column `_hot_key`) found on an earlier, cheaper plan of
    the same rows, such as the source scan before other lookups. Returns big's columns
    followed by lookup's columns (lookup_key included).
    """
    if hot is None:
        hot = hot_keys(big, big_key, hot_share)
    hot = F.broadcast(hot.withColumn("_is_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    marked = big.join(hot, big[big_key] == hot["_hot_key"], "left")
    salted_big = marked.select(
        *[marked[c] for c in big.columns],
        F.when(F.col("_is_hot"), F.pmod(row_hash, F.lit(buckets).cast("bigint")))
        .otherwise(F.lit(0).cast("bigint")).alias("_salt"))
    lk = lookup.join(hot, lookup[lookup_key] == hot["_hot_key"], "left")
    zero = F.lit(0).cast("bigint")
    replicas = (F.when(F.col("_is_hot"), F.sequence(zero, F.lit(buckets - 1).cast("bigint")))
                .otherwise(F.array(zero)))
    salted_lookup = lk.select(*[lk[c] for c in lookup.columns], F.explode(replicas).alias("_lookup_salt"))
    joined = salted_big.join(
        salted_lookup,
        (salted_big[big_key] == salted_lookup[lookup_key]) & (salted_big["_salt"] == salted_lookup["_lookup_salt"]),
        "left")
    return joined.drop("_salt", "_lookup_salt")
