"""Comparing the members of large groups in pairs of bounded blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row that are made together.
COPIES = 100_000


def meet_in_blocks(members: DataFrame, group: list[str], member: str, size: int) -> DataFrame:
    """Deal each group's members into blocks of about `size` and list where blocks meet.

    Adds own (a member's block) and i and j, the pair of blocks; every two members of a group
    are together in the pair of their blocks. A group of n members has about (n / size)^2 / 2
    pairs, so a large group spreads over many tasks and none sees more than two blocks.
    """
    sizes = members.groupBy(*group).agg(
        F.ceil(F.count("*") / F.lit(size)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return (members.join(sizes, group).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("blocks", "other"))


def with_copies(rows: DataFrame, copies: str) -> DataFrame:
    """Each row as often as its column `copies` says, numbered in `copy` from 0.

    Copies are made in two steps, so that no array holds one entry per copy.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1, F.lit(COPIES).cast("long")))
    end = F.least(F.col("_start") + COPIES, F.col(copies)) - 1
    return (rows.withColumn("_start", start)
            .withColumn("copy", F.explode(F.sequence("_start", end))).drop("_start"))
