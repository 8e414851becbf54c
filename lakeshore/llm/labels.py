"""Labelled rows that the document classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """Whether a doc_id belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part,
                      F.lit(False))


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, fold: tuple[int, int],
                    limit: int) -> DataFrame:
    """At most `limit` rows with a 0/1 label outside the held-out fold, in an order that
    depends on doc_id alone. Adds the column `target`. Of rows that share a doc_id, the one
    with the smallest values counts."""
    marked = (labels.filter(~held_out(*fold) & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("target")))
    # Only ids are ordered, so the wide columns of other rows are never moved.
    present = marked.join(rows.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    others = [c for c in rows.columns if c != "doc_id"]
    return (rows.join(chosen, "doc_id").groupBy("doc_id")
            .agg(F.min(F.struct(*others, "target")).alias("row")).select("doc_id", "row.*"))
