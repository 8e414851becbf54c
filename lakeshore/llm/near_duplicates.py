"""Near-duplicate documents: circulant MinHash candidates, confirmed on whole shingle sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.blocks import meet_in_blocks
from lakeshore.llm.components import connected_components
from lakeshore.llm.shingles import CirculantMinHash, fingerprint, overlap, shingle_set
from lakeshore.llm.workspace import Workspace, filter_by_id, read_documents

# 32 bands of 6 coordinates miss a pair of similarity 0.8 with probability 6e-5.
BANDS, ROWS = 32, 6
# Buckets up to this size give their pairs one by one; larger ones are compared in blocks.
PAIR_BUCKET = 16
BLOCK = 512
VOCABULARY_SLICE = 8192


def shingle_features(docs: DataFrame, width: int) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, and one key per band."""
    def describe(batches):
        # Built in the task: the permutation is cheap to draw and large to send.
        hasher = CirculantMinHash(BANDS, ROWS)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, width)
                keys = hasher.band_keys(found) if len(found) else None
                rows.append((len(found), fingerprint(found), keys))
            sizes, prints, keys = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes,
                                "fingerprint": prints, "band_keys": keys})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        describe, "doc_id long, n_shingles long, fingerprint binary, band_keys array<long>")


def similar(shared, size_a, size_b, percent: int):
    """Whether |A and B| / |A or B| is at least `percent` / 100, in whole numbers."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _confirm(percent: int):
    def check(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                keep.append(similar(overlap(a, b), len(a), len(b), percent))
            yield batch.loc[np.array(keep, bool), ["a", "b"]]
    return check


def linked_labels(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest id it reaches by links among the given sets."""
    sizes = np.array([len(s) for s in sets])
    _, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = uses[place] > 1
    column = (np.cumsum(uses > 1) - 1)[place[common]]
    owner = owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, VOCABULARY_SLICE):
        low, high = np.searchsorted(column, [start, start + VOCABULARY_SLICE])
        present = np.zeros((len(sets), VOCABULARY_SLICE), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        shared += present @ present.T
    shared = shared.astype(np.int64)
    links = similar(shared, sizes[:, None], sizes[None, :], percent)
    np.fill_diagonal(links, True)
    labels = ids.copy()
    while True:
        lower = np.where(links, labels[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def _pair_links(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among buckets of bounded size, each candidate pair confirmed once."""
    left = buckets.select("key", F.col("rep").alias("a"), F.col("n_shingles").alias("size_a"))
    right = buckets.select("key", F.col("rep").alias("b"), F.col("n_shingles").alias("size_b"))
    pairs = (left.join(right, "key").filter("a < b")
             .filter(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
             .select("a", "b").distinct())
    return (pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInPandas(_confirm(percent), "a long, b long"))


def _family_links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["rep"].to_numpy(np.int64)
        labels = linked_labels(ids, [np.frombuffer(s, np.uint64) for s in group["shingles"]],
                               percent)
        return pd.DataFrame({"a": ids, "b": labels})[ids != labels]

    return (blocks.join(sets, "rep").select("component", "i", "j", "rep", "shingles")
            .groupBy("component", "i", "j").applyInPandas(compare, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are similar, directly or through others.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept
    (whether the document is that one) for every row of `docs`, which needs doc_id and text;
    other columns are ignored.

    Equal shingle sets collapse to one representative before any comparison, so thousands of
    copies cost no more than one. Representatives that share a band key become candidates:
    small buckets pair by pair, large ones as families that are compared block by block in
    matrix form, so no bucket is capped and none meets in one task. Both ways decide on the
    full sets.

    Null, empty and blank texts have no shingles and stay alone. Rows with a null doc_id
    link with nothing and are kept. Rows that share a doc_id count as one document.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    features = work.store(shingle_features(docs, width), "features")
    reps = (features.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("fingerprint")
            .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
                 F.first("band_keys").alias("band_keys")))
    reps = work.store(reps, "representatives")

    entries = reps.select(F.explode("band_keys").alias("key"), "rep", "n_shingles")
    sizes = entries.groupBy("key").agg(F.count("*").alias("size"), F.min("rep").alias("first"))
    buckets = work.store(entries.join(sizes.filter("size > 1"), "key"), "buckets")
    small = buckets.filter(F.col("size") <= PAIR_BUCKET)
    families = connected_components(
        buckets.filter(F.col("size") > PAIR_BUCKET).select("rep", "first"), work, "families")
    families = families.withColumnRenamed("id", "rep")

    def hashed(batches):
        for batch in batches:
            yield pd.DataFrame({"rep": batch["doc_id"], "shingles": [
                shingle_set(text, width).tobytes() for text in batch["text"]]})

    wanted = buckets.select(F.col("rep").alias("doc_id")).distinct()
    sets = work.store(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(wanted, "doc_id", "left_semi").mapInPandas(hashed, "rep long, shingles binary"),
        "sets")
    blocks = meet_in_blocks(families, ["component"], "rep", BLOCK)
    links = _pair_links(small, sets, percent).union(_family_links(blocks, sets, percent))
    groups = connected_components(links, work, "groups")
    work.drop("sets")

    named = (features.select("doc_id", "n_shingles", "fingerprint")
             .join(reps.select("fingerprint", "rep"), "fingerprint", "left")
             .join(groups.withColumnRenamed("id", "rep"), "rep", "left"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id"))
    return named.select("doc_id", "n_shingles", own.alias("component_id"),
                        F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of every near-duplicate group, with all its columns.

    Keeps the document with the smallest doc_id; of rows that share a doc_id, one. Rows with
    a null doc_id all stay.
    """
    classes = near_duplicate_classes(docs, width, percent)
    kept = classes.filter("kept AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.count("*").alias("rows"))
    single = filter_by_id(docs, kept.filter("rows = 1"), "left_semi")
    result = single.union(docs.filter(docs["doc_id"].isNull()))
    repeated = kept.filter("rows > 1")
    if not repeated.isEmpty():
        several = filter_by_id(docs, repeated, "left_semi")
        result = result.union(several.dropDuplicates(["doc_id"]))
    return result


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents of a source folder, on four-word shingles."""
    return near_duplicate_classes(read_documents(spark, source_dir), width=4)
