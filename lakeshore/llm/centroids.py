"""Centroid clustering of integer vectors through dictionaries of their subvectors."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.workspace import Workspace, batch_rows, read_documents

# Vectors that share one set of dictionaries.
PAGE_ROWS = 8192
# Pages that one task holds at a time.
PAGES_PER_BATCH = 8
# Components stay below this in size, so that squared distances and sums fit in 64 bits.
REACH = 1 << 26


def to_grid(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, in double precision."""
    grid = np.floor(vectors.astype(np.float64) * scale)
    if (np.abs(grid) >= REACH).any():
        raise ValueError(f"components must stay below {REACH} in size after scaling")
    return grid.astype(np.int64)


def encode_page(grid: np.ndarray) -> dict:
    """Split vectors into pairs of components and replace each pair by a dictionary code.

    Lossless: `entries` holds the distinct pairs, one dictionary after another, `codes` the
    place there of each vector's pairs.
    """
    if grid.shape[1] % 2:
        grid = np.hstack([grid, np.zeros((len(grid), 1), np.int64)])
    codes, entries, start = [], [], 0
    for column in range(0, grid.shape[1], 2):
        joint = (grid[:, column] + REACH) * (2 * REACH) + grid[:, column + 1] + REACH
        distinct, code = np.unique(joint, return_inverse=True)
        codes.append(code.astype(np.int32) + start)
        entries.append(distinct)
        start += len(distinct)
    return {"codes": np.stack(codes).tobytes(), "entries": np.concatenate(entries).tobytes()}


def decode_page(rows: int, codes: bytes, entries: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(codes per pair and vector, distinct pairs) of a page."""
    joint = np.frombuffer(entries, np.int64)
    pairs = np.stack([joint // (2 * REACH) - REACH, joint % (2 * REACH) - REACH], axis=1)
    return np.frombuffer(codes, np.int32).reshape(-1, rows), pairs


def nearest(codes: np.ndarray, pairs: np.ndarray, centroids: np.ndarray):
    """Nearest centroid of each vector and its squared distance; ties take the first.

    The distance of each distinct pair to each centroid is computed once; a vector's distance
    is the sum of those that its codes name.
    """
    if centroids.shape[1] % 2:
        centroids = np.hstack([centroids, np.zeros((len(centroids), 1), np.int64)])
    owner = np.zeros(len(pairs), np.int64)
    for column, code in enumerate(codes):
        owner[code] = column
    parts = centroids.reshape(len(centroids), -1, 2)[:, owner]
    partial = ((parts - pairs) ** 2).sum(axis=2).T
    distance = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for code in codes:
        distance += partial[code]
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(best)), best]


def _pages(dimension: int, scale: int):
    def encode(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, dimension)
            page = encode_page(to_grid(vectors, scale))
            ids = pa.ListArray.from_arrays([0, batch.num_rows], batch.column("vec_id"))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([page["codes"]], pa.binary()), pa.array([page["entries"]], pa.binary())],
                ["ids", "codes", "entries"])
    return encode


def _each_page(batch: pa.RecordBatch):
    for ids, codes, entries in zip(*(batch.column(c) for c in ("ids", "codes", "entries"))):
        yield ids.values, *decode_page(len(ids), codes.as_py(), entries.as_py())


def _sums(centroids: np.ndarray):
    """Per cluster: the sum of each component and, behind them, the number of vectors."""
    def add(batches):
        k, dimension = centroids.shape
        total = np.zeros((k, dimension + 1), np.int64)
        for batch in batches:
            for _, codes, pairs in _each_page(batch):
                best, _ = nearest(codes, pairs, centroids)
                # Members are counted per code first, so sums touch each distinct pair once.
                for column, code in enumerate(codes):
                    low = code.min()
                    own = pairs[low : code.max() + 1]
                    uses = np.bincount(best * len(own) + code - low, minlength=k * len(own))
                    part = uses.reshape(k, -1) @ own
                    width = min(2, dimension - 2 * column)
                    total[:, 2 * column : 2 * column + width] += part[:, :width]
                total[:, -1] += np.bincount(best, minlength=k)
        cluster, component = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.ravel(), pa.int32()), pa.array(component.ravel(), pa.int32()),
             pa.array(total.ravel())], ["cluster", "component", "total"])
    return add


def _assign(centroids: np.ndarray):
    def assign(batches):
        for batch in batches:
            for ids, codes, pairs in _each_page(batch):
                best, distance = nearest(codes, pairs, centroids)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(best, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimension: int = 64,
                    scale: int = 64, seed: str = "1") -> DataFrame:
    """Assign vectors to centroids that follow the mean of their members, in exact integers.

    `vectors` has vec_id and embedding; other columns are ignored. Each component x becomes
    floor(scale * x). Centroids start as the vectors whose `seed:vec_id` has the smallest
    SHA-256, and move to the rounded-down mean of their members in each round; one without
    members stays. Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256.

    Vectors are encoded once, in pages: each pair of components is a code in the page's
    dictionary of distinct pairs. A round computes the distances of the dictionary entries and
    adds them up by code. Only sums per cluster and component leave a task.

    Null vectors, vectors of another dimension and those with a null or non-finite component
    are left out. Rows that share a vec_id are vectors of their own. Rows without one are
    assigned but never start a centroid. With fewer vectors than clusters there are fewer
    centroids. Components of 2^26 or more after scaling raise an error.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "centroids")
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (vectors.select("vec_id", vector.alias("vector"))
              .filter((F.size(vector) == dimension) & finite))

    ranked = usable.filter("vec_id IS NOT NULL").select(
        F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("rank"), "vector")
    first = ranked.orderBy("rank", "vector").limit(clusters).collect()
    centroids = to_grid(np.array([r["vector"] for r in first]).reshape(-1, dimension), scale)

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    with batch_rows(spark, PAGE_ROWS):
        pages = work.store(usable.mapInArrow(
            _pages(dimension, scale), f"ids array<{id_type}>, codes binary, entries binary"), "pages")
    with batch_rows(spark, PAGES_PER_BATCH):
        for _ in range(rounds if len(centroids) else 0):
            total = np.zeros((len(centroids), dimension + 1), object)
            sums = pages.mapInArrow(_sums(centroids), "cluster int, component int, total long")
            for row in sums.groupBy("cluster", "component").agg(F.sum("total")).collect():
                total[row[0], row[1]] = row[2]
            filled = total[:, -1] > 0
            centroids[filled] = total[filled, :-1] // total[filled, -1:]
        assigned = work.store(pages.mapInArrow(
            _assign(centroids), f"vec_id {id_type}, cluster int, distance long"), "assigned")

    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    facts = [(i, inertia.get(i, 0), sum(inertia.values()),
              sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
             for i, c in enumerate(centroids)]
    # One row per centroid.
    facts = spark.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings of a source folder."""
    return cluster_vectors(read_documents(spark, source_dir, "embeddings"))
