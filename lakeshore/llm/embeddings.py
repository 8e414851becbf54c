"""Near-duplicate embeddings by a pigeonhole join over subspaces."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.blocks import meet_in_blocks
from lakeshore.llm.components import connected_components
from lakeshore.llm.workspace import Workspace, read_documents

SUBSPACES = 4
ROTATION_ROWS = 10_000
BLOCK = 16_384
TILE = 1024
# Rounding room of a subspace's distance budget: in the choice of a pair's subspace, and
# doubled in the single-precision search.
SLACK = 1e-5


class Subspaces:
    """A rotation of unit vectors, split into blocks of coordinates with distance budgets.

    Two vectors within squared distance `limit` are within the budget of at least one block,
    as the budgets add up to the limit. They are proportional to each block's spread.
    """

    def __init__(self, dimension: int, sample: np.ndarray, limit: float):
        moments = sample.T @ sample + 1e-6 * np.eye(dimension)
        spread, axes = np.linalg.eigh(moments)
        self.axes = axes[:, ::-1]
        self.parts = np.array_split(np.arange(dimension), min(SUBSPACES, dimension))
        spread = spread[::-1] / spread.sum()
        self.budgets = np.array([limit * spread[part].sum() for part in self.parts])

    def cells(self, rotated: np.ndarray) -> np.ndarray:
        """Per block, the interval of the leading coordinate; its width is the block's reach."""
        leading = rotated[:, [part[0] for part in self.parts]]
        return np.floor(leading / np.sqrt(self.budgets + 2 * SLACK)).astype(np.int64)

    def first_block(self, difference: np.ndarray) -> np.ndarray:
        """For differences of close vectors, the first block within its budget."""
        within = [(difference[:, part] ** 2).sum(axis=1) <= budget + SLACK
                  for part, budget in zip(self.parts, self.budgets)]
        return np.argmax(within, axis=0)


def _unit(packed, kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    # Scaled first, so that squares of very large or small components stay finite.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pack(kind: str):
    def pack(batches):
        for batch in batches:
            packed = []
            for vector in batch["vector"]:
                x = np.array([] if vector is None else vector, dtype=kind)
                usable = len(x) and np.isfinite(x).all() and x.any()
                packed.append(x.tobytes() if usable else None)
            yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "packed": packed})
    return pack


class _Groups:
    """Links met so far in one task: their number per vector, and who is connected."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self.ids, self.copies = ids, copies
        self.links = np.zeros(len(ids), np.int64)
        self.root = np.arange(len(ids))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        n = len(self.ids)
        self.links += np.bincount(a, self.copies[b], n).astype(np.int64)
        self.links += np.bincount(b, self.copies[a], n).astype(np.int64)
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def rows(self) -> pd.DataFrame:
        out = pd.DataFrame({"id": self.ids, "links": self.links, "root": self.ids[self.root]})
        return out[self.links > 0]


def _search(spaces: dict[int, Subspaces], kind: str, threshold: float):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rep", ignore_index=True)
        space, block = spaces[int(group["dimension"][0])], int(group["subspace"][0])
        first, second = int(group["i"][0]), int(group["j"][0])
        x = _unit(group["packed"], kind)
        rotated = x @ space.axes
        near = rotated[:, space.parts[block]].astype(np.float32)
        length = (near ** 2).sum(axis=1)
        reach = np.float32(space.budgets[block] + 2 * SLACK)
        own, home = group["own"].to_numpy(), group["home"].to_numpy()
        found = _Groups(group["rep"].to_numpy(), group["copies"].to_numpy())
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        for s in range(0, len(left), TILE):
            rows = left[s : s + TILE]
            for t in range(s if first == second else 0, len(right), TILE):
                columns = right[t : t + TILE]
                distance = near[rows] @ near[columns].T
                distance *= -2
                distance += length[rows][:, None]
                distance += length[columns]
                hits = np.flatnonzero(distance.ravel() <= reach)
                for u in range(0, len(hits), 1 << 16):
                    a, b = np.divmod(hits[u : u + (1 << 16)], len(columns))
                    a, b = rows[a], columns[b]
                    # Two guests of a cell meet in the cell they come from.
                    keep = home[a] | home[b]
                    if first == second:
                        keep &= a < b
                    a, b = a[keep], b[keep]
                    close = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
                    a, b = a[close], b[close]
                    once = space.first_block(rotated[a] - rotated[b]) == block
                    if once.any():
                        found.add(a[once], b[once])
        return found.rows()
    return search


def link_embeddings(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links between vectors whose cosine is at least `threshold`, and the groups they form.

    `vectors` has vec_id and embedding (an array of float or double); other columns are
    ignored. Returns one row per row: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (vec_id = component_id).

    Equal vectors collapse first. Unit vectors are rotated to their main axes and split into
    four blocks of coordinates. In each block a range join on the leading coordinate brings
    vectors together, those within the block's share of the squared distance are candidates,
    and the cosine of each is taken in double precision. Crowded ranges are compared in pairs
    of bounded blocks, so a link is never dropped and no task gathers a whole range. A link
    found in several subspaces counts in the first.

    Null, empty and zero vectors, those with a null or non-finite component and rows with a
    null vec_id link with nothing; vectors of different dimension never link.
    """
    work = Workspace(vectors.sparkSession, "embeddings")
    element = vectors.schema["embedding"].dataType.elementType.typeName()
    kind = "<f4" if element == "float" else "<f8"
    packed = work.store(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
        .mapInPandas(_pack(kind), "vec_id long, packed binary"), "vectors")
    classes = work.store(
        packed.filter("packed IS NOT NULL AND vec_id IS NOT NULL").groupBy("packed")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
        .withColumn("dimension", (F.octet_length("packed") / int(kind[2])).cast("int")), "classes")

    limit = 2 - 2 * threshold
    spaces = {}
    for row in classes.select("dimension").distinct().collect():
        own = classes.filter(F.col("dimension") == row[0])
        sample = own.orderBy(F.xxhash64("rep")).limit(ROTATION_ROWS).select("packed").toPandas()
        spaces[row[0]] = Subspaces(row[0], _unit(sample["packed"], kind), limit)

    @F.pandas_udf("array<long>")
    def cells(values: pd.Series, dimensions: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(values), dtype=object)
        for n in dimensions.unique():
            at = np.flatnonzero(dimensions == n)
            found = spaces[n].cells(_unit(values.iloc[at], kind) @ spaces[n].axes)
            for k, row in zip(at, found):
                out[k] = row
        return out

    group = ["dimension", "subspace", "cell"]
    placed = classes.select("rep", "dimension",
                            F.posexplode(cells("packed", "dimension")).alias("subspace", "at"))
    # A vector is at home in its own interval and a guest in the next one.
    members = placed.withColumn("step", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "rep", "dimension", "subspace", (F.col("at") + F.col("step")).alias("cell"),
        (F.col("step") == 0).alias("home"))
    meetings = (meet_in_blocks(members, group, "rep", BLOCK)
                .join(classes.select("rep", "packed", "copies"), "rep"))
    found = work.store(
        meetings.groupBy(*group, "i", "j").applyInPandas(
            _search(spaces, kind, threshold), "id long, links long, root long"), "links")

    groups = connected_components(found.select("id", "root"), work, "groups")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (packed.join(classes.select("packed", "rep", "copies"), "packed", "left")
             .join(totals.withColumnRenamed("id", "rep"), "rep", "left")
             .join(groups.withColumnRenamed("id", "rep"), "rep", "left"))
    # Rows without a vec_id belong to no class, even where their vector equals another's.
    known = F.col("vec_id").isNotNull()
    own = F.when(known, F.coalesce("component", "rep", "vec_id"))
    links = F.when(known, F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
    return named.select("vec_id", F.coalesce(links, F.lit(0)).cast("long").alias("n_links"),
                        own.alias("component_id"),
                        F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings of a source folder."""
    return link_embeddings(read_documents(spark, source_dir, "embeddings"))
