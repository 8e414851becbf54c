import math
from collections import Counter, defaultdict

import numpy as np

from lakeshore.llm import embeddings
from lakeshore.llm.embeddings import link_embeddings
from tests.llm.helpers import components, sample

SCHEMA = "vec_id long, embedding array<double>"


def plain_links(rows, threshold=0.9):
    """(links, component) per id, from the cosines of all pairs."""
    usable = defaultdict(list)
    for i, vector in rows:
        x = np.array([] if vector is None else vector, np.float64)
        if i is not None and len(x) and np.isfinite(x).all() and x.any():
            usable[len(x)].append((i, x / np.linalg.norm(x)))
    links = []
    for group in usable.values():
        ids, x = [i for i, _ in group], np.stack([v for _, v in group])
        near = np.argwhere(np.triu(x @ x.T >= threshold, 1))
        links += [(ids[a], ids[b]) for a, b in near]
    label = components([i for i, _ in rows if i is not None], links)
    degree = Counter(i for link in links for i in link)
    return {i: (degree[i], label[i]) for i in label}


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows if r.vec_id is not None)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows if r.vec_id is not None}


def test_links_of_a_table_match_all_pairs(spark):
    table = sample(spark, "embeddings")
    rows = [(r.vec_id, r.embedding) for r in table.select("vec_id", "embedding").collect()]
    assert found(link_embeddings(table)) == plain_links(rows)


def test_crowded_vectors_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    monkeypatch.setattr(embeddings, "TILE", 16)
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(4, 12))
    rows = [(i, (centers[i % 4] + rng.normal(size=12) * 0.25).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]
    assert found(link_embeddings(spark.createDataFrame(rows, SCHEMA))) == plain_links(rows)


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [math.nan, 1.0]),
            (6, [math.inf, 1.0]), (7, [1.0, 0.0]), (8, [2.0, 0.0]), (9, [1.0, 0.0, 0.0]),
            (10, [1e-200, 0.0]), (11, [1e200, 1e199]), (None, [1.0, 0.0]), (12, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "vec_id AS rep", "vec_id AS cell")
    result = link_embeddings(table)
    got = found(result)
    assert got == {i: (0, i) for i in (1, 2, 3, 4, 5, 6, 9, 12)} | {i: (3, 7) for i in (7, 8, 10, 11)}
    nameless = result.filter("vec_id IS NULL").first()
    assert (nameless.n_links, nameless.component_id, nameless.kept) == (0, None, True)
    assert link_embeddings(table.limit(0)).count() == 0
