import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm import near_duplicates
from lakeshore.llm.components import connected_components
from lakeshore.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from lakeshore.llm.shingles import shingle_set, word_hashes
from lakeshore.llm.workspace import Workspace
from tests.llm.helpers import components, documents, sample


def plain_set(text, width):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def plain_classes(rows, width):
    """(set size, component) per id, from all pairs."""
    sets = {i: plain_set(t, width) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = components(ids, links)
    return {i: (len(sets[i]), label[i]) for i in ids}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="aB \t\n\x0b\x1cÉé1", max_size=40), st.integers(1, 5))
def test_shingles_follow_the_word_rule(text, width):
    assert len(shingle_set(text, width)) == len(plain_set(text, width))
    assert (word_hashes(text) == word_hashes(text.replace("B", "b"))).all()


def test_words_across_blocks_hash_alike(monkeypatch):
    text = "one two three " * 50 + "x" * 300 + " end"
    whole = word_hashes(text)
    monkeypatch.setattr("lakeshore.llm.shingles.BLOCK_BYTES", 64)
    assert (word_hashes(text) == whole).all()


def test_groups_match_all_pairs_on_documents(spark):
    docs = sample(spark)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(near_duplicate_classes(docs, width=4)) == plain_classes(rows, 4)


def test_large_family_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    texts = []
    for _ in range(90):
        words = list(base)
        for at in rng.sample(range(120), rng.randrange(0, 6)):
            words[at] = f"v{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    assert found(near_duplicate_classes(docs, width=4)) == plain_classes(list(enumerate(texts)), 4)


def test_odd_rows(spark):
    same = "the same few words stand here again and again for all"
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "Hi you"), (5, "hi  YOU"), (6, same),
            (7, same), (7, same), (None, same), (8, "long " * 300_000)]
    docs = documents(spark, rows)
    classes = near_duplicate_classes(docs)
    got = [(r.doc_id, r.component_id, r.kept) for r in classes.collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False), (6, 6, True),
         (7, 6, False), (7, 6, False), (None, None, True), (8, 8, True)], key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 8]


def test_repeated_rows_leave_one(spark):
    docs = documents(spark, [(3, "a b c d e f"), (3, "a b c d e f"), (4, "other words")])
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [3, 4]


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, ["a b c d e f g", "a b c d e f g"])
    for name in ("component", "rep", "kept_id", "fingerprint"):
        docs = docs.withColumn(name, docs["lang"])
    assert drop_near_duplicates(docs).count() == 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(2))
def test_components_match_plain_search(spark, seed):
    rng = np.random.default_rng(seed)
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [tuple(map(int, p)) for p in rng.integers(0, 90, (50, 2))] + [(0, 89)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"),
                               Workspace(spark, "test"), "g").collect()
    real = [p for p in links if p[0] != p[1]]
    ids = {i for p in real for i in p}
    assert {r.id: r.component for r in got} == components(ids, real)
    assert len(got) == len(ids)
