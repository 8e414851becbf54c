import zlib
from collections import defaultdict

import numpy as np
import pytest

from lakeshore.llm import blocks, sharding
from lakeshore.llm.sharding import RowPermutation, document_shards, shard_rows
from tests.conftest import sf_dir
from tests.llm.helpers import sample


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_permutation_reaches_every_place_and_back(n):
    permutation = RowPermutation(n, seed=3)
    places = permutation.place(np.arange(n))
    assert sorted(places) == list(range(n))
    assert (permutation.row_at(places) == np.arange(n)).all()


def check_slots(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_odd_rows_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 20)
    rows = [(i, f"t{i}", 0) for i in range(150)] + [(None, None, 1)] * 40 + [(7, None, 2)]
    table = spark.createDataFrame(rows, "copies long, bucket string, shard int")
    first = shard_rows(table.repartition(7), 6).collect()
    check_slots(first, 6)
    assert shard_rows(table, 6).columns == ["copies", "bucket", "row_number", "shard", "slot"]
    assert sorted(first, key=lambda r: r.row_number) == sorted(
        shard_rows(table.repartition(2), 6).collect(), key=lambda r: r.row_number)
    assert sorted(r.row_number for r in first) == list(range(len(rows)))
    permutation = RowPermutation(len(rows), seed=1)
    for r in first:
        assert permutation.row_at([r.slot * 6 + r.shard])[0] == r.row_number
    assert shard_rows(table.limit(0), 6).count() == 0


def test_copies_are_numbered_in_steps(spark, monkeypatch):
    monkeypatch.setattr(blocks, "COPIES", 4)
    counts = {"a": 1, "b": 4, "c": 9}
    rows = blocks.with_copies(spark.createDataFrame(list(counts.items()), "x string, n long"), "n")
    assert sorted((r.x, r.copy) for r in rows.collect()) == [(x, i) for x, n in counts.items()
                                                             for i in range(n)]


def test_shards_of_documents(spark):
    rows = document_shards(spark, sf_dir("sf0.01")).collect()
    check_slots(rows, 8)
    data = {r.doc_id: (r.text or "").encode() for r in sample(spark).collect()}
    assert {r.doc_id for r in rows} == set(data)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(data[r.doc_id]) + 1, zlib.crc32(data[r.doc_id]))


def test_documents_lie_where_their_whole_rows_do(spark):
    places = lambda rows: {(r.doc_id, r.row_number, r.shard, r.slot) for r in rows.collect()}
    assert places(document_shards(spark, sf_dir("sf0.01"))) == places(shard_rows(sample(spark), 8))
