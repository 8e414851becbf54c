import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from lakeshore.llm.packing import (document_layout, fullest_combination, packed_tokens,
                                   packing_plan, piece_lengths)
from lakeshore.llm.tokens import DEFAULT_TOKENIZER, load_encoding, token_ids
from tests.conftest import sf_dir
from tests.llm.helpers import documents, sample

ODD_TEXTS = ["", " ", "it's 3 o'clock\n\n  now ", "Ünïcödé 日本語 🙂", "a<|endoftext|>b",
             "x" * 5000, "  tabs\t\t", "don't DON'T 1234567890"]


def reference_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizer_library(spark):
    texts = ODD_TEXTS + [r.text for r in sample(spark, name="sf0.001").limit(100).collect()]
    for text in texts:
        assert token_ids(text, load_encoding()).tolist() == reference_ids(text)


def test_pieces_cut_long_documents_after_a_shorter_first():
    assert piece_lengths(10, 4) == [2, 4, 4]
    assert piece_lengths(8, 4) == [4, 4]
    assert piece_lengths(3, 4) == [3]


def test_fullest_combination_matches_trying_all():
    rng = random.Random(1)
    for _ in range(200):
        counts = {n: rng.randrange(1, 4) for n in sorted(rng.sample(range(1, 30), 5), reverse=True)}
        room = rng.randrange(0, 60)
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        chosen = fullest_combination(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen.items())


def least_sequences(histogram, room):
    """A lower bound: long pieces need sequences of their own, and the rest must fit beside them."""
    bound = 0
    for small in range(1, room // 2 + 1):
        alone = sum(c for n, c in histogram.items() if n > room - small)
        half = [(n, c) for n, c in histogram.items() if room / 2 < n <= room - small]
        space = sum((room - n) * c for n, c in half)
        rest = sum(n * c for n, c in histogram.items() if small <= n <= room / 2)
        bound = max(bound, alone + sum(c for _, c in half) + max(0, -((space - rest) // room)))
    return bound


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(2)
    histogram = {n: rng.randrange(1, 2000) for n in range(1, 1025)}
    plan = packing_plan(histogram, 1024)
    sequences = (plan["first_sequence"] + plan["repeats"]).max()
    assert sequences <= least_sequences(histogram, 1024) * 1.001
    assert len(plan) < 20_000


def check_layout(rows):
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024
    return len(places)


def test_documents_come_back_from_their_sequences(spark):
    docs = documents(spark, ODD_TEXTS + [None, "word " * 3000, "same", "same", (None, "no id")][:-1]
                     + [(None, "no id")])
    rows = packed_tokens(docs).collect()
    check_layout(rows)
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        assert r.start == len(ids.get(r.doc_id, []))
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.token_ids, "<u4").tolist())
    assert ids == {r.doc_id: reference_ids(r.text or "") + [2] for r in docs.collect()}


def test_layout_of_all_documents(spark):
    rows = document_layout(spark, sf_dir("sf0.01")).collect()
    sequences = check_layout(rows)
    assert sequences <= sum(r.length for r in rows) / 1024 * 1.01 + 1
    texts = {r.doc_id: r.text for r in sample(spark).collect()}
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[:50]:
        part = np.array(reference_ids(texts[r.doc_id]) + [2], "<u4")[r.start:r.start + r.length]
        assert zlib.crc32(part.tobytes()) == r.ids_crc32


def test_no_documents(spark):
    assert packed_tokens(documents(spark, ["x"]).limit(0)).count() == 0
