import re
from collections import defaultdict
from hashlib import sha256

import pytest

from lakeshore.llm.repeated_lines import document_lines, drop_repeated_lines
from tests.conftest import sf_dir
from tests.llm.helpers import documents, sample


def plain_key(line):
    stripped = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]", lambda m: m[0].lower(), stripped)


def plain_lines(rows, least_chars=40, least_docs=5):
    """(lines, dropped, text) per row, line by line."""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(plain_key(line)) >= least_chars:
                holders[plain_key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[plain_key(x)]) < least_docs
                or max(holders[plain_key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in df.collect()), key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents_match_plain_version(spark, name):
    docs = sample(spark, name=name)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    expected = plain_lines(rows)
    assert found(drop_repeated_lines(docs)) == expected
    assert sum(r[2] for r in expected) > 0
    digests = [(r.doc_id, r.kept_sha256) for r in document_lines(spark, sf_dir(name)).collect()]
    assert sorted(digests, key=str) == sorted(
        ((i, sha256(text.encode()).hexdigest()) for i, _, _, text in expected), key=str)


def test_odd_rows(spark):
    line = "É" * 39 + "x"
    rows = [(1, None), (2, ""), (3, "\n\n"), (None, line), (None, line), (2**60, line + "\n" + line),
            (4, f"top\n\t {line} \r\nend"), (5, line.replace("x", "X")), (6, line), (7, line[1:]),
            (8, line), (8, line), (9, "\n".join(["short"] * 300_000 + [line]))]
    docs = documents(spark, rows)
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns + ["n_lines", "n_dropped"]
    assert found(got) == plain_lines(rows)


def test_threshold_counts_documents_not_rows(spark):
    line = "the same line of at least forty characters here"
    for distinct, dropped in ((4, 0), (5, 4)):
        rows = [(i, f"{line}\n{line}") for i in range(distinct)] + [(0, line)] * 3
        result = found(drop_repeated_lines(documents(spark, rows)))
        assert result == plain_lines(rows)
        assert len({r[0] for r in result if r[2]}) == dropped


def test_empty_table_and_replaced_columns(spark):
    docs = documents(spark, ["a\nb"])
    for name in ("n_lines", "keeper", "row", "new"):
        docs = docs.withColumn(name, docs["lang"])
    result = drop_repeated_lines(docs)
    assert result.columns == [c for c in docs.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert [(r.n_lines, r.keeper) for r in result.collect()] == [(2, "en")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
