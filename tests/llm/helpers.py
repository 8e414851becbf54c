"""Small document tables that tests build."""

from __future__ import annotations

import os

from tests.conftest import sf_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """A documents table from texts or (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)


def sample(spark, table="documents", name="sf0.01"):
    return spark.read.parquet(os.path.join(sf_dir(name), f"{table}.parquet"))


def components(ids, links):
    """Smallest reachable id of each id, by following links one by one."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label
