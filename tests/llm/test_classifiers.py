import zlib

import numpy as np
import pytest

from lakeshore.llm.labels import labelled_sample
from lakeshore.llm.quality import QuadraticDiscriminant, document_quality, score_quality, text_statistics
from lakeshore.llm.toxicity import (ToxicityFeatures, document_toxicity, drop_toxic, learn_lexicon,
                                    score_toxicity)
from tests.conftest import sf_dir
from tests.llm.helpers import documents, sample


def ranked_right(scores, labels):
    """Share of (1, 0) pairs in the right order."""
    ones, zeros = scores[labels == 1], scores[labels == 0]
    return ((ones[:, None] > zeros) + 0.5 * (ones[:, None] == zeros)).mean()


@pytest.mark.parametrize("job, label, parts, part, cut", [
    (document_quality, "quality", 4, 2, 0.7), (document_toxicity, "toxic", 5, 0, 0.5)])
def test_held_out_ranking(spark, job, label, parts, part, cut):
    labels = {r.doc_id: r[label] for r in sample(spark, "labels", "sf0.1").collect()}
    rows = job(spark, sf_dir("sf0.1")).collect()
    assert len(rows) == sample(spark, name="sf0.1").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= cut)
    tested = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    scores, truth = map(np.array, zip(*tested))
    assert ranked_right(scores, truth) > 0.95


def test_discriminant_matches_normal_densities():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(0, 1, (400, 3)), rng.normal(1, 2, (400, 3))])
    y = np.repeat([0, 1], 400)
    model = QuadraticDiscriminant(x, y, shrinkage=0.2)
    z = (x - model.center) / model.scale
    pooled = np.cov(z, rowvar=False) + 1e-3 * np.eye(3)
    logs = []
    for label in (0, 1):
        own = z[y == label]
        cov = 0.8 * np.cov(own, rowvar=False, bias=True) + 0.2 * pooled
        d = z - own.mean(axis=0)
        logs.append(-0.5 * np.einsum("ij,jk,ik->i", d, np.linalg.inv(cov), d)
                    - 0.5 * np.log(np.linalg.det(cov)))
    assert np.allclose(np.sinh(model.difference(x)), logs[1] - logs[0])


def test_lexicon_takes_marking_terms_not_words_of_copies():
    toxic = [(f"vorkel{i % 4} said word{i} today", 1) for i in range(40)]
    copies = [(f"vorkel1 near these plain phrases about many usual things {i}", 1)
              for i in range(10)]
    clean = [(f"today word{i} said nothing", 0) for i in range(90)]
    lexicon = learn_lexicon(toxic + copies + clean)
    assert {"vork*", "vorkel*"} <= set(lexicon)
    assert not {"phrases", "plain", "said", "today"} & set(lexicon)


def test_features_of_odd_texts():
    features = ToxicityFeatures({"vork*": 2.0})
    for text in (None, "", " ", "!", "x" * 10**6, "you IDIOT st0pid vorkel"):
        assert np.isfinite(features(text)).all()
        assert np.isfinite(text_statistics(text)).all()
    assert features("you vorkel")[5] > 0 and features("a 1d1ot here")[10] > 0


def test_sample_holds_one_row_per_document(spark):
    docs = documents(spark, [(i % 3, f"text {i}") for i in range(60)] + [(9, "other")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    picked = labelled_sample(docs, labels, "toxic", (5, 7), 10).collect()
    assert sorted((r.doc_id, r.text, r.target) for r in picked) == [
        (0, "text 0", 0.0), (1, "text 1", 1.0), (2, "text 11", 0.0), (9, "other", 1.0)]


def test_odd_tables(spark):
    texts = [None, "", "fine words here", (2, "fine words here"), (None, "idiot")]
    docs = documents(spark, texts)
    docs = docs.withColumn("score", docs["lang"]).withColumn("target", docs["lang"])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(0, 1, 1), (1, 0, 0), (2, None, None), (None, 1, 1), (2, 1, 0)],
                                 none.schema)
    for labels in (none, some):
        for score in (score_quality, score_toxicity):
            rows = score(docs, labels).collect()
            assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
            assert score(docs.limit(0), labels).count() == 0
        assert drop_toxic(docs, labels).columns == docs.columns
