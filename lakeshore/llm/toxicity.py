"""Toxicity scores: gradient-boosted trees over dense text features, with calibration."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.labels import held_out, labelled_sample
from lakeshore.llm.workspace import Workspace, filter_by_id, read_documents

FOLD = (5, 0)
TRAINING_ROWS = 10_000
THRESHOLD = 0.5
# A term enters the lexicon if it is in so many different toxic texts, and its share of toxic
# texts is so many times its share of clean ones.
LEAST_TEXTS, LEAST_RATIO = 4, 5
LEXICON_SIZE = 5_000

# Common English insults; terms of the labelled texts are added to them.
INSULTS = frozenset(("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "pathetic",
                     "worthless", "disgusting", "clown", "imbecile", "jerk", "bastard", "filth"))
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(("you", "your", "yours", "yourself", "du", "dich", "dir", "dein",
                           "deine", "tu", "toi", "ton", "vous", "votre", "usted", "ustedes",
                           "vosotros", "tus"))
# Digits and signs that stand in for letters.
STAND_INS = str.maketrans("0134578@$", "oieastbas")
NEARBY_WORDS = 5

_WORD = re.compile(r"[^\W_]+")
_MASK = re.compile(r"(?<=[^\W\d_])[0-9@$*]+(?=[^\W\d_])")
_TOKEN = re.compile(r"[\w@$*]+")


def terms_of(word: str) -> list[str]:
    """A word and its first four to six letters, marked with a star."""
    return [word] + [word[:n] + "*" for n in (4, 5, 6) if len(word) >= n]


def learn_lexicon(rows) -> dict[str, float]:
    """Terms that mark toxic texts and their log odds, from (text, target) rows.

    Near copies of a text count once: texts are counted by the smallest hash among their
    words, which copies share. Otherwise a copied text would bring in all its words.
    """
    seen: tuple[dict[str, set[int]], ...] = (defaultdict(set), defaultdict(set))
    texts: tuple[set[int], ...] = (set(), set())
    for text, target in rows:
        words = set(_WORD.findall((text or "").lower()))
        if not words:
            continue
        sketch = min(zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words)
        texts[int(target)].add(sketch)
        for term in {t for w in words for t in terms_of(w)}:
            seen[int(target)][term].add(sketch)
    clean, toxic = seen
    found = {}
    for term, where in toxic.items():
        ratio = len(where) / len(texts[1]) * len(texts[0]) / (len(clean.get(term, ())) + 1)
        if len(where) >= LEAST_TEXTS and ratio >= LEAST_RATIO:
            found[term] = float(np.log(ratio))
    best = sorted(found, key=lambda t: (-found[t] * len(toxic[t]), t))[:LEXICON_SIZE]
    return {t: found[t] for t in best}


class ToxicityFeatures:
    """Dense features of a whole text, given the terms learned from labelled texts."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon

    def _weight(self, word: str) -> float:
        return max((self.lexicon.get(t, 0.0) for t in terms_of(word)), default=0.0)

    def __call__(self, text: str | None) -> list[float]:
        text = text or ""
        words = _WORD.findall(text.lower())
        n, distinct = len(words) + 1, set(words)
        weights = {w: v for w in distinct if (v := self._weight(w))}
        marked = INSULTS & distinct
        hits = [i for i, w in enumerate(words) if w in weights or w in marked] \
            if weights or marked else []
        aimed = sum(not SECOND_PERSON.isdisjoint(
            words[max(0, i - NEARBY_WORDS) : i + NEARBY_WORDS + 1]) for i in hits)
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        capitals = int(((data >= 65) & (data <= 90)).sum())
        masked = [w.lower().translate(STAND_INS) for w in _TOKEN.findall(text)
                  if _MASK.search(w)] if _MASK.search(text) else []
        hidden = sum(w in INSULTS or self._weight(w) > 0 for w in masked)
        return [sum(w in marked for w in words) / n if marked else 0.0, float(len(marked)),
                len(hits) / n, sum(weights.values()) / (len(distinct) + 20),
                sum(sorted(weights.values())[-6:]), aimed / n, capitals / max(1, len(data)),
                text.count("!") / n, text.count("?") / n, len(masked) / n, hidden / n]


def score_toxicity(docs: DataFrame, labels: DataFrame, fold: tuple[int, int] = FOLD,
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out and a toxicity score from 0 to 1 for every document.

    Learns from at most `training_rows` rows of `labels` (doc_id, toxic) outside the held-out
    fold: first a lexicon, then trees over the features, then on a third of the rows that
    neither has seen the isotonic curve that turns tree scores into probabilities. Only the
    text makes a score. Null texts score as empty ones. Rows with a null doc_id are scored but
    never learned from. Without both labels among the rows every score is 0.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(3)) == 0
    sample = labelled_sample(texts, labels, "toxic", fold, training_rows).filter(~for_curve)

    def learn(batches):
        rows = ((text, target) for batch in batches
                for text, target in zip(batch["text"], batch["target"]))
        yield pd.DataFrame(learn_lexicon(rows).items(), columns=["term", "weight"])

    # One task reads the bounded sample. It is shuffled there: coalescing would also pull the
    # scan of all documents into that task.
    lexicon = {r["term"]: r["weight"] for r in
               sample.select("text", "target").repartition(1)
               .mapInPandas(learn, "term string, weight double").collect()}

    def describe(batches):
        features = ToxicityFeatures(lexicon)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "values": [features(text) for text in batch["text"]]})

    features = work.store(texts.mapInPandas(describe, "doc_id long, values array<double>"),
                          "features")
    marked = held_out(*fold).alias("held_out")
    training = labelled_sample(features, labels, "toxic", fold, training_rows).select(
        array_to_vector("values").alias("features"), "target",
        for_curve.alias("curve"))
    training = work.store(training, "training").coalesce(4)
    groups = {(r["curve"], r["target"]) for r in training.select("curve", "target").distinct()
              .collect()}
    if len({target for curve, target in groups if not curve}) < 2:
        return features.select("doc_id", marked, F.lit(0.0).alias("score"))
    trees = GBTClassifier(labelCol="target", maxIter=15, maxDepth=3, stepSize=0.3, seed=5).fit(
        training.filter("NOT curve"))

    def rated(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])

    scored = rated(features.select("doc_id", marked, array_to_vector("values").alias("features")))
    if len({target for curve, target in groups if curve}) < 2:
        return scored.select("doc_id", "held_out", F.col("raw").alias("score"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="target", predictionCol="level").fit(
        rated(training.filter("curve")).select("raw", "target"))
    # Levels of the curve tie many texts; the tree score keeps their order within a level.
    score = 0.99 * F.col("level") + 0.01 * F.col("raw")
    return curve.transform(scored.select("doc_id", "held_out", "raw")).select(
        "doc_id", "held_out", F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with all their columns.

    Rows that share a doc_id go or stay together. Rows with a null doc_id stay.
    """
    rejected = score_toxicity(docs, labels).filter(F.col("score") >= THRESHOLD)
    return filter_by_id(docs, rejected.select("doc_id").distinct(), "left_anti")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.5 and more is predicted as toxic."""
    scores = score_toxicity(read_documents(spark, source_dir),
                            read_documents(spark, source_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
