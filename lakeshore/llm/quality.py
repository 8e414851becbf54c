"""Document quality scores from a regularised quadratic discriminant."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.labels import held_out, labelled_sample
from lakeshore.llm.shingles import word_hashes
from lakeshore.llm.workspace import Workspace, read_documents

FOLD = (4, 2)
TRAINING_ROWS = 50_000
SHRINKAGE = 0.1

# Byte classes: 0 other, 1 lower case, 2 capital, 3 digit, 4 space, 5 line end,
# 6 sentence mark, 7 further ASCII symbol. Bytes of non-ASCII letters count as lower case.
_CLASS = np.full(256, 7, np.uint8)
_CLASS[:33] = 4
_CLASS[10] = 5
_CLASS[97:123] = _CLASS[128:] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 6

FEATURES = ("words", "word length", "capitals", "digits", "line ends", "sentence marks",
            "symbols", "repeated neighbours", "distinct words", "distinct pairs")


def text_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text, near normal for ordinary prose.

    Counts become logarithms and shares square roots, both smoothed, so that empty and
    one-word texts have finite values.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    _, lower, capital, digit, _, line, mark, symbol = np.bincount(_CLASS[data], minlength=8)
    words = word_hashes(text)
    n = len(words)
    pairs = words[1:] * np.uint64(3) + words[:-1]
    return np.array([
        np.log1p(n),
        np.log1p((lower + capital + digit) / max(n, 1)),
        np.sqrt(capital / max(lower + capital, 1)),
        np.sqrt(digit / max(len(data), 1)),
        np.sqrt(line / max(n, 1)),
        np.sqrt(mark / max(n, 1)),
        np.sqrt(symbol / max(n, 1)),
        np.sqrt((words[1:] == words[:-1]).sum() / max(n - 1, 1)),
        np.log((len(np.unique(words)) + 1) / (n + 1)),
        np.log((len(np.unique(pairs)) + 1) / (max(n - 1, 0) + 1)),
    ])


class QuadraticDiscriminant:
    """Two normal densities with shrunken covariances; scores compare their logarithms."""

    def __init__(self, x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE):
        self.center, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = (x - self.center) / self.scale
        pooled = np.cov(z, rowvar=False) + 1e-3 * np.eye(z.shape[1])
        self.classes = []
        for label in (0, 1):
            own = z[y == label]
            if not len(own):
                own = z
            mean = own.mean(axis=0)
            own_covariance = (own - mean).T @ (own - mean) / len(own)
            # Classes with few rows lean more on what all rows share.
            share = max(shrinkage, z.shape[1] / (z.shape[1] + len(own)))
            factor = np.linalg.cholesky((1 - share) * own_covariance + share * pooled)
            self.classes.append((mean, np.linalg.inv(factor), np.log(np.diag(factor)).sum()))
        self.slope, self.offset = 1.0, 0.0
        self._calibrate(self.difference(x), y)

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log-density under label 1 minus that under label 0, damped for far outliers."""
        z = (x - self.center) / self.scale
        logs = [-0.5 * (((z - mean) @ inverse.T) ** 2).sum(axis=1) - size
                for mean, inverse, size in self.classes]
        return np.arcsinh(logs[1] - logs[0])

    def _calibrate(self, d: np.ndarray, y: np.ndarray) -> None:
        """Fit the logistic curve from differences to probabilities."""
        design, weights = np.column_stack([d, np.ones(len(d))]), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            slope = design.T @ (y - p) - 1e-2 * weights
            curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
            step = np.linalg.solve(curve, slope)
            weights = weights + np.clip(step, -1, 1)
            if np.abs(step).max() < 1e-6:
                break
        self.slope, self.offset = max(weights[0], 1e-3), weights[1]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.difference(x) + self.offset)))


def score_quality(docs: DataFrame, labels: DataFrame, fold: tuple[int, int] = FOLD,
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out and a quality score from 0 to 1 for every document.

    Learns from at most `training_rows` rows of `labels` (doc_id, quality) outside the
    held-out fold; only the text makes a score. Null texts score as empty ones. Rows with a
    null doc_id are scored but never learned from. Without any label every score is 0.5.
    """
    def describe(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "features": [
                text_statistics(text) for text in batch["text"]]})

    work = Workspace(docs.sparkSession, "quality")
    features = work.store(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInPandas(describe, "doc_id long, features array<double>"), "features")
    sample = labelled_sample(features, labels, "quality", fold, training_rows).toPandas()
    model = None
    if len(sample):
        model = QuadraticDiscriminant(np.stack(sample["features"]), sample["target"].to_numpy())

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        if model is None or not len(values):
            return pd.Series(0.5, values.index)
        return pd.Series(model.score(np.stack(values)))

    return features.select("doc_id", held_out(*fold).alias("held_out"),
                           score("features").alias("score"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; 0.7 and more is predicted as good."""
    scores = score_quality(read_documents(spark, source_dir),
                           read_documents(spark, source_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
