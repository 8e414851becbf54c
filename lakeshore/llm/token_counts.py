"""Token totals by source, language and tokenizer version, kept current by signed changes."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokens import DEFAULT_TOKENIZER, load_encoding, token_ids
from lakeshore.llm.workspace import Workspace, read_documents

KEYS = ["source", "lang", "tokenizer"]
CHANGE_COLUMNS = [*KEYS, "documents", "tokens"]


def signed_changes(removed: DataFrame | None, added: DataFrame | None) -> DataFrame:
    """Signed rows for counts that go and counts that come.

    Both have source, lang, tokenizer and tokens, one row per document. An insert has only an
    added row, a delete only a removed one, and a revised count has one of each.
    """
    parts = []
    for rows, sign in ((removed, -1), (added, 1)):
        if rows is not None:
            parts.append(rows.select(*KEYS, F.lit(sign).cast("long").alias("documents"),
                                     (F.col("tokens") * sign).cast("long").alias("tokens")))
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


class TokenRollup:
    """Additive totals in a folder, one part per batch of changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(self._path(self.folder))

    def _recorded(self, batch_id: str) -> str | None:
        """The folder that the record of a batch names, if the batch is committed."""
        record = self._path(f"{self.folder}/records/{batch_id}")
        if not self._files.exists(record):
            return None
        return self.spark.read.text(record.toString()).first()[0]

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add one batch of signed changes; a batch that is already committed has no effect.

        The batch is summed per key into a folder of its own. It counts once a record names
        that folder, and there is one record per batch. So of attempts that overlap one counts,
        and a failed attempt leaves the totals as they were and can be repeated. Returns
        whether this attempt is the one that counts.
        """
        if self._recorded(batch_id) is not None:
            return False
        name = uuid.uuid4().hex
        (changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"),
                                    F.sum("tokens").alias("tokens"))
         .filter("documents != 0 OR tokens != 0").write.parquet(f"{self.folder}/parts/{name}"))
        staged = self._path(f"{self.folder}/staged/{name}")
        stream = self._files.create(staged)
        stream.write(name.encode())
        stream.close()
        self._files.mkdirs(self._path(f"{self.folder}/records"))
        self._files.rename(staged, self._path(f"{self.folder}/records/{batch_id}"))
        counted = self._recorded(batch_id)
        if counted is None:
            raise RuntimeError(f"the record of batch {batch_id} could not be written")
        return counted == name

    def totals(self) -> DataFrame:
        """Current documents and tokens per key; keys without documents are left out."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        records = self._path(f"{self.folder}/records")
        # One short line per batch.
        names = ([r[0] for r in self.spark.read.text(records.toString()).collect()]
                 if self._files.exists(records) else [])
        stored = (self.spark.read.schema(schema).parquet(*[f"{self.folder}/parts/{n}" for n in names])
                  if names else self.spark.createDataFrame([], schema))
        return (stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"),
                                          F.sum("tokens").alias("tokens"))
                .filter("documents != 0 OR tokens != 0"))


def document_token_counts(docs: DataFrame, tokenizer: str | None = None,
                          version: str = DEFAULT_TOKENIZER) -> DataFrame:
    """source, lang, tokenizer version, tokens and estimate for every document.

    tokens is exact. estimate is a quarter of the text's characters, rounded up, which needs
    no tokenizer. A null or empty text has zero of both; null source and lang stay null and
    form keys of their own.
    """
    def count(batches):
        encoding = load_encoding(tokenizer)
        for batch in batches:
            yield pd.DataFrame({
                "source": batch["source"], "lang": batch["lang"], "tokenizer": version,
                "tokens": [len(token_ids(text, encoding)) for text in batch["text"]],
                "estimate": [-(-len(text or "") // 4) for text in batch["text"]]})

    return docs.select("source", "lang", F.col("text").cast("string")).mapInPandas(
        count, "source string, lang string, tokenizer string, tokens long, estimate long")


def corpus_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token totals of all documents, loaded as estimates and then revised to exact counts.

    The first batch makes new documents visible at once; the second replaces each estimate.
    """
    work = Workspace(spark, "token-counts")
    counts = work.store(document_token_counts(read_documents(spark, source_dir)), "counts")
    estimates = counts.withColumn("tokens", F.col("estimate"))
    rollup = TokenRollup(spark, f"{work.folder}/rollup")
    rollup.commit("arrivals", signed_changes(None, estimates))
    rollup.commit("exact", signed_changes(estimates, counts))
    return rollup.totals()
