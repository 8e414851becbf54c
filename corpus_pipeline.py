"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is stored before the
next one starts. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.decontamination import drop_contaminated
from lakeshore.llm.near_duplicates import drop_near_duplicates
from lakeshore.llm.packing import packed_tokens
from lakeshore.llm.pseudonyms import pseudonym_key, pseudonymize
from lakeshore.llm.toxicity import drop_toxic
from lakeshore.llm.workspace import Workspace, read_documents


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return drop_toxic(docs, read_documents(spark, source_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    return drop_contaminated(docs, read_documents(spark, source_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data; all documents stay."""
    replaced = pseudonymize(docs, pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packed_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    work = Workspace(spark, "corpus")
    docs = read_documents(spark, source_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, source_dir), f"stage-{number}")
    return docs
