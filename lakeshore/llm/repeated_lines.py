"""Lines that many documents share: counted by hash, then dropped from all documents but one."""

from __future__ import annotations

from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.workspace import Workspace, read_documents

BLANKS = b" \t\n\x0b\x0c\r"


def split_lines(text: str | None) -> list[bytes]:
    """The lines of a whole text as UTF-8; a null or empty text is one empty line."""
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """128 bits of the line without outer blanks and with A-Z in lower case; none if too short."""
    line = line.strip(BLANKS)
    if len(line) < least_chars or len(line.decode("utf-8", "surrogatepass")) < least_chars:
        return None
    return blake2b(line.lower(), digest_size=16).digest()


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """Remove lines of at least `least_chars` characters found in at least `least_docs` documents.

    The document with the largest doc_id keeps its copies of such a line. The other lines stay
    as they are, in their order. Returns all rows and columns of `docs`, with the new `text`,
    `n_lines` (before) and `n_dropped`; columns that already have the last two names are
    replaced.

    Lines meet only as hashes, and each document once per line, so a line that every document
    holds costs 16 bytes per document. A null text stays null and counts as one empty line.
    Rows that share a doc_id count as one document. Rows without a doc_id count as none and
    lose nothing.
    """
    work = Workspace(docs.sparkSession, "repeated-lines")

    def keys(batches):
        for batch in batches:
            found = [list({line_key(line, least_chars) for line in split_lines(text)} - {None})
                     for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "line": found}).explode("line").dropna()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = work.store(
        docs.filter(docs["doc_id"].isNotNull()).select("doc_id", F.col("text").cast("string"))
        .mapInPandas(keys, f"doc_id {id_type}, line binary"), "lines")
    # Stored, so that Spark knows its size before it plans the join.
    repeated = work.store(
        lines.groupBy("line").agg(F.countDistinct("doc_id").alias("documents"),
                                  F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= least_docs).select("line", "keeper"), "repeated")
    dropped = work.store(
        lines.join(repeated, "line").filter("doc_id != keeper")
        .groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "dropped")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rest(texts: pd.Series, dropped_lines: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, dropped_lines):
            parts = split_lines(text)
            if gone is None:
                rows.append((text, len(parts), 0))
                continue
            gone = set(gone)
            kept = [p for p in parts if line_key(p, least_chars) not in gone]
            rows.append((b"\n".join(kept).decode("utf-8", "surrogatepass"), len(parts),
                         len(parts) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    # Both sides grow with the corpus, so none is broadcast.
    joined = docs.join(dropped.hint("merge"), docs["doc_id"] == dropped["doc_id"], "left").select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        rest(docs["text"].cast("string"), dropped["lines"]).alias("new"))
    new = ("text", "n_lines", "n_dropped")
    own = [F.col("new.text") if c == "text" else F.col("row")[c].alias(c)
           for c in docs.columns if c == "text" or c not in new]
    return joined.select(*own, "new.n_lines", "new.n_dropped")


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines kept and dropped per document of a source folder, with a checksum of the rest."""
    cleaned = drop_repeated_lines(read_documents(spark, source_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
