"""Packing of token sequences of fixed capacity by minimum bin slack."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tokens import load_encoding, token_ids
from lakeshore.llm.workspace import Workspace, read_documents

END_OF_DOCUMENT = 2
CAPACITY = 1024


def piece_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones, after a shorter first piece if needed."""
    first = n % capacity
    return [first] * (first > 0) + [capacity] * (n // capacity)


def tokenized_pieces(docs: DataFrame, capacity: int = CAPACITY,
                     tokenizer: str | None = None) -> DataFrame:
    """Token ids of each document and its end mark, cut into pieces of at most `capacity`.

    token_ids holds little-endian unsigned 32-bit ids. writer and ordinal number the pieces
    of one length within the task that wrote them; they are stable once the rows are stored.
    """
    schema = ("doc_id long, piece int, start long, length int, token_ids binary, "
              "writer int, ordinal long")

    def cut(batches):
        encoding = load_encoding(tokenizer)
        task = TaskContext.get().partitionId()
        used = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(text, encoding), END_OF_DOCUMENT).astype("<u4")
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids), capacity)):
                    rows.append((doc_id, piece, start, length,
                                 ids[start : start + length].tobytes(), task, used[length]))
                    used[length] += 1
                    start += length
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids",
                                              "writer", "ordinal"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"),
                       F.col("text").cast("string")).mapInPandas(cut, schema)


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with repeats, whose sum comes closest to `room` without passing it.

    `counts` maps each available length to how many there are, largest length first. Bit s
    of `reach` tells whether sum s is possible with the lengths seen so far.
    """
    reach, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length, count in counts.items():
        left = min(count, room // length)
        take = 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & limit
            left -= take
            take *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """How many sequences take which lengths, from the number of pieces of each length.

    Sequence by sequence, the longest piece left is joined by the combination that fills the
    rest best; a combination is used for as many sequences as its lengths allow. The plan has
    at most a few rows per length, whatever the number of pieces. Each row places the pieces
    numbered first_rank and up of one length: one copy for each of `repeats` sequences from
    first_sequence on, then the next copy, starting at `offset`.
    """
    left = {length: histogram[length] for length in sorted(histogram, reverse=True)}
    done = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        largest = next(iter(left))
        others = {n: c - (n == largest) for n, c in left.items()}
        chosen = fullest_combination({n: c for n, c in others.items() if c}, capacity - largest)
        chosen[largest] = chosen.get(largest, 0) + 1
        repeats = min(left[n] // copies for n, copies in chosen.items())
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, done[length], repeats, sequence, offset))
            offset += length * copies
            done[length] += copies * repeats
            left[length] -= copies * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    plan = pd.DataFrame(rows, columns=["length", "first_rank", "repeats", "first_sequence",
                                       "offset"], dtype=np.int64)
    return plan.sort_values(["length", "first_rank"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every stored piece a sequence_id and its offset there, using few sequences.

    `pieces` comes from `tokenized_pieces`, read back from storage; further columns stay. Only
    the number of pieces per length (at most `capacity` rows) reaches the driver. Pieces of
    one length are interchangeable: each gets a rank from its writer's running total, so no
    length, however common, is sorted or gathered in one task.
    """
    counts = pieces.groupBy("length", "writer").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in
                 counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("writer").rowsBetween(
        Window.unboundedPreceding, -1)
    before = counts.select("length", "writer",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = (pieces.join(before, ["length", "writer"])
              .withColumn("rank", F.col("before") + F.col("ordinal")).drop("before"))

    lengths, ranks = plan["length"].to_numpy(), plan["first_rank"].to_numpy()
    starts = np.searchsorted(lengths, np.arange(capacity + 2))
    repeats, sequences = plan["repeats"].to_numpy(), plan["first_sequence"].to_numpy()
    offsets = plan["offset"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = np.zeros(len(length), np.int64)
        for n in np.unique(length):
            same = length == n
            own = ranks[starts[n] : starts[n + 1]]
            row[same] = starts[n] + np.searchsorted(own, rank[same], "right") - 1
        nth = rank - ranks[row]
        return pd.DataFrame({"sequence_id": sequences[row] + nth % repeats[row],
                             "offset": offsets[row] + nth // repeats[row] * length})

    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(*[c for c in pieces.columns if c not in ("writer", "ordinal")],
                         "place.sequence_id", "place.offset")


def packed_tokens(docs: DataFrame, capacity: int = CAPACITY,
                  tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into token sequences of at most `capacity` ids.

    Returns one row per piece: doc_id, piece, start, length, token_ids, sequence_id, offset.
    Needs doc_id and text; other columns are ignored. A null or empty text is its end mark
    alone. Rows with a null or repeated doc_id are packed like any other. No documents give
    no rows.
    """
    work = Workspace(docs.sparkSession, "packing")
    return pack_pieces(work.store(tokenized_pieces(docs, capacity, tokenizer), "pieces"), capacity)


def document_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences, with a checksum of its
    token ids."""
    work = Workspace(spark, "packing")
    pieces = work.store(tokenized_pieces(read_documents(spark, source_dir)), "pieces")
    return pack_pieces(pieces.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"), "writer", "ordinal"))
