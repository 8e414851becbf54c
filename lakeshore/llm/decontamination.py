"""Benchmark decontamination by templates, which also finds re-parameterised questions."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.shingles import span_hashes, spans, windows
from lakeshore.llm.workspace import Workspace, filter_by_id, read_documents

WINDOW = 8
# Items with fewer words are found only where they stand as a whole sentence or line.
LEAST_WORDS = 4
LEAST_SHARE = 0.5
# So many windows in a row, fifty words, are a copied passage in items of any length.
LONG_RUN = 43
FILTER_BITS = 1 << 24
CHUNK_BITS = 1 << 15

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l cl s sec min h hr hrs mph kmh kwh "
         "percent usd eur gbp dollar dollars euro euros pound pounds cent cents second seconds "
         "minute minutes hour hours day days week weeks month months year years meter meters "
         "metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot "
         "feet gram grams kilogram kilograms liter liters litre litres degree degrees").split()

# "One" is left out: it is a pronoun more often than a number.
NUMBER_WORDS = ("two three four five six seven eight nine ten eleven twelve thirteen fourteen "
                "fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty "
                "seventy eighty ninety hundred thousand million billion").split()

QUESTION_WORDS = "what which who whom whose when where why how".split()


def _marked(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_DIGIT = _marked("0123456789")
_LETTER = _marked("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER[128:] = True
_CAPITAL = _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
# The small letter of every character up to the last alphabet with capitals.
_LAST_CASED = 0x1E944
_SMALL = np.array([ord(low) if len(low := chr(i).lower()) == 1 else i for i in range(_LAST_CASED)])
_POINT = _marked(".,")
_STOP = _marked(".!?:\n\"")
LITERAL, NUMBER, NAME, UNIT = range(4)
# Stand for a placeholder of each kind in a template.
_PLACEHOLDERS = np.array([0, 11, 22, 33], np.uint64)


def _hash_words(data: np.ndarray):
    """Word spans of a text's bytes and their hashes, letters taken as lower case."""
    digit = _DIGIT[data]
    point = _POINT[data]
    point[1:-1] &= digit[:-2] & digit[2:]
    point[:1] = point[-1:] = False
    starts, ends = spans(_LETTER[data] | digit | point)
    capital = _CAPITAL[data]
    data = data.copy()
    # Characters beyond ASCII take two to four bytes; a small letter takes as many as its capital.
    for size, first, last in ((2, 0xC2, 0xDF), (3, 0xE0, 0xEF), (4, 0xF0, 0xF0)):
        at = np.flatnonzero((data >= first) & (data <= last))
        at = at[at + size <= len(data)]
        tail = [data[at + k].astype(np.int64) & 0x3F for k in range(1, size)]
        code = data[at].astype(np.int64) & (0xFF >> (size + 1))
        for part in tail:
            code = code << 6 | part
        small = _SMALL[np.minimum(code, _LAST_CASED - 1)]
        least, most = (0x80, 0x7FF) if size == 2 else (0x800, 0xFFFF) if size == 3 else (0x10000, 0x10FFFF)
        upper = (code < _LAST_CASED) & (small != code) & (small >= least) & (small <= most)
        at, small = at[upper], small[upper]
        capital[at] = True
        for k in range(size - 1, 0, -1):
            data[at + k] = 0x80 | small & 0x3F
            small = small >> 6
        data[at] = (0xFF00 >> size & 0xFF) | small
    return starts, ends, span_hashes(data, starts, ends), capital


def _known(words: list[str]) -> np.ndarray:
    return np.array([_hash_words(np.frombuffer(w.encode(), np.uint8))[2][0] for w in words])


_UNIT_HASHES = _known(UNITS)
_QUESTION_HASHES = _known(QUESTION_WORDS)
_NUMBER_HASHES = _known(NUMBER_WORDS)


def readings(text: str | None) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Value hashes of a text's words, the words' kinds in each reading of the text, and whether
    each word, and the end of the text, opens a sentence or line.

    Capitals also open sentences, so whether an opening word is a name stays unknown: the
    first reading takes it literally, the second takes every capitalised word as a name.
    Question words are never names. The third reading takes all words literally, so it also
    has windows where numbers and names prevail.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), [np.zeros(0, np.int64)] * 3, np.ones(1, bool)
    starts, ends, values, capital = _hash_words(data)
    counted = lambda marks: np.concatenate(([0], np.cumsum(marks)))
    letters, capitals, stops = counted(_LETTER[data]), counted(capital), counted(_STOP[data])
    number = (letters[ends] == letters[starts]) | np.isin(values, _NUMBER_HASHES)
    kind = np.where(number, NUMBER, LITERAL)
    previous = np.concatenate(([0], ends[:-1]))[: len(starts)]
    opens = stops[starts] > stops[previous]
    opens[:1] = True
    named = capital[starts] & (capitals[ends] - capitals[starts] == 1) & (ends - starts > 1)
    named[named] = ~np.isin(values[named], _QUESTION_HASHES)
    named &= ~number
    kind[named & ~opens] = NAME
    after_number = np.concatenate(([False], kind[:-1] == NUMBER))[: len(kind)]
    kind[after_number & (starts - previous <= 1) & np.isin(values, _UNIT_HASHES)] = UNIT
    anywhere = np.where(named & (kind == LITERAL), NAME, kind)
    return values, [kind, anywhere, np.full_like(kind, LITERAL)], np.append(opens, True)


def _fill(values: np.ndarray, kind: np.ndarray) -> np.ndarray:
    return np.where(kind == LITERAL, values, _PLACEHOLDERS[kind])


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a text as (template hash, value hash, kind), in the first reading.

    A number, a name (a capitalised word inside a sentence) and a unit after a number each
    become a placeholder in the template; their value hash keeps what stood there.
    """
    values, kinds, _ = readings(text)
    return _fill(values, kinds[0]), values, kinds[0]


def template_windows(values: np.ndarray, kind: np.ndarray, opens: np.ndarray, size: int):
    """(key, position) of the windows of which at least half is literal.

    Windows of fewer than LEAST_WORDS words must be literal and a sentence or line of their own.
    """
    if len(values) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    literal = np.concatenate(([0], np.cumsum(kind == LITERAL)))
    found = literal[size:] - literal[:-size]
    if size < LEAST_WORDS:
        enough = np.flatnonzero((found == size) & opens[:-size] & opens[size:])
    else:
        enough = np.flatnonzero(2 * found >= size)
    return windows(_fill(values, kind), size)[enough].view(np.int64), enough


def _slots(kind: np.ndarray, values: np.ndarray, at: int, size: int) -> np.ndarray:
    return values[at : at + size][kind[at : at + size] != LITERAL].view(np.int64)


def _item_windows(items: DataFrame) -> DataFrame:
    def cut(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                values, kinds, opens = readings(text)
                if not len(values):
                    continue
                size = min(WINDOW, len(values))
                for reading, kind in enumerate(kinds):
                    keys, places = template_windows(values, kind, opens, size)
                    rows += [(item, size, reading, key, at, _slots(kind, values, at, size),
                              len(keys)) for key, at in zip(keys, places)]
            yield pd.DataFrame(rows, columns=["item_id", "size", "reading", "key", "item_at",
                                              "item_slots", "windows"])

    return (items.filter("item_id IS NOT NULL")
            .select(F.col("item_id").cast("long"), F.col("text").cast("string"))
            .mapInPandas(cut, "item_id long, size int, reading int, key long, item_at long, "
                              "item_slots array<long>, windows long"))


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bit table of fixed size that is set at every key; packed on the executors."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(CHUNK_BITS, np.uint8)
        bits[group["bit"]] = 1
        return pd.DataFrame({"chunk": group["chunk"][:1], "bits": [np.packbits(bits).tobytes()]})

    place = F.pmod("key", F.lit(FILTER_BITS))
    packed = (keys.select(F.floor(place / CHUNK_BITS).cast("int").alias("chunk"),
                          (place % CHUNK_BITS).cast("int").alias("bit")).distinct()
              .groupBy("chunk").applyInPandas(pack, "chunk int, bits binary"))
    table = np.zeros((FILTER_BITS // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for row in packed.collect():
        table[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def find_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark items, as they are or with other names and numbers.

    Returns doc_id, item_id, share (of the item's windows found) and changed (whether a name,
    number or unit differs). The share is at least half, or fifty words in a row are found. Both
    texts become templates of words and placeholders, once with the words that open sentences
    taken literally and once with every capitalised word as a name; equal windows of eight words
    are joined. Windows of which less than half is literal are too common as templates and only
    found with their own values, in a third reading without placeholders. The reading that finds
    the largest share counts. Windows at one distance between document and item form a copy. Where one value of the item became several new values, the windows with these don't
    count; values that stayed, and different values that became equal, are no conflict.

    Document windows pass a bit table of fixed size before the join, so those of clean texts
    are never shuffled. `docs` needs doc_id and text, `benchmark` item_id and text; other
    columns are ignored. Null and empty texts match nothing. Items of fewer than four words are
    found as they are, where they make up a sentence or line. Rows with a null doc_id or item_id are left out; rows that share a doc_id count as
    one document.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    items = work.store(_item_windows(benchmark), "items")
    sizes = [r["size"] for r in items.select("size").distinct().collect()]
    table = _key_filter(items.select("key"))

    def search(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                values, kinds, opens = readings(text)
                for size, (reading, kind) in product(sizes, enumerate(kinds)):
                    keys, places = template_windows(values, kind, opens, size)
                    bit = keys & (FILTER_BITS - 1)
                    known = np.flatnonzero(table[bit >> 3] >> (7 - (bit & 7)) & 1)
                    rows += [(doc_id, size, reading, keys[i], places[i],
                              _slots(kind, values, places[i], size)) for i in known]
            yield pd.DataFrame(rows, columns=["doc_id", "size", "reading", "key", "doc_at",
                                              "doc_slots"])

    found = (docs.filter("doc_id IS NOT NULL")
             .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .mapInPandas(search, "doc_id long, size int, reading int, key long, "
                                  "doc_at long, doc_slots array<long>"))
    differs = lambda p: p["item_slots"] != p["doc_slots"]
    matches = found.join(items, ["key", "size", "reading"]).withColumn(
        "changes", F.filter(F.arrays_zip("item_slots", "doc_slots"), differs))
    copies = (matches.groupBy("doc_id", "item_id", "reading",
                              (F.col("doc_at") - F.col("item_at")).alias("by"))
              .agg(F.collect_set(F.struct("item_at", "changes")).alias("found"),
                   F.max("windows").alias("windows")))
    # Sorted, the several new values of one item value are neighbours.
    changes = F.array_sort(F.array_distinct(F.flatten("found.changes")))
    copies = copies.withColumn("changes", changes).withColumn("torn", F.array_compact(F.zip_with(
        "changes", F.slice("changes", 2, F.greatest(F.size("changes"), F.lit(1))),
        lambda a, b: F.when(a["item_slots"] == b["item_slots"], a["item_slots"]))))
    whole = F.when(F.size("torn") == 0, F.col("found")).otherwise(F.filter(
        "found", lambda w: ~F.arrays_overlap(w["changes"]["item_slots"], F.col("torn"))))
    copies = (copies.withColumn("places", F.array_sort(F.array_distinct(whole["item_at"])))
              .filter(F.size("places") > 0))
    # Sorted places in a row are as far apart as their numbers in the array.
    long_run = F.coalesce(F.exists(F.zip_with(
        "places", F.slice("places", LONG_RUN, F.size("places")),
        lambda first, last: last - first == LONG_RUN - 1), lambda run: run), F.lit(False))
    share = F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.max("windows")
    # The copy with the most windows tells whether values differ.
    changed = F.max_by(F.size("changes") > 0, F.struct(F.size("places"), F.size("changes") == 0))
    read = (copies.groupBy("doc_id", "item_id", "reading")
            .agg(share.alias("share"), changed.alias("changed"), F.max(long_run).alias("long_run"))
            .filter((F.col("share") >= LEAST_SHARE) | F.col("long_run")))
    best = F.max(F.struct("share", (~F.col("changed")).alias("same")))
    return (read.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.share", (~F.col("best.same")).alias("changed")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark items, with all their columns."""
    found = find_contaminated(docs, benchmark).select("doc_id").distinct()
    return filter_by_id(docs, found, "left_anti")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of a source folder that contain items of its benchmark."""
    return find_contaminated(read_documents(spark, source_dir),
                             read_documents(spark, source_dir, "benchmark"))
