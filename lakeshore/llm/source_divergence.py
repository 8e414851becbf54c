"""How far the sources of a language differ in the terms they use.

The difference of two sources is a chi-square sum over all terms of the language. Most terms
are absent from most sources, so every sum starts from the value it would have if both sources
lacked every term, and is corrected for the terms that one of them has, and then for those that
both have. The last step walks a frequent-pattern tree of the terms' rows, where all terms that
begin with the same sources and counts share one path.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.workspace import Workspace, batch_rows, read_documents

# Shares are counted in billionths.
SCALE = 1_000_000_000
SLICE_BYTES = 1 << 20
# Distinct terms that a task counts before it hands them on.
TERMS_HELD = 1 << 19
# Distinct rows in one tree.
PATTERNS_PER_TREE = 1 << 15
CORRECTION = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()),
                        ("value", pa.int64())])

# A-Z become a-z; every other ASCII byte that is no letter separates terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()

SHARE = (f"1 + CAST({{count}} + 1 AS DECIMAL(20, 0)) * {SCALE} "
         "DIV CAST({group}.total + {group}.terms AS DECIMAL(20, 0))")


def term_slices(text: bytes | None):
    """Lists of a text's terms in order, each from about a megabyte of it."""
    data = (text or b"").translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count_terms(batches):
    uses, documents = {}, {}

    def rows():
        for (lang, source), counts in uses.items():
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                 pa.array(list(counts), pa.binary()),
                 pa.array(list(counts.values()), pa.int64()),
                 pa.array([documents[lang, source][term] for term in counts], pa.int64())],
                ["lang", "source", "term", "uses", "documents"])
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist()
                                        for c in ("lang", "source", "text"))):
            seen = set()
            for terms in term_slices(text):
                uses.setdefault((lang, source), Counter()).update(terms)
                seen.update(terms)
            documents.setdefault((lang, source), Counter()).update(seen)
        if sum(map(len, uses.values())) > TERMS_HELD:
            yield from rows()
    yield from rows()


def _gap(p, q):
    return (p - q) * (p - q) // q


class PatternTree:
    """Pair corrections of term rows; a row is the source-ordered counts of one term.

    `groups` has lang, source, total (uses of terms) and terms (of the language) of every
    group with terms, a few numbers per source.
    """

    def __init__(self, groups: pd.DataFrame):
        self.langs, self.sources = (sorted(set(groups[c])) for c in ("lang", "source"))
        place = self._place(*(pa.array(groups[c], pa.string()) for c in ("lang", "source")))
        self.groups = groups.iloc[np.argsort(place)].reset_index(drop=True)
        self.places = np.sort(place)
        self.size = (self.groups["total"] + self.groups["terms"]).to_numpy(np.int64)
        self.absent = self._share(np.arange(len(groups)), np.zeros(len(groups), np.int64))

    def _place(self, lang: pa.Array, source: pa.Array) -> np.ndarray:
        lang = pc.index_in(lang, pa.array(self.langs, pa.string())).to_numpy().astype(np.int64)
        source = pc.index_in(source, pa.array(self.sources, pa.string())).to_numpy()
        return lang * len(self.sources) + source

    def _share(self, group: np.ndarray, count: np.ndarray) -> np.ndarray:
        # Beyond this count the product needs more than 64 bits.
        kind = object if count.max(initial=0) > 1 << 33 else np.int64
        return (1 + SCALE * (count.astype(kind) + 1) // self.size[group]).astype(np.int64)

    def _correction(self, p, p_absent, q, q_absent):
        return (_gap(p, q) - _gap(p, q_absent)) - (_gap(p_absent, q) - _gap(p_absent, q_absent))

    def corrections(self, lang: pa.Array, counts: pa.ListArray, terms: np.ndarray) -> pd.DataFrame:
        """Corrections of all pairs of groups that share terms, from rows in sorted order.

        `terms` is the number of terms that have each row. Adjacent rows share the nodes of
        their common beginning, and each node meets each of its ancestors once for all terms
        below it.
        """
        lengths = pc.list_value_length(counts).to_numpy()
        source, uses = counts.flatten().flatten()
        group = np.searchsorted(self.places, self._place(lang.take(pa.array(
            np.repeat(np.arange(len(lengths)), lengths))), source))
        filled = np.arange(lengths.max(initial=0)) < lengths[:, None]
        groups = np.full(filled.shape, -1, np.int64)
        shares = np.zeros(filled.shape, np.int64)
        numbers = np.zeros(filled.shape, np.int64)
        uses = uses.to_numpy()
        groups[filled], numbers[filled], shares[filled] = group, uses, self._share(group, uses)

        starts_node = np.ones(filled.shape, bool)
        differs = (groups[1:] != groups[:-1]) | (numbers[1:] != numbers[:-1])
        starts_node[1:] = np.logical_or.accumulate(differs, axis=1)
        found = []
        for depth in range(1, filled.shape[1]):
            rows = np.flatnonzero(starts_node[:, depth])
            below = np.add.reduceat(terms, rows)
            real = filled[rows, depth]
            rows, below = rows[real], np.tile(below[real], depth)
            node = np.tile(groups[rows, depth], depth)
            ancestor = groups[rows, :depth].T.ravel()
            p, q = np.tile(shares[rows, depth], depth), shares[rows, :depth].T.ravel()
            ends = (p, self.absent[node]), (q, self.absent[ancestor])
            for one, other, a, b in ((node, ancestor, *ends), (ancestor, node, *ends[::-1])):
                pairs = pd.DataFrame({"one": one, "other": other,
                                      "value": below * self._correction(*a, *b)})
                found.append(pairs.groupby(["one", "other"], as_index=False).sum())
        found = pd.concat(found) if found else pd.DataFrame({"one": [], "other": [], "value": []})
        found = found.astype(np.int64).groupby(["one", "other"], as_index=False).sum()
        return pd.DataFrame({
            "lang": self.groups["lang"].to_numpy()[found["one"]],
            "source": self.groups["source"].to_numpy()[found["one"]],
            "item": self.groups["source"].to_numpy()[found["other"]], "value": found["value"]})


def _gap_sql(p: str, q: str) -> str:
    return f"CAST(({p} - {q}) * ({p} - {q}) DIV {q} AS DECIMAL(20, 0))"


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by the terms their documents use.

    `docs` needs text, lang and source; other columns are ignored. A term is a run of letters
    (A-Z in lower case) and non-ASCII characters, and counts if at least `least_docs` documents
    of its language have it. A term's share in a source is
    p = 1 + floor(10^9 * (uses + 1) / (all uses + terms of the language)), and its gap to a
    share q is floor((p - q)^2 / q); both are exact.

    Returns lang, source, part, item, value and rank, from 1 per source and part. Part `pair`
    has every other source of the language with the sum of all terms' gaps; part `term` has the
    `top_terms` terms that the source uses more than its language does, by their gap.

    Null text, lang and source are read as empty text. Every row is a document, also one that
    repeats. A language without terms has pairs of value 0; one with a single source has none.
    The result has a row for every two sources of a language, so the sources themselves are few
    enough for every task to know them.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "source-divergence")
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                          for c in ("lang", "source")], F.col("text").cast("binary").alias("text"))
    counts = named.mapInArrow(
        _count_terms, "lang string, source string, term binary, uses long, documents long")
    rows = work.store(
        counts.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"),
                                                     F.sum("documents").alias("documents"))
        .groupBy("lang", "term").agg(F.sum("documents").alias("documents"),
                                     F.array_sort(F.collect_list(F.struct("source", "uses"))).alias("counts"))
        .filter(F.col("documents") >= least_docs).select("lang", "term", "counts"), "rows")
    entries = rows.select("lang", "term", F.inline("counts"))
    sizes = work.store(entries.groupBy("lang", "source", "uses").agg(F.count("*").alias("n")), "sizes")

    totals = sizes.groupBy("lang", "source").agg(F.sum(F.col("uses") * F.col("n")).alias("total"))
    terms = rows.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = work.store(
        named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .join(terms, "lang", "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                                            F.coalesce("terms", F.lit(0)).alias("terms")), "groups")
    absent = F.expr("IF(g.terms = 0, 1, " + SHARE.format(count="0", group="g") + ")")
    groups = groups.alias("g").select("g.*", absent.alias("absent"))

    # If both sources lacked every term, and for every other source, by number of uses.
    one, other = groups.alias("one"), groups.alias("other")
    base = (one.join(other, F.expr("one.lang = other.lang AND one.source != other.source"))
            .selectExpr("one.lang", "one.source", "other.source AS item",
                        f"one.terms * {_gap_sql('one.absent', 'other.absent')} AS value"))
    used = (sizes.alias("s").join(one, ["lang", "source"])
            .selectExpr("lang", "source", "n", "absent", SHARE.format(count="uses", group="one") + " AS p")
            .alias("one").join(other, F.expr("one.lang = other.lang AND one.source != other.source")))
    gaps = [_gap_sql(*pair) for pair in (("p", "other.absent"), ("one.absent", "other.absent"),
                                         ("other.absent", "p"), ("other.absent", "one.absent"))]
    single = used.selectExpr(
        "one.lang", f"""inline(array(
            struct(one.source AS source, other.source AS item, n * ({gaps[0]} - {gaps[1]}) AS value),
            struct(other.source AS source, one.source AS item, n * ({gaps[2]} - {gaps[3]}) AS value)))""")

    tree = PatternTree(groups.filter("terms > 0").select("lang", "source", "total", "terms").toPandas())

    def walk(batches):
        for batch in batches:
            if batch.num_rows:
                lang, rows, terms = (batch.column(c) for c in ("lang", "counts", "n"))
                yield pa.RecordBatch.from_pandas(
                    tree.corrections(lang, rows, terms.to_numpy()), CORRECTION, preserve_index=False)

    patterns = (rows.groupBy("lang", "counts").agg(F.count("*").alias("n"))
                .sortWithinPartitions("lang", "counts"))
    with batch_rows(spark, PATTERNS_PER_TREE):
        both = work.store(patterns.mapInArrow(
            walk, "lang string, source string, item string, value long"), "both")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    wide = [part.withColumn("value", F.col("value").cast("decimal(38,0)"))
            for part in (base, single, both)]
    pairs = (wide[0].union(wide[1]).union(wide[2]).groupBy("lang", "source", "item")
             .agg(F.sum("value").cast("long").alias("value"))
             .withColumn("rank", F.row_number().over(by_value)))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    marked = (rows.join(whole.alias("whole"), "lang")
              .selectExpr("lang", "term", "counts", SHARE.format(
                  count="aggregate(counts, 0L, (a, c) -> a + c.uses)", group="whole") + " AS q")
              .selectExpr("lang", "term", "q", "inline(counts)").join(one, ["lang", "source"])
              .selectExpr("lang", "source", "term", "q", SHARE.format(count="uses", group="one") + " AS p")
              .filter("p > q"))
    top = (marked.selectExpr("lang", "source", "CAST(term AS STRING) AS item",
                             "(p - q) * (p - q) DIV q AS value")
           .withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(
        top.withColumn("part", F.lit("term")).select(*columns))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences between the sources of all documents of a source folder."""
    return source_divergence(read_documents(spark, source_dir))
