"""URL filtering against dated lists: each capture meets the entries active at its fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.blocks import with_copies

# Rank of a page's own rule, above those of host names, which are their numbers of labels.
PAGE_RANK = (1 << 31) - 1
# Tasks that share the lookups of one rule; each has its own copy of the rule's history.
SLICES = 16


def normal_host(url: Column) -> Column:
    """Lower-case host of a URL without port, user or a trailing dot; null if there is none."""
    host = F.regexp_extract(url, r"^(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.$", "")), F.lit(""))


def normal_url(url: Column) -> Column:
    """Host and path of a URL, without scheme, query, fragment and closing slashes."""
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*([^?#]*)", 1)
    return F.concat(normal_host(url), F.regexp_replace(path, "/+$", ""))


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals from dated list entries.

    `entries` has list, rule (a host, or a host and path), verdict (`block`, `allow` or
    `remove`) and listed_at. An entry holds from its date until the next one of the same list
    and rule. Of entries with one date, `allow` counts before `block` and `block` before
    `remove`. Entries without a list, rule, verdict or date are ignored.
    """
    order = Window.partitionBy("list", "rule").orderBy("listed_at")
    rule = F.regexp_replace(F.trim("rule"), "/+$", "")
    # Only host names ignore case; paths don't.
    rule = F.concat(F.lower(F.substring_index(rule, "/", 1)), F.regexp_extract(rule, "(?s)/.*", 0))
    usable = (entries.select("list", rule.alias("rule"), "verdict", "listed_at")
              .filter(F.col("verdict").isin("allow", "block", "remove")).dropna()
              .groupBy("list", "rule", "listed_at").agg(F.min("verdict").alias("verdict")))
    return (usable.withColumn("until", F.lead("listed_at").over(order))
            .filter("verdict != 'remove'"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether the lists let each capture pass, as they stood when it was fetched.

    `captures` has page_id, url and fetched_at; other columns are ignored. Returns page_id,
    url, fetched_at, blocked, and the list, rule and start of the entry that decides (null if
    none applies). The most specific rule wins: the page itself, then the longest host
    suffix; between lists `allow` wins, then the list's name.

    A rule's whole history is one row, so a join gives each lookup one row. Lookups of one rule,
    such as a domain with a third of all captures, are dealt over several tasks. Captures without a readable URL or a fetch
    time pass, as no rule applies. Repeated captures each keep a row.
    """
    # Longer suffixes than the longest listed host can't meet a rule.
    listed = entries.filter(~F.rtrim(F.col("rule"), F.lit("/ ")).contains("/"))
    longest = listed.agg(F.max(F.size(F.split("rule", r"\.")))).first()[0] or 1
    history = entry_intervals(entries).groupBy("rule").agg(F.collect_list(
        F.struct("verdict", "list", "listed_at", "until")).alias("history"))
    history = history.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))

    host, page = normal_host(F.col("url")), normal_url(F.col("url"))
    labels = F.split(host, r"\.")
    count = F.least(F.size(labels), F.lit(longest))
    suffixes = F.transform(F.sequence(F.lit(1), count), lambda n: F.struct(
        n.alias("rank"), F.array_join(F.slice(labels, -n, n), ".").alias("rule")))
    # Every capture has exactly one lookup of the highest rank, also without a URL.
    whole = F.array(F.struct(F.lit(PAGE_RANK).alias("rank"), page.alias("rule")))
    lookups = captures.select("page_id", "url", "fetched_at", F.explode(
        F.when(host.isNull(), whole).otherwise(F.concat(suffixes, whole))).alias("look"))
    lookups = lookups.select("page_id", "url", "fetched_at", "look.rank", "look.rule",
                             F.pmod(F.hash("page_id", "url", "fetched_at"), F.lit(SLICES)).alias("slice"))

    active = F.filter("history", lambda e: (e["listed_at"] <= F.col("fetched_at")) & (
        e["until"].isNull() | (F.col("fetched_at") < e["until"])))
    decided = F.array_min(active)
    judged = lookups.join(history, ["rule", "slice"], "left").withColumn("entry", decided)
    best = F.max_by(F.struct("rule", "entry"), F.when(F.col("entry").isNotNull(), F.col("rank")))
    rows = judged.groupBy("page_id", "url", "fetched_at").agg(
        best.alias("best"), F.count_if(F.col("rank") == PAGE_RANK).alias("copies"))
    return (with_copies(rows, "copies")
            .select("page_id", "url", "fetched_at",
                    F.coalesce(F.col("best.entry.verdict") == "block", F.lit(False))
                    .alias("blocked"),
                    F.col("best.entry.list").alias("list"), F.col("best.rule").alias("rule"),
                    F.col("best.entry.listed_at").alias("active_since")))
