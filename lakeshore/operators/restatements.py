"""How reported gold figures change as later change messages arrive.

Reports are numbered 0, 1, ... in time order. Every row version is known during a span of
reports [`first`, `until`), and a figure is a sum over versions. So a version adds its share
at `first` and takes it back at `until`: the source is read once, however many reports there
are, and rows that no message touches cost one addition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.functions.metrics import round_half_away
from lakeshore.functions.time import day_of, week_of
from lakeshore.operators import cdc, gold
from lakeshore.operators.silver import valid_events

SPAN = ("first", "until")


def first_report(received: Column, report_times: list[str]) -> Column:
    """Number of the first report at or after a broker time (the number of reports if none)."""
    times = F.array(*[F.lit(t).cast("timestamp") for t in report_times])
    return F.size(F.filter(times, lambda t: t < received))


def known_versions(snapshot: DataFrame, messages: DataFrame, table: str, columns: list[str],
                   report_times: list[str]) -> DataFrame:
    """Row versions of a table with the span of reports that show them; deletes show nothing.

    A message may reach the broker after one that follows it in the log: it then shows until
    the report that knows the later one, or never. Versions are first reduced to the newest
    per key and report, so a key has at most one row per report, however often it changed.
    """
    in_time = messages.where(F.col("timestamp") <= F.lit(report_times[-1]).cast("timestamp"))
    base = cdc.snapshot_rows(cdc.base_rows(snapshot, table), table).withColumn("first", F.lit(0))
    changes = cdc.change_rows(in_time, table, message_columns=("timestamp",))
    changes = changes.withColumn("first", first_report(F.col("timestamp"), report_times)).drop("timestamp")
    versions = cdc.latest_state(base.unionByName(changes), columns, cdc.tie_columns(table), within=("first",))
    newer = (Window.partitionBy(schemas.KEY).orderBy("_feed_rank", "_kafka_offset")
             .rowsBetween(1, Window.unboundedFollowing))
    until = F.coalesce(F.min("first").over(newer), F.lit(len(report_times)))
    shown = versions.withColumn("until", until).where(F.col("first") < F.col("until"))
    return cdc.current_rows(shown).select(schemas.KEY, *columns, *SPAN)


def levels(spans: DataFrame, keys: list[str], sums: list[str], reports: int) -> DataFrame:
    """Running totals of `sums` per key: one row for each span of reports in which they stay
    the same."""
    points = spans.select(*keys, F.explode(F.array(
        F.struct(F.col("first").alias("at"), *[F.col(c).alias(c) for c in sums]),
        F.struct(F.col("until").alias("at"), *[(-F.col(c)).alias(c) for c in sums]),
    )).alias("p")).select(*keys, "p.*").where(F.col("at") < reports)
    changes = points.groupBy(*keys, "at").agg(*[F.sum(c).alias(c) for c in sums])
    order = Window.partitionBy(*keys).orderBy("at")
    return changes.select(
        *keys, *[F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in sums],
        F.col("at").alias("first"),
        F.coalesce(F.lead("at").over(order), F.lit(reports)).alias("until"))


def per_report(rows: DataFrame) -> DataFrame:
    """One row per report of each span. For aggregated figures only."""
    return rows.withColumn("report", F.explode(F.sequence("first", F.col("until") - 1))).drop(*SPAN)


def user_day_spans(events: DataFrame, reports: int) -> DataFrame:
    """Event rows per day and user, with the spans of reports in which their number holds."""
    counted = (valid_events(events).groupBy(day_of("occurred_at").alias("day"), "user_id", *SPAN)
               .agg(F.count(F.lit(1)).alias("events")))
    return levels(counted, ["day", "user_id"], ["events"], reports).where(F.col("events") > 0)


def dau_reports(user_days: DataFrame, reports: int) -> DataFrame:
    """gold_dau of every report."""
    totals = user_days.groupBy("day", *SPAN).agg(F.count(F.lit(1)).alias("dau"), F.sum("events").alias("events"))
    return per_report(levels(totals, ["day"], ["dau", "events"], reports).where(F.col("events") > 0))


def wau_reports(user_days: DataFrame, users: DataFrame, reports: int) -> DataFrame:
    """gold_weekly_active_users of every report, by the plan that the report knew.

    Each active user-week counts for the missing plan, and moves to a known plan for the
    reports in which the user has one. So users who are unknown in some reports need no
    rows of their own.
    """
    days = user_days.select(week_of("day").alias("week"), "user_id", *SPAN, F.lit(1).alias("days"))
    active = (levels(days, ["week", "user_id"], ["days"], reports).where(F.col("days") > 0)
              .select("week", "user_id", *SPAN))
    plans = users.where(F.col("plan").isNotNull()).select(
        F.col("id").alias("user_id"), "plan", F.col("first").alias("_from"), F.col("until").alias("_to"))
    known = (active.join(plans, "user_id")
             .where((F.col("first") < F.col("_to")) & (F.col("_from") < F.col("until")))
             .select("week", "plan", F.greatest("first", "_from").alias("first"),
                     F.least("until", "_to").alias("until")))
    unknown = F.lit(None).cast("string").alias("user_plan")
    shares = (active.select("week", unknown, *SPAN, F.lit(1).alias("wau"))
              .unionAll(known.select("week", unknown, *SPAN, F.lit(-1).alias("wau")))
              .unionAll(known.select("week", F.col("plan").alias("user_plan"), *SPAN, F.lit(1).alias("wau"))))
    totals = shares.groupBy("week", "user_plan", *SPAN).agg(F.sum("wau").alias("wau"))
    return per_report(levels(totals, ["week", "user_plan"], ["wau"], reports).where(F.col("wau") > 0))


def mrr_reports(subscriptions: DataFrame, reports: int) -> DataFrame:
    """gold_mrr_by_plan of every report. Amounts stay exact until they are summed."""
    totals = gold.active(subscriptions).groupBy("plan", *SPAN).agg(
        F.count(F.lit(1)).alias("active_subscriptions"), F.count("mrr_usd").alias("amounts"),
        F.coalesce(F.sum("mrr_usd"), F.lit(0)).alias("mrr"))
    rows = per_report(levels(totals, ["plan"], ["active_subscriptions", "amounts", "mrr"], reports)
                      .where(F.col("active_subscriptions") > 0))
    mrr = F.when(F.col("amounts") > 0, F.col("mrr").cast("double"))
    return rows.select("report", "plan", "active_subscriptions", mrr.alias("mrr_usd"),
                       round_half_away(mrr / F.col("active_subscriptions"), 2).alias("avg_mrr_usd"))


def churn_reports(subscriptions: DataFrame, reports: int) -> DataFrame:
    """gold_monthly_churn of every report. A month stays while any start or end falls in it."""
    moves = gold.month_movements(subscriptions, within=SPAN)
    rows = per_report(levels(moves, ["month"], ["delta", "churned_subs", "dates"], reports)
                      .where(F.col("dates") > 0))
    return gold.churn_of_movements(rows, within=("report",))


def restated(values: DataFrame, reports: int) -> DataFrame:
    """Values that differ from the report before, from (report, table_name, period, plan,
    metric, value) rows. A value that a report lacks, or holds as NULL, counts as none."""
    order = Window.partitionBy("table_name", "period", "plan", "metric").orderBy("report")
    rows = values.where(F.col("value").isNotNull()).select(
        "*", F.lag("report").over(order).alias("_last"), F.lag("value").over(order).alias("_before"),
        F.lead("report").over(order).alias("_next"))
    none = F.lit(None).cast("double")
    here = F.struct("report", F.when(F.col("_last") == F.col("report") - 1, F.col("_before")).alias("old_value"),
                    F.col("value").alias("new_value"))
    gone = F.when((F.col("report") + 1 < reports) & ~F.col("_next").eqNullSafe(F.col("report") + 1),
                  F.struct((F.col("report") + 1).alias("report"), F.col("value").alias("old_value"),
                           none.alias("new_value")))
    changes = rows.select("table_name", "period", "plan", "metric", F.explode(F.array(here, gone)).alias("c"))
    return (changes.where(F.col("c").isNotNull())
            .select("c.report", "table_name", "period", "plan", "metric", "c.old_value", "c.new_value")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
