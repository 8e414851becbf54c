"""Revenue metrics per org and month from subscriptions (and activity for context)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.metrics import round_half_away
from lakeshore.functions.time import as_of_ts, month_of
from lakeshore.operators.gold import active
from lakeshore.operators.silver import org_names


def mrr_by_org(subscriptions: DataFrame, orgs: DataFrame) -> DataFrame:
    """Active subscriptions and their MRR per org (NULL org its own row), named after the
    org when it is known. Subscriptions are aggregated before the name lookup."""
    per_org = (active(subscriptions).groupBy("org_id")
               .agg(F.count(F.lit(1)).alias("active_subscriptions"),
                    F.sum("mrr_usd").cast("double").alias("mrr_usd")))
    return (per_org.join(org_names(orgs), per_org["org_id"] == F.col("_org_key"), "left")
            .select("org_id", "org_name", "active_subscriptions", "mrr_usd"))


def mrr_movements_monthly(subscriptions: DataFrame) -> DataFrame:
    """Per spine month: MRR of subscriptions starting, MRR of those ending, and the net."""
    starts = subscriptions.select(month_of("started_at").alias("month"),
                                  F.col("mrr_usd").alias("new"), F.lit(None).cast("decimal(18,2)").alias("gone"))
    ends = (subscriptions.where(F.col("ended_at").isNotNull())
            .select(month_of("ended_at").alias("month"), F.lit(None).cast("decimal(18,2)").alias("new"),
                    F.col("mrr_usd").alias("gone")))
    m = (starts.unionByName(ends).groupBy("month")
         .agg(F.coalesce(F.sum("new"), F.lit(0)).alias("new"), F.coalesce(F.sum("gone"), F.lit(0)).alias("gone")))
    return m.select("month", F.col("new").cast("double").alias("new_mrr_usd"),
                    F.col("gone").cast("double").alias("churned_mrr_usd"),
                    (F.col("new") - F.col("gone")).cast("double").alias("net_mrr_usd"))


def mrr_monthly_series(subscriptions: DataFrame, as_of: str, per: str = "plan") -> DataFrame:
    """Subscriptions and MRR in force at the first instant of each month, per plan (or
    another column).

    A subscription is in force in months (start month, end month]. Each contributes a
    +1/+MRR change at its first month in force and -1/-MRR after its last, so the
    shuffle carries two rows per subscription; a running sum turns changes
    into levels, and each level is expanded over the months until the next change.
    """
    last_month = month_of(as_of_ts(as_of))
    s = subscriptions.select(per, "mrr_usd", F.add_months(month_of("started_at"), 1).alias("first"),
                             month_of("ended_at").alias("em"))
    s = s.where(F.col("em").isNull() | (F.col("first") <= F.col("em")))
    changes = s.select(per, F.explode(F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("dn"), F.col("mrr_usd").alias("dm")),
        F.when(F.col("em").isNotNull(),
               F.struct(F.add_months("em", 1).alias("month"), F.lit(-1).alias("dn"),
                        (-F.col("mrr_usd")).alias("dm"))),
    )).alias("c")).where(F.col("c").isNotNull()).select(per, "c.*").where(F.col("month") <= last_month)
    per_month = changes.groupBy(per, "month").agg(F.sum("dn").alias("dn"), F.sum("dm").alias("dm"))
    w = Window.partitionBy(per).orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    levels = per_month.select(
        per, "month",
        F.sum("dn").over(upto).alias("subscriptions"),
        F.sum("dm").over(upto).alias("mrr"),
        F.coalesce(F.add_months(F.lead("month").over(w), -1), last_month).alias("until"))
    return (levels.where(F.col("subscriptions") > 0)
            .select(F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                    per, F.col("subscriptions").cast("bigint").alias("subscriptions"),
                    F.col("mrr").cast("double").alias("mrr_usd")))


def recent_activity(silver: DataFrame, last_month: Column) -> DataFrame:
    """Activity of each org before each month start: rows and users of the last 30 days, rows
    of the 30 days before those, and the time of the last event of the month before.

    The 60 days before a month start touch at most three months, so an event counts for the
    next one to three month starts. Rows are counted per user first, combined before the
    shuffle, so a busy org never meets in one task.
    """
    events = silver.where(F.col("org_id").isNotNull() & (F.col("occurred_at") < last_month.cast("timestamp_ntz")))
    after = F.add_months(month_of("occurred_at"), F.col("later") + 1)
    start = after.cast("timestamp_ntz")
    rows = (events.select("org_id", "user_id", "occurred_at", F.explode(F.array(*map(F.lit, range(3)))).alias("later"))
            .withColumn("recent", F.col("occurred_at") >= start - F.expr("INTERVAL 30 DAYS"))
            .where((F.col("later") == 0) | (F.col("occurred_at") >= start - F.expr("INTERVAL 60 DAYS"))))
    prior = ~F.col("recent") & (F.col("occurred_at") >= start - F.expr("INTERVAL 60 DAYS"))
    per_user = rows.groupBy("org_id", after.alias("month"), "user_id").agg(
        F.count_if("recent").alias("recent"), F.count_if(prior).alias("prior"),
        F.max("occurred_at").alias("last_event_at"))
    return per_user.groupBy("org_id", "month").agg(
        F.sum("recent").alias("events_30d"), F.count_if(F.col("recent") > 0).alias("active_users_30d"),
        F.sum("prior").alias("events_prior_30d"), F.max("last_event_at").alias("last_event_at"))


def org_features_monthly(subscriptions: DataFrame, silver: DataFrame, as_of: str) -> DataFrame:
    """Each org with a subscription in force at each month start, described only by what was
    known before that instant, so that a model never learns from later events."""
    subs = subscriptions.where(F.col("org_id").isNotNull())
    series = mrr_monthly_series(subs, as_of, per="org_id")
    since = subs.groupBy("org_id").agg(F.min("started_at").alias("since"))
    activity = recent_activity(silver, month_of(as_of_ts(as_of)))
    seen = Window.partitionBy("org_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = (series.join(activity, ["org_id", "month"], "full")
            .withColumn("last_event_at", F.max("last_event_at").over(seen))
            .where(F.col("subscriptions").isNotNull()).join(since, "org_id"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("events_30d", "active_users_30d", "events_prior_30d")]
    return rows.select(
        "month", "org_id", "subscriptions", "mrr_usd",
        F.timestamp_diff("DAY", F.col("since"), F.col("month").cast("timestamp_ntz")).alias("tenure_days"),
        *counts, "last_event_at")


def org_activity_summary(orgs: DataFrame, silver: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per org: lifetime activity beside current revenue. Both sides are
    aggregated per org before the joins, so the hot org is one row by then."""
    activity = (silver.where(F.col("org_id").isNotNull()).groupBy("org_id")
                .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("active_users"),
                     F.max("occurred_at").alias("last_event_at")))
    revenue = (active(subscriptions).where(F.col("org_id").isNotNull()).groupBy("org_id")
               .agg(F.count(F.lit(1)).alias("active_subscriptions"),
                    F.sum("mrr_usd").cast("double").alias("active_mrr_usd")))
    o = orgs.select(F.col("id").alias("org_id"), F.col("name").alias("org_name"))
    j = o.join(activity, "org_id", "left").join(revenue, "org_id", "left")
    return j.select("org_id", "org_name",
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
                    "last_event_at",
                    F.coalesce("active_subscriptions", F.lit(0)).cast("bigint").alias("active_subscriptions"),
                    F.coalesce("active_mrr_usd", F.lit(0.0)).alias("active_mrr_usd"))


def idle_paying_orgs(subscriptions: DataFrame, silver: DataFrame, orgs: DataFrame, as_of: str,
                     days: int = 30) -> DataFrame:
    """Orgs with an active subscription but no activity in [as_of - days, as_of]."""
    now = as_of_ts(as_of)
    paying = (active(subscriptions).where(F.col("org_id").isNotNull()).groupBy("org_id")
              .agg(F.sum("mrr_usd").cast("double").alias("active_mrr_usd")))
    seen = (silver.where(F.col("org_id").isNotNull() & (F.col("occurred_at") <= now))
            .groupBy("org_id").agg(F.max("occurred_at").alias("last_event_at")))
    start = now - F.expr(f"INTERVAL {days} DAYS")
    j = paying.join(seen, "org_id", "left").where(
        F.col("last_event_at").isNull() | (F.col("last_event_at") < start))
    return (j.join(org_names(orgs), j["org_id"] == F.col("_org_key"), "left")
            .select("org_id", "org_name", "active_mrr_usd", "last_event_at"))


def subscription_overlaps(subscriptions: DataFrame) -> DataFrame:
    """Pairs of same-org subscriptions whose [start, end) periods share an instant.

    A range join done as an equi-join on (org, month bucket): each subscription is
    listed under the months its period touches (open ones up to the latest start, since
    an overlap starts at the later start), and a pair is kept only in the bucket of its
    overlap start, so it appears once. Only subscriptions live in the same month of the
    same org are ever compared.
    """
    s = subscriptions.where(F.col("org_id").isNotNull() & F.col("started_at").isNotNull()
                            & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("started_at"))))
    last_start = month_of(subscriptions.agg(F.max("started_at")).scalar())
    buckets = s.select(
        "org_id", "id", "started_at", "ended_at",
        F.explode(F.sequence(month_of("started_at"),
                             F.least(F.coalesce(month_of("ended_at"), last_start), last_start),
                             F.expr("INTERVAL 1 MONTH"))).alias("bucket"))
    a = buckets.select(*[F.col(c).alias(f"a_{c}") for c in buckets.columns])
    b = buckets.select(*[F.col(c).alias(f"b_{c}") for c in buckets.columns])
    overlap_start = F.greatest("a_started_at", "b_started_at")
    cond = ((F.col("a_org_id") == F.col("b_org_id")) & (F.col("a_bucket") == F.col("b_bucket"))
            & (F.col("a_id") < F.col("b_id")))
    pairs = a.join(b, cond).where(
        (F.col("a_ended_at").isNull() | (F.col("b_started_at") < F.col("a_ended_at")))
        & (F.col("b_ended_at").isNull() | (F.col("a_started_at") < F.col("b_ended_at")))
        & (month_of(overlap_start) == F.col("a_bucket")))
    return pairs.select(F.col("a_org_id").alias("org_id"), F.col("a_id").alias("first_id"),
                        F.col("b_id").alias("second_id"), overlap_start.alias("overlap_start"))


def org_mrr_in_force(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """(org_id, month, mrr): each org's MRR in force at the first instant of every month
    up to as_of's month in which it is positive (NULL orgs left out).

    Built like the plan series: +MRR / -MRR change points per subscription, a running
    sum per org over its few change months, and each level expanded over the months
    until the org's next change.
    """
    last_month = month_of(as_of_ts(as_of))
    s = (subscriptions.where(F.col("org_id").isNotNull())
         .select("org_id", "mrr_usd", F.add_months(month_of("started_at"), 1).alias("first"),
                 month_of("ended_at").alias("em")))
    s = s.where(F.col("em").isNull() | (F.col("first") <= F.col("em")))
    changes = s.select("org_id", F.explode(F.array(
        F.struct(F.col("first").alias("month"), F.col("mrr_usd").alias("dm")),
        F.when(F.col("em").isNotNull(), F.struct(F.add_months("em", 1).alias("month"),
                                                 (-F.col("mrr_usd")).alias("dm"))),
    )).alias("c")).where(F.col("c").isNotNull()).select("org_id", "c.*").where(F.col("month") <= last_month)
    per_month = changes.groupBy("org_id", "month").agg(F.sum("dm").alias("dm"))
    w = Window.partitionBy("org_id").orderBy("month")
    levels = per_month.select(
        "org_id", "month", F.sum("dm").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("mrr"),
        F.coalesce(F.add_months(F.lead("month").over(w), -1), last_month).alias("until"))
    return (levels.where(F.col("mrr") > 0)
            .select("org_id", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                    "mrr"))


def net_revenue_retention(subscriptions: DataFrame, as_of: str, months_back: int = 3) -> DataFrame:
    """Per month m: orgs paying at the start of the month `months_back` earlier, their MRR
    then, their MRR in force at m, and the ratio (4 decimals). Months whose earlier month
    had no paying org have no row.

    An equi-join of each org-month with the same org `months_back` months later; every
    org contributes one row per month, so no key is hot.
    """
    last_month = month_of(as_of_ts(as_of))
    levels = org_mrr_in_force(subscriptions, as_of)
    base = levels.select("org_id", F.add_months("month", months_back).alias("month"),
                         F.col("mrr").alias("base_mrr")).where(F.col("month") <= last_month)
    later = levels.select("org_id", "month", F.col("mrr").alias("now_mrr"))
    j = base.join(later, ["org_id", "month"], "left")
    out = j.groupBy("month").agg(
        F.count(F.lit(1)).alias("base_orgs"),
        F.sum("base_mrr").cast("double").alias("starting_mrr_usd"),
        F.coalesce(F.sum("now_mrr"), F.lit(0)).cast("double").alias("current_mrr_usd"))
    return out.withColumn("nrr", round_half_away(F.col("current_mrr_usd") / F.col("starting_mrr_usd"), 4))


def recognized_revenue(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Revenue earned per month and plan: each price spread over the time it was in force.

    A month in force throughout earns the whole price, others their share of the month's
    length. Months are listed and summed in the task that reads the subscription, so one row
    per plan and month is shuffled.
    """
    now = as_of_ts(as_of)
    s = (subscriptions.select("plan", "mrr_usd", "started_at",
                              F.least(F.coalesce("ended_at", now), now).alias("until"))
         .where(F.col("until") > F.col("started_at")))
    months = s.select("*", F.explode(F.sequence(month_of("started_at"), month_of("until"),
                                                F.expr("INTERVAL 1 MONTH"))).alias("month"))
    first = F.col("month").cast("timestamp_ntz")
    after = F.add_months("month", 1).cast("timestamp_ntz")
    in_force = F.timestamp_diff("MICROSECOND", F.greatest("started_at", first), F.least("until", after))
    share = in_force / F.timestamp_diff("MICROSECOND", first, after)
    earned = months.select("month", "plan", (F.col("mrr_usd").cast("double") * share).alias("earned"),
                           in_force.alias("in_force")).where(F.col("in_force") > 0)
    return earned.groupBy("month", "plan").agg(F.count(F.lit(1)).alias("subscriptions"),
                                               F.sum("earned").alias("revenue_usd"))


def subscription_survival(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Kaplan-Meier survival per plan and age in whole days, at ages where a subscription ended.

    Subscriptions that are still open count as at risk up to their present age. They are
    counted per plan and age first, so the running sums see one row per day of age.
    """
    now = as_of_ts(as_of)
    ended = F.coalesce(F.col("ended_at") <= now, F.lit(False))
    s = subscriptions.where((F.col("started_at") <= now) & (
        F.col("ended_at").isNull() | (F.col("ended_at") >= F.col("started_at"))))
    ages = s.select("plan", ended.alias("has_ended"), F.timestamp_diff(
        "DAY", "started_at", F.when(ended, F.col("ended_at")).otherwise(now)).alias("age_days"))
    counts = ages.groupBy("plan", "age_days").agg(F.count(F.lit(1)).alias("n"),
                                                  F.count_if("has_ended").alias("ended"))
    by_age = Window.partitionBy("plan").orderBy("age_days")
    at_risk = F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    rows = counts.withColumn("at_risk", at_risk).where(F.col("ended") > 0)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        by_age.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("plan", "age_days", "at_risk", "ended", survival.alias("survival"))
