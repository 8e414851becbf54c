"""Gold models: activity and revenue metrics from the silver tables.

The subscription models accept either raw subscriptions or silver subscriptions: they
only need plan, org_id, started_at, ended_at and mrr_usd.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.metrics import ratio, round_half_away
from lakeshore.functions.time import as_of_ts, month_of


def gold_dau(silver_events: DataFrame) -> DataFrame:
    """Distinct users and all event rows per day.

    countDistinct plans as two aggregations: (day, user) pairs are combined map-side and
    shuffled first, so a heavy user or day never collects its raw rows in one task.
    """
    return (silver_events.groupBy(F.col("event_day").alias("day"))
            .agg(F.countDistinct("user_id").alias("dau"), F.count(F.lit(1)).alias("events")))


def gold_weekly_active_users(silver_events: DataFrame) -> DataFrame:
    """Distinct users per Monday-based week and current plan (NULL plan is its own group)."""
    return (silver_events.groupBy(F.col("event_week").alias("week"), "user_plan")
            .agg(F.countDistinct("user_id").alias("wau")))


def weekly_active_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """gold_weekly_active_users computed from events without lookups.

    A user's plan depends only on the user, so (week, user) pairs are made distinct
    first (combined map-side) and only then looked up: the join sees one row per
    active user-week instead of every event, and the busiest user is one row per week.
    """
    pairs = events.select(F.col("event_week").alias("week"), "user_id").distinct()
    plans = users.select(F.col("id").alias("_user_key"), F.col("plan").alias("user_plan"))
    joined = pairs.join(plans, pairs["user_id"] == F.col("_user_key"), "left")
    return joined.groupBy("week", "user_plan").agg(F.count(F.lit(1)).alias("wau"))


def active(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with no end date, whatever their start."""
    return subscriptions.where(F.col("ended_at").isNull())


def gold_mrr_by_plan(subscriptions: DataFrame) -> DataFrame:
    """Count, total and mean MRR of active subscriptions per plan (exact plan text).

    The sum is exact (decimal) before it becomes a double, so it does not depend on
    partition order.
    """
    agg = (active(subscriptions).groupBy("plan")
           .agg(F.count(F.lit(1)).alias("active_subscriptions"),
                F.sum("mrr_usd").cast("double").alias("mrr_usd")))
    return agg.select(
        "plan", "active_subscriptions", "mrr_usd",
        round_half_away(F.col("mrr_usd") / F.col("active_subscriptions"), 2).alias("avg_mrr_usd"),
    )


def month_spine(subscriptions: DataFrame) -> DataFrame:
    """Distinct first-of-month dates of every start and every non-NULL end."""
    starts = subscriptions.select(month_of("started_at").alias("month"))
    ends = subscriptions.where(F.col("ended_at").isNotNull()).select(month_of("ended_at").alias("month"))
    return starts.union(ends).where(F.col("month").isNotNull()).distinct()


def month_movements(subscriptions: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per spine month (and value of `within`): churned subscriptions and the change in the
    opening count; `dates` counts what puts the month on the spine.

    For a month boundary m, `started_at < m` equals `started_month < m` and
    `ended_at >= m` equals `ended_month >= m`. So a subscription adds +1 to the opening
    count of every month after its start month and -1 from the month after its end
    month on; the -1 sits at greatest(start month, end month) so an end before the start
    cancels out. One scan replaces a month x subscription interval join.
    """
    s = subscriptions.select(*within, month_of("started_at").alias("sm"), month_of("ended_at").alias("em"))
    rows = s.select(
        *within, F.explode(F.array(
            F.struct(F.col("sm").alias("month"), F.lit(1).alias("delta"), F.lit(0).alias("churned")),
            F.when(F.col("em").isNotNull(),
                   F.struct(F.col("em").alias("month"), F.lit(0).alias("delta"), F.lit(1).alias("churned"))),
            F.when(F.col("em").isNotNull(),
                   F.struct(F.greatest("sm", "em").alias("month"), F.lit(-1).alias("delta"),
                            F.lit(0).alias("churned"))),
        )).alias("r")
    ).where(F.col("r").isNotNull()).select(*within, "r.*")
    return (rows.groupBy(*within, "month")
            .agg(F.sum("delta").cast("bigint").alias("delta"),
                 F.sum("churned").cast("bigint").alias("churned_subs"),
                 F.count(F.lit(1)).alias("dates")))


def gold_monthly_churn(subscriptions: DataFrame, floor_at_one: bool = True) -> DataFrame:
    """Subscriptions ended in a month over those open at its first instant.

    `floor_at_one=True` reports an opening count of 0 as 1, as the original model's
    COUNT over a left join does; the rate can then exceed 1. With False the true count
    is kept and the rate is 0 when it is 0.
    """
    return churn_of_movements(month_movements(subscriptions), floor_at_one)


def churn_of_movements(moves: DataFrame, floor_at_one: bool = True,
                       within: tuple[str, ...] = ()) -> DataFrame:
    """Monthly churn (per value of `within`) from `month_movements`.

    The running sum is a window over one row per month, so its partition holds only as
    many rows as there are months.
    """
    before = Window.partitionBy(*within).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum("delta").over(before), F.lit(0)).cast("bigint")
    with_opening = moves.select(*within, "month", "churned_subs", opening.alias("opening"))
    total = F.greatest(F.col("opening"), F.lit(1)) if floor_at_one else F.col("opening")
    return with_opening.select(
        *within, "month", "churned_subs",
        total.cast("bigint").alias("total_subs_at_start"),
        ratio(F.col("churned_subs"), total, 4).alias("churn_rate"),
    )


def subscription_month_pairs(subscriptions: DataFrame) -> DataFrame:
    """Each spine month paired with every subscription open at its first instant.

    Rather than a theta join of months against subscriptions, each subscription picks
    from the sorted spine the months in (start month, end month] (all later ones while
    open) and emits one row per month. The spine has one entry per calendar month that
    holds a start or an end, so it is bounded by the calendar, not by the data; it is
    read once as a scalar subquery. Spine months with no subscription keep one row with
    a NULL subscription_id.
    """
    spine = month_spine(subscriptions)
    months = spine.agg(F.sort_array(F.collect_list("month")).alias("m")).scalar()
    s = subscriptions.select(
        F.col("id").alias("subscription_id"),
        F.add_months(month_of("started_at"), 1).alias("first"),
        month_of("ended_at").alias("last"),
        months.alias("_months"),
    )
    in_range = F.filter("_months", lambda m: (m >= F.col("first"))
                        & (F.col("last").isNull() | (m <= F.col("last"))))
    pairs = s.select(F.explode(in_range).alias("month"), "subscription_id")
    empty = (spine.join(pairs.select("month").distinct(), "month", "left_anti")
             .select("month", F.lit(None).cast("string").alias("subscription_id")))
    return pairs.unionByName(empty)


def gold_churn_cohort(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Churn by start-month cohort and age in months, up to as_of's month.

    A member churned by age a when its end month is on or before cohort + a months; an
    end before its start counts from age 0 and an end after as_of's month never counts.
    Cohorts are pre-aggregated to (cohort, age) counts, then a running sum per cohort
    runs over at most one row per month of age.
    """
    as_of_month = month_of(as_of_ts(as_of))
    s = (subscriptions
         .select(month_of("started_at").alias("cohort_month"), month_of("ended_at").alias("em"))
         .where(F.col("cohort_month") <= as_of_month))
    sizes = s.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    churn_age = F.greatest(F.lit(0), F.months_between("em", "cohort_month").cast("int"))
    churns = (s.where(F.col("em").isNotNull() & (F.col("em") <= as_of_month))
              .groupBy("cohort_month", churn_age.alias("age_months"))
              .agg(F.count(F.lit(1)).alias("n")))
    ages = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(as_of_month, "cohort_month").cast("int")))
        .alias("age_months"),
    )
    per_cohort = Window.partitionBy("cohort_month").orderBy("age_months").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    churned = F.coalesce(F.sum("n").over(per_cohort), F.lit(0)).cast("bigint")
    out = ages.join(churns, ["cohort_month", "age_months"], "left").select(
        "cohort_month", F.col("age_months").cast("int").alias("age_months"), "cohort_size",
        churned.alias("churned"))
    return out.withColumn("retained", F.col("cohort_size") - F.col("churned"))
