"""Churn risk: score open subscriptions by their risk of ending within a horizon.

Features describe a subscription and its org's activity up to a cutoff; gradient-boosted
trees (Spark ML, trained on the executors) learn from earlier cutoffs whose outcome is
already known at the scoring cutoff. Activity fades non-linearly before an end (quiet
days matter more than volume), which trees capture better than a linear score. Nothing dated at or after the scoring
cutoff is used: later ends are hidden, and events are cut at each feature cutoff.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["tenure_days", "log_mrr", "events_7d", "events_30d", "events_90d", "users_30d",
            "days_since_event", "trend_30_90", "trend_14_60", "org_past_ends", "org_open_subs"]


def _known_at(subscriptions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Subscriptions as they could be seen at the cutoff: ends at or after it are unknown."""
    t = F.lit(cutoff).cast("timestamp_ntz")
    return subscriptions.where(F.col("started_at") < t).withColumn(
        "ended_at", F.when(F.col("ended_at") < t, F.col("ended_at")))


def population(subscriptions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Subscriptions open at the cutoff (as far as can be known then)."""
    return _known_at(subscriptions, cutoff).where(F.col("ended_at").isNull())


def labels(subscriptions: DataFrame, cutoff: dt.datetime, horizon_days: int) -> DataFrame:
    """1 when the subscription ends in [cutoff, cutoff + horizon)."""
    t = F.lit(cutoff).cast("timestamp_ntz")
    end = F.lit(cutoff + dt.timedelta(days=horizon_days)).cast("timestamp_ntz")
    open_at = subscriptions.where((F.col("started_at") < t)
                                  & (F.col("ended_at").isNull() | (F.col("ended_at") >= t)))
    return open_at.select(F.col("id").alias("subscription_id"),
                          F.when((F.col("ended_at") >= t) & (F.col("ended_at") < end), 1.0)
                          .otherwise(0.0).alias("label"))


def daily_activity(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Events per org, user and 24-hour day counted back from the cutoff (0: the last day).

    Every training cutoff lies whole days earlier, so all of them read these few rows
    instead of the events.
    """
    t = F.lit(cutoff).cast("timestamp_ntz")
    day = F.ceil(F.timestamp_diff("MICROSECOND", F.col("occurred_at"), t) / F.lit(86_400e6)) - 1
    return (events.where((F.col("occurred_at") < t) & F.col("org_id").isNotNull())
            .groupBy("org_id", "user_id", day.cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("occurred_at").alias("last_at")))


def features(subscriptions: DataFrame, activity: DataFrame, cutoff: dt.datetime,
             days_earlier: int) -> DataFrame:
    """One feature row per subscription open at the cutoff, which lies `days_earlier` days
    before the one that `activity` (see daily_activity) counts from.

    Org activity is aggregated per org (combined map-side) before joining the
    subscriptions, so the hot org is a single row by the time of the join.
    """
    t = F.lit(cutoff).cast("timestamp_ntz")
    age = F.col("day") - days_earlier
    within = lambda low, high: F.sum(F.when((age >= low) & (age < high), F.col("n")))
    activity = activity.where(age >= 0).groupBy("org_id").agg(
        within(0, 7).alias("events_7d"), within(0, 30).alias("events_30d"),
        within(0, 90).alias("events_90d"), within(0, 14).alias("events_14d"),
        within(14, 60).alias("events_14_60d"),
        F.countDistinct(F.when(age < 30, F.col("user_id"))).alias("users_30d"),
        (F.timestamp_diff("SECOND", F.max("last_at"), t) / F.lit(86400.0)).alias("days_since_event"))
    known = _known_at(subscriptions, cutoff)
    org_history = known.groupBy("org_id").agg(
        F.count(F.col("ended_at")).alias("org_past_ends"),
        F.count(F.when(F.col("ended_at").isNull(), 1)).alias("org_open_subs"))
    pop = population(subscriptions, cutoff).select(
        F.col("id").alias("subscription_id"), "org_id",
        (F.timestamp_diff("SECOND", F.col("started_at"), t) / F.lit(86400.0)).alias("tenure_days"),
        F.log1p(F.greatest(F.col("mrr_usd").cast("double"), F.lit(0.0))).alias("log_mrr"))
    j = pop.join(activity, "org_id", "left").join(org_history, "org_id", "left")
    return j.select(
        "subscription_id",
        "tenure_days", "log_mrr",
        F.log1p(F.coalesce("events_7d", F.lit(0))).alias("events_7d"),
        F.log1p(F.coalesce("events_30d", F.lit(0))).alias("events_30d"),
        F.log1p(F.coalesce("events_90d", F.lit(0))).alias("events_90d"),
        F.log1p(F.coalesce("users_30d", F.lit(0))).alias("users_30d"),
        F.log1p(F.coalesce("days_since_event", F.lit(3650.0))).alias("days_since_event"),
        ((F.coalesce("events_30d", F.lit(0)) + 1.0) / (F.coalesce("events_90d", F.lit(0)) + 3.0)).alias("trend_30_90"),
        ((F.coalesce("events_14d", F.lit(0)) + 1.0)
         / (F.coalesce("events_14_60d", F.lit(0)) / 3.3 + 1.0)).alias("trend_14_60"),
        F.coalesce("org_past_ends", F.lit(0)).cast("double").alias("org_past_ends"),
        F.coalesce("org_open_subs", F.lit(0)).cast("double").alias("org_open_subs"))


def churn_risk_scores(subscriptions: DataFrame, events: DataFrame, cutoff: dt.datetime,
                      store: Callable[[DataFrame, str], DataFrame], horizon_days: int = 90, history: int = 6, step_days: int = 30) -> DataFrame:
    """Risk scores in [0, 1] for subscriptions open at `cutoff`.

    Training examples come from earlier cutoffs, cutoff - horizon - k * step for
    k = 0..history-1, whose horizon ends on or before `cutoff`; their labels are ends
    seen before the scoring cutoff. `store` writes a table under a name and returns the
    stored rows: the events are read once, and the trees fit on stored training rows.
    """
    visible = _known_at(subscriptions, cutoff)
    activity = store(daily_activity(events, cutoff), "activity")
    train = None
    for k in range(history):
        earlier = horizon_days + k * step_days
        c = cutoff - dt.timedelta(days=earlier)
        part = features(visible, activity, c, earlier).join(labels(visible, c, horizon_days), "subscription_id")
        train = part if train is None else train.unionByName(part)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxDepth=3, maxIter=60,
                      stepSize=0.1, subsamplingRate=0.8, seed=7),
    ]).fit(store(train, "training"))
    scored = model.transform(features(visible, activity, cutoff, 0))
    return scored.select("subscription_id",
                         vector_to_array("probability")[1].cast("double").alias("churn_score"))
