"""Activity metrics over silver user events: per day, week, user, org and session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions import json as J
from lakeshore.functions.metrics import round_half_away
from lakeshore.functions.time import as_of_ts, week_of
from lakeshore.operators.joins import skew_safe_lookup


def dau_by_plan(events: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct users and events per day and current plan.

    Events are first counted per (day, user), so the plan lookup joins one row per
    active user-day; a plan depends only on its user, so the result is unchanged.
    """
    per_user = events.groupBy(F.col("event_day").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    plans = users.select(F.col("id").alias("_user_key"), F.col("plan").alias("user_plan"))
    joined = per_user.join(plans, per_user["user_id"] == F.col("_user_key"), "left")
    return (joined.groupBy("day", "user_plan")
            .agg(F.count(F.lit(1)).alias("dau"), F.sum("n").cast("bigint").alias("events")))


def daily_event_name_counts(silver: DataFrame) -> DataFrame:
    """Events and distinct users per day and event name."""
    return (silver.groupBy(F.col("event_day").alias("day"), "event_name")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


def daily_source_mix(silver: DataFrame) -> DataFrame:
    """Events per day and client source (the string `source` member of valid JSON props)."""
    source = J.string_member(F.col("props"), "source")
    return (silver.groupBy(F.col("event_day").alias("day"), source.alias("source"))
            .agg(F.count(F.lit(1)).alias("events")))


def weekly_active_orgs(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL orgs and events per week."""
    return (silver.groupBy(F.col("event_week").alias("week"))
            .agg(F.countDistinct("org_id").alias("active_orgs"), F.count(F.lit(1)).alias("events")))


def user_day_event_counts(silver: DataFrame) -> DataFrame:
    """Events and distinct event names per (user, day)."""
    return (silver.groupBy("user_id", F.col("event_day").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("event_name").alias("distinct_names")))


def user_activity_summary(silver: DataFrame) -> DataFrame:
    """First and last event time, events and distinct active days per user."""
    return (silver.groupBy("user_id")
            .agg(F.min("occurred_at").alias("first_seen"), F.max("occurred_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("events"), F.countDistinct("event_day").alias("active_days")))


def org_daily_active_users(events: DataFrame, orgs: DataFrame) -> DataFrame:
    """Distinct users and events per org and day, named after the org.

    Aggregated per (org, day) before the name lookup, so the hot org reaches the join
    as one row per day.
    """
    per_org = (events.groupBy("org_id", F.col("event_day").alias("day"))
               .agg(F.countDistinct("user_id").alias("dau"), F.count(F.lit(1)).alias("events")))
    names = orgs.select(F.col("id").alias("_org_key"), F.col("name").alias("org_name"))
    return (per_org.join(names, per_org["org_id"] == F.col("_org_key"), "left")
            .select("org_id", "day", "org_name", "dau", "events"))


def rolling_active_users(silver: DataFrame, window_days: int = 30) -> DataFrame:
    """For each active day D, distinct users active on a day in [D - (window-1), D].

    Each distinct (user, day) owns the days [day, min(day + window, next active day)),
    so a user's owned ranges are disjoint and cover exactly the days on which the user
    counts. That gives +1/-1 change points per (user, day) and a running sum over
    the calendar: no expansion of every user-day into `window` rows.
    """
    ud = silver.where(F.col("event_day").isNotNull()).select("user_id", "event_day").distinct()
    nxt = F.lead("event_day").over(Window.partitionBy("user_id").orderBy("event_day"))
    owned = ud.select("event_day",
                      F.least(F.date_add("event_day", window_days),
                              F.coalesce(nxt, F.date_add("event_day", window_days))).alias("stop"))
    points = owned.select(F.explode(F.array(
        F.struct(F.col("event_day").alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("active")),
        F.struct(F.col("stop").alias("day"), F.lit(-1).alias("delta"), F.lit(0).alias("active")),
    )).alias("p")).select("p.*")
    per_day = points.groupBy("day").agg(F.sum("delta").alias("delta"), F.max("active").alias("active"))
    running = F.sum("delta").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return (per_day.select("day", "active", running.cast("bigint").alias("mau"))
            .where(F.col("active") == 1).select("day", "mau"))


def stickiness(dau: DataFrame, mau: DataFrame) -> DataFrame:
    """DAU over trailing MAU per day of `mau`, rounded half away from zero to 4 decimals."""
    return mau.join(dau.select("day", "dau"), "day").select(
        "day", "dau", "mau",
        round_half_away(F.col("dau") / F.col("mau"), 4).alias("stickiness"))


def _joined_spans(spans: DataFrame, within: list[str], gap_us: int) -> DataFrame:
    """Spans (`s` to `e`, with `n` events) of each group, joined where the next one follows
    within the gap.

    The last span of every session is kept. It takes its session's start and count from running
    values at the last span before, so a task holds its sorted rows only, and no table of sessions.
    """
    w = Window.partitionBy(*within).orderBy("s")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    running = spans.select(*within, "s", "e", F.lead("s").over(w).alias("_next"),
                           F.min("s").over(so_far).alias("_first"), F.sum("n").over(so_far).alias("_total"))
    last = running.where(F.col("_next").isNull() | (F.timestamp_diff("MICROSECOND", F.col("e"), F.col("_next")) > gap_us))
    return last.select(*within, F.coalesce(F.lag("_next").over(w), F.col("_first")).alias("s"), "e",
                       (F.col("_total") - F.coalesce(F.lag("_total").over(w), F.lit(0))).alias("n"))


def user_sessions(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions: a new one starts at a user's first row and after every gap over 30 min.

    Rows are first reduced to distinct (user, time) with a count, so repeated rows and
    equal times are one step of the ordering and can never be split apart. Then two
    phases, so that no user's full history is sorted in one task: sessions are cut
    within (user, hour) chunks, and chunk-level sessions are stitched per user where
    the gap from the previous piece's last row is within the limit. A busy integration
    user then spreads over as many tasks as it has active hours.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    rows = (silver.where(F.col("occurred_at").isNotNull())
            .groupBy("user_id", "occurred_at").agg(F.count(F.lit(1)).alias("n")))
    chunk = F.date_trunc("hour", F.col("occurred_at").cast("timestamp")).cast("timestamp_ntz")
    spans = rows.select("user_id", chunk.alias("_chunk"), F.col("occurred_at").alias("s"),
                        F.col("occurred_at").alias("e"), "n")
    pieces = _joined_spans(spans, ["user_id", "_chunk"], gap_us).drop("_chunk")
    return _joined_spans(pieces, ["user_id"], gap_us).select(
        "user_id", F.col("s").alias("session_start"), F.col("e").alias("session_end"),
        F.col("n").cast("bigint").alias("events"))


def session_event_transitions(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often each event follows another within a session, and where sessions end.

    Repeated rows count once. A row's successor is looked up within its (user, hour) chunk;
    only the last row of a chunk looks across, at the first row of the user's next chunk. So
    a busy user spreads over as many tasks as it has active hours.
    """
    rows = silver.where(F.col("occurred_at").isNotNull()).distinct().select(
        "user_id", F.date_trunc("hour", "occurred_at").alias("_chunk"),
        F.struct("occurred_at", "event_name").alias("step"))
    following = F.lead("step").over(Window.partitionBy("user_id", "_chunk").orderBy("step"))
    inside = (rows.withColumn("following", following).where(F.col("following").isNotNull())
              .select("user_id", "step", "following"))
    chunks = rows.groupBy("user_id", "_chunk").agg(F.min("step").alias("first"), F.max("step").alias("step"))
    across = chunks.select("user_id", "step", F.lead("first").over(
        Window.partitionBy("user_id").orderBy("_chunk")).alias("following"))
    gap = F.timestamp_diff("MICROSECOND", F.col("step.occurred_at"), F.col("following.occurred_at"))
    moves = inside.unionByName(across).select(
        "user_id", "step.event_name",
        F.when(gap <= gap_minutes * 60 * 1_000_000, F.col("following.event_name")).alias("next_event_name"))
    counts = (moves.groupBy("event_name", "next_event_name", "user_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("event_name", "next_event_name")
              .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users")))
    total = F.sum("transitions").over(Window.partitionBy("event_name"))
    return counts.select("event_name", "next_event_name", "transitions", "users",
                         round_half_away(F.col("transitions") / total, 4).alias("share"))


def weekly_retention(silver: DataFrame, users: DataFrame) -> DataFrame:
    """Share of each signup week's users active N weeks later (activity before signup
    ignored). Events are reduced to (user, week, last time) before the join with users."""
    cohorts = users.select(F.col("id").alias("user_id"), week_of("signup_at").alias("cohort_week"),
                           "signup_at")
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = (silver.where(F.col("event_week").isNotNull())
             .groupBy("user_id", "event_week").agg(F.max("occurred_at").alias("last_at")))
    active = (weeks.join(cohorts, "user_id")
              .where(F.col("last_at") >= F.col("signup_at"))
              .select("user_id", "cohort_week",
                      (F.datediff("event_week", "cohort_week") / 7).cast("int").alias("week_number"))
              .where(F.col("week_number") >= 0))
    counts = active.groupBy("cohort_week", "week_number").agg(F.countDistinct("user_id").alias("active_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_size", "active_users",
        round_half_away(F.col("active_users") / F.col("cohort_size"), 4).alias("retention"))


def recent_window(silver: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Rows whose event_day lies from the date of as_of minus (days-1) through that date."""
    end = F.to_date(as_of_ts(as_of))
    return silver.where((F.col("event_day") >= F.date_sub(end, days - 1)) & (F.col("event_day") <= end))


def top_orgs_recent(events: DataFrame, orgs: DataFrame, as_of: str, k: int = 10) -> DataFrame:
    """The k orgs with the most events in the 30 days to as_of; ties by org_id.

    Counts per org, keeps the top k, and only then looks up k names.
    """
    counts = (recent_window(events, as_of).where(F.col("org_id").isNotNull())
              .groupBy("org_id").agg(F.count(F.lit(1)).alias("events")))
    top = counts.orderBy(F.col("events").desc(), F.col("org_id").asc()).limit(k)
    names = orgs.select(F.col("id").alias("_org_key"), F.col("name").alias("org_name"))
    named = top.join(names, top["org_id"] == F.col("_org_key"), "left")
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("org_id").asc()))
    return named.select(rank.cast("int").alias("rank"), "org_id", "org_name", "events")


# ------------------------------------------------------------------ approximate

def approx_dau(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact event counts and HyperLogLog++ distinct users per day (relative SD `rsd`)."""
    return (silver.groupBy(F.col("event_day").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate")))


def approx_weekly_active_by_plan(events: DataFrame, users: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ weekly users per plan. (week, user) pairs are de-duplicated
    map-side before the plan lookup, so the join and the sketches see active
    user-weeks, not events."""
    pairs = events.select(F.col("event_week").alias("week"), "user_id").distinct()
    plans = users.select(F.col("id").alias("_user_key"), F.col("plan").alias("user_plan"))
    joined = pairs.join(plans, pairs["user_id"] == F.col("_user_key"), "left")
    return (joined.groupBy("week", "user_plan")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("wau_estimate")))


def approx_rolling_active_users(silver: DataFrame, window_days: int = 30, lg_k: int = 14) -> DataFrame:
    """Trailing-window distinct users from mergeable HLL sketches: one sketch per day,
    unioned over the window's days. Sketches are a few KB, so the per-day window
    needs no per-user state at all."""
    days = (silver.where(F.col("event_day").isNotNull())
            .groupBy(F.col("event_day").alias("day"))
            .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    span = Window.orderBy(F.unix_date("day")).rangeBetween(-(window_days - 1), 0)
    merged = days.select("day", F.hll_union_agg("sketch", True).over(span).alias("u"))
    return merged.select("day", F.hll_sketch_estimate("u").cast("double").alias("mau_estimate"))


def approx_top_orgs(events: DataFrame, k: int = 10) -> DataFrame:
    """The k orgs with the most event rows.

    Events are counted per org within each task before the shuffle, so it carries one row
    per task and org, and the counts are exact.
    """
    totals = (events.where(F.col("org_id").isNotNull()).groupBy("org_id")
              .agg(F.count(F.lit(1)).cast("double").alias("events_estimate")))
    return totals.orderBy(F.col("events_estimate").desc(), F.col("org_id").asc()).limit(k)


def feature_adoption_weekly(events: DataFrame) -> DataFrame:
    """Per week and event name: users who did it, users active that week, and the share.

    Both distinct counts are reduced map-side to (week[, name], user) pairs; the join
    is on the week only, one row per week on its right side.
    """
    per_name = (events.select(F.col("event_week").alias("week"), "event_name", "user_id").distinct()
                .groupBy("week", "event_name").agg(F.count(F.lit(1)).alias("users")))
    active = (events.select(F.col("event_week").alias("week"), "user_id").distinct()
              .groupBy("week").agg(F.count(F.lit(1)).alias("active_users")))
    return per_name.join(active, per_name["week"].eqNullSafe(active["week"])).select(
        per_name["week"], "event_name", "users", "active_users",
        round_half_away(F.col("users") / F.col("active_users"), 4).alias("adoption"))


# Activation steps, by event name, counted within a user's first week after signup.
ACTIVATION_STEPS = (("logged_in", "login"), ("ran_report", "report_run"), ("invited", "invite_sent"))


def activation_funnel_weekly(events: DataFrame, users: DataFrame, days: int = 7) -> DataFrame:
    """Per signup week: cohort size and users who reached each activation step within
    `days` days of signing up ([signup_at, signup_at + days)).

    Only events of the step names are looked up against the users' signup times, with
    the busiest users salted so the integration user's share does not land in one task.
    """
    names = [name for _, name in ACTIVATION_STEPS]
    steps = events.where(F.col("event_name").isin(*names)).select("user_id", "event_name", "occurred_at")
    signups = users.select(F.col("id").alias("_user_key"), "signup_at")
    timed = skew_safe_lookup(steps, signups, "user_id", "_user_key")
    window_end = F.col("signup_at") + F.expr(f"INTERVAL {days} DAYS")
    done = (timed.where((F.col("occurred_at") >= F.col("signup_at")) & (F.col("occurred_at") < window_end))
            .select("user_id", "event_name").distinct())
    flags = done.groupBy("user_id").agg(
        *[F.max(F.when(F.col("event_name") == name, 1).otherwise(0)).alias(alias)
          for alias, name in ACTIVATION_STEPS])
    cohort = users.select(F.col("id").alias("user_id"), week_of("signup_at").alias("cohort_week")).join(
        flags, "user_id", "left")
    return cohort.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.coalesce(F.sum(alias), F.lit(0)).cast("bigint").alias(alias) for alias, _ in ACTIVATION_STEPS])


def growth_accounting(silver: DataFrame) -> DataFrame:
    """Per week with activity: active users, split into new, retained and returned ones, and
    the users lost since the week before.

    Events shrink to one row per user and week before the shuffle. A user's neighbouring
    active weeks then tell everything, so no week is joined with the one before it.
    """
    weeks = (silver.where(F.col("event_week").isNotNull())
             .select("user_id", F.col("event_week").alias("week")).distinct())
    by_user = Window.partitionBy("user_id").orderBy("week")
    before, following = F.lag("week").over(by_user), F.lead("week").over(by_user)
    seen = weeks.select("week", before.alias("before"), following.alias("following"))
    kind = (F.when(F.col("before").isNull(), "new")
            .when(F.col("before") == F.date_sub("week", 7), "retained").otherwise("returned"))
    next_week = F.date_add("week", 7)
    lost = F.col("following").isNull() | (F.col("following") > next_week)
    marks = seen.select(F.explode(F.array(
        F.struct("week", kind.alias("kind")),
        F.when(lost, F.struct(next_week.alias("week"), F.lit("lost").alias("kind"))))).alias("m"))
    counted = marks.where(F.col("m").isNotNull()).groupBy("m.week").agg(
        F.count_if(F.col("m.kind") != "lost").alias("active_users"),
        *[F.count_if(F.col("m.kind") == k).alias(f"{k}_users")
          for k in ("new", "retained", "returned", "lost")])
    return counted.where(F.col("active_users") > 0)
