"""Which reported figures were restated afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import restatements
from lakeshore.plans.pipelines import GOLD_KEYS, metric_rows, union_all
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import materialize
from lakeshore.sources.tables import Sources

# Noon of each day from 17 June to 1 July 2026, UTC.
DEFAULT_REPORT_TIMES = ",".join(
    [f"2026-06-{day} 12:00:00" for day in range(17, 31)] + ["2026-07-01 12:00:00"])


def gold_restatements(spark: SparkSession, source_dir: str,
                      report_times: str = DEFAULT_REPORT_TIMES) -> DataFrame:
    """Every gold figure that differs from the report before, as known at each report time.

    `report_times` are UTC times, separated by commas. The report of a time holds the four
    gold tables built from the source tables and the change messages that the broker had by
    then. In the first report every figure is new. The newest row per figure, up to a time,
    gives that time's whole report.
    """
    prepare(spark)
    times = sorted({t.strip() for t in report_times.split(",")})
    reports = len(times)
    src = Sources(spark, source_dir)
    folder = job_folder(spark, source_dir, "gold_restatements")

    def versions(table: str, columns: list[str]) -> DataFrame:
        return restatements.known_versions(src.table(table), src.messages, table, columns, times)

    events = versions("events", ["user_id", "event_name", "occurred_at"])
    user_days = materialize(restatements.user_day_spans(events, reports), f"{folder}/user_days")
    subscriptions = materialize(versions("subscriptions", ["plan", "started_at", "ended_at", "mrr_usd"]),
                                f"{folder}/subscriptions")
    tables = {
        "gold_dau": restatements.dau_reports(user_days, reports),
        "gold_weekly_active_users": restatements.wau_reports(user_days, versions("users", ["plan"]), reports),
        "gold_mrr_by_plan": restatements.mrr_reports(subscriptions, reports),
        "gold_monthly_churn": restatements.churn_reports(subscriptions, reports),
    }
    values = union_all([metric_rows(tables[name], name, period, plan, ("report",))
                        for name, (period, plan) in GOLD_KEYS.items()])
    time_of = F.array(*[F.lit(t).cast("timestamp_ntz") for t in times])
    return restatements.restated(values, reports).select(
        F.get(time_of, F.col("report")).alias("report_time"),
        "table_name", "period", "plan", "metric", "old_value", "new_value")
