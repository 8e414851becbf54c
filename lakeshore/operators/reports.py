"""Analyst reports over the gold tables. Each returns its rows in report order.

Limits here are the reports' purpose (top-k); Spark plans them as TakeOrderedAndProject,
which keeps only k rows per partition before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.time import as_of_ts


def trailing_days(dau: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Days on or after the date of as_of minus `days` days, with no upper bound."""
    start = F.date_sub(F.to_date(as_of_ts(as_of)), days)
    return dau.where(F.col("day") >= start)


def report_dau_recent(dau: DataFrame, as_of: str) -> DataFrame:
    """Recent daily active users, newest first, with no row limit."""
    return trailing_days(dau, as_of).orderBy(F.col("day").desc())


def report_dau_top30(dau: DataFrame, as_of: str, limit: int = 30) -> DataFrame:
    """The newest `limit` recent days with their DAU."""
    return trailing_days(dau, as_of).orderBy(F.col("day").desc()).limit(limit).select("day", "dau")


def report_mrr(mrr: DataFrame) -> DataFrame:
    """All MRR columns, largest revenue first (ties in any order)."""
    return mrr.select("plan", "active_subscriptions", "mrr_usd", "avg_mrr_usd").orderBy(
        F.col("mrr_usd").desc_nulls_last())


def report_mrr_ranked(mrr: DataFrame) -> DataFrame:
    """Plan, count and MRR, largest revenue first."""
    return mrr.select("plan", "active_subscriptions", "mrr_usd").orderBy(
        F.col("mrr_usd").desc_nulls_last())


def report_churn_last6(churn: DataFrame, limit: int = 6) -> DataFrame:
    """The latest `limit` churn rows, newest first."""
    return churn.orderBy(F.col("month").desc_nulls_last()).limit(limit)


def report_wau_top20(wau: DataFrame, limit: int = 20) -> DataFrame:
    """The first `limit` rows by week descending, then plan ascending with NULL last."""
    return wau.orderBy(F.col("week").desc_nulls_last(),
                       F.col("user_plan").asc_nulls_last()).limit(limit)
