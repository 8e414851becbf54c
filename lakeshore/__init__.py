"""lakeshore: a Spark-native analytics pipeline for SaaS product and subscription data.

Source tables (users, orgs, events, subscriptions) and the change messages captured from
the same database land in a Parquet lake. Spark jobs resolve updates and deletes into
current tables, check their quality, and compute activity (DAU, WAU, MAU, sessions,
retention) and revenue (MRR, churn, cohorts) metrics.

Layout:
    sources/    reading source tables and change messages; writing lake tables
    functions/  column expressions shared by the jobs (time buckets, JSON, rounding)
    operators/  DataFrame -> DataFrame transforms (silver, gold, CDC, quality, ...)
    plans/      jobs that read a source folder, run transforms and write results
    streaming/  Structured Streaming jobs over the change messages
"""

__all__ = ["DEFAULT_AS_OF"]

# The instant the source snapshot was taken; the default "now" of every report.
DEFAULT_AS_OF = "2026-06-17 12:00:00"
