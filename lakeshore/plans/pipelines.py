"""End-to-end pipelines: bronze snapshots, full rebuilds, compaction and ad-hoc SQL.

Each layer is written in full (replacing its previous version) and the next layer reads
the stored copy, so every layer's plan starts from Parquet files: failures re-run one
layer, not the whole lineage, and Catalyst prunes columns and pushes filters into each
scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import DEFAULT_AS_OF, schemas
from lakeshore.operators import cdc, gold, quality, silver
from lakeshore.plans.cdc import store_current
from lakeshore.plans.quality import store_gate
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import materialize, read_table, total_bytes, write_table
from lakeshore.sources.tables import Sources, source_path

GOLD_MODELS = ("gold_dau", "gold_weekly_active_users", "gold_mrr_by_plan", "gold_monthly_churn")


def _count_row(spark: SparkSession, path: str, layer: str | None, name: str) -> DataFrame:
    counted = read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count"))
    cols = [F.lit(name).alias("table_name"), "row_count"]
    if layer is not None:
        cols.insert(0, F.lit(layer).alias("layer"))
    return counted.select(*cols)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_bronze(src: Sources, folder: str) -> dict[str, str]:
    """Copy every source table whole (all rows and columns, types kept) to ZSTD Parquet.

    Columns that the source has gained are copied too; one that it has lost is an error.
    """
    paths = {}
    for table in schemas.TABLE_NAMES:
        paths[table] = f"{folder}/bronze/{table}"
        rows = src.spark.read.parquet(source_path(src.source_dir, table))
        lost = set(schemas.entity_columns(table)) - set(rows.columns)
        if lost:
            raise ValueError(f"{table} has lost the columns {sorted(lost)}")
        write_table(rows, paths[table])
    return paths


def bronze_snapshot_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the four source tables to bronze, then count the rows read back."""
    prepare(spark)
    folder = job_folder(spark, source_dir, "bronze_snapshot_load")
    paths = write_bronze(Sources(spark, source_dir), folder)
    return union_all([_count_row(spark, paths[t], None, t) for t in schemas.TABLE_NAMES])


def build_models(spark: SparkSession, folder: str, users: DataFrame, orgs: DataFrame, events: DataFrame,
                 subscriptions: DataFrame, as_of: str) -> list[DataFrame]:
    """Write silver, then gold from the stored silver; return (layer, table, count) rows."""
    counts = []
    silver_events = f"{folder}/silver/silver_user_events"
    silver_subs = f"{folder}/silver/silver_subscriptions"
    write_table(silver.for_storage(silver.silver_user_events(events, users, orgs)), silver_events)
    write_table(silver.silver_subscriptions(subscriptions, orgs, as_of), silver_subs)
    counts += [_count_row(spark, silver_events, "silver", "silver_user_events"),
               _count_row(spark, silver_subs, "silver", "silver_subscriptions")]
    se = read_table(spark, silver_events)
    ss = read_table(spark, silver_subs)
    models = {
        "gold_dau": gold.gold_dau(se),
        "gold_weekly_active_users": gold.gold_weekly_active_users(se),
        "gold_mrr_by_plan": gold.gold_mrr_by_plan(ss),
        "gold_monthly_churn": gold.gold_monthly_churn(ss),
    }
    for name in GOLD_MODELS:
        path = f"{folder}/gold/{name}"
        write_table(models[name], path)
        counts.append(_count_row(spark, path, "gold", name))
    return counts


def batch_build_all(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Full batch rebuild: bronze snapshots, silver and gold, each replaced in full.

    The source tables are read once, by the bronze copy; everything downstream reads
    the stored bronze and silver tables. The source is never written.
    """
    prepare(spark)
    folder = job_folder(spark, source_dir, "batch_build_all")
    paths = write_bronze(Sources(spark, source_dir), folder)
    counts = [_count_row(spark, paths[t], "bronze", t) for t in schemas.TABLE_NAMES]
    bronze = {t: read_table(spark, paths[t], schemas.ENTITIES[t]) for t in schemas.TABLE_NAMES}
    counts += build_models(spark, folder, bronze["users"], bronze["orgs"], bronze["events"],
                           bronze["subscriptions"], as_of)
    return union_all(counts)


# Per gold table: the column that holds its period and the one that holds its plan.
GOLD_KEYS = {
    "gold_dau": ("day", None),
    "gold_weekly_active_users": ("week", "user_plan"),
    "gold_mrr_by_plan": (None, "plan"),
    "gold_monthly_churn": ("month", None),
}


def metric_rows(rows: DataFrame, table: str, period: str | None, plan: str | None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of `rows` and metric: every column but the period, the plan and those
    to keep."""
    metrics = [c for c in rows.columns if c not in (period, plan, *keep)]
    keyed = rows.select(
        *keep,
        F.lit(table).alias("table_name"),
        (F.col(period) if period else F.lit(None)).cast("date").alias("period"),
        (F.col(plan) if plan else F.lit(None)).cast("string").alias("plan"),
        *[F.col(c).cast("double").alias(c) for c in metrics])
    return keyed.unpivot([*keep, "table_name", "period", "plan"], metrics, "metric", "value")


def gated_build_all(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Full batch build with quality gates between bronze and silver.

    Silver and gold come only from rows that pass; quarantined rows are stored apart with
    the rules they break. Returns every gold value as (table_name, period, plan, metric,
    value), and per source table the rows that passed and failed.
    """
    prepare(spark)
    folder = job_folder(spark, source_dir, "gated_build_all")
    rules = {"users": quality.required_rules("users"), "orgs": quality.required_rules("orgs"),
             "events": quality.event_rules(), "subscriptions": quality.subscription_rules()}
    paths = write_bronze(Sources(spark, source_dir), folder)
    passed, metrics = {}, []
    for table in schemas.TABLE_NAMES:
        bronze = read_table(spark, paths[table], schemas.ENTITIES[table])
        gated = store_gate(spark, bronze, rules[table], f"{folder}/gated/{table}")
        passed[table] = gated.where("passed").select(*bronze.columns)
        counts = gated.agg(F.count_if("passed").alias("passed_rows"),
                           F.count_if(~F.col("passed")).alias("failed_rows"))
        metrics.append(metric_rows(counts, table, None, None))
    build_models(spark, folder, passed["users"], passed["orgs"], passed["events"],
                 passed["subscriptions"], as_of)
    for name, (period, plan) in GOLD_KEYS.items():
        metrics.append(metric_rows(read_table(spark, f"{folder}/gold/{name}"), name, period, plan))
    return union_all(metrics)


def stage_messages(src: Sources, folder: str) -> DataFrame:
    """Store the distinct messages on the four tables' topics once and return them."""
    return materialize(cdc.table_topic_messages(src.messages), f"{folder}/staged_messages")


def store_current_tables(spark: SparkSession, src: Sources, folder: str) -> dict[str, DataFrame]:
    """Write the four current tables, with their states, and return the stored rows.

    The distinct messages are staged once, and each table parses its own. State keeps
    delete markers.
    """
    messages = stage_messages(src, folder)
    current = {}
    for table in schemas.TABLE_NAMES:
        state, rows = cdc.current_table(src.table(table), messages, table)
        current[table] = store_current(spark, folder, table, state, rows)
    return current


def cdc_build_all(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild current tables from snapshot plus change log, then silver and gold from them."""
    prepare(spark)
    folder = job_folder(spark, source_dir, "cdc_build_all")
    current = store_current_tables(spark, Sources(spark, source_dir), folder)
    counts = [_count_row(spark, f"{folder}/current/{table}", "current", table)
              for table in schemas.TABLE_NAMES]
    counts += build_models(spark, folder, current["users"], current["orgs"], current["events"],
                           current["subscriptions"], as_of)
    return union_all(counts)


def compact_bronze_events(spark: SparkSession, source_dir: str,
                          target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite the event feed into files near `target_file_bytes` in a new location.

    The file count comes from the input's size on storage (metadata only). Rows are
    range-partitioned and sorted by event time, so each output file covers a narrow time
    span and Parquet min/max statistics prune well. Every row is kept; the input is
    only read.
    """
    prepare(spark)
    src = Sources(spark, source_dir)
    files = max(1, math.ceil(total_bytes(spark, source_path(source_dir, "events")) / target_file_bytes))
    out = job_folder(spark, source_dir, "compact_bronze_events") + "/events"
    compacted = (src.events.repartitionByRange(files, "occurred_at", "id")
                 .sortWithinPartitions("occurred_at", "id"))
    write_table(compacted, out)
    return read_table(spark, out, schemas.EVENTS)


DEFAULT_ADHOC_SQL = "SELECT day, dau, events FROM gold_dau ORDER BY day DESC"


def register_views(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> list[str]:
    """Register the bronze, silver and gold tables of a source folder as temporary views
    (bronze_users, ..., silver_user_events, gold_dau, ...)."""
    src = Sources(spark, source_dir)
    views = {f"bronze_{t}": src.table(t) for t in schemas.TABLE_NAMES}
    se = silver.silver_user_events(src.events, src.users, src.orgs)
    ss = silver.silver_subscriptions(src.subscriptions, src.orgs, as_of)
    views.update({
        "silver_user_events": se,
        "silver_subscriptions": ss,
        "gold_dau": gold.gold_dau(se),
        "gold_weekly_active_users": gold.gold_weekly_active_users(se),
        "gold_mrr_by_plan": gold.gold_mrr_by_plan(ss),
        "gold_monthly_churn": gold.gold_monthly_churn(ss),
    })
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def adhoc_sql(spark: SparkSession, source_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run a caller's SQL against the registered bronze, silver and gold tables."""
    prepare(spark)
    register_views(spark, source_dir)
    return spark.sql(sql)
