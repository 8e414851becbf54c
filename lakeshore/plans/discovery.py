"""Current tables whose columns follow the change images, without a declared schema for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.operators import cdc, discovery
from lakeshore.operators.discovery import MEMBERS, MEMBERS_TYPE
from lakeshore.plans.pipelines import stage_messages, union_all
from lakeshore.session import job_folder, prepare
from lakeshore.sources.lake import materialize, write_table
from lakeshore.sources.tables import Sources


def cdc_discovered_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the four current tables with every column that the change images carry.

    A column that the source gains appears in `current/<table>`, typed by all of its values,
    without a change of code; `columns/<table>` lists the found columns and the names they
    are stored under. Returns each current row's values of found columns, as JSON text.

    Every message is parsed once, into the table's stored change rows. Only the names and
    types of the columns come to Spark's driver, as any table's schema does.
    """
    prepare(spark)
    src = Sources(spark, source_dir)
    folder = job_folder(spark, source_dir, "cdc_discovered_columns")
    messages = stage_messages(src, folder)
    values = []
    for table in schemas.TABLE_NAMES:
        changes = materialize(cdc.change_rows(messages, table, undeclared=discovery.undeclared_members),
                              f"{folder}/changes/{table}")
        types = {r["column_name"]: r["column_type"] for r in discovery.column_types(changes).collect()}
        names = discovery.stored_names(schemas.entity_columns(table), list(types))
        columns = materialize(
            spark.createDataFrame([(name, types[name], stored) for name, stored in names.items()],
                                  "column_name string, column_type string, stored_as string"),
            f"{folder}/columns/{table}")

        snapshot = cdc.snapshot_rows(cdc.base_rows(src.table(table), table), table)
        log = snapshot.withColumn(MEMBERS, F.lit(None).cast(MEMBERS_TYPE)).unionByName(changes)
        state = materialize(
            cdc.latest_state(log, cdc.value_columns(table) + [MEMBERS], cdc.tie_columns(table)),
            f"{folder}/state/{table}")
        current = cdc.current_rows(state)
        write_table(current.select(*schemas.entity_columns(table), *[
            discovery.typed_member(name, types[name]).alias(stored) for name, stored in names.items()]),
            f"{folder}/current/{table}")
        members = current.select(F.lit(table).alias("table_name"), schemas.KEY,
                                 F.explode(MEMBERS).alias("column_name", "member"))
        # One row per column of the stored table, so the broadcast is as small as its schema.
        values.append(members.join(F.broadcast(columns), "column_name").select(
            "table_name", schemas.KEY, "column_name", "column_type", F.col("member.json").alias("value")))
    return union_all(values)
