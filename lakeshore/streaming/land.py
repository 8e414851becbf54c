"""Land the change stream as typed per-table change logs, exactly once across restarts.

Each micro-batch is parsed once and written, per table, to its own `_batch_id=N` folder
(`changes/<table>/_batch_id=N`, rejects under `rejects/`), replacing
whatever an earlier attempt of the same batch left there; the checkpoint records the
batch only after the write. So a crash before the commit replays the batch into the same
folder, and a crash after it never repeats it. Copies of a message (same topic,
partition and offset) are dropped within a batch and against earlier batches. For the
latter, the landed offsets are kept as ranges, a few per topic partition, so no batch reads
what earlier ones have landed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.operators import cdc
from lakeshore.sources.lake import read_table, write_table
from lakeshore.streaming.state import VersionedTable

POSITION = ["_kafka_topic", "_kafka_partition", "_kafka_offset"]
LANDED_KEY_COLUMNS = ["table_name", "_op", *POSITION, "id"]
# Offsets that are looked at together to find consecutive ones.
OFFSET_BLOCK = 4096


def typed_change_rows(classified: DataFrame, table: str) -> DataFrame:
    """Accepted messages of one table as change rows with that table's typed columns
    (users also carry `locale`, which images gained over time)."""
    extra = ("locale",) if table == "users" else ()
    accepted = classified.where(F.col("_reason").isNull() & (F.col("table_name") == table))
    return accepted.select(
        "table_name", "_op",
        F.col("topic").alias("_kafka_topic"), F.col("partition").alias("_kafka_partition"),
        F.col("offset").alias("_kafka_offset"),
        *cdc.image_columns(F.col("_image"), table, extra),
        F.col("timestamp").alias("_broker_ts"),
        F.current_timestamp().alias("_ingested_at"),
    )


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Runs of consecutive offsets (topic, partition, low, high), each within one block of offsets."""
    blocks = (messages.groupBy("topic", "partition", F.floor(F.col("offset") / OFFSET_BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_set("offset")).alias("found")))
    # A run starts where the offset before is missing, and ends where the next one is.
    starts = F.filter("found", lambda x, i: (i == 0) | (F.get("found", i - 1) != x - 1))
    ends = F.filter("found", lambda x, i: F.coalesce(F.get("found", i + 1) != x + 1, F.lit(True)))
    runs = blocks.select("topic", "partition", F.explode(F.arrays_zip(starts.alias("low"), ends.alias("high"))).alias("r"))
    return runs.select("topic", "partition", F.col("r.low").alias("low"), F.col("r.high").alias("high"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that touch or overlap; the rows per topic partition are ranges, not messages."""
    order = Window.partitionBy("topic", "partition").orderBy("low", "high")
    reach = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("gap", F.coalesce(F.col("low") > reach + 1, F.lit(True)).cast("int"))
    return (marked.withColumn("run", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("topic", "partition", "run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .drop("run"))


class Lander:
    """foreachBatch writer of landed change rows and rejects under one folder."""

    def __init__(self, out: str):
        self.out = out
        self.ranges = VersionedTable(f"{out}/offsets")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = cdc.classified(batch)
        before = self.ranges.latest(spark, at_most=batch_id)
        landed = None if before is None else self.ranges.read(spark, before)
        if landed is not None:
            parsed = parsed.join(landed, [parsed["topic"] == landed["topic"],
                                          parsed["partition"] == landed["partition"],
                                          parsed["offset"].between(landed["low"], landed["high"])], "left_anti")
        parsed = parsed.persist()
        try:
            for table in schemas.TABLE_NAMES:
                write_table(typed_change_rows(parsed, table),
                            f"{self.out}/changes/{table}/_batch_id={batch_id}")
            rejected = parsed.where(F.col("_reason").isNotNull()).select(
                F.col("topic").alias("_kafka_topic"), F.col("partition").alias("_kafka_partition"),
                F.col("offset").alias("_kafka_offset"), F.col("_reason").alias("reason"))
            write_table(rejected, f"{self.out}/rejects/_batch_id={batch_id}")
            new = offset_ranges(parsed)
            self.ranges.write(merge_ranges(new if landed is None else landed.unionByName(new)), batch_id + 1)
        finally:
            parsed.unpersist()


def land_changes(stream: DataFrame, out: str, checkpoint: str, processing_time: str | None = None):
    """Start landing `stream` into `out` and return the running query.

    By default the query lands everything available and stops; with `processing_time`
    (for example "5 seconds") it keeps running and lands a micro-batch on that cadence,
    each capped by the source's maxFilesPerTrigger (maxOffsetsPerTrigger for a broker).
    """
    writer = (stream.writeStream.foreachBatch(Lander(out))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def read_landed(spark: SparkSession, out: str, table: str | None = None) -> DataFrame:
    """The landed change log of one table, or the key columns of all four."""
    if table is not None:
        return read_table(spark, f"{out}/changes/{table}")
    return reduce(DataFrame.unionByName,
                  [read_table(spark, f"{out}/changes/{t}").select(*LANDED_KEY_COLUMNS)
                   for t in schemas.TABLE_NAMES])
