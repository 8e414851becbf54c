"""Change data capture: decode broker messages and resolve them into current tables.

Messages carry a JSON change envelope (optionally wrapped as {"schema", "payload"}).
Decoding is a handful of built-in variant expressions evaluated in the JVM (no Python),
and works on batch and streaming DataFrames alike.

Version order of a key: its snapshot row first (feed rank 0), then its change messages
in offset order (a key always maps to one partition, where offsets follow commit order).
The newest version wins; a newest delete removes the key. State keeps delete markers so
that a redelivered older change can never revive a deleted key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore import schemas
from lakeshore.functions import json as J
from lakeshore.functions.time import iso_text_to_ts, millis_to_ts
from lakeshore.operators import keys

OPS = ("c", "u", "r", "d")

# Reasons a message on a table topic is rejected, in the order they are checked:
# empty, bad_json, not_object, bad_payload, bad_op, bad_image.


def topic_table(topic: Column | str) -> Column:
    """The source table of a topic: the text after its last dot."""
    return F.substring_index(F.col(topic) if isinstance(topic, str) else topic, ".", -1)


def table_topic_messages(messages: DataFrame, tables=schemas.TABLE_NAMES) -> DataFrame:
    """Messages on the listed table topics, one per (topic, partition, offset).

    Copies of a message share topic, partition and offset; the filter runs before the
    de-duplication shuffle, and the shuffle is keyed on the position, so no hot key.
    """
    return (messages.where(topic_table("topic").isin(*tables))
            .dropDuplicates(["topic", "partition", "offset"]))


def _inspect(v: Column) -> Column:
    """Classification of one parsed message value (a variant, NULL when not valid JSON)."""
    payload = J.member(v, "payload")
    env = F.coalesce(payload, v)
    op = F.try_variant_get(env, "$.op", "string")
    image = F.when(op == "d", J.member(env, "before")).otherwise(J.member(env, "after"))
    reason = (F.when(v.isNull(), "bad_json")
              .when(~J.is_object(v), "not_object")
              .when(payload.isNotNull() & ~J.is_object(payload), "bad_payload")
              .when(op.isNull() | ~op.isin(*OPS), "bad_op")
              .when(image.isNull() | ~J.is_object(image), "bad_image"))
    return F.struct(reason.alias("reason"), op.alias("op"), image.alias("image"),
                    F.try_variant_get(env, "$.source.ts_ms", "bigint").alias("source_ms"))


def classify(messages: DataFrame) -> DataFrame:
    """Parse each message and name the first rule it breaks (NULL when accepted).

    Adds table_name, _reason, _op, _image (variant) and _source_ms. The parsed value is
    bound once, as the variable of a one-element `transform`, and every rule reads that
    variable; so even where Catalyst inlines the expression into a pushed-down filter,
    a message is parsed once per evaluation, not once per rule.
    """
    value = F.col("value")
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    inspected = F.transform(F.array(J.parse(text)), _inspect)[0]
    c = messages.select("*", topic_table("topic").alias("table_name"), inspected.alias("_c"))
    empty = value.isNull() | (F.length(value) == 0)
    return c.select(
        *[col for col in messages.columns], "table_name",
        F.when(empty, F.lit("empty")).otherwise(F.col("_c.reason")).alias("_reason"),
        F.when(~empty, F.col("_c.op")).alias("_op"),
        F.when(~empty, F.col("_c.image")).alias("_image"),
        F.when(~empty, F.col("_c.source_ms")).alias("_source_ms"),
    )


def classified(messages: DataFrame, tables=schemas.TABLE_NAMES) -> DataFrame:
    """Messages on the listed table topics, parsed once, one per (topic, partition, offset).

    Parsing happens before the de-duplication aggregate. A later filter on the parse
    result then stays above the aggregate, so Catalyst cannot push it down by inlining
    the parse into the filter (which would parse a message once per reference).
    """
    on_tables = messages.where(topic_table("topic").isin(*tables))
    return classify(on_tables).drop("value", "key").dropDuplicates(["topic", "partition", "offset"])


def accepted(messages: DataFrame, tables=schemas.TABLE_NAMES) -> DataFrame:
    """Distinct accepted messages on the table topics, with parsed envelope columns."""
    return classified(messages, tables).where(F.col("_reason").isNull())


def decode_messages(messages: DataFrame, tables=schemas.TABLE_NAMES) -> DataFrame:
    """Change rows: table, op, broker position, image id, image JSON text and commit time."""
    a = accepted(messages, tables)
    return a.select(
        "table_name", "_op",
        F.col("topic").alias("_kafka_topic"),
        F.col("partition").alias("_kafka_partition"),
        F.col("offset").alias("_kafka_offset"),
        J.member_text(F.col("_image"), "id").alias("id"),
        F.to_json(F.col("_image")).alias("image"),
        millis_to_ts(F.col("_source_ms")).alias("source_ts"),
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Messages on the table topics that cannot be decoded, with the first broken rule."""
    c = classified(messages)
    return c.where(F.col("_reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("_reason").alias("reason"))


# ---------------------------------------------------------------- typed images

def time_member(image: Column, name: str) -> Column:
    """A time member: epoch milliseconds, or ISO-8601 text in UTC; else NULL."""
    m = J.member(image, name)
    return (F.when(J.is_integer(m), millis_to_ts(F.try_variant_get(m, "$", "bigint")))
            .when(J.is_string(m), iso_text_to_ts(F.try_variant_get(m, "$", "string"))))


def money_member(image: Column, name: str) -> Column:
    """An amount: a JSON number or numeric text, rounded half away from zero to cents.

    NULL when it has more digits than an amount holds.
    """
    m = J.member(image, name)
    exact = F.try_variant_get(m, "$", "decimal(38,10)")
    return F.when(J.is_number(m) | J.is_string(m), F.round(exact, 2).try_cast(T.DecimalType(18, 2)))


def image_values(image: Column, table: str, extra_text: tuple[str, ...] = ()) -> dict[str, Column]:
    """Entity column name -> its value read from an image, typed as the source declares."""
    values = {}
    for field in schemas.ENTITIES[table].fields:
        if field.name in schemas.TIME_FIELDS[table]:
            values[field.name] = time_member(image, field.name)
        elif isinstance(field.dataType, T.DecimalType):
            values[field.name] = money_member(image, field.name)
        else:
            values[field.name] = J.member_text(image, field.name)
    for name in extra_text:
        values[name] = J.member_text(image, name)
    return values


def image_columns(image: Column, table: str, extra_text: tuple[str, ...] = ()) -> list[Column]:
    """The entity columns of `table` read from an image, typed as the source declares."""
    return [value.alias(name) for name, value in image_values(image, table, extra_text).items()]


def change_rows(messages: DataFrame, table: str, extra_text: tuple[str, ...] = (),
                undeclared: Callable[[Column, str], Column] | None = None,
                message_columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct accepted messages of one table as typed change rows with order columns.

    A delete carries only its key: without a full replica identity the other members of
    a `before` image are not reliable, so they are NULL. `undeclared` reads one more column
    from the whole image and the table's name. `message_columns` of the message are kept.
    """
    a = accepted(messages, (table,))
    is_delete = F.col("_op") == "d"
    values = [F.when(~is_delete, v).alias(name) if name != schemas.KEY else v.alias(name)
              for name, v in image_values(F.col("_image"), table, extra_text).items()]
    if undeclared is not None:
        values.append(undeclared(F.col("_image"), table))
    return a.select(
        *values,
        F.col("_op"),
        F.lit(1).alias("_feed_rank"),
        F.col("partition").alias("_kafka_partition"),
        F.col("offset").alias("_kafka_offset"),
        millis_to_ts(F.col("_source_ms")).alias("source_ts"),
        *message_columns,
    )


def snapshot_rows(snapshot: DataFrame, table: str, extra_text: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot rows in change-row shape: feed rank 0, no op and no position."""
    return snapshot.select(
        *schemas.entity_columns(table),
        *[F.lit(None).cast("string").alias(n) for n in extra_text],
        F.lit(None).cast("string").alias("_op"),
        F.lit(0).alias("_feed_rank"),
        F.lit(None).cast("int").alias("_kafka_partition"),
        F.lit(None).cast("bigint").alias("_kafka_offset"),
        F.lit(None).cast("timestamp_ntz").alias("source_ts"),
    )


def change_log(snapshot: DataFrame, messages: DataFrame, table: str,
               extra_text: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot and change rows with one schema; (_feed_rank, _kafka_offset) orders a key."""
    return snapshot_rows(snapshot, table, extra_text).unionByName(change_rows(messages, table, extra_text))


def latest_state(log: DataFrame, value_columns: list[str], tie_columns: tuple[str, ...] = (),
                 within: tuple[str, ...] = ()) -> DataFrame:
    """The newest version of every key (for each value of `within`), delete markers included.

    One aggregation: max_by over (feed rank, offset[, tie columns]) per id, combined
    map-side, so a key with many versions never gathers them in one task. A struct
    compares NULL lowest, so snapshot rows (no offset) come before every change, and
    an update to NULL keeps its NULL. Redelivered copies and replays yield the same max.
    """
    order = F.struct("_feed_rank", "_kafka_offset", *tie_columns)
    payload = F.struct(*value_columns, "_op", "_feed_rank", "_kafka_partition", "_kafka_offset")
    return (log.where(F.col(schemas.KEY).isNotNull())
            .groupBy(schemas.KEY, *within)
            .agg(F.max_by(payload, order).alias("_v"))
            .select(schemas.KEY, *within, "_v.*"))


def merged_state(rows: DataFrame, changes: DataFrame | None, shared: DataFrame, value_columns: list[str],
                 tie_columns: tuple[str, ...] = ()) -> DataFrame:
    """`latest_state` of a large table's rows and changes to a few of them.

    `shared` has the key hashes that are on several rows, changes included. All other rows are
    the only version of their key and are taken as they are, without a shuffle or a sort.
    """
    several, single = keys.split(rows, shared)
    log = several if changes is None else several.unionByName(changes)
    newest = latest_state(log, value_columns, tie_columns)
    return single.where(F.col(schemas.KEY).isNotNull()).select(*newest.columns).unionByName(newest)


def state_of_feed(snapshot: DataFrame, changes: DataFrame | None, table: str,
                  extra_text: tuple[str, ...] = ()) -> DataFrame:
    """The newest version of every key in a snapshot and the changes to it.

    Events are by far the largest table, so only those on several rows are brought together.
    """
    rows = snapshot_rows(base_rows(snapshot, table), table, extra_text)
    values, ties = value_columns(table, extra_text), tie_columns(table)
    if changes is not None:
        rows = rows.select(*changes.columns)
    if table != "events":
        return latest_state(rows if changes is None else rows.unionByName(changes), values, ties)
    hashed = keys.hashes(snapshot)
    if changes is not None:
        hashed = hashed.unionByName(keys.hashes(changes))
    return merged_state(rows, changes, keys.repeated(hashed), values, ties)


def current_rows(state: DataFrame) -> DataFrame:
    """Keys whose newest version is not a delete."""
    return state.where(F.col("_op").isNull() | (F.col("_op") != "d"))


EVENT_TIES = ("occurred_at", "event_name", "props", "user_id", "org_id")


def base_rows(snapshot: DataFrame, table: str) -> DataFrame:
    """Snapshot rows that are first versions. In the landed event feed, key-only delete
    images (every other column NULL) are not versions and are ignored."""
    if table != "events":
        return snapshot
    others = [c for c in schemas.entity_columns("events") if c != schemas.KEY]
    any_value = F.lit(False)
    for c in others:
        any_value = any_value | F.col(c).isNotNull()
    return snapshot.where(any_value)


def tie_columns(table: str) -> tuple[str, ...]:
    """Columns that order several differing snapshot rows of one key (events only)."""
    return EVENT_TIES if table == "events" else ()


def value_columns(table: str, extra_text: tuple[str, ...] = ()) -> list[str]:
    """Non-key entity columns of a table, plus any extra text members."""
    return [c for c in schemas.entity_columns(table) if c != schemas.KEY] + list(extra_text)


def current_table(snapshot: DataFrame, messages: DataFrame, table: str,
                  extra_text: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(state with delete markers, current rows) of one table."""
    state = state_of_feed(snapshot, change_rows(messages, table, extra_text), table, extra_text)
    current = current_rows(state).select(*schemas.entity_columns(table), *extra_text)
    return state, current
