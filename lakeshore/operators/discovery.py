"""Columns that change images carry beyond the declared ones, found and typed from the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.functions import json as J

# Undeclared members of an image: exact name -> the value's own type and its JSON text.
MEMBERS = "_members"
MEMBERS_TYPE = "map<string,struct<type:string,json:string>>"


def value_type(v: Column) -> Column:
    """The narrowest column type that holds one variant value."""
    return (F.when(J.kind(v) == "BOOLEAN", "boolean").when(J.is_integer(v), "bigint")
            .when(J.is_number(v), "double").otherwise("string"))


def undeclared_members(image: Column, table: str) -> Column:
    """The non-null members of an image that have no declared column. Case matters."""
    members = F.try_variant_get(image, "$", "map<string,variant>")
    kept = F.map_filter(members, lambda name, v: (
        ~name.isin(*schemas.entity_columns(table)) & v.isNotNull() & (J.kind(v) != "VOID")))
    typed = F.transform_values(kept, lambda _, v: F.struct(
        value_type(v).alias("type"), F.to_json(v).alias("json")))
    return typed.cast(MEMBERS_TYPE).alias(MEMBERS)


def column_types(changes: DataFrame) -> DataFrame:
    """column_name and column_type of every undeclared member among change rows.

    Whole numbers widen to doubles beside other numbers; any other mix becomes text.
    """
    members = changes.select(F.explode(MEMBERS).alias("column_name", "member"))

    def only(*types: str) -> Column:
        return F.bool_and(F.col("member.type").isin(*types))

    return members.groupBy("column_name").agg(
        F.when(only("boolean"), "boolean").when(only("bigint"), "bigint")
        .when(only("bigint", "double"), "double").otherwise("string").alias("column_type"))


def stored_names(declared: list[str], found: list[str]) -> dict[str, str]:
    """Found column name -> its name in the stored table.

    Stored tables ignore case, so a name that differs from an earlier one in case only gets
    a number: `Plan` beside the declared `plan` is stored as `Plan_2`.
    """
    taken, names = {c.lower() for c in declared}, {}
    for name in sorted(found):
        stored, n = name or "unnamed", 1
        while stored.lower() in taken:
            n += 1
            stored = f"{name or 'unnamed'}_{n}"
        taken.add(stored.lower())
        names[name] = stored
    return names


def typed_member(name: str, column_type: str) -> Column:
    """An undeclared member as a value of its column's type."""
    json = F.element_at(MEMBERS, F.lit(name))["json"]
    return F.try_variant_get(F.try_parse_json(json), "$", column_type)
