"""JSON text checks built on Spark's variant type.

`try_parse_json` returns NULL for text that is not one JSON value, and for objects that
repeat a key at any depth, so one expression both validates and parses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """Text -> variant; NULL unless the whole text is one JSON value without repeated keys.

    The variant parser stops after the first value and ignores what follows. The text is
    therefore parsed as the first of two array elements, the second being its own hash: any
    further value or closing bracket moves the hash away from its place or breaks the array.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = ((F.try_variant_get(pair, "$[1]", "bigint") == mark)
             & F.try_variant_get(pair, "$[2]", "variant").isNull())
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def is_valid_json(text: Column) -> Column:
    """True when the whole text (surrounding white space allowed) is one JSON value
    with no repeated key in any object."""
    return parse(text).isNotNull()


def kind(v: Column) -> Column:
    """Type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object. Reading it as a map touches only the top-level members,
    cheaper than naming the type of every nested value."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def member(v: Column, name: str) -> Column:
    """A member of a variant object as a variant; SQL NULL when absent (or not an object)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def member_text(v: Column, name: str) -> Column:
    """A member as text: strings as they are, other values as JSON text; NULL if absent or null."""
    return F.try_variant_get(v, f"$.{name}", "string")


def is_present(v: Column, name: str) -> Column:
    """True when an object has the member (even with a null value)."""
    return member(v, name).isNotNull()


def is_integer(v: Column) -> Column:
    """True for a whole-number variant value."""
    return kind(v).isin(*INTEGER_KINDS)


def is_number(v: Column) -> Column:
    """True for any numeric variant value."""
    k = kind(v)
    return k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def is_string(v: Column) -> Column:
    """True for a string variant value."""
    return kind(v) == "STRING"


def string_member(text: Column, name: str) -> Column:
    """The top-level `name` member of JSON text when the text is a valid JSON object whose
    member is a string; NULL otherwise."""
    m = member(parse(text), name)
    return F.when(kind(m) == "STRING", F.try_variant_get(m, "$", "string"))
