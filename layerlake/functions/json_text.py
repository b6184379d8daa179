"""JSON values as text, with numbers exactly as written.

Spark's JSON readers re-serialise numbers (``1.50`` becomes ``1.5`` and
``1e-05`` becomes ``1.0E-5``). Bronze must keep the text as delivered. So before
an object is parsed, one regular expression turns its numbers and booleans into
strings with a mark in front. The parser then finds the members, in whatever order
and depth they come, and returns these strings untouched; the mark also tells a
number from a text of digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_NUMBER_RE = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
JSON_INTEGER_RE = r"^-?(0|[1-9][0-9]*)$"

#: Control characters, which JSON text never holds unescaped: before a number or boolean, and
#: before a text that begins like an object or array.
LITERAL_MARK, TEXT_MARK = "\x01", "\x02"
_REST = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING = '"' + _REST
_LITERAL = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false)(?![0-9A-Za-z.+\-])"
# Number arrays called "coordinates" are passed over: they are long, and their spelling does not matter.
_COORDINATES = r'"coordinates"\s*+:\s*+\[[\[\]0-9eE.,+\-\s]*+'
# Each match begins where the last one ended, so what stands inside a string is never taken for a literal.
LITERAL_RE = rf'(?s)\G((?:{_COORDINATES}|[^"\-0-9tf]++|{_STRING})*+){_LITERAL}'
NESTED_LOOK_RE = rf'(?s)\G((?:[^"]++|(?!"[\[{{]){_STRING}|{_STRING}(?=\s*+:))*+)"([\[{{]{_REST})'


def marked(json: Column) -> Column:
    """JSON text with every number and boolean as a marked string, to be parsed and read by ``as_written``."""
    texts = F.when(
        json.rlike(r'"[\[{]'), F.regexp_replace(json, F.lit(NESTED_LOOK_RE), F.lit(r'$1"\\u0002$2'))
    ).otherwise(json)
    return F.regexp_replace(texts, F.lit(LITERAL_RE), F.lit(r'$1"\\u0001$2"'))


def as_written(value: Column) -> Column:
    """The text of a marked value: strings unquoted, numbers as written, objects and arrays as JSON text."""
    nested = F.regexp_replace(value, r'"\\u0001([^"]*)"', "$1")
    return (
        F.when(value.startswith(LITERAL_MARK) | value.startswith(TEXT_MARK), F.substring(value, 2, 2**31 - 1))
        .when(value.startswith("{") | value.startswith("["), F.regexp_replace(nested, r'"\\u0002', '"'))
        .otherwise(value)
    )


def kind_of(value: Column) -> Column:
    """JSON kind of a marked value: string, number, boolean, null, object or array."""
    return (
        F.when(value.isNull(), "null")
        .when(value.rlike(f"^{LITERAL_MARK}[tf]"), "boolean")
        .when(value.startswith(LITERAL_MARK), "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("string")
    )


def last_of_each(members: Column) -> Column:
    """An object's members with repeated names once; the last value counts."""
    names = F.array_distinct(F.map_keys(members))
    last = F.transform(names, lambda n: F.element_at(F.filter(F.map_entries(members), lambda e: e["key"] == n), -1)["value"])
    return F.when(F.size(names) < F.size(members), F.map_from_arrays(names, last)).otherwise(members)


def members_as_text(members: Column) -> Column:
    """map<string,string> of marked members: name to text as written; a null value keeps its name."""
    return F.transform_values(members, lambda _, v: as_written(v))


def typed_members(members: Column) -> Column:
    """array<struct<name, text, kind>> of marked members: each one's text as written and JSON kind."""
    return F.transform(
        F.map_entries(members),
        lambda e: F.struct(
            e["key"].alias("name"), as_written(e["value"]).alias("text"), kind_of(e["value"]).alias("kind")
        ),
    )


def canonical_value(text: Column, kind: Column) -> Column:
    """A comparable form of a JSON value: kind plus value, numbers by value not spelling, keys in order."""
    is_int = text.rlike(JSON_INTEGER_RE)
    d = text.try_cast("double")
    num = (
        F.when(is_int, text.try_cast("decimal(38,0)").cast("string"))
        .when((d == F.floor(d)) & (F.abs(d) < F.lit(1e15)), d.cast("decimal(38,0)").cast("string"))
        .otherwise(d.cast("string"))
    )
    nested = F.to_json(F.try_parse_json(F.when(kind.isin("object", "array"), text)))
    return F.concat(kind, F.lit(":"), F.when(kind == "number", num).otherwise(F.coalesce(nested, text, F.lit(""))))
