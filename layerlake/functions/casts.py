"""Silver casts from bronze text, one Column function per source field type.

All functions take a text Column and return a typed Column; NULL gives NULL.
Empty text gives NULL for numbers and dates and stays text for the others. With ``on_error="raise"`` a value that cannot be read
fails the query (independently of the session's ANSI setting); with
``on_error="null"`` it becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import GUID_WIDTH, TEXT_CAP

def ntz_epoch() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")

EASTERN = "America/New_York"

# Number and integer spellings accepted in text (after trimming spaces).
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with empty text as NULL."""
    t = F.trim(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def _guard(result: Column, source: Column, what: str, on_error: str) -> Column:
    if on_error == "null":
        return result
    if on_error != "raise":
        raise ValueError("on_error must be 'raise' or 'null'")
    return F.when(
        source.isNotNull() & result.isNull(),
        F.raise_error(F.concat(F.lit(f"value cannot be read as {what}: '"), source, F.lit("'"))),
    ).otherwise(result)


def number_text(c: Column) -> Column:
    """Trimmed text that spells a decimal number; anything else, such as ``5d`` or ``0x1p3``, is NULL."""
    t = F.trim(c)
    return F.when(t.rlike(NUMBER_RE), t)


def cast_text(c: Column, length: int | None) -> Column:
    """Text cut to ``length`` characters when the length is below the text cap."""
    if length is not None and length < TEXT_CAP:
        return F.substring(c, 1, int(length))
    return c


def cast_int(c: Column, on_error: str = "raise") -> Column:
    """Text -> double -> int, truncating toward zero ('3.9' -> 3, '-3.9' -> -3)."""
    t = blank_to_null(c)
    return _guard(number_text(t).try_cast("double").try_cast("int"), t, "int", on_error)


def cast_bigint(c: Column, exact: bool = False, on_error: str = "raise") -> Column:
    """Text -> double -> bigint; inexact above 2^53 unless ``exact``."""
    t = blank_to_null(c)
    via = number_text(t).try_cast("decimal(38,18)" if exact else "double")
    return _guard(via.try_cast("bigint"), t, "bigint", on_error)


def cast_oid(c: Column, on_error: str = "raise") -> Column:
    """Strict integer text -> int; '3.0' cannot be read."""
    t = blank_to_null(c)
    r = F.when(t.rlike(INTEGER_RE), t.try_cast("int"))
    return _guard(r, t, "an object id", on_error)


def cast_guid(c: Column) -> Column:
    """Space-padded or cut to exactly 36 characters."""
    return F.rpad(c, GUID_WIDTH, " ")


def epoch_ms_to_utc(c: Column, on_error: str = "raise") -> Column:
    """Epoch-millisecond text -> UTC wall clock (TIMESTAMP_NTZ), whole seconds toward zero."""
    t = blank_to_null(c)
    secs = (number_text(t).try_cast("double") / F.lit(1000.0)).try_cast("bigint")
    secs = _guard(secs, t, "epoch milliseconds", on_error)
    return F.timestamp_add("SECOND", secs, ntz_epoch())


def cast_epoch_ms(c: Column, tz: str = EASTERN, on_error: str = "raise") -> Column:
    """Epoch-millisecond text -> local wall-clock time in ``tz`` (TIMESTAMP_NTZ).

    Both steps stay in TIMESTAMP_NTZ, so the session time zone never changes the result.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_ms_to_utc(c, on_error))


def utc_offset_minutes(c: Column, tz: str = EASTERN, on_error: str = "raise") -> Column:
    """Offset of ``tz`` from UTC, in minutes, at the instant given in epoch milliseconds."""
    utc = epoch_ms_to_utc(c, on_error)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return (F.timestamp_diff("MINUTE", utc, local)).cast("int")


def _decimal(c: Column, precision: int, scale: int, on_error: str) -> Column:
    t = blank_to_null(c)
    r = F.when(t.rlike(NUMBER_RE), t.try_cast(f"decimal({precision},{scale})"))
    return _guard(r, t, f"decimal({precision},{scale})", on_error)


def cast_double(c: Column, on_error: str = "raise") -> Column:
    """Text -> decimal(38,8), ties away from zero; '1e-5' is accepted."""
    return _decimal(c, 38, 8, on_error)


def cast_single(c: Column, on_error: str = "raise") -> Column:
    """Text -> decimal(12,6); 1,000,000 and above cannot be held."""
    return _decimal(c, 12, 6, on_error)


def cast_blob(c: Column, width: int | None = 30) -> Column:
    """Text -> UTF-8 bytes, zero-padded or cut to ``width`` (all bytes when None)."""
    b = c.cast("binary")
    if width is None:
        return b
    return F.call_function("rpad", b, F.lit(int(width)), F.lit(bytearray(1)))


def round_measure(c: Column, places: int) -> Column:
    """Half-away-from-zero rounding of a measure (8 places for coordinates, 4 for sizes)."""
    return F.round(c, places)


def split_service_url(c: Column) -> Column:
    """URL -> struct(base_url, service_path).

    The base is the scheme and host (up to the first '/' after '://'); the path is
    the rest without its leading '/', NULL when there is none.
    """
    base = F.regexp_extract(c, r"^([^:/?#]+://[^/]*)", 1)
    path = F.regexp_extract(c, r"^[^:/?#]+://[^/]*/(.*)$", 1)
    return F.struct(
        F.when(base == "", F.lit(None)).otherwise(base).alias("base_url"),
        F.when(path == "", F.lit(None)).otherwise(path).alias("service_path"),
    )


def exact_integer(c: Column) -> Column:
    """Trimmed integer text -> decimal(38,0); anything else -> NULL."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_RE), t.try_cast("decimal(38,0)"))


def exact_bigint(c: Column) -> Column:
    """Trimmed integer text -> bigint when it fits; anything else -> NULL."""
    return exact_integer(c).try_cast("bigint")


CASTERS = {
    "SmallInteger": cast_int,
    "Integer": cast_int,
    "BigInteger": cast_bigint,
    "OID": cast_oid,
    "Double": cast_double,
    "Float": cast_single,
    "Single": cast_single,
}
