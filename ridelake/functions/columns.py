"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where the optimizer can use them.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.schemas import TRIP_SCHEMA

# Statuses counted by the completion metrics, compared after trimming blanks
# and ignoring case.  Other spellings (cancelled, no_show, ...) are not these.
COMPLETED = "completed"
CANCELED = "canceled"


# Options under which only JSON by the standard can be read.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Event times in payloads: RFC 3339, with up to nine digits of a second.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][.SSSSSS][.SSS]XXX"


# Field name that no payload can hold by plan or accident.
_MARKER = secrets.token_hex(8)


def is_json_value(text: str | Column) -> Column:
    """True when a text is exactly one JSON value, with nothing before or after it.

    Spark's parser stops after the first value.  As the only element of an array and of an
    object, a text with anything behind its value, brackets included, breaks one of the two.
    """
    c = col_of(text)
    element = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"w":'), c, F.lit("}")), "map<string,string>", STRICT_JSON)
    return F.coalesce(F.is_valid_utf8(c) & (F.size(element) == 1) & (F.size(field) == 1), F.lit(False))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_payload(text: str | Column) -> Column:
    """A payload read as the first element of an array, with a marker as the second.

    ``trip_of`` takes the trip from it.  The two are apart so that the payload is parsed in a
    projection of its own, once, however often the result is read.
    """
    marked = F.concat(F.lit("["), col_of(text), F.lit(f',{{"{_MARKER}":1}}]'))
    element = T.StructType([*TRIP_SCHEMA.fields, T.StructField(_MARKER, T.IntegerType())])
    return F.from_json(marked, T.ArrayType(element), {**STRICT_JSON, "timestampFormat": TS_FORMAT})


def trip_of(parsed: str | Column, text: str | Column) -> Column:
    """The trip in a parsed payload, or null if the payload is not exactly one JSON object.

    Anything behind the object, brackets included, moves the marker or leaves it out.
    """
    p, t = col_of(parsed), col_of(text)
    whole = (F.size(p) == 2) & (F.get(p, F.lit(1)).getField(_MARKER) == 1)
    return F.when(F.is_valid_utf8(t) & whole & F.ltrim(t).startswith("{"), F.get(p, F.lit(0)))


def trip_field(trip: str | Column, text: str | Column, name: str) -> Column:
    """One field of a trip.  Numbers may also be sent as the texts NaN and Infinity."""
    t, value = col_of(text), col_of(trip).getField(name)
    if TRIP_SCHEMA[name].dataType != T.DoubleType():
        return value
    # The second look into the payload is for the few that hold such a text at all.
    named = F.when(
        col_of(trip).isNotNull() & (t.contains('NaN"') | t.contains('Infinity"') | t.contains('INF"')),
        F.get_json_object(t, f"$.{name}"),
    )
    return F.coalesce(value, F.when(named.rlike("^(NaN|[+-]?INF|[+-]?Infinity)$"), named.cast("double")))


def event_date(ts: str | Column = "ts") -> Column:
    """UTC calendar date of an event time (the session zone is UTC)."""
    return F.to_date(col_of(ts))


def hour_of(ts: str | Column = "ts") -> Column:
    return F.date_trunc("hour", col_of(ts))


def minute_of(ts: str | Column = "ts") -> Column:
    return F.date_trunc("minute", col_of(ts))


def status_is(status: str | Column, value: str) -> Column:
    """True when the status equals ``value`` after trimming and lower-casing."""
    return F.coalesce(F.lower(F.trim(col_of(status))) == F.lit(value), F.lit(False))


def is_finite(x: str | Column) -> Column:
    """Non-null, not NaN and not infinite."""
    c = col_of(x)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def trunc_to_long(x: str | Column) -> Column:
    """Truncate a double toward zero to a whole number (900.9 -> 900, -5.5 -> -5)."""
    c = col_of(x)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("bigint")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def clock_seconds(text: str | Column) -> Column:
    """Seconds from the service day's start of an H:MM:SS or HH:MM:SS text.

    Hours may exceed 23 (25:10:00 is valid); any other text gives null.
    """
    c = col_of(text)
    pattern = r"^(\d{1,2}):(\d{2}):(\d{2})$"
    parsed = (
        F.regexp_extract(c, pattern, 1).cast("int") * 3600
        + F.regexp_extract(c, pattern, 2).cast("int") * 60
        + F.regexp_extract(c, pattern, 3).cast("int")
    )
    return F.when(c.rlike(pattern), parsed)
