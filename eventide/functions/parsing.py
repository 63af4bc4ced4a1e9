"""Parsing of raw text lines into typed rows, as Column expressions.

All rules are evaluated per line by built-in functions, so parsing never
depends on how lines are batched or partitioned, and it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits: the only accepted form of a time field.
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Blanks removed around a temperature field: spaces, tabs and carriage returns.
FIELD_BLANKS = r"\A[ \t\r]+|[ \t\r]+\z"


def _field(parts: Column, index: int) -> Column:
    return F.get(parts, index)


def parse_signed_long(text: Column) -> Column:
    """The value of an optional sign and digits, NULL for anything else or overflow."""
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("bigint"))


def event_line_columns(value: Column, unit: int = 1000) -> dict[str, Column]:
    """Columns of a ``key time`` line split at single spaces.

    A line is accepted when field 1 is non-empty and field 2 is a signed
    integer within 64-bit range (times ``unit`` must also fit); further
    fields are ignored. Returns ``key``, ``ts_ms`` and ``reject_reason``
    (NULL for accepted lines).
    """
    parts = F.split(value, " ", -1)
    key = _field(parts, 0)
    time_text = _field(parts, 1)
    seconds = parse_signed_long(time_text)
    ts = F.try_multiply(seconds, F.lit(unit).cast("bigint")) if unit != 1 else seconds
    reason = (
        F.when(value == "", F.lit("empty line"))
        .when(F.size(parts) < 2, F.lit("one field"))
        .when(key == "", F.lit("empty key"))
        .when(time_text == "", F.lit("empty time"))
        .when(seconds.isNull(), F.lit("time is not an integer"))
        .when(ts.isNull(), F.lit("time out of range"))
    )
    return {"key": key, "ts_ms": ts, "reject_reason": reason}


def reading_line_columns(value: Column) -> dict[str, Column]:
    """Columns of an ``id,timestamp,temperature`` line split at every comma.

    Accepted when there are at least three fields, the id is non-empty (kept
    exactly as written), the time is a signed integer within 64-bit range and
    the temperature, stripped of surrounding blanks, is a finite plain decimal.
    Returns ``sensor_id``, ``ts_ms``, ``temperature`` and ``reject_reason``.
    """
    parts = F.split(value, ",", -1)
    sensor = _field(parts, 0)
    time_text = _field(parts, 1)
    temp_text = F.regexp_replace(_field(parts, 2), FIELD_BLANKS, "")
    ts = parse_signed_long(time_text)
    temp = F.when(temp_text.rlike(PLAIN_DECIMAL), temp_text.try_cast("double"))
    finite = temp.isNotNull() & ~F.isnan(temp) & (F.abs(temp) != F.lit(float("inf")))
    reason = (
        F.when(F.size(parts) < 3, F.lit("fewer than three fields"))
        .when(sensor == "", F.lit("empty sensor id"))
        .when(ts.isNull(), F.lit("time is not an integer"))
        .when(~temp_text.rlike(PLAIN_DECIMAL), F.lit("temperature is not a decimal"))
        .when(~finite, F.lit("temperature is not finite"))
    )
    return {"sensor_id": sensor, "ts_ms": ts, "temperature": temp, "reject_reason": reason}


def valid_reading(sensor: str = "sensor_id", ts: str = "ts_ms",
                  temperature: str = "temperature") -> Column:
    """A typed reading is valid with a key, a time and a real temperature."""
    t = F.col(temperature)
    return F.col(sensor).isNotNull() & F.col(ts).isNotNull() & t.isNotNull() & ~F.isnan(t)


def reading_reject_reason(sensor: str = "sensor_id", ts: str = "ts_ms",
                          temperature: str = "temperature") -> Column:
    t = F.col(temperature)
    return (
        F.when(F.col(sensor).isNull(), F.lit("no sensor id"))
        .when(F.col(ts).isNull(), F.lit("no event time"))
        .when(t.isNull(), F.lit("no temperature"))
        .when(F.isnan(t), F.lit("temperature is NaN"))
    )


# The whitespace characters that separate tokens: space, tab, newline,
# vertical tab, form feed and carriage return.
TOKEN_SEPARATOR = r"[ \t\n\x0B\f\r]"


def tokens(value: Column) -> Column:
    """Split a line at every single whitespace character.

    Leading and interior empty tokens are kept, trailing ones dropped: an
    empty line gives one empty token, a non-empty all-whitespace line none.
    """
    stripped = F.regexp_replace(value, TOKEN_SEPARATOR + r"+\z", "")
    return (F.when(value == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, TOKEN_SEPARATOR, -1)))
