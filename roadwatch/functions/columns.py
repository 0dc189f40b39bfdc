"""Column expressions shared by the operators: times, strict number parsing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# A decimal number of epoch seconds, optionally signed, with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?$|^[+-]?\.[0-9]+$"
# An integer, leading zeros and a sign allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def to_micros(value) -> int:
    """Epoch microseconds of a datetime (naive means UTC), an ISO string or a number."""
    if isinstance(value, bool):
        raise TypeError("as_of must be a time, not a bool")
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return round(value * MICROS)
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * MICROS + delta.microseconds
    raise TypeError(f"cannot read a time from {value!r}")


def micros(col) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(_c(col))


def ts_micros(us) -> Column:
    """Timestamp from epoch microseconds (a column or an int)."""
    return F.timestamp_micros(us if isinstance(us, Column) else F.lit(int(us)))


def seconds_to_micros(seconds: float) -> int:
    return round(seconds * MICROS)


def parse_epoch_seconds(text) -> Column:
    """Timestamp from decimal epoch-seconds text, exact to the microsecond; NULL if the
    text is not a plain decimal number (no surrounding blanks)."""
    t = _c(text)
    dec = F.when(t.rlike(DECIMAL_PATTERN), t).try_cast("decimal(24,6)")
    return F.timestamp_micros((dec * F.lit(MICROS)).try_cast("bigint"))


def parse_int(text, dtype: str = "int") -> Column:
    """Integer from text after trimming surrounding white space; NULL if it is not an
    integer or does not fit ``dtype``."""
    t = F.btrim(_c(text), F.lit(" \t\r\n"))
    return F.when(t.rlike(INTEGER_PATTERN), t).try_cast(dtype)


def epoch_seconds_text(ts) -> Column:
    """Epoch seconds of a timestamp as text: integer seconds, then '.' and the
    microseconds with trailing zeros removed when they are not zero."""
    us = micros(ts)
    sign = F.when(us < 0, F.lit("-")).otherwise(F.lit(""))
    frac = F.abs(us) % F.lit(MICROS)
    whole = ((F.abs(us) - frac) / F.lit(MICROS)).cast("bigint").cast("string")
    digits = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.when(frac == 0, F.concat(sign, whole)).otherwise(F.concat(sign, whole, F.lit("."), digits))


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col
