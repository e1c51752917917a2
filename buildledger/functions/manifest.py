"""Column expressions over manifest text: the lenient size cast and recorded-at instants."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MANIFEST_COLUMNS = ["entry_id", "bundle_id", "component_id", "version", "size_bytes",
                    "record_type", "supersedes_id", "recorded_at"]

BUILD = "BUILD"
WITHDRAWAL = "WITHDRAWAL"

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# 'YYYY-MM-DDTHH:MM:SS' (or a space for 'T'), then 'Z', an offset like '+00:00', or nothing.
_INSTANT_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def size_to_bigint(text: Column) -> Column:
    """Size text to BIGINT: trim spaces, accept decimal numbers, round halves away from zero.

    Hexadecimal, underscores, 'n/a', empty text and values outside BIGINT become NULL.
    The cast goes through DECIMAL(38,0), whose rounding is HALF_UP, so '1234.5' is 1235 and
    '5e3' is 5000; the outer try_cast turns a BIGINT overflow into NULL.
    """
    trimmed = F.btrim(text, F.lit(" "))
    return F.when(trimmed.rlike(_DECIMAL_TEXT),
                  trimmed.try_cast("decimal(38,0)").try_cast("bigint"))


def recorded_instant(text: Column) -> Column:
    """Read recorded-at text as an absolute instant; unreadable text gives NULL.

    The zone is always made explicit before parsing, so the result does not depend on the
    session time zone.
    """
    day = F.regexp_extract(text, _INSTANT_TEXT, 1)
    clock = F.regexp_extract(text, _INSTANT_TEXT, 2)
    zone = F.regexp_extract(text, _INSTANT_TEXT, 3)
    zone = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    return F.when(text.rlike(_INSTANT_TEXT),
                  F.try_to_timestamp(F.concat(day, F.lit("T"), clock, zone),
                                     F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
