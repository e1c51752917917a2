"""RFC 8785 canonical JSON text, as JSON.stringify writes it after sorting keys.

A Variant keeps the fields of objects sorted, so Spark's ``to_json`` writes most values
canonically by itself.  It writes upper-case ``\\u`` hex and prints doubles in Java style
(``1.0E21``), however, so values with escapes, other letters than ASCII or any numbers but short
integers are canonicalised by a small helper inside Arrow-batched pandas UDFs.  The helper sees
one value at a time; Spark partitions and shuffles the work.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

_ESCAPES = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f",
            "\r": "\\r"}
_NEEDS_ESCAPE = re.compile(r'["\\\x00-\x1f\ud800-\udfff]')


def _escape_char(match: re.Match) -> str:
    ch = match.group(0)
    return _ESCAPES.get(ch) or "\\u%04x" % ord(ch)


def js_string(text: str) -> str:
    """A JSON string literal with minimal escapes and lower-case hex."""
    return '"' + _NEEDS_ESCAPE.sub(_escape_char, text) + '"'


def js_number(value: float) -> str:
    """Number to text as ECMAScript's Number::toString (shortest round-trip digits)."""
    if math.isnan(value) or math.isinf(value):
        return "null"
    if value == 0:
        return "0"
    sign = "-" if value < 0 else ""
    _, digit_tuple, exponent = Decimal(repr(abs(value))).as_tuple()
    digits = "".join(str(d) for d in digit_tuple)
    stripped = digits.rstrip("0")
    exponent += len(digits) - len(stripped)
    digits = stripped.lstrip("0")  # value = int(digits) * 10**exponent
    k = len(digits)
    n = k + exponent  # value = 0.digits * 10**n
    if k <= n <= 21:
        out = digits + "0" * (n - k)
    elif 0 < n <= 21:
        out = digits[:n] + "." + digits[n:]
    elif -6 < n <= 0:
        out = "0." + "0" * (-n) + digits
    else:
        e = n - 1
        mantissa = digits if k == 1 else digits[0] + "." + digits[1:]
        out = mantissa + "e" + ("+" if e >= 0 else "-") + str(abs(e))
    return sign + out


def canonical(value) -> str:
    """Serialise a parsed JSON value canonically (keys sorted by UTF-16 code units), however deep."""
    out: list[str] = []
    todo: list[tuple[bool, object]] = [(False, value)]  # whether it is output text already
    while todo:
        done, item = todo.pop()
        if done:
            out.append(item)
        elif item is None:
            out.append("null")
        elif isinstance(item, bool):
            out.append("true" if item else "false")
        elif isinstance(item, str):
            out.append(js_string(item))
        elif isinstance(item, (int, float)):
            if math.isinf(item):
                raise ValueError("a number outside the range of doubles has no canonical form")
            out.append(js_number(float(item)))
        elif isinstance(item, list):
            parts = [part for v in item for part in ((True, ","), (False, v))][1:]
            todo += reversed([(True, "["), *parts, (True, "]")])
        elif isinstance(item, dict):
            keys = sorted(item, key=lambda k: k.encode("utf-16-be", "surrogatepass"))
            parts = [part for k in keys for part in ((True, ","), (True, js_string(k) + ":"), (False, item[k]))][1:]
            todo += reversed([(True, "{"), *parts, (True, "}")])
        else:
            raise TypeError(f"not a JSON value: {type(item).__name__}")
    return "".join(out)


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def parse(text: str):
    """Strict JSON parse: numbers as doubles (as JavaScript reads them), repeated keys keep
    the last value, and NaN / Infinity are rejected."""
    return json.loads(text, parse_int=float, parse_constant=_reject_constant)


def canonical_text(text: str | None) -> str | None:
    """Canonical form of JSON text, or None when it is not JSON."""
    if text is None:
        return None
    try:
        return canonical(parse(text))
    except (ValueError, RecursionError):  # JSON parsers take thousands of levels, but not any number
        return None


def _map_unique(series: pd.Series, fn) -> pd.Series:
    """Apply ``fn`` once per distinct non-null value of the batch."""
    lookup: dict = {}
    out = []
    for value in series:
        if value is None or (isinstance(value, float) and math.isnan(value)):
            out.append(None)
            continue
        if value not in lookup:
            lookup[value] = fn(value)
        out.append(lookup[value])
    return pd.Series(out, index=series.index, dtype=object)


@F.pandas_udf(T.StringType())
def _canonical_json_udf(texts: pd.Series) -> pd.Series:
    return _map_unique(texts, canonical_text)


@F.pandas_udf(T.BooleanType())
def _is_canonical_udf(texts: pd.Series) -> pd.Series:
    return _map_unique(texts, lambda t: canonical_text(t) == t)


def canonical_json(text: Column) -> Column:
    """Column of canonical JSON text for JSON text input; NULL for NULL or invalid JSON."""
    return _canonical_json_udf(text)


def canonical_variant_json(text: Column) -> Column:
    """Canonical form of the text that ``to_json`` writes for a VARIANT; only uncommon values go through Python."""
    outside_strings = F.regexp_replace(text, '"[^"]*"', "")
    common = ~text.rlike(r"[^ -~]|\\") & ~outside_strings.rlike(r"[0-9]{16}|[0-9][.eE]|-0")
    return F.when(common, text).otherwise(canonical_json(F.when(~common, text)))


def is_canonical_json(text: Column) -> Column:
    """True when the text is valid JSON equal to its own canonical form."""
    return _is_canonical_udf(text)
