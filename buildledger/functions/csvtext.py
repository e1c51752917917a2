"""Tokenising whole CSV texts held in a column (one uploaded file per row).

Rules: a leading byte-order mark is dropped; records end at LF or CRLF outside quotes (the
final line end adds no record, nor does an empty line); fields are comma-separated; a quoted
field may hold commas, line breaks and doubled quotes (one quote).  Characters after a closing quote, or quotes
inside an unquoted field, are kept as text.  The tokenizer is a small per-row helper run in
Arrow batches; binding fields to columns and every check happen in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

BOM = "\ufeff"

CSV_PARSE_TYPE = T.StructType([
    T.StructField("has_bom", T.BooleanType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
])


@lru_cache
def _field_pattern(delimiter: str) -> re.Pattern:
    """One field and what ends it: an optional quoted part, then plain text up to a delimiter or line end."""
    d = re.escape(delimiter)
    return re.compile(rf'(?:"((?:[^"]++|"")*+)"?)?((?:[^{d}\r\n]++|\r(?!\n))*+)({d}|\r?\n|\Z)')


def read_records(text: str, pos: int = 0, whole: bool = True, delimiter: str = ",") -> Iterator[tuple[list[str], int]]:
    """The records of ``text`` from ``pos`` on, each with the position behind it; an empty line is no record.

    If ``text`` is not the ``whole`` rest of its file, a record that reaches its end is left out, as it may go on.
    """
    match = _field_pattern(delimiter).match
    fields: list[str] = []
    more = pos < len(text)
    while more:
        found = match(text, pos)
        quoted, plain, end = found.groups()
        if not end and not whole:
            return
        pos = found.end()
        fields.append((quoted or "").replace('""', '"') + plain)
        if end != delimiter:
            if len(fields) > 1 or quoted is not None or plain:
                yield fields, pos
            fields = []
        more = pos < len(text) or end == delimiter


def tokenize(text: str) -> tuple[bool, list[list[str]]]:
    """(had a byte-order mark, records as lists of field texts)."""
    has_bom = text.startswith(BOM)
    return has_bom, [fields for fields, _ in read_records(text, len(BOM) if has_bom else 0)]


def parse_file(text: str | None) -> dict | None:
    if text is None:
        return None
    has_bom, records = tokenize(text)
    header = records[0] if records else []
    return {"has_bom": has_bom, "header": header, "records": records[1:]}


@F.pandas_udf(CSV_PARSE_TYPE)
def _parse_csv_udf(texts: pd.Series) -> pd.DataFrame:
    parsed = [parse_file(t) for t in texts]
    return pd.DataFrame({
        "has_bom": [p["has_bom"] if p else None for p in parsed],
        "header": [p["header"] if p else None for p in parsed],
        "records": [p["records"] if p else None for p in parsed],
    })


def parse_csv_text(text: Column) -> Column:
    """Struct of has_bom, header fields and data records for a whole CSV text."""
    return _parse_csv_udf(text)
