"""Request-body expressions: parse raw JSON once into a Variant and read typed fields.

Parsing stays in the JVM (``try_parse_json``).  Repeated keys keep their last value, which
requires ``spark.sql.variant.allowDuplicateKeys`` (see ``buildledger.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MALFORMED_BODY = "MALFORMED_BODY"
MISSING_REQUEST_TOKEN = "MISSING_REQUEST_TOKEN"
MISSING_SIGNATURE = "MISSING_SIGNATURE"
MISSING_DESCRIPTOR = "MISSING_DESCRIPTOR"
VALIDATION_ERRORS = [MALFORMED_BODY, MISSING_REQUEST_TOKEN, MISSING_SIGNATURE, MISSING_DESCRIPTOR]


def parse_body(body: Column) -> Column:
    """Text that is exactly one JSON value to VARIANT; NULL for any other text.

    The parser stops after the first value and ignores what follows.  Text with something
    behind its value doesn't parse both as an array's only item and as an object's only field.
    """
    alone = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(body))


# Leading type word of a Variant schema and the JSON type it means.
_KIND_WORDS = [("OBJECT", "object"), ("ARRAY", "array"), ("STRING", "string"), ("BOOLEAN", "boolean"),
               ("VOID", "null")]


def json_kind(value: Column) -> Column:
    """JSON type name of a VARIANT: object, array, string, number, boolean or null.

    The Variant's schema is computed once and its leading type word looked up; every other
    type word (BIGINT, DECIMAL, DOUBLE, ...) is a number.
    """
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_WORDS for x in pair])
    head = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(value.isNotNull(), F.coalesce(F.try_element_at(kinds, head), F.lit("number")))


def field(value: Column, name: str) -> Column:
    """A top-level field as VARIANT; SQL NULL when absent, variant null for JSON null."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def string_value(value: Column) -> Column:
    """The unescaped text of a VARIANT that is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def integral_number(value: Column) -> Column:
    """BIGINT of a VARIANT number with no fractional part, else NULL."""
    as_double = F.try_variant_get(value, "$", "double")
    return F.when((json_kind(value) == "number") & (as_double == F.rint(as_double)),
                  F.try_variant_get(value, "$", "decimal(38,0)").try_cast("bigint"))


def validation_error(body_value: Column, token: Column, signature: Column,
                     descriptor: Column) -> Column:
    """First failing check, in the gateway's order; NULL for a valid request."""
    return (F.when(body_value.isNull() | (json_kind(body_value) != "object"), F.lit(MALFORMED_BODY))
            .when(token.isNull() | (token == ""), F.lit(MISSING_REQUEST_TOKEN))
            .when(signature.isNull() | (signature == ""), F.lit(MISSING_SIGNATURE))
            .when(descriptor.isNull() | F.is_variant_null(descriptor), F.lit(MISSING_DESCRIPTOR)))
