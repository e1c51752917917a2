"""Descriptor text and publication ids, built from columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Control characters that Jackson writes as \u00XX with upper-case hex; RFC 8785 (and
# JSON.stringify) use lower-case hex.  The short forms \b \t \n \f \r are already right.
_UPPER_HEX_CONTROLS = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]


def _lower_hex_escapes(json_text: Column) -> Column:
    """Lower-case the hex of \\u escapes that are real escapes (an even run of backslashes
    before them), leaving escaped backslashes followed by literal text alone."""
    out = json_text
    for code in _UPPER_HEX_CONTROLS:
        out = F.regexp_replace(out, r"(?<!\\)((?:\\\\)*)\\u" + code, "$1\\\\u" + code.lower())
    return out


def release_descriptor(bundle_id: Column, artifact_count: Column, total_bytes: Column) -> Column:
    """The exact canonical descriptor text that gets signed.

    ``{"artifact_count":N,"bundle_id":S,"total_bytes":T}``: keys in sorted order, no spaces,
    exact integer digits, a NULL total written as 0, and the bundle id escaped per RFC 8785.
    """
    doc = F.struct(artifact_count.cast("bigint").alias("artifact_count"),
                   bundle_id.alias("bundle_id"),
                   F.coalesce(total_bytes.cast("bigint"), F.lit(0).cast("bigint")).alias("total_bytes"))
    return _lower_hex_escapes(F.to_json(doc))


def request_token_for(bundle_id: Column) -> Column:
    """The publisher's idempotency token for a bundle: 'token-' followed by the id."""
    return F.concat(F.lit("token-"), bundle_id)


def publication_id(salt: str, token: Column) -> Column:
    """Deterministic receipt id: 'pub_' and 24 hex digits of SHA-256(salt ':' token).

    A retried task mints the same id, so a re-run can be checked and healed.
    """
    digest = F.sha2(F.encode(F.concat(F.lit(salt), F.lit(":"), token), "UTF-8"), 256)
    return F.concat(F.lit("pub_"), F.substring(digest, 1, 24))
