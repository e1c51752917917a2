"""Signing-key metadata."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F

from buildledger.sources.tables import KEY_COLUMNS


class SigningKeyError(RuntimeError):
    """No usable current key, or more than one."""


@dataclass(frozen=True)
class SigningKey:
    """The key that signs, as one object: its id with the PEM texts that belong to it.

    The texts travel with the tasks, so executors need no key files.
    """

    key_id: str
    certificate: str
    private_key: str = field(repr=False)

    @classmethod
    def from_files(cls, key_id: str, certificate_path: str, private_key_path: str) -> SigningKey:
        return cls(key_id, read_pem(certificate_path), read_pem(private_key_path))


def read_pem(path: str) -> str:
    with open(path, encoding="ascii") as fh:
        return fh.read()


def current_key_rows(keys: DataFrame) -> DataFrame:
    """Rows with status exactly 'current' and non-empty key id and algorithm."""
    return keys.select(*KEY_COLUMNS).filter(
        (F.col("status") == "current") & F.col("key_id").isNotNull() & (F.col("key_id") != "")
        & F.col("algorithm").isNotNull() & (F.col("algorithm") != ""))


def current_signing_key(keys: DataFrame) -> DataFrame:
    """The single usable current key row; raises ``SigningKeyError`` for none or several."""
    rows = current_key_rows(keys)
    found = rows.count()  # a handful of metadata rows
    if found != 1:
        raise SigningKeyError(f"expected exactly one usable current signing key, found {found}")
    return rows


def current_certificate(keys: DataFrame, certificates: DataFrame) -> str:
    """PEM text of the current key's certificate, from a table of ``key_id`` and ``certificate``."""
    found = certificates.filter(F.col("key_id") == current_key_id(keys)).select("certificate").first()
    if found is None:
        raise SigningKeyError("the current signing key has no certificate")
    return found["certificate"]


def current_key_id(keys: DataFrame) -> str:
    """The current key's id (the one row this package collects to the driver)."""
    return current_signing_key(keys).first()["key_id"]
