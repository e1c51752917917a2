"""Detached CMS signatures made and checked on the executors.

Each Arrow batch is handled by one Python worker that signs or verifies row by row through
OpenSSL (``operators.cms``).  The rows are first spread by number over at least as many tasks
as a shuffle has (a fixed-number repartition, which adaptive execution does not coalesce),
because the work is in the processor even when the rows are only a few bytes each.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from buildledger.operators.cms import MALFORMED_SIGNATURE, libcrypto
from buildledger.session import ensure_conf
from buildledger.sources.keys import SigningKey

VERDICT = "trusted BOOLEAN, reason STRING, detail STRING"


def verify_bytes(data: bytes, signature: str, certificate: str) -> tuple[bool, str | None, str | None]:
    """(trusted, reason, detail) of a PEM detached signature over exactly ``data``, with
    ``certificate`` (PEM text) as the only trust anchor.  Expiry and purpose are not checked."""
    return libcrypto().verify(data, signature, certificate)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` over ``partitions`` tasks, or as many as the session gives a shuffle or has slots."""
    spark = df.sparkSession
    return df.repartition(partitions or max(spark.sparkContext.defaultParallelism,
                                            int(spark.conf.get("spark.sql.shuffle.partitions"))))


def sign_with_keys(df: DataFrame, text_col: str, key_col: str, keys: dict[str, SigningKey],
                   out_col: str = "signature", partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: a signature over ``text_col``'s UTF-8 bytes by the key ``key_col`` names.

    Rows whose key is not in ``keys`` (or whose text is NULL) get NULL.
    """
    ensure_conf(df.sparkSession)

    @F.pandas_udf("string")
    def signatures(texts: pd.Series, key_ids: pd.Series) -> pd.Series:
        made: dict[tuple, str | None] = {}
        for text, key_id in zip(texts, key_ids):
            if (text, key_id) not in made:
                key = keys.get(key_id) if isinstance(key_id, str) else None
                made[text, key_id] = (libcrypto().sign(text.encode("utf-8"), key.certificate, key.private_key)
                                      if key is not None and isinstance(text, str) else None)
        return pd.Series([made[pair] for pair in zip(texts, key_ids)], index=texts.index, dtype=object)

    # Signatures hold the time at which they were made, so each must be made only once.
    return spread(df, partitions).withColumn(out_col, signatures.asNondeterministic()(text_col, key_col))


def sign_descriptors(df: DataFrame, key: SigningKey, partitions: int | None = None) -> DataFrame:
    """Add ``signature`` (over ``descriptor``'s exact UTF-8 bytes) and ``key_id``."""
    keyed = df.withColumn("key_id", F.lit(key.key_id))
    return sign_with_keys(keyed, "descriptor", "key_id", {key.key_id: key}, partitions=partitions)


def verify_signatures(df: DataFrame, certificate: str, content_col: str = "canonical",
                      signature_col: str = "signature", partitions: int | None = None) -> DataFrame:
    """Add to each row whether its signature verifies over its content bytes (``trusted``), the
    ``reason`` if it does not, and the verifier's message (``detail``).

    Each row is judged where it lies, and copies in one Arrow batch only once: that takes less than
    bringing equal texts together.  A row without content or signature is malformed.
    """
    ensure_conf(df.sparkSession)

    @F.pandas_udf(VERDICT)
    def verdicts(contents: pd.Series, signatures: pd.Series) -> pd.DataFrame:
        found: dict[tuple, tuple] = {}
        for content, signature in zip(contents, signatures):
            if (content, signature) not in found:
                complete = isinstance(content, str) and isinstance(signature, str)
                found[content, signature] = (verify_bytes(content.encode("utf-8"), signature, certificate) if complete
                                             else (False, MALFORMED_SIGNATURE, None))
        return pd.DataFrame([found[pair] for pair in zip(contents, signatures)], columns=["trusted", "reason", "detail"], dtype=object)

    # Not repeated for a filter on its result, which Spark would do for a function that it may call at will.
    judged = spread(df, partitions).withColumn("_verdict", verdicts.asNondeterministic()(content_col, signature_col))
    return judged.select(*df.columns, "_verdict.*")


def verify_up_to_trusted(requests: DataFrame, certificate: str, partitions: int | None = None) -> DataFrame:
    """``seq``, ``request_token`` and ``trusted`` of each token's requests, in order, up to its first trusted one.

    ``requests``: seq, request_token, canonical and signature.  What follows a token's first trusted request can't
    change which one that is, so it is left out unverified.  Requests of a token lie together, except that adaptive execution
    splits those of a very frequent one; then each part is verified up to its own first trusted request.
    """
    ensure_conf(requests.sparkSession)
    columns = requests.select("seq", "request_token", "canonical", "signature")

    def judge(batches):
        settled = None  # the token whose first trusted request was found
        for batch in batches:
            judged = []
            for seq, token, content, signature in zip(*(column.to_pylist() for column in batch.columns)):
                if token == settled:
                    continue
                complete = content is not None and signature is not None
                trusted = complete and verify_bytes(content.encode("utf-8"), signature, certificate)[0]
                settled = token if trusted else settled
                judged.append((seq, token, trusted))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in judged], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.bool_()))],
                names=["seq", "request_token", "trusted"])

    by_token = columns.hint("rebalance", *([partitions] if partitions else []), F.col("request_token"))
    return (by_token.sortWithinPartitions("request_token", F.col("seq").asc_nulls_last())
            .mapInArrow(judge, "seq BIGINT, request_token STRING, trusted BOOLEAN"))
