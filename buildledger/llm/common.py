"""What several text operators share: Arrow batch sizes and bounded samples of rated documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildledger.session import checkpoint_root, ensure_conf

# Texts differ in length by orders of magnitude, so batches sent to Python are bounded by bytes too.
TEXT_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def prepare(spark: SparkSession) -> None:
    """Session settings, package shipping and the shared checkpoint folder for the text operators."""
    ensure_conf(spark)
    checkpoint_root(spark)
    for key, value in TEXT_BATCHES.items():
        spark.conf.set(key, value)


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of their content, so the choice doesn't depend on row order."""
    return rows.orderBy(F.xxhash64(*rows.columns), *rows.columns).limit(limit)


def rated_documents(docs: DataFrame, ratings: DataFrame, limit: int) -> DataFrame:
    """The documents of at most ``limit`` ratings, with the ratings' columns, for fitting a model.

    ``ratings`` holds ``doc_id`` and one or more rating columns.  The sample has at most ``limit`` short
    rows, so it is broadcast and the texts aren't shuffled.
    """
    sample = bounded_sample(ratings.dropna(), limit)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
