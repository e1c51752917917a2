"""Corpus preparation: drop documents that fail the quality rules, then low grades and near-duplicates, and pack the rest.

Every stage takes ``(spark, docs, tables_dir)`` and works on what the stage before it kept.  All but the last return
the columns of ``docs``.  An empty table gives an empty result in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildledger.llm import jobs
from buildledger.llm.grade_classifier import fit_grades, keep_high_grades
from buildledger.llm.quality_rules import fit_quality_rules, keep_good_documents
from buildledger.llm.simhash import drop_near_duplicates
from buildledger.session import scratch_dir
from buildledger.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are short, repeat themselves or look unlike good ones; a missing text counts as short.

    Repeated rows are judged alike.  Without ratings of both kinds only the base rules apply.
    """
    return keep_good_documents(docs, fit_quality_rules(docs, jobs.good_ratings(spark, tables_dir)))


def apply_grades(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are unlikely to be of the highest grade; a missing text is graded like an empty one.

    Repeated rows are graded alike.  Without ratings all documents stay.
    """
    return keep_high_grades(docs, fit_grades(docs, jobs.grade_ratings(spark, tables_dir), jobs.TOP_GRADE))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, so of repeated rows one; missing and empty texts are one group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Returns the place of every piece of every document; a missing text is packed as an end token, repeated rows each."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_grades),
    ("near-duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written as Parquet for the next."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
