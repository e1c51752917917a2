"""The text operators applied to a folder of tables: ``job(spark, tables_dir)`` returns the whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildledger.llm.bpe import decode_documents, encode_documents
from buildledger.llm.grade_classifier import fit_grades, grade_documents
from buildledger.llm.hash_tree import prove_rows, row_digest
from buildledger.llm.license_scan import scan_licenses
from buildledger.llm.packing import place_pieces, token_pieces
from buildledger.llm.page_template import extract_main_text
from buildledger.llm.prefix_forest import nearest_neighbours
from buildledger.llm.quality_rules import STATISTICS, fit_quality_rules, judge_documents
from buildledger.llm.ranked_search import rank_documents
from buildledger.llm.sequence_files import read_documents, write_sequences
from buildledger.llm.simhash import near_duplicates
from buildledger.llm.url_trust import judge_pages
from buildledger.session import scratch_dir
from buildledger.sources.tables import table_path

# Path rules for web pages; the longest that fits decides.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
TOP_GRADE = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def good_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and whether the document was rated as of good quality."""
    return _table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))


def grade_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``grade``: 0 for toxic documents, 1 for others of low quality, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, TOP_GRADE)
    return _table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, its chance of the highest grade, and whether it is kept."""
    docs = _table(spark, tables_dir, "documents")
    return grade_documents(docs, fit_grades(docs, grade_ratings(spark, tables_dir), TOP_GRADE)).select("doc_id", "grading.*")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to allow and to block, by rule or by the trust that reaches their host."""
    return judge_pages(_table(spark, tables_dir, "pages"), URL_RULES)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule statistics and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    judged = judge_documents(docs, fit_quality_rules(docs, good_ratings(spark, tables_dir)))
    return judged.select("doc_id", *(f"rules.{name}" for name in [*STATISTICS, "base_failed", "kept", "score"]))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest id among its near-duplicates."""
    found = near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes in the packed sequences, with a checksum of its token ids."""
    pieces = token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return place_pieces(pieces)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in every document."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = decode_documents(encode_documents(_table(spark, tables_dir, "documents").select("doc_id", "text")))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as the Arrow sequence files hold it: its place, its length and a checksum of its ids."""
    folder = scratch_dir(spark, "token-files")
    write_sequences(_table(spark, tables_dir, "documents"), folder)
    return read_documents(spark, folder).select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                                                F.crc32("token_ids").alias("ids_crc32"))


def item_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item, to find where its text has leaked."""
    return rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every seventh id's ``n_chars`` is one too high."""
    docs = _table(spark, tables_dir, "documents")
    columns = [F.col(c) for c in ["doc_id", "source", "lang", "n_chars", "text"]]
    altered = [*columns[:3], F.col("n_chars").cast("decimal(20,0)") + 1, columns[4]]
    is_altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return prove_rows(docs.select("doc_id", F.col("lang").alias("group"), row_digest(*columns).alias("leaf"),
                                  F.when(is_altered, row_digest(*altered)).otherwise(row_digest(*columns)).alias("claim")))
