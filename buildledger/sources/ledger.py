"""The gateway ledger table: scan, JSON-document import and append-only commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from buildledger.functions.requests import json_kind, parse_body
from buildledger.sources.append_log import append, read_appended
from buildledger.sources.key_index import BUCKETS, index_by_key, rows_of_keys
from buildledger.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA, list_files, path_exists, read_start

LEDGER_DOCUMENT_SCHEMA = (
    "publications MAP<STRING, STRUCT<publication_id: STRING, request_token: STRING, status: STRING, "
    "descriptor: STRING>>, tokenIndex MAP<STRING, STRING>")

INDENTED_START = '{\n  "publications": {'
ENTRY_START = '\n    "'
# What follows an entry: a comma, or the end of its section, perhaps with the start of the next or the end of the document.
ENTRY_END = r'(?:,|\n  \},\n  "tokenIndex": \{(?:\}\n\})?|\n  \}\n\})\z'


class LedgerConflict(RuntimeError):
    """An append would repeat a request token or a publication id."""


def ledger_scan(spark: SparkSession, path: str) -> DataFrame:
    """The ledger table; a missing table is an empty ledger."""
    return read_appended(spark, path, LEDGER_SCHEMA)


def index_ledger(spark: SparkSession, path: str, buckets: int = BUCKETS) -> None:
    """Store the ledger by token as well, so that ``ledger_of_tokens`` and admission don't shuffle it."""
    index_by_key(spark, path, LEDGER_SCHEMA, "request_token", buckets)


def ledger_of_tokens(requests: DataFrame, path: str) -> DataFrame:
    """The ledger rows whose ``request_token`` is among those of ``requests``."""
    return rows_of_keys(requests, path, LEDGER_SCHEMA, "request_token")


def ledger_import(spark: SparkSession, document_path: str) -> DataFrame:
    """Ledger rows from a ledger kept as one JSON document.

    The document maps publication ids to publications and tokens to ids; one row per publication is returned and the
    token index is not needed to rebuild the rows.  A missing document gives no rows; invalid JSON fails the job.

    A document indented by two spaces, as gateways write it, is read in parallel, entry by entry.  It may also lie in
    a folder, as files that make up the document in the order of their names.  Any other layout is parsed as a whole by one task.
    """
    if not path_exists(spark, document_path):
        return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in LEDGER_COLUMNS))
    files = list_files(spark, document_path)
    if files and read_start(spark, files[0][0], len(INDENTED_START) + 1) == INDENTED_START + "\n":
        return _import_entries(spark, document_path)
    doc = (spark.read.schema(LEDGER_DOCUMENT_SCHEMA).option("multiLine", True)
           .option("mode", "FAILFAST").json(document_path))
    return doc.select(F.inline(F.map_values("publications"))).select(*LEDGER_COLUMNS)


def _import_entries(spark: SparkSession, document_path: str) -> DataFrame:
    """Publications of an indented document, cut where an entry begins: a new line, four spaces and a quote.

    Text in JSON can't hold a line break, and deeper fields are indented further, so nothing else looks like that.
    """
    entries = spark.read.option("lineSep", ENTRY_START).text(document_path).filter("value != ''")
    text = F.regexp_replace("value", r'^    "|\n\z', "")  # left at the edges of files
    rest = F.regexp_extract("text", ENTRY_END, 0)
    parts = entries.select(text.alias("text")).select(
        "text", rest.alias("rest"), (F.col("text") == INDENTED_START).alias("is_start"))
    ends = parts.agg(F.count_if("is_start").alias("starts"), F.count_if(F.col("rest").endswith("\n}")).alias("ends"),
                     F.count_if(~F.col("is_start") & (F.col("rest") == "")).alias("open")).first()
    if tuple(ends) != (1, 1, 0):
        raise ValueError(f"the ledger document {document_path} is incomplete or not valid JSON")
    entry = parse_body(F.concat(F.lit('{"'), F.expr("left(text, length(text) - length(rest))"), F.lit("}")))
    checked = F.coalesce(entry, F.raise_error(F.concat(F.lit("not valid JSON in the ledger document: "), F.substring("text", 1, 200))))
    value = F.element_at(F.map_values(F.col("entry").cast("map<string, variant>")), 1)
    publications = (parts.filter(~F.col("is_start")).select(checked.alias("entry")).select(value.alias("value"))
                    .filter(json_kind(F.col("value")) == "object"))
    return publications.select(*(F.try_variant_get("value", f"$.{c}", "string").alias(c) for c in LEDGER_COLUMNS))


def ledger_commit(accepted: DataFrame, ledger_path: str, batch_id: int, check_stored: bool = True) -> DataFrame:
    """Append accepted publications to the ledger in one write, tagged with ``batch_id``.

    ``accepted`` holds publication_id, request_token and descriptor.  Before writing, the
    new rows are checked against each other and against the stored ledger, with what others
    append at the same time: a token or id that would repeat fails the job and nothing is written.  Returns the appended rows
    (publication_id, request_token, status, descriptor), materialised before the append so
    that they do not change when the ledger they were computed from grows.  A caller that
    already guarantees new tokens (the stateful stream, whose state holds every stored
    token) may skip the check against the stored rows with ``check_stored=False``.
    """
    rows = (accepted.select("publication_id", "request_token", F.lit("PUBLISHED").alias("status"),
                            "descriptor", F.lit(batch_id).cast("bigint").alias("batch_id"),
                            F.current_timestamp().alias("committed_at"))
            .checkpoint(eager=True))
    unique = ["request_token", "publication_id"]
    if not all(rows.groupBy(c).count().filter("count > 1").isEmpty() for c in unique):
        raise LedgerConflict("ledger append would repeat a request token or publication id")

    def admit(rows: DataFrame, stored: DataFrame) -> DataFrame:
        if check_stored and not all(stored.join(rows.select(c), c, "left_semi").isEmpty() for c in unique):
            raise LedgerConflict("ledger append would repeat a stored request token or publication id")
        return rows

    append(rows, ledger_path, LEDGER_SCHEMA, admit)
    return rows.select(*LEDGER_COLUMNS)
