"""Table access by name inside a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buildledger.functions.manifest import MANIFEST_COLUMNS

LEDGER_COLUMNS = ["publication_id", "request_token", "status", "descriptor"]
RECEIPT_COLUMNS = ["bundle_id", "request_token", "publication_id", "status", "key_id", "descriptor"]
KEY_COLUMNS = ["key_id", "algorithm", "certificate_ref", "status"]

RECEIPTS_SCHEMA = ("bundle_id STRING, request_token STRING, publication_id STRING, status STRING, "
                   "key_id STRING, descriptor STRING")
LEDGER_SCHEMA = ("publication_id STRING, request_token STRING, status STRING, descriptor STRING, "
                 "batch_id BIGINT, committed_at TIMESTAMP")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def file_system(spark: SparkSession, path: str):
    """The path as Hadoop's own object, and the file system that it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_marker(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Create a small marker file holding ``text``; fails if it exists unless ``replace``."""
    hpath, fs = file_system(spark, path)
    stream = fs.create(hpath, replace)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    hpath, fs = file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()


def read_start(spark: SparkSession, path: str, length: int) -> str:
    """The first ``length`` bytes of a file as text, or fewer if it is shorter."""
    hpath, fs = file_system(spark, path)
    stream = fs.open(hpath)
    try:
        size = min(length, fs.getFileStatus(hpath).getLen())
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream, size)).decode("utf-8", "replace")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    hpath, fs = file_system(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Location and size of a file, or of the files in a folder; hidden ones (``_`` or ``.`` first) are left out."""
    hpath, fs = file_system(spark, path)
    found = [(st.getPath().toString(), st.getPath().getName(), st.getLen()) for st in fs.listStatus(hpath) if st.isFile()]
    return sorted((uri, size) for uri, name, size in found if name[0] not in "._" or uri.endswith(path))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw manifest, its eight text columns selected by name."""
    return read_table(spark, tables_dir, "build_manifest").select(*MANIFEST_COLUMNS)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or an empty frame of ``schema`` when the table does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a missing path is the only expected failure
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
