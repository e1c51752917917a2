"""Folders of manifest CSV files as a Spark data source, each file read by its own header.

Spark's own CSV reader binds every file by one header and changes line ends inside quoted fields.  Here each
file's columns are found by name, so files may order them differently, and texts stay as they are.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from buildledger.functions.csvtext import BOM, read_records
from buildledger.functions.manifest import MANIFEST_COLUMNS
from buildledger.session import ensure_conf
from buildledger.sources.tables import list_files

BLOCK_BYTES = 8 << 20
BATCH_ROWS = 20_000


class ManifestFormatError(ValueError):
    """A record holds more or fewer fields than its file's header."""


@dataclass
class ManifestFiles(InputPartition):
    """The files that one task reads, one after another."""

    paths: list[str]


def _file_records(path: str, delimiter: str) -> Iterator[list[str]]:
    """The records of a file, header first, holding no more of it than a block and the record that spans blocks."""
    system, name = fs.FileSystem.from_uri(path)
    decoder = codecs.getincrementaldecoder("utf-8")()
    rest, pos, size, started = "", 0, BLOCK_BYTES, False
    with system.open_input_stream(name) as stream:
        while True:
            block = stream.read(size)
            rest, pos = rest[pos:] + decoder.decode(block, not block), 0
            if not started and rest:
                pos, started = len(BOM) if rest.startswith(BOM) else 0, True
            before = pos
            for fields, pos in read_records(rest, pos, not block, delimiter):
                yield fields
            if not block:
                return
            # A record longer than the block is read on in steps that double, so that it isn't parsed over and over.
            size = BLOCK_BYTES if pos > before else 2 * size


def _file_batches(path: str, delimiter: str) -> Iterator[pa.RecordBatch]:
    records = _file_records(path, delimiter)
    header = next(records, [])
    places = [header.index(c) if c in header else None for c in MANIFEST_COLUMNS]
    rows: list[list[str]] = []

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array([None if place is None else r[place] or None for r in rows], pa.string()) for place in places],
                               names=MANIFEST_COLUMNS)

    for number, fields in enumerate(records, 1):
        if len(fields) != len(header):
            raise ManifestFormatError(f"{path}: record {number} has {len(fields)} fields, the header {len(header)}")
        rows.append(fields)
        if len(rows) == BATCH_ROWS:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


class ManifestReader(DataSourceReader):
    def __init__(self, files: list[tuple[str, int]], delimiter: str, partition_bytes: int):
        self.files, self.delimiter, self.partition_bytes = files, delimiter, partition_bytes

    def partitions(self) -> list[ManifestFiles]:
        """A partition for each large file; small files share partitions of about ``partition_bytes``."""
        found, held = [ManifestFiles([])], 0
        for path, size in sorted(self.files, key=lambda file: (-file[1], file[0])):
            if held and held + size > self.partition_bytes:
                found.append(ManifestFiles([]))
                held = 0
            found[-1].paths.append(path)
            held += size
        return found

    def read(self, partition: ManifestFiles) -> Iterator[pa.RecordBatch]:
        for path in partition.paths:
            yield from _file_batches(path, self.delimiter)


class ManifestCsv(DataSource):
    """``spark.read.format("manifest_csv")``; ``manifest_scan`` lists the files for it."""

    @classmethod
    def name(cls) -> str:
        return "manifest_csv"

    def schema(self) -> str:
        return ", ".join(f"{c} STRING" for c in MANIFEST_COLUMNS)

    def reader(self, schema) -> ManifestReader:
        return ManifestReader([tuple(f) for f in json.loads(self.options["files"])], self.options["delimiter"], int(self.options["partition_bytes"]))


def manifest_scan(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """The rows of a manifest CSV file, or of all such files in a folder, as the eight text columns.

    Columns are bound by the names in each file's own header; a missing one is NULL and others are ignored.
    Empty fields are NULL and all else is kept as it is, line breaks in quotes included.  A record whose number
    of fields differs from its header's fails the job.  Executors read the files through pyarrow's file systems.
    """
    ensure_conf(spark)
    spark.dataSource.register(ManifestCsv)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    return (spark.read.format(ManifestCsv.name()).option("files", json.dumps(list_files(spark, path)))
            .option("delimiter", delimiter).option("partition_bytes", size).load())
