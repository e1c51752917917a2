"""Token ids as Arrow files of equal-length sequences, which are read at any place without copying.

Documents follow each other in ascending ``doc_id``, each with an end id behind it, and fill sequences of one
length.  A file is a series of record batches of equal size, so the number of a sequence tells where it lies.
Ids and masks are fixed-size lists: a memory-mapped file gives them as arrays that are views of the file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from buildledger.llm.bpe import _LATIN as LATIN, _LATIN_WORDS as LATIN_WORDS, END, WordBpe, default_tokenizer, word_bpe
from buildledger.llm.common import prepare
from buildledger.sources.tables import read_marker, write_marker

SEQUENCE_TOKENS = 1024
BATCH_SEQUENCES = 256
INDEX = "_index.json"


class BatchEncoder:
    """Encodes many texts at once: white space always parts words, so each different run of text is encoded once.

    The runs of a batch are encoded together, with line breaks as words between them that tell them apart again.
    """

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self.dtype = np.dtype("<u2" if max(bpe.tokens) < 1 << 16 else "<u4")
        self.word_or_break = re.compile(LATIN_WORDS.pattern + "|\n")
        self.line_break = bpe.merge(f"\n{END}".encode())[0]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a missing one has none."""
        runs = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = runs.flatten().dictionary_encode()
        ids, edges = self._encode_runs(coded.dictionary)
        code = coded.indices.to_numpy()
        size = np.diff(edges)[code]
        ends = np.concatenate([[0], np.cumsum(size)])
        found = ids[np.repeat(edges[code] - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(runs).to_numpy())])]
        return (found[a:b] for a, b in zip(bounds, bounds[1:]))

    def _encode_runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs in a row, and where each run's begin."""
        text = pc.binary_join(pa.LargeListArray.from_arrays([0, len(runs)], runs), "\n")[0].as_py()
        odd = {}
        if not self._is_plain(text):
            runs = text.split("\n")
            odd = {k: self.bpe.encode(run) for k, run in enumerate(runs) if not self._is_plain(run)}
            text = "\n".join("" if k in odd else run for k, run in enumerate(runs))
        joined = END.join([*self.word_or_break.findall(text.lower()), "\n"]) + END
        ids = self.bpe.merges.encode_to_numpy(joined).astype(self.dtype)
        breaks = ids == self.line_break
        edges = np.concatenate([[0], np.flatnonzero(breaks) - np.arange(breaks.sum())])
        ids = ids[~breaks]
        if odd:
            places = np.repeat(edges[list(odd)], [len(i) for i in odd.values()])
            ids = np.insert(ids, places, np.concatenate([np.array(i, self.dtype) for i in odd.values()]))
            size = np.diff(edges)
            size[list(odd)] = [len(i) for i in odd.values()]
            edges = np.concatenate([[0], np.cumsum(size)])
        return ids, edges

    def _is_plain(self, text: str) -> bool:
        return END not in text and LATIN.fullmatch(text) is not None and not any(a in text for a in self.bpe.added)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> BatchEncoder:
    return BatchEncoder(word_bpe(tokenizer_file))


class SequenceWriter:
    """Writes documents, one after another, as equal-length sequences; only the last one may hold padding."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.dtype = length, dtype
        flags = pa.list_(pa.uint8(), length // 8)
        self.schema = pa.schema({"token_ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": flags, "ends": flags,
                                 "doc_ids": pa.list_(pa.int64())})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.pending, self.ends, self.doc_ids, self.tokens = bytearray(), [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.pending += ids
        self.tokens += len(ids) // self.dtype.itemsize
        self.ends.append(len(self.pending) // self.dtype.itemsize - 1)
        self.doc_ids.append(doc_id)
        batch = BATCH_SEQUENCES * self.length
        whole = len(self.pending) // (batch * self.dtype.itemsize)
        for k in range(whole):
            self._write(memoryview(self.pending)[k * batch * self.dtype.itemsize:(k + 1) * batch * self.dtype.itemsize], k * batch)
        if whole:
            self.pending = self.pending[whole * batch * self.dtype.itemsize:]
            gone = sum(end < whole * batch for end in self.ends)
            self.ends, self.doc_ids = [end - whole * batch for end in self.ends[gone:]], self.doc_ids[gone:]

    def _write(self, raw, start: int) -> None:
        ids = np.frombuffer(raw, self.dtype)
        sequences = -(-len(ids) // self.length)
        real, last = np.zeros((2, sequences * self.length), bool)
        real[:len(ids)] = True
        ends = np.array(self.ends, np.int64) - start
        here = (ends >= 0) & (ends < len(ids))
        last[ends[here]] = True
        counts = np.bincount(ends[here] // self.length, minlength=sequences)
        flags = lambda bits: pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(bits, bitorder="little")), self.length // 8)
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(np.pad(ids, (0, len(real) - len(ids)))), self.length), flags(real), flags(last),
            pa.ListArray.from_arrays(np.cumsum([0, *counts]).astype(np.int32),
                                     pa.array([d for d, h in zip(self.doc_ids, here.tolist()) if h], pa.int64()))], schema=self.schema))

    def close(self) -> None:
        if self.pending:
            self._write(self.pending, 0)
        self.file.close()


class SequenceFile:
    """One file of sequences.  ``file[k]`` is the k-th sequence and its mask, as views of the mapped file."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path))

    def __len__(self) -> int:
        last = self.reader.num_record_batches - 1
        return 0 if last < 0 else last * BATCH_SEQUENCES + self.reader.get_batch(last).num_rows

    @staticmethod
    def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
        return batch.column(name).flatten().to_numpy(zero_copy_only=True).reshape(batch.num_rows, -1)

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence, and the bits (lowest first) that tell them from padding."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        batch = self.reader.get_batch(k // BATCH_SEQUENCES)
        return self.column(batch, "token_ids")[k % BATCH_SEQUENCES], self.column(batch, "mask")[k % BATCH_SEQUENCES]

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Each document in order: its id, the number of ids before it in the file, its own ids as unsigned 32-bit numbers."""
        begun, start = [], 0
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            bits = lambda name: np.unpackbits(self.column(batch, name).reshape(-1), bitorder="little")
            ids = self.column(batch, "token_ids").reshape(-1)[:int(bits("mask").sum())]
            at = 0
            for end, doc_id in zip(np.flatnonzero(bits("ends")) + 1, batch.column("doc_ids").flatten().to_pylist()):
                own = b"".join([*begun, ids[at:end].astype("<u4").tobytes()])
                yield doc_id, start, own
                begun, start, at = [], start + len(own) // 4, end
            begun.append(ids[at:].astype("<u4").tobytes())


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 1, length: int = SEQUENCE_TOKENS) -> None:
    """Write the ids of each whole ``text`` and ``end_id`` to Arrow files in ``folder``, in ascending ``doc_id``.

    ``folder`` must be one that every executor reaches, through a file system that pyarrow knows.  Each task
    writes one file, and the index names the complete ones, so what a lost or repeated task leaves behind is
    never read.  Missing and empty texts give the end id alone, a missing ``doc_id`` comes first, repeated rows
    are kept, other columns are ignored, and an empty table gives an index without files.  ``length`` is a
    multiple of 8.
    """
    spark = docs.sparkSession
    prepare(spark)
    tokenizer_file = tokenizer_file or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encoder = _encoder(tokenizer_file)
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{name}") as sink:
            out = SequenceWriter(sink, length, encoder.dtype)
            end = np.array([end_id], encoder.dtype).tobytes()
            batch = first
            while batch is not None:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                    out.add(doc_id, ids.tobytes() + end)
                batch = next(batches, None)
            out.close()
        yield pa.record_batch({"part": [task.partitionId()], "name": [name], "tokens": [out.tokens]})

    # Rows that share an id may go to several files; their order is then that of their texts' hashes.
    tie = F.xxhash64("text")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie, "text")
    files = sorted(map(tuple, ordered.mapInArrow(write, "part long, name string, tokens long").collect()))
    write_marker(spark, f"{folder}/{INDEX}", json.dumps([{"name": name, "tokens": tokens} for _, name, tokens in files]))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``token_ids`` of every document in the files of ``folder``.

    ``start`` is the number of ids of all documents before it, and ``token_ids`` holds little-endian unsigned
    32-bit ids with the end id last.  Files are read batch by batch, each by one task.
    """
    prepare(spark)
    files = json.loads(read_marker(spark, f"{folder}/{INDEX}"))
    starts = np.cumsum([0, *(f["tokens"] for f in files)]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.binary()])],
                                            names=["doc_id", "start", "token_ids"])
        for batch in batches:
            for name, before in zip(batch["name"].to_pylist(), batch["before"].to_pylist()):
                rows, held = [], 0
                for doc_id, start, ids in SequenceFile(f"{folder}/{name}").documents():
                    rows.append((doc_id, before + start, ids))
                    held += len(ids)
                    if held > 8 << 20:
                        yield pack(rows)
                        rows, held = [], 0
                if rows:
                    yield pack(rows)

    listed = spark.createDataFrame([(f["name"], before) for f, before in zip(files, starts)], "name string, before long")
    return listed.repartition(max(1, len(files))).mapInArrow(read, "doc_id long, start long, token_ids binary")
