"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F

from buildledger.llm.bin_completion import Packing, pack_counts
from buildledger.llm.common import prepare
from buildledger.operators.positions import with_positions

SEQUENCE_TOKENS = 1024
# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


@lru_cache(maxsize=2)
def byte_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; the text ``<|endoftext|>`` is the id after the last rank."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text; runs of white space too long for the encoding's own splitter are split here."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        end, end_id = "<|endoftext|>", encoding.n_vocab - 1
        parts = [regex.findall(SPLIT_PATTERN, part) for part in text.split(end)]
        return np.array([i for k, part in enumerate(parts) for i in
                         [end_id] * (k > 0) + [i for piece in part for i in encoding._encode_single_piece(piece)]], np.uint32)


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, ranks_file: str | None = None, end_id: int = 2,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Whole texts as token ids with ``end_id`` behind each, cut only where longer than ``capacity``.

    A longer document becomes pieces of ``capacity`` tokens of which the first may be shorter.  ``start`` is
    the number of the document's ids before the piece, ``token_ids`` holds little-endian unsigned 32-bit ids.
    Missing and empty texts give the end id alone; repeated rows are kept; other columns are dropped.
    """
    prepare(docs.sparkSession)
    ranks_file = ranks_file or default_ranks_file()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(encoding, text or ""), end_id).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA)


class Slots:
    """Where the items of each size go: the packing's bins, numbered, looked up by an item's rank in its size."""

    def __init__(self, packing: Packing):
        rows, first, used = [], 0, {}
        for sizes, times in packing:
            offset = 0
            for size in sorted(set(sizes), reverse=True):
                n = sizes.count(size)
                rows.append((size << 44 | used.get(size, 0), n, first, offset))
                used[size] = used.get(size, 0) + n * times
                offset += n * size
            first += times
        self.key, self.each, self.first, self.offset = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T

    def find(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = size << 44 | rank
        at = np.searchsorted(self.key, wanted, side="right") - 1
        nth = wanted - self.key[at]
        return self.first[at] + nth // self.each[at], self.offset[at] + nth % self.each[at] * size


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence, gapless from 0.

    Only the number of pieces of each length reaches the driver, where bin completion packs them; every
    piece then takes the place that belongs to its rank among those of its length.  ``pieces`` needs
    ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and keeps its other columns.
    """
    spark = pieces.sparkSession
    prepare(spark)
    pieces = pieces.checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    slots = Slots(pack_counts(counts, capacity))
    before = np.concatenate([[0], np.cumsum(counts)[:-1]])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, position: pd.Series) -> pd.DataFrame:
        size = length.to_numpy("int64")
        sequence, offset = slots.find(size, position.to_numpy("int64") - 1 - before[size])
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    ranked = with_positions(pieces, [F.col("length"), F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece")], "_position")
    return ranked.withColumn("_place", place("length", "_position")).select(*pieces.columns, "_place.*")
