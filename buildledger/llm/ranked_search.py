"""Ranked lexical search with the best position algorithm over impact-ordered lists.

Each term has a list of the documents that hold it, highest impact first.  A query reads its lists in parallel and
looks every new document up in the others at once.  All places seen in a list, read or looked up, count: up to its
best position a list has been seen without a gap, so no unseen document has more impact there than the next place
has.  A search stops when those impacts add up to less than the lowest score of the best documents so far.

Documents are searched shard by shard, and the best of each shard are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from buildledger.llm.common import prepare

# Everything but ASCII letters and digits parts terms, and A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(256))
# Queries are taken in blocks of so many terms in all, for each of which the documents are read once.
BLOCK_TERMS = 200_000
# A shard is searched when it holds so many list entries.
SHARD_ENTRIES = 4_000_000
# Places read from each list in the first round; the number doubles from round to round.
FIRST_READ = 64


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def term_weight(documents: int, frequency: int) -> int:
    """The weight of a term that ``frequency`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency + 1)))


class Shard:
    """Impact lists over some documents, numbered in the order that settles equal scores."""

    def __init__(self, size: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        """``term``, ``doc`` and ``impact`` of every entry."""
        self.size = size
        # By term and document, for direct access; by term and impact, for reading in order.
        order = np.lexsort((doc, term))
        self.doc, self.impact, term = doc[order], impact[order], term[order]
        self.by_impact = np.lexsort((-self.impact, term))
        self.place = np.empty(len(term), np.int64)
        self.place[self.by_impact] = np.arange(len(term))
        names, starts = np.unique(term, return_index=True)
        self.lists = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)])))

    def best(self, query: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0 for the terms of ``query``, and the scores."""
        lists = [self.lists[t] for t in query if t in self.lists]
        seen = [np.zeros(end - start + 1, bool) for start, end in lists]
        best_position = [0] * len(lists)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = np.zeros(self.size, bool)
        read, step = 0, FIRST_READ
        while True:
            rows = np.unique(np.concatenate([self.doc[self.by_impact[start + read:min(start + read + step, end)]] for start, end in lists] or [found]))
            new = rows[~known[rows]]
            known[new] = True
            total = np.zeros(len(new), np.int64)
            threshold = 0
            for n, (start, end) in enumerate(lists):
                at = np.searchsorted(self.doc[start:end], new) + start
                held = np.flatnonzero(at < end)
                held = held[self.doc[at[held]] == new[held]]
                total[held] += self.impact[at[held]]
                own = seen[n]
                own[self.place[at[held]] - start] = True
                # The last place, past the end of the list, is never seen.
                best_position[n] += int(own[best_position[n]:].argmin())
                if start + best_position[n] < end:
                    threshold += int(self.impact[self.by_impact[start + best_position[n]]])
            found, scores = np.concatenate([found, new]), np.concatenate([scores, total])
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
            if threshold < (scores[-1] if len(found) == k else 1):
                return found[scores > 0], scores[scores > 0]
            read, step = read + step, step * 2


def _query_blocks(queries: DataFrame) -> Iterator[dict[int, list[bytes]]]:
    """The terms of each item, in blocks of about ``BLOCK_TERMS``; rows that share an item are one query."""
    block: dict[int, set[bytes]] = {}
    held, last = 0, None
    for item, text in queries.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if held > BLOCK_TERMS and item != last:
            yield {i: sorted(t) for i, t in block.items()}
            block, held = {}, 0
        own = block.setdefault(item, set())
        held -= len(own)
        own.update(terms(text))
        held, last = held + len(own), item
    if block:
        yield {i: sorted(t) for i, t in block.items()}


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` (all terms) and, for those of ``vocabulary`` in the text, ``terms`` and ``counts``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for batch in batches:
            lengths, edges, found, counts = [], [0], [], []
            for text in batch["text"].to_pylist():
                words = terms(text)
                own = Counter(words)
                held = own.keys() & numbers.keys()
                lengths.append(len(words))
                found += map(numbers.__getitem__, held)
                counts += map(own.__getitem__, held)
                edges.append(len(found))
            lists = lambda values: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, pa.int32()))
            yield pa.record_batch([batch["doc_id"], pa.array(lengths, pa.int64()), lists(found), lists(counts)],
                                  names=["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<int>")


def _search_block(spark: SparkSession, docs: DataFrame, queries: dict[int, list[bytes]], k: int) -> DataFrame:
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*queries.values())))}
    counted = count_terms(docs, vocabulary).where("length > 0").checkpoint()
    documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, frequency in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, frequency)
    sent = spark.sparkContext.broadcast((weights, {item: [vocabulary[t] for t in own] for item, own in queries.items()}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = sent.value
        held: list[pa.RecordBatch] = []

        def best() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().sort_by("doc_id")
            sizes = rows["terms"].combine_chunks().value_lengths().to_numpy()
            term, tf = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ["terms", "counts"])
            m = np.repeat(50 + 50 * rows["length"].to_numpy() * documents // all_terms, sizes)
            shard = Shard(len(rows), term, np.repeat(np.arange(len(rows)), sizes), weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m)))
            found = [(item, *shard.best(own, k)) for item, own in wanted.items()]
            return pa.record_batch([np.repeat(np.array([i for i, _, _ in found], np.int64), [len(d) for _, d, _ in found]),
                                    rows["doc_id"].take(np.concatenate([d for _, d, _ in found])).combine_chunks(),
                                    np.concatenate([s for _, _, s in found])], names=["item_id", "doc_id", "score"])

        entries = 0
        for batch in batches:
            held.append(batch)
            entries += len(batch["terms"].flatten())
            if entries > SHARD_ENTRIES:
                yield best()
                held, entries = [], 0
        if held:
            yield best()

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each item of ``queries``.

    A term adds its weight, times how often the document holds it against the document's length; terms count
    once a query.  Only scores above 0 count, and equal ones go by ascending ``doc_id``.  Missing and empty
    texts hold no terms, on either side.  Rows of ``queries`` that share an ``item_id`` are one query; repeated
    documents are ranked each.  Other columns are ignored, and an empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _query_blocks(queries):
        found = found.union(_search_block(spark, docs, block, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
