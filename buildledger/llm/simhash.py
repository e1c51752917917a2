"""SimHash near-duplicates: fingerprints of word shingles, and exact groups within a few differing bits."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from buildledger.llm.common import prepare
from buildledger.llm.components import connected_components
from buildledger.llm.vantage_tree import build_tree, linked, route

SHINGLE_WORDS = 3
MAX_BITS = 2
# A leaf of the routing tree is meant to hold so many fingerprints; the tree has so many leaves at most, each known
# from 64 sampled fingerprints.
LEAF_ROWS, MAX_LEAVES = 5_000, 16_384
# One task compares so many fingerprints at most, whatever a leaf holds.
CELL_ROWS = 100_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text, as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased and words split at ASCII white space.  A bit is set if over half of the shingles'
    XXH64 hashes have it set, repeats counted.  Fewer words than a shingle has make one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (b" ".join(s) for s in zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else iter([b" ".join(words)])
    set_bits, total, digest = np.zeros(64, np.int64), 0, xxhash.xxh64_intdigest
    while hashes := [digest(s, 42) for s in islice(shingles, 1 << 16)]:
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<i8")[0])


def fingerprint_column(shingle_words: int):
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return fingerprint("text")


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, leaf_rows: int = LEAF_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    A vantage-point tree fitted on a bounded sample deals the fingerprints to leaves, those near a boundary
    to both sides; every leaf is then searched exactly with a tree of its own.  A leaf with more than
    ``cell_rows`` fingerprints is divided into parts, and each pair of parts is searched apart.
    """
    count = fingerprints.count()
    leaves = max(1, min(MAX_LEAVES, count // leaf_rows))
    sample = fingerprints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(64 * leaves).toPandas() if leaves > 1 else None
    tree = build_tree(sample["fingerprint"].to_numpy("int64").view("uint64"), leaves) if leaves > 1 else 0

    def deal(batches):
        for batch in batches:
            found, leaf, member = route(tree, batch["fingerprint"].to_numpy("int64").view("uint64"), max_bits)
            yield pd.DataFrame({"leaf": leaf, "fingerprint": found.view("int64"), "member": member})

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own, member = rows["fingerprint"].to_numpy("int64").view("uint64"), rows["member"].to_numpy(bool)
        a, b = linked(own[member], own[~member], max_bits)
        return pd.DataFrame({"a": a.view("int64"), "b": b.view("int64")})

    dealt = fingerprints.mapInPandas(deal, "leaf int, fingerprint long, member boolean").checkpoint()
    parts = dealt.groupBy("leaf").agg(F.ceil(2 * F.count(F.lit(1)) / cell_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    # The members of one part (a) meet all fingerprints of another (b), or the visitors of their own.
    as_member = F.transform(F.when(F.col("member"), others).otherwise(F.array()), lambda b: F.struct(own.alias("a"), b.alias("b"), F.lit(True).alias("member")))
    as_visitor = F.transform(F.filter(others, lambda a: ~F.col("member") | (a != own)), lambda a: F.struct(a.alias("a"), own.alias("b"), F.lit(False).alias("member")))
    return (dealt.join(parts, "leaf").select("leaf", "fingerprint", F.inline(F.concat(as_member, as_visitor)))
            .groupBy("leaf", "a", "b").applyInPandas(search, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` and ``group_fingerprint`` for every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits, and ``component_id`` is the
    smallest ``doc_id`` that links lead to, the row's own included; ``group_fingerprint`` is the smallest
    fingerprint of the same rows.  Missing and empty texts share the
    fingerprint 0.  A missing ``doc_id`` counts only where a whole component has none; repeated rows stay
    repeated.  Extra columns are ignored.
    """
    prepare(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint_column(shingle_words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    grouped = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("group_fingerprint", F.coalesce("root", "fingerprint")).drop("root").checkpoint())
    smallest = grouped.groupBy("group_fingerprint").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(smallest, "group_fingerprint").select("fingerprint", "component_id", "group_fingerprint")
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id", "group_fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, with its own columns: that with the smallest ``doc_id``.

    Different documents that share a ``doc_id`` are told apart by their fingerprints, so each group keeps one
    row.  A group in which no row has a ``doc_id`` keeps one as well, and an empty table stays empty.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    first = (found.groupBy("group_fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "fingerprint")).alias("first"))
             .select(F.col("first.doc_id").alias("id"), F.col("first.fingerprint").alias("print")))
    shared = found.groupBy(F.col("doc_id").alias("shared_id")).count().where("count > 1 OR shared_id IS NULL").select("shared_id").checkpoint()
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("own"))
    is_shared = F.col("id").eqNullSafe(F.col("shared_id"))
    kept = rows.join(first.join(shared, is_shared, "left_anti").select("id"), "id", "left_semi")
    if not shared.isEmpty():
        told = (rows.join(shared, is_shared, "left_semi").select("id", "own", F.col("own.text").alias("text"))
                .select("id", "own", fingerprint_column(shingle_words).alias("print")))
        named = told.join(first, ["id", "print"], "left_semi")
        nameless = told.where("id IS NULL").join(first.where("id IS NULL").select("print"), "print", "left_semi").select("id", "print", "own")
        kept = kept.union(named.select("id", "print", "own").union(nameless).dropDuplicates(["id", "print"]).select("id", "own"))
    return kept.select("own.*")
