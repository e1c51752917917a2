"""Token files, ranked search and the dataset manifest against plain versions of what they promise."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buildledger.llm.bpe import default_tokenizer
from buildledger.llm.hash_tree import prove_rows, row_digest
from buildledger.llm.ranked_search import Shard, rank_documents
from buildledger.llm.sequence_files import BATCH_SEQUENCES, SequenceFile, read_documents, write_sequences


def by_id(row):
    return (row.doc_id is not None, row.doc_id or 0)


def test_token_files_hold_every_document_in_order(spark, odd_documents, no_documents, tmp_path):
    whole = Tokenizer.from_file(default_tokenizer())
    write_sequences(odd_documents, f"{tmp_path}/tokens", length=64)
    found = read_documents(spark, f"{tmp_path}/tokens").collect()
    expected = Counter((r.doc_id, np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in odd_documents.collect())
    assert Counter((r.doc_id, bytes(r.token_ids)) for r in found) == expected
    found.sort(key=lambda r: r.start)
    assert [by_id(r) for r in found] == sorted(map(by_id, found))
    assert [r.start for r in found] == np.cumsum([0, *(len(r.token_ids) // 4 for r in found)])[:-1].tolist()
    write_sequences(no_documents, f"{tmp_path}/none")
    assert read_documents(spark, f"{tmp_path}/none").count() == 0


def test_sequences_are_views_of_the_file(spark, odd_documents, tmp_path):
    write_sequences(odd_documents.coalesce(1), f"{tmp_path}/tokens", length=8)
    ids = {i for r in read_documents(spark, f"{tmp_path}/tokens").collect() for i in np.frombuffer(r.token_ids, "<u4").tolist()}
    files = [SequenceFile(str(path)) for path in tmp_path.glob("tokens/*.arrow")]
    assert any(len(file) > BATCH_SEQUENCES for file in files)
    for file in files:
        for k in [0, len(file) // 2, len(file) - 1]:
            tokens, mask = file[k]
            real = np.unpackbits(mask, bitorder="little").astype(bool)
            assert len(tokens) == len(real) == 8 and not tokens.flags.owndata and not mask.flags.owndata
            assert real.all() or k == len(file) - 1
            assert set(tokens[real].tolist()) <= ids and not tokens[~real].any()
        with pytest.raises(IndexError):
            file[len(file)]


def plain_ranking(docs, queries, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(by_id(r), r.doc_id, Counter(terms(r.text))) for r in docs if terms(r.text)]
    n, total = len(held), sum(sum(c.values()) for _, _, c in held)
    frequency = Counter(t for _, _, c in held for t in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    for item, own in wanted.items():
        scores = []
        for key, doc, counts in held:
            m = 50 + 50 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in own if counts[t])
            scores += [(-score, key, doc)] * (score > 0)
        yield from ((item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k]))


def test_ranking_equals_scoring_every_document(spark, odd_documents, no_documents):
    docs = odd_documents.collect()
    queries = [(k, docs[k].text) for k in range(8)] + [(2, docs[9].text), (20, None), (21, "É straße ONE"), (22, "no such terms")]
    items = spark.createDataFrame([(*q, 0.5) for q in queries], "item_id long, text string, score double")
    for k in [1, 3, 50]:
        found = sorted(map(tuple, rank_documents(odd_documents, items, k).collect()), key=str)
        assert found == sorted(plain_ranking(docs, queries, k), key=str)
    assert rank_documents(no_documents, items).count() == 0 == rank_documents(odd_documents, items.limit(0)).count()


def test_best_positions_find_the_best_of_long_lists():
    rng = np.random.default_rng(4)
    for impacts in [3, 10**6]:  # with many ties, and with few
        size, terms = 3_000, 12
        held = rng.random((terms, size)) < rng.random((terms, 1)) ** 2
        impact = rng.integers(0, impacts, (terms, size)) * held
        term, doc = np.nonzero(held)
        shard = Shard(size, term, doc, impact[held])
        for _ in range(20):
            query = rng.choice(terms + 2, 5, replace=False).tolist()  # two of the terms are in no document
            scores = impact[[t for t in query if t < terms]].sum(axis=0)
            expected = [d for d in np.lexsort((np.arange(size), -scores))[:10] if scores[d]]
            found, own = shard.best(query, 10)
            assert found.tolist() == expected and own.tolist() == scores[expected].tolist()


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The root, and for each leaf the digests left and right of its branch on every level."""
    beside, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for leaf, place in enumerate(at):
            start = place - place % fanout
            beside[leaf].append((leaves[start:place], leaves[place + 1:start + fanout]))
            at[leaf] = place // fanout
        leaves = [digest(*leaves[k:k + fanout]) for k in range(0, len(leaves), fanout)]
    return leaves[0], beside


def plain_manifest(rows, fanout):
    groups = {}
    for doc_id, group, leaf, claim in rows:
        groups.setdefault((group is not None, group or ""), []).append(((doc_id is not None, doc_id or 0), leaf, claim, doc_id))
    trees = [sorted(groups[name]) for name in sorted(groups)]
    grown = [plain_tree([leaf for _, leaf, _, _ in tree], fanout) for tree in trees]
    root, over = plain_tree([subroot for subroot, _ in grown], fanout)
    for tree, (subroot, beside), above in zip(trees, grown, over):
        for (_, leaf, claim, doc_id), own in zip(tree, beside):
            folded = claim
            for left, right in own + above:
                folded = digest(*left, folded, *right)
            yield doc_id, leaf, subroot, root, digest(*(d for left, right in own + above for d in left + right)), folded, folded == root


@pytest.mark.parametrize("block_levels, fanout", [(1, 2), (2, 2), (10, 2), (2, 3)])
def test_manifest_equals_one_tree_built_in_memory(spark, block_levels, fanout):
    rng = random.Random(block_levels)
    rows = [(k, group, digest(str(k)), digest(str(k + (k % 5 == 0)))) for k, group in
            enumerate([None] + ["de"] * 2 + ["en"] * 37 + ["fr"] * 8 + [""] * 3)]
    rows += [rows[5], rows[5], (None, "en", digest("-"), digest("-"))]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, group string, leaf string, claim string, tree string")
    found = prove_rows(table, block_levels, fanout).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_manifest(rows, fanout), key=str)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(7, None, "a" * 64, "a" * 64)], "doc_id long, group string, leaf string, claim string")
    assert [tuple(r) for r in prove_rows(one).collect()] == [(7, "a" * 64, "a" * 64, "a" * 64, digest(), "a" * 64, True)]
    assert prove_rows(one.limit(0)).count() == 0


def test_row_digest_tells_missing_from_empty(spark):
    rows = spark.createDataFrame([("é", None, 12), ("", "-", None)], "a string, b string, n int")
    assert [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"), F.col("n"))).collect()] == [digest("2:é", "-", "2:12"), digest("0:", "1:-", "-")]
