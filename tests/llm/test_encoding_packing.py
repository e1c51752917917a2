"""BPE round trips and best-fit packing."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buildledger.llm.bin_completion import best_fit, lower_bound, pack_counts
from buildledger.llm.bpe import WordBpe, decode_documents, default_tokenizer, encode_documents
from buildledger.llm.packing import place_pieces, token_pieces


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(default_tokenizer()), WordBpe(default_tokenizer())


def test_encoding_equals_the_tokenizer(word_tokenizer):
    whole, own = word_tokenizer
    for code in [*range(0x250), *range(0x2010, 0x2028)]:
        text = f"a{chr(code)}b É{chr(code)} '{chr(code)}s 1{chr(code)}1"
        assert own.encode(text) == whole.encode(text, add_special_tokens=False).ids, hex(code)


def test_joined_fragments_equal_the_whole(word_tokenizer):
    whole, own = word_tokenizer
    rng = random.Random(8)
    for letters in ["abthe", "abcdefghijklmnopqrstuvwxyzéß", "the'!?#- ", "일語Σς é<|>x"]:
        for size in [3, 5, 17, 60]:
            for _ in range(25):
                text = "".join(rng.choices(letters, k=rng.randint(0, 300))) + rng.choice(["", " <|endoftext|> the"])
                parts = [(own.encode_fragment(t, kind), kind) for t, kind in own.fragments(text, size)]
                assert own.join_all(parts) == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_are_encoded_and_decoded_whole(odd_documents, no_documents, word_tokenizer):
    whole, _ = word_tokenizer
    coded = decode_documents(encode_documents(odd_documents, fragment_chars=1_000))
    assert coded.columns == [*odd_documents.columns, "token_ids", "decoded"]
    rows = coded.collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        ids = whole.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == whole.decode(ids, skip_special_tokens=False)
    assert decode_documents(encode_documents(no_documents)).count() == 0


def test_packing_holds_every_piece_once(odd_documents, no_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = token_pieces(odd_documents).withColumn("extra", F.lit("kept"))
    rows = place_pieces(pieces).collect()
    expected = []
    for doc in odd_documents.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        first = len(ids) if len(ids) <= 1024 else len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        expected += [(str(doc.doc_id), k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, zlib.crc32(r.token_ids)) for r in rows) == sorted(expected)
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert place_pieces(token_pieces(no_documents)).count() == 0


def least_bins(sizes, capacity):
    """The least number of bins, by trying every place for every item."""
    best = [len(sizes)]

    def place(k, bins):
        if len(bins) >= best[0]:
            return
        if k == len(sizes):
            best[0] = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + sizes[k] <= capacity and bins[b] not in bins[:b]:
                place(k + 1, [*bins[:b], bins[b] + sizes[k], *bins[b + 1:]])
        place(k + 1, [*bins, sizes[k]])

    place(0, [])
    return best[0]


def test_bin_completion_against_exhaustive_search():
    rng = random.Random(2)
    off = 0
    for _ in range(60):
        sizes = sorted((rng.randint(3, 30) for _ in range(rng.randint(1, 11))), reverse=True)
        counts = np.bincount(sizes, minlength=33)
        packing = pack_counts(counts, 32)
        assert np.array_equal(sum(np.bincount(own, minlength=33) * n for own, n in packing), counts)
        bins, least = sum(n for _, n in packing), least_bins(sizes, 32)
        assert lower_bound(counts, 32) <= least <= bins <= sum(n for _, n in best_fit(counts, 32))
        off += bins - least
    assert off == 0


@pytest.mark.parametrize("times", [1, 7, 1000])
def test_bin_completion_returns_to_earlier_bins(times):
    # The least wasteful filling of the first bin leads to a sixth one; another fits all exactly.
    sizes = [420, 394, 390, 380, 360, 354, 354, 350, 340, 334, 330, 320, 274, 270, 250]
    counts = np.bincount(sizes, minlength=1025) * times
    packing = pack_counts(counts, 1024)
    assert np.array_equal(sum(np.bincount(own, minlength=1025) * n for own, n in packing), counts)
    assert sum(n for _, n in packing) == 5 * times and all(sum(own) <= 1024 for own, _ in packing)
