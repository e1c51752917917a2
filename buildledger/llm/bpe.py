"""Exact BPE encoding and decoding of whole texts, however long, for vocabularies that mark word ends.

The split pattern cuts text into words, which never merge with each other, so long texts are encoded in
fragments spread over the cluster.  A stretch that the pattern leaves unsplit and that is longer than a
fragment is halved until its parts fit; the parts are encoded apart and joined pairwise.  A join re-encodes
a window around the cut and widens it until its first and last token are those of the two sides.  All
neighbouring tokens are then ones that BPE leaves apart, which makes the whole sequence the encoding.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from buildledger.llm.common import prepare

FRAGMENT_CHARS = 50_000
# Texts of these letters are lower-cased alike by Python and by the tokenizer, and this pattern splits them alike.
_LATIN = re.compile("[\x00-\x1b\x20-\u024F\u2010-\u2027]*")
_LATIN_WORDS = re.compile("'(?:s|t|re|ve|m|ll|d)|[^\\W\\d_\xb2\xb3\xb9\xbc-\xbe]+|[\\d\xb2\xb3\xb9\xbc-\xbe]|(?:[^\\s\\w]|_)+")
# Stands for the end of a word where the merges are applied.
END = "\0"


class WordBpe:
    """The encoding of a tokenizer file whose vocabulary marks the last token of each word."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.whole = Tokenizer.from_file(path)
        suffix, octet = config["model"]["end_of_word_suffix"], {letter: bytes([b]) for b, letter in enumerate(_byte_letters())}
        self.octets = {i: b"".join(map(octet.__getitem__, t.removesuffix(suffix))) + END.encode() * t.endswith(suffix)
                       for t, i in config["model"]["vocab"].items()}
        # Ids rise in the order of the merges, after the single bytes and the single bytes that end a word.
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{END}]*{END}", special_tokens={},
                                        mergeable_ranks={t: i for i, t in self.octets.items()})
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.tokens = {i: t for t, i in (config["model"]["vocab"] | self.added).items()}

    def words(self, text: str) -> list[str]:
        """The normalised words of a text without added tokens."""
        if _LATIN.fullmatch(text):
            return _LATIN_WORDS.findall(text.lower())
        text = self.whole.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.whole.pre_tokenizer.pre_tokenize_str(text)]

    def word_ids(self, words: list[str]) -> list[int]:
        if not words:
            return []
        joined = END.join(words) + END
        if joined.count(END) > len(words):  # a word holds the mark itself
            return [t.id for w in words for t in self.whole.model.tokenize(self.whole.pre_tokenizer.pre_tokenize_str(w)[0][0])]
        return self.merges.encode_ordinary(joined)

    def decode(self, ids: list[int]) -> str:
        """The text of all ids; without a decoder in the file, tokens are joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def sections(self, text: str) -> list[str]:
        """The text cut at added tokens, which stand at the odd places."""
        return self.split_added.split(text) if any(a in text for a in self.added) else [text]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for k, section in enumerate(self.sections(text)):
            ids += [self.added[section]] if k % 2 else self.word_ids(self.words(section))
        return ids

    def fragments(self, text: str, size: int) -> list[tuple[str, int]]:
        """The text as fragments of about ``size`` characters, each with how it is to be encoded and joined.

        0: whole words.  1: a part of one long word that goes on in the next fragment.  2: such a word's end.
        """
        out: list[tuple[str, int]] = []
        pending: list[str] = []
        held = 0
        for k, section in enumerate(self.sections(text)):
            for word in [section] if k % 2 else self.words(section):
                long = len(word) > size and not k % 2 and END not in word
                if pending and (long or held > size):
                    out.append((" ".join(pending), 0))
                    pending, held = [], 0
                if long:
                    *parts, last = _halves(word, size)
                    out += [*((p, 1) for p in parts), (last, 2)]
                else:
                    pending.append(word)
                    held += len(word) + 1
        return out + ([(" ".join(pending), 0)] if pending else [])

    def encode_fragment(self, text: str, kind: int) -> list[int]:
        if kind == 0:
            return self.encode(text)
        return self.merge(text.encode() + (END.encode() if kind == 2 else b""))

    def merge(self, octets: bytes) -> list[int]:
        return self.merges._encode_single_piece(octets)

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring parts of a word as one."""
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            window = self.merge(b"".join(map(self.octets.__getitem__, a + b)))
            if (width >= len(left) or window[0] == a[0]) and (width >= len(right) or window[-1] == b[-1]):
                return left[:-width] + window + right[width:]
            width *= 2

    def join_tree(self, parts: list[list[int]]) -> list[int]:
        half = len(parts) // 2
        return self.join(self.join_tree(parts[:half]), self.join_tree(parts[half:])) if half else parts[0]

    def join_all(self, fragments: list[tuple[list[int], int]]) -> list[int]:
        """The ids of consecutive fragments: the parts of a long word are joined as a tree, the rest follows on."""
        ids: list[int] = []
        parts: list[list[int]] = []
        for own, kind in fragments:
            if kind == 0:
                ids += own
                continue
            parts.append(own)
            if kind == 2:
                ids += self.join_tree(parts)
                parts = []
        return ids


def _halves(word: str, size: int) -> list[str]:
    if len(word) <= size:
        return [word]
    return _halves(word[:len(word) // 2], size) + _halves(word[len(word) // 2:], size)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable Latin-1, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, fragment_chars: int = FRAGMENT_CHARS) -> DataFrame:
    """``docs`` with ``token_ids``, the encoding of each whole ``text``; a missing text counts as empty.

    Texts up to ``fragment_chars`` are encoded where they are.  Longer ones are cut into fragments that any
    task may encode.  Repeated rows stay repeated, and all other columns are kept.
    """
    prepare(docs.sparkSession)
    path = tokenizer_file or default_tokenizer()

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([word_bpe(path).encode(t or "") for t in texts])

    @F.pandas_udf("array<struct<text:string,kind:int>>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"text": t, "kind": k} for t, k in word_bpe(path).fragments(text, fragment_chars)] for text in texts])

    @F.pandas_udf("array<int>")
    def encode_fragment(texts: pd.Series, kinds: pd.Series) -> pd.Series:
        return pd.Series([word_bpe(path).encode_fragment(t, k) for t, k in zip(texts, kinds)])

    @F.pandas_udf("array<int>")
    def join(parts: pd.Series) -> pd.Series:
        return pd.Series([word_bpe(path).join_all([(list(p["ids"]), p["kind"]) for p in own]) for own in parts])

    is_long = F.coalesce(F.length("text") > fragment_chars, F.lit(False))
    short = docs.where(~is_long).withColumn("token_ids", encode("text"))
    long = docs.where(is_long).select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("_own"))
    fragments = (long.select("_row", "_own", F.posexplode_outer(cut("_own.text")).alias("_nth", "_part"))
                 .select("_row", "_nth", "_part", F.when(F.coalesce("_nth", F.lit(0)) == 0, F.col("_own")).alias("_own"))
                 .repartition("_row", "_nth"))
    encoded = fragments.select("_row", "_own", F.struct("_nth", encode_fragment(F.coalesce("_part.text", F.lit("")), F.coalesce("_part.kind", F.lit(0))).alias("ids"),
                                                        F.coalesce("_part.kind", F.lit(0)).alias("kind")).alias("_part"))
    joined = (encoded.groupBy("_row").agg(F.first("_own", ignorenulls=True).alias("_own"), F.sort_array(F.collect_list("_part")).alias("_parts"))
              .select("_own.*", join("_parts").alias("token_ids")))
    return short.union(joined)


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``token_ids`` stand for, special tokens included."""
    path = tokenizer_file or default_tokenizer()

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([word_bpe(path).decode(i) for i in ids])

    return encoded.withColumn("decoded", decode("token_ids"))
