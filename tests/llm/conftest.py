import random

import pytest

# Made-up documents: prose of invented words, with missing, empty, very long, repeated and near-copied texts.
SYLLABLES = "an be co di er fu ga ho in ka lo mi no or pa re so ti un ve".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    texts = [prose(k, 60 + 7 * k) for k in range(12)]
    texts += [texts[0], texts[1] + " end", texts[1].replace("an", "on", 1), None, "", "  \n\t ", "one", "two words", "É çà ñ Straße", prose(99, 20_000),
              "x" * 120_000, "<|endoftext|> plain <|endoftext|>", "a\x00b \x1c c"]
    rows = [(k, t, "en", "page", "clash") for k, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[5], None, None, None), (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length string, rank string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
