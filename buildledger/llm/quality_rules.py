"""Rule statistics of whole texts, base rules on them, and an isolation forest over the same statistics.

Base rules drop texts that are too short or mostly repeat themselves.  The forest is grown on the
statistics of documents rated good; what random splits isolate quickly is unlike them, and the score at
which a document is rejected is calibrated on rated rows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from buildledger.llm.common import bounded_sample, prepare, rated_documents
from buildledger.llm.isolation_forest import IsolationForest, calibrate, grow_forest

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_STATS_TYPE = T.StructType([T.StructField(n, T.LongType(), False) for n in [*STATISTICS, "n_capitals", "n_marks"]])
_MARKS = b"!?=~^\\`"


def repeated_words(words: list) -> int:
    """How many words lie in a three-word window that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:len(words) - 2 + k] |= again
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The rule statistics of one whole text; a missing text counts as empty."""
    if not text:
        return (0,) * 7
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    seen: set[bytes] = set()
    repeats = 0
    for line in raw.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.split(None, 1):
            seen.add(line)
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    capitals = len(text) - len(text.translate(_NO_CAPITALS))
    return len(words), len(text) - without(SPACES), without(SYMBOLS), repeats, repeated_words(words), capitals, without(_MARKS)


# The capitals of all scripts, removed to count them.
_NO_CAPITALS = {c: None for c in range(0x110000) if chr(c).isupper()}


@F.pandas_udf(_STATS_TYPE)
def statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in texts], columns=_STATS_TYPE.names)


def _points(stats: pd.DataFrame) -> np.ndarray:
    """What the forest sees: symbols by word, the length of words, and the shares of capitals and of marks that prose uses rarely.

    All are relative, so that long texts aren't odd for their length; repetition is left to the base rules.
    """
    words, chars = np.maximum(stats["n_words"], 1), np.maximum(stats["word_chars"], 1)
    return np.column_stack([stats["n_symbols"] / words, stats["word_chars"] / words,
                            stats["n_capitals"] / chars, stats["n_marks"] / chars]).astype(float)


@dataclass
class QualityRules:
    """A fitted forest and the score above which a document is rejected; no forest rejects nothing."""

    forest: IsolationForest | None
    threshold: float


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rated: int = 20_000) -> QualityRules:
    """Grow the forest on documents rated good and calibrate its threshold on all rated rows.

    ``labels`` has ``doc_id`` and ``good`` (boolean).  At most ``max_rated`` ratings are used.
    """
    prepare(docs.sparkSession)
    rated = rated_documents(docs, labels, max_rated).select("good", statistics("text").alias("s")).select("good", "s.*")
    rows = bounded_sample(rated, max_rated).toPandas()
    rows = rows[~_base_failed(rows)]
    points, good = _points(rows), rows["good"].to_numpy(bool)
    if not good.any() or good.all():
        return QualityRules(None, float("inf"))
    # The threshold is set on ratings that the forest hasn't seen.
    half = np.arange(len(points)) % 2 == 0
    grown_on = points[good & half] if (good & half).any() else points[good]
    forest = grow_forest(grown_on, points.min(axis=0), points.max(axis=0))
    scores = forest.scores(points)
    return QualityRules(forest, calibrate(scores[good & ~half] if (good & ~half).any() else scores[good], scores[~good]))


def _base_failed(stats: pd.DataFrame) -> pd.Series:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def judge_documents(docs: DataFrame, rules: QualityRules, prefix: str = "") -> DataFrame:
    """``docs`` with the struct column ``<prefix>rules``: the statistics, ``base_failed``, ``score`` and ``kept``.

    A missing or empty text has no words and fails the base rules.  Repeated rows are judged alike, and an
    empty table gives an empty result.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf(T.StructType([*_STATS_TYPE.fields, T.StructField("base_failed", T.BooleanType(), False),
                                T.StructField("score", T.DoubleType(), False), T.StructField("kept", T.BooleanType(), False)]))
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([text_statistics(t) for t in texts], columns=_STATS_TYPE.names)
        out["base_failed"] = _base_failed(out)
        out["score"] = rules.forest.scores(_points(out)) if rules.forest and len(out) else 0.0
        out["kept"] = ~out["base_failed"] & (out["score"] <= rules.threshold)
        return out

    return docs.withColumn(f"{prefix}rules", judge("text"))


def keep_good_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The documents that pass the rules, with their own columns only."""
    return judge_documents(docs, rules, "_quality_").where("_quality_rules.kept").select(*docs.columns)
