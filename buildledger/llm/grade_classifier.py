"""Document grades by ordinal regression: one weight for each hashed word, and ordered thresholds.

The chance that a document's grade lies above ``k`` is the logistic function of its summed weights plus a
threshold for ``k``.  All thresholds are fitted together: each rated document asks "above ``k``?" once for every
``k``, with the weights shared, which makes an ordinary logistic regression that Spark fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from buildledger.llm.common import prepare, rated_documents

FEATURES = 1 << 17


def _hashing() -> HashingTF:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_tokens", outputCol="_features")


def tokens(text: Column) -> Column:
    """The distinct words of a text, and the shapes of its words: what is left when letters are made alike."""
    text = F.coalesce(text, F.lit(""))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Lu}+", "A"), r"\p{Ll}+", "a"), r"\p{N}+", "0")
    return F.concat(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")),
                    F.transform(F.array_distinct(F.split(shape, r"\s+")), lambda s: F.concat(F.lit("shape "), s)))


def _threshold(k: int) -> str:
    return f"grade above {k}"


@dataclass
class GradeModel:
    """The fitted weights, and for each grade but the highest the threshold to lie above it."""

    weights: LogisticRegressionModel
    thresholds: list[float]


def fit_grades(docs: DataFrame, ratings: DataFrame, top_grade: int, max_rated: int = 20_000,
               penalty: float = 2e-4, partitions: int = 6) -> GradeModel | None:
    """Fit to at most ``max_rated`` ratings (``doc_id``, ``grade`` from 0 to ``top_grade``); None without any.

    The L1 ``penalty`` leaves weight only to words that tell grades apart.
    """
    prepare(docs.sparkSession)
    rated = rated_documents(docs, ratings.select("doc_id", "grade"), max_rated).select("grade", tokens(F.col("text")).alias("own"))
    rated = rated.limit(max_rated).repartition(partitions).checkpoint()
    if rated.isEmpty():
        return None
    asked = rated.select("own", "grade", F.explode(F.sequence(F.lit(0), F.lit(top_grade - 1))).alias("k")).select(
        F.concat("own", F.array(F.concat(F.lit("grade above "), F.col("k").cast("string")))).alias("_tokens"),
        (F.col("grade") > F.col("k")).cast("double").alias("label"))
    regression = LogisticRegression(featuresCol="_features", regParam=penalty, elasticNetParam=1.0, standardization=False,
                                    maxIter=30, family="binomial", aggregationDepth=2)
    model = regression.fit(_hashing().transform(asked).select("_features", "label"))
    thresholds = [float(model.coefficients[_hashing().indexOf(_threshold(k))]) for k in range(top_grade)]
    for k in range(1, top_grade):  # a higher grade is never likelier to be passed
        thresholds[k] = min(thresholds[k], thresholds[k - 1])
    return GradeModel(model, thresholds)


def grade_documents(docs: DataFrame, model: GradeModel | None, min_chance: float = 0.5) -> DataFrame:
    """``docs`` with the struct ``grading``: ``expected_grade``, ``top_chance`` and ``kept``.

    ``top_chance`` is the chance of the highest grade, and documents that reach ``min_chance`` are kept.  A
    missing text is graded like an empty one.  An input column named ``grading`` is replaced.  Without a model both numbers are null and all are kept.
    """
    prepare(docs.sparkSession)
    if model is None:
        return docs.drop("grading").withColumn("grading", F.struct(F.lit(None).cast("double").alias("expected_grade"),
                                                   F.lit(None).cast("double").alias("top_chance"), F.lit(True).alias("kept")))
    row = docs.select(F.struct(*docs.columns).alias("_own"), tokens(F.col("text")).alias("_tokens")) if docs.columns else docs
    scored = model.weights.setRawPredictionCol("_margin").setProbabilityCol("").setPredictionCol("").transform(
        _hashing().transform(row).drop("_tokens"))
    margin = vector_to_array("_margin")[1]
    above = [1 / (1 + F.exp(-(F.col("_sum") + t))) for t in model.thresholds]
    own = [F.col("_own")[c].alias(c) for c in docs.columns if c != "grading"]
    return scored.select("_own", margin.alias("_sum")).select(*own, F.struct(
        sum(above[1:], above[0]).alias("expected_grade"), above[-1].alias("top_chance"),
        (above[-1] >= min_chance).alias("kept")).alias("grading"))


def keep_high_grades(docs: DataFrame, model: GradeModel | None, min_chance: float = 0.5) -> DataFrame:
    """The documents whose chance of the highest grade reaches ``min_chance``, with their own columns only."""
    row = docs.select(F.struct(*docs.columns).alias("_doc"), "text")
    return grade_documents(row, model, min_chance).where("grading.kept").select("_doc.*")
