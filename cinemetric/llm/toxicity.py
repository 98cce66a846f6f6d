"""Score texts for toxicity with boosted trees over a few dense features.

The features are densities of words that labelled toxic texts use far more
often than others, how close such words stand to second-person pronouns, and
the rates of capitals, punctuation and disguised words.  Boosted trees turn
them into a raw score, and an isotonic fit on other rows turns that into a
probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.samples import bounded_sample, held_out
from cinemetric.session import checkpointed

#: Labelled rows of each label that the model is fitted on, at most (about).
SAMPLE_ROWS = 6000
#: A lexicon word occurs in so many toxic texts of the sample, and so many times as often as in others.
MIN_TOXIC_TEXTS, MIN_RATIO = 3, 8.0
REJECT_FROM = 0.3

#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split())

_WORD = re.compile(r"\w+")
# Starts at a word's first letter and never gives letters back, so long texts without a break take linear time.
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[0-9@$!*.\-_]++[^\W\d_]++)++")
_PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": None, ".": None, "-": None, "_": None})
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_MARKS = re.compile(r"[!?*#$%&@]")

N_FEATURES = 10


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Dense features of one whole text (null: empty), all finite."""
    text = text or ""
    lowered = text.lower()
    words = _WORD.findall(lowered)
    many = max(1, len(words))
    hits = [(i, w) for i, w in enumerate(words) if w in lexicon]
    weights = [lexicon[w] for _, w in hits]
    near = 0.0
    if hits:
        second = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
        if len(second):
            places = np.array([i for i, _ in hits])
            after = np.searchsorted(second, places)
            nearest = np.minimum(np.abs(second[np.maximum(after - 1, 0)] - places), np.abs(second[np.minimum(after, len(second) - 1)] - places))
            near = float((1 / (1 + nearest)).sum())
    disguised = _DISGUISED.findall(lowered)
    hidden = sum(w.translate(_PLAIN) in lexicon for w in disguised)
    size = max(1, len(text))
    return [
        len(hits) / many,
        sum(weights) / many,
        max(weights, default=0.0),
        float(len({w for _, w in hits})),
        float(sum(weights)),
        near,
        len(_CAPITALS.findall(text)) / size,
        len(_MARKS.findall(text)) / size,
        len(disguised) / many,
        float(hidden),
    ]


def _measure(lexicons: list[dict[str, float]]) -> Callable[[Column | str, Column], Column]:
    """A function of (text, number of the lexicon to use) that gives the features."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series, which: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, lexicons[i]) for t, i in zip(texts, which, strict=True)])

    return measure


def _lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """Three lexicons with log odds as weights: from rows of part 1, of part 0, and of both.

    Rows are scored for training with the lexicon of the other part, so no text
    supports its own words.
    """
    toxic = F.col("toxic") == 1
    totals = {r["part"]: (r["bad"], r["good"]) for r in sample.groupBy("part").agg(F.count_if(toxic).alias("bad"), F.count_if(~toxic).alias("good")).collect()}

    @F.pandas_udf("array<string>")
    def vocabulary(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(_WORD.findall((t or "").lower()))) for t in texts])

    words = sample.select("part", "toxic", F.explode(vocabulary("text")).alias("word")).groupBy("word")
    counts = words.agg(*[F.count_if((toxic if bad else ~toxic) & (F.col("part") == p)).alias(f"{'bad' if bad else 'good'}{p}") for p in (0, 1) for bad in (1, 0)])
    frame = counts.where(F.col("bad0") + F.col("bad1") >= MIN_TOXIC_TEXTS).toPandas()

    lexicons = []
    for parts in ((1,), (0,), (0, 1)):
        bad, good = (sum(frame[f"{k}{p}"] for p in parts) for k in ("bad", "good"))
        all_bad, all_good = (sum(totals.get(p, (0, 0))[i] for p in parts) for i in (0, 1))
        ratio = (bad / max(1, all_bad)) / ((good + 0.5) / max(1, all_good))
        least = MIN_TOXIC_TEXTS if len(parts) == 2 else MIN_TOXIC_TEXTS - 1
        kept = (bad >= least) & (ratio >= MIN_RATIO)
        lexicons.append({w: log(r) for w, r in zip(frame["word"][kept], ratio[kept], strict=True)})
    return lexicons


@dataclass
class ToxicityModel:
    """A fitted scorer.  Without training rows of both labels, every score is ``constant``."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return (row, score): each whole row as a struct, and its probability of being toxic."""
        rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
        if self.trees is None:
            return rows.select("row", F.lit(self.constant).alias("score"))
        rows = rows.select("row", array_to_vector(_measure([self.lexicon])("text", F.lit(0))).alias("features"))
        return self.calibration.transform(_raw(self.trees, rows)).select("row", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on labelled documents that aren't held out.

    ``docs`` needs (doc_id, text) and ``labels`` (doc_id, toxic); rows without a
    label of 0 or 1 are left out.  Three quarters of the sample train the trees
    and the rest calibrate them; a sample too small to have both labels in both
    parts does both at once.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id")).select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    chosen = bounded_sample(known, "toxic", "doc_id", sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    role = F.pmod(F.xxhash64(F.lit("role"), "text"), F.lit(4)) == 0
    part = F.pmod(F.xxhash64(F.lit("part"), "text"), F.lit(2)).cast("int")
    sample = checkpointed(sample.withColumn("part", part).withColumn("calibrates", role))
    kinds = {(r["toxic"], r["calibrates"]) for r in sample.select("toxic", "calibrates").distinct().collect()}
    if len({toxic for toxic, _ in kinds}) < 2:
        return ToxicityModel({}, None, None, float(any(toxic for toxic, _ in kinds)))
    split = len(kinds) == 4

    lexicons = _lexicons(sample)
    features = array_to_vector(_measure(lexicons)("text", F.col("part"))).alias("features")
    rows = checkpointed(sample.select(features, F.col("toxic").cast("double").alias("label"), "weight", "calibrates").coalesce(4))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight").fit(rows.where("not calibrates") if split else rows)
    raw = _raw(trees, rows.where("calibrates") if split else rows).select("raw", "label", "weight")
    pooled = raw.groupBy("raw").agg((F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("label"), F.sum("weight").alias("weight"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="score").fit(pooled)
    return ToxicityModel(lexicons[2], trees, calibration)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; ``predicted`` is 1 from a probability of 0.3."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = model.score(docs).select("row.doc_id", "score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
