"""Identify languages by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed runs of one to three letters.  A
multinomial logistic regression learns one weight per n-gram and language by
follow-the-regularised-leader, whose elastic-net penalty leaves most weights at
zero.  A temperature, fitted on rows that the weights haven't seen, makes the
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.samples import bounded_sample, held_out

#: Training rows of each language, at most (about).
SAMPLE_ROWS = 1000
UNKNOWN = "und"
BUCKET_BITS = 15
LONGEST = 3
#: Code points handled at once, which bounds the memory that a long text takes.
SEGMENT = 1 << 20

_BUCKETS = 1 << BUCKET_BITS
_ODD = np.uint32(0x9E3779B1)
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter; made once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a whole text, and how often each occurs.

    Letters are taken in lower case and everything between words as one space.
    Without letters, both arrays are empty.
    """
    lowered = (text or "").lower()
    counts = np.zeros(_BUCKETS, dtype=np.int64)
    for at in range(0, len(lowered), SEGMENT):
        codes = np.frombuffer(lowered[max(0, at - LONGEST + 1) : at + SEGMENT].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = _is_letter()[codes]
        codes = np.where(letter, codes, np.uint32(32))[letter | np.concatenate(([False], letter[:-1]))]
        grams = codes
        for n in range(1, LONGEST + 1):
            if n > 1:
                grams = grams[:-1] * _ODD + codes[n - 1 :]
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
            counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=_BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Languages, the n-grams' inverse document frequencies, their weights per language, and a temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[grams]
        return values / (np.linalg.norm(values) or 1.0)

    def probabilities(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.vector(grams, counts) @ self.weights[grams] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters or languages."""
        grams, counts = ngram_counts(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        chances = self.probabilities(grams, counts)
        best = int(chances.argmax())
        return self.languages[best], float(min(1.0, chances[best]))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, rate: float = 2.0, l1: float = 0.02, l2: float = 0.02
) -> np.ndarray:
    """Weights of a multinomial logistic regression, learned one row at a time.

    Rows are (n-grams, values, class).  Each weight follows from its gradients
    so far, under penalties on its size (``l1``) and square (``l2``).
    """
    sums, squares = np.zeros((2, _BUCKETS, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(sums[at]) * np.maximum(np.abs(sums[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            grams, values, label = rows[i]
            now = weights(grams)
            error = softmax(values @ now)
            error[label] -= 1
            gradient = np.outer(values, error)
            grown = squares[grams] + gradient**2
            sums[grams] += gradient - (np.sqrt(grown) - np.sqrt(squares[grams])) / rate * now
            squares[grams] = grown
    return weights(slice(None))


def _best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, from 1/20 to 20."""
    choices = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many texts there are, and in how many each hashed n-gram occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(_BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[ngram_counts(text)[0]] += 1
            rows += len(batch)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"gram": np.append(found, -1), "texts": np.append(seen[found], rows)})

    totals = texts.select("text").mapInPandas(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).toPandas()
    frequencies = np.zeros(_BUCKETS, dtype=np.int64)
    known = totals[totals["gram"] >= 0]
    frequencies[known["gram"]] = known["texts"]
    return int(totals.loc[totals["gram"] < 0, "texts"].sum()), frequencies


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on (id, text, lang); rows without a language or with a null text don't count.

    N-gram statistics come from all rows.  The weights are learned from about
    ``sample_rows`` rows of each language, a fifth of which set the temperature.
    """
    labelled = labelled.where("lang is not null and text is not null")
    total, frequencies = document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + frequencies)) + 1

    @F.pandas_udf("grams array<int>, counts array<int>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([ngram_counts(t) for t in texts], columns=["grams", "counts"])

    sample = bounded_sample(labelled, "lang", "id", sample_rows)
    frame = sample.select("lang", F.xxhash64("text").alias("name"), features("text").alias("f")).select("lang", "name", "f.*").toPandas()
    frame = frame[frame["grams"].map(len) > 0].sort_values(["name", "lang"])
    languages = sorted(frame["lang"].unique())
    model = LanguageModel(languages, idf, np.zeros((_BUCKETS, max(1, len(languages)))))
    rows = [(g, model.vector(g, c), languages.index(lang)) for g, c, lang in zip(frame["grams"], frame["counts"], frame["lang"], strict=True)]
    if rows:
        model.weights = follow_the_leader([r for i, r in enumerate(rows) if i % 5], len(languages))
        unseen = rows[::5]
        model.temperature = _best_temperature(np.array([v @ model.weights[g] for g, v, _ in unseen]), np.array([label for *_, label in unseen]))
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Return (row, lang_pred, score): each whole row as a struct, its language and the probability of that."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), predict(text_col).alias("p")).select("row", "p.*")


def fit_document_languages(docs: DataFrame) -> LanguageModel:
    """Fit on the documents that aren't held out."""
    return fit_languages(docs.where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), "text", "lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), fit_document_languages(docs))
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
