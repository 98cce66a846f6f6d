"""Judge text quality with a learned list of readable threshold rules.

Rules are learned from labelled texts' statistics by sequential covering: each
rule grows one threshold at a time until it covers poor texts only, loses the
thresholds that don't hold up on other rows, and takes the rows that it covers
with it.  The finished list is one conditional SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.samples import bounded_sample
from cinemetric.llm.words import window_hashes, word_hashes

WINDOW_WORDS = 8
MIN_WORDS, MAX_REPEATED = 20, 30  # words, and per cent of words
#: Labelled rows of either quality that the rules are learned from, at most (about).
SAMPLE_ROWS = 10_000
#: A rule must be right about this share of the rows that it was pruned on.
MIN_PRECISION = 0.9

_SPACES = b" \t\n\r\x0b\x0c"
_NO_CHARACTER = bytes(range(0x80, 0xC0)) + _SPACES  # continuation bytes and white space
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside eight-word windows that occur more than once in the text."""
    windows = window_hashes(hashes, WINDOW_WORDS)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    equal = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows) + WINDOW_WORDS, dtype=np.int64)
    found = np.unique(np.concatenate((order[1:][equal], order[:-1][equal])))
    twice[found] += 1
    twice[found + WINDOW_WORDS] -= 1
    return int((np.cumsum(twice) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The statistics named in ``COUNTS`` for one whole text (null: all 0)."""
    text = text or b""
    hashes = word_hashes(text)
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return (
        len(hashes),
        len(text.translate(None, _NO_CHARACTER)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
    )


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return (row, and the columns in ``COUNTS``): each whole row as a struct, and its text's statistics."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS))

    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    return docs.select(row, measure(F.col(text_col).cast("binary")).alias("counts")).select("row", "counts.*")


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


def features() -> dict[str, Column]:
    """What rules may ask about, as expressions over the counts."""
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": _share("word_chars", "n_words"),
        "symbols_per_word": _share("n_symbols", "n_words"),
        "duplicate_lines": _share("n_dup_lines", "n_lines"),
        "repeated_words": _share("n_repeat_words", "n_words"),
        "capitals": _share("n_capitals", "word_chars"),
    }


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature."""

    feature: str
    above: bool
    threshold: float

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Sequence[Condition], rows: pd.DataFrame) -> np.ndarray:
    return reduce(np.logical_and, (c.covers(rows) for c in rule), np.ones(len(rows), dtype=bool))


def _grow(rows: pd.DataFrame, poor: np.ndarray) -> Rule:
    """Add the threshold with the best information gain until only poor rows are left."""
    rule: list[Condition] = []
    inside = np.ones(len(rows), dtype=bool)
    while (inside & ~poor).any():
        before = np.log2(poor[inside].mean())
        best, best_gain = None, 1e-9
        for name in features():
            for threshold in np.unique(np.quantile(rows.loc[inside, name], np.linspace(0.02, 0.98, 49))):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    left = inside & condition.covers(rows)
                    good = (left & poor).sum()
                    if good and (gain := good * (np.log2(good / left.sum()) - before)) > best_gain:
                        best, best_gain = condition, gain
        if best is None:
            break
        rule.append(best)
        inside &= best.covers(rows)
    return tuple(rule)


def _prune(rule: Rule, rows: pd.DataFrame, poor: np.ndarray) -> tuple[Rule, float]:
    """Cut the last thresholds off where that makes the rule no worse on other rows; with its precision there."""

    def worth(cut: Rule) -> tuple[float, float]:
        inside = _covered(cut, rows)
        good, all_rows = (inside & poor).sum(), inside.sum()
        return (2 * good - all_rows) / (all_rows + 1), good / max(1, all_rows)

    best = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda cut: (worth(cut)[0], -len(cut)), default=())
    return best, worth(best)[1] if best else 0.0


def learn_rules(rows: pd.DataFrame, poor: np.ndarray) -> list[Rule]:
    """An ordered list of rules that cover poor rows; every third row is kept for pruning.

    Empty if there are no poor rows, or none that a reliable rule covers.
    """
    rules: list[Rule] = []
    test = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), dtype=bool)
    while (left & poor & ~test).any():
        grow, check = left & ~test, left & test
        rule, precision = _prune(_grow(rows[grow].reset_index(drop=True), poor[grow]), rows[check], poor[check])
        covered = _covered(rule, rows) & left
        if not rule or precision < MIN_PRECISION or not (covered & poor).any():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def keep_expression(rules: Sequence[Rule]) -> Column:
    """The list as a conditional expression: false from the first rule that fits, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(reduce(Column.__and__, (c.column() for c in rule)), F.lit(False)).otherwise(verdict)
    return verdict


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from documents (doc_id, text) and labels (doc_id, quality), where 0 means poor."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = bounded_sample(known, "quality", "doc_id", sample_rows)
    rows = with_counts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality"))
    frame = rows.select(F.xxhash64("row.doc_id").alias("order"), "row.quality", *[c.alias(n) for n, c in features().items()]).toPandas()
    frame = frame.sort_values("order").reset_index(drop=True)
    return learn_rules(frame, (frame["quality"] == 0).to_numpy())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of all documents, whether these fail the fixed limits, and whether the document is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rules = fit_quality_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return with_counts(docs).select("row.doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & keep_expression(rules)).alias("kept"))
