"""Runs of repeated words against a search through every period, and on odd texts.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cinemetric.llm.periodic_runs import lyndon_lengths, repeated_runs, text_runs


def plain_runs(words):
    """Every period in turn: the longest stretches in which all words equal those a period earlier."""
    runs, size = [], len(words)
    for period in range(1, size):
        start = 0
        while start + period < size:
            stop = start + period
            while stop < size and words[stop] == words[stop - period]:
                stop += 1
            shorter = any(all(words[i] == words[i - q] for i in range(start + q, stop)) for q in range(1, period))
            if stop - start >= max(6, 4 * period) and not shorter:
                runs.append((start, stop - start, period))
            start = stop - period + 1
    runs.sort(key=lambda run: (run[0], run[2]))
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, b" ".join(word for i, word in enumerate(words) if i not in dropped)


def looping_text(draw):
    words = []
    for _ in range(draw.randint(0, 4)):
        phrase = [draw.choice([b"a", b"b", b"ab", b"\xc3\xa9"]) for _ in range(draw.randint(1, 9))]
        words += (phrase * draw.randint(1, 8))[: draw.randint(1, 60)]
    return words


def test_equals_search_through_every_period():
    draw = random.Random(3)
    texts = [looping_text(draw) for _ in range(3000)]
    found = text_runs([b"  ".join(words) for words in texts])
    for words, result in zip(texts, found):
        assert result == plain_runs(words), words


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-2, 2), max_size=40))
def test_lyndon_lengths(symbols):
    def is_lyndon(word):
        return all(word < word[i:] for i in range(1, len(word)))

    expected = [max(k for k in range(1, len(symbols) - i + 1) if is_lyndon(symbols[i : i + k])) for i in range(len(symbols))]
    assert lyndon_lengths(np.array(symbols, dtype=np.int64)).tolist() == expected


def test_very_long_texts():
    for words in ([b"la"] * 200_000, [b"%d" % i for i in range(5_000)] * 20, [b"ab"[i % 3 // 2 : i % 3 // 2 + 1] for i in range(100_000)]):
        (runs, collapsed), = text_runs([b" ".join(words)])
        period = len(set(words)) if len(set(words)) != 2 else 3
        assert runs == [(0, len(words), period)] and collapsed == b" ".join(words[:period])


def test_odd_tables(spark):
    schema = "doc_id long, text string, runs string, row string, collapsed string"
    rows = [(1, "x " * 6), (1, "x " * 6), (None, None), (2, ""), (3, " \n\t"), (4, "\u00a0 " * 7), (5, "one two")]
    table = spark.createDataFrame([(i, t, "r", "r", "c") for i, t in rows], schema)
    found = sorted((str(r.row.doc_id), [tuple(run) for run in r.runs], r.collapsed) for r in repeated_runs(table).collect())
    assert found == [
        ("1", [(0, 6, 1)], "x"), ("1", [(0, 6, 1)], "x"), ("2", [], ""), ("3", [], ""), ("4", [(0, 7, 1)], "\u00a0"),
        ("5", [], "one two"), ("None", [], ""),
    ]
    assert repeated_runs(table.where("false")).count() == 0
