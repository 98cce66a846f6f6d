"""Find stretches of text that repeat themselves over and over, such as a phrase or a page said many times in a row.

A run is a stretch of words with a period: every word equals the one a period
earlier.  Each run holds a root, a Lyndon word one period long, which is the
longest Lyndon word at its place under some order of the words or under the
reversed one.  Grouping, the first phase of a suffix sorter, yields the lengths
of all longest Lyndon words without sorting suffixes; done under both orders it
gives every root, and comparing what precedes and follows a root with the text
one period away extends it to its run.

Only words inside five-word windows that occur twice in their text are
examined: a run of six words or more with four periods or more holds no others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.words import mixed, window_hashes

MIN_WORDS, MIN_PERIODS = 6, 4
_WINDOW = 5
#: Texts are examined together until they reach this many words.
_BLOCK_WORDS = 500_000

Run = tuple[int, int, int]  # first word, length and period


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of a sequence of integers.

    Places are grouped by the prefix known to be Lyndon, at first one symbol.
    From the greatest group down, the prefix of a finished group is appended to
    the nearest earlier place that isn't finished; such places move to a new
    group just above their old one, the more often appended the higher.
    """
    size = len(symbols)
    names, first_group = np.unique(symbols, return_inverse=True)
    group_of = [-1, *first_group.tolist()]  # places count from 1; 0 lies before the sequence
    members: list[list[int]] = [[] for _ in names]
    for place in range(1, size + 1):
        members[group_of[place]].append(place)
    lower, upper = list(range(-1, len(names) - 1)), list(range(1, len(names) + 1))
    lengths = [1] * (size + 1)
    open_from = list(range(size + 1))  # leads to the nearest place at or before this one that isn't finished
    group = len(names) - 1
    while group >= 0:
        own = [place for place in members[group] if group_of[place] == group]
        for place in own:
            open_from[place] = place - 1
        appended: dict[int, int] = {}
        for place in own:
            before = place - 1
            while open_from[before] != before:
                open_from[before] = open_from[open_from[before]]
                before = open_from[before]
            if before:
                appended[before] = appended.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in appended.items():
            lengths[place] += times * lengths[own[0]]
            moved.setdefault((times, group_of[place]), []).append(place)
        for (_, old), places in sorted(moved.items(), reverse=True):
            new, above = len(members), upper[old]
            members.append(places)
            lower.append(old)
            upper.append(above)
            lower[above] = upper[old] = new
            for place in places:
                group_of[place] = new
        group = lower[group]
    return np.array(lengths[1:], dtype=np.int64)


def _common_prefix(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    size, start, step = min(len(left), len(right)), 0, 16
    while start < size:
        stop = min(size, start + step)
        differs = left[start:stop] != right[start:stop]
        if differs.any():
            return start + int(differs.argmax())
        start, step = stop, 2 * step
    return size


def find_runs(symbols: np.ndarray) -> list[Run]:
    """All runs of at least six symbols and four periods, by start and period."""
    size = len(symbols)
    runs: set[Run] = set()
    for ordered in (symbols, -symbols):
        periods = lyndon_lengths(ordered)
        places = np.flatnonzero(np.arange(size) + 2 * periods <= size)
        # A root is followed by itself; comparing a few of its symbols rules out most other places.
        for offset in (0 * periods, periods - 1, periods // 2, periods // 3):
            here = places + offset[places]
            places = places[symbols[here] == symbols[here + periods[places]]]
        reached: dict[int, int] = {}  # by period, the end of the last stretch that was extended
        for place, period in zip(places.tolist(), periods[places].tolist()):
            if place + period <= reached.get(period, 0):
                continue
            stop = place + period + _common_prefix(symbols[place:], symbols[place + period :])
            start = place - _common_prefix(symbols[:place][::-1], symbols[: place + period][::-1])
            reached[period] = stop
            if stop - start >= max(MIN_WORDS, MIN_PERIODS * period):
                runs.add((start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _repeating_stretches(symbols: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of all maximal stretches whose five-word windows each occur twice or more in their text."""
    windows = window_hashes(symbols.astype(np.uint64), _WINDOW)
    if not len(windows):
        return
    windows = mixed(windows + text_of[: len(windows)].astype(np.uint64))
    inside = np.flatnonzero(text_of[: len(windows)] == text_of[_WINDOW - 1 :])
    order = inside[np.argsort(windows[inside], kind="stable")]
    equal = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows) + 2, dtype=np.int8)
    twice[order[1:][equal] + 1] = twice[order[:-1][equal] + 1] = 1
    edges = np.diff(twice)
    # Windows at the end of one text and the start of the next are never neighbours: those across the border don't count.
    for start, stop in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
        if stop - start + _WINDOW - 1 >= MIN_WORDS:
            yield int(start), int(stop) + _WINDOW - 1


def text_runs(texts: list[bytes]) -> list[tuple[list[Run], bytes]]:
    """The runs of each text, and its words joined by spaces without those that a run repeats."""
    numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__)
    words = [text.split() for text in texts]
    sizes = np.array([len(own) for own in words], dtype=np.int64)
    first = np.concatenate(([0], np.cumsum(sizes)))
    symbols = np.fromiter((numbers[word] for own in words for word in own), dtype=np.int64, count=int(first[-1]))
    text_of = np.repeat(np.arange(len(texts)), sizes)
    found: defaultdict[int, list[Run]] = defaultdict(list)
    for start, stop in _repeating_stretches(symbols, text_of):
        text = int(text_of[start])
        found[text] += [(start - int(first[text]) + at, length, period) for at, length, period in find_runs(symbols[start:stop])]
    results = []
    for text, own in enumerate(words):
        runs = sorted(found[text], key=lambda run: (run[0], run[2])) if text in found else []
        if runs:
            repeats = np.zeros(len(own) + 1, dtype=np.int64)
            for at, length, period in runs:
                repeats[at + period] += 1
                repeats[at + length] -= 1
            own = [own[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
        results.append((runs, b" ".join(own)))
    return results


_FOUND = pa.struct([
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed", pa.string()),
])


def _found(texts: pa.Array) -> pa.Array:
    results, block, words = [], [], 0
    for text in texts:
        block.append(text.as_py() or b"")
        words += len(block[-1]) // 5
        if words >= _BLOCK_WORDS:
            results += text_runs(block)
            block, words = [], 0
    results += text_runs(block)
    fields = _FOUND.field("runs").type.value_type
    runs = [[dict(zip(fields.names, run)) for run in own] for own, _ in results]
    collapsed = pa.array([text for _, text in results], pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([pa.array(runs, _FOUND.field("runs").type), collapsed], ["runs", "collapsed"])


def repeated_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, runs, collapsed) of every row: the runs of its whole text, and the text without their repeats.

    ``row`` holds all columns of the input.  ``runs`` lists (start, length,
    period), counted in words from 0, by start and period: every maximal run of
    at least six words and four periods.  ``collapsed`` joins by single spaces
    the words that no run contains after its first period.  A text that is null,
    empty or without words has no runs and collapses to the empty string.
    """
    found = F.arrow_udf(_found, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    rows = docs.select(F.struct("*").alias("row"), found(F.col(text_col).cast("binary")).alias("found"))
    return rows.select("row", "found.runs", "found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one (the first among equals), and checksums of runs and collapsed text."""
    rows = repeated_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("size"), run["start"], run["period"])))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return rows.withColumn("longest", longest).select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.size")).alias("length"),
        "longest.period",
        F.floor(-1000 * F.col("longest.size") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
