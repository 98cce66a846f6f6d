"""Groups of near duplicates against a comparison of all pairs, and rows with repeated or missing ids.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import drop_near_duplicates
from cinemetric.llm.near_duplicates import near_duplicate_groups


def _edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"x{rng.randrange(10**6)}"
    return words


def _texts(seed: int) -> list[str]:
    """Copies of a few texts with up to four changed words, copies of copies, and a passage that unlike texts share."""
    rng = random.Random(seed)
    texts = []
    for _ in range(4):
        words = [f"w{rng.randrange(5000)}" for _ in range(150)]
        texts.append(words)
        for _ in range(12):
            words = _edited(rng.choice([texts[-1], words]), rng.randrange(5), rng)
            texts.append(words)
    shared = [f"s{i}" for i in range(60)]
    texts += [shared + [f"v{rng.randrange(10**6)}" for _ in range(40)] for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def _components(texts: list[str]) -> list[int]:
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    found = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((found[a], found[b]))
                found = [low if c == high else c for c in found]
    return found


@pytest.mark.parametrize("seed", range(2))
def test_groups_equal_those_of_all_pairs(spark, seed):
    texts = _texts(seed)
    rows = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)] == _components(texts)


def test_rows_with_repeated_or_missing_ids(spark):
    same, other = "one two three four five six seven", "a quite different text that nothing else repeats"
    rows = [(None, same), (1, same), (1, same), (1, other), (2, other + "!"), (3, None), (3, None), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(docs.limit(2)).collect()}
    assert found == {(None, 1, False), (1, 1, True)}
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, same), (1, other), (2, other + "!"), (3, None), (3, None), (None, "alone here")], key=str)
