"""Searches and plans against brute force, on small random inputs."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from cinemetric.llm.packing import plan
from cinemetric.llm.segmentation import MODEL_FILE, SPACE, PieceLattice


@pytest.mark.parametrize("word", ["the", "nation", "Größe,", "aaaa", "x\ny"])
def test_segmentations_equal_enumeration(word):
    lattice = PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), best=5)

    def all_scores(text: str) -> list[float]:
        if not text:
            return [0.0]
        found = [lattice.pieces[text[:n]][0] + rest for n in range(1, len(text) + 1) if text[:n] in lattice.pieces for rest in all_scores(text[n:])]
        if text[0] not in lattice.pieces:
            found += [lattice.byte_score * len(text[0].encode()) + rest for rest in all_scores(text[1:])]
        return found

    assert np.allclose([score for score, _ in lattice.word(SPACE + word)], sorted(all_scores(SPACE + word), reverse=True)[:5])


@pytest.mark.parametrize("text", ["", " ", "two  spaces ", "▁ mark a▁b", "naïve \x00 \U0001f600 word word", "b" * 100_000, "ab" * 3_000 + " " + "z" * 5_000])
def test_segmentations_decode_to_the_text(text):
    lattice = PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    found = lattice.encode(text)
    assert all(lattice.decode(ids) == text.encode() for _, ids in found)
    assert [score for score, _ in found] == sorted((score for score, _ in found), reverse=True)


@pytest.mark.parametrize("seed", range(20))
def test_plan_fills_sequences_without_gaps(seed):
    random = np.random.default_rng(seed)
    counts = {int(n): int(random.integers(1, 50)) for n in random.integers(1, 65, 20)}
    filled: dict[int, dict[int, int]] = {}
    placed = dict.fromkeys(counts, 0)
    for length, rank, each, first, offset in sorted(plan(counts, 64)):
        after = [r for n, r, *_ in plan(counts, 64) if n == length and r > rank]
        for i in range(min(after, default=counts[length]) - rank):
            filled.setdefault(first + i // each, {})[offset + i % each * length] = length
            placed[length] += 1
    assert placed == counts
    for pieces in filled.values():
        end = 0
        for offset in sorted(pieces):
            assert offset == end
            end += pieces[offset]
        assert end <= 64
