"""The best segmentations of texts into the pieces of a SentencePiece vocabulary.

Per word, a forward Viterbi pass finds the best score of every prefix.  Those
scores are exact estimates of what is still to come for an A* search that runs
from the word's end to its start, so complete segmentations appear in order of
score.  Pieces don't span words, so the best lists of a text's words combine
into the best list of the text.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache
from math import inf, log
from operator import itemgetter
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
BEST = 2
SPACE = "▁"
#: Characters of the words whose segmentations a worker remembers; it starts afresh when full.
CACHE_CHARACTERS = 4_000_000

_WHOLE = itemgetter(0)

Segmentation = tuple[float, list[int]]
#: A word's best score, what its second-best segmentation loses, and all its best ones as (score, ids as little-endian 32-bit bytes).
Known = tuple[float, float, list[tuple[float, bytes]]]


class PieceLattice:
    """Scores and ids of a vocabulary's pieces, and the n best ways to spell a text with them.

    The vocabulary orders its pieces by how early they were merged, which stands
    in for frequency: a piece's log probability follows from its rank by Zipf's
    law.  Characters without a piece are spelled as bytes.
    """

    def __init__(self, path: str, best: int = BEST):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.best = best
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        total = log(sum(1 / (rank + 1) for rank in range(len(plain))))
        order = sorted(plain, key=lambda i: -model.get_score(i))
        self.pieces = {self.names[i]: (-log(rank + 1) - total, i) for rank, i in enumerate(order) if SPACE not in self.names[i][1:]}
        self.bytes = {int(n[3:5], 16): i for i, n in enumerate(self.names) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.byte_score = -log(len(plain) + 1) - total - 5
        #: Score and id by piece, and None for strings that only begin longer pieces.
        self.starting = {name[:n]: self.pieces.get(name[:n]) for name in self.pieces for n in range(1, len(name) + 1)}
        self.spellings = [bytes([self.byte_of[i]]) if i in self.byte_of else n.replace(SPACE, " ").encode() for i, n in enumerate(self.names)]
        self.words: dict[str, Known] = {}
        self.characters = 0

    def word(self, word: str) -> list[Segmentation]:
        """The best segmentations of a word, whose first character may be the space mark.

        As estimates are exact, every path on the agenda is sure to end in a
        segmentation of its estimated score, and no two in the same one.  The agenda
        therefore never needs more paths than there are segmentations left to find.
        """
        size, known = len(word), self.starting.get
        ending: list[list[tuple[int, tuple[float, int]]]] = [[] for _ in range(size + 1)]
        score = [0.0] + [-1e30] * size
        for start in range(size):
            before = score[start]
            if not known(word[start]):
                piece = self.byte_score * len(word[start].encode("utf-8", "replace")), -1
                ending[start + 1].append((start, piece))
                score[start + 1] = max(score[start + 1], before + piece[0])
            for end in range(start + 1, size + 1):
                piece = known(word[start:end], 0)
                if piece:
                    ending[end].append((start, piece))
                    whole = before + piece[0]
                    if whole > score[end]:
                        score[end] = whole
                elif piece == 0:  # None only begins longer pieces
                    break
        found: list[Segmentation] = []
        agenda: list[tuple[float, int, float, tuple]] = [(score[size], size, 0.0, ())]
        room = self.best
        while agenda:
            whole, at, behind, path = agenda.pop(0)
            if not at:
                found.append((whole, self._ids(word, path)))
                room -= 1
                continue
            least = -inf
            for start, piece in ending[at]:
                tail = piece[0] + behind
                whole = score[start] + tail
                if whole > least:
                    agenda.append((whole, start, tail, (piece[1], start, path)))
                    if len(agenda) > 1:
                        agenda.sort(key=_WHOLE, reverse=True)
                        del agenda[room:]
                        if len(agenda) == room:
                            least = agenda[-1][0]
        return found

    def _ids(self, word: str, path: tuple) -> list[int]:
        ids = []
        while path:
            piece, start, path = path
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in word[start].encode("utf-8", "replace")]
        return ids

    def _known(self, word: str) -> Known:
        if self.characters > CACHE_CHARACTERS:
            self.words.clear()
            self.characters = 0
        self.characters += len(word) + 10
        found = self._spelled(word)
        loss = found[0][0] - found[1][0] if len(found) > 1 else inf
        known = self.words[word] = found[0][0], loss, [(score, pack(f"<{len(ids)}i", *ids)) for score, ids in found]
        return known

    def encode(self, text: str | None) -> list[tuple[float, bytes]]:
        """The best segmentations of a whole text: scores, and ids as bytes.  An empty text has one, without pieces."""
        if not text:
            return [(0.0, b"")]
        words = self.words
        options = [words.get(word) or self._known(word) for word in text.split(" ")]
        best = sum([o[0] for o in options])
        first = [o[2][0][1] for o in options]
        closest = heapq.nsmallest(self.best - 1, range(len(options)), key=[o[1] for o in options].__getitem__)
        combined: list[tuple[float, dict[int, int]]] = [(0.0, {})]
        for i in closest:
            choices = [(loss + options[i][0] - o[0], {**picked, i: rank}) for loss, picked in combined for rank, o in enumerate(options[i][2])]
            combined = sorted(choices, key=lambda c: c[0])[: self.best]
        found = []
        for loss, picked in combined:
            changed = {i: first[i] for i in picked}
            for i, rank in picked.items():
                first[i] = options[i][2][rank][1]
            found.append((best - loss, b"".join(first)))
            for i, ids in changed.items():
                first[i] = ids
        return found

    def _spelled(self, word: str) -> list[Segmentation]:
        """Segment a word behind its space; a space mark inside the text itself is spelled as bytes."""
        if SPACE not in word:
            return self.word(SPACE + word)
        mark = [self.bytes[b] for b in SPACE.encode()]
        parts = [self.word(p)[0] if p else (0.0, []) for p in (SPACE + word.replace(SPACE, "\0")).split("\0")]
        ids = [p for i, (_, own) in enumerate(parts) for p in (mark if i else []) + own]
        return [(sum(s for s, _ in parts) + self.byte_score * len(mark) * (len(parts) - 1), ids)]

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes of the text that was encoded."""
        return b"".join(map(self.spellings.__getitem__, np.frombuffer(ids, dtype="<i4").tolist()))[1:]


@lru_cache(maxsize=2)
def _lattice(path: str, best: int) -> PieceLattice:
    """One lattice for all tasks of a worker process, which thus share its words."""
    return PieceLattice(path, best)


def segment(docs: DataFrame, model_path: str, text_col: str = "text", best: int = BEST) -> DataFrame:
    """Return (row, segmentations, exact): each whole row as a struct, its best segmentations, and whether the first decodes to the text.

    Segmentations are (score, ids), the best first.  Null counts as empty.
    """

    def encode(texts: pa.Array) -> pa.Array:
        lattice = _lattice(model_path, best)
        counts, scores, sizes, parts, exact = [0], [], [0], [], []
        for text in texts.to_pylist():
            found = lattice.encode(text)
            counts.append(counts[-1] + len(found))
            for score, ids in found:
                scores.append(score)
                sizes.append(sizes[-1] + len(ids) // 4)
                parts.append(ids)
            exact.append(lattice.decode(found[0][1]) == (text or "").encode())
        ids = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))
        each = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), ids], ["score", "ids"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(counts, pa.int32()), each), pa.array(exact)], ["segmentations", "exact"])

    made = F.arrow_udf(encode, "segmentations array<struct<score:double,ids:array<int>>>, exact boolean")
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), made(text_col).alias("s")).select("row", "s.*")


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return segment(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).select("row.doc_id", "segmentations", "exact")
