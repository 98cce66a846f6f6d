"""Pack tokenised documents into fixed-length training sequences by best fit.

Packing is planned on the histogram of piece lengths, which has at most as
many entries as a sequence has tokens, however large the corpus is.  Best fit
goes through the lengths from long to short and handles all pieces of one
length, and all open sequences with equal room, at once.  The plan says which
run of pieces of each length goes to which run of sequences.  Every piece then
finds its slot from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.session import checkpointed

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces of one length are ranked in groups of about this many, so that a frequent length is no single task's work.
GROUP_ROWS = 50_000
#: Entries of a worker's word cache; it starts afresh when full.
CACHE_WORDS = 200_000

_ENDING = ".,!?;:"


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write bytes with: printable Latin-1 characters as they are, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: chr(0x100 + i) for i, byte in enumerate(sorted(set(range(256)) - printable))}


_LETTERS = _byte_letters()


class WordTokenizer:
    """Token ids of whole texts, from a tokenizer whose tokens never span white space.

    Each distinct white-space-separated chunk is tokenised once and its ids are
    kept as bytes (little-endian, 32 bits each).  The tokenizer is caseless and
    splits words from punctuation, so Latin words skip its general rules.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.chunks: dict[bytes, bytes] = {}

    def _word(self, word: str) -> bytes:
        """Ids of letters alone: they are one token to split, so the vocabulary's merges apply to them directly."""
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(_LETTERS)
        found = [token.id for token in self.model.tokenize(letters)]
        return struct.pack(f"<{len(found)}I", *found)

    def _learn(self, chunk: bytes) -> bytes:
        """Ids of a chunk of text without white space, which are kept."""
        text = chunk.decode("utf-8", "replace")
        word = text.rstrip(_ENDING)
        if word.isalpha() and (word.isascii() or max(word) < "İ"):
            ids = self._word(word.lower())
            if len(word) < len(text):
                ending = text[len(word) :].encode()
                ids += self.chunks.get(ending) or self._learn(ending)
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self.chunks[chunk] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        """The ids of a whole text, as bytes."""
        chunks = text.split()
        known = list(map(self.chunks.get, chunks))
        if None in known:
            if len(self.chunks) > CACHE_WORDS:
                self.chunks.clear()
            for i, ids in enumerate(known):
                if ids is None:
                    chunk = chunks[i]
                    known[i] = self.chunks.get(chunk) or self._learn(chunk)
        return b"".join(known)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, which thus share its word cache."""
    return WordTokenizer(path)


def _piece_maker(path: str, size: int, end: int) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, last = _tokenizer(path), np.array([end], dtype="<u4").tobytes()
        for texts in batches:
            found = []
            for text in texts:
                ids = words.ids(text or b"") + last
                cuts = [ids[i : i + 4 * size] for i in range(0, len(ids), 4 * size)]
                found.append([(i, i * size, len(c) // 4, zlib.crc32(c)) for i, c in enumerate(cuts)])
            yield pd.Series(found)

    return pieces


def token_pieces(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT
) -> DataFrame:
    """Tokenise whole texts, add the end token, and cut those over ``size`` tokens.

    Returns (id, piece, start, length, ids_crc32) per piece.  A null or empty
    text is one piece that holds the end token alone.
    """
    made = F.pandas_udf(_piece_maker(tokenizer_path, size, end), "array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    return docs.select(F.col(id_col).alias("id"), made(F.col(text_col).cast("binary")).alias("pieces")).select("id", F.inline("pieces"))


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best fit, decreasing, over a length histogram.

    Returns runs (length, first rank, pieces per sequence, first sequence,
    offset): from that rank on, each sequence in turn takes so many pieces of
    that length, one after the other from the offset.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    open_groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, sequences)
    rooms: list[int] = []
    made = 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if not open_groups[room]:
                insort(rooms, room)
            open_groups[room].append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = open_groups[room].pop()
                if not open_groups[room]:
                    rooms.pop(at)
            else:
                room, first, many = size, made, -(-left // (size // length))
                made += many
            each = room // length
            full = min(many, left // each)
            if full:
                runs.append((length, rank, each, first, size - room))
                leave(room - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < many and left:
                runs.append((length, rank, each, first + full, size - room))
                leave(room - left * length, first + full, 1)
                full, rank, left = full + 1, rank + left, 0
            leave(room, first + full, many - full)
    return runs


def _slot_finder(runs: list[tuple[int, int, int, int, int]]) -> Callable[[pd.Series, pd.Series], pd.DataFrame]:
    """Look up slots in the runs; there are a few per length, however many pieces there are."""
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    lengths, ranks = table[:, 0], table[:, 1]
    first_run = {int(n): int(i) for n, i in zip(*np.unique(lengths, return_index=True), strict=True)}
    ends = {n: i + int((lengths == n).sum()) for n, i in first_run.items()}

    def slots(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sizes, wanted = length.to_numpy(), rank.to_numpy()
        at = np.empty(len(sizes), dtype=np.int64)
        for n in np.unique(sizes):
            mine = sizes == n
            low = first_run[int(n)]
            at[mine] = low + np.searchsorted(ranks[low : ends[int(n)]], wanted[mine], side="right") - 1
        _, start, each, sequence, offset = table[at].T
        return pd.DataFrame({"sequence_id": sequence + (wanted - start) // each, "offset": offset + (wanted - start) % each * sizes})

    return slots


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a sequence and a place in it; adds sequence_id and offset.

    ``pieces`` needs (id, piece, length) with lengths from 1 to ``size``, and is
    read twice.  An empty table gives an empty one.  Which of several pieces of
    equal length takes which slot is arbitrary but repeatable.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length at most
    runs = plan(histogram, size)
    largest = max(histogram.values(), default=0)
    groups = -(-largest // GROUP_ROWS) or 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("length", "group").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("length", "group").orderBy("id", "piece")
    ranked = grouped.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["length", "group"])
    find = F.pandas_udf(_slot_finder(runs), "sequence_id long, offset long")
    return ranked.withColumn("slot", find("length", F.col("rank") + F.col("before"))).select(*pieces.columns, "slot.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and pack them into as few sequences as best fit finds.

    Returns one row per piece: the id, piece, start (tokens of the document
    before it), length, ids_crc32, sequence_id and offset.  The packed pieces of
    a sequence follow each other without gaps.  Rows with equal or null ids are
    packed like any others.  Other columns are ignored.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer_path, id_col, text_col, size))
    return pack(pieces, size).withColumnRenamed("id", id_col)


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
