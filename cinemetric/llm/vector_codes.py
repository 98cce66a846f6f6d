"""Compress vectors to a few bytes each, with codebooks fitted in exact integer arithmetic.

Vectors become integers and are cut into equal parts; every part position has
its own small codebook, fitted by rounds of k-means, and a vector's code is the
list of its parts' nearest entries.  All distances are exact: integers are split
into limbs so small that a matrix product of limbs stays below 2^53 and is thus
exact in floating point, and the products are recombined as 64-bit integers.  A
fit therefore gives the same codebooks on any number of machines.

Only the codebooks and their sums reach Spark's driver, a few numbers per
codebook entry, however many vectors there are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.tables import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Vectors with a component of this size or more are left out: their squared distances could exceed 64 bits.
MAX_COMPONENT = 4096.0


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Digits of integers in base 2**bits, lowest first, each from -base/2 to base/2, as floats."""
    half, digits = 1 << (bits - 1), []
    while not digits or values.any():
        digit = ((values + half) & ((1 << bits) - 1)) - half
        digits.append(digit.astype(np.float64))
        values = (values - digit) >> bits
    return digits


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all rows of two integer matrices, exact as long as they fit 64 bits."""
    bits = (53 - math.ceil(math.log2(max(2, left.shape[1])))) // 2
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    rights = _limbs(right, bits)
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(rights):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry, the first one on ties, and the squared distance to it."""
    distances = (entries * entries).sum(axis=1) - 2 * exact_products(rows, entries)
    index = distances.argmin(axis=1)
    return index, distances[np.arange(len(rows)), index] + (rows * rows).sum(axis=1)


def _integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as integers, cut into parts: (rows, parts, width)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(vectors), parts, -1)


def _finite(vector: Column) -> Column:
    """Whether a vector holds numbers below the size limit only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < MAX_COMPONENT)), F.lit(False))


@dataclass(frozen=True)
class Codebooks:
    """Entries of every part position: integers of shape (parts, entries, width)."""

    entries: np.ndarray

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def checksum(self) -> str:
        """SHA-256 of all integers by part, entry and position, in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def encode(self, vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """(row, code, error) of every usable vector; ``row`` holds all columns of the input.

        ``code`` has two hexadecimal digits per part, ``error`` is the squared
        distance between the vector and its code's entries.  Vectors that are
        null, have another length than the codebooks, or hold components that are
        null, not finite or beyond ``MAX_COMPONENT`` are left out.
        Repeated rows stay repeated.
        """
        books = self.entries

        def codes(column: pa.Array) -> pa.Array:
            rows = _integers(column, len(books))
            found = [nearest(rows[:, part], entries) for part, entries in enumerate(books)]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            size = 2 * len(books)
            error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            return pa.StructArray.from_arrays(
                [pa.array([digits[i : i + size] for i in range(0, len(digits), size)], pa.string()), pa.array(error, pa.int64())],
                ["code", "error"],
            )

        coded = F.arrow_udf(codes, "code string, error long")
        usable = vectors.where(_finite(F.col(vector_col)) & (F.size(vector_col) == self.length))
        return usable.select(F.struct("*").alias("row"), coded(vector_col).alias("coded")).select("row", "coded.code", "coded.error")


def _entry_sums(vectors: DataFrame, books: np.ndarray) -> dict[tuple[int, int, int], tuple[int, int]]:
    """Count and sum of the vector parts nearest to each entry, by (part, entry, position within the part)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(books.shape[:2], dtype=np.int64)
        sums = np.zeros(books.shape, dtype=np.int64)
        for batch in batches:
            rows = _integers(batch.column(0), len(books))
            for part, entries in enumerate(books):
                index, _ = nearest(rows[:, part], entries)
                for entry in np.unique(index):
                    own = rows[index == entry, part]
                    counts[part, entry] += len(own)
                    sums[part, entry] += own.sum(axis=0)
        part, entry, position = (axis.ravel() for axis in np.indices(books.shape))
        columns = [part, entry, position, counts[part, entry], sums.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "position", "n", "total"])

    partial = vectors.mapInArrow(task, "part long, entry long, position long, n long, total long")
    sums = partial.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    return {(r.part, r.entry, r.position): (r.n, int(r.total)) for r in sums.collect()}


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Fit one codebook per part position on all usable vectors (see :meth:`Codebooks.encode`).

    Codebooks start as the parts of the vectors with the smallest ids (null ids
    last, equal ids by value), so fewer vectors than ``entries`` give smaller
    codebooks.  Every round replaces an entry by the mean, rounded down, of the
    parts nearest to it; an entry without any stays.  The length is that of the
    first vector by id which can be cut into equal parts; without one, the
    codebooks are empty.
    """
    order = [F.col("id").asc_nulls_last(), "vector"]
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(_finite(F.col("vector")))
    first = rows.where((F.size("vector") > 0) & (F.size("vector") % parts == 0)).orderBy(*order).first()
    if first is None:
        return Codebooks(np.zeros((parts, 0, 1), dtype=np.int64))
    usable = rows.where(F.size("vector") == len(first.vector))
    start = pa.array([r.vector for r in usable.orderBy(*order).limit(entries).collect()], pa.list_(pa.float64()))
    books = _integers(start, parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for place, (n, total) in _entry_sums(usable.select("vector"), books).items():
            if n:
                books[place] = total // n
    return Codebooks(books)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, the error summed over its label, and the codebooks' checksum."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    books = fit_codebooks(vectors)
    coded = stored(books.encode(vectors).select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, coded["label"].eqNullSafe(sums["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(books.checksum()).alias("codebooks_sha256"))
