"""Compress vectors to short codes: the nearest codebook entry of each part, found in whole numbers.

A vector is cut into parts, and each part position has a codebook of entries. Parts and
entries are padded with zeros to a power of two and put through a Walsh-Hadamard transform, which
keeps squared distances but for a factor, the padded length. After it the first coefficients, in
order of sequency, carry most of a difference. Squared differences are added up coefficient by
coefficient, and an entry whose sum exceeds the full distance of another drops out early.

Codebooks improve in rounds: every part goes to its nearest entry, and each entry becomes the mean
of its parts. Only sums per entry leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table
from lendscope.session import cut_lineage

#: Vectors whose parts are compared at once, which bounds a task's memory.
SLICE = 4096


def sequency_matrix(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix of a power-of-two ``size``, rows by number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry, ties to the lower index, and its squared distance.

    ``parts`` and ``entries`` have whole numbers, one part or entry in a row.
    """
    n, width = parts.shape
    size = 1 << max(0, width - 1).bit_length()
    turn = sequency_matrix(size)[:, :width].T
    most = max((int(np.abs(a).max(initial=0)) for a in (parts, entries)), default=0)
    exact = np.int64 if size * size * (2 * most) ** 2 < 2 ** 63 else object
    a, b = parts.astype(exact) @ turn.astype(exact), entries.astype(exact) @ turn.astype(exact)
    sums = (a[:, :1] - b[None, :, 0]) ** 2
    likely = sums.argmin(axis=1)
    bound = ((a - b[likely]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    left = sums[row, entry]
    for k in range(1, size):
        left = left + (a[row, k] - b[entry, k]) ** 2
        near = left <= bound[row]
        row, entry, left = row[near], entry[near], left[near]
    # Candidates come by row and index; the first of the least ones in each row is the nearest.
    begins = np.searchsorted(row, np.arange(n))
    least = np.minimum.reduceat(left, begins) if n else left
    best = np.flatnonzero(left == least[row])
    first = best[np.searchsorted(row[best], np.arange(n))]
    return entry[first], left[first] // size


def _matrices(column: pa.Array, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Slices of a column of vectors: where each begins, and its (vector, part, component) numbers."""
    for start in range(0, len(column), SLICE):
        flat = column.slice(start, SLICE).flatten().to_numpy(zero_copy_only=False)
        yield start, flat.reshape(min(SLICE, len(column) - start), parts, -1)


def _means(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after a round: each entry the mean of the parts nearest to it, unused ones as before."""
    parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, width), object)
        counts = np.zeros((parts, size), np.int64)
        for batch in batches:
            for _, rows in _matrices(batch.column(0), parts):
                for p in range(parts):
                    nearest, _ = nearest_entries(rows[:, p], codebooks[p])
                    order = np.argsort(nearest, kind="stable")
                    used, begins, n = np.unique(nearest[order], return_index=True, return_counts=True)
                    sums[p, used] += np.add.reduceat(rows[order, p], begins, axis=0)
                    counts[p, used] += n
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array([[int(x) for x in row] for row in sums[part, entry]], pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"])

    partial = vectors.select("_v").mapInArrow(run, "part int, entry int, n bigint, sums array<bigint>")
    total = partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    after = codebooks.copy()
    for row in total.collect():  # one row for each entry at most
        after[row.part, row.entry] = [s // row.n for s in row.sums]
    return after


def whole_vectors(vectors: DataFrame, scale: int = 256, embedding: str = "embedding") -> DataFrame:
    """Rows with a vector of finite components only, and ``_v``, its components as floor(scale x value)."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    whole: Column = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(embedding).isNotNull() & finite).withColumn("_v", whole)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                  vec_id: str = "vec_id") -> np.ndarray:
    """Codebooks (part, entry, component) of the vectors ``_v``.

    They start as the parts of the vectors with the smallest ids (ties by vector, null ids last), of which there may be fewer
    than ``entries``. All vectors must have the same length, a multiple of ``parts``.
    """
    first = vectors.select("_v").orderBy(F.asc_nulls_last(vec_id), "_v").limit(entries).collect()
    lengths = {len(row["_v"]) for row in first}
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(lengths) > 1 or lengths.pop() % parts:
        raise ValueError(f"vectors need one length, a multiple of {parts}")
    codebooks = np.array([row["_v"] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = _means(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """All columns but ``_v``, with ``code`` (two hex digits for each part) and its squared ``error``."""
    parts = len(codebooks)
    kept = [c for c in vectors.columns if c != "_v"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], []
            for _, rows in _matrices(batch.column(len(kept)), parts):
                found = [nearest_entries(rows[:, p], codebooks[p]) for p in range(parts)]
                digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                codes += [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                errors += [int(e) for e in sum(error for _, error in found)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes, pa.string()),
                                              pa.array(errors, pa.int64())], names=[*kept, "code", "error"])

    rows = vectors.select(*kept, "_v")
    schema = rows.drop("_v").withColumns({"code": F.lit(""), "error": F.lit(0).cast("bigint")}).schema
    return rows.mapInArrow(run, schema)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the errors summed over each label."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings")).select("vec_id", "label", "_v")
    codebooks = fit_codebooks(vectors)
    coded = cut_lineage(encode_vectors(vectors, codebooks))
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
