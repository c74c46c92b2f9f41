"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is labelled good or bad from its own shape, that of the lines next to it,
and the labels of its neighbours. A document's quality is the mean of its lines' probabilities of being
good, weighted by their lengths. The field is fitted on the driver on a bounded sample of
labelled documents; scoring reads whole texts, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.common import read_table
from lendscope.llm.shingles import slices

#: Labelled documents that the field is fitted on at most, and lines in all after which no more are taken.
FIT_DOCUMENTS = 4000
FIT_LINES = 400_000
#: Documents with a lower score are rejected.
REJECT_BELOW = 0.3

_KINDS = ("lower", "upper", "digit", "space", "stop", "symbol", "newline")
_N_FEATURES = 13


def _char_kinds() -> np.ndarray:
    """Kind of every code point of the basic plane."""
    kinds = np.full(1 << 16, _KINDS.index("symbol"), dtype=np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        if c == "\n":
            name = "newline"
        elif c.isupper():
            name = "upper"
        elif c.isalpha():
            name = "lower"
        elif c.isdigit():
            name = "digit"
        elif c.isspace():
            name = "space"
        elif c in ".,;:'\"?-()":
            name = "stop"
        else:
            continue
        kinds[code] = _KINDS.index(name)
    return kinds


_TABLE: list[np.ndarray] = []


def line_features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the number of lines of every text.

    A null or empty text is one empty line.
    """
    if not _TABLE:
        _TABLE.append(_char_kinds())
    whole = "\n".join(t or "" for t in texts) + "\n"
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = _TABLE[0][np.minimum(codes, 0xFFFF)]
    ends = np.flatnonzero(kinds == _KINDS.index("newline"))
    line = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    per = np.bincount(line * 8 + kinds, minlength=len(ends) * 8).reshape(-1, 8).astype(np.float64)
    length = per[:, :6].sum(axis=1)
    words = np.zeros((len(ends), 2))
    for i, text in enumerate(whole.split("\n")[:-1]):
        w = text.split()
        words[i] = len(w), len(set(w))
    n = np.maximum(length, 1)
    letters = np.maximum(per[:, 0] + per[:, 1], 1)
    upper, symbol = per[:, 1] / letters, per[:, 5] / n
    again = 1 - words[:, 1] / np.maximum(words[:, 0], 1)
    own = np.column_stack([
        np.ones(len(ends)), np.log1p(length) / 5, length == 0, upper, (upper > 0.5) & (length > 3),
        per[:, 2] / n, per[:, 4] / n, np.minimum(symbol * 10, 2), symbol > 0.02, symbol > 0.1,
        again, again > 0.6, np.minimum(letters / np.maximum(words[:, 0], 1), 20) / 10])
    counts = np.array([(t or "").count("\n") + 1 for t in texts], dtype=np.int64)
    return own, length, counts


def _with_neighbours(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Features of each line, then those of the lines before and after it in its text."""
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + counts - 1] = 0
    return np.hstack([own, before, after])


@dataclass
class LineField:
    """Weights of a two-label linear-chain field and the map from line mean to score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each line's label probabilities, and expected moves between labels."""
        unary = np.clip(x @ self.weights, -30, 30)
        emit = np.column_stack([np.ones(len(unary)), np.exp(unary)])
        emit /= emit.sum(axis=1, keepdims=True)
        move = np.exp(self.moves)
        order = np.argsort(-counts, kind="stable")
        first = (np.cumsum(counts) - counts)[order]
        longest = counts[order]
        active = [int(k) for k in np.searchsorted(-longest, -np.arange(longest[0]), side="left")]
        ahead, behind = emit.copy(), np.ones_like(emit)
        for t in range(1, int(longest[0])):
            at = first[:active[t]] + t
            step = (ahead[at - 1] @ move) * emit[at]
            ahead[at] = step / step.sum(axis=1, keepdims=True)
        moved = np.zeros((2, 2))
        for t in range(int(longest[0]) - 1, 0, -1):
            at = first[:active[t]] + t
            right = emit[at] * behind[at]
            pair = ahead[at - 1][:, :, None] * move * right[:, None, :]
            moved += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            step = right @ move.T
            behind[at - 1] = step / step.sum(axis=1, keepdims=True)
        both = ahead * behind
        return both / both.sum(axis=1, keepdims=True), moved

    def line_mean(self, own: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of a good line for each text."""
        good = self.marginals(_with_neighbours(own, counts), counts)[0][:, 1]
        first = np.cumsum(counts) - counts
        weight = length + 1
        return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Quality of each text, from 0 to 1."""
        mean = self.line_mean(*line_features(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * mean + self.offset, -30, 30)))


def _climb(field: LineField, x: np.ndarray, counts: np.ndarray, good: np.ndarray,
           rounds: int, ridge: float = 1e-4) -> None:
    """Raise the likelihood of the line labels ``good`` by Adam steps on the full gradient."""
    first = np.cumsum(counts) - counts
    inner = np.ones(len(x), dtype=bool)
    inner[first] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[np.flatnonzero(inner) - 1].astype(int), good[inner].astype(int)), 1)
    theta = np.concatenate([field.weights, field.moves.ravel()])
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        field.weights, field.moves = theta[:-4], theta[-4:].reshape(2, 2)
        at, moved = field.marginals(x, counts)
        slope = np.concatenate([x.T @ (good - at[:, 1]), (seen - moved).ravel()]) / len(x)
        slope -= ridge * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta = theta + 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    field.weights, field.moves = theta[:-4], theta[-4:].reshape(2, 2)


def fit_field(own: np.ndarray, length: np.ndarray, counts: np.ndarray,
              quality: np.ndarray) -> LineField:
    """Fit a field from document labels.

    Lines start with their document's label. A bad document may hold good lines, so after a
    first fit its lines that look clearly good by themselves are relabelled and the fit goes on.
    """
    x = _with_neighbours(own, counts)
    field = LineField(np.zeros(x.shape[1]), np.zeros((2, 2)))
    of_doc = np.repeat(quality.astype(float), counts)
    good = of_doc.copy()
    for rounds in (120, 80):
        _climb(field, x, counts, good, rounds)
        alone = own @ field.weights[:own.shape[1]]
        good = np.where((of_doc == 0) & (alone > 2), 1.0, of_doc)
    mean = field.line_mean(own, length, counts)
    for _ in range(25):  # Newton steps of a logistic regression of the label on the mean
        p = 1 / (1 + np.exp(-np.clip(field.slope * mean + field.offset, -30, 30)))
        grad = np.array([((quality - p) * mean).sum(), (quality - p).sum()])
        grad -= 0.01 * np.array([field.slope, field.offset])
        w = p * (1 - p)
        curve = np.array([[(w * mean * mean).sum(), (w * mean).sum()], [(w * mean).sum(), w.sum()]])
        move = np.linalg.solve(curve + 0.01 * np.eye(2), grad)
        field.slope += float(np.clip(move[0], -5, 5))
        field.offset += float(np.clip(move[1], -5, 5))
    field.slope = max(field.slope, 1e-3)
    return field


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept for evaluation: one in five, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                max_documents: int = FIT_DOCUMENTS, max_lines: int = FIT_LINES) -> LineField:
    """Fit the field on labelled documents that are not held out.

    Takes whole documents in the order of their ids' hashes, ``max_documents`` at most, until they
    have ``max_lines`` lines together. Null labels and ids are left out. Without any label, or with labels of one
    kind only, the field gives every text the same score.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & ~is_held_out(doc_id))
              .groupBy(F.col(doc_id).alias("_id")).agg(F.min("quality").alias("_quality"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_documents))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            if texts:
                own, length, counts = line_features(texts)
                ends = np.concatenate([[0], np.cumsum(counts)])
                packed = [np.column_stack([own[a:b], length[a:b]]).tobytes()
                          for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_quality").cast(pa.int32()), pa.array(packed, pa.binary())],
                    names=["quality", "lines"])

    labelled = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(
        F.broadcast(chosen), "_id").select("_id", "_quality", "_text")
    breaks = F.length("_text") - F.length(F.translate("_text", "\n", ""))
    before = Window.orderBy(F.xxhash64("_id"), "_id").rowsBetween(Window.unboundedPreceding, -1)
    taken = (labelled.groupBy("_id").agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1).alias("_lines"))
             .select("_id", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
             .where(F.col("_before") < max_lines).select("_id"))
    sample = labelled.join(F.broadcast(taken), "_id")
    rows = sample.mapInArrow(features, "quality int, lines binary").collect()
    rows = sorted((r["quality"], bytes(r["lines"])) for r in rows)
    if len({q for q, _ in rows}) < 2:
        return LineField(np.zeros(3 * _N_FEATURES), np.zeros((2, 2)))
    lines = [np.frombuffer(b).reshape(-1, _N_FEATURES + 1) for _, b in rows]
    packed = np.vstack(lines)
    return fit_field(packed[:, :-1], packed[:, -1], np.array([len(a) for a in lines]),
                     np.array([q for q, _ in rows], dtype=float))


def score_quality(docs: DataFrame, field: LineField, keep: Sequence[str] | None = None,
                  text: str = "text", score: str = "quality_score") -> DataFrame:
    """The columns ``keep`` (default: all) of every row, and its ``score`` from 0 to 1.

    Null and empty texts are scored as one empty line. Repeated rows are scored each. A column of
    ``docs`` named like the score is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != score]
    rows = docs.select(*kept, F.col(text).alias("_scored"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            for a, b in slices(texts):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(field.scores(texts[a:b]))], names=[*kept, score])

    return rows.mapInArrow(run, rows.drop("_scored").withColumn(score, F.lit(0.0)).schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    field = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs, field, keep=["doc_id"])
    return scored.select("doc_id", is_held_out().alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= REJECT_BELOW).cast("int").alias("predicted"))
