"""Encode texts to SentencePiece ids and decode them, each distinct word once.

A piece may begin with whitespace markers but never reaches past one into the next word. So a text
falls into chunks, each of a word and the blanks before it, whose ids don't depend on the chunks around it. A
table holds the ids of every distinct chunk. A text is then a row of positions in that table, and its ids
are gathered by them. Decoding joins what the pieces read as.

A worker keeps its own table: one for the whole corpus would grow with it, and every word
of every text would have to be shuffled to meet it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table
from lendscope.llm.shingles import slices

#: Characters of distinct chunks after which a table starts afresh, which bounds a worker's memory: a
#: chunk takes some 200 bytes beside its characters.
MAX_TABLE_CHARS = 8_000_000
_MARK = "▁"
_CHUNK = re.compile(" +[^ ]*")


class _Numbers(dict):
    """Numbers for distinct keys; a new key gets the next one."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class PieceCoder:
    """Encoder and decoder for one SentencePiece model, from the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        pieces = [library.id_to_piece(i) for i in every]
        probe = " ﬁ  Ａ\t "
        if (any(_MARK in p.lstrip(_MARK) for p in pieces)
                or library.normalize(probe) != (" " + probe).replace(" ", _MARK)):
            raise ValueError("pieces of this model may cross whitespace, or it rewrites texts")
        self.begins_word = np.array([p.startswith(_MARK) for p in pieces])
        self.silent = np.array([library.is_control(i) for i in every])
        # What each piece reads as. Bytes of a character outside the vocabulary only read together.
        value = [int(p[3:5], 16) if library.is_byte(i) else 0 for i, p in enumerate(pieces)]
        self.joint = np.array([library.is_unknown(i) or value[i] > 127 for i in every])
        self.reads = ["" if library.is_control(i) else chr(value[i]) if library.is_byte(i) else p.replace(_MARK, " ")
                      for i, p in enumerate(pieces)]
        self._start_table()

    def _start_table(self) -> None:
        """An empty table but for a lone marker, which the library can't be given, and the ends of a text."""
        self.number = _Numbers({" ": 0, "begin": 1, "end": 2})
        self.ids = np.array([self.library.piece_to_id(_MARK), self.library.bos_id(), self.library.eos_id()], np.int32)
        self.sizes, self.chars = np.ones(3, np.int64), 0

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, with begin and end ids, and the number of ids of each text."""
        if self.chars > MAX_TABLE_CHARS:
            self._start_table()
        number, at, ends = self.number.__getitem__, [], []
        for text in texts:
            at.append(1)
            if text:
                at.extend(map(number, _CHUNK.findall(" " + text.replace(_MARK, " "))))
            at.append(2)
            ends.append(len(at))
        new = list(islice(self.number, len(self.sizes), None))
        if new:
            found = self.library.encode([chunk[1:] for chunk in new], num_threads=1)
            self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found))])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
            self.chars += sum(map(len, new))
        # Each chunk's ids stand together in the table; take them chunk by chunk.
        places = np.array(at, np.int64)
        counts = self.sizes[places]
        begins = (np.cumsum(self.sizes) - self.sizes)[places]
        before = np.cumsum(counts) - counts
        ids = self.ids[np.repeat(begins - before, counts) + np.arange(counts.sum())]
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[[0, *ends]])

    def decode(self, rows: Sequence[np.ndarray]) -> list[str]:
        """The text of each row of ids; begin, end and other control ids are silent."""
        texts = []
        for ids in rows:
            ids = ids[~self.silent[ids]]
            joint = self.joint[ids]
            if joint.any():
                # The library reads the words that hold such bytes.
                word = np.cumsum(self.begins_word[ids])
                cuts = np.flatnonzero(np.diff(np.isin(word, word[joint]))) + 1
                text = "".join(self._read(part) for part in np.split(ids, cuts))
            else:
                text = "".join(map(self.reads.__getitem__, ids.tolist()))
            # The library drops the blank that it takes to have been put before a text.
            texts.append(text[1:] if len(ids) and self.begins_word[ids[0]] else text)
        return texts

    def _read(self, ids: np.ndarray) -> str:
        if not self.joint[ids].any():
            return "".join(map(self.reads.__getitem__, ids.tolist()))
        return " " * int(self.begins_word[ids[0]]) + self.library.decode(ids.tolist())


_LOADED: dict[bytes, PieceCoder] = {}


def _coder(model: bytes) -> PieceCoder:
    if model not in _LOADED:
        _LOADED.clear()
        _LOADED[model] = PieceCoder(model)
    return _LOADED[model]


def _model(spark: SparkSession, path: str) -> Broadcast:
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())  # one vocabulary: about a MB


Batches = Iterator[pa.RecordBatch]


def _encoded(model: Broadcast, batches: Batches) -> Batches:
    """``doc_id`` and ``ids`` of batches of ids and texts."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in slices(texts):
            ids, counts = _coder(model.value).encode(texts[a:b])
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                names=["doc_id", "ids"])


def _decoded(model: Broadcast, at: int, text: str, batches: Batches) -> Batches:
    """Batches with a further column ``text``, decoded from the ids in column ``at``."""
    for batch in batches:
        column = batch.column(at)
        rows = [np.asarray(row.values if row.is_valid else [], np.int32) for row in column]
        texts = pa.array(_coder(model.value).decode(rows), pa.string(), mask=np.asarray(column.is_null()))
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text])


def encode_texts(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every row, from the begin id to the end id.

    Null and empty texts have these two ids only. Repeated rows and null ids are kept, and other
    columns play no part. Models whose pieces cross whitespace or that rewrite texts are refused.
    """
    model = _model(docs.sparkSession, model_file)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_t"))
    schema = rows.select("doc_id", F.array().cast("array<int>").alias("ids")).schema
    return rows.mapInArrow(partial(_encoded, model), schema).withColumnRenamed("doc_id", doc_id)


def decode_ids(coded: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """All columns of ``coded`` and ``text``, the text of the ids; null where they are null."""
    model = _model(coded.sparkSession, model_file)
    schema = coded.withColumn(text, F.lit(None).cast("string")).schema
    return coded.mapInArrow(partial(_decoded, model, coded.columns.index(ids), text), schema)


def round_trips(docs: DataFrame, model_file: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers) and
    ``decoded_sha256``. Texts are encoded and decoded in one pass, so that a task needs one Python worker.
    """
    model = _model(docs.sparkSession, model_file)

    def run(batches: Batches) -> Batches:
        for batch in _decoded(model, 1, "text", _encoded(model, batches)):
            ids = [np.asarray(row.values, "<i4") for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(row) for row in ids], pa.int64()),
                 pa.array([sha256(row.tobytes()).hexdigest() for row in ids], pa.string()),
                 pa.array([sha256(text.as_py().encode()).hexdigest() for text in batch.column("text")], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id", F.lit(0).cast("bigint").alias("n_tokens"), F.lit("").alias("ids_sha256"),
                         F.lit("").alias("decoded_sha256")).schema
    return rows.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text that they decode to."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trips(read_table(spark, data_dir, "documents"), file)
