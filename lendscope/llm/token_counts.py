"""Count a text's tokens with transducers compiled from a byte-level BPE vocabulary.

Two deterministic transducers count tokens without forming them.

The *splitter* walks over character classes and marks where a new piece (word, number,
symbols, white space) begins. It has eight states, so texts are cut into chunks, each chunk's
map from entry state to exit state is found for all states at once, and the maps are
composed by a parallel prefix scan. That gives every chunk its true entry state, and all
chunks are then marked side by side.

The *counter* reads the bytes of a piece. After each byte it knows how many tokens the bytes
so far make, and every transition carries the change of that number. Its states are found as
texts need them: the last token of any beginning of a piece is the one that ends there and
that the merge rules leave beside the token before it, so a state only has to hold, for each
place where an unfinished token may have begun, how far that token has come, which token
precedes it and how many tokens fewer there were. All pieces of a batch advance together.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import read_table
from lendscope.llm.shingles import slices

#: States after which the counter starts afresh, which bounds a worker's memory. A state takes 5
#: bytes for each distinct byte of the texts: about 0.6 KB in four European languages.
MAX_STATES = 400_000
_CHUNK = 512

# Character classes. A contraction is an apostrophe that begins 's, 't, 'm, 'd (SHORT) or 're,
# 've, 'll (LONG). White space is told apart by what follows: more of it or the end
# (SPACES), or else a character that a blank (BLANK), but no other space (GAP), joins.
LETTER, NUMBER, SYMBOL, SHORT, LONG, SPACES, BLANK, GAP, BREAK, UNKNOWN = range(10)
# Splitter states: what the open piece is. TWO and ONE: letters of a contraction still to come.
CLOSED, IN_LETTERS, IN_NUMBER, IN_SYMBOLS, AFTER_BLANK, IN_SPACES, ONE, TWO = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, by class and state."""
    to, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER, SYMBOL: IN_SYMBOLS, SHORT: IN_SYMBOLS,
            LONG: IN_SYMBOLS}
    for kind, run in runs.items():
        to[kind] = run
        begins[kind, [run, AFTER_BLANK]] = False
    for kind, state in ((SHORT, ONE), (LONG, TWO)):
        fresh = [s for s in range(8) if s not in (IN_SYMBOLS, AFTER_BLANK)]
        to[kind, fresh] = state
    to[LETTER, TWO], to[LETTER, ONE] = ONE, CLOSED
    begins[LETTER, [TWO, ONE]] = False
    to[SPACES], to[BLANK], to[GAP], to[BREAK] = IN_SPACES, AFTER_BLANK, CLOSED, CLOSED
    begins[SPACES, IN_SPACES] = False
    return to, begins


def piece_starts(classes: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character, by composed chunk maps."""
    to, begins = _splitter()
    n_chunks = -(-len(classes) // _CHUNK)
    padded = np.full(n_chunks * _CHUNK, BREAK, np.uint8)
    padded[:len(classes)] = classes
    steps = np.ascontiguousarray(padded.reshape(n_chunks, _CHUNK).T).astype(np.intp) * 8
    to, begins = to.ravel(), begins.ravel()
    maps = np.repeat(np.arange(8, dtype=np.uint8)[None, :], n_chunks, axis=0)
    for step in steps:
        maps = to[step[:, None] + maps]
    reach = 1
    while reach < n_chunks:  # after this, maps[i] leads from the first chunk through chunk i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), axis=1)
        reach *= 2
    state = np.concatenate([[CLOSED], maps[:-1, CLOSED]]).astype(np.uint8)
    marks = np.empty((_CHUNK, n_chunks), bool)
    for k, step in enumerate(steps):
        at = step + state
        marks[k] = begins[at]
        state = to[at]
    return marks.T.ravel()[:len(classes)]


def _byte_of_symbol() -> dict[str, int]:
    """Bytes by the character that stands for them in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """Transducers for one vocabulary, from the text of its tokenizer file."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        read = json.loads(spec)
        model, split = read["model"], read["pre_tokenizer"] or {}
        added = read["added_tokens"]
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or read["normalizer"]
                or split.get("add_prefix_space") or not split.get("use_regex", True)
                or any(a["single_word"] or a["lstrip"] or a["rstrip"] for a in added)):
            raise ValueError("only plain byte-level BPE vocabularies can be compiled")
        names = sorted((a["content"] for a in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names))) if names else None
        symbols = _byte_of_symbol()
        raw = lambda word: bytes(symbols[c] for c in word)
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self.tokens = [bytes([b]) for b in range(256)] + [a + b for a, b in self.rank]
        self.child: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        nodes = 1
        for number, token in enumerate(self.tokens):
            if number >= 256 and self.merge(token) != [token]:
                continue
            node = 0
            for byte in token:
                node, before = self.child.get(node << 8 | byte, 0), node
                if not node:
                    node = self.child[before << 8 | byte] = nodes
                    nodes += 1
            self.ends[node] = number
        self.inner = {key >> 8 for key in self.child}
        self.apart: dict[int, bool] = {}
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first: no bytes read, no token before them."""
        self.states: list[tuple] = [((0, -1, 0),)]
        self.number = {self.states[0]: 0}
        self.column = np.full(256, -1, np.int64)
        self.next = np.full((1024, 0), -1, np.int32)
        self.adds = np.zeros((1024, 0), np.int8)

    def widen(self, data: np.ndarray) -> None:
        """Make room for the transitions of all bytes in ``data``."""
        new = np.setdiff1d(np.flatnonzero(np.bincount(data, minlength=256)),
                           np.flatnonzero(self.column >= 0))
        self.column[new] = self.next.shape[1] + np.arange(len(new))
        room = ((0, 0), (0, len(new)))
        self.next = np.pad(self.next, room, constant_values=-1)
        self.adds = np.pad(self.adds, room)

    def merge(self, data: bytes) -> list[bytes]:
        """Apply the merge rules, the earliest rule first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, 1 << 30) for pair in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merge rules leave these two tokens as they are, side by side."""
        key = left << 32 | right
        if key not in self.apart:
            a, b = self.tokens[left], self.tokens[right]
            self.apart[key] = self.merge(a + b) == [a, b]
        return self.apart[key]

    def compile(self, state: int, byte: int) -> None:
        """Add the transition from ``state`` with ``byte``."""
        grown, last = [], None
        for node, before, fewer in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                grown.append((node, before, fewer))
            token = self.ends.get(node)
            if last is None and token is not None and (before < 0 or self.stay_apart(before, token)):
                last, added = token, 1 - fewer
        then = (*((n, b, f + added) for n, b, f in grown), (0, last, 0))
        if then not in self.number:
            self.number[then] = len(self.states)
            self.states.append(then)
            if len(self.states) > len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.adds = np.concatenate([self.adds, np.zeros_like(self.adds)])
        at = state, self.column[byte]
        self.next[at], self.adds[at] = self.number[then], added

    def char_classes(self, codes: np.ndarray) -> np.ndarray:
        """Letter, number, symbol or GAP for white space, as the tokenizer library sees them."""
        found = self.classes[codes]
        if (found == UNKNOWN).any():
            joined = lambda s: len(self.library.pre_tokenizer.pre_tokenize_str(s)) == 1
            for code in np.unique(codes[found == UNKNOWN]).tolist():
                c = chr(code)
                self.classes[code] = (LETTER if joined("a" + c) else NUMBER if joined("1" + c)
                                      else GAP if joined("\n" + c) else SYMBOL)
            found = self.classes[codes]
        return found

    def _classes(self, codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        kinds = self.char_classes(codes)
        kinds[breaks] = BREAK
        space = kinds == GAP
        follows = np.append(kinds[1:], BREAK)
        kinds[space & ((follows == GAP) | (follows == BREAK))] = SPACES
        kinds[(kinds == GAP) & (codes == 32)] = BLANK
        quote = np.flatnonzero(codes == 39)
        one = np.append(codes, [0, 0])[quote + 1]
        two = np.append(codes, [0, 0])[quote + 2]
        kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        r, v, e, el = (ord(c) for c in "rvel")
        kinds[quote[((one == r) | (one == v)) & (two == e) | (one == el) & (two == el)]] = LONG
        return kinds

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """Tokens of each text."""
        totals = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            found = [text or ""]
            if self.special and text:
                found = self.special.split(text)
                totals[i] = len(found) - 1
            parts += found
            owner += [i] * len(found)
        if len(self.states) > MAX_STATES:
            self.reset()
        whole = "\x00".join(parts) + "\x00"
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        breaks = np.cumsum([len(p) + 1 for p in parts]) - 1
        starts = np.flatnonzero(piece_starts(self._classes(codes, breaks)))
        data = np.frombuffer(whole.encode(), np.uint8)
        first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
        of = np.searchsorted(breaks, starts)
        real = starts != breaks[of]
        at = first_bytes[starts]
        size = np.diff(at, append=len(data))[real]
        at, of = at[real], np.array(owner)[of[real]]
        order = np.argsort(-size, kind="stable")
        at, of, size = at[order], of[order], size[order]
        state, tokens = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        self.widen(data)
        column, width = self.column[data], self.next.shape[1]
        byte_of = {int(self.column[b]): b for b in range(256) if self.column[b] >= 0}
        longest = int(size[0]) if len(size) else 0
        active = np.searchsorted(-size, -np.arange(longest), side="left")
        for k in range(longest):
            n = int(active[k])
            key = state[:n] * width + column[at[:n] + k]
            then = self.next.ravel()[key]
            if (then < 0).any():
                for missing in np.unique(key[then < 0]).tolist():
                    self.compile(missing // width, byte_of[missing % width])
                then = self.next.ravel()[key]
            tokens[:n] += self.adds.ravel()[key]
            state[:n] = then
        return totals + np.bincount(of, tokens, len(texts)).astype(np.int64)


_COMPILED: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``tokenizer_file`` is a JSON file of a byte-level BPE tokenizer. Its special strings count as
    one token where a text holds them; none are added. Null and empty texts have no tokens,
    repeated rows and null ids are kept, and other columns play no part.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary: a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if spec.value not in _COMPILED:
            _COMPILED.clear()
            _COMPILED[spec.value] = TokenCounter(spec.value)
        counter = _COMPILED[spec.value]
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for a, b in slices(texts):
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns[:2], pa.array(counter.count(texts[a:b]))],
                    names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    rows = docs.select(F.col(doc_id).alias("doc_id"), size.alias("n_bytes"), F.col(text).alias("_t"))
    schema = rows.drop("_t").withColumn("n_tokens", F.lit(0).cast("bigint")).schema
    return rows.mapInArrow(run, schema).withColumnRenamed("doc_id", doc_id)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                    limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(read_table(spark, data_dir, "documents"),
                           os.path.join(folder, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
