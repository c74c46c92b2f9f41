"""Repair conversations with the cheapest edits, so that an optional system turn is followed by user and
assistant turns in pairs.

A turn is kept, given the other role, or deleted, and empty turns may be inserted. What an edit costs
depends on the turn's role and fault, which one symbol states, and on the role before it. After each
turn the cheapest edits up to there are known for each role that may stand last. Their costs less
the least of them, with the order of their letters, form one of some three hundred cost vectors. So a table has
the vector that follows each vector and each block of three symbols. A conversation is
read a block at a time by lookup, and then its blocks are expanded from the last to the first, to trace
the edits. Since vectors hold the order of letters, ties go to the edits whose initials come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a truncated turn that is not deleted.
TRUNCATED_COST = 5
WHITE_SPACE = " \t\n\v\f\r"

# What a turn is to the tables: its role (system, user, assistant, other), plus 4 if truncated; turns
# that must go; and filling for the last block.
_MUST_GO, _FILLING, _SYMBOLS = 8, 9, 10
_BLOCK = 3
# What may stand last: nothing, a system turn, a user turn or an assistant turn.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
# A conversation that goes on from one of these can follow the edits of any other for 10 more at most (a pair
# inserted), so costlier ones can't win.
_SPREAD = 10


def _next_turn(last: int) -> int:
    """The role that an inserted or changed turn takes."""
    return _ASSISTANT if last == _USER else _USER


def _step(vector: tuple, symbol: int) -> tuple[tuple, int, list]:
    """The vector after one more turn, the cost taken off it, and for each last role where it came from.

    A vector has for each last role its cost and its place in the order of letters, or None.
    """
    best: list = [None] * 4
    for before, entry in enumerate(vector):
        if entry is None:
            continue
        cost, place = entry
        last, letters = before, ""
        for _ in range(3):
            ways = [(DELETE, last, 0)]
            if symbol != _MUST_GO:
                role, extra = symbol % 4, TRUNCATED_COST * (symbol // 4)
                ways.append((REROLE, _next_turn(last), extra))
                if role == 0 and last == _NONE:
                    ways.append((KEEP, _SYSTEM, extra))
                elif role in (1, 2) and role + 1 == _next_turn(last):
                    ways.append((KEEP, role + 1, extra))
            for letter, after, extra in ways:
                way = cost + COSTS[letter] + extra, place, letters + letter, before
                best[after] = way if best[after] is None else min(best[after], way)
            last, letters, cost = _next_turn(last), letters + INSERT, cost + COSTS[INSERT]
    least = min(way[0] for way in best if way)
    best = [way if way and way[0] <= least + _SPREAD else None for way in best]
    order = sorted(way[1:3] for way in best if way)
    after = tuple(way and (way[0] - least, order.index(way[1:3])) for way in best)
    return after, least, [way and (way[3], way[2]) for way in best]


class EditTables:
    """Cost vectors, and the transitions between them for single symbols and for blocks."""

    def __init__(self) -> None:
        self.vectors: list[tuple] = [((0, 0), None, None, None)]
        number = {self.vectors[0]: 0}
        after, added, self.origin = [], [], []
        for vector in self.vectors:  # grows while it is read, until no new vector turns up
            row = [_step(vector, symbol) for symbol in range(_FILLING)]
            for then, _, _ in row:
                if then not in number:
                    number[then] = len(self.vectors)
                    self.vectors.append(then)
            same = [(last, "") for last in range(4)]
            after.append([number[then] for then, _, _ in row] + [number[vector]])
            added.append([cost for _, cost, _ in row] + [0])
            self.origin.append([came for _, _, came in row] + [same])
        self.after = np.array(after)
        self.block_after, self.block_added = self.after, np.array(added)
        for _ in range(_BLOCK - 1):
            through = self.block_after
            self.block_after = self.after[through].reshape(len(after), -1)
            self.block_added = (self.block_added[:, :, None] + np.array(added)[through]).reshape(len(after), -1)
        self.expanded: dict[tuple[int, int, int], tuple[int, tuple[str, ...]]] = {}

    def edits(self, symbols: bytes) -> tuple[list[str], int]:
        """For each turn the initials of its edits, insertions before it included, and their total cost.

        Insertions after the last turn stand at its end; no turns, no edits.
        """
        if not symbols:
            return [], 0
        rows = np.frombuffer(symbols + bytes([_FILLING]) * (-len(symbols) % _BLOCK), np.uint8).reshape(-1, _BLOCK)
        blocks = (rows @ _SYMBOLS ** np.arange(_BLOCK - 1, -1, -1)).tolist()
        vector, total, begins = 0, 0, []
        for block in blocks:
            begins.append(vector)
            total += int(self.block_added[vector, block])
            vector = int(self.block_after[vector, block])
        closing = {_NONE: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
        cost, _, last = min((entry[0] + COSTS[INSERT] * closing[last], entry[1], last)
                            for last, entry in enumerate(self.vectors[vector]) if entry)
        tail = INSERT * closing[last]
        letters: list[str] = []
        for vector, block in zip(reversed(begins), reversed(blocks)):
            end = vector, block, last
            if end not in self.expanded:
                self.expanded[end] = self._expand(*end)
            last, found = self.expanded[end]
            letters += found
        letters = letters[::-1][:len(symbols)]
        letters[-1] += tail
        return letters, total + cost

    def _expand(self, vector: int, block: int, last: int) -> tuple[int, tuple[str, ...]]:
        """What stood last before a block that ends in ``last``, and its edits from the last turn to the first."""
        symbols = [block // _SYMBOLS ** k % _SYMBOLS for k in range(_BLOCK - 1, -1, -1)]
        vectors = [vector]
        for symbol in symbols[:-1]:
            vectors.append(int(self.after[vectors[-1], symbol]))
        found = []
        for at, symbol in zip(reversed(vectors), reversed(symbols)):
            last, letters = self.origin[at][symbol][last]
            found.append(letters)
        return last, tuple(found)


def _marked_turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their place in the conversation, fault and symbol; all of a conversation in one partition."""
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("given_role"),
                        F.coalesce(text, F.lit("")).alias("text")).repartition("conv_id")
    twins = Window.partitionBy("conv_id", "given_role", "text").orderBy("turn")
    places = Window.partitionBy("conv_id").orderBy("turn", "given_role", "text")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(end == "", "blank").when(F.col("_twin") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.left("given_role", F.lit(1))
    role_no = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO)
              .when(F.col("fault") == "truncated", role_no + 4).otherwise(role_no))
    return (rows.withColumn("_twin", F.row_number().over(twins)).withColumn("fault", fault)
            .withColumn("_at", F.row_number().over(places)).withColumn("_symbol", symbol).drop("_twin"))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every edit of every conversation, in order: what was there and what comes of it.

    Columns: ``conv_id``, ``step`` (from 1), ``edit`` (K keep, R other role, D delete, I insert), ``turn``,
    ``given_role``, ``fault`` (blank, duplicate, truncated or null), ``role`` and ``text``. The repaired conversation
    is all steps but those with D. Inserted turns have no ``turn`` and ``given_role`` and an empty text.

    Turns go by number, null ones first, then by role and text. A turn is blank without a character other
    than white space, a duplicate if its role and text came earlier, and truncated if its last such character is none
    of ``.!?``. Null roles and texts count as empty ones, null conversation ids as one conversation, and
    other columns play no part.

    The turns of a conversation pass through one task in order, first their symbols and then their
    texts. The task holds a few bytes for each turn and no texts but those of a batch.
    """
    marked = _marked_turns(turns, conv_id, turn, role, text)
    both = (marked.withColumn("_texts", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("text", F.when(F.col("_texts"), F.col("text")))
            .sortWithinPartitions("conv_id", "_texts", "_at"))
    given = ["conv_id", "turn", "given_role", "fault", "text"]
    tables = EditTables()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, edits, last, step = bytearray(), [], "", 0
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("_texts", "_at", "_symbol", "given_role")]
            source, letters, roles, steps = [], [], [], []
            for row, (has_text, at, symbol, given_role) in enumerate(zip(*columns)):
                if not has_text:
                    if at == 1:
                        symbols = bytearray()
                    symbols.append(symbol)
                    continue
                if at == 1:
                    edits, _ = tables.edits(bytes(symbols))
                    last, step = "", 0
                for letter in edits[at - 1]:
                    step += 1
                    role = given_role
                    if letter in (INSERT, REROLE):
                        role = "assistant" if last[:1] == "u" else "user"
                    if letter != DELETE:
                        last = role
                    source.append(row)
                    letters.append(letter)
                    roles.append(role)
                    steps.append(step)
            inserted = np.array([letter == INSERT for letter in letters], bool)
            rows = np.array(source, np.int64)
            old = pa.array(rows, mask=inserted)
            turn_no, given_roles, faults, texts = (batch.column(name).take(old) for name in given[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(rows)), pa.array(steps, pa.int64()), pa.array(letters, pa.string()),
                 turn_no, given_roles, faults, pa.array(roles, pa.string()), texts.fill_null("")],
                names=["conv_id", "step", "edit", "turn", "given_role", "fault", "role", "text"])

    schema = both.select("conv_id", F.lit(1).cast("bigint").alias("step"), F.lit("").alias("edit"), "turn",
                         "given_role", "fault", F.lit("").alias("role"), "text").schema
    return both.select(*given, "_texts", "_at", "_symbol").mapInArrow(run, schema)


class _Summary:
    """Running figures of one conversation."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = None
        self.distinct = self.illegal = self.cost = 0
        self.given_role = None
        self.audit: list[str] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, given_role: str | None, fault: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if self.given_role is not None:
                self.illegal += self.given_role[:1] + given_role[:1] not in ("su", "ua", "au")
            self.given_role = given_role
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn = turn
                self.distinct += 1
        if edit != DELETE:
            self.digest.update(("\n" * self.begun + f"{role}:{text}").encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def repair_reports(turns: DataFrame, **columns: str) -> DataFrame:
    """One row for each conversation: its faults, the edits that repair it, and a digest of the result.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by fault; ``illegal`` counts
    neighbours other than system-user, user-assistant and assistant-user. ``cost`` and ``audit`` are the sum and the
    initials of the edits. ``repaired_sha256`` is the SHA-256 of the repaired turns as lines of role, colon and text.
    Arguments are those of ``repair_conversations``, whose steps are summed up as they come.
    """
    steps = repair_conversations(turns, **columns)
    schema = steps.select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], F.lit("").alias("audit"),
        F.lit("").alias("repaired_sha256")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one = None
        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in (
                "conv_id", "step", "edit", "turn", "given_role", "fault", "role", "text")]
            for conv_id, step, *edit in zip(*columns):
                if step == 1:
                    if open_one:
                        done.append(open_one.row())
                    open_one = _Summary(conv_id)
                open_one.add(*edit)
            yield _batch(done)
        if open_one:
            yield _batch([open_one.row()])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [conv_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        values = zip(*rows) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=schema.names)

    conv_type = to_arrow_type(schema["conv_id"].dataType)
    return steps.mapInArrow(run, schema)
