import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from lendscope.llm.conversation_repair import EditTables, repair_conversations, repair_reports

LEGAL = re.compile("(s?(ua)+)?")


@pytest.fixture(scope="module")
def tables():
    return EditTables()


def cheapest(symbols):
    """Least (cost, letters) by trying everything: for each role pattern so far, all edits."""
    reached = {"": (0, "")}

    def inserted(found):
        grown = dict(found)
        for roles, (cost, letters) in found.items():
            for more in ("u", "a", "ua", "au"):
                way = cost + 5 * len(more), letters + "I" * len(more)
                grown[roles + more] = min(grown.get(roles + more, way), way)
        return grown

    for symbol in symbols:
        after = {}
        for roles, (cost, letters) in inserted(reached).items():
            ways = [("D", "", 2)]
            if symbol != 8:
                extra = 5 * (symbol // 4)
                ways += [("K", "suax"[symbol % 4], extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
            for letter, role, price in ways:
                way = cost + price, letters + letter
                after[roles + role] = min(after.get(roles + role, way), way)
        reached = after
    cost, letters = min(way for roles, way in inserted(reached).items() if LEGAL.fullmatch(roles))
    return letters, cost


def test_edits_equal_trying_everything(tables):
    draw = np.random.default_rng(1)
    cases = [bytes(c) for n in range(4) for c in product(range(9), repeat=n)]
    cases += [draw.integers(0, 9, n).astype(np.uint8).tobytes() for n in (4, 4, 4, 5) * 2]
    for symbols in cases:
        letters, cost = tables.edits(symbols)
        assert ("".join(letters), cost) == cheapest(symbols), symbols


def test_long_conversations_equal_a_plain_table(tables):
    """Here the edits so far are told apart by the last role alone, with whole costs and whole strings."""
    step = {"": "u", "s": "u", "u": "a", "a": "u"}
    draw = np.random.default_rng(2)
    for n in (50, 299, 300):
        symbols = draw.choice([0, 1, 2, 3, 5, 6, 8], n, p=[.1, .4, .2, .05, .1, .1, .05]).astype(np.uint8).tobytes()
        reached = {"": (0, "")}
        for symbol in symbols:
            after = {}
            for last, (cost, letters) in reached.items():
                for k in range(3):
                    ways = [("D", last, 2)]
                    extra = 5 * (symbol // 4)
                    if symbol != 8:
                        ways.append(("R", step[last], 1 + extra))
                        role = "suax"[symbol % 4]
                        if role == step[last] or role == "s" and last == "":
                            ways.append(("K", role, extra))
                    for letter, role, price in ways:
                        way = cost + 5 * k + price, letters + "I" * k + letter
                        after[role] = min(after.get(role, way), way)
                    if k < 2:
                        last = step[last]
            reached = after
        closing = {"": 0, "s": 2, "u": 1, "a": 0}
        want = min((cost + 5 * closing[r], letters + "I" * closing[r]) for r, (cost, letters) in reached.items())
        letters, cost = tables.edits(symbols)
        assert (cost, "".join(letters)) == want


# Chat turns made up for the tests.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 5, "assistant", "Second."), (2, 2, "user", "First?"), (2, 2, "user", "First?"), (2, 7, "user", " \n"),
    (3, None, None, None), (4, 0, "user", "cut off"), (None, 1, "user", "Who?"), (None, 2, "tool", "Me.\n")]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_repaired_turns(spark):
    got = {}
    for r in repair_conversations(spark.createDataFrame(TURNS, SCHEMA)).orderBy("conv_id", "step").collect():
        got.setdefault(r.conv_id, []).append((r.edit, r.turn, r.fault, r.role, r.text))
    assert got[1] == [("K", 0, None, "system", "Be brief."), ("K", 1, None, "user", "Hi!"), ("K", 2, None, "assistant", "Hello.")]
    assert got[2] == [("K", 2, None, "user", "First?"), ("D", 2, "duplicate", "user", "First?"),
                      ("K", 5, None, "assistant", "Second."), ("D", 7, "blank", "user", " \n")]
    assert got[3] == [("D", None, "blank", "", "")] and got[4] == [("D", 0, "truncated", "user", "cut off")]
    assert got[None] == [("K", 1, None, "user", "Who?"), ("R", 2, None, "assistant", "Me.\n")]


def test_reports(spark):
    table = spark.createDataFrame(TURNS, SCHEMA).selectExpr("conv_id", "turn", "role", "text", "1 AS step", "2 AS _at")
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(table).collect()}
    digest = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi!", "assistant:Hello.")),
        2: (3, 1, 1, 0, 1, 4, "KDKD", digest("user:First?", "assistant:Second.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest()), 4: (0, 0, 0, 1, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 1, 1, "KR", digest("user:Who?", "assistant:Me.\n"))}
    assert repair_reports(table.limit(0)).count() == 0


def test_batches_don_t_matter(spark):
    """Conversations of 30 turns, one of 3,000, over batches of 7 rows."""
    draw = np.random.default_rng(6)
    rows = [(0 if i < 3000 else i // 30, i, str(draw.choice(["user", "assistant", "system"])),
             str(draw.choice(["Yes.", "No", "", "What?", f"{i}.", f"{i}!"]))) for i in range(3600)]
    table = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(map(tuple, repair_reports(table).collect()))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert sorted(map(tuple, repair_reports(table).collect())) == whole and len(whole) == 21
    finally:
        spark.conf.set(size, before)
