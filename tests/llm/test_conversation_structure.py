"""Conversation repair on small conversations made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from evfleet.llm import conversation_structure as structure

FORM = re.compile(r"(s?(ua)+)?")


def by_trying_all(turns: str) -> tuple[int, str]:
    """Cheapest edits of a short conversation among all, with up to two inserts at any place."""
    found = []

    def go(i, roles, cost, edits, inserts):
        if i == len(turns) and FORM.fullmatch(roles):
            found.append((cost, edits))
        if inserts:
            for role in "ua":
                go(i, roles + role, cost + 5, edits + "I", inserts - 1)
        if i < len(turns):
            turn, extra = turns[i], 5 * turns[i].isupper()
            go(i + 1, roles, cost + 2, edits + "D", inserts)
            if turn != "x":
                go(i + 1, roles + turn.lower(), cost + extra, edits + "K", inserts)
                for role in "ua":
                    go(i + 1, roles + role, cost + extra + 1, edits + "R", inserts)

    go(0, "", 0, "", 2)
    return min(found)


def test_edits_match_all_possible_ones():
    chosen = random.Random(1)
    short = ["".join(t) for n in range(4) for t in itertools.product("suaoSUAx", repeat=n)]
    for turns in [*short, *("".join(chosen.choices("suaoUAx", k=chosen.choice([4, 5]))) for _ in range(150))]:
        assert structure.cheapest_edits(turns) == by_trying_all(turns) == structure._folded(turns), turns


def test_long_conversations_get_the_same_edits():
    chosen = random.Random(2)
    for n in (20, 40, structure.LONG):
        for _ in range(5):
            turns = "".join(chosen.choices("uaUAxos", [9, 9, 1, 1, 1, 1, 1], k=n))
            assert structure._aligned(turns) == structure._folded(turns)


SCHEMA = "conv_id long, turn int, role string, text string, cost string, place int"


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_audits(spark):
    long = [(9, i, ("user", "assistant")[i % 2], f"Part {i}.") for i in range(5000)]
    rows = [
        (1, 0, "system", "Help."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "A."), (2, 1, "user", "A."), (2, 4, "user", "B. \n"), (2, 5, "assistant", "cut"),
        (3, None, None, None), (3, None, "user", "\v"), (4, 7, "user", "One!"), (4, 8, "tool", "Two."),
        (None, 1, "user", "Hm."), (None, 1, "user", "Hm."), (None, 2, "assistant", ""), *long,
    ]
    table = spark.createDataFrame([(*row, "own", 1) for row in rows], SCHEMA)
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 9, 9, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in structure.structure_audits(table, every).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Help.", "user:Why?", "assistant:So.")),
        2: (2, 0, 1, 1, 2, 5, "KDRD", digest("user:A.", "assistant:B. \n")),
        3: (0, 2, 0, 0, 1, 4, "DD", digest("")),
        4: (0, 0, 0, 0, 1, 1, "KR", digest("user:One!", "assistant:Two.")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
        9: (0, 0, 0, 0, 0, 0, "K" * 5000, digest(*(f"{role}:{text}" for _, _, role, text in long))),
        None: (0, 1, 1, 0, 1, 6, "DDD", digest("")),
    }
    turns = structure.repaired_turns(table).filter("conv_id = 2").orderBy("place").collect()
    assert [(r.edit, r.turn, r.role, r.text) for r in turns] == [
        ("K", 0, "user", "A."), ("D", 1, "user", "A."), ("R", 4, "assistant", "B. \n"), ("D", 5, "assistant", "cut"),
    ]
    assert structure.structure_audits(table.limit(0)).count() == 0
