"""Repair conversations whose turns do not alternate.

A well-formed conversation may open with one system turn, and then user and
assistant turns alternate, beginning with the user and ending with the
assistant. Each conversation is aligned, as by Wagner and Fischer, to target strings
of that form ("ua", "uaua", "suaua" ...) of every length that could cost no
more than the best repair known so far; that cost also bounds how far
an alignment may stray from the diagonal (Ukkonen's band).

Costs: keep a turn 0, give it another role 1, delete it 2, insert an empty
turn 5. A turn cut off in mid-sentence costs 5 more unless it is deleted.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import cached_property, lru_cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Longer conversations are repaired in time proportional to their length.
LONG = 60
_NEVER = float("inf")
_SPACE = " \t\n\v\f\r"

# A conversation is written as one letter a turn: the initial of its role if that is
# s, u or a, else o; as a capital if the turn is cut off; x if it has to be deleted.


def _stays(turn: str, wanted: str) -> tuple[float, str]:
    """Cost and name of the edit by which a turn fills a place of the target."""
    extra = CUT_OFF if turn.isupper() else 0
    if turn.lower() == wanted:
        return extra, "K"
    return (_NEVER if turn == "x" or wanted == "s" else extra + REROLE), "R"


def _drift(turns: int, places: int) -> int:
    """The least cost of bringing so many turns to so many places."""
    return DELETE * (turns - places) if turns > places else INSERT * (places - turns)


def _align(turns: str, target: str, limit: float) -> tuple[float, str]:
    """Cheapest edits that turn ``turns`` into ``target``, the first in ASCII order of equals.

    Alignments dearer than ``limit`` are not looked for.
    """
    n, m = len(turns), len(target)
    rest = [[_NEVER] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if _drift(i, j) + _drift(n - i, m - j) > limit:
                continue
            best = 0 if (i, j) == (n, m) else DELETE + rest[i + 1][j]
            if j < m:
                if target[j] != "s":
                    best = min(best, INSERT + rest[i][j + 1])
                if i < n:
                    best = min(best, _stays(turns[i], target[j])[0] + rest[i + 1][j + 1])
            rest[i][j] = best
    if rest[0][0] > limit:
        return _NEVER, ""
    i, j, edits = 0, 0, []
    while (i, j) != (n, m):
        if i < n and DELETE + rest[i + 1][j] == rest[i][j]:
            edit = "D"
        elif j < m and target[j] != "s" and INSERT + rest[i][j + 1] == rest[i][j]:
            edit = "I"
        else:
            edit = _stays(turns[i], target[j])[1]
        edits.append(edit)
        i, j = i + (edit != "I"), j + (edit != "D")
    return rest[0][0], "".join(edits)


def _folded(turns: str) -> tuple[float, str]:
    """The same result as from all targets, for conversations of any length.

    Targets repeat themselves, so places that want the same role with the
    same outlook are folded into one: 0 before the first turn, 1 after a system turn,
    2 where an assistant has to answer, 3 after a complete pair.
    """
    wants, after = ("u", "u", "a", "u"), (2, 2, 3, 2)
    rest = [(0, 2 * INSERT, INSERT, 0)]
    for turn in reversed(turns):
        later, now = rest[-1], []
        for place in range(4):
            best = min(DELETE + later[place], _stays(turn, wants[place])[0] + later[after[place]])
            now.append(min(best, _stays(turn, "s")[0] + later[1]) if place == 0 else best)
        rest.append(tuple(min(now[p], INSERT + now[after[p]], 2 * INSERT + now[after[after[p]]]) for p in range(4)))
    rest.reverse()
    i, place, edits = 0, 0, []
    while i < len(turns) or place in (1, 2):
        left = rest[i][place]
        if i < len(turns) and DELETE + rest[i + 1][place] == left:
            edit = "D"
        elif INSERT + rest[i][after[place]] == left:
            edit, place = "I", after[place]
        else:
            cost, edit = _stays(turns[i], wants[place])
            opens = place == 0 and _stays(turns[i], "s")[0] + rest[i + 1][1] == left
            if opens:
                edit = "K"
            place = 1 if opens else after[place]
        edits.append(edit)
        i += edit != "I"
    return rest[0][0], "".join(edits)


@lru_cache(1 << 16)
def _aligned(turns: str) -> tuple[int, str]:
    n = len(turns)
    best = (DELETE * n, "D" * n)
    lengths = range(2, n + DELETE * n // INSERT + 2)
    for length in sorted(lengths, key=lambda m: _drift(n, m)):
        if _drift(n, length) <= best[0]:
            target = "s" * (length % 2) + "ua" * (length // 2)
            best = min(best, _align(turns, target, best[0]))
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits (K keep, R re-role, D delete, I insert) of the cheapest repair."""
    return _aligned(turns) if len(turns) <= LONG else _folded(turns)


class _Conversation:
    """The turns of one conversation in order; long ones wait in a temporary file."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.letters: list[str] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.seen: set[bytes] = set()
        self.illegal, self.initial = 0, None
        self.first = self.last = None
        self.distinct = 0
        self.turns = SpooledTemporaryFile(32 << 20)

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = " " if role is None else role, " " if text is None else text
        if turn is not None and turn != self.last:
            self.distinct += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        initial = role[:1]
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        letter = initial if initial in ROLES else "o"
        words = text.rstrip(_SPACE)
        known = hashlib.blake2b(pickle.dumps((role, text)), digest_size=16).digest()
        if not words:
            fault, letter = "blank", "x"
        elif known in self.seen:
            fault, letter = "duplicate", "x"
        elif words[-1] not in ".!?":
            fault, letter = "truncated", letter.upper()
        else:
            fault = None
        if fault:
            self.faults[fault] += 1
        self.seen.add(known)
        self.letters.append(letter)
        pickle.dump((turn, role, text), self.turns)

    def repaired(self) -> Iterator[tuple[str, int | None, str, str]]:
        """Edit, turn, role and text of each turn, deleted ones included."""
        self.turns.seek(0)
        place = None
        for edit in self.edits[1]:
            turn, role, text = (None, "", "") if edit == "I" else pickle.load(self.turns)
            if edit != "D":
                system = place is None and edit == "K" and role[:1] == "s"
                place = "s" if system else "a" if place == "u" else "u"
                role = role if edit == "K" else ROLES[place]
            yield edit, turn, role, text

    @cached_property
    def edits(self) -> tuple[int, str]:
        return cheapest_edits("".join(self.letters))

    def audit(self) -> dict:
        digest, first = hashlib.sha256(), True
        for edit, _, role, text in self.repaired():
            if edit != "D":
                digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
                first = False
        cost, audit = self.edits
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {
            "conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal,
            "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest(),
        }


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    now = None
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now:
                    yield now
                now = _Conversation(conv_id)
            now.add(*turn)
    if now:
        yield now


def _written(rows: Iterator[dict], schema: pa.Schema, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``most`` bytes."""
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += 200 + sum(len(v) for v in row.values() if isinstance(v, str))
        if size > most:
            yield pa.RecordBatch.from_pylist(found, schema)
            found, size = [], 0
    if found:
        yield pa.RecordBatch.from_pylist(found, schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations side by side, their turns in order (equal turns by role and text)."""
    numbers = [F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")]
    texts = [F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")]
    rows = turns.select(*numbers, *texts)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


_LONGS = {"conv_id", "place", "turn", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"}
REPAIRED = ("conv_id", "place", "edit", "turn", "role", "text")
AUDIT = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def _per_conversation(turns: DataFrame, names: tuple[str, ...], rows) -> DataFrame:
    """Apply ``rows`` (from a conversation to dicts with the keys ``names``) to all conversations."""
    schema = pa.schema([(name, pa.int64() if name in _LONGS else pa.string()) for name in names])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _written((row for c in _conversations(batches) for row in rows(c)), schema)

    result = ", ".join(f"{name} {'long' if name in _LONGS else 'string'}" for name in names)
    return _in_order(turns).mapInArrow(apply, result)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, one row for each edit.

    ``turns`` has conv_id, turn, role and text; other columns are not used.
    Returns conv_id, place (from 0, deleted turns counted), edit (K, R, D or
    I), turn (null if inserted), role and text. To get the repaired
    conversations, leave out the rows with edit D. Turns go by number, those
    without one first; a null role or text counts as one space, and rows
    without conv_id are one conversation.

    Turns pass through a task one after the other. Of each it keeps a short
    digest and a letter, and the text of long conversations waits on disk, so
    a conversation of any length fits.
    """

    def rows(c: _Conversation) -> Iterator[dict]:
        for place, turn in enumerate(c.repaired()):
            yield dict(zip(REPAIRED, (c.conv_id, place, *turn)))

    return _per_conversation(turns, REPAIRED, rows)


def structure_audits(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest repair, one row per conversation.

    ``turns`` is as for :func:`repaired_turns`. The first fault of a turn
    counts: ``blank`` (no text), ``duplicate`` (role and text seen before) or
    ``truncated`` (does not end in . ! or ?); the first two kinds have to be
    deleted. ``gaps``: turn numbers missing between the first and the last.
    ``illegal``: neighbours other than system-user, user-assistant and
    assistant-user. ``cost`` and ``audit``: the repair, one letter an edit,
    the first in ASCII order of equally cheap ones. ``repaired_sha256``:
    digest of the repaired conversation, a line ``role:text`` for each turn.

    Every conv_id of ``conversations``, if given, gets a row; those without
    turns have no faults and an empty repair.
    """
    audits = _per_conversation(turns, AUDIT, lambda c: [c.audit()])
    if conversations is None:
        return audits
    every = conversations.select(F.col("conv_id").cast("long").alias("_every")).distinct()
    nothing = {name: 0 if name in _LONGS else "" for name in AUDIT[1:]} | {"repaired_sha256": hashlib.sha256().hexdigest()}
    joined = every.join(audits, F.col("_every").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("_every").alias("conv_id"), *(F.coalesce(F.col(k), F.lit(v)).alias(k) for k, v in nothing.items()))
