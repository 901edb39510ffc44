"""Encode text into the pieces of a SentencePiece vocabulary, and decode it.

An Aho-Corasick automaton over all pieces reads a text once. At each
position it names the pieces that end there, the longest first and the
others along its output links, and each may improve the best score of a
segmentation up to that position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter, deque
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate, chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from evfleet.sources.tables import read_table

SPACE = "▁"  # stands for a space inside pieces
#: How much worse than the worst piece a character outside the vocabulary is.
UNKNOWN = 10.0
#: Stretches of text whose pieces a Python worker remembers.
REMEMBERED = 600_000
#: Characters up to which stretches are segmented together, and how many of them at once.
SHORT, LOT = 64, 20_000
#: Characters of text that are split and looked up at a time.
TOGETHER = 1 << 20


class CommonPieces:
    """The automaton of all pieces made of the most common characters, as arrays.

    State 0 is the start. ``step`` leads on from a state by a character's
    number, ``ending`` is the state of the longest piece that ends in a state (0: none),
    ``piece`` its id, and ``shorter`` the output link to the next shorter one.
    """

    #: Characters that count as common besides those of ASCII. Each is a piece itself.
    MOST = 60

    def __init__(self, pieces: dict[str, int]):
        times = Counter(chain.from_iterable(pieces))
        common = [c for c in pieces if len(c) == 1 and c.isascii()]
        common += [c for c, _ in times.most_common() if c in pieces and not c.isascii()][: self.MOST]
        self.numbers = np.zeros(1 + max(map(ord, common)), np.int64)
        self.numbers[[ord(c) for c in common]] = range(1, 1 + len(common))
        self.other = re.compile(f"[^{re.escape(''.join(common))}]")
        children: list[dict[int, int]] = [{}]
        named = {}
        for piece, i in pieces.items():
            if not self.other.search(piece):
                state = 0
                for letter in self.letter(piece).tolist():
                    if letter not in children[state]:
                        children[state][letter] = len(children)
                        children.append({})
                    state = children[state][letter]
                named[state] = i
        self.step = np.zeros((len(children), 1 + len(common)), np.int32)
        self.piece, self.ending, self.shorter = (np.zeros(len(children), np.int32) for _ in range(3))
        waiting = deque([(0, 0)])  # a state and the longest other one that it ends with
        while waiting:
            state, suffix = waiting.popleft()
            onward = self.step[suffix].copy()
            self.shorter[state] = self.ending[suffix]
            self.ending[state] = state if state in named else self.ending[suffix]
            self.piece[state] = named.get(state, 0)
            for letter, child in children[state].items():
                waiting.append((child, int(onward[letter]) if state else 0))
                onward[letter] = child
            self.step[state] = onward

    def letter(self, text: str) -> np.ndarray:
        return self.numbers[np.frombuffer(text.encode("utf-32-le"), np.uint32)]


class PieceModel:
    """The pieces and scores of a SentencePiece model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        surface = [
            b"" if model.is_control(i) or model.is_unused(i)
            else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace(SPACE, " ").encode()
            for i in ids
        ]
        self.surfaces = pa.array(surface, pa.large_binary())
        self.bytes = {surface[i][0]: i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        special = lambda i: model.is_control(i) or model.is_unused(i) or model.is_byte(i) or i == self.unknown
        normal = {model.id_to_piece(i): i for i in ids if not special(i)}
        self.scores = np.array([model.get_score(i) for i in ids])
        self.lengths = np.array([len(model.id_to_piece(i)) for i in ids])
        self.worst = min(self.scores[i] for i in normal.values()) - UNKNOWN
        self.automaton = ahocorasick.Automaton()
        for piece, i in normal.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        # Characters of ASCII without a piece are spelt as bytes, at the price of an unknown one.
        spelt = {chr(c): self.bytes.get(c, self.unknown) for c in range(128) if chr(c) not in normal}
        self.scores[list(spelt.values())], self.lengths[list(spelt.values())] = self.worst, 1
        self.common = CommonPieces(normal | spelt)
        # If no piece goes on after a word's end, words can be encoded one by one.
        inside = any(SPACE in piece.lstrip(SPACE) for piece in normal)
        self.stretches = re.compile(r"(?s).+" if inside else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def _segment(self, text: str) -> bytes:
        """Ids of the best segmentation of a stretch of any length, position by position."""
        score = [0.0] + [-np.inf] * len(text)
        last: list = [(1, self.unknown)] * (len(text) + 1)
        lengths, scores, reached = self.lengths, self.scores, 0

        def pass_by(place: int) -> None:
            """Let every character up to ``place`` also count as unknown."""
            nonlocal reached
            while reached < place:
                reached += 1
                if score[reached - 1] + self.worst > score[reached]:
                    score[reached], last[reached] = score[reached - 1] + self.worst, (1, self.unknown)

        for end, piece in self.automaton.iter(text):
            size, value = lengths[piece], scores[piece]
            if reached < end:
                pass_by(end)
            total = score[end + 1 - size] + value
            if total > score[end + 1] or total == score[end + 1] and size > last[end + 1][0]:
                score[end + 1], last[end + 1] = total, (size, piece)
        pass_by(len(text))
        return self._ids(text, [piece for _, piece in last], [size for size, _ in last], 0)

    def _segment_many(self, stretches: list[str]) -> list[bytes]:
        """The same for many stretches of common characters, which advance side by side, a character at a time."""
        t = self.common
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        order = np.argsort(-sizes, kind="stable")  # the longest first, so that those still going are the first ones
        begins, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        letters = t.letter("".join(stretches))
        state = np.zeros(len(sizes), np.int32)
        score = np.zeros((int(sizes[0]) + 1, len(sizes)))
        last = np.zeros(score.shape, np.int32)
        for end in range(1, len(score)):
            going = np.searchsorted(-sizes, -end, "right")
            state = t.step[state[:going], letters[begins[:going] + end - 1]]
            best, own = np.full(going, -np.inf), np.arange(going)
            found = t.ending[state]
            while len(own):  # the longest piece that ends here, then the others along the output links
                piece = t.piece[found]
                total = score[end - self.lengths[piece], own] + self.scores[piece]
                better = total > best[own]
                best[own[better]], last[end, own[better]] = total[better], piece[better]
                found = t.shorter[found]
                own, found = own[found > 0], found[found > 0]
            score[end, :going] = best
        ids, at, own = [], sizes.copy(), np.arange(len(sizes))
        while len(own):  # from the end of each stretch to its begin
            piece = last[at[own], own]
            ids.append((own, piece))
            at[own] -= self.lengths[piece]
            own = own[at[own] > 0]
        owner, piece = (np.concatenate(column[::-1]) for column in zip(*ids))
        data = piece[np.argsort(owner, kind="stable")].astype("<i4").tobytes()
        ends = 4 * np.cumsum(np.bincount(owner, minlength=len(sizes)))
        encoded = [data[low:high] for low, high in zip([0, *ends[:-1].tolist()], ends.tolist())]
        return [encoded[i] for i in np.argsort(order).tolist()]

    def _ids(self, stretch: str, last: list[int], back: list[int], begin: int) -> bytes:
        """Follow the best pieces from the end of a stretch to its begin."""
        ids, at = [], len(stretch)
        while at:
            piece = last[begin + at]
            if piece == self.unknown and self.bytes:
                ids += [self.bytes[b] for b in reversed(stretch[at - 1].encode())]
            else:
                ids.append(piece)
            at -= back[begin + at]
        return array("i", ids[::-1]).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; none for a null or empty text."""
        ends = np.cumsum([len(text or "") for text in texts])
        cuts = [0, *np.flatnonzero(np.diff(ends // TOGETHER)) + 1, len(texts)]
        return [ids for low, high in zip(cuts, cuts[1:]) for ids in self._encode(texts[low:high])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.stretches.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        rare = self.common.other.search
        short = [stretch for stretch in new if len(stretch) <= SHORT and not rare(stretch)]
        for lot in (short[i : i + LOT] for i in range(0, len(short), LOT)):
            self.known.update(zip(lot, self._segment_many(lot)))
        self.known.update((stretch, self._segment(stretch)) for stretch in new.difference(short))
        return [b"".join(map(self.known.__getitem__, stretches)) for stretches in split]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; a null list gives an empty text."""
        written = self.surfaces.take(ids.flatten())
        begins = np.frombuffer(written.buffers()[1], np.int64)
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        data, cuts = memoryview(written.buffers()[2] or b""), begins[ends].tolist()
        return [str(data[low:high], errors="replace").removeprefix(" ") for low, high in zip(cuts, cuts[1:])]


@lru_cache(1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(path: str) -> Callable:
    """Column function: text to the ids of its pieces, by the model file at ``path``.

    Every executor must be able to open the file. A null or empty text has
    no ids. Characters outside the vocabulary become the ids of their bytes.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        encoded = _model(path).encode(texts.to_pylist())
        ends = np.array([0, *accumulate(len(ids) // 4 for ids in encoded)], np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), "<i4"))

    return encode


def decode_pieces(path: str) -> Callable:
    """Column function: ids back to text. The inverse of encoding, but for U+2581, which becomes a space."""

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(_model(path).decode(ids), pa.string())

    return decode


def default_model() -> str:
    """The model file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every whole document, and whether decoding them gives the text back."""
    path = default_model()
    encoded = read_table(spark, root, "documents").select("doc_id", "text", encode_pieces(path)("text").alias("ids"))
    same = decode_pieces(path)("ids") == F.translate(F.coalesce("text", F.lit("")), SPACE, " ")
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), same.alias("restored"), "ids")
