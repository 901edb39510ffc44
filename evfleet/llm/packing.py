"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut into pieces only where they exceed a sequence. The pieces
are then packed by best-two-fit: a sequence is filled greedily with the
largest pieces that fit, and afterwards its smallest piece gives way to two
unpacked ones if those fill the gap more tightly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evfleet.llm.stored import stored
from evfleet.llm.words import slices
from evfleet.sources.tables import read_table

#: Tokens in a sequence, the id that ends each document, pieces packed in
#: one task, and parts of words whose ids a Python worker remembers.
SEQUENCE, END, SHARD, REMEMBERED = 4096, 1, 8192, 100_000


class WordEncoder:
    """Token ids of texts, from a tokenizer whose tokens never reach over a space.

    Each different word of a batch is tokenised once. The parts of a word (letters,
    one digit, or other characters, as the tokenizer splits them) go straight
    to its merge table where normalisation leaves them as they are; all other words
    take the tokenizer's full path.
    """

    #: How the tokenizer splits words of ASCII characters.
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # The merge table writes each byte as a character: itself if it is visible, else one from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = (b for b in range(256) if b not in set(visible))
        self.characters = {b: 256 + i for i, b in enumerate(hidden)}
        self.known: dict[str, tuple[int, ...]] = {}

    def _part(self, part: str) -> tuple[int, ...]:
        ids = self.known.get(part)
        if ids is None:
            as_bytes = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.characters)
            ids = self.known[part] = tuple([token.id for token in self.model.tokenize(as_bytes)])
        return ids

    def _word(self, word: str) -> tuple[int, ...] | None:
        """Ids of a word in lower case, or None if it has to take the full path."""
        if "<|" in word:  # perhaps the name of a special token
            return None
        if word.isascii():
            word = word.lower()
            return self._part(word) if word.isalpha() else tuple(chain.from_iterable(map(self._part, self.PARTS.findall(word))))
        stem = word[:-1] if word[-1] in ".," else word
        if stem.isalpha() and stem == stem.lower() and is_normalized("NFC", stem):
            return self._part(stem) if stem is word else self._part(stem) + self._part(word[-1])
        return None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (and the last ones end)."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        texts = texts.cast(pa.large_string()).fill_null("")
        texts = texts.take(pa.array(np.arange(len(texts))))  # a copy: ascii_lower misreads slices of an array
        # Case does not matter, but the names of special tokens are matched as written.
        lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.split_pattern(pc.replace_substring(lowered, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        found = list(map(self._word, different))
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, encoded in zip(rest, self.tokenizer.encode_batch_fast([different[i] for i in rest], add_special_tokens=False)):
            found[i] = encoded.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = pa.LargeListArray.from_arrays(ends, pa.array(np.fromiter(chain.from_iterable(found), np.uint32, ends[-1])))
        places = words.indices.to_numpy()
        begins = np.concatenate([[0], np.cumsum(sizes[places])])
        offsets = split.offsets.to_numpy()
        return ids.take(words.indices).flatten().to_numpy(), begins[offsets - offsets[0]]


def token_pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise whole texts: doc_id, piece (from 0), start, length, ids.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    open. A document is its text's ids (none for a null or empty text) and
    the end id; only a document longer than a sequence is cut, into full
    sequences and a last piece. ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer)  # for this task alone, as idle workers would keep it in memory
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                rows = []
                every, begins = encode(part.column("text"))
                for doc_id, low, high in zip(part.column("doc_id").to_pylist(), begins[:-1], begins[1:]):
                    ids = every[low:high].astype("<u4").tobytes() + end
                    for piece, at in enumerate(range(0, len(ids), 4 * SEQUENCE)):
                        own = ids[at : at + 4 * SEQUENCE]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, own))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                names = ["doc_id", "piece", "start", "length", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        pa.default_memory_pool().release_unused()

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def best_two_fit(lengths: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are from 1 to ``size``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=size + 1)
    top = np.cumsum(left)  # the unpacked pieces of a length are the last of their run in ``order``
    waiting = [list(order[top[n] - left[n] : top[n]]) for n in range(size + 1)]
    every = np.arange(size + 1)
    fits = np.maximum.accumulate(np.where(left > 0, every, 0))  # largest unpacked length up to each
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def changed(length: int) -> None:
        """A length has run out or is back: mend ``fits`` up to the next length there is."""
        above = length + 1 + int(np.argmax(left[length + 1 :] > 0)) if (left[length + 1 :] > 0).any() else size + 1
        fits[length:above] = length if left[length] else fits[length - 1]

    def take(length: int) -> int:
        left[length] -= 1
        if not left[length]:
            changed(length)
        return waiting[length].pop()

    number = 0
    while fits[size]:
        own, gap = [], size
        while gap and fits[gap]:
            length = int(fits[gap])
            own.append((length, take(length)))
            gap -= length
        smallest = own[-1][0]
        room = gap + smallest
        if gap and fits[room]:
            one = every[1:room][left[1:room] > 0]
            two = fits[room - one]
            two = np.where((two == one) & (left[one] < 2), fits[one - 1], two)
            both = np.where(two > 0, one + two, 0)
            if len(one) and both.max() > smallest:
                best = int(both.argmax())
                back = own.pop()
                own += [(n, take(n)) for n in (int(one[best]), int(two[best]))]
                waiting[smallest].append(back[1])
                left[smallest] += 1
                changed(smallest)
        at = 0
        for length, piece in own:
            sequence[piece], offset[piece] = number, at
            at += length
        number += 1
    return sequence, offset


def pack(pieces: DataFrame) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` from 1 to a sequence's.

    Pieces are dealt at random into shards of about 8192, each packed in one
    task; a shard leaves at most its last sequences partly filled. Only lengths
    are packed; all other columns, such as the ids, join their places afterwards.
    """
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    shards = max(1, round(pieces.count() / SHARD))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_two_fit(rows["length"].to_numpy())
        return pd.DataFrame({"_row": rows["_row"], "sequence_id": rows["_shard"] * 2**32 + sequence, "offset": offset})

    lengths = pieces.select("_row", "doc_id", "piece", "length", shard.alias("_shard"))
    places = lengths.groupBy("_shard").applyInPandas(packed, "_row long, sequence_id long, offset long")
    # Places are small: hashing them spares sorting the ids.
    return pieces.join(places.hint("shuffle_hash"), "_row").drop("_row")


def packed_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise and pack: each piece of each document with its ids and its place.

    A sequence is the ``ids`` of its pieces in the order of ``offset``.
    """
    return pack(token_pieces(documents, tokenizer))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents_at(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    packed = packed_documents(read_table(spark, root, "documents"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
