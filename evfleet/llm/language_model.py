"""Score texts with a bigram model smoothed by deleted interpolation.

The probability of a word mixes its maximum-likelihood estimates after the
word before and on its own with an even share for every word. The weights of the mix
depend on how often the word before was seen, and are learnt by
expectation-maximisation on documents whose own counts are deleted first.

Counts cover every training document and stay distributed. Documents are
gathered into blocks; a block sends each n-gram it holds once, in slices by hash,
and gets the corpus counts back in the same order. So a very frequent n-gram
travels once for each block, not once for each time it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.stored import stored
from evfleet.llm.words import mix, slices, word_hashes
from evfleet.sources.tables import read_table

#: UTF-8 bytes of text in a block.
BLOCK = 12 << 20
#: Mixture weights differ by the power of two of the context's count.
LEVELS = 32
#: Steps in which EM's statistics keep a natural logarithm of a probability.
STEP = 0.05

_GOLD = np.uint64(0x9E3779B97F4A7C15)
_END, _START = mix(np.array([1, 2], np.uint64))
_ONE, _KIND = np.uint64(0), np.uint64(1)  # the last bit tells words from pairs


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of every token and of its pair with the token before, and the tokens of each text.

    Each text ends with one end token; the token before the first is the start.
    """
    words, lengths = word_hashes(texts)
    counts = lengths + 1
    ends = np.cumsum(counts) - 1
    token = np.full(counts.sum(), _END)
    inner = np.ones(len(token), bool)
    inner[ends] = False
    token[inner] = words
    before = np.concatenate([[_START], token[:-1]]).astype(np.uint64)
    before[ends - counts + 1] = _START
    return token & ~_KIND, mix(before * _GOLD + token) | _KIND, counts


def _packed(keys: np.ndarray) -> bytes:
    """Sorted 64-bit numbers in about five bytes each: differences, byte by byte."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _small(numbers: np.ndarray, size: int = 4) -> bytes:
    """Counts as unsigned numbers of ``size`` bytes: 4 do for a block, a corpus needs 8."""
    return zstandard.compress(numbers.astype(f"<u{size}").view(np.uint8).reshape(-1, size).T.tobytes(), 1)


def _numbers(data: bytes, size: int = 4) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{size}").ravel().astype(np.int64)


_BLOCKS = "block long, role int, doc_ids array<long>, sizes array<int>, text binary, tokens long"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents of one role into blocks of compressed text."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    held: dict[int, list] = {}

    def block(role: int) -> pa.RecordBatch:
        nonlocal number
        ids, texts = zip(*held.pop(role))
        number += 1
        tokens = sum(len(text.split()) + 1 for text in texts)
        row = {"block": number, "role": role, "doc_ids": ids, "sizes": list(map(len, texts)), "text": zstandard.compress(b"".join(texts), 3), "tokens": tokens}
        types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    size: dict[int, int] = {}
    for batch in batches:
        for doc_id, text, role in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "role"))):
            data = (text or "").encode()
            held.setdefault(role, []).append((doc_id, data))
            size[role] = size.get(role, 0) + len(data)
            if size[role] >= BLOCK:
                yield block(role)
                size[role] = 0
    for role in list(held):
        yield block(role)


def _texts(sizes, text: bytes) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])
    data = zstandard.decompress(text) if ends[-1] else b""
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(data))


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, pairs and counts of a block's texts, hashed a few megabytes at a time."""
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [_tokens(part.column("text")) for part in slices(batch, "text")]
    return tuple(np.concatenate(x) for x in zip(*parts))


# Roles: texts to score only, training texts, and training texts that also teach the weights.
ONLY_SCORED, TRAINING, TEACHING = 0, 1, 2


def _corpus_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of a slice of all n-grams, for each block in the order it sent them."""
    keys = [_unpacked(k) for k in rows["keys"]]
    every, at = np.unique(np.concatenate(keys), return_inverse=True)
    own = np.concatenate([_numbers(c) for c in rows["counts"]])
    roles = np.repeat(rows["role"].to_numpy(), list(map(len, keys)))
    trained = np.bincount(at, own * (roles != ONLY_SCORED), len(every)).astype(np.int64)
    taught = np.bincount(at, own * (roles == TEACHING), len(every)).astype(np.int64)
    word = (every & _KIND == _ONE) & (every != _START & ~_KIND)
    ends = np.cumsum(list(map(len, keys)))
    parts = [(trained[at[b - len(k) : b]], taught[at[b - len(k) : b]]) for k, b in zip(keys, ends)]
    return pd.DataFrame(
        {
            "block": rows["block"],
            "slot": rows["slot"],
            "trained": [_small(a, 8) for a, _ in parts],
            "taught": [_small(b, 8) if r == TEACHING else None for (_, b), r in zip(parts, rows["role"])],
            "words": np.where(np.arange(len(rows)) == 0, np.count_nonzero(word & (trained > 0)), 0),
        }
    )


def score_texts(documents: DataFrame, role: Column) -> DataFrame:
    """Score every whole text by a model of the training texts.

    ``documents`` has doc_id and text; ``role`` says for each whether it is
    ONLY_SCORED, TRAINING or TEACHING. Words are split at ASCII white space, A-Z count as
    a-z, and each text ends with one end token; a null or empty text is that
    token alone. Output: doc_id, role, n_tokens, n_known (tokens that occur in
    training texts), train_tokens, base_score (log10 probability by single words
    with half a count added to each) and score (by the mixed model).
    """
    blocks = stored(documents.select("doc_id", "text", F.coalesce(role.cast("int"), F.lit(ONLY_SCORED)).alias("role")).mapInArrow(_blocks, _BLOCKS), "blocks")
    total, taught = blocks.agg(
        F.sum(F.when(F.col("role") != ONLY_SCORED, F.col("tokens"))), F.sum(F.when(F.col("role") == TEACHING, F.col("tokens")))
    ).first()
    total, taught = total or 0, taught or 0
    slots = max(1, blocks.count())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                token, pair, _ = _keys(_texts(row["sizes"], row["text"]))
                starts = np.full(len(row["sizes"]), _START & ~_KIND)
                keys, counts = np.unique(np.concatenate([token, pair, starts]), return_counts=True)
                cuts = [0, *np.searchsorted(keys, _borders(slots)), len(keys)]
                rows = [(int(s), row["block"], row["role"], _packed(keys[a:b]), _small(counts[a:b])) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["slot", "block", "role", "keys", "counts"])

    sent = blocks.select("block", "role", "sizes", "text").mapInArrow(send, "slot int, block long, role int, keys binary, counts binary")
    counted = stored(sent.groupBy("slot").applyInPandas(_corpus_counts, "block long, slot int, trained binary, taught binary, words long"), "counts")
    words = counted.agg(F.sum("words")).first()[0] or 0

    def looked_up(block: pd.DataFrame, counts: pd.DataFrame, column: str):
        """For each token of a block: its count, its pair's and its context's."""
        token, pair, lengths = _keys(_texts(block["sizes"].iloc[0], block["text"].iloc[0]))
        keys = np.unique(np.concatenate([token, pair, [_START & ~_KIND]]))
        found = np.concatenate([_numbers(c, 8) for c in counts.sort_values("slot")[column]])
        single, double = found[np.searchsorted(keys, token)], found[np.searchsorted(keys, pair)]
        context = np.concatenate([[0], single[:-1]])
        context[np.cumsum(lengths) - lengths] = found[np.searchsorted(keys, _START & ~_KIND)]
        return single, double, context, lengths

    def mixed(single, double, context, tokens: int) -> np.ndarray:
        """The three estimates of each token's probability, one in a column."""
        return np.column_stack([double / np.maximum(context, 1), single / max(1, tokens), np.full(len(single), 1 / (words + 1))])

    def levels(context: np.ndarray) -> np.ndarray:
        return np.minimum(np.ceil(np.log2(context + 1)), LEVELS - 1).astype(int)

    def statistics(key: tuple, block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        """How often each (level, pair estimate, word estimate) occurs, without the teaching texts' own counts."""
        rest = [a - b for a, b in zip(looked_up(block, counts, "trained")[:3], looked_up(block, counts, "taught")[:3])]
        with np.errstate(divide="ignore"):
            logs = np.log(mixed(*rest, total - taught)[:, :2]) / STEP
        steps = np.where(np.isfinite(logs), np.round(logs), 1).astype(int)  # 1: the estimate is zero
        rows = pd.DataFrame({"level": levels(rest[2]), "double": steps[:, 0], "single": steps[:, 1]})
        return rows.value_counts().rename("n").reset_index()

    texts = blocks.select("block", "role", "doc_ids", "sizes", "text")
    teaching = texts.filter(F.col("role") == TEACHING).groupBy("block")
    evidence = teaching.cogroup(counted.filter("taught IS NOT NULL").groupBy("block")).applyInPandas(
        statistics, "level int, double int, single int, n long"
    )
    weights = _learn_weights(evidence.groupBy("level", "double", "single").agg(F.sum("n").alias("n")).toPandas(), words)

    def score(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        single, double, context, lengths = looked_up(block, counts, "trained")
        model = np.log10((mixed(single, double, context, total) * weights[levels(context)]).sum(axis=1))
        base = np.log10((single + 0.5) / (total + 0.5 * (words + 1)))
        starts = np.cumsum(lengths) - lengths
        each = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame(
            {
                "doc_id": block["doc_ids"].iloc[0], "role": block["role"].iloc[0], "n_tokens": lengths, "n_known": each((single > 0).astype(np.int64)),
                "train_tokens": total, "base_score": each(base), "score": each(model),
            }
        )

    schema = "doc_id long, role int, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(counted.select("block", "slot", "trained").groupBy("block")).applyInPandas(score, schema)


def _borders(slots: int) -> np.ndarray:
    """Where the second and all later of ``slots`` equal ranges of 64-bit keys begin."""
    return np.array([s * 2**64 // slots for s in range(1, slots)], np.uint64)


def _learn_weights(evidence: pd.DataFrame, words: int, rounds: int = 100) -> np.ndarray:
    """Weights of the pair, word and even estimates for each level of context counts.

    ``evidence`` has one row for each combination of rounded estimates, so
    its size is bounded however large the corpus is. Levels never met share the weights of all.
    """
    def learn(rows: pd.DataFrame) -> np.ndarray:
        estimates = np.where(rows[["double", "single"]] > 0, 0.0, np.exp(rows[["double", "single"]] * STEP))
        estimates = np.column_stack([estimates, np.full(len(rows), 1 / (words + 1))])
        weight = np.full(3, 1 / 3)
        for _ in range(rounds):
            share = estimates * weight
            share *= (rows["n"].to_numpy() / share.sum(axis=1))[:, None]
            weight = (share.sum(axis=0) + 1e-3) / (share.sum() + 3e-3)
        return weight

    weights = np.tile(learn(evidence), (LEVELS, 1))
    for level, rows in evidence.groupby("level"):
        weights[int(level)] = learn(rows)
    # After a context never seen the pair estimate is zero; its weight goes to the others.
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def text_scores_at(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fifth of them is held out from training, another fifth teaches the weights."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    role = F.when(fold == 1, ONLY_SCORED).when(fold == 0, TEACHING).otherwise(TRAINING)
    scored = score_texts(read_table(spark, root, "documents"), role)
    return scored.select(
        "doc_id", (F.col("role") == ONLY_SCORED).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
