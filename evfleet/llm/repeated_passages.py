"""Passages that several documents share, found by content-defined chunking.

A gear hash rolls over the words of each text. Where its value is the lowest
within a few words on either side, a new chunk begins; so the cuts depend on
the words nearby alone, and text inserted elsewhere does not shift them.
Chunks with equal digests are the same text, and runs of them are passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from evfleet.llm.stored import stored
from evfleet.llm.words import mix, slices, text_bytes, word_hashes, word_starts
from evfleet.sources.tables import read_table

#: Words in the gear hash's window, words on either side of a cut without a
#: lower value, and the most words in a chunk.
GEAR, REACH, LONGEST = 4, 3, 64
#: Fewest words of a passage that counts as repeated. A shared passage of 50
#: words loses some at both ends, where chunks reach over its border.
LEAST = 20

_GOLD = np.uint64(0x9E3779B97F4A7C15)


def chunk_words(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and digest of each chunk of texts with ``lengths`` words each."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    after = ends - np.arange(len(words)) - 1
    before = np.repeat(lengths, lengths) - after - 1
    gear = words.copy()
    for k in range(1, GEAR):
        gear[k:] += np.where(before[k:] >= k, words[:-k] << np.uint64(k), np.uint64(0))
    gear = mix(gear)
    cut = np.ones(len(words), bool)
    for k in range(1, REACH + 1):
        cut[k:] &= (gear[k:] < gear[:-k]) | (before[k:] < k)
        cut[:-k] &= (gear[:-k] <= gear[k:]) | (after[:-k] < k)
    cut |= before == 0
    starts = np.flatnonzero(cut)
    size = np.diff(starts, append=len(words))
    parts = -(-size // LONGEST)
    starts = np.repeat(starts, parts) + LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    place = np.arange(len(words)) - np.repeat(starts, np.diff(starts, append=len(words)))
    digest = np.add.reduceat(mix(words + place.astype(np.uint64) * _GOLD), starts) if len(starts) else words
    return starts, mix(digest)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, lengths = word_hashes(part.column("text"))
            starts, digest = chunk_words(words, lengths)
            begins = np.cumsum(lengths) - lengths
            row = np.searchsorted(begins + lengths, starts, "right")
            size = np.diff(starts, append=len(words))
            # A digest covers the next chunk too: common short phrases are no passage.
            paired = row[:-1] == row[1:]
            digest[:-1] = mix(digest[:-1] * _GOLD + np.where(paired, digest[1:], np.uint64(0)))
            size[:-1] += np.where(paired, size[1:], 0)
            first = starts - begins[row]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digest.view(np.int64)),
                    part.column("doc_id").take(pa.array(row)),
                    pa.array(first.astype(np.int32)),
                    pa.array((first + size).astype(np.int32)),
                ],
                names=["digest", "doc_id", "first_word", "next_word"],
            )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Every passage that an earlier document holds already.

    ``documents`` has doc_id and text. One row per passage: doc_id,
    first_word (from 0), n_words, kept_in (the smallest doc_id that holds
    the passage's first chunk; that copy stays). Words are separated by
    ASCII white space and compared without regard to A-Z and a-z. Repeats within one
    document do not count, nor do passages under 20 words. Null and empty
    texts have no passages.
    """
    chunks = documents.select("doc_id", "text").mapInArrow(
        _chunks, "digest long, doc_id long, first_word int, next_word int"
    )
    chunks = stored(chunks, "chunks")
    shared = chunks.groupBy("digest").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("_last"))
    # Written first, so that Spark can split a very common chunk's rows in the join.
    shared = stored(shared.filter("kept_in < _last").drop("_last"), "shared")
    later = chunks.join(shared, "digest").filter("doc_id > kept_in")
    in_order = Window.partitionBy("doc_id").orderBy("first_word")
    reached = F.max("next_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_word") <= reached, 0).otherwise(1)
    runs = later.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(in_order))
    passages = runs.groupBy("doc_id", "_run").agg(
        F.min("first_word").alias("first_word"),
        (F.max("next_word") - F.min("first_word")).alias("n_words"),
        F.min_by("kept_in", "first_word").alias("kept_in"),
    )
    return passages.filter(F.col("n_words") >= LEAST).drop("_run")


@F.arrow_udf(StringType())
def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove spans [first word, next word) from each text, with the white space after them."""
    raw, begins = text_bytes(texts)
    starts, counts = word_starts(raw, begins)
    first = np.cumsum(counts) - counts
    out = []
    for i, row in enumerate(spans.to_pylist()):
        places = np.append(starts[first[i] : first[i] + counts[i]], begins[i + 1])
        kept, at = [], begins[i]
        for start, stop in sorted((s["first_word"], s["next_word"]) for s in row):
            kept.append(raw[at : places[start]])
            at = places[stop]
        out.append(b"".join(x.tobytes() for x in [*kept, raw[at : begins[i + 1]]]).decode())
    return pa.array(out, pa.string())


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out, all columns kept.

    The first document that holds a passage keeps it. A document with
    nothing left but white space goes; documents without repeats, null and
    empty ones included, stay exactly as they are. ``n_chars``, if there is
    such a column, is counted anew where text was cut.
    """
    own = "_spans"
    while own in map(str.lower, documents.columns):
        own = f"_{own}"
    span = F.struct("first_word", (F.col("first_word") + F.col("n_words")).alias("next_word"))
    spans = repeated_passages(documents).groupBy("doc_id").agg(F.collect_list(span).alias(own))
    joined = documents.join(spans, "doc_id", "left").select(*documents.columns, own)
    whole = joined.filter(F.col(own).isNull()).drop(own)
    cut = joined.filter(F.col(own).isNotNull()).withColumn("text", cut_words("text", own)).drop(own)
    if "n_chars" in documents.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return whole.unionByName(cut.filter(F.trim("text") != ""))


def repeated_passages_at(spark: SparkSession, root: str) -> DataFrame:
    return repeated_passages(read_table(spark, root, "documents"))
