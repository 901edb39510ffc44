"""Quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is trained on well-rated texts and one on badly
rated ones. A text that the first compresses better resembles the good
texts; the difference of the two compressed sizes, per byte of text, is
turned into a probability by a logistic curve fitted on other labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.sources.tables import read_table

#: Texts are compressed in pieces of so many bytes: a longer piece would
#: learn from itself and drown what the dictionary says.
PIECE = 512
#: Size of each dictionary, in bytes.
DICTIONARY = 256 << 10
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    trained = zstandard.ZstdCompressionDict(dictionary)
    trained.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=trained, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _difference(model: QualityModel):
    """Column function: bytes that the good dictionary saves over the bad one, per byte of text."""

    @F.arrow_udf("double")
    def difference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad = _compressor(model.good), _compressor(model.bad)
        for texts in batches:
            out = []
            for text in texts:
                pieces = _pieces(text.as_py())
                saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces)
                out.append(saved / max(1, sum(map(len, pieces))))
            yield pa.array(out, pa.float64())

    return difference


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(pieces)[:DICTIONARY]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak pull towards zero slope."""
    scale = float(np.abs(x).mean()) or 1.0
    a = np.column_stack([x / scale, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        pull = np.array([1e-2, 1e-6])
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag(pull), a.T @ (y - p) - pull * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample: int = 8000, pieces: int = 16) -> QualityModel:
    """Learn from at most ``sample`` labelled documents of each class.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality (1 good,
    0 bad; others are ignored). The sample is the rows with the smallest
    hashes of their id, so that it is the same at every run; half of it trains the
    dictionaries, with up to ``pieces`` pieces spread over each whole text,
    and half fits the curve. If a class has no rows, every text gets the
    share of good labels (0.5 without labels) as its score.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = None
    for quality in (0, 1):
        rows = labels.filter(F.col("quality") == quality).select("doc_id", "quality", order.alias("rank"))
        rows = rows.orderBy("rank", "doc_id").limit(sample)
        chosen = rows if chosen is None else chosen.unionByName(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.withColumn("trains", F.col("rank") % 2 == 0).checkpoint()

    @F.arrow_udf("array<binary>")
    def spread(column: pa.Array) -> pa.Array:
        every = (_pieces(text.as_py()) for text in column)
        return pa.array([p[:: math.ceil(len(p) / pieces) or 1] for p in every], pa.list_(pa.binary()))

    training = texts.filter("trains").orderBy("rank", "doc_id").select("quality", spread("text").alias("pieces"))
    found: dict[int, list[bytes]] = {0: [], 1: []}
    for row in training.collect():
        found[row.quality] += map(bytes, row.pieces)
    if not (found[0] and found[1]):
        share = texts.agg(F.avg("quality")).first()[0]
        share = min(max(0.5 if share is None else share, 1e-6), 1 - 1e-6)
        return QualityModel(b"", b"", 0.0, math.log(share / (1 - share)))
    model = QualityModel(_dictionary(found[1]), _dictionary(found[0]), 0.0, 0.0)
    rest = texts.filter("NOT trains").select("quality", _difference(model)("text").alias("x")).collect()
    if not rest:
        return QualityModel(model.good, model.bad, 1.0, 0.0)
    slope, intercept = _logistic(np.array([r.x for r in rest]), np.array([float(r.quality) for r in rest]))
    return QualityModel(model.good, model.bad, slope, intercept)


def quality_score(model: QualityModel) -> F.Column:
    """The probability that a row's ``text`` is good."""
    difference = _difference(model)("text") if model.good else F.lit(0.0)
    return 1 / (1 + F.exp(-(F.lit(model.slope) * difference + F.lit(model.intercept))))


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``: the probability, from 0 to 1, that a document is good.

    The whole text counts. A null or empty text has no size difference and
    gets the curve's value at zero. All other columns stay as they are; a
    column named score is replaced.
    """
    return documents.withColumn("score", quality_score(model))


def _learns() -> F.Column:
    """Whether a document's label may be learnt from; the other third is held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 != 1


def quality_scores_at(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; labels of a third of the documents are never learnt from."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality_model(documents, labels.filter(_learns()))
    return with_quality(documents.select("doc_id", "text"), model).select(
        "doc_id",
        (~_learns()).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with their own columns."""
    model = fit_quality_model(documents, labels.filter(_learns()))
    return documents.filter(quality_score(model) >= 0.5)
