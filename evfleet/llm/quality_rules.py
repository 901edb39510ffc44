"""Quality rules that vote on each text instead of each having a veto.

Rules over simple counts (word length, symbols, repeated passages and so on)
say good, say bad, or abstain where a count is in between. No labels are
needed: expectation-maximisation over the patterns of votes estimates how often
each rule calls good and bad texts bad, and from that the probability that
a text with given votes is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from evfleet.llm.stored import stored
from evfleet.llm.words import mix, text_bytes, word_starts
from evfleet.sources.tables import read_table

#: What is counted in each text. Words are runs of characters other than
#: ASCII white space, lines end at line feeds, and lines without a word do not count.
COUNTS = (
    "n_words",  # words
    "word_chars",  # characters in words
    "n_symbols",  # characters of #*$%&|<>
    "n_dup_lines",  # lines equal to an earlier one
    "n_repeat_words",  # words in runs of eight words that occur twice or more
    "n_lines",  # lines
    "n_ended_lines",  # lines whose last word ends in . ! ? or a closing quote
    "n_letter_words",  # words with a letter
    "n_letters",  # letters; characters beyond ASCII count as letters
    "n_capitals",  # letters from A to Z
    "n_shouts",  # exclamation marks
    "n_top_word",  # occurrences of the most frequent word
)
#: Words in a run that counts as repeated.
RUN = 8
#: One rule a line: a ratio of two counts, the range in which it votes good,
#: and the range outside which it votes bad. In between it abstains, as it does without words.
RULES = {
    "word_length": ("word_chars", "n_words", (3.5, 8.0), (3.0, 10.0)),
    "symbols": ("n_symbols", "n_words", (0.0, 0.02), (0.0, 0.1)),
    "repeated_lines": ("n_dup_lines", "n_lines", (0.0, 0.1), (0.0, 0.3)),
    "repeated_words": ("n_repeat_words", "n_words", (0.0, 0.05), (0.0, 0.2)),
    "ended_lines": ("n_ended_lines", "n_lines", (0.5, 1.0), (0.12, 1.0)),
    "letters": ("n_letter_words", "n_words", (0.9, 1.0), (0.8, 1.0)),
    "letter_share": ("n_letters", "word_chars", (0.85, 1.0), (0.7, 1.0)),
    "capitals": ("n_capitals", "n_letters", (0.0, 0.15), (0.0, 0.4)),
    "shouts": ("n_shouts", "n_words", (0.0, 0.05), (0.0, 0.2)),
    "top_word": ("n_top_word", "n_words", (0.0, 0.15), (0.0, 0.3)),
}


def _bytes(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_SPACE, _SYMBOL, _ENDING = _bytes(" \t\n\v\f\r"), _bytes("#*$%&|<>"), _bytes(".!?\"')")
_CAPITAL = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _CAPITAL | _bytes("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0xC0)
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_random = np.random.default_rng(8)
_VALUES = _random.integers(1, 2**64, 256, np.uint64)
_PLACES = _random.integers(0, 2**64, 1 << 12, np.uint64) | np.uint64(1)
_TURN = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = 1 << 20


def _hashes(raw: np.ndarray, starts: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the counted bytes of each segment; segments begin at ``starts``."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):  # whole segments at a time bound the memory of the wide arrays
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _WINDOW)))
        low, high = starts[at], starts[to] if to < len(starts) else len(raw)
        own = starts[at:to] - low
        place = np.arange(high - low) - np.repeat(own, np.diff(own, append=high - low))
        weight = _PLACES[place & 0xFFF] + (place >> 12).astype(np.uint64) * (_TURN << np.uint64(1))
        part = raw[low:high]
        out[at:to] = np.add.reduceat(np.where(counted[part], _VALUES[part] * weight, np.uint64(0)), own)
        at = to
    return mix(out)


def _earlier(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurred before, and how often it occurs in all."""
    order = np.argsort(keys, kind="stable")
    first = np.ones(len(keys), bool)
    first[1:] = keys[order][1:] != keys[order][:-1]
    run = np.cumsum(first) - 1
    before, times = np.empty(len(keys), bool), np.empty(len(keys), np.int64)
    before[order], times[order] = ~first, np.bincount(run, minlength=1)[run] if len(keys) else 0
    return before, times


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """All of ``COUNTS`` for every text; a null text has no words."""
    raw, begins = text_bytes(texts)
    n = len(begins) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[begins])

    starts, n_words = word_starts(raw, begins)
    owner = np.repeat(np.arange(n), n_words)
    salt = mix(owner.astype(np.uint64) + _TURN)
    words = _hashes(raw, starts, ~_SPACE)
    _, times = _earlier(words ^ salt)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, owner, times)

    # runs of eight words that lie within one text, and the words that repeated runs cover
    covered = np.zeros(len(words) + 1, np.int64)
    last = len(words) - RUN + 1
    if last > 0:
        runs = np.zeros(last, np.uint64)
        for k in range(RUN):
            runs += words[k : k + last] * _PLACES[k]
        whole = np.flatnonzero(owner[:last] == owner[RUN - 1 :])
        _, times = _earlier(mix(runs[whole]) ^ salt[whole])
        again = whole[times > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + RUN, -1)
    repeated = np.bincount(owner, np.cumsum(covered)[:-1] > 0, n).astype(np.int64)

    # lines begin with a text or after a line feed
    inside = ~_SPACE[raw]
    lines = np.union1d(begins[:-1][begins[:-1] < len(raw)], np.flatnonzero(raw[:-1] == 10) + 1).astype(np.int64)
    line_owner = np.searchsorted(begins, lines, "right") - 1
    ends = np.maximum.reduceat(np.where(inside, np.arange(len(raw)), -1), lines) if len(lines) else lines
    used = ends >= 0
    feed = _bytes("\n")
    before, _ = _earlier((_hashes(raw, lines, ~feed) ^ mix(line_owner.astype(np.uint64) + _TURN))[used])

    def per_line(flags: np.ndarray) -> np.ndarray:
        return np.bincount(line_owner[used], flags, n).astype(np.int64)

    lettered = np.add.reduceat(_LETTER[raw], starts, dtype=np.int64) > 0 if len(starts) else starts
    return {
        "n_words": n_words,
        "word_chars": per_text(inside & _CHARACTER[raw]),
        "n_symbols": per_text(_SYMBOL[raw]),
        "n_dup_lines": per_line(before),
        "n_repeat_words": repeated,
        "n_lines": per_line(np.ones(used.sum())),
        "n_ended_lines": per_line(_ENDING[raw[ends[used]]]),
        "n_letter_words": np.bincount(owner, lettered, n).astype(np.int64),
        "n_letters": per_text(_LETTER[raw]),
        "n_capitals": per_text(_CAPITAL[raw]),
        "n_shouts": per_text(raw == ord("!")),
        "n_top_word": top,
    }


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column function: a struct of all ``COUNTS`` of a whole text."""
    for texts in batches:
        _, begins = text_bytes(texts)
        parts, at = [], 0
        while at < len(texts) or not parts:  # about 4 MB of text at a time, one text at least
            to = max(at + 1, int(np.searchsorted(begins, begins[at] + (4 << 20), "right")) - 1)
            parts.append(count_texts(texts.slice(at, to - at)))
            at = to
        columns = [pa.array(np.concatenate([p[name] for p in parts]), pa.int64()) for name in COUNTS]
        yield pa.StructArray.from_arrays(columns, list(COUNTS))


def _vote(counts: Column, rule: str) -> Column:
    """1 for good, -1 for bad, 0 to abstain."""
    top, bottom, good, allowed = RULES[rule]
    ratio = counts[top] / F.nullif(counts[bottom], F.lit(0))
    vote = F.when(ratio.between(*good), 1).when(~ratio.between(*allowed), -1).otherwise(0)
    return vote.cast("tinyint")


@dataclass(frozen=True)
class RuleModel:
    """Log odds of good before any vote, and what each rule's good or bad vote adds."""

    prior: float
    good: dict[str, float]
    bad: dict[str, float]


def fit_rules(counts: DataFrame, column: str = "counts", rounds: int = 500) -> RuleModel:
    """Estimate from all texts, without labels, how far each rule can be trusted.

    ``column`` holds the result of :func:`text_counts`. Only the numbers of
    texts by pattern of votes leave Spark: at most 3 to the power of the
    number of rules (59,049), whatever the number of texts. The search starts from
    rules that call half of the bad texts and a twentieth of the good ones
    bad. Without texts that start is the result.
    """
    votes = [_vote(F.col(column), rule).alias(rule) for rule in RULES]
    patterns = counts.select(*votes).groupBy(*RULES).count().collect()
    vote = np.array([row[:-1] for row in patterns], float).reshape(len(patterns), len(RULES))
    weight = np.array([row[-1] for row in patterns], float)
    says_bad, says_good = vote < 0, vote > 0
    # share of bad votes among the votes on good and on bad texts, kept in place by ten imagined votes
    start = np.array([[0.05], [0.5]])
    share, good = np.repeat(start, len(RULES), axis=1), 0.9
    for _ in range(rounds):
        odds = np.log(good / (1 - good))
        odds += says_bad @ np.log(share[0] / share[1]) + says_good @ np.log((1 - share[0]) / (1 - share[1]))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        mass = np.stack([posterior, 1 - posterior]) * weight
        new = (mass @ says_bad + 10 * start) / (mass @ (says_bad | says_good) + 10)
        moved = np.abs(new - share).max()
        share, good = new, (mass[0].sum() + 9) / (weight.sum() + 10)
        if moved < 1e-9:
            break
    return RuleModel(
        float(np.log(good / (1 - good))),
        dict(zip(RULES, np.log((1 - share[0]) / (1 - share[1])).tolist())),
        dict(zip(RULES, np.log(share[0] / share[1]).tolist())),
    )


def good_probability(model: RuleModel, column: str = "counts") -> Column:
    """Probability that a text with these counts is good."""

    def added(rule: str) -> Column:
        vote = _vote(F.col(column), rule)
        return F.when(vote > 0, model.good[rule]).when(vote < 0, model.bad[rule]).otherwise(0.0)

    return 1 / (1 + F.exp(-reduce(Column.__add__, map(added, RULES), F.lit(model.prior))))


def rule_verdicts(documents: DataFrame) -> DataFrame:
    """Judge every document: doc_id, its ``COUNTS``, ``base_failed``, ``good`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words and those with over
    30 % of their words in repeated runs; they are never kept. Others are
    kept when ``good``, the probability from the votes, is at least 0.5.
    Null and empty texts have no words and fail. Each text is read once and
    whole; columns other than doc_id and text are not used.
    """
    counts = stored(documents.select("doc_id", text_counts("text").alias("counts")), "text-counts")
    model = fit_rules(counts)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counts.select("doc_id", "counts.*", good_probability(model).alias("good"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("good") >= 0.5))


def rule_verdicts_at(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the documents table."""
    return rule_verdicts(read_table(spark, root, "documents"))
