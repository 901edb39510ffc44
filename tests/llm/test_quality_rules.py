"""Voting quality rules on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from evfleet.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, good double, counts string, kept string"
_random = random.Random(11)
_words = ["".join(_random.choices("abcdeghilmnorst", k=_random.randint(2, 8))) for _ in range(2000)]


def prose(n):
    return ". ".join(" ".join(_random.choices(_words, k=9)) for _ in range(n // 9 + 1)) + "."


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered, seen, repeated = Counter(runs), set(), set(), 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered.update(range(i, i + 8))
    for line in filter(WORD.search, text.split("\n")):
        repeated += line in seen
        seen.add(line)
    top = max(Counter(words).values(), default=0)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, repeated, len(covered), top


def judged(spark, texts):
    rows = [(i, t, 0.5, "own", None) for i, t in enumerate(texts)]
    found = quality_rules.rule_verdicts(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(len(texts)))
    return found


def test_counts_match_plain_python(spark):
    passage = "one two three four five six seven eight"
    texts = [
        None, "", " \n\t", "one", "one", "\n\na\na\n a\na", f"{passage}\n{passage} {passage}", "é ü ｆ 😀 ## |",
        "the " * 3000, "x" * 50_000, f"{passage} nine {passage[4:]} nine", f"{passage}", "a\vb\fc\rd", "A a A a " * 9,
        f"{prose(4000)} {passage}\n{prose(50)} {passage}", *("\n".join(_random.choices(["a b", "a", " ", "c! d?"], k=9)) for _ in range(60)),
        *(" ".join(_random.choices("ab", k=40)) for _ in range(60)),
    ]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_top_word"]
    for text, row in zip(texts, judged(spark, texts)):
        want = counted(text)
        assert tuple(row[name] for name in names) == want
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.base_failed and row.kept)


def test_votes_separate_damaged_texts(spark):
    good = [prose(_random.randint(30, 300)) for _ in range(400)]
    symbols = [re.sub(r"(\w+)", r"\1%%%", prose(80)) for _ in range(20)]
    shouts = [prose(80).upper().replace(" ", "!! ") for _ in range(20)]
    table = [re.sub(" ", " | ", prose(80)) for _ in range(20)]
    rows = judged(spark, [*good, *symbols, *shouts, *table])
    assert sum(r.kept for r in rows[:400]) >= 396
    assert sum(r.kept for r in rows[400:]) <= 3


def test_nothing_to_learn_from(spark):
    assert judged(spark, []) == []
    assert [r.kept for r in judged(spark, [None, "", prose(60)])] == [False, False, True]
