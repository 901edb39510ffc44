"""Text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evfleet.llm import language_model, near_duplicates, packing, pieces, quality, repeated_passages
from evfleet.llm.language_model import ONLY_SCORED, TEACHING, TRAINING, score_texts

_random = random.Random(7)
_words = ["".join(_random.choices("abcdeghilmnorst", k=_random.randint(2, 8))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, lang string, n_chars long, score double, label string"


def prose(n: int) -> str:
    return " ".join(_random.choices(_words, k=n))


def documents(spark, texts):
    rows = [(i, t, None, len(t or ""), 0.5, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "one", "one", "x" * 50_000, "é ü ｆ ␀ 😀", "the " * 3000]


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def edits(text, share):
    return " ".join(w if _random.random() > share else _random.choice(_words) for w in text.split())


def groups_by_all_pairs(texts):
    bags, parent = list(map(bag, texts)), list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and (a & b).total() / (a | b).total() >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {i: root(i) for i in range(len(texts))}


def test_near_duplicates_match_all_pairs(spark):
    base = prose(120)
    texts = [*ODD, base, base, *(edits(base, 0.015) for _ in range(40)), *(prose(60) for _ in range(30))]
    got = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in got} == groups_by_all_pairs(texts)
    assert len(got) == len(texts)


def test_crowds_with_links_beside_the_largest_group(spark, monkeypatch):
    """Many texts share most of their words; some are alike only among themselves."""
    base = prose(150)
    branches = [edits(base, 0.03) for _ in range(12)]
    texts = [*(edits(base, _random.choice([0.01, 0.03, 0.05])) for _ in range(150)), *(edits(_random.choice(branches), 0.008) for _ in range(60))]
    want = groups_by_all_pairs(texts)
    assert sum(n > 1 for n in Counter(want.values()).values()) > 3
    for chunk in (1024, 16):  # one chunk, then many
        monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
        got = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
        assert {r.doc_id: r.group_id for r in got} == want


def test_repeated_passages_are_cut_from_later_documents(spark):
    passage = prose(60)
    texts = [*ODD, prose(80) + " " + passage + " " + prose(50), prose(33) + " " + passage + " " + prose(70), prose(200)]
    docs = documents(spark, texts)
    first, second = len(ODD), len(ODD) + 1
    found = repeated_passages.repeated_passages(docs).collect()
    assert [(r.doc_id, r.kept_in) for r in found] == [(second, first)]
    assert " ".join(texts[second].split()[found[0].first_word :][: found[0].n_words]) in passage
    kept = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    assert all(kept[i].text == text for i, text in enumerate(texts) if i != second)
    assert kept[second].n_chars == len(kept[second].text) < len(texts[second]) - 200


def test_packing_is_gapless_and_tight(spark):
    path = packing.default_tokenizer()
    texts = [*ODD, *(prose(_random.randint(1, 900)) for _ in range(60)), prose(5000)]
    plain = packing.WordEncoder(path).tokenizer
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    cut = packing.token_pieces(documents(spark, texts), path)
    for row in cut.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == want[row.doc_id][row.start : row.start + row.length]
    rows = packing.pack(cut.drop("ids")).collect()
    assert sum(r.length for r in rows) == sum(map(len, want.values()))
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in bins.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
    assert len(bins) <= -(-sum(map(len, want.values())) // packing.SEQUENCE) + 2


def test_packed_sequences_hold_all_token_ids(spark):
    path = packing.default_tokenizer()
    texts = [*ODD, *(prose(300) for _ in range(20)), prose(5000)]
    plain = packing.WordEncoder(path).tokenizer
    found: dict[int, list] = {}
    for row in packing.packed_documents(documents(spark, texts), path).orderBy("doc_id", "piece").collect():
        found.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_quality_tells_unseen_texts_apart(spark):
    noisy = lambda n: " ".join(w + "$$$ ###" for w in prose(n).split())
    texts = [*(prose(80) for _ in range(60)), *(noisy(80) for _ in range(60)), *ODD]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3], "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality.with_quality(docs, quality.fit_quality_model(docs, labels)).collect()}
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 for r in scored.values())
    right = [(scored[i].score >= 0.5) == (i < 60) for i in range(0, 120, 3)]
    assert sum(right) >= 0.9 * len(right)
    constant = quality.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality.with_quality(docs, constant).collect()} == {0.5}


def test_language_model_counts_every_token(spark):
    texts = [*ODD, *(prose(100) for _ in range(40))]
    role = F.when(F.col("doc_id") % 5 == 1, ONLY_SCORED).when(F.col("doc_id") % 5 == 0, TEACHING).otherwise(TRAINING)
    got = {r.doc_id: r for r in score_texts(documents(spark, texts), role).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    seen = Counter(t for i, own in tokens.items() if i % 5 != 1 for t in own)
    for i, own in tokens.items():
        base = sum(np.log10((seen[t] + 0.5) / (seen.total() + 0.5 * (len(seen) + 1))) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(seen[t] > 0 for t in own), seen.total())
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_corpus_counts_beyond_32_bits():
    keys, counts = language_model._packed(np.array([8, 10], np.uint64)), language_model._small(np.array([3_000_000_000, 1]))
    rows = pd.DataFrame({"slot": 0, "block": range(3), "role": TEACHING, "keys": [keys] * 3, "counts": [counts] * 3})
    got = language_model._corpus_counts(rows)
    for data in [*got["trained"], *got["taught"]]:
        assert language_model._numbers(data, 8).tolist() == [9_000_000_000, 3]


def test_pieces_give_the_text_back_and_score_best(spark):
    model = pieces.PieceModel(pieces.default_model())
    scores = {piece: model.scores[i] for piece, i in model.automaton.items()}
    for word in _words[:300]:
        text = pieces.SPACE + word
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[s] + scores.get(text[s:end], model.worst * (end - s)) for s in range(end)))
        ids = np.frombuffer(model.encode([word])[0], "<i4")
        assert sum(scores[model.surfaces[int(i)].as_py().decode().replace(" ", pieces.SPACE)] for i in ids) == best[-1]
    # words of common characters advance side by side; the others, and long ones, go one by one
    mixed = ["".join(_random.choices("abe é\n.,ß中▁\x00😀", k=_random.randint(1, 80))) for _ in range(2000)]
    stretches = sorted({stretch for text in mixed for stretch in model.stretches.findall(text)})
    common = [stretch for stretch in stretches if not model.common.other.search(stretch)]
    assert 100 < len(common) < len(stretches)
    assert model._segment_many(common) == list(map(model._segment, common))
    path = pieces.default_model()
    ids = documents(spark, ODD).select("text", pieces.encode_pieces(path)("text").alias("ids"))
    for row in ids.withColumn("back", pieces.decode_pieces(path)("ids")).collect():
        assert row.back == (row.text or "")


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert packing.packed_documents(none, packing.default_tokenizer()).count() == 0
    assert score_texts(none, F.lit(TRAINING)).count() == 0
    assert os.path.exists(pieces.default_model())


def test_words_get_the_ids_of_the_whole_tokenizer():
    """Names of special tokens, contractions, capitals and characters that normalisation changes, all made up."""
    encoder = packing.WordEncoder(packing.default_tokenizer())
    alphabet = "aAbZ éÉß.,'s!#1٣\t\n\xa0́<|>_-Σσİı'tllreK½ 한😀\x00\x85"
    texts = ["A<|endoftext|>b <|startoftext|> X", "don't I'LL", "naïve. É.", "", None, " \n "]
    texts += ["".join(_random.choices(alphabet, k=_random.randint(1, 60))) for _ in range(5000)]
    ids, begins = encoder(pa.array(["Ünüsed é", *texts, None]).slice(1, len(texts)))
    want = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [e.ids for e in want]
