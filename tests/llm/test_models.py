"""Learnt operators: exact probabilities, held-out accuracy, and tables without anything to learn."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sample_text import word_text
from lodgeflow.llm import byte_model, mixing, quality_rules, toxicity

ORDER = 5


def partial_matching(train: list[str]):
    """A plain trie of contexts that predicts a byte with exclusion and half counts for escapes."""
    tries = [{} for _ in range(ORDER + 1)]
    for text in train:
        data = line(text)
        for k in range(ORDER, len(data)):
            for j in range(ORDER + 1):
                tries[j].setdefault(data[k - j : k], Counter())[data[k]] += 1

    def log_chance(context: bytes, byte: int) -> float:
        out, total = set(), 0.0
        for j in range(ORDER, -1, -1):
            live = {b: n for b, n in tries[j].get(context[ORDER - j :], {}).items() if b not in out}
            if live and byte in live:
                return total + math.log10((live[byte] - 0.5) / sum(live.values()))
            if live:
                total += math.log10(len(live) / 2 / sum(live.values()))
                out |= set(live)
        return total - math.log10(256 - len(out))

    return log_chance


def line(text: str) -> bytes:
    return b"\n" * ORDER + b" ".join(text.encode().lower().split()) + b"\n"


def test_byte_model_matches_a_plain_trie(make_docs):
    rng = random.Random(4)
    texts = {i: word_text(rng, rng.randint(1, 60)) for i in range(30)} | {30: None, 31: "", 32: "Été 漢字", 33: " A\nb "}
    found = {r.doc_id: r for r in byte_model.score_texts(make_docs(texts), F.col("doc_id") % 3 != 0).collect()}
    train = [t or "" for i, t in texts.items() if i % 3]
    chance = partial_matching(train)
    counts = Counter(w for t in train for w in [*t.encode().lower().split(), b""])
    total, kinds = sum(counts.values()), len(counts)
    assert abs(sum(10 ** chance(b"\n\n\nba", b) for b in range(256)) - 1) < 1e-9
    for i, text in texts.items():
        data, words = line(text or ""), [*(text or "").encode().lower().split(), b""]
        score = sum(chance(data[k - ORDER : k], data[k]) for k in range(ORDER, len(data)))
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(row.score, score, rel_tol=1e-9) and math.isclose(row.base_score, base, rel_tol=1e-9)


def test_byte_model_without_training_or_rows(make_docs):
    row = byte_model.score_texts(make_docs({1: "ab"}), F.lit(False)).first()
    assert math.isclose(row.score, -3 * math.log10(256))
    assert byte_model.score_texts(make_docs({}), F.lit(True)).count() == 0


def labelled_rows(spark, good, bad):
    return spark.createDataFrame([(i, 1, 0) for i in good] + [(i, 0, 1) for i in bad], "doc_id long, quality int, toxic int")


def test_quality_on_held_out_texts(spark, make_docs):
    rng = random.Random(5)
    texts = {i: word_text(rng, 40) + "." for i in range(300)}
    for i in range(0, 300, 3):  # made-up junk: marks after every word, or words in a row
        texts[i] = " ".join(w + "###" if i % 2 else f"{w} {w} {w}" for w in texts[i].split())
    labels = labelled_rows(spark, [i for i in texts if i % 3], [i for i in texts if i % 3 == 0])
    docs = make_docs(texts | {900: None, 901: ""})
    scores = {r.doc_id: r for r in quality_rules.score_quality(docs, labels, F.col("doc_id") < 200).collect()}
    held = [scores[i].predicted == (i % 3 > 0) for i in range(200, 300)]
    assert len(scores) == 302 and sum(held) >= 97
    assert all(0 <= r.score <= 1 for r in scores.values())


def test_tree_rules():
    printed = "Tree 0 (weight 1.0):\n  If (feature 2 <= 0.5)\n   If (feature 1 > 3.0)\n    Predict: 1.0\n  Else (feature 2 > 0.5)\n   Predict: 0.0"
    assert quality_rules.tree_rules(printed) == {((2, "<=", 0.5),), ((1, ">", 3.0), (2, "<=", 0.5)), ((2, ">", 0.5),)}


def test_toxicity_on_held_out_texts(spark, make_docs):
    rng = random.Random(6)
    insults = ["grumblefoot", "snotwig", "dungwit"]  # made up for the test
    texts = {i: word_text(rng, 60) for i in range(600)}
    for i in range(0, 600, 3):
        words = texts[i].split()
        words.insert(rng.randrange(60), rng.choice(insults))
        texts[i] = " ".join(words)
    plain = word_text(rng, 30)
    texts |= {1000: plain + " s-n-o-t-w-i-g", 1001: plain + " s n o t w i g", 1002: plain + " snoxtwig", 1003: None, 1004: plain}
    labels = labelled_rows(spark, [i for i in range(600) if i % 3], range(0, 600, 3))
    scores = {r.doc_id: r for r in toxicity.score_toxicity(make_docs(texts), labels, F.col("doc_id") < 450).collect()}
    held = [scores[i].predicted == (i % 3 == 0) for i in range(450, 600)]
    assert sum(held) >= 145
    assert scores[1000].predicted and scores[1001].predicted
    assert scores[1002].score > scores[1004].score
    assert not scores[1003].predicted and not scores[1004].predicted


def test_rare_toxic_words_are_learnt():
    rng = random.Random(12)
    texts, toxic = [word_text(rng, 60) for _ in range(500)], np.arange(500) % 10 == 0
    for i in np.flatnonzero(toxic):  # made-up insults, each in a few texts only
        texts[i] += " grumblef" + rng.choice(["oot", "ist", "ace", "ump", "ang", "elt"])
    table, slope, offset = toxicity.fit(texts[:300], toxic[:300].astype(float))
    values, _ = toxicity.worst_words(texts[300:], table)
    assert ((slope * values + offset > 0) == toxic[300:]).mean() > 0.97


def test_classifiers_without_labels(spark, make_docs):
    docs, labels = make_docs({1: "a b", 2: None}), labelled_rows(spark, [], [])
    assert {r.score for r in quality_rules.score_quality(docs, labels, F.lit(True)).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()} == {0.0}
    assert toxicity.score_toxicity(make_docs({}), labels, F.lit(True)).count() == 0


def test_mix_reaches_its_targets(spark, make_docs):
    rng = random.Random(7)
    texts = {i: " ".join(rng.choices(["the", "of", "and", "cat"] if i % 4 else ["der", "und", "ein", "hund"], k=50)) for i in range(200)}
    labelled = make_docs(texts).select("text", F.when(F.col("doc_id") % 4 > 0, "en").otherwise("de").alias("domain"))
    for least in (0.0, 1.0):
        rows = mixing.mix_rates(make_docs(texts | {900: None}), labelled, {"en": 1, "de": 1}, least).collect()
        read = {d: sum(r.tokens * r.shares[d] * r.rate for r in rows) for d in ("en", "de")}
        assert abs(read["en"] / sum(read.values()) - 0.5) < 0.01
        assert len(rows) == 201 and min(r.rate for r in rows) >= least
    assert mixing.mix_rates(make_docs({}), labelled, {"en": 1, "de": 1}).count() == 0


def test_a_rare_domain_reaches_its_target(spark, make_docs):
    texts = {i: "der und ein hund " * 10 if i % 25 == 0 else "the of and cat " * 10 for i in range(200)}
    labelled = make_docs(texts).select("text", F.when(F.col("doc_id") % 25 > 0, "en").otherwise("de").alias("domain"))
    rows = mixing.mix_rates(make_docs(texts), labelled, {"en": 1, "de": 1}, least=1.0).collect()
    read = {d: sum(r.tokens * r.shares[d] * r.rate for r in rows) for d in ("en", "de")}
    assert abs(read["de"] / sum(read.values()) - 0.5) < 0.01


def test_documents_repeat_by_rate(spark, make_docs):
    rates = spark.createDataFrame([(1, 2.0), (2, 0.0)], "doc_id long, rate double")
    docs = make_docs({1: "a", 2: "b", 3: "c"})
    assert sorted(r.doc_id for r in mixing.repeat_documents(docs, rates).collect()) == [1, 1, 3]


def test_gaps_of_the_machine_are_finite():
    table = np.zeros(toxicity.LETTERS**3, np.float32)
    values, which = toxicity.worst_words(["", "12 !!", "word"], table)
    assert np.isfinite(values).all() and which.tolist()[0] == -1
