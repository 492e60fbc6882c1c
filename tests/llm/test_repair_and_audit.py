"""Conversation repair, benchmark passages and source comparison against plain versions. All texts are made up."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm.divergence import compare_sources
from lodgeflow.llm.leaks import find_leaks, phrase_words
from lodgeflow.llm.turn_repair import cheapest_edits, conversation_digests, plan_repairs, repaired_turns
from sample_text import word_text


def plain_repair(initials: str, faults: bytes) -> tuple[int, str]:
    """The first path by cost, then letters, over all edits."""
    after = {"": {"s", "u"}, "s": {"u"}, "u": {"a"}, "a": {"u"}}
    done, heap = set(), [(0, "", 0, "")]
    while True:
        cost, letters, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(initials) and last in ("", "a"):
            return cost, letters
        for role in after[last] - {"s"}:
            heapq.heappush(heap, (cost + 5, letters + "I", at, role))
        if at < len(initials):
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, last))
            if faults[at] < 2:
                stay = cost + 5 * faults[at]
                if initials[at] in after[last]:
                    heapq.heappush(heap, (stay, letters + "K", at + 1, initials[at]))
                for role in after[last] - {"s"}:
                    heapq.heappush(heap, (stay + 1, letters + "R", at + 1, role))


def test_edits_are_cheapest_and_first_in_order():
    rng = random.Random(3)
    for _ in range(3000):
        size = rng.randint(0, 9)
        initials = "".join(rng.choices("suaua x", k=size))
        faults = bytes(rng.choices((0, 1, 2), (4, 1, 1), k=size))
        assert cheapest_edits(initials, faults) == plain_repair(initials, faults)


TURNS = "conv_id long, turn long, role string, text string, edits string, place long"


def test_repaired_conversations_alternate(spark):
    rng = random.Random(4)
    rows = []
    for conv_id in range(60):
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", None, ""])
            text = rng.choice(["Fine.", "cut off", "", " \t", None, f"Turn {turn}!", "Éa?\n"])
            rows.append((conv_id, None if rng.random() < 0.1 else turn, role, text, "clash", 7))
    rows += [(100, turn, "user" if turn % 2 else "assistant", f"Line {turn}.", None, None) for turn in range(5000)]
    rows.append((None, 1, "user", "No conversation.", None, None))
    turns = spark.createDataFrame(rows, TURNS)
    plans = plan_repairs(turns)
    repaired = repaired_turns(turns, plans)
    found = defaultdict(list)
    for row in repaired.collect():
        assert row["place"] == len(found[row["conv_id"]])
        found[row["conv_id"]].append((row["role"], row["text"]))
    plan_of = {row["conv_id"]: row for row in plans.collect()}
    assert set(plan_of) == {*range(60), 100}
    for conv_id, plan in plan_of.items():
        roles = "".join(role[0] for role, _ in found[conv_id])
        assert re.fullmatch("(s?(ua)+)?", roles)
        assert len(roles) == len(plan["edits"].replace("D", ""))
        assert plan["edits"].count("I") == sum(text == "" for _, text in found[conv_id])
    assert plan_of[100]["cost"] == 4 and len(found[100]) == 4998
    digests = {row["conv_id"] for row in conversation_digests(repaired).collect()}
    assert digests == {conv_id for conv_id, turns in found.items() if turns}
    assert plan_repairs(turns.where("false")).count() == 0


@pytest.mark.parametrize("block_chars", [4_000_000, 300])
def test_leaks_equal_a_plain_search(spark, make_docs, monkeypatch, block_chars):
    monkeypatch.setattr("lodgeflow.llm.leaks.BLOCK_CHARS", block_chars)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(25)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 9, 10, 11, 40])))) for i in range(20)]
    items += [(50, None), (None, "Only This"), (51, items[5][1]), (52, "ÄÖ-1, éa")]
    texts = {0: None, 1: "", 2: "... --", 3: "only, THIS", 4: "äö ÄÖ 1 éa", 5: "w1 " * 30_000}
    for doc_id in range(10, 120):
        words = rng.choices([*vocabulary, "x", "Y."], k=rng.randint(0, 50))
        at = rng.randint(0, len(words))
        words[at:at] = (rng.choice(items)[1] or "").upper().split()[rng.randint(0, 3) :]
        texts[doc_id] = " ".join(words)
    docs = make_docs([*texts.items(), (10, texts[10])])
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        words, hit, named = phrase_words(texts[row["doc_id"]] or ""), set(), set()
        for name, text in items:
            phrase = phrase_words(text or "")
            for at in range(max(1, len(phrase) - 9) if phrase else 0):
                window = phrase[at : at + 10]
                for place in range(len(words) - len(window) + 1):
                    if words[place : place + len(window)] == window:
                        hit.update(range(place, place + len(window)))
                        named.add("" if name is None else str(name))
        assert row["n_words"] == len(words)
        assert {i for first, past in row["spans"] for i in range(first, past)} == hit
        assert set(row["items"]) == named
        assert all(a[1] < b[0] for a, b in zip(row["spans"], row["spans"][1:]))
    assert find_leaks(docs.where("false"), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).where("size(spans) > 0").count() == 0


def test_source_comparison_equals_plain_counts(spark):
    rng = random.Random(6)
    rows = [(i, word_text(rng, rng.randint(0, 60)), rng.choice("xy"), rng.choice("abc")) for i in range(150)]
    long_words = ["Ünerhörtlangeswort", "q" * 40, "r" * 300]
    rows += [(200 + i, " ".join(long_words) + f" 12 {i}", "x", "a") for i in range(12)]
    rows += [(300, None, None, None), (301, "...", "x", "empty"), (302, "ba do", "z", "a"), (303, "ba", "z", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n", F.lit(5))
    found = {(r["lang"], r["source"], r["part"], r["item"]): (r["value"], r["rank"]) for r in compare_sources(docs).collect()}
    assert found == plain_comparison(rows)
    assert compare_sources(docs.where("false")).count() == 0


def plain_comparison(rows):
    counts, holders, groups = defaultdict(Counter), defaultdict(set), set()
    for doc_id, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            term = re.sub("[A-Z]", lambda m: m[0].lower(), term)
            counts[lang, source][term] += 1
            holders[lang, term].add(doc_id)
    out = {}
    for lang in {lang for lang, _ in groups}:
        kept = [term for (of, term), docs in holders.items() if of == lang and len(docs) >= 10]
        sources = sorted(source for of, source in groups if of == lang)
        whole = sum((counts[lang, source] for source in sources), Counter())

        def shares(count):
            total = sum(count[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 1_000_000_000 * (count[term] + 2) // total for term in kept}

        far = lambda p, q: (p - q) ** 2 // (p + q)
        share_of = {source: shares(counts[lang, source]) for source in sources}
        q = shares(whole)
        for source, p in share_of.items():
            pairs = [(sum(far(p[t], share_of[o][t]) for t in kept), o) for o in sources if o != source]
            terms = [(far(p[t], q[t]), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, items, top in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda item: (-item[0], item[1].encode()))[:top]
                out |= {(lang, source, part, item): (value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out
