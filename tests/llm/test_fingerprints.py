"""Fingerprint operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import xxhash

from sample_text import word_text
from lodgeflow.llm import components, edit_prints, exact_dedup, simhash
from lodgeflow.llm.texts import text_rows
from lodgeflow.operators import components as operators_components
from lodgeflow.session import materialize


def odd_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    base = word_text(rng, 300)
    rows = [(i, word_text(rng, rng.randint(1, 40))) for i in range(20)]
    for i in range(20, 60):  # near copies: one or two words changed
        words = base.split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "x" + str(rng.randrange(5))
        rows.append((i, " ".join(words)))
    rows += [(60, None), (61, ""), (62, " \n "), (63, base.upper()), (64, base), (64, base), (65, "É é 漢字 🙂"), (66, "one")]
    return rows


def simhash_by_hand(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(make_docs):
    rows = odd_texts()
    prints = {i: simhash_by_hand(t or "") for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = simhash.near_duplicates(make_docs(rows)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r["print"] % 2**64, r.component_id) for r in found} == {(i, prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group)


def test_simhash_of_no_documents(make_docs):
    assert simhash.near_duplicates(make_docs({})).count() == 0


def test_keep_one_keeps_columns(make_docs):
    docs = make_docs({1: "a b c d", 2: "a b c d", 3: "something else altogether"})
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_golomb_code_is_exact():
    rng = np.random.default_rng(1)
    for values in ([], [5], [0, 2**64 - 1], rng.integers(0, 2**64, 999, np.uint64), np.arange(50)):
        values = np.unique(np.array(values, np.uint64))
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)) == values).all()


def test_exact_duplicates(make_docs):
    rows = odd_texts()
    texts = [(i, (t or "").encode().lower()) for i, t in rows]
    want = []
    for i, text in texts:
        same = [j for j, other in texts if other == text]
        want.append((i, max(same), len(same), i == max(same), hashlib.sha256(text).hexdigest()))
    found = exact_dedup.exact_duplicates(make_docs(rows)).collect()
    assert sorted(map(tuple, found)) == sorted(want)
    assert exact_dedup.exact_duplicates(make_docs({})).count() == 0


def test_edited_copies_follow_the_descending_order(make_docs):
    rows = [(i * 3, t) for i, t in enumerate(dict(odd_texts()).values())]
    order = sorted(rows, reverse=True)
    want = {}
    for k, (i, text) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        half = len(text) // 2
        want[i] = hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    found = edit_prints.compare_edited(make_docs(rows)).collect()
    assert {r.doc_id: r.edited_sha256 for r in found} == want
    assert len(found) == len(rows)
    assert edit_prints.compare_edited(make_docs({})).count() == 0


def test_following_rows_across_ranges(make_docs):
    rows = edit_prints.with_following(text_rows(make_docs({i: str(i) for i in range(50)})), per_range=7)
    pieces: dict[int, list[int]] = {}
    for row in rows.collect():
        pieces.setdefault(row.piece, []).append(row.doc_id)
    pairs = {pair for ids in pieces.values() for pair in zip(ids, ids[1:])}
    assert len(pieces) > 3
    assert pairs == {(i, (i - 1) % 50) for i in range(50)}


def test_likeness_falls_with_edits():
    """One character more or less shifts the walk, which soon falls back into step in most texts."""
    near, far = [], []
    for seed in range(30):
        text, other = word_text(random.Random(seed), 400), word_text(random.Random(99 + seed), 400)
        own = edit_prints.fingerprint(text)
        assert edit_prints.likeness(own, edit_prints.fingerprint(text)) == 1
        near.append(edit_prints.likeness(own, edit_prints.fingerprint(text[:1200] + "q" + text[1200:])))
        far.append(edit_prints.likeness(own, edit_prints.fingerprint(other)))
    assert np.mean(near) > 0.85 > 0.65 > np.mean(far)
    assert min(near) > max(far)


def test_edit_groups(make_docs):
    text = word_text(random.Random(1), 400)
    docs = make_docs({5: text, 2: text[:-9] + text[-8:], 9: word_text(random.Random(2), 400), 7: None})
    groups = edit_prints.near_duplicates(edit_prints.fingerprints(docs), 0.85)
    assert {tuple(r) for r in groups.collect()} == {(5, 2), (2, 2), (9, 9), (7, 7)}


def test_edit_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    prints = [rng.getrandbits(256) for _ in range(40)]
    for _ in range(160):  # near copies, spread over all bits, at and beyond the limit of seven
        copy = rng.choice(prints)
        for bit in rng.sample(range(256), rng.choice([0, 1, 4, 7, 8, 9])):
            copy ^= 1 << bit
        prints.append(copy)
    group, changed = list(range(len(prints))), True
    while changed:
        changed = False
        for a, b in itertools.combinations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 7 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    rows = spark.createDataFrame([(i, f"{p:064x}") for i, p in enumerate(prints)], "doc_id long, fingerprint string")
    assert {tuple(r) for r in edit_prints.near_duplicates(rows).collect()} == set(enumerate(group))
    assert edit_prints.near_duplicates(rows.where("false")).count() == 0


def broadcast_steps(docs, monkeypatch) -> dict[str, bool]:
    """Per step of the search for near-duplicates, whether its plan broadcasts anything."""
    plans = []

    def recorded(frame, purpose="stage"):
        plans.append((purpose, frame._jdf.queryExecution().executedPlan().toString()))
        return materialize(frame, purpose)

    for module in (components, operators_components, simhash):
        monkeypatch.setattr(module, "materialize", recorded)
    groups = simhash.near_duplicates(docs)
    plans.append(("result", groups._jdf.queryExecution().executedPlan().toString()))
    return {step: any("BroadcastExchange" in plan for purpose, plan in plans if purpose == step) for step, _ in plans}


def test_keys_of_fingerprints_are_never_broadcast(make_docs, monkeypatch):
    steps = broadcast_steps(make_docs(odd_texts()), monkeypatch)
    assert [steps[step] for step in ("shared-keys", "links", "components", "mixed-keys")] == [False] * 4


def test_groups_of_fingerprints_are_never_broadcast(make_docs, monkeypatch):
    steps = broadcast_steps(make_docs(odd_texts()), monkeypatch)
    assert (steps["print-groups"], steps["result"]) == (False, False)
