"""Line deduplication, tool calls and byte-level BPE."""

from __future__ import annotations

import hashlib
import json
import os
import random
import struct

import tiktoken

from sample_text import word_text
from lodgeflow.llm import byte_bpe, jobs, line_runs, tool_calls


def test_repeated_passages_go(make_docs):
    rng = random.Random(8)
    passage, second = word_text(rng, 60), word_text(rng, 30) + "\n" + word_text(rng, 30)
    short = word_text(rng, 20)
    own = [word_text(rng, 25) for _ in range(9)]
    docs = {
        1: f"{own[0]}\n{passage}\n{own[1]}",
        2: f"{own[2]}\n{passage}",
        3: f"{passage}\n{own[3]}\n{second}\n{short}",
        4: f"{short}\n{second}\n{short}\n{own[4]}",  # the run takes the short line after it along
        5: f"{short}\n{own[5]}",  # too short to go
        6: None,
        7: "",
        8: f"{own[6]}\n{passage}\n{own[7]}\n{passage}",
    }
    frame = make_docs([*docs.items(), (2, docs[2])])
    found = line_runs.drop_repeats(frame)
    assert found.columns == frame.columns
    rows = found.collect()
    assert len(rows) == 9
    assert {r.doc_id: r.text for r in rows} == docs | {
        2: own[2],
        3: f"{own[3]}\n{second}\n{short}",
        4: f"{short}\n{own[4]}",
        8: f"{own[6]}\n{own[7]}",
    }
    assert all(r.n_chars == len(r.text or "") for r in rows)
    assert line_runs.drop_repeats(make_docs({})).count() == 0


def test_passages_within_lines_go(make_docs):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    passages = [rng.choices(vocabulary, k=n) for n in (49, 50, 51, 59, 130)]
    texts = {}
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 90))
        for passage in rng.sample(passages, rng.randint(0, 2)):
            at, cut = rng.randint(0, len(words)), rng.choice([0, 0, 3])
            words[at:at] = passage[cut:]
        texts[i] = " ".join(words)
    texts |= {60: "so " * 120, 61: "so " * 70 + "end"}
    seen, expected = set(), {}
    for i, text in texts.items():
        words, gone = text.split(), set()
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            gone |= set(range(at, at + 50)) if window in seen else set()
            seen.add(window)
        expected[i] = [word for at, word in enumerate(words) if at not in gone]
    found = {r.doc_id: r.text for r in line_runs.drop_repeats(make_docs(texts)).collect()}
    assert {i: text.split() for i, text in found.items()} == expected
    assert sum(map(len, expected.values())) < sum(len(text.split()) for text in texts.values()) - 1000
    assert line_runs.without_runs("a b c\nd e", [1], [2], 1) == "a c\nd e"
    assert line_runs.without_runs("a b c\nd e", [1], [4], 2) == "a\nd e"  # one word of the next line agrees by chance
    assert line_runs.without_runs("a b c\nd e", [1], [4], 3) == "a e"


def test_tool_calls(spark):
    calls = spark.createDataFrame(
        [  # made up for the test
            (1, 1, "a", "find", '{"n": 2, "q": "x\\"y", "deep": {"b": 1, "a": [1]}}', []),
            (1, 3, "b", "find", '{"n": "2"}', ["a", "gone"]),
            (1, 3, "b", "find", '{"n": "2"}', ["a", "gone"]),
            (1, 5, "c", "other", "{}", ["b", "a"]),
            (1, 7, "d", "find", "[1]", ["e"]),
            (1, 9, "e", "find", "not json", ["d"]),
            (2, 1, "a", None, None, None),
            (None, 1, "a", "find", "{}", None),
        ],
        "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>",
    )
    results = spark.createDataFrame(
        [(1, 4, "a", "late"), (1, 2, "a", "first"), (2, 2, "b", "lost"), (None, 1, "a", "x")],
        "conv_id long, turn long, call_id string, result string",
    )
    tools = spark.sql("SELECT 'find' tool, map('q', 'string', 'n', 'number', 'deep', 'object') parameters, array('q') required")
    rows = {(r.conv_id, r.call_id): r for r in tool_calls.format_calls(calls, results, tools).collect()}
    assert {k: (r.level, r.errors) for k, r in rows.items()} == {
        (1, "a"): (0, []),
        (1, "b"): (1, ["kind:n", "missing:q"]),
        (1, "c"): (2, ["unknown_tool"]),
        (1, "d"): (None, ["not_an_object"]),
        (1, "e"): (None, ["not_an_object"]),
        (2, "a"): (0, ["unknown_tool"]),
    }
    line = rows[1, "a"].line
    assert line == json.dumps(json.loads(line), sort_keys=True, separators=(",", ":"))
    assert json.loads(line)["result"] == "first" and json.loads(line)["arguments"]["q"] == 'x"y'
    assert json.loads(rows[1, "e"].line)["raw"] == "not json"
    assert tool_calls.format_calls(calls.limit(0), results, tools).count() == 0


def test_chats_keep_every_turn(spark):
    messages = spark.createDataFrame(  # made up for the test, like the calls and results
        [(1, 0, "system", "Be brief."), (1, 1, "user", 'Say "hi"')], "conv_id long, turn long, role string, text string"
    )
    calls = spark.createDataFrame(
        [(1, 2, "a", "find", "{}", []), (1, 4, "a", "find", "{}", []), (1, None, None, "find", "x", None)],
        "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>",
    )
    results = spark.createDataFrame(
        [(1, 3, "a", "found"), (1, 3, "a", "found"), (1, 5, "a", "late"), (1, 6, "b", "lost"), (None, 7, "a", "x")],
        "conv_id long, turn long, call_id string, result string",
    )
    tools = spark.sql("SELECT 'find' tool, map('q', 'string') parameters, array() required")
    rows = tool_calls.format_chats(messages, calls, results, tools).collect()
    assert sorted((r.turn or -1, r.errors, r.valid) for r in rows) == [
        (-1, [], True),
        (-1, ["no_id"], False),
        (1, [], True),
        (2, [], True),
        (4, ["repeated_call"], False),
        (5, ["repeated_result"], False),
        (6, ["no_call"], False),
        (7, ["no_call"], False),
    ]
    assert all(r.line == json.dumps(json.loads(r.line), sort_keys=True, separators=(",", ":")) for r in rows)
    assert '{"role":"user","text":"Say \\"hi\\""}' in {r.line for r in rows}


def test_token_ids_match_the_public_encoder(spark, make_docs):
    ranks = jobs.token_ranks()
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(9)
    texts = {i: "".join(rng.choices("aab é\n漢🙂'st0 .", k=rng.randint(0, 80))) for i in range(200)}
    texts |= {300: None, 301: "ab" * 20_000, 302: " 　\x1c \n\n x", 303: "<|endoftext|>"}
    found = {r.doc_id: r for r in byte_bpe.round_trip(make_docs(texts), ranks).collect()}
    for i, text in texts.items():
        ids = public.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert (found[i].n_tokens, found[i].ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    docs = make_docs(texts)
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in texts.items()}
    assert os.path.exists(os.environ["TOKENIZER_DIR"])
