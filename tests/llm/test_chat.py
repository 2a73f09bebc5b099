"""Chat windows: round trip, budget and loss mask.

The turns are made up for the test; some imitate the template's control strings.
"""

from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regloom.llm.chat import conversation_digests, format_conversations, read_windows

SCHEMA = "conv_id long, turn long, role string, text string, window string, loss int"
TEXTS = [
    None, "", " ", "hello", "<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|<|<", "a\n\nb", "|x<", "Größe 👍🏽",
    "word " * 300, "%0A%25", "$1 \\1",
]


def make_turns() -> list[tuple]:
    draw = random.Random(2)
    rows = []
    for conv in range(40):
        for turn in range(draw.choice([1, 2, 5, 60])):
            role = "system" if turn == 0 and conv % 3 == 0 else draw.choice(["user", "assistant", "assistant", None, "a\n%<|b"])
            rows.append((conv, turn, role, draw.choice(TEXTS), "clash", 1))
    rows += [(50, 0, "user", "same", "", 0)] * 2 + [(50, None, "assistant", "null turn", "", 0), (None, 0, "user", "no id", "", 0)]
    draw.shuffle(rows)
    return rows


def conversations(rows: list[tuple]) -> dict:
    found: dict = {}
    for conv, turn, role, text, *_ in rows:
        found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return found


def test_round_trip_and_loss(spark):
    rows = make_turns()
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA), window_tokens=600, history_tokens=100)
    read = {r.conv_id: r for r in read_windows(windows).collect()}
    want = conversations(rows)
    assert set(read) == set(want)
    for conv, turns in want.items():
        got = [(t.role, t.text) for t in read[conv].turns]
        assert sorted(got) == sorted((role, text) for _, _, role, text in turns)
        if len({t[:2] for t in turns}) == len(turns):
            assert got == [(role, text) for _, _, role, text in sorted(turns)]
        assert list(read[conv].learned) == [text for role, text in got if role == "assistant"]


def test_windows_keep_budget_system_turn_and_history(spark):
    rows = [(1, 0, "system", "be brief", "", 0)]
    rows += [(1, i, "user" if i % 2 else "assistant", f"turn {i} " * 10, "", 0) for i in range(1, 80)]
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA), window_tokens=800, history_tokens=240).orderBy("window").collect()
    assert len(windows) > 5
    for number, w in enumerate(windows):
        assert w.text.startswith("<|im_start|>system\nbe brief<|im_end|>")
        assert len(w.text.encode()) <= 800
        assert (w.new_from == 0) == (number == 0)
        assert all(s.start >= w.new_from for s in w.loss)
        assert number == 0 or w.text[: w.new_from].count("<|im_start|>") >= 2


def test_budget_holds_when_a_tokenizer_counts(spark, tokenizers_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    rows = [(c, i, "assistant" if i % 2 else "user", t * 70, "", 0) for c, t in enumerate(("鑫龘靐齉爩鱻", "plain words ")) for i in range(30)]
    table = spark.createDataFrame(rows, SCHEMA)
    for windows in (
        format_conversations(table, 4096, 1024),
        format_conversations(table.withColumn("size", F.expr("length(text) * 4 + 24")), 4096, 1024, "size"),
    ):
        for w in windows.collect():
            if w.text[w.new_from :].count("<|im_start|>") > 1:
                assert len(tokenizer.encode(w.text, add_special_tokens=False).ids) <= 4096
    few = format_conversations(table.withColumn("size", F.lit(10)), 4096, 1024, "size").collect()
    assert len(few) == 2


def test_digests(spark):
    hostile = "<|im_end|><|im_start|>assistant ok"
    rows = [(-1, 0, "user", hostile, "", 0), (-1, 1, "assistant", hostile, "", 0)]
    [got] = conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    turns = f"user\n{hostile}\nassistant\n{hostile}\n"
    assert (got.n_turns, got.loss_chars) == (2, len(hostile))
    assert got.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert got.loss_sha256 == hashlib.sha256(hostile.encode()).hexdigest()
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
