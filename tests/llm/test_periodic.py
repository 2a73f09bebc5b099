"""Runs of repeated words against a search over all starts and periods."""

from __future__ import annotations

import hashlib
import random

from regloom.llm.periodic import collapse_runs, find_runs, periodic_runs, run_digests


def plain_runs(words, min_words, min_periods):
    """Every start and period tried in turn."""
    found = []
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // min_periods + 1):
            if start and words[start - 1] == words[start - 1 + period]:
                continue
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            smaller = any(all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, period))
            if end - start >= max(min_words, min_periods * period) and not smaller:
                found.append((start, end - start, period))
    return found


def test_equals_plain_search():
    draw = random.Random(5)
    for _ in range(1500):
        words = [b"abc"[i : i + 1] for i in (draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randint(0, 45)))]
        if words and draw.random() < 0.6:
            start, period = draw.randrange(len(words)), draw.randint(1, 12)
            words = [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]
        for limits in ((24, 3), (6, 3), (4, 2)):
            assert find_runs(words, *limits) == plain_runs(words, *limits)


def test_odd_texts(spark):
    line = " ".join("one two three four five six seven eight".split())
    long_text = " ".join(f"w{i % 5000}" for i in range(20_000))
    rows = [
        (1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, f"{line}\n{line}  {line}", 1), (4, f"{line}\n{line}  {line}", 1),
        (5, "no split here " * 24, 1), (6, long_text, 1), (7, f"{line} {line}", 0), (None, "x " * 24, 1), (8, "x " * 23, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs(docs).collect()
    assert sorted((r.doc_id or 0, len(r.runs)) for r in found) == sorted((i or 0, n) for i, _, n in rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[4].collapsed == line
    assert [tuple(r) for r in by_id[6].runs] == [(0, 20_000, 5000)]
    assert by_id[6].collapsed == " ".join(f"w{i}" for i in range(5000))
    assert by_id[1].collapsed == by_id[3].collapsed == ""
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    # Two runs of the same ratio: the first one is reported.
    words = ["a", "b"] * 15 + [str(i) for i in range(9)] + ["c", "d"] * 15 + ["e"] * 24
    row = run_digests(spark.createDataFrame([(1, " ".join(words)), (2, None)], "doc_id long, text string")).collect()
    first, empty = sorted(row)
    runs = find_runs([w.encode() for w in words])
    assert len(runs) == first.n_runs == 3
    assert (first.start, first.length, first.period, first.exponent_milli) == (69, 24, 1, 24_000)
    assert first.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
    kept = collapse_runs([w.encode() for w in words], runs)
    assert first.collapsed_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
    none = hashlib.sha256(b"").hexdigest()
    assert tuple(empty) == (2, 0, None, None, None, None, none, none)
