"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import Row

from regloom.llm.components import connected_components
from regloom.llm.simhash import drop_near_duplicates, near_duplicates, near_fingerprints, text_fingerprint

SCHEMA = "doc_id long, text string, bits string, key int"


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\r\x0b\x0c":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    votes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def slow_groups(rows: list[tuple]) -> list[tuple]:
    prints = [slow_fingerprint(r[1]) for r in rows]
    near = [[j for j, y in enumerate(prints) if (x ^ y).bit_count() <= 2] for x in prints]
    group, before = list(range(len(rows))), None
    while group != before:
        before = group
        group = [min(group[j] for j in js) for js in near]
    ids = {}
    for g, r in zip(group, rows):
        ids.setdefault(g, []).extend([r[0]] if r[0] is not None else [])
    return sorted(
        ((r[0], f"{p:016x}", min(ids[g], default=None)) for r, p, g in zip(rows, prints, group)), key=str
    )


def make_rows() -> list[tuple]:
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Ärger", "naïve", "THE"]
    rows = []
    for i in range(40):
        base = [draw.choice(words) for _ in range(300)]
        for copy in range(4):
            changed = list(base)
            for _ in range(copy):
                changed[draw.randrange(300)] = draw.choice(words)
            rows.append((1000 - len(rows), " ".join(changed), "x", 1))
    rows += [(1, None, None, None), (2, "", "", 0), (3, " \n", "", 0), (4, "one Two", "", 0), (5, "ONE two", "", 0)]
    rows += [(None, rows[0][1], "", 0), rows[1], (6, "a b c d\x0be", "", 0), (7, "long " * 50_000, "", 0)]
    return rows


def test_text_fingerprint_matches_definition():
    for row in make_rows()[::7]:
        assert text_fingerprint(row[1]) % (1 << 64) == slow_fingerprint(row[1])


def test_groups_match_brute_force(spark):
    rows = make_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == slow_groups(rows)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_no_near_pair_is_missed(spark, max_bits):
    draw = random.Random(max_bits)
    values = {0, (1 << 63) - 1}
    for _ in range(60):
        base = draw.getrandbits(64)
        for _ in range(8):
            flipped = base
            for bit in draw.sample(range(64), draw.randrange(5)):
                flipped ^= 1 << bit
            values.add(flipped - (flipped >> 63 << 64))
    values = sorted(values)
    got = near_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"), max_bits).collect()
    mask = (1 << 64) - 1
    want = [
        (a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & mask).bit_count() <= max_bits
    ]
    assert sorted(map(tuple, got)) == want


def test_search_never_sends_its_table_to_every_task(spark):
    prints = spark.createDataFrame([(v,) for v in range(8)], "bits long")
    found = near_fingerprints(prints)
    assert len(found.collect()) == 24
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(make_rows(), SCHEMA)
    groups = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({c for _, c in groups})
    assert ids.count(None) == 1


def test_documents_are_never_sent_to_every_task(spark):
    docs = spark.createDataFrame(make_rows(), SCHEMA)
    for result in near_duplicates(docs), drop_near_duplicates(docs):
        assert result.collect()
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_different_documents_with_one_id_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[1]), (2, texts[2])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, texts[0]), (1, texts[1]), (2, texts[2])]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).collect() == []
    assert drop_near_duplicates(empty).collect() == []


def test_components_of_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 300)]
    edges = [*chain, *star, (5, 5), (None, 3), (7, 6), (6, 7)]
    got = connected_components(spark.createDataFrame([Row(x=a, y=b) for a, b in edges], "x long, y long"))
    want = {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 300)]} | {6: 6, 7: 6}
    assert {r.node: r.component for r in got.collect()} == want
