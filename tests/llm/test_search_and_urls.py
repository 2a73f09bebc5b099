"""Nearest neighbours against brute force, and URL verdicts against plain rules."""

from __future__ import annotations

import random

import numpy as np

from regloom.llm.neighbours import RELAX, VantageTree, nearest_neighbours, search
from regloom.llm.urls import RULES, judge_urls

VECTORS = "vec_id long, embedding array<float>, score string, shard int"


def make_vectors() -> list[tuple]:
    draw = np.random.default_rng(4)
    base = draw.normal(size=(30, 12))
    rows = [(i, (base[i % 30] + 0.3 * draw.normal(size=12)).tolist(), "clash", 1) for i in range(1500)]
    rows += [(2000 + i, [1.0] * 12, "copies", 1) for i in range(60)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11]
    return rows + [(3000 + 20 * i, v, "odd", 1) for i, v in enumerate(odd)] + [rows[0], rows[2]]


def plain_neighbours(rows: list[tuple], k: int) -> set:
    known = {i: np.array(v, dtype=np.float32).astype(float) for i, v, *_ in rows if i < 3000}
    ids, table = np.array(list(known)), np.stack(list(known.values()))
    want = set()
    for query in ids[ids % 20 == 0]:
        scores = (table * known[query]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
        want |= {(query, rank + 1, ids[i]) for rank, i in enumerate(order)}
    return want


def test_exact_search_equals_brute_force_and_relaxed_search_is_close(spark):
    rows = make_vectors()
    table = spark.createDataFrame(rows, VECTORS)
    want = plain_neighbours(rows, 20)
    for relax, least in ((1.0, 1.0), (1.1, 0.95)):
        found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), relax=relax).collect()
        got = {(r.query_id, r["rank"], r.vec_id) for r in found}
        assert len(found) == len(want)
        recall = len({(q, v) for q, _, v in got} & {(q, v) for q, _, v in want}) / len(want)
        assert recall >= least
        assert relax > 1 or got == want


def test_tree_finds_the_nearest_and_leaves_out_most_points():
    draw = np.random.default_rng(1)
    points = draw.normal(size=(4000, 3))
    asks = points[:50]
    far = np.sqrt(((asks[:, None] - points[None]) ** 2).sum(axis=2))
    fifth = np.sort(far, axis=1)[:, 4]
    seen = np.zeros(far.shape, dtype=int)

    def look(rows, active):
        seen[np.ix_(active, rows)] += 1

    VantageTree(points, leaf=16).walk(asks, lambda active: fifth[active], look)
    assert seen[far <= fifth[:, None]].all() and seen.max() == 1
    assert seen.mean() < 0.2


def recall(vectors: np.ndarray, asks: np.ndarray, k: int, relax: float) -> float:
    rows, _ = search(vectors, asks, k, relax)
    want = np.argsort(-(asks @ vectors.T), axis=1, kind="stable")[:, :k]
    return np.mean([len(set(r) & set(w)) / k for r, w in zip(rows, want)])


def test_vectors_of_very_different_lengths():
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(40, 32))
    base = centres[draw.integers(0, 40, 5000)] + 0.4 * draw.normal(size=(5000, 32))
    one_long = np.where(np.arange(5000) == 17, 30.0, 1.0)
    for lengths in (np.ones(5000), one_long, 10 ** draw.uniform(0, 3, 5000), 10 ** draw.uniform(-200, -190, 5000)):
        vectors = base / np.linalg.norm(base, axis=1)[:, None] * lengths[:, None]
        assert recall(vectors, vectors[::20], 20, 1.0) == 1
        assert recall(vectors, vectors[::20], 20, RELAX) >= 0.9


def test_ties_between_different_vectors_go_to_the_smaller_id(spark):
    draw = random.Random(3)
    # All have the same product with the query, which has a one in its first place only.
    rows = [(i, [1.0, *(float(draw.randrange(-9, 9)) for _ in range(5))], "", 0) for i in range(1, 400)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (0, [1.0] + [0.0] * 5, "", 0)], VECTORS)
    for relax in (1.0, RELAX):
        found = nearest_neighbours(table, table.where("vec_id = 0"), relax=relax).orderBy("rank").collect()
        assert len(found) == 20 and {r.score for r in found} == {1.0}
        assert relax > 1 or [r.vec_id for r in found] == list(range(1, 21))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0], "", 1), (1, [2.0], "", 1)], VECTORS)
    assert [tuple(r) for r in nearest_neighbours(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 2.0)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).collect() == []


def plain_verdict(url: str | None) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = []
    for rule, verdict in RULES:
        rule_host, rule_path = rule.split("/", 1)
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fitting.append((len(rule), rule, verdict))
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def test_rules_and_templates(spark):
    draw = random.Random(9)
    urls = [None, "", "no scheme", "http://", "HTTP://A.Org", "http://a.org/", "x://b.EXAMPLE.org/es/1?/x#y", "://org/en/1",
            "http://example.org/en/12", "http://badexample.org/en/12", "http://q.com?x=/fr/", "http://q.com/fr/#a", "http://É.com/de/",
            "http://h/" + "a/" * 3000]
    urls += [f"http://site.net/{draw.choice(['news', 'pills'])}/{i}" for i in range(400)]
    pages = [(i, u, "host", "verdict") for i, u in enumerate(urls)]
    labels = [(i, int("pills" in u)) for i, u in enumerate(urls) if u and "site.net" in u and i % 2]
    got = judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, host string, verdict string"),
        spark.createDataFrame(labels, "page_id long, bad int"),
    ).collect()
    assert sorted(r.page_id for r in got) == list(range(len(urls)))
    for r in got:
        host, path, rule, verdict = plain_verdict(urls[r.page_id])
        learned = "block" if "/pills/" in (urls[r.page_id] or "") else "allow"
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or learned)
    assert {r.template for r in got if r.host == "site.net"} == {"/news/*", "/pills/*"}


def test_sections_deep_in_a_path_have_templates_of_their_own(spark):
    urls = [f"http://site.net/en/2024/05/10/{('news', 'pills')[i % 2]}/{i}/print" for i in range(200)]
    got = judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
        spark.createDataFrame([(i, i % 2) for i in range(100)], "page_id long, bad int"),
    ).collect()
    assert len(got) == 200
    for r in got:
        section, verdict = (("news", "allow"), ("pills", "block"))[r.page_id % 2]
        assert (r.template, r.verdict) == (f"/*/*/*/*/{section}/*/*", verdict)
