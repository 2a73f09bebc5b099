"""SentencePiece encoding against the library, and text extraction from made-up pages."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
from sentencepiece import SentencePieceProcessor

from regloom.llm.html_text import covered_words, extract_text, page_blocks, repeated_runs
from regloom.llm.pieces import decode, encode, encode_words, is_merge_table, piece_table

TEXTS = [
    None, "", " ", "hello world", "  two  spaces ", "a\nb\n\n c", "Größe naïve coöperation", "emoji 👍🏽 日本語 テスト",
    "tab\tin", "internationalization of antidisestablishmentarianism", "x" * 200, "0123456789abcdef" * 9, "don't (stop)!!",
    "erheitkeitung thndble ouedtionreha", "ﬁ Ａ é", "▁ mark", "\n", "the " * 3000,
]


def test_encoding_equals_the_library_and_decodes(spark, tokenizers_dir, data_dir):
    model = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    real = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("doc_id + 1000", "text", "lang")
    docs = docs.union(real)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: r for r in decode(encode(docs, model), model).collect()}
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        assert list(got[doc_id].ids) == plain.encode(text), text[:80]
        assert got[doc_id].text == text.replace("▁", " ")


def test_rows_that_share_an_id_are_encoded_by_themselves(spark, tokenizers_dir):
    model = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=model)
    rows = [(1, "one two one"), (1, "one two one"), (1, "three"), (1, ""), (None, "four"), (None, "four")]
    got = encode(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sorted((str(r.doc_id), list(r.ids)) for r in got) == sorted((str(i), plain.encode(t)) for i, t in rows)


def test_texts_are_encoded_where_they_are(spark, tokenizers_dir):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string").repartition(3)
    encoded = encode(docs, os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Repartition") == 1 and not any(moved in plan for moved in ("Join", "Aggregate", "Relation", "Generate"))


def test_unigram_path_has_the_highest_score(spark):
    scores = {"a": -1.0, "b": -1.5, "c": -2.0, "ab": -2.0, "bc": -1.2, "abc": -4.0, "ca": -2.5, "cab": -3.0}
    pieces = spark.createDataFrame([(p, i, s) for i, (p, s) in enumerate(scores.items())], "piece string, id int, score double")
    words = ["a", "abc", "cabcab", "bcabcacab"]
    names = list(scores)
    for row in encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces, unigram=True).collect():
        inner = range(1, len(row.word))
        paths = [
            [row.word[i:j] for i, j in zip((0, *cuts), (*cuts, len(row.word)))]
            for n in range(len(row.word)) for cuts in combinations(inner, n)
        ]
        best = max(sum(scores[p] for p in path) for path in paths if all(p in scores for p in path))
        got = [names[i] for i in row.ids]
        assert "".join(got) == row.word and abs(sum(scores[p] for p in got) - best) < 1e-9


def test_unigram_models_are_told_from_bpe_models(spark, tokenizers_dir):
    assert is_merge_table(piece_table(spark, os.path.join(tokenizers_dir, "piece_bpe_32k.model")))
    assert not is_merge_table(spark.createDataFrame([("a", 0, -1.0), ("b", 1, -3.27)], "piece string, id int, score double"))


ARTICLE = (
    "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>"
    "<div class='ad'>Buy</div><article><h1>A &amp; B&nbsp;C</h1><p><b>One\n  two<br>three<p>Four <i>f</i>ive</p>"
    "<aside>See also</aside><form>Mail</form><script>var a='</p>';</script><div id='comments'>Nice!</div>"
    "<ul><li>x &lt; y</ul></article><footer>(c)</footer></body></html>"
)


def test_article_of_marked_pages(spark):
    rows = [(1, "http://h/1", ARTICLE, "c"), (1, "http://h/1", ARTICLE, "c"), (2, None, None, "c"), (3, "u", "", "c"),
            (4, "u", "<article>" + "long text " * 50_000, "c"), (5, "u", "plain <b>text &am", "c")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = sorted((r.page_id, r.text) for r in got)
    main = "A & B C\n\nOne two three\n\nFour five\n\nx < y"
    assert texts == [(1, main), (1, main), (2, ""), (3, ""), (4, ("long text " * 50_000).strip()), (5, "plain text &am")]
    assert all(r.n_chars == len(r.text) for r in got)


def test_articles_inside_elements_named_like_boilerplate():
    for name in ("content-sidebar-wrap", "page has-sidebar", "no-sidebar", "sidebar", "page comments"):
        for tag in ("article", "main"):
            page = f"<div class='{name}'><div>Menu</div><{tag}><p>Story<div class='share'>Send</div></{tag}></div>"
            assert page_blocks(page)[1][-1:] == ["Story"], page
            assert "Send" not in page_blocks(page)[1]
    comment = "<div id='comments'><article>Nice!</article></div>"
    assert page_blocks(f"<main><article>Story{comment}</article>{comment}</main>{comment}") == (True, ["Story"])
    assert page_blocks("<aside class='menu'><article>Teaser</article></aside><p>Story") == (False, ["Story"])


def test_end_tags_may_be_left_out():
    pages = {
        '<article><p class="share">Share this<p>Real text</article>': ["Real text"],
        '<article><p class="share">Share this<ul><li class="ad">Buy<li>One<ul><li>Two</ul><li>Three</ul></article>': ["One", "Two", "Three"],
        '<article><dl><dt class="promo">Win<dd>One<dt>Two</dl></article>': ["One", "Two"],
        '<article><table><tr class="ad"><td>Buy<td>now<tr><td class="ad">Buy<td>One<table><tr><td>Two</table>Three<tr><th>Four</table></article>': [
            "One", "Two", "Three", "Four"],
        '<article><div class="ad"><p>Buy<p>now</div>Text<p>More</article>': ["Text", "More"],
    }
    for page, blocks in pages.items():
        assert page_blocks(page) == (True, blocks)


def test_containers_with_compound_names_inside_an_article():
    for name in ('class="comment-list"', 'class="big ad-slot"', 'id="disqus_thread"', 'class="related_posts"'):
        assert page_blocks(f"<article>Text<div {name}><p>Nice!</div><p>More</article>") == (True, ["Text", "More"])
    for name in ("share-price", "commentary", "ad-hoc", "content-list", "sidebar-wrap"):
        assert page_blocks(f"<article><div class='{name}'>Text</div></article>") == (True, ["Text"])


def test_repeated_runs_are_removed_from_unmarked_pages(spark):
    notice = "This site uses small files to remember what you have read before"
    rows = [
        (i, f"http://host{i % 2}.net/{i}", f"<div>{notice}</div><div>Story {i} tells of {i * 7} things that no other page has {i}</div>", "")
        for i in range(12)
    ]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(got) == 12
    for r in got:
        assert r.text == f"Story {r.page_id} tells of {r.page_id * 7} things that no other page has {r.page_id}"


def test_runs_on_few_of_many_pages_are_removed(spark):
    notice = "Readers of this page may write to the office until the end of May"
    rows = [
        (i, f"http://large.net/{i}", f"<div>{notice}</div>" * (i % 1000 == 0) + f"<div>Story {i} has {i * 7} words</div>")
        for i in range(4000)
    ]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 4000
    assert all(r.text == f"Story {r.page_id} has {r.page_id * 7} words" for r in got)


def test_runs_match_a_plain_search(spark):
    pages = [list("abcabcxab"), list("xxabcab"), list("abca"), [], list("bcab")]
    table = spark.createDataFrame([(i, "h", p) for i, p in enumerate(pages)], "page int, host string, words array<string>")
    for size in (1, 2, 3, 4, 5):
        places = {r.page: r.places for r in repeated_runs(table, run_words=size, run_pages=3).collect()}
        got = [covered_words(len(p), np.array(places.get(i, []), dtype=int), size) for i, p in enumerate(pages)]
        runs = [{tuple(p[i : i + size]) for i in range(len(p) - size + 1)} for p in pages]
        for page, covered in zip(pages, got):
            want = [False] * len(page)
            for i in range(len(page) - size + 1):
                if sum(tuple(page[i : i + size]) in r for r in runs) >= 3:
                    want[i : i + size] = [True] * size
            assert covered.tolist() == want
