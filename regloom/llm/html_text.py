"""Main text of web pages, without menus, notices and other boilerplate.

A page is first cut into blocks of text.  Elements that never hold main text,
such as navigation, footers, forms and adverts, are left out, and if the page
marks its article, the article is the main text.

Pages that do not mark it are compared with all other pages of their host.
Every run of a few words is counted once for each page that has it, and the
runs found on several pages are joined back to the pages.  Blocks made up of
such runs are boilerplate, and what occurs on one page only is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.llm.urls import split_url
from regloom.session import materialize

#: A run is boilerplate if it has so many words and occurs on so many pages.
RUN_WORDS = 8
RUN_PAGES = 3
#: Share of a block's words that such runs must cover.
COVERED_SHARE = 0.5

_LEFT_OUT = {
    "aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript",
    "object", "script", "select", "style", "svg", "template", "textarea",
}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr", "br",
}
_NO_END = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_ARTICLE = {"article", "main"}
#: Names in class, id or role that mark boilerplate.
_MARKED = re.compile(
    r"(?:^|\s)(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"disclaimer|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share|"
    r"sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|\s)",
    re.IGNORECASE,
)

#: Inside an article, also names made up of what a container holds and a word for the container.
_MARKED_PART = re.compile(
    r"(?:^|\s)(?:(?:ads?|adverts?|comments?|cookies?|newsletter|promo|related|shar(?:e|ing)|social|sponsored|subscribe)"
    r"[-_]+(?:area|bar|block|box|buttons?|container|form|icons?|links?|list|posts?|section|slot|thread|unit|wrap|wrapper)|"
    r"disqus[-_]thread)(?:$|\s)",
    re.IGNORECASE,
)

# End tags that pages may leave out: the elements that a start tag ends, if none of the others stands between.
_CELLS, _TABLE_PARTS = {"td", "th"}, {"thead", "tbody", "tfoot", "tr", "td", "th"}
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), (_CELLS, {"table", "tr"})),
    "tr": ({"tr", *_CELLS}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_TABLE_PARTS, {"table"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select"})),
}
_END_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p",
    "pre", "section", "table", "ul",
}
_PARAGRAPH = ({"p"}, {"button", "caption", "object", "table", "td", "th"})

_BLOCKS = "page_id long, url string, host string, article boolean, blocks array<string>"


class _Blocks(HTMLParser):
    """Collects the text blocks of a page, those inside its article apart.

    Names are given freely, so an article may stand in an element whose name
    marks boilerplate.  A ``main`` element there is the page's article all the
    same.  Other articles there can be comments or teasers and are ``named``:
    they count if the page has no text in an article elsewhere.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.article: list[str] = []
        self.named: list[str] = []
        self.others: list[str] = []
        self.has_article = False
        # Tag, whether it is left out, whether only for a name, and where its blocks go.
        self._open: list[tuple[str, bool, bool, list[str]]] = []
        self._text: list[str] = []

    def _state(self) -> tuple[bool, bool, list[str]]:
        return self._open[-1][1:] if self._open else (False, False, self.others)

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self._state()[2].append(text)

    def _end_open(self, ended: set[str], within: set[str]) -> None:
        """Close the open elements ``ended``, up to the first of ``within``."""
        cut = len(self._open)
        for place in range(len(self._open) - 1, -1, -1):
            tag = self._open[place][0]
            if tag in within and tag not in ended:
                break
            if tag in ended:
                cut = place
        del self._open[cut:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag not in _INLINE:
            self.end_block()
            if tag in _END_PARAGRAPH:
                self._end_open(*_PARAGRAPH)
            if tag in _ENDS:
                self._end_open(*_ENDS[tag])
        if tag in _NO_END:
            return
        left_out, by_name, blocks = self._state()
        if tag in _LEFT_OUT or (tag == "header" and blocks is self.others):
            left_out, by_name = True, False
        elif tag in _ARTICLE and (by_name or not left_out):
            self.has_article = True
            if tag == "main" or not (by_name or blocks is self.named):
                blocks = self.article
            else:
                blocks = self.named
            left_out = by_name = False
        elif not left_out and tag not in ("html", "body"):
            # Names are separated by spaces, and so are the attributes here.
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            left_out = by_name = bool(_MARKED.search(names) or (blocks is not self.others and _MARKED_PART.search(names)))
        self._open.append((tag, left_out, by_name, blocks))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _NO_END:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] == tag:
                del self._open[place:]
                return
            # An element that was left open does not end what stands around it.
            if tag in _INLINE and self._open[place][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self._text.append(data)


def page_blocks(html: str | None) -> tuple[bool, list[str]]:
    """Whether the page marks an article, and the blocks of the article or else of the page."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.has_article, (parser.article or parser.named) if parser.has_article else parser.others


def repeated_runs(pages: DataFrame, run_words: int = RUN_WORDS, run_pages: int = RUN_PAGES) -> DataFrame:
    """Where runs begin that occur on ``run_pages`` pages of their host or more: ``page``, ``places``.

    ``pages`` holds each page once: ``page``, ``host`` and ``words``.  Runs are
    compared by a 64-bit hash of their host and words.  Pages without such
    runs are not listed.
    """
    runs = f"""if(size(words) < {run_words}, cast(array() as array<long>), transform(
        sequence(0, size(words) - {run_words}), i -> xxhash64(host, slice(words, i + 1, {run_words}))))"""
    hashed = pages.select("page", F.expr(runs).alias("runs"))
    counts = hashed.select(F.explode(F.array_distinct("runs")).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    placed = hashed.select("page", F.posexplode("runs").alias("place", "run"))
    found = placed.join(counts.where(f"n >= {run_pages}"), "run", "left_semi")
    return found.groupBy("page").agg(F.collect_list("place").alias("places"))


def covered_words(size: int, places: np.ndarray, run_words: int = RUN_WORDS) -> np.ndarray:
    """Which of ``size`` words lie in a run that begins at one of ``places``."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + run_words, -1)
    return change.cumsum()[:size] > 0


def unique_blocks(blocks: list[str], places: np.ndarray) -> list[str]:
    """The blocks of a page that are not covered by the repeated runs beginning at ``places``."""
    sizes = [len(block.split()) for block in blocks]
    covered = covered_words(sum(sizes), places)
    ends = np.cumsum(sizes, dtype=np.int64)
    return [b for b, size, end in zip(blocks, sizes, ends) if covered[end - size : end].mean() < COVERED_SHARE]


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``, ``n_chars``.

    Blocks stand in page order with an empty line between them; white space
    inside a block is one space.  A null or empty page has an empty text.
    Repeated rows are extracted alike and count as one page in comparisons, and
    pages without a host are compared with each other.  Other columns are ignored.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_blocks(html) for html in batch["html"]]
            yield batch[["page_id", "url", "host"]].assign(article=[a for a, _ in found], blocks=[b for _, b in found])

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nowhere = np.zeros(0, dtype=np.int64)
        for batch in batches:
            kept = [unique_blocks(list(b), nowhere if p is None else p) for b, p in zip(batch["blocks"], batch["places"])]
            yield batch[["page_id", "url"]].assign(text=["\n\n".join(k) for k in kept])

    picked = pages.selectExpr("bigint(page_id) as page_id", "url", f"{split_url()[0]} as host", "html")
    parsed = materialize(picked.mapInPandas(parse, _BLOCKS), "page-blocks")
    marked = parsed.where("article").selectExpr("page_id", "url", "array_join(blocks, '\\n\\n') as text")
    content = F.expr("md5(md5(host) || array_join(blocks, '\\n'))")
    open_pages = parsed.where("not article").withColumn("page", content)
    distinct = open_pages.select("page", "host", "blocks").dropDuplicates(["page"])
    words = distinct.selectExpr("page", "host", "split(array_join(blocks, ' '), ' ') as words")
    places = repeated_runs(materialize(words, "page-words"))
    compared = open_pages.join(places, "page", "left").mapInPandas(strip, "page_id long, url string, text string")
    return marked.union(compared).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the folder's ``pages`` table."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
