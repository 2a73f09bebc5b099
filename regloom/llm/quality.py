"""Quality rules for documents, led by how far they stray from their language.

A document is compared with all documents of its language in two ways: by the
shares of character classes (capitals, digits, symbols and so on) and by the
shares of the language's most common words.  The measure is the Jensen-Shannon
distance, from 0 for equal shares to 1 for nothing in common.  Shouted text,
tables, symbol noise and word lists stray far in one of them, running prose in
neither.  A short text has few words to compare, so each test has a least
length.  The less text a language has, the less it can tell of what is usual in
it, and the less a document is held to have strayed.

Documents that are too short or repeat themselves fail before that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules."""

    min_words: int = 10
    max_repeated_percent: int = 20
    max_class_distance: float = 0.3
    max_word_distance: float = 0.5
    min_words_for_classes: int = 30
    min_words_for_common: int = 50


#: Common words that describe a language.
COMMON_WORDS = 100
#: Weight of the judged text itself in what is usual for its language, in words.
OWN_WEIGHT = 1_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000

REPEAT_WINDOW = 5

_SPACES = b"\t\n\x0b\x0c\r "
_SYMBOLS = b"#*$%&|<>"
_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    _SPACES,
    b".,;:!?'\"()-",
)
_OTHER_ASCII, _NOT_ASCII, _INSIDE = len(_CLASSES), len(_CLASSES) + 1, len(_CLASSES) + 2


def _class_of_bytes() -> np.ndarray:
    """Class of every byte; bytes inside a character are put aside."""
    table = np.full(256, _OTHER_ASCII)
    for number, members in enumerate(_CLASSES):
        table[list(members)] = number
    table[0xC0:] = _NOT_ASCII
    table[0x80:0xC0] = _INSIDE
    return table


_CLASS = _class_of_bytes()
#: The rows of the class counts in the table of references have no word.
_REFERENCE = "lang string, word binary, class int, n long"
_FEATURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "class_distance double, word_distance double"
)


def _byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)


def _class_counts(byte_counts: np.ndarray) -> np.ndarray:
    return np.bincount(_CLASS, weights=byte_counts, minlength=_INSIDE + 1)[:_INSIDE]


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in runs of ``window`` words found at least twice."""
    places = len(words) - window + 1
    if places < 2:
        return 0
    # Runs are compared by a 64-bit mix of their words' hashes.
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    mixed = np.zeros(places, dtype=np.uint64)
    for i in range(window):
        mixed = (mixed ^ hashes[i : i + places]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(mixed, twice).astype(np.int64)
    covered = np.concatenate([found, np.zeros(window, dtype=np.int64)]).cumsum()
    covered[window:] -= covered[:-window].copy()
    return int((covered[: len(words)] > 0).sum())


def js_distance(counts: np.ndarray, reference: np.ndarray, trust: float = 1.0) -> float:
    """Jensen-Shannon distance (base 2) between two histograms; 0 if one is empty.

    ``trust`` is the share of ``reference`` in what ``counts`` are compared
    with; the rest are the counts themselves.
    """
    if not counts.sum() or not reference.sum():
        return 0.0
    p, q = counts / counts.sum(), reference / reference.sum()
    q = trust * q + (1 - trust) * p
    middle = (p + q) / 2
    entropy = sum(float((x[x > 0] * np.log2(x[x > 0] / middle[x > 0])).sum()) for x in (p, q))
    return float(np.sqrt(max(0.0, entropy / 2)))


def language_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often every word and every character class occurs in each language.

    Every word of every document counts; tasks add up their own first.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}
        classes: dict[str, np.ndarray] = {}

        def counted() -> pd.DataFrame:
            rows = [(lang, w, None, n) for lang, found in words.items() for w, n in found.items()]
            rows += [(lang, None, c, int(n)) for lang, found in classes.items() for c, n in enumerate(found)]
            words.clear()
            classes.clear()
            return pd.DataFrame(rows, columns=["lang", "word", "class", "n"]).astype({"class": "Int32"})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                content = (text or "").encode("utf-8", "surrogatepass")
                words.setdefault(lang, Counter()).update(content.lower().split())
                classes[lang] = classes.get(lang, 0) + _class_counts(_byte_counts(content))
            if sum(map(len, words.values())) > COUNTED_WORDS:
                yield counted()
        if words:
            yield counted()

    picked = docs.select(F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), F.col(text_col).alias("text"))
    return picked.mapInPandas(run, _REFERENCE).groupBy("lang", "word", "class").agg(F.sum("n").alias("n"))


@dataclass
class Reference:
    """What a language looks like: class counts, common words and their counts, all others last."""

    classes: np.ndarray
    words: dict[bytes, int] = field(default_factory=dict)
    counts: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def distances(self, classes: np.ndarray, words: list[bytes]) -> tuple[float, float]:
        place, others = self.words.get, len(self.words)
        found = np.bincount([place(w, others) for w in words], minlength=others + 1) if words else np.zeros(others + 1)
        trust = self.counts.sum() / (self.counts.sum() + OWN_WEIGHT)
        return js_distance(classes, self.classes, trust), js_distance(found, self.counts, trust)


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, Reference]:
    """A reference for each language; documents without one count as a language named ``""``.

    What reaches the driver grows with the number of languages only: the common
    words and the classes of each.
    """
    counts = language_counts(docs, text_col, lang_col).persist()
    words = counts.where("word is not null")
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = words.withColumn("place", F.row_number().over(first)).where(F.col("place") <= COMMON_WORDS)
    references: dict[str, Reference] = {}
    for row in counts.where("class is not null").collect():
        reference = references.setdefault(row["lang"], Reference(np.zeros(_INSIDE)))
        reference.classes[row["class"]] = row["n"]
    total = {r["lang"]: r["total"] for r in words.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    found: dict[str, list] = {}
    for row in common.orderBy("place").collect():
        found.setdefault(row["lang"], []).append((bytes(row["word"]), row["n"]))
    for lang, listed in found.items():
        references[lang].words = {w: i for i, (w, _) in enumerate(listed)}
        shares = [n for _, n in listed]
        references[lang].counts = np.array([*shares, total[lang] - sum(shares)], dtype=float)
    counts.unpersist()
    return references


def describe(text: str | None, reference: Reference) -> tuple:
    """The measures of one text, in the order of the feature columns."""
    content = (text or "").encode("utf-8", "surrogatepass")
    words = content.split()
    by_byte = _byte_counts(content)
    classes = _class_counts(by_byte)
    lines = [line for line in content.split(b"\n") if line.strip()]
    return (
        len(words),
        int(classes.sum() - by_byte[list(_SPACES)].sum()),
        int(by_byte[list(_SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        *reference.distances(classes, [w.lower() for w in words]),
    )


def judge_quality(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rules: QualityRules = QualityRules()
) -> DataFrame:
    """``docs`` with the measures of every text, ``base_failed`` and ``kept``.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``class_distance``, ``word_distance``, ``base_failed``
    (too short or repeating itself) and ``kept``.  They take the place of
    columns with the same names.

    Words are separated by ASCII white space.  A null text has no words and
    fails like an empty one.  Documents without a language are compared with
    each other.  Repeated rows are judged alike, and an empty table gives no
    rows.
    """
    references = language_references(docs, text_col, lang_col)

    @F.pandas_udf(_FEATURES)
    def features(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = [describe(text, references[lang]) for text, lang in zip(texts, langs)]
        return pd.DataFrame(rows, columns=[f.split()[0] for f in _FEATURES.split(", ")])

    measured = docs.withColumn("_m", features(F.col(text_col), F.coalesce(F.col(lang_col), F.lit(""))))
    names = [f.split()[0] for f in _FEATURES.split(", ")]
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")
    )
    strays = (
        (F.col("n_words") >= rules.min_words_for_classes) & (F.col("class_distance") > rules.max_class_distance)
    ) | ((F.col("n_words") >= rules.min_words_for_common) & (F.col("word_distance") > rules.max_word_distance))
    measured = measured.withColumns({n: F.col(f"_m.{n}") for n in names}).drop("_m")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~strays)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every row of the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge_quality(docs).drop("text", "lang")
