"""Runs of words that repeat with a short period, found with a suffix automaton.

A run with period ``q`` is a stretch in which every word equals the one ``q``
places before it.  The automaton of a text has a state for every set of
repeated stretches that end in the same places, and its suffix links form a
tree.  Going through the text, the states on the path from each new word to
the root are coloured with its place, like an access in a link-cut tree.  The
colours found there tell where the same words ended last.  Where the two ends
are closer together than the words they share, the text repeats with their
distance as its period, and the square is extended to a run.

Only parts of a text that can hold a run go through the automaton: inside a
run of 24 words or more, each eight words also stand one period before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3

_GRAM = 8


def _suffix_automaton(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest stretch and suffix link of every state, and the state of each prefix."""
    length, link, after = [0], [-1], [{}]
    last, prefixes = 0, []
    for symbol in symbols:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        after.append({})
        at = last
        while at >= 0 and symbol not in after[at]:
            after[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = after[at][symbol]
            if length[at] + 1 != length[target]:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                after.append(after[target].copy())
                while at >= 0 and after[at].get(symbol) == target:
                    after[at][symbol] = copy
                    at = link[at]
                link[target] = target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return length, link, prefixes


def _path_tops(length: list[int], link: list[int]) -> list[int]:
    """Top of the preferred path of each state: a path goes on into the largest subtree."""
    order = sorted(range(1, len(length)), key=length.__getitem__)
    size, preferred = [1] * len(length), [0] * len(length)
    for state in reversed(order):
        up = link[state]
        size[up] += size[state]
        if not preferred[up] or size[state] > size[preferred[up]]:
            preferred[up] = state
    top = list(range(len(length)))
    for state in order:
        up = link[state]
        if up and preferred[up] == state:
            top[state] = top[up]
    return top


def repeated_squares(symbols: list[int], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> set[tuple[int, int]]:
    """Start and period of every run with at least ``min_periods`` periods."""
    length, link, prefixes = _suffix_automaton(symbols)
    top = _path_tops(length, link)
    # Colours of a path from its top on: how far each reaches, and the place it stands for.
    colours: list[list[tuple[int, int]]] = [[] for _ in length]
    found = set()
    for end, state in enumerate(prefixes):
        while state:
            path, reach = colours[top[state]], length[state]
            while path:
                shared, before = path[-1]
                covered = min(shared, reach)
                period = end - before
                if covered >= (min_periods - 1) * period and covered + period >= min_words:
                    found.add((end - covered - period + 1, period))
                if shared <= reach:
                    path.pop()
                if shared >= reach:
                    break
            path.append((reach, end))
            state = link[top[state]]
    return found


def _repeating_parts(words: list[bytes], min_words: int, min_periods: int) -> Iterator[tuple[int, int]]:
    """Parts of a text that hold all of its runs, as first word and the word behind the last."""
    gram = min(_GRAM, min_words * (min_periods - 1) // min_periods)
    if len(words) < min_words:
        return
    mixed = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    total = np.zeros(len(words) - gram + 1, dtype=np.uint64)
    for place in range(gram):
        total = total * np.uint64(0x9E3779B97F4A7C15) + mixed[place : place + len(total)]
    order = np.argsort(total, kind="stable")
    same = np.flatnonzero(total[order[1:]] == total[order[:-1]])
    if not len(same):
        return
    distance = np.zeros(len(total), dtype=np.int64)
    distance[order[same + 1]] = order[same + 1] - order[same]
    while True:
        marked = np.flatnonzero(distance)
        if not len(marked):
            return
        breaks = np.flatnonzero(np.diff(marked) > 1)
        first, last = marked[np.r_[0, breaks + 1]], marked[np.r_[breaks, len(marked) - 1]]
        # The words of a run behind its first period fill min_periods - 1 periods at least.
        longest = (last - first + gram) // (min_periods - 1)
        wide = marked[distance[marked] > np.repeat(longest, last - first + 1)]
        if not len(wide):
            break
        distance[wide] = 0
    for start, end, reach in zip(first.tolist(), last.tolist(), longest.tolist()):
        yield max(0, start - reach), end + gram


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    A run has at least ``min_words`` words and ``min_periods`` periods (two or
    more), and neither neighbour continues its period.
    """
    found = set()
    for first, behind in _repeating_parts(words, min_words, min_periods):
        numbers: dict[bytes, int] = {}
        symbols = [numbers.setdefault(word, len(numbers)) for word in words[first:behind]]
        for start, period in repeated_squares(symbols, min_words, min_periods):
            start += first
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            found.add((start, period))
    runs = []
    for start, period in sorted(found):
        end = start + period
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        runs.append((start, end - start, period))
    return runs


def collapse_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run its first period stays."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def periodic_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    min_periods: int = MIN_PERIODS,
) -> DataFrame:
    """Runs of every text and the text without their repeats, one row for each input row.

    ``runs`` lists ``start`` (a word number, from 0), ``length`` and ``period``
    in words; ``collapsed`` joins the words that stay with single spaces.
    Words are separated by ASCII white space.

    Null and empty texts have no runs and an empty ``collapsed``.  Repeated
    rows and rows with a null id are treated like any other, other columns are
    ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch["text"]:
                words = (text or "").encode("utf-8", "surrogatepass").split()
                found = find_runs(words, min_words, min_periods)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                collapsed.append(b" ".join(collapse_runs(words, found)).decode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"id": batch["id"], "runs": runs, "collapsed": collapsed})

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return picked.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest ratio of length to period; of
    equal ones the first, then the one with the shortest period.
    """
    better = "a.length * b.period > b.length * a.period"
    equal = "a.length * b.period = b.length * a.period"
    first = "(a.start < b.start or a.start = b.start and a.period < b.period)"
    top = F.expr(f"array_sort(runs, (a, b) -> case when {better} or {equal} and {first} then -1 else 1 end)[0]")
    lines = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')"
    return periodic_runs(docs).withColumn("top", F.when(F.size("runs") > 0, top)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.expr(f"sha2(cast({lines} as binary), 256)").alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
