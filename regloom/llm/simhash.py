"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Every document gets a 64-bit fingerprint, and documents whose fingerprints
differ in a few bits belong together.  Comparing all fingerprints with each
other does not scale, so each one is first described by its Hamming distances
to a fixed set of reference fingerprints, the pivots.  By the triangle
inequality, two fingerprints at distance ``d`` differ by at most ``d`` in
every such coordinate.

The pivots are spread over bands of bits and measured inside their band.  Two
fingerprints that differ in at most ``d`` bits agree entirely on all but ``d``
bands, and so have the same coordinates there.  That turns the search into an
equality join on the coordinates of every choice of bands; the remaining
coordinates discard most of the pairs found, and the exact distance decides.
No pair within the distance is missed.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom.llm.components import connected_components
from regloom.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
PIVOTS_PER_BAND = 8

_BITS = 64
_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer.

    Words are separated by ASCII white space and compared without regard to
    the case of A-Z.  Each run of ``shingle_words`` words votes with its
    XXH64; a bit is set if more than half of the votes set it.  A shorter
    text is one run, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digest = xxhash.xxh64_intdigest
    votes = np.array([digest(b" ".join(run), _SEED) for run in runs], dtype="<u8")
    ones = np.zeros(_BITS, dtype=np.int64)
    for start in range(0, len(votes), 1 << 16):
        block = votes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    bits = np.packbits(ones * 2 > len(votes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id`` (named as ``id_col``) and ``bits``, the fingerprint, of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [text_fingerprint(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "bits": np.array(bits, dtype=np.int64)})

    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return picked.mapInPandas(run, "id long, bits long").select(F.col("id").alias(id_col), "bits")


def _bands(count: int) -> list[int]:
    """Masks that share the 64 bits out as evenly as possible, neighbours together."""
    edges = [_BITS * i // count for i in range(count + 1)]
    return [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def _pivot_distances(bands: int) -> str:
    """SQL array with one value for each band: the distances to its pivots, a byte each."""
    draw = random.Random(_SEED)
    packed = []
    for mask in _bands(bands):
        pivots = [_signed(draw.getrandbits(_BITS) & mask) for _ in range(PIVOTS_PER_BAND)]
        distances = (
            f"shiftleft(bigint(bit_count((bits ^ {pivot}L) & {_signed(mask)}L)), {8 * i})"
            for i, pivot in enumerate(pivots)
        )
        packed.append(" | ".join(distances))
    return f"array({', '.join(packed)})"


def _largest_difference(x: str, y: str) -> str:
    """SQL for the largest difference between the pivot distances packed in two values."""
    return "greatest({})".format(
        ", ".join(f"abs((shiftright({x}, {8 * i}) & 255) - (shiftright({y}, {8 * i}) & 255))" for i in range(PIVOTS_PER_BAND))
    )


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs of distinct fingerprints ``a < b`` that differ in at most ``max_bits`` bits.

    ``prints`` holds distinct values in the column ``bits``.  A fingerprint
    appears once for each choice of bands, and shares a key only with those
    that look the same from all pivots of these bands.
    """
    bands = max_bits + 4
    choices = ", ".join(
        f"struct({number} as number, array({', '.join(str(i) for i in range(bands) if i not in free)}) as same, "
        f"array({', '.join(map(str, free))}) as free)"
        for number, free in enumerate(combinations(range(bands), max_bits))
    )
    table = prints.selectExpr("bits", f"{_pivot_distances(bands)} as seen", f"explode(array({choices})) as c").selectExpr(
        "bits",
        "xxhash64(c.number, transform(c.same, i -> seen[i])) as key",
        "transform(c.free, i -> seen[i]) as rest",
    )
    left = table.selectExpr("key", "bits as a", "rest as rest_a")
    right = table.selectExpr("key", "bits as b", "rest as rest_b")
    close = F.expr(
        f"a < b and array_max(zip_with(rest_a, rest_b, (x, y) -> {_largest_difference('x', 'y')})) <= {max_bits}"
        f" and bit_count(a ^ b) <= {max_bits}"
    )
    # Each fingerprint is here many times, which Spark's size estimate leaves out, so it would send the whole table to every task.
    return left.join(right.hint("merge"), (left.key == right.key) & close).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group of every document: ``id_col``, ``fingerprint``, ``component_id``.

    ``fingerprint`` is 16 hex digits.  Documents are linked when their
    fingerprints differ in at most ``max_bits`` bits, and ``component_id`` is
    the smallest id that can be reached over links, the document's own
    included.

    Null and empty texts have fingerprint 0 and are linked with each other.
    Repeated rows are kept and get the same group.  A row with a null id
    never names a group; if no row of its group has an id, ``component_id``
    is null.  Other columns are ignored, and an empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min(id_col).alias("first_id")), "fingerprint-groups")
    found = connected_components(near_fingerprints(distinct, max_bits))
    # All of these tables grow with the documents, so none is sent to every task.
    members = distinct.join(found.hint("merge"), distinct.bits == found.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("group")
    )
    names = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = members.join(names.hint("merge"), "group").select("bits", "component_id")
    return prints.join(named.hint("merge"), "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Documents without an id are kept.  Rows that share an id are documents of
    their own: one stays if they are in the same group, and each group keeps
    its own if they are not.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, "_row", text_col).select("_row", F.col("component_id").alias("_group"))
    named = rows.where(F.col(id_col).isNotNull()).select("_row", F.col(id_col).alias("_id"))
    # Every document has a row here: merged, so that they don't all pass through the driver.
    first = groups.join(named.hint("merge"), "_row").groupBy("_group").agg(F.min(F.struct("_id", "_row")).alias("first"))
    kept = first.select("first._row").union(rows.where(F.col(id_col).isNull()).select("_row"))
    return rows.join(kept.hint("merge"), "_row", "left_semi").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every row of the folder's ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
