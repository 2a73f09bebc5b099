"""Best-fit packing of tokenized documents into sequences of fixed length.

Best-fit decreasing puts the longest pieces first, each into the open sequence
that it fills best.  Which sequence that is depends only on how much room is
left in it, so the plan is made for lengths instead of documents: the driver
sees the number of pieces of each length, which is at most one number for
every possible length, whatever the size of the corpus.  A segment tree over
the remaining capacities finds the tightest fit in logarithmic time, and all
pieces of one length that meet equally filled sequences are placed in one step.

A step covers a range of pieces and a range of sequences, so every task can
look up the place of its own pieces from their rank among pieces of the same
length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regloom.llm.subwords import worker_encoder
from regloom.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Parts into which pieces of one length are split while they are numbered.
RANK_PARTS = 256

#: Tokens that a task gathers before it passes them on.
BATCH_TOKENS = 1 << 19

_PIECE = "piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree.

    Sequences with the same capacity are held as ranges of sequence numbers.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.size)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def _mark(self, capacity: int) -> None:
        node = capacity + self.size
        self.filled[node] = bool(self.ranges[capacity])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """Smallest remaining capacity of at least ``length``, if any sequence has it."""
        node = length + self.size
        if self.filled[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.filled[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None

    def add(self, capacity: int, first: int, count: int) -> None:
        if capacity:
            self.ranges[capacity].append((first, count))
            self._mark(capacity)

    def take(self, capacity: int, most: int) -> tuple[int, int]:
        """Remove up to ``most`` sequences with this capacity: the first one and their number."""
        first, count = self.ranges[capacity].pop()
        if count > most:
            self.ranges[capacity].append((first + most, count - most))
        self._mark(capacity)
        return first, min(count, most)


def plan_packing(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    The result has for each length an array with the columns first rank,
    first sequence and offset: the pieces from this rank on, up to the next
    row's, go to successive sequences at this offset.
    """
    sequences, opened, plan = OpenSequences(capacity), 0, {}
    for length in sorted(counts, reverse=True):
        rank, steps = 0, []
        while rank < counts[length]:
            left = counts[length] - rank
            room = sequences.tightest(length)
            if room is None:
                # Each new sequence takes as many pieces of this length as it holds.
                room, placed = capacity, max(1, left // (capacity // length))
                first, opened = opened, opened + placed
            else:
                first, placed = sequences.take(room, left)
            steps.append((rank, first, capacity - room))
            sequences.add(room - length, first, placed)
            rank += placed
        plan[length] = np.array(steps, dtype=np.int64)
    return plan


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize every text, append ``end_id`` and cut what exceeds ``capacity``.

    One row for each piece: ``id_col``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` and, if asked for, the
    ``ids``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer)
        end = np.array([end_id], dtype="<u4")
        rows, held = [], 0

        def frame() -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = np.concatenate([encoder.encode(text), end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part), *([part.view("<i4")] if with_ids else [])))
                held += len(ids)
                if held > BATCH_TOKENS:
                    yield frame()
                    rows, held = [], 0
        if rows:
            yield frame()

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {_PIECE}" + ", ids array<int>" * with_ids
    return picked.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def _ranked(pieces: DataFrame, id_col: str) -> DataFrame:
    """Number the pieces of each length from 0, without bringing them together."""
    parted = pieces.withColumn("part", F.pmod(F.xxhash64(id_col, "piece"), F.lit(RANK_PARTS)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "part").orderBy(id_col, "piece", "start", "ids_crc32")
    numbered = parted.withColumn("row", F.row_number().over(within) - 1)
    return numbered.join(before, ["length", "part"]).withColumn("rank", F.col("row") + F.col("before")).drop(
        "row", "before", "part"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, without gaps.

    ``pieces`` are read twice, so they should be stored.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_packing(counts, capacity)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence = np.zeros(len(batch), dtype=np.int64)
            offset = np.zeros(len(batch), dtype=np.int64)
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            for length in np.unique(lengths):
                steps, rows = plan[int(length)], np.flatnonzero(lengths == length)
                step = steps[np.searchsorted(steps[:, 0], ranks[rows], side="right") - 1]
                sequence[rows] = step[:, 1] + ranks[rows] - step[:, 0]
                offset[rows] = step[:, 2]
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    ranked = _ranked(pieces, id_col).select(*pieces.columns, "rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and pack them: the columns of :func:`token_pieces`, ``sequence_id`` and ``offset``.

    Null and empty texts are one piece that holds the end id.  Repeated rows
    are packed as often as they occur, rows with a null id as well.  Only
    documents longer than a sequence are cut.  Other columns are ignored, and
    an empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer, capacity, with_ids=with_ids)
    if not with_ids:
        return pack_pieces(materialize(pieces, "pieces"), capacity)
    # Only lengths decide where a piece goes, so the ids stay behind and are joined to their places.
    stored = materialize(pieces.withColumn("stored_no", F.monotonically_increasing_id()), "pieces")
    places = pack_pieces(stored.drop("ids"), capacity).select("stored_no", "sequence_id", "offset")
    return stored.join(places, "stored_no").select(*pieces.columns, "sequence_id", "offset")


def word_tokenizer() -> str:
    """Path of the lower-casing word tokenizer among the tokenizer files."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the folder's whole ``documents`` table into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), word_tokenizer())
