"""Token-id files that give any token or document without decoding a block.

Ids are stored as directly addressable codes.  The lowest eight bits of every
id form the first level.  A bitmap beside it marks the ids that have more
bits; the next eight bits of those, in the same order, form the second level,
and so on.  A rank directory counts the marked ids before every 512th
position, so the place of an id in the next level is one lookup and the count
of a few bits.  Frequent tokens have small ids in most vocabularies and take
one byte.

A data set is a folder: ``data/`` holds the files, and ``manifest`` is a table
with one row for each of them.  Tasks write under names of their own, and only
the files of tasks that completed are listed, so repeated and lost tasks leave
the data set whole.

Layout of a file, in little-endian numbers::

    8 bytes   magic
    int64     documents, tokens, levels; then the ids in each level
    int64     id of each document
    int64     place of each document's first token, and the number of tokens
    level     low bytes, bitmap, rank directory (uint32); once for each level
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regloom.llm.subwords import worker_encoder
from regloom.session import scratch_folder

MAGIC = b"TOKENS\x00\x01"
RANK_STEP = 512
#: Tokens that a task gathers before it writes a file.
FILE_TOKENS = 1 << 23
END_ID = 2

_MANIFEST = "file string, first_doc long, documents long, tokens long, bytes long"


def _levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Low bytes, bitmap and rank directory of each level."""
    levels = []
    while True:
        more = ids > 255
        counts = np.add.reduceat(more, np.arange(0, len(ids), RANK_STEP), dtype=np.int64) if len(ids) else []
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(ids) else np.empty(0)
        levels.append((ids.astype(np.uint8), np.packbits(more, bitorder="little"), ranks.astype("<u4")))
        ids = ids[more] >> 8
        if not len(ids):
            return levels


def pack_tokens(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    """Content of one file with the given documents, in their order."""
    lengths = np.array([len(d) for d in documents], dtype="<i8")
    ids = np.concatenate(documents) if documents else np.empty(0, dtype="<u4")
    levels = _levels(ids)
    head = [len(documents), len(ids), len(levels), *(len(low) for low, _, _ in levels)]
    parts = [MAGIC, np.array(head, dtype="<i8"), np.array(doc_ids, dtype="<i8"), np.cumsum([0, *lengths], dtype="<i8")]
    for level in levels:
        parts += level
    return b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts)


class TokenFile:
    """Random access to a file of tokens.

    ``read(position, size)`` returns bytes of the file, so it can stay in a
    remote store or in memory.
    """

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        if read(0, 8) != MAGIC:
            raise ValueError("not a token file")
        self.documents, self.tokens, levels = (int(x) for x in self._numbers(8, 3, "<i8"))
        self._sizes = self._numbers(32, levels, "<i8").tolist()
        self._ids_at = 32 + 8 * levels
        at = self._ids_at + 8 * (2 * self.documents + 1)
        self._levels = []
        for size in self._sizes:
            bitmap = at + size
            ranks = bitmap + (size + 7) // 8
            self._levels.append((at, bitmap, ranks))
            at = ranks + 4 * -(-size // RANK_STEP)

    def _numbers(self, at: int, count: int, kind: str) -> np.ndarray:
        return np.frombuffer(self._read(at, count * np.dtype(kind).itemsize), dtype=kind)

    def doc_ids(self) -> np.ndarray:
        return self._numbers(self._ids_at, self.documents, "<i8")

    def doc_starts(self) -> np.ndarray:
        """Place of each document's first token, and behind them the number of tokens."""
        return self._numbers(self._ids_at + 8 * self.documents, self.documents + 1, "<i8")

    def _marks(self, bitmap: int, start: int, end: int) -> np.ndarray:
        """Bits ``start`` to ``end`` of a bitmap."""
        packed = self._numbers(bitmap + start // 8, (end + 7) // 8 - start // 8, "u1")
        return np.unpackbits(packed, bitorder="little")[start % 8 : start % 8 + end - start]

    def slice(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Tokens ``start`` to ``end`` of the file, as far as it has them."""
        end = min(end, self._sizes[level])
        if start >= end:
            return np.empty(0, dtype="<u4")
        low, bitmap, ranks = self._levels[level]
        ids = self._numbers(low + start, end - start, "u1").astype("<u4")
        more = self._marks(bitmap, start, end).astype(bool)
        if more.any():
            step = start // RANK_STEP
            before = int(self._numbers(ranks + 4 * step, 1, "<u4")[0])
            before += int(self._marks(bitmap, step * RANK_STEP, start).sum())
            ids[more] |= self.slice(before, before + int(more.sum()), level + 1) << 8
        return ids


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("/") else folder.replace(":", "://", 1))


def open_token_file(path: str) -> TokenFile:
    """A token file in any store that pyarrow reaches; only the parts asked for are read."""
    store, name = _store(path)
    opened = store.open_input_file(name)
    return TokenFile(lambda at, size: opened.read_at(size, at))


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending order of ``id_col``.

    ``folder`` must be new and shared by all executors; the result is its
    manifest.  Null and empty texts have only the end id.  Rows that repeat an
    id are all written, in the order of their texts.  A null id is stored as
    the smallest integer and comes first.  Other columns are ignored; an empty
    table gives an empty manifest.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer)
        end = np.array([end_id], dtype="<u4")
        store, root = _store(f"{folder}/data")
        ids: list[int] = []
        tokens: list[np.ndarray] = []
        held = 0

        def flush() -> pd.DataFrame:
            content = pack_tokens(ids, tokens)
            name = f"{uuid.uuid4().hex}.tokens"
            store.create_dir(root, recursive=True)
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(content)
            row = {"file": name, "first_doc": ids[0], "documents": len(ids), "tokens": held, "bytes": len(content)}
            return pd.DataFrame([row])

        for batch in batches:
            for doc_id, text in zip(batch["id"].tolist(), batch["text"]):
                document = np.concatenate([encoder.encode(text), end])
                if ids and held + len(document) > file_tokens and ids[-1] != doc_id:
                    yield flush()
                    ids, tokens, held = [], [], 0
                ids.append(doc_id)
                tokens.append(document)
                held += len(document)
        if ids:
            yield flush()

    smallest = -(1 << 63)
    ordered = (
        docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(smallest)).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    ordered.mapInPandas(run, _MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a data set: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the CRC-32 of the document's ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(f"{folder}/data")
        for batch in batches:
            for name, before in zip(batch["file"], batch["before"].tolist()):
                with store.open_input_file(f"{root}/{name}") as opened:
                    content = opened.read_buffer()
                held = memoryview(content)
                file = TokenFile(lambda at, size, held=held: bytes(held[at : at + size]))
                starts = file.doc_starts()
                ids = file.slice(0, file.tokens)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pd.DataFrame(
                    {
                        "doc_id": file.doc_ids(),
                        "start": before + starts[:-1],
                        "n_tokens": np.diff(starts),
                        "ids_crc32": np.array(sums, dtype=np.int64),
                    }
                )

    # One row for each file, not for each document.
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/manifest").select(
        "file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")
    )
    read = files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file").mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the folder's ``documents`` as a token data set and read its documents back."""
    target = scratch_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), target, tokenizer)
    return read_documents(spark, target)
