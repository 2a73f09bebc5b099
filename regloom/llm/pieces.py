"""SentencePiece encoding and decoding with a table of pieces.

A text is a row of words, each with the spaces before it, and no piece reaches
over the end of a word.  So every distinct word is encoded once.  Its lattice
has an edge for each substring that is in the piece table, and is folded into
its best path.  The table is as small as the vocabulary: every task holds it and
encodes the words of its own texts, so neither texts nor words are moved.

Which path is best depends on the model.  A unigram model takes the one with
the highest sum of scores (Viterbi).  A BPE model merges neighbours step by
step, the pair with the best piece first, and its result is often not the path
with the highest sum; the fold replays these merges on the edges instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat
from operator import add
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Words up to this length are encoded through the lattice, longer ones by the library.
LATTICE_CHARS = 500
#: Distinct words whose ids are kept at a time; it bounds the memory of a worker.
KEPT_WORDS = 400_000
#: Texts whose ids a task hands on together.
_TEXTS = 256

_WORD = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """The model's pieces: ``piece``, ``id``, ``score``. Its size is that of the vocabulary."""
    loaded = SentencePieceProcessor(model_file=model)
    rows = [
        (loaded.id_to_piece(i), i, loaded.get_score(i))
        for i in range(loaded.get_piece_size())
        if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i))
    ]
    if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece, _, _ in rows):
        raise ValueError("pieces that reach over the end of a word are not supported")
    return spark.createDataFrame(pd.DataFrame(rows, columns=["piece", "id", "score"]), "piece string, id int, score double")


_NO_EDGE = float("-inf")


def _merged(score_of: Callable[[str, float], float], word: str) -> list[str]:
    """Pieces that are left when neighbours are merged, the best piece first and the leftmost of equals.

    Only edges that join two neighbours are looked up.
    """
    parts = list(word)
    scores = list(map(score_of, map(add, word, word[1:]), repeat(_NO_EDGE)))
    while scores:
        best = max(scores)
        if best == _NO_EDGE:
            break
        at = scores.index(best)
        del scores[at]
        joined = parts[at] = parts[at] + parts.pop(at + 1)
        if at:
            scores[at - 1] = score_of(parts[at - 1] + joined, _NO_EDGE)
        if at < len(scores):
            scores[at] = score_of(joined + parts[at + 1], _NO_EDGE)
    return parts


def _highest_sum(score_of: Callable[[str, float], float], longest: int, unknown: float, word: str) -> list[str]:
    """Pieces of the path with the highest sum of scores; a character that is no piece counts ``unknown``."""
    best: list[tuple[float, list[str]]] = [(0.0, [])]
    for end in range(1, len(word) + 1):
        paths = []
        for start in range(max(0, end - longest), end):
            score = score_of(word[start:end], unknown if start == end - 1 else _NO_EDGE)
            paths.append((best[start][0] + score, [*best[start][1], word[start:end]]))
        best.append(max(paths))
    return best[-1][1]


class _PieceIds(dict):
    """Id of each piece as little-endian 32-bit bytes; of other characters, the ids of their UTF-8 bytes."""

    def __init__(self, pieces: pd.DataFrame, first_byte: int):
        super().__init__(zip(pieces["piece"], (pack("<i", i) for i in pieces["id"].tolist())))
        self.first_byte = first_byte

    def __missing__(self, letter: str) -> bytes:
        return b"".join(pack("<i", byte + self.first_byte) for byte in letter.encode())


class _WordIds(dict):
    """Ids of words as little-endian 32-bit bytes, worked out on first use."""

    def __init__(
        self, pieces: pd.DataFrame, unigram: bool = False, first_byte: int = 3, encode_long: Callable[[str], bytes] | None = None
    ):
        self.ids_of = _PieceIds(pieces, first_byte).__getitem__
        score_of = dict(zip(pieces["piece"], pieces["score"].tolist())).get
        longest, unknown = int(pieces["piece"].str.len().max()), float(pieces["score"].min()) - 10
        self.fold = partial(_highest_sum, score_of, longest, unknown) if unigram else partial(_merged, score_of)
        self.encode_long = encode_long
        # No piece reaches over two neighbours that are in none, such as a letter and a comma.
        self.neighbours = {piece[i : i + 2] for piece in pieces["piece"] for i in range(len(piece) - 1)}

    def __missing__(self, word: str) -> bytes:
        if self.encode_long and len(word) > LATTICE_CHARS:
            return self.encode_long(word)
        if len(word) > 1 and word[-2:] not in self.neighbours:
            found = self[word[:-1]] + self[word[-1]]
        else:
            found = b"".join(map(self.ids_of, self.fold(word)))
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found
        return found


def _encoded(rows: DataFrame, column: str, encoder: Callable[[], Callable[[str], bytes]]) -> DataFrame:
    """The first column of ``rows`` and the ``ids`` of the texts in ``column``; each task makes its ``encoder`` once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder()
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                found = [encode_text(text or "") for text in part.column(column).to_pylist()]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=[part.schema.names[0], "ids"])

    kept = rows.schema[0]
    return rows.mapInArrow(run, StructType([kept, StructField("ids", ArrayType(IntegerType()))]))


def encode_words(words: DataFrame, pieces: DataFrame, unigram: bool = False, first_byte: int = 3) -> DataFrame:
    """Piece ids of every distinct word: ``word``, ``ids``.

    ``words`` has one column ``word`` of up to ``LATTICE_CHARS`` characters.
    A character that is no piece becomes the pieces of its UTF-8 bytes, whose
    ids begin at ``first_byte``.
    """
    table = pieces.toPandas()
    return _encoded(words.distinct(), "word", lambda: _WordIds(table, unigram, first_byte).__getitem__)


def is_merge_table(pieces: DataFrame) -> bool:
    """Whether the scores are those of a BPE model: whole numbers that count its merges."""
    return pieces.where("score != floor(score)").isEmpty()


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the same ids as the SentencePiece library gives for each text.

    Null and empty texts have no ids.  Every row is encoded by itself, also
    where rows share an id.  Other columns are ignored.  An empty table gives
    no rows.  Only BPE models are accepted; a unigram model raises an error.
    """
    pieces = piece_table(docs.sparkSession, model)
    if not is_merge_table(pieces):
        raise ValueError("the model is not a BPE model")
    table = pieces.toPandas()

    def encoder() -> Callable[[str], bytes]:
        loaded = SentencePieceProcessor(model_file=model)
        # The library puts a space in front; here it stands behind a line break, which is one piece or more.
        skip = len(loaded.encode("\n"))

        def by_library(word: str) -> bytes:
            return np.array(loaded.encode("\n" + word.replace(SPACE, " "))[skip:], dtype="<i4").tobytes()

        ids_of = _WordIds(table, encode_long=by_library).__getitem__
        return lambda text: b"".join(map(ids_of, _WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else b""

    return _encoded(docs.select(F.col(id_col), F.col(text_col).alias("_text")), "_text", encoder)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the column ``text`` decoded from ``ids``."""
    loaded = SentencePieceProcessor(model_file=model)
    octets = [
        loaded.id_to_piece(i)[3:5] if loaded.is_byte(i) else loaded.id_to_piece(i).replace(SPACE, " ").encode().hex()
        for i in range(loaded.get_piece_size())
    ]
    # One constant for the whole vocabulary, looked up by id.
    table = f"split('{','.join(octets)}', ',')"
    text = f"decode(unhex(array_join(transform(ids, i -> {table}[i]), '')), 'UTF-8')"
    return encoded.withColumn("text", F.expr(f"substr({text}, 2)"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every row of the folder's ``documents`` and decode it again: ``doc_id``, ``ids``, ``text``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), model), model)
