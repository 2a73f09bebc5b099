"""Byte-level BPE encoding and decoding by a file of token ranks.

The file lists the bytes of every token and its rank, which is also its id.
The ``tokenizers`` library works on characters, so each of the 256 byte values
stands for one visible character, and the ranks are turned into its vocabulary
and merges.  Texts arrive in Arrow batches.  They are cut where no token can
reach over, in front of a single space, and each distinct word of a batch goes
to the library once.

Decoding looks up the bytes of each token and joins them.  Tokens can end
inside a character, so a character counts for the token that completes it.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from collections.abc import Iterator
from functools import cached_property
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: How a text is split before pairs are merged: contractions, words, numbers, other characters, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Words whose ids a worker keeps; it bounds the worker's memory.
KEPT_WORDS = 600_000
LONGEST_KEPT = 64
#: Bytes of text, or tokens, that a worker holds as Python objects at a time.
SLICE = 1 << 21

# A space in front of a word belongs to the word's first token.
_WORD_START = re.compile(r"(?= \S)")
_WIDE_SPACE = re.compile(r" (?=\s|\Z)")
# Tokens do not reach from letters into a comma or full stop, nor over a single line break.
_INSIDE = re.compile(r"(?<=[a-zß-öø-ÿ])(?=[,.])|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")


def byte_characters() -> dict[int, str]:
    """One visible character for each byte: itself where it has one, else those from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Bytes and rank of every token of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges the neighbours with the lowest joint rank first.

    Two neighbours may be merged whenever their joint bytes are a token, so
    every way to split a token in two becomes a merge, in the order of ranks.
    """
    letters = byte_characters()
    names = {token: "".join(map(letters.__getitem__, token)) for token in ranks}
    merges = [
        (names[token[:i]], names[token[i:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for i in range(1, len(token))
        if token[:i] in names and token[i:] in names
    ]
    vocabulary = {name: ranks[token] for token, name in names.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class BytePairCodec:
    """Encodes texts to token ids and gives the bytes of ids."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.token_bytes = {rank: token for token, rank in read_ranks(path).items()}
        # Bytes by id, and none at the end for ids without a token.
        self.table = pa.array([self.token_bytes.get(i, b"") for i in range(max(self.token_bytes) + 2)], pa.binary())
        # Ids of words, each with the space in front of it.
        self.kept: dict[str, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return tokenizer_from_ranks({token: rank for rank, token in self.token_bytes.items()}, self.pattern)

    def _learn(self, words: set[str]) -> None:
        """Find the ids of new words; their parts may be known."""
        parts = {word: _INSIDE.split(word) for word in words}
        new = list(set().union(*parts.values()) - self.kept.keys())
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.kept.update((part, pack(f"<{len(ids)}i", *ids)) for part, ids in zip(new, (e.ids for e in found)))
        for word, split in parts.items():
            if len(split) > 1:
                self.kept[word] = b"".join(map(self.kept.__getitem__, split))

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as 32-bit integers; none for a null or empty text."""
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        words = [
            _WORD_START.split(text) if "\0" in text or _WIDE_SPACE.search(text) else text.replace(" ", "\0 ").split("\0")
            for text in (text or "" for text in texts)
        ]
        new = set().union(*words) - self.kept.keys()
        self._learn(new)
        ids = [np.frombuffer(b"".join(map(self.kept.__getitem__, split)), dtype="<i4") for split in words]
        if any(len(word) > LONGEST_KEPT for word in new):
            self.kept = {word: known for word, known in self.kept.items() if len(word) <= LONGEST_KEPT}
        return ids

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; ids without a token and null lists have none."""
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        last = len(self.table) - 1
        taken = self.table.take(pa.array(np.where((flat >= 0) & (flat < last), flat, last)))
        # The bytes of all tokens lie behind each other; a document ends where its last token does.
        _, token_ends, data = taken.buffers()
        bounds = np.frombuffer(token_ends, dtype=np.int32)[ends] if len(flat) else np.zeros(len(ends), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), data])

    def character_spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of every token and the one behind its last.

        Tokens that share a character through its bytes all cover it.
        """
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum([len(self.token_bytes[i]) for i in ids.tolist()], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ids)]
        return character[starts], character[ends - 1] + 1


def worker_codec(path: str, pattern: str) -> BytePairCodec:
    """The codec of this worker process, kept between tasks with the tokenizer library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    kept = vars(tokenizers).setdefault("_byte_pair_codecs", {})
    if (path, pattern) not in kept:
        kept[path, pattern] = BytePairCodec(path, pattern)
    return kept[path, pattern]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *arrays]).astype(np.int32))


def _slices(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts whose ``sizes`` add up to about ``SLICE``, or hold one row."""
    sizes = sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // SLICE
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def encode_documents(
    docs: DataFrame,
    ranks: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    with_spans: bool = False,
) -> DataFrame:
    """Token ids of every text: ``id_col`` and ``ids``, one row for each input row.

    ``ranks`` is the path of the rank file.  With ``with_spans`` the arrays
    ``starts`` and ``ends`` give the characters that each token covers.

    Null and empty texts have no ids.  Repeated rows and rows with a null id
    are encoded like any other, other columns are ignored, and an empty table
    gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(ranks, pattern)
        for batch in (part for whole in batches for part in _slices(whole, pc.binary_length(whole.column("text")))):
            texts = batch.column("text").to_pylist()
            ids = codec.encode_batch(texts)
            columns = {"id": batch.column("id"), "ids": _lists(ids)}
            if with_spans:
                spans = [codec.character_spans(t or "", i) if len(i) else (i, i) for t, i in zip(texts, ids)]
                columns |= {"starts": _lists([s for s, _ in spans]), "ends": _lists([e for _, e in spans])}
            yield pa.RecordBatch.from_pydict(columns)

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    spans = ", starts array<int>, ends array<int>" * with_spans
    return picked.mapInArrow(run, f"id {kind}, ids array<int>{spans}").withColumnRenamed("id", id_col)


def decode_documents(
    encoded: DataFrame, ranks: str, id_col: str = "doc_id", ids_col: str = "ids", with_texts: bool = False
) -> DataFrame:
    """The bytes behind every list of ids: ``id_col``, ``ids`` and ``decoded``.

    With ``with_texts`` the array ``texts`` holds the text that each token
    completes: a character split between tokens belongs to the last of them,
    and bytes that form no character read as U+FFFD.

    Null and empty lists give no bytes, and ids that the rank file lacks are
    passed over.
    """

    def completed(codec: BytePairCodec, ids: list[int] | None) -> list[str]:
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [codec.token_bytes.get(token, b"") for token in ids or []]
        return [characters.decode(part, final=i == len(parts)) for i, part in enumerate(parts, start=1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(ranks, SPLIT_PATTERN)
        for batch in (part for whole in batches for part in _slices(whole, pc.list_value_length(whole.column("ids")))):
            columns = {
                "id": batch.column("id"),
                "ids": batch.column("ids"),
                "decoded": codec.decode_batch(batch.column("ids")),
            }
            if with_texts:
                columns["texts"] = pa.array([completed(codec, ids) for ids in batch.column("ids").to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_pydict(columns)

    picked = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = picked.schema["id"].dataType.simpleString()
    schema = f"id {kind}, ids array<int>, decoded binary" + ", texts array<string>" * with_texts
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def multilingual_ranks() -> str:
    """Path of the rank file for many languages among the tokenizer files."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the folder's whole ``documents`` table: digests of ids and of decoded bytes."""
    ranks = multilingual_ranks()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_documents(encode_documents(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
