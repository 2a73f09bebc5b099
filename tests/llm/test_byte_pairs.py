"""Byte-level BPE against the rank library, and its round trip."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from regloom.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, decode_documents, encode_documents, encoded_documents, read_ranks


@pytest.fixture(scope="module")
def ranks(tokenizers_dir) -> str:
    return os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


@pytest.fixture(scope="module")
def codec(ranks) -> BytePairCodec:
    return BytePairCodec(ranks)


# Made-up texts: spaces of all kinds, contractions, scripts, emoji, control strings.
ODD_TEXTS = [
    "", None, " ", "  ", "a", " a", "a ", "a  b   c\n\n d\t e", "it's they'LL we'd", "日本語のテキスト 漢字", "𝒳 👩‍👩‍👧 é é",
    "ababababa abaaba", "x  y z \x1c\x1f \x85 q", "<|endoftext|> 50256", "no-space" * 3000, "1234567 12,5 ٣٤", "word " * 5000, "tab\t x\t  y \tz \n q\n\n r\ns.\nt\0 u",
]


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\tab'sé日1,. \x1c"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_gets_the_ids_of_the_rank_library(codec, plain, text):
    (ids,) = codec.encode_batch([text])
    assert ids.tolist() == plain.encode_ordinary(text)
    assert codec.decode_batch(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [text.encode()]


def test_odd_texts_come_back(spark, ranks, plain):
    rows = [(i, text, "own ids") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", None), (3, "  ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_documents(docs, ranks, with_spans=True)
    found = sorted((r.doc_id is None, r.doc_id or 0, tuple(r.ids)) for r in encoded.collect())
    assert found == sorted((i is None, i or 0, tuple(plain.encode_ordinary(t or ""))) for i, t, _ in rows)
    decoded = decode_documents(encoded, ranks).collect()
    assert sorted(bytes(r.decoded) for r in decoded) == sorted((t or "").encode() for _, t, _ in rows)
    assert encode_documents(docs.limit(0), ranks).count() == 0


def test_characters_split_between_tokens(spark, ranks):
    text = "a 𝒳𝒴 漢"
    encoded = encode_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks, with_spans=True)
    row = encoded.first()
    assert (row.starts[0], row.ends[-1]) == (0, len(text))
    assert all(start < end and start <= after for start, end, after in zip(row.starts, row.ends, [*row.starts[1:], len(text)]))
    texts = decode_documents(encoded, ranks, with_texts=True).first().texts
    assert "".join(texts) == text and "" in texts
    cut = spark.createDataFrame([(1, row.ids[:2]), (2, None), (3, [-5, 10**6])], "doc_id long, ids array<int>")
    found = {r.doc_id: (bytes(r.decoded), "".join(r.texts)) for r in decode_documents(cut, ranks, with_texts=True).collect()}
    assert text.encode().startswith(found[1][0]) and found[1][1].endswith("�")
    assert found[2] == found[3] == (b"", "")


def test_documents(spark, data_dir, plain):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = encoded_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = plain.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
