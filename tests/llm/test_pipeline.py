"""The corpus pipeline as a whole, on documents made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = "the of and to in a is that it was for on are with as his they at be this from have or by one had not but what all".split()
SCHEMA = "doc_id long, text string, lang string, n_chars long, n_words string, _row string, kept string, spans string"


def prose(draw: random.Random, size: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(size)).capitalize() + "."


def test_whole_pipeline(spark, tokenizers_dir, tmp_path):
    draw = random.Random(11)
    texts = {i: prose(draw, 80) for i in range(40)}
    texts[40] = texts[3]
    texts[41] = f"{texts[5]} Write to jo.doe@example.org now."
    texts[42] = "too short"
    texts[43] = None
    # The last columns have the names of columns that the stages work with.
    rows = [(i, t, "en", len(t or ""), f"words {i}", f"row {i}", "maybe", None) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[7]], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        seen[name] = {r.doc_id: r for r in docs.collect()}
        assert all((r.n_words, r._row, r.kept) == (f"words {i}", f"row {i}", "maybe") for i, r in seen[name].items())
    assert set(seen["quality rules"]) == set(range(42))
    kept = seen["personal data"]
    assert set(kept) == set(range(40)) | {41} and docs.count() == 41
    assert "<EMAIL>" in kept[41].text and "@" not in kept[41].text and kept[41].n_chars == len(kept[41].text)

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    plain = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    assert {r.doc_id: list(r.ids) for r in packed} == {
        i: [*plain.encode(r.text, add_special_tokens=False).ids, 0] for i, r in kept.items()
    }
    filled = np.zeros((max(r.sequence_id for r in packed) + 1, 2048), dtype=int)
    for r in packed:
        filled[r.sequence_id, r.offset : r.offset + r.length] += 1
    assert filled.max() == 1 and (np.diff(filled) <= 0).all()


def test_empty_table(spark, tokenizers_dir, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
