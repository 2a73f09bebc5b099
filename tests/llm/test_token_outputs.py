"""Word-wise encoding, token files and packing, against the plain library and plain loops."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from regloom.llm.packing import pack_documents, plan_packing
from regloom.llm.subwords import SubwordEncoder
from regloom.llm.token_files import TokenFile, open_token_file, pack_tokens, read_documents, write_tokens

SCHEMA = "doc_id long, text string, start string"
ODD_TEXTS = [
    None, "", " ", "\n", "  two  spaces ", " lead", "trail ", "a\nb", "a \nb", "a\n b", "a\n\nb,", "tab\tin\t side",
    "don't, we've. 'S", "Ünïcode Straße, éa", "é ́x", "no break 　wide", "<|endoftext|> x<|endoftext|>",
    "12 345.6 7,8 a1b2", "emoji 👍🏽 ok", "x\x1c y \x85z", "..., !! ?", "A" * 500, "Ω.\nΣ. ΑΣ,", "İstanbul Å 각 ǅ ŉ ﬁn ªb", "\r\n line\r\nend",
]


def make_rows() -> list[tuple]:
    draw = random.Random(3)
    words = [w for t in ODD_TEXTS if t for w in t.split(" ")] + ["the", "The", "of,", "und.", "keit", "x\ny"]
    rows = [(i * 3 % 101 + 200, t, "clash") for i, t in enumerate(ODD_TEXTS)]
    rows += [(i, " ".join(draw.choice(words) for _ in range(draw.choice([3, 200, 900, 4000]))), None) for i in range(40)]
    return rows + [(-5, "below zero", ""), rows[3]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    encoder, plain = SubwordEncoder(path), Tokenizer.from_file(path)
    for _, text, _ in make_rows() * 2:
        assert encoder.encode(text).tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_any_token_can_be_read_alone():
    draw = np.random.default_rng(1)
    documents = [draw.choice([3, 255, 256, 50_000, 70_000, 2**32 - 1], n).astype("<u4") for n in (0, 1, 700, 5000, 0)]
    content = pack_tokens([4, 5, 6, 7, 8], documents)
    file = TokenFile(lambda at, size: content[at : at + size])
    every = np.concatenate(documents)
    assert file.doc_ids().tolist() == [4, 5, 6, 7, 8]
    assert file.slice(0, len(every)).tolist() == every.tolist()
    for i in range(0, len(every), 37):
        assert file.slice(i, i + 1)[0] == every[i]
        assert file.slice(i, i + 600).tolist() == every[i : i + 600].tolist()


def test_token_files_round_trip(spark, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = make_rows()
    folder = f"file://{tmp_path}/set"
    files = write_tokens(spark.createDataFrame(rows, SCHEMA), folder, path, file_tokens=5000)
    assert files.count() > 4
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "")):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_documents(spark, folder).collect())) == sorted(want)
    first = files.orderBy("first_doc").first()
    assert open_token_file(f"{folder}/data/{first.file}").slice(0, 1).tolist() == [want and plain.encode("below").ids[0]]


def test_token_files_of_nothing(spark, tokenizers_dir, tmp_path):
    write_tokens(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none", os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    assert read_documents(spark, f"{tmp_path}/none").collect() == []


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(capacity - length)
    return len(rooms)


def test_plan_opens_as_many_sequences_as_plain_best_fit():
    draw = random.Random(5)
    for capacity in (1, 7, 10, 64, 100):
        for _ in range(30):
            lengths = [draw.randint(1, draw.randint(1, capacity)) for _ in range(draw.randrange(200))]
            counts = {n: lengths.count(n) for n in set(lengths)}
            plan, used = plan_packing(counts, capacity), {}
            for length, steps in plan.items():
                for rank in range(counts[length]):
                    step = steps[np.searchsorted(steps[:, 0], rank, side="right") - 1]
                    used.setdefault(step[1] + rank - step[0], []).append((step[2], length))
            assert len(used) == plain_best_fit(lengths, capacity)
            for parts in used.values():
                at = 0
                for offset, length in sorted(parts):
                    assert offset == at
                    at += length
                assert at <= capacity


def test_packed_documents(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = [*make_rows(), (None, "no id", ""), (None, "no id", "")]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA), path, capacity=256, with_ids=True).collect()
    want = []
    for doc_id, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(doc_id, i // 256, i, ids[i : i + 256]) for i in range(0, len(ids), 256)]
    assert sorted(((r.doc_id, r.piece, r.start, r.ids) for r in packed), key=str) == sorted(want, key=str)
    sequences = {}
    for r in packed:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4"))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).collect() == []
