"""Fast encoding of long texts with a tokenizer of the ``tokenizers`` library.

The library encodes a few megabytes of text a second.  Most of a text consists
of words it has seen before, so the ids of each word are kept and only new
words go to the library.
"""

from __future__ import annotations

import re
from struct import pack
from unicodedata import is_normalized

import numpy as np
import tokenizers
from tokenizers import Tokenizer

#: Distinct words whose ids are kept at a time; it bounds the memory of a worker.
KEPT_WORDS = 600_000
LONGEST_KEPT = 64

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"[^\S \n]")


class _Letters(dict):
    """How a tokenizer's model sees each letter: normalized and as byte symbols."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str:
        plain = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        seen = self[letter] = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)[0][0]
        return seen


class _Words(dict):
    """Ids of words as little-endian 32-bit bytes, filled on first use.

    ``before`` is the text in front of a word: a space, or nothing.  Words
    inside a line or before punctuation are looked up in ``bare``.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, bare: _Words | None = None):
        self.tokenizer = tokenizer
        self.before = before
        self.bare = self if bare is None else bare
        self.letters = _Letters(tokenizer)
        # What the model sees in front of a plain word.
        self.prefix = tokenizer.pre_tokenizer.pre_tokenize_str(before + "a")[0][0][:-1]

    def _encode(self, word: str) -> bytes:
        if word.isalpha() and word.lower().isalpha() and is_normalized("NFC", word):
            seen = self.prefix + "".join(map(self.letters.__getitem__, word))
            ids = [token.id for token in self.tokenizer.model.tokenize(seen)]
        else:
            ids = self.tokenizer.encode(self.before + word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if "\n" in word:
            first, *rest = word.split("\n")
            if all(part and not part[0].isspace() and not part[-1].isspace() for part in (first, *rest)):
                return self.bare["\n"].join([self[first], *map(self.bare.__getitem__, rest)])
        if word[-1:] in (",", ".") and word[:-1].isalpha():
            ids = self[word[:-1]] + self.bare[word[-1]]
        else:
            ids = self._encode(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


class SubwordEncoder:
    """Encodes texts exactly as ``Tokenizer.encode`` without special tokens.

    It fits byte-level and whitespace-dropping tokenizers, whose tokens never
    reach over a single space or line break between two other characters, nor
    from letters into the punctuation behind them.  Where a text holds the string
    of a special token it gets that token's id, as the library gives it, unless
    ``special_as_text`` makes the string ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.library = Tokenizer.from_file(path)
        self.special = [] if special_as_text else [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.bare = _Words(tokenizer, "")
        self.spaced = _Words(tokenizer, " ", self.bare)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit integers; none for a null."""
        if not text:
            return np.empty(0, dtype="<u4")
        if any(token in text for token in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")
        first, *rest = text.split(" ")
        if not all(rest) or " \n" in text or "\n " in text or _OTHER_SPACE.search(text):
            first, *rest = _BETWEEN_WORDS.split(text)
        return np.frombuffer(b"".join([self.bare[first], *map(self.spaced.__getitem__, rest)]), dtype="<u4")


def worker_encoder(path: str) -> SubwordEncoder:
    """The encoder of this worker process, with the words that earlier tasks have met.

    Tasks bring their own copy of this package, so encoders are kept with the
    tokenizer library, which stays loaded.
    """
    kept = vars(tokenizers).setdefault("_worker_encoders", {})
    if path not in kept:
        kept[path] = SubwordEncoder(path)
    return kept[path]
