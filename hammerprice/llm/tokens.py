"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-pair tokenizers whose pre-tokenizer drops or splits at white space encode a text
as the concatenation of its words.  ``WordEncoder`` keeps the ids of words already seen,
so a corpus costs about one dictionary lookup a word.  A tokenizer for which this does
not hold is detected from its definition and encodes whole texts instead.
"""

from __future__ import annotations

import json
import os
from array import array
from unicodedata import is_normalized

import numpy as np

from hammerprice.llm.worker_state import kept

_MAX_BYTES = 128 << 20
_ENTRY_BYTES = 200  # what Python needs for a word and its ids beside their content
_JOINED_PUNCTUATION = (b".", b",")


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, read once by the caller and sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _splits_at_space(definition: dict) -> bool:
    """True if white space only separates words: a split on a pattern that never takes any,
    with all else removed, after normalizers that work character by character."""
    normal = definition.get("normalizer") or {}
    steps = normal.get("normalizers", [normal] if normal else [])
    pre = definition.get("pre_tokenizer") or {}
    first = (pre.get("pretokenizers") or [pre])[0]
    pattern = str((first.get("pattern") or {}).get("Regex", " "))
    return (
        all(s.get("type") in ("NFC", "Lowercase", "Replace") for s in steps)
        and all(s["pattern"] == {"Regex": r"\s+"} and s["content"] == " " for s in steps if s["type"] == "Replace")
        and first.get("type") == "Split"
        and first.get("behavior") == "Removed"
        and first.get("invert") is True
        and " " not in pattern
        and all(" " not in t["content"] and not t["lstrip"] and not t["rstrip"] for t in definition["added_tokens"])
    )


def _keeps_plain_words(definition: dict) -> bool:
    """True if a word of letters reaches the merges whole: lower-cased, composed, and as bytes."""
    steps = (definition.get("normalizer") or {}).get("normalizers", [])
    pre = definition["pre_tokenizer"].get("pretokenizers", [])
    return (
        any(s["type"] == "Lowercase" for s in steps)
        and len(pre) == 2
        and r"|[\p{L}]+|" in pre[0]["pattern"]["Regex"]
        and pre[1]["type"] == "ByteLevel"
        and not pre[1]["add_prefix_space"]
        and not pre[1]["use_regex"]
        and definition.get("post_processor") is None
    )


def _is_plain(word: str) -> bool:
    """True for letters that lower-casing and composing leave alone."""
    return word.isalpha() and word == word.lower() and is_normalized("NFC", word)


class WordEncoder(dict):
    """UTF-8 word -> its ids as little-endian 32-bit integers, filled on first use."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer, parts = Tokenizer.from_str(definition), json.loads(definition)
        self._encode, self._merge = tokenizer.encode, tokenizer.model.tokenize
        self._by_word = _splits_at_space(parts)
        self._plain = self._by_word and _keeps_plain_words(parts)
        self._as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._held = 0

    def _ids(self, text: bytes) -> bytes:
        return np.array(self._encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, letters: str) -> bytes:
        return array("I", [t.id for t in self._merge(letters)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        stem = word[:-1]
        if word.endswith(_JOINED_PUNCTUATION) and stem.decode("utf-8", "replace").isalnum():  # these end before it
            ids = self[stem] + self[word[-1:]]
        elif self._plain and word.isalpha():
            low = word.lower()
            ids = self[low] if low != word else self._merged(word.decode())
        elif self._plain and _is_plain(text := word.decode("utf-8", "replace")):
            ids = self._merged(self._as_bytes(text)[0][0])
        else:
            ids = self._ids(word)
        size = len(word) + len(ids) + _ENTRY_BYTES
        if self._held + size > _MAX_BYTES:
            self.clear()
            self._held = 0
        if size < _MAX_BYTES // 1024:  # very long words hardly ever come again
            self[word] = ids
            self._held += size
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a whole text (null: none), as little-endian 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.split())) if self._by_word else self._ids(text)


def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition; later tasks of the worker reuse it."""
    return kept(("word encoder", definition), lambda: WordEncoder(definition))
