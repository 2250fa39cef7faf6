"""Token ids of whole texts from a byte-level BPE vocabulary, one word at a time.

The vocabulary's splitting rule starts a new token at every single space, so a
text is the concatenation of its space-separated chunks, each encoded once per
worker and then looked up.  Texts with runs of white space are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

from anchorage.llm.text_cache import TextCache

_SPACE_RUN = re.compile(r" (?:\s|\Z)")
# The splitting rule of byte-level vocabularies.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible bytes for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """The JSON of tokenizer ``name`` in ``folder`` (default: the folder in ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class ByteTokens:
    """Encodes texts to token ids, given as little-endian unsigned 32-bit integers in one bytes object."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        content = json.loads(vocabulary)
        self._special = [t["content"] for t in content["added_tokens"]]
        letters = byte_letters()
        # Merges come in the order of their tokens' ids, so these serve as ranks.
        self._quick = tiktoken.Encoding("words", pat_str=_SPLIT, special_tokens={}, mergeable_ranks={
            bytes(map(letters.__getitem__, t)): i for t, i in content["model"]["vocab"].items()
            if t not in self._special}).encode_ordinary
        self._known = TextCache()

    def _encode_text(self, text: str) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids) if (
            ids := self._tokenizer.encode(text, add_special_tokens=False).ids) else b""

    def _encode_word(self, word: str) -> bytes:
        """The ids of one chunk; the quick encoder serves letters that every version of Unicode knows."""
        if not word:
            return b""
        if max(word) > "\u024f":
            return self._encode_text(word)
        ids = self._quick(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; null counts as the empty text."""
        for text in texts:
            if not text:
                yield b""
                continue
            if _SPACE_RUN.search(text) or any(t in text for t in self._special):
                yield self._encode_text(text)
                continue
            first, *words = text.split(" ")
            for word in self._known.missing(set(words)):
                self._known[word] = self._encode_word(f" {word}")
            yield b"".join([self._encode_word(first), *map(self._known.__getitem__, words)])


_LOADED: dict[int, ByteTokens] = {}


def worker_tokens(vocabulary: str) -> ByteTokens:
    """The encoder of this Python worker, kept between tasks."""
    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteTokens(vocabulary)
    return _LOADED[key]
