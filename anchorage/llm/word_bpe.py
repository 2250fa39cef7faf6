"""Word-level BPE encoding through a trie of distinct words, and decoding.

Two neighbouring tokens can stand in an encoding exactly when no merge across
their border would have come before the merges inside them.  The last token of
every prefix of a word therefore follows from the last tokens of its shorter
prefixes, so words that begin alike share that work: the distinct words of a
batch form a trie, and a depth-first walk computes one state per node.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from anchorage.llm.byte_tokens import byte_letters, vocabulary_text

ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
TEXTS_PER_TRIE = 1000
_NEVER = 1 << 60
# White space as the vocabulary's patterns see it: str.split also splits at these four separators.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Plain words with at most one mark after them: lower-casing is then all the normalisation there is.
_PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)")
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")


class WordEncoder:
    """Encodes words as the vocabulary's merges do, given their symbols' order of merging."""

    def __init__(self, vocabulary: dict, max_words: int = 600_000) -> None:
        model = vocabulary["model"]
        self.ids: dict[str, int] = model["vocab"]
        self._end = model["end_of_word_suffix"]
        self._rank = {(a, b): r for r, (a, b) in enumerate(model["merges"])}
        self._parts: dict[str, tuple[str, str, int]] = {}
        for (a, b), rank in self._rank.items():
            self._parts.setdefault(a + b, (a, b, rank))
        self._longest = max(map(len, self.ids))
        # Single symbols, and what merges make of them.
        self._whole = {t for t in self.ids if t in self._parts or len(t.removesuffix(self._end) or t) == 1}
        self._fits: dict[tuple[str, str], bool] = {}
        self._max_words = max_words
        self.known: dict[str, tuple[str, ...]] = {}

    def _edge(self, token: str, side: int) -> Iterator[tuple[str, int]]:
        """The symbols that stand at one edge of ``token`` while it is merged, each with the merge that ends it."""
        until = _NEVER
        while True:
            yield token, until
            if token not in self._parts:
                return
            parts = self._parts[token]
            token, until = parts[side], parts[2]

    def neighbours(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when their text is encoded."""
        pair = left, right
        if pair not in self._fits:
            if len(self._fits) > 2_000_000:
                self._fits.clear()
            rights = list(self._edge(right, 0))
            # At equal rank the merge further left comes first.
            self._fits[pair] = not any(
                (rank := self._rank.get((a, b), _NEVER)) < a_until and rank <= b_until and rank < _NEVER
                for a, a_until in self._edge(left, 1) for b, b_until in rights)
        return self._fits[pair]

    def learn(self, words: set[str]) -> None:
        """Encode all ``words`` not seen before, walking their trie depth first.

        Sorted, the words are their trie in depth-first order: a word enters it
        below the last node that it shares with the word before it.
        """
        if len(self.known) + len(words) > self._max_words:
            self.known.clear()
        # last[i]: the last token of the encoding of the first i + 1 letters, and how many letters it has.
        last: list[tuple[str, int]] = []
        before = ""
        for word in sorted(words.difference(self.known)):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared:]
            for end in range(len(last) + 1, len(word)):
                last.append(self._last_token(word[:end], end, last))
            # The last letter carries the mark of a word's end and is a leaf of its own.
            at, tokens = len(word) - 1, []
            token, size = self._last_token(word + self._end, len(word), last)
            while True:
                tokens.append(token)
                at -= size
                if at < 0:
                    break
                token, size = last[at]
            self.known[word] = tuple(reversed(tokens))
            before = word[:-1]

    def _last_token(self, prefix: str, length: int, last: list[tuple[str, int]]) -> tuple[str, int]:
        """The last token of ``prefix``, whose ``length`` letters may be followed by the end mark."""
        whole, fits = self._whole, self._fits
        for start in range(length - 1, max(-1, length - 1 - self._longest), -1):
            token = prefix[start:]
            if token in whole:
                if start == 0:
                    return token, length
                pair = last[start - 1][0], token
                if fits[pair] if pair in fits else self.neighbours(*pair):
                    return token, length - start
        raise ValueError(f"no token of the vocabulary ends {prefix!r}")


class TextCodec:
    """Splits, encodes and decodes texts with one vocabulary; keeps its word encodings between texts."""

    def __init__(self, text: str) -> None:
        from tokenizers import Tokenizer

        vocabulary = json.loads(text)
        tokenizer = Tokenizer.from_str(text)
        self._normalise = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self._encoder = WordEncoder(vocabulary)
        self._letters = {byte: letter for letter, byte in byte_letters().items()}
        self._ids: dict[str, bytes] = {}
        self._decoded: dict[str, str] = {}

    def _words(self, chunk: str) -> list[str]:
        plain = _PLAIN.fullmatch(chunk)
        if plain is None:
            return [word for word, _ in self._split(self._normalise(chunk))]
        word = plain[1].lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._letters)
        return [word, plain[2]] if plain[2] else [word]

    def _encode_chunks(self, chunks: set[str]) -> None:
        """Keep the ids and the decoded text of each chunk; a chunk is free of white space."""
        split = {c: self._words(c) for c in chunks}
        self._encoder.learn({w for words in split.values() for w in words})
        for chunk, words in split.items():
            tokens = [t for w in words for t in self._encoder.known[w]]
            self._ids[chunk] = struct.pack(f"<{len(tokens)}I", *map(self._encoder.ids.__getitem__, tokens))
            self._decoded[chunk] = " ".join(tokens)

    def _pieces(self, text: str) -> Iterator[str]:
        """The text between special tokens, and these themselves."""
        while True:
            found = [(at, s) for s in self._special if (at := text.find(s)) >= 0]
            if not found:
                yield text
                return
            at, special = min(found)
            yield from (text[:at], special)
            text = text[at + len(special):]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, str, int]]:
        """For each text its ids (little-endian unsigned 32-bit), the text they decode to, and their number."""
        split = [[(piece, None if piece in self._special else self._chunks_of(piece))
                  for piece in self._pieces(text or "")] for text in texts]
        seen = {c for pieces in split for _, chunks in pieces for c in chunks or ()}
        new = seen.difference(self._ids)
        if len(self._ids) + len(new) > 800_000:
            self._ids.clear()
            self._decoded.clear()
            new = seen
        self._encode_chunks(new)
        for pieces in split:
            ids, decoded = [], []
            for piece, chunks in pieces:
                if chunks is None:
                    ids.append(struct.pack("<I", self._special[piece]))
                    decoded.append(piece)
                else:
                    ids.extend(map(self._ids.__getitem__, chunks))
                    decoded.extend(map(self._decoded.__getitem__, chunks))
            packed = b"".join(ids)
            # Without a decoder in the vocabulary, decoding joins the tokens with spaces.
            yield packed, " ".join(filter(None, decoded)), len(packed) // 4

    @staticmethod
    def _chunks_of(piece: str) -> list[str]:
        return [c for c in _SPACES.split(piece) if c] if _SEPARATORS.search(piece) else piece.split()


_LOADED: dict[int, TextCodec] = {}


def worker_codec(vocabulary: str) -> TextCodec:
    """The codec of this Python worker, kept between tasks."""
    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = TextCodec(vocabulary)
    return _LOADED[key]


def encode_words(docs: DataFrame, *, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every row of ``docs``.

    Reads whole texts; a null or empty text has no token and decodes to the
    empty text.  An empty table gives an empty result.
    """
    vocabulary = vocabulary or vocabulary_text("word_bpe_49k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(vocabulary)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for start in range(0, batch.num_rows, TEXTS_PER_TRIE):
                for ids, decoded, n in codec.encode(batch.column(1).slice(start, TEXTS_PER_TRIE).to_pylist()):
                    counts.append(n)
                    ids_digests.append(hashlib.sha256(ids).hexdigest())
                    text_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                [f.split()[0] for f in ENCODED_SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)
