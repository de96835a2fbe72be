"""Byte-pair encoding of whole texts over a trie of their distinct words.

The encoding of a word's prefix is fixed by its last token and the encoding
of what stands before that token. So each node of the trie of distinct words
needs one state only, the last token of the prefix it spells, and words that
begin alike share the states of their common prefix.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from sys import getsizeof

import regex
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tradebook.llm.texts import with_text_columns

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# No piece of the pattern reaches over a single space between two words.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")

# Memory for encoded words and number of tried pairs of tokens that a worker
# keeps between batches; beyond it, it starts afresh.
CACHE_BYTES = 24 << 20
PAIRS_KEPT = 400_000

# White space of this length is too much for the fast encoder's pattern.
_LONG_GAP = re.compile(r"\s{50000}")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (by default, the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def spellings(tokenizer_json: str) -> dict[int, bytes]:
    """The bytes that each token of the vocabulary stands for."""
    byte_of = {c: b for b, c in byte_characters().items()}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    return {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}


class WordSplitter:
    """Splits a text into the pieces that the tokenizer encodes one by one.

    Strings of added tokens are pieces of their own. The pattern above and the
    tokenizer may know different versions of Unicode; each character is tried
    once, and a text with one that they class differently is split by the
    tokenizer itself.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        added = spec.get("added_tokens") or []
        pre = spec.get("pre_tokenizer") or {}
        if (spec.get("normalizer") or pre.get("type") != "ByteLevel" or not pre.get("use_regex", True)
                or pre.get("add_prefix_space") or spec["model"]["type"] != "BPE"
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        self._library = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self._alike, self._unlike = {chr(c) for c in range(128)}, set()

    def _by_library(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]

    def _plain(self, text: str) -> list[str]:
        if not text.isascii():
            for c in set(text) - self._alike - self._unlike:
                trial = f"a{c}1{c}-{c} {c}\n"
                (self._alike if SPLIT.findall(trial) == self._by_library(trial) else self._unlike).add(c)
            if self._unlike and not self._unlike.isdisjoint(text):
                return self._by_library(text)
        return SPLIT.findall(text)

    def __call__(self, text: str) -> list[str]:
        if self._added is None or not any(a in text for a in self.added):
            return self._plain(text)
        pieces = self._added.split(text)
        return [w for n, piece in enumerate(pieces) for w in ([piece] if n % 2 else self._plain(piece))]

    def words(self, text: str) -> list[str]:
        """Coarser pieces, whose tokens are those of the text too: words with the space before and the marks after."""
        if self._added is None or not any(a in text for a in self.added):
            return BETWEEN_WORDS.split(text)
        parts = self._added.split(text)
        return [w for n, part in enumerate(parts) if part for w in ([part] if n % 2 else BETWEEN_WORDS.split(part))]


class PlainEncoder:
    """The token ids of single texts, in which strings of added tokens are ordinary text.

    The fast encoder's pattern may know another version of Unicode than the
    tokenizer; each character is tried once, and a text with one that they
    treat differently is encoded by the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.encode_special_tokens = True
        added = {t["id"] for t in json.loads(tokenizer_json).get("added_tokens") or []}
        ranks = {spelled: i for i, spelled in spellings(tokenizer_json).items() if i not in added}
        self._fast = tiktoken.Encoding("plain", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self._alike, self._unlike = set(), set()

    def _by_library(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def __call__(self, text: str) -> list[int]:
        if not text.isascii():
            for c in set(text) - self._alike - self._unlike:
                trial = f"a{c}1{c}-{c} {c}\n"
                same = self._fast.encode_ordinary(trial) == self._by_library(trial)
                (self._alike if same else self._unlike).add(c)
            if self._unlike and not self._unlike.isdisjoint(text):
                return self._by_library(text)
        if _LONG_GAP.search(text):
            return self._by_library(text)
        return self._fast.encode_ordinary(text)


class TrieEncoder:
    """Encodes distinct words by walking their trie depth-first."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self._chars = {i: token for token, i in model["vocab"].items()}
        self._ids = {b: i for i, b in spellings(tokenizer_json).items()}
        self._longest = max(map(len, self._ids))
        self._model = Tokenizer.from_str(tokenizer_json).model
        self._stands: dict[int, bool] = {}

    def _stand_together(self, before: int, token: int) -> bool:
        """Whether merging would leave these neighbours (or, after -1, this token alone) as they are."""
        kept = [before, token] if before >= 0 else [token]
        joined = "".join(self._chars[i] for i in kept)
        stands = self._stands[before << 32 | token] = [t.id for t in self._model.tokenize(joined)] == kept
        return stands

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """Each word's token ids as little-endian unsigned 32-bit integers.

        Sorted, the words visit their trie depth-first: ``last`` and ``start``
        hold the states of the path from the root, and a word drops only those
        below its common prefix with the word before it.
        """
        if len(self._stands) > PAIRS_KEPT:
            self._stands.clear()
        ids, stands, longest = self._ids.get, self._stands.get, self._longest
        last, start, path, encoded = [-1], [0], b"", {}
        for word in sorted(w.encode() for w in words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], start[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(end - 1, max(-1, end - longest - 1), -1):
                    token = ids(word[begin:end])
                    if token is not None:
                        before = last[begin]
                        ok = stands(before << 32 | token)
                        if ok or ok is None and self._stand_together(before, token):
                            break
                last.append(token)
                start.append(begin)
            path, found, end = word, [], len(word)
            while end:
                found.append(last[end])
                end = start[end]
            encoded[word.decode()] = array("I", found[::-1]).tobytes()
        return encoded


class WordCache(dict):
    """What a worker knows by word, besides ``fixed`` entries; it starts afresh beyond :data:`CACHE_BYTES`."""

    def __init__(self, fixed: dict):
        super().__init__(fixed)
        self._fixed, self._held = fixed, 0

    def unknown(self, words: set[str]) -> set[str]:
        """Those of ``words`` to learn. All others stay known until the next call."""
        if self._held > CACHE_BYTES:
            self.clear()
            self.update(self._fixed)
            self._held = 0
        return words - self.keys()

    def learn(self, found: dict) -> None:
        self.update(found)
        self._held += sum(map(getsizeof, found)) + sum(map(getsizeof, found.values())) + 100 * len(found)


class _Worker:
    """What a Python worker keeps between batches and tasks: the tables and the encoded words."""

    def __init__(self, tokenizer_json: str):
        self.split = WordSplitter(tokenizer_json)
        self._trie = TrieEncoder(tokenizer_json)
        self._words = WordCache({w: array("I", [i]).tobytes() for w, i in self.split.added.items()})

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """The encodings of all ``words``, those not met before computed in one walk."""
        self._words.learn(self._trie.encode(self._words.unknown(words)))
        return self._words


@lru_cache(maxsize=2)
def worker_for(tokenizer_json: str) -> _Worker:
    return _Worker(tokenizer_json)


@lru_cache(maxsize=2)
def plain_encoder(tokenizer_json: str) -> PlainEncoder:
    return PlainEncoder(tokenizer_json)


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids``, the encoding of each whole text.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers, the
    form in which training jobs map them into memory. ``tokenizer_json`` is the
    content of a tokenizer file (plain byte-level BPE; anything else raises
    ValueError). No begin or end token is added; the strings of added tokens
    become those tokens. Null counts as the empty text, which has no tokens.
    Repeated rows are encoded alike, and rows are never reordered or dropped.
    """
    WordSplitter(tokenizer_json)

    def make():
        worker = worker_for(tokenizer_json)

        def rows(texts: list) -> list[tuple]:
            pieces = [worker.split(t) if t else [] for t in texts]
            code = worker.learn(set().union(*pieces)).__getitem__
            packed = [b"".join(map(code, p)) for p in pieces]
            return [(len(p) // 4, p) for p in packed]

        return rows

    return with_text_columns(docs, make, {"n_tokens": "long", "token_ids": "binary"}, text)


def decode(encoded: DataFrame, tokenizer_json: str, token_ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that each row's packed token ids spell.

    Added tokens are spelled out. Null ids give the empty text, and bytes that
    are not UTF-8 become replacement characters.
    """

    def make():
        added = json.loads(tokenizer_json).get("added_tokens") or []
        spelled = spellings(tokenizer_json) | {t["id"]: t["content"].encode() for t in added}

        def rows(packed: list) -> list[tuple]:
            return [(b"".join(map(spelled.__getitem__, array("I", p or b""))).decode("utf-8", "replace"),)
                    for p in packed]

        return rows

    return with_text_columns(encoded, make, {"decoded": "string"}, token_ids, "binary")
