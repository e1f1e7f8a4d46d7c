"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that no vocabulary token holds side by side can never be merged across, so
they mark a certain cut. Each word is cut there, the fragments are encoded independently (and
remembered), and their ids are concatenated. The vocabulary file is one of the `tokenizers`
library with a word-end suffix: NFC, lower case, white space dropped.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from llm.batches import add_text_columns

#: Words whose ids a task remembers at most. When half of it is full, those not met since the last time are forgotten.
REMEMBERED = 300_000
#: Fragments of more symbols are merged with a queue of pairs.
LONG_FRAGMENT = 64
_NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class ForcedBoundaryBpe:
    """Encodes text to ids; each word's ids are kept for the next time."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.merged = [left + right for left, right in merges]
        splits = [x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"]
        self.split = regex.compile(splits[0])
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = dict(enumerate(byte_letters()))
        self.touching = {
            pair for token in (t.removesuffix(self.suffix) for t in self.ids) for pair in zip(token, token[1:], strict=False)
        }
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.fragments: dict[str, list[str]] = {}

    def cuts(self, letters: str) -> list[str]:
        """The fragments of a word between its forced boundaries."""
        touching = self.touching
        if touching.issuperset(zip(letters, letters[1:], strict=False)):
            return [letters]
        at = [i for i, pair in enumerate(zip(letters, letters[1:], strict=False), 1) if pair not in touching]
        return [letters[a:b] for a, b in zip([0, *at], [*at, len(letters)], strict=True)]

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        if len(symbols) > LONG_FRAGMENT:
            return self.merge_long(symbols)
        rank, merged_by = self.ranks.get, self.merged
        ranks = [rank(pair, _NEVER) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (least := min(ranks)) != _NEVER:
            i = ranks.index(least)
            symbols[i] = merged = merged_by[least]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], merged), _NEVER)
            if i < len(ranks):
                ranks[i] = rank((merged, symbols[i + 1]), _NEVER)
        return symbols

    def merge_long(self, symbols: list[str]) -> list[str]:
        """The same with a queue of pairs, whose time grows little faster than the fragment."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) >= 0 and (rank := self.ranks.get((symbols[i], symbols[j]))) is not None:
                heapq.heappush(heap, (rank, i, symbols[i], symbols[j]))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s]

    def fragment_tokens(self, fragment: str, ends_word: bool, remember: bool) -> list[str]:
        key = fragment + self.suffix if ends_word else fragment
        if (tokens := self.fragments.get(key)) is None:
            symbols = [*fragment[:-1], fragment[-1] + self.suffix if ends_word else fragment[-1]]
            tokens = self.merge(symbols)
            if remember:
                if len(self.fragments) >= REMEMBERED:
                    self.fragments.clear()
                self.fragments[key] = tokens
        return tokens

    def encode_word(self, word: str) -> bytes:
        """The 32-bit ids of a word."""
        if len(self.words) >= REMEMBERED // 2:
            self.older_words = self.words.copy()
            self.words.clear()
        if found := self.older_words.get(word):
            self.words[word] = found
            return found
        parts = self.cuts(word.encode().decode("latin-1").translate(self.letters))
        several = len(parts) > 1  # a whole word is remembered as such
        tokens = [t for part in parts[:-1] for t in self.fragment_tokens(part, False, several)]
        tokens += self.fragment_tokens(parts[-1], True, several)
        self.words[word] = found = array("i", [self.ids[t] for t in tokens]).tobytes()
        return found

    def encode(self, text: str | None) -> tuple[bytes, int]:
        """The 32-bit ids of a text, and their number."""
        found: list[bytes] = []
        known, text = self.words.get, text or ""
        for part in self.specials.split(text) if self.specials and "<" in text else [text]:
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
                continue
            # Letters are lowered one by one, so a sigma at a word's end gets no form of its own.
            plain = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
            found += [known(word) or self.encode_word(word) for word in self.split.findall(plain)]
        ids = b"".join(found)
        return ids, len(ids) // 4

    def vocabulary(self) -> pa.Array:
        """The token of each id."""
        tokens = {number: token for token, number in [*self.ids.items(), *self.special.items()]}
        return pa.array([tokens.get(number) for number in range(max(tokens) + 1)])


@lru_cache(maxsize=1)  # a Python worker keeps what it has learnt from one task to the next
def _encoder(definition: str) -> Callable[[pa.Array], list[pa.Array]]:
    bpe = ForcedBoundaryBpe(definition)
    vocabulary = bpe.vocabulary()

    def run(texts: pa.Array) -> list[pa.Array]:
        ids, counts = zip(*map(bpe.encode, texts.to_pylist()), strict=True)
        ends = pa.array(np.cumsum([0, *counts]), pa.int32())
        flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
        decoded = pc.binary_join(pa.ListArray.from_arrays(ends, vocabulary.take(flat)), " ")
        return [pa.ListArray.from_arrays(ends, flat), decoded]

    return run


def encode_and_decode(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add token_ids and decoded_text to `documents`; NULL text encodes like empty text.

    `vocabulary` is the path of a vocabulary file that the calling process can read. Decoding
    joins the token strings by spaces, as the library does for a vocabulary without a decoder.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    added = "token_ids array<int>, decoded_text string"
    return add_text_columns(documents, text, added, lambda: _encoder(definition.value))
