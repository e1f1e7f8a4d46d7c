"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Both sides are lower-cased (A-Z) and cut into words of ASCII letters, digits and anything beyond
ASCII. A window is a run of 13 words of an item; a shorter item is one window. Each document is
scanned once; hits are mapped back to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from llm.batches import add_text_columns
from llm.words import ALPHANUMERIC, word_spans

WINDOW = 13
_FOLD = bytes(int(b) or 32 for b in ALPHANUMERIC)


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def item_windows(items: list[tuple[str, str | None]], size: int = WINDOW) -> dict[bytes, list[str]]:
    """Every window of the items, as words joined by spaces, with the ids of its items."""
    found: dict[bytes, set[str]] = {}
    for item, text in items:
        words = normal_words(text)
        for begin in range(max(1, len(words) - size + 1) if words else 0):
            found.setdefault(b" ".join(words[begin : begin + size]), set()).add(item)
    return {window: sorted(ids) for window, ids in found.items()}


def _scanner(windows: dict[bytes, list[str]]) -> Callable[[pa.Array], list[pa.Array]]:
    automaton = ahocorasick.Automaton()
    for window, ids in windows.items():
        key = f" {window.decode('latin-1')} "
        automaton.add_word(key, (len(key), key.count(" ") - 1, ids))
    automaton.make_automaton()

    def scan_one(text: str | None) -> tuple[int, int, list[str], list[dict[str, int]]]:
        words = normal_words(text)
        line = f" {b' '.join(words).decode('latin-1')} "
        hits = list(automaton.iter(line)) if windows and words else []
        if not hits:
            return len(words), 0, [], []
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        edges = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set()
        for end, (length, n_words, ids) in hits:
            first = int(np.searchsorted(spaces, end - length + 1))
            edges[first] += 1
            edges[first + n_words] -= 1
            items.update(ids)
        hit = np.cumsum(edges[:-1]) > 0
        return len(words), int(hit.sum()), sorted(items), _spans(text or "", hit)

    def scan(texts: pa.Array) -> list[pa.Array]:
        counts, hit, items, spans = zip(*map(scan_one, texts.to_pylist()), strict=True)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return [
            pa.array(counts, pa.int64()), pa.array(hit, pa.int64()),
            pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(span)),
        ]

    return scan


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of the runs of hit words in the original text."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), ALPHANUMERIC)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    change = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [
        {"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])}
        for a, b in zip(change[::2], change[1::2], strict=True)
    ]


def find_benchmark_passages(
    documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, max_item_bytes: int = 256 << 20,
) -> DataFrame:
    """Add n_words, n_hit (words inside an occurring window), hit_items and hit_spans.

    A NULL or wordless document has no words and no hits; an empty benchmark hits nothing. Items
    are test sets of known size: they travel to every task, so a benchmark above `max_item_bytes`
    of text is refused and has to be scanned in parts.
    """
    pairs = items.select(F.col(item_id).cast("string"), F.col(item_text)).where(F.col(item_text).isNotNull())
    size = pairs.agg(F.sum(F.octet_length(F.col(item_text)))).first()[0] or 0
    if size > max_item_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; scan it in parts of {max_item_bytes}")
    windows = documents.sparkSession.sparkContext.broadcast(
        item_windows([(str(row[0]), row[1]) for row in pairs.collect()], window)
    )
    added = "n_words bigint, n_hit bigint, hit_items array<string>, hit_spans array<struct<start: int, end: int>>"
    return add_text_columns(documents, text, added, lambda: _scanner(windows.value))


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> F.Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
