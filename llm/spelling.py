"""Group spelling variants: words that differ from a much more frequent one by a single letter.

Words are arranged in a trie by how many letters of each group they have, one group at a level. A
single insertion, deletion or replacement adds at most one letter to one group and takes at most one
from another, so a depth-first search for a word's neighbours may go up by one once and down by one
once. What it reaches is verified letter by letter.

The vocabulary grows with the corpus, so the trie is spread over tasks: the first levels choose a part,
and the words of each part are searched for in all parts that the budget leads to.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from llm.components import discard, stored

#: Letters counted at each level of the trie; any others are counted at the last one.
GROUPS = ("e", "a", "i", "n", "r", "t", "s", "o", "l", "c", "d", "u", "m", "p", "gj", "bv", "hk", "fwy", "qxz")
LEVELS = len(GROUPS) + 1
#: Words in one part of the trie, about.
PART_WORDS = 100_000
#: Nodes of so few leaves are not divided further.
LEAVES = 2
LEAF_WORDS = 1_000
#: Letters compared at a time, about.
COMPARED_AT_ONCE = 1 << 22
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 300_000

_WORD = re.compile("[a-zÀ-ÿ]+")
#: The level at which each code point is counted; all from U+0100 on are counted like the last of these.
_LEVEL_OF = np.full(257, LEVELS - 1)
for _level, _group in enumerate(GROUPS):
    _LEVEL_OF[[*map(ord, _group)]] = _level


def _counter(least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(word, times) of the words of the texts, each word once or a few times."""
        counts: Counter[str] = Counter()

        def found() -> pa.RecordBatch:
            kept = {word: times for word, times in counts.items() if len(word) >= least_length}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "times"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(_WORD.findall(text.as_buffer().to_pybytes().lower().decode("utf-8", "replace")))
                if len(counts) > COUNTED_AT_ONCE:
                    yield found()
                    counts.clear()
        yield found()

    return run


def count_words(documents: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of the words with so many letters at least that occur so often at least.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. NULL has no words.
    """
    counted = documents.select(text).mapInArrow(_counter(least_length), "word string, times bigint")
    return counted.groupBy("word").agg(F.sum("times").alias("n")).where(F.col("n") >= least_count)


def frequency_vectors(letters: np.ndarray) -> np.ndarray:
    """How many letters of each group the words have, which come as lines of code points."""
    levels = _LEVEL_OF[np.minimum(letters, len(_LEVEL_OF) - 1)]
    counts = np.zeros((len(letters), LEVELS), np.int32)
    for column in levels.T:
        counts[np.arange(len(letters)), column] += 1
    return counts


class Spellings:
    """Words in the order of their length and letters; up to LEAF_WORDS with the same letters of each group are a leaf of the trie."""

    def __init__(self, words: list[str]) -> None:
        by_size = defaultdict(list)
        for place, word in enumerate(words):
            by_size[len(word)].append(place)
        self.places = np.empty(len(words), np.int64)
        self.leaves: list[tuple[tuple[int, ...], int, int, int]] = []  # letters, length, first word, end
        self.letters: dict[int, tuple[int, np.ndarray]] = {}  # by length: number of the first word, a line of code points for each
        begin = 0
        for size, places in by_size.items():
            letters = np.array([words[place] for place in places], f"U{size}").view(np.uint32).reshape(-1, size)
            vectors = frequency_vectors(letters)
            order = np.lexsort(vectors.T)
            vectors = vectors[order]
            self.places[begin : begin + len(places)] = np.array(places)[order]
            self.letters[size] = begin, letters[order]
            cuts = np.flatnonzero(np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1), [True]])).tolist()
            for vector, first, end in zip(map(tuple, vectors[cuts[:-1]].tolist()), cuts, cuts[1:], strict=False):
                for at in range(first, end, LEAF_WORDS):
                    self.leaves.append((vector, size, begin + at, begin + min(at + LEAF_WORDS, end)))
            begin += len(places)


def one_edit_apart(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether exactly one inserted, deleted or replaced letter tells apart the words of each line; both sides have their length."""
    size, other = one.shape[1], two.shape[1]
    if size == other:
        return (one != two).sum(axis=1) == 1
    shorter, longer = (one, two) if size < other else (two, one)
    # Up to some letter they agree at equal places, from there on one place apart.
    ahead = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1)
    behind = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1)
    return (ahead.sum(axis=1) + behind.sum(axis=1) >= shorter.shape[1]) & (longer.shape[1] == shorter.shape[1] + 1)


def near_pairs(asked: Spellings, known: Spellings, met: list[tuple[tuple, tuple]]) -> tuple[np.ndarray, np.ndarray]:
    """(place of the asked word, place of the known one) of all near words in pairs of leaves; the leaves of a side have one length."""
    size, other = met[0][0][1], met[0][1][1]
    (own_first, own), (first, letters) = asked.letters[size], known.letters[other]
    begins, ends = np.array([[leaf[2:] for leaf in pair] for pair in met], np.int64).transpose(2, 1, 0)
    counts = ends - begins
    pairs = counts.prod(axis=0)
    number = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    width = np.repeat(counts[1], pairs)
    one, two = np.repeat(begins[0], pairs) + number // width - own_first, np.repeat(begins[1], pairs) + number % width - first
    # A single edit leaves the first letters or the last ones as they are.
    edge = min(3, min(size, other) // 2)
    if edge:
        code = np.array([1, 1 << 21, 1 << 42][:edge], np.int64)
        maybe = (own[:, :edge] @ code)[one] == (letters[:, :edge] @ code)[two]
        maybe |= (own[:, -edge:] @ code)[one] == (letters[:, -edge:] @ code)[two]
        one, two = one[maybe], two[maybe]
    near = one_edit_apart(own[one], letters[two])
    return asked.places[one[near] + own_first], known.places[two[near] + first]


def build_trie(leaves: list[tuple], level: int = 0) -> dict | list:
    """Nested dictionaries by letter count down to short lists of leaves, which come as (vector, ...)."""
    if len(leaves) <= LEAVES or level == LEVELS:
        return leaves
    children = defaultdict(list)
    for leaf in leaves:
        children[leaf[0][level]].append(leaf)
    return {count: build_trie(part, level + 1) for count, part in children.items()}


def reachable(trie: dict | list, vector: tuple[int, ...]) -> Iterator[tuple]:
    """The leaves that a surplus of one letter and a deficit of one may lead to, depth first."""
    waiting = [(trie, 0, 1, 1)]
    while waiting:
        node, level, surplus, deficit = waiting.pop()
        if type(node) is list:
            yield from node
            continue
        count = vector[level]
        if count in node:
            waiting.append((node[count], level + 1, surplus, deficit))
        if surplus and count + 1 in node:
            waiting.append((node[count + 1], level + 1, 0, deficit))
        if deficit and count - 1 in node:
            waiting.append((node[count - 1], level + 1, surplus, 0))


def search(asked: list[str], words: list[str], times: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each asked word: how many of the words are near it, and the place of the most frequent of these."""
    own, known = Spellings(asked), Spellings(words)
    trie = build_trie(known.leaves)
    order = sorted(range(len(words)), key=lambda i: (-times[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    n_near, best = np.zeros(len(asked), np.int64), np.full(len(asked), len(words))
    met, letters = defaultdict(list), Counter()  # pairs of leaves by the lengths of their words, and letters to compare

    def verify(sizes: tuple[int, int]) -> None:
        one, two = near_pairs(own, known, met.pop(sizes))
        np.add.at(n_near, one, 1)
        np.minimum.at(best, one, rank[two])
        del letters[sizes]

    for leaf in own.leaves:
        for other in reachable(trie, leaf[0]):
            sizes = leaf[1], other[1]
            if abs(sizes[0] - sizes[1]) <= 1:
                met[sizes].append((leaf, other))
                letters[sizes] += (leaf[3] - leaf[2]) * (other[3] - other[2]) * sizes[0]
                if letters[sizes] > COMPARED_AT_ONCE:
                    verify(sizes)
    for sizes in list(met):
        verify(sizes)
    return n_near, np.array([*order, -1])[best]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (asked words, words of a part and their n) to (word, near words in the part, n and spelling of the most frequent one)."""
    for batch in batches:
        for asked, words, times in zip(*batch.columns, strict=True):
            asked, words, times = asked.values, words.values, times.values
            n_near, best = search(asked.to_pylist(), words.to_pylist(), times.to_pylist())
            found = pa.array(np.flatnonzero(n_near))
            forms = pa.array(best).take(found)
            yield pa.RecordBatch.from_arrays(
                [asked.take(found), pa.array(n_near).take(found), times.take(forms), words.take(forms)], names=["word", "n_near", "form_n", "form"]
            )


def _part(word: Column, depth: int) -> Column:
    """The letter counts of a word at the first levels of the trie."""
    return F.array(*[F.length(word) - F.length(F.translate(word, group, "")) for group in GROUPS[:depth]])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form): how many near words each word of (word, n) has, and the most frequent one.

    Of equally frequent ones the first in code-point order counts. Words without near ones are left out.
    """
    depth = min(len(GROUPS), max(1, ceil(log2(max(1, words.count()) / PART_WORDS)) + 1))
    parted = words.withColumn("part", _part(F.col("word"), depth))
    largest = parted.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    shares = ceil(largest / PART_WORDS) or 1  # a part of too many words is searched share by share
    parts = (
        parted.groupBy("part", F.pmod(F.xxhash64("word"), F.lit(shares)).alias("share"))
        .agg(F.collect_list(F.struct("word", "n")).alias("words"))
    )
    parts = stored(parts.select("part", "share", F.col("words.word").alias("words"), F.col("words.n").alias("times")), "parts")
    steps = [step for step in product((0, 1, -1), repeat=depth) if step.count(1) <= 1 and step.count(-1) <= 1]
    asked = (
        parts.select(F.col("words").alias("asked"), "part", F.explode(F.lit(list(range(shares)))).alias("share"))
        .withColumn("step", F.explode(F.array(*[F.lit(list(step)) for step in steps])))
        .select("asked", "share", F.zip_with("part", "step", lambda count, change: count + change).alias("part"))
    )
    # Searching takes long for the size of the lists, so they are dealt out by number.
    found = asked.join(parts, ["part", "share"]).select("asked", "words", "times").repartition(max(1, parts.count())).mapInArrow(
        _search, "word string, n_near bigint, form_n bigint, form string"
    )
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    near = stored(near.select("word", "n_near", (-F.col("best.order")).alias("form_n"), F.col("best.form").alias("form")), "near")
    discard(parts)
    return near


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of (word, n), each given once.

    A word's form is its most frequent near word if that is at least `ratio` times as frequent; the
    root is where the forms of forms end. Words without a form are their own root.
    """
    words = stored(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left").withColumn("varies", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False)))
    forms = stored(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("varies"), F.col("form")).alias("form"), F.when(F.col("varies"), F.col("form_n")).alias("form_n"),
    ), "forms", instead_of=words)
    roots = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:  # each step doubles how far a root is followed; frequencies rise along the way, so there are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots", instead_of=roots)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
