"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from llm import spelling


def near(one, two):
    """Whether one insertion, deletion or replacement turns a word into the other, by trying each."""
    short, long = sorted((one, two), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(counts):
    result = {}
    for word, n in counts.items():
        others = sorted(((-m, other) for other, m in counts.items() if near(word, other)))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        result[word] = [form, None, n, len(others), counts[form] if form else None]
    for word, row in result.items():
        root = word
        while result[root][0]:
            root = result[root][0]
        row[1] = root
    return {word: tuple(row) for word, row in result.items()}


def vocabulary(rng):
    words = Counter()
    for _ in range(60):
        word = "".join(rng.choice("aeinrstéxzÿ") for _ in range(rng.randrange(6, 12)))
        n = rng.choice((5, 200, 3_000))
        words[word] = n
        for _ in range(8):
            at, letter = rng.randrange(len(word)), rng.choice("aeinré")
            typo = rng.choice((word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]))
            words.setdefault(typo, rng.choice((5, n // 10 + 5, n // 5 + 1, n)))
            word = rng.choice((word, typo))
    return words


@pytest.mark.parametrize("part_words", [7, 50_000])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    words = vocabulary(random.Random(part_words)) | {"a" * 3_000: 9, "a" * 3_001: 50, "aaaaaa": 6}
    rows = spark.createDataFrame([(word, n, "kept") for word, n in words.items()], "word string, n bigint, root string")
    found = {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in spelling.group_spellings(rows).collect()}
    expected = plain_groups(words)
    assert found == expected
    assert any(row[0] and row[0] != row[1] for row in expected.values())


def test_words_are_counted_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", 2)
    texts = [None, "", "Harbour harbour HARBOUR7harbour", "Été-ÉTÉS été×long", "harbour, lantern lanterns", "short " * 9]
    rows = spark.createDataFrame([(text, 1) for text in texts * 2], "text string, word int").repartition(3)
    letters = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    expected = Counter(word for text in texts * 2 for word in re.findall("[A-Za-zÀ-ÿ]+", letters(text)) if len(word) >= 6)
    found = {row.word: row.n for row in spelling.count_words(rows, least_count=3).collect()}
    assert found == {word: n for word, n in expected.items() if n >= 3} == {"harbour": 10}


def test_no_words(spark):
    assert spelling.group_spellings(spelling.count_words(spark.createDataFrame([], "text string"))).count() == 0


def test_trie_reaches_every_near_word():
    words = sorted(vocabulary(random.Random(5)))
    vectors = {word: tuple(spelling.frequency_vectors(np.array([[*map(ord, word)]]))[0].tolist()) for word in words}
    trie = spelling.build_trie([(vectors[word], word) for word in words])
    for word in words:
        reached = {other for _, other in spelling.reachable(trie, vectors[word])}
        assert {other for other in words if near(word, other)} <= reached


def test_short_words_are_compared_too(monkeypatch):
    monkeypatch.setattr(spelling, "COMPARED_AT_ONCE", 5)
    words = ["a", "b", "ab", "ba", "aba", "abba", "abab", "aaab", "中文", "中"]
    n_near, best = spelling.search(words, words, list(range(len(words))))
    for i, word in enumerate(words):
        others = [j for j, other in enumerate(words) if near(word, other)]
        assert n_near[i] == len(others) and best[i] == max(others, default=-1)
