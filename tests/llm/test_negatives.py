"""Hard negatives against a comparison of all rows. All vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from llm import negatives


def plain_negatives(rows, asks, positives, k, percent):
    found = set()
    known = {id: (label, vector) for id, label, vector in rows if None not in (id, label, vector)}
    score = lambda a, b: sum(x * y for x, y in zip(known[a][1], known[b][1], strict=False))
    for anchor in filter(asks, known):
        order = sorted((-score(anchor, other), other) for other in known if other != anchor)
        alike = [pair for pair in order if known[pair[1]][0] == known[anchor][0]][:positives]
        for positive_score, positive in alike:
            within = [
                pair for pair in order if known[pair[1]][0] != known[anchor][0]
                and percent[0] * -positive_score <= 100 * -pair[0] <= percent[1] * -positive_score
            ]
            found |= {(anchor, positive, rank, other, -positive_score, -s) for rank, (s, other) in enumerate(within[:k], 1)}
    return found


@pytest.mark.parametrize(("block", "spread"), [(16_384, 3), (40, 3), (16_384, 2_000), (90, 1 << 24)])
def test_negatives_match_a_comparison_of_all_rows(spark, monkeypatch, block, spread):
    monkeypatch.setattr(negatives, "CANDIDATES_IN_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS_IN_BLOCK", max(2, block // 20))
    monkeypatch.setattr(negatives, "FIRST_READ", 2)
    rng = random.Random(block + spread)
    centres = {label: [rng.randint(-spread, spread) for _ in range(6)] for label in "aabbc"}
    rows = []
    for i in range(400):
        label = rng.choice("aaaabbc")
        rows.append((i, label, [x + rng.randint(-spread, spread) for x in centres[label]]))
    rows += [(1_000, "only", [5] * 6), (1_010, "a", [0] * 6), (1_020, None, [1] * 6), (1_030, "b", None), (1_040, "a", [3, 3]), (None, "a", [9] * 6)]
    frame = spark.createDataFrame([(*row, 1) for row in [*rows, rows[0]]], "id bigint, label string, vector array<int>, score int")
    found = negatives.hard_negatives(frame, F.col("id") % 10 == 0, 3, 4)
    expected = plain_negatives(rows, lambda id: id % 10 == 0, 3, 4, (30, 90))
    assert {tuple(row) for row in found.collect()} == expected and len(expected) > 100


def test_few_entries_are_read_if_scores_fall_fast():
    import numpy as np

    values = np.arange(5_000)[:, None] * np.array([[3, -1]])
    lists = negatives.SortedLists(np.arange(5_000), np.zeros(5_000), values.astype(float))
    lists.vectors[:4_000] = np.nan  # never scored
    (rows, scores), = lists.best(np.array([2.0, -1.0]), np.ones(5_000, bool), [negatives.ANY_SCORE], 3)
    assert rows.tolist() == [4_999, 4_998, 4_997] and scores[0] == 7 * 4_999


def test_integer_vectors(spark):
    vectors = [None, [], [0.5, -0.001], [1.0, None], [float("nan")], [float("inf")], [1e30]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "id int, v array<float>")
    found = [row.q for row in rows.orderBy("id").select(negatives.integer_vector(F.col("v")).alias("q")).collect()]
    assert found == [None, [], [128, math.floor(-0.256)], None, None, None, None]


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "id bigint, label int, vector array<int>")
    assert negatives.hard_negatives(frame, F.lit(True)).count() == 0
