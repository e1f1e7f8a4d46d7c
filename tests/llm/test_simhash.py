"""SimHash groups against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from llm import simhash

ODD = [None, "", " \n\t ", "word", "Two\x0bwords", "Ünïcode 中文\x1cx\x85 🙂", "a" * 5_000, "same text here", "Same  text HERE\n"]


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(codes):
    """The least key of each key's component, by comparing all pairs."""
    root = {key: key for key in codes}
    for a in codes:
        for b in codes:
            if root[a] != root[b] and (codes[a] ^ codes[b]).bit_count() <= 2:
                low, high = sorted((root[a], root[b]))
                root = {key: low if group == high else group for key, group in root.items()}
    return root


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(1)
    prose = lambda n: [rng.choice(["river", "stone", "cloud", "amber"]) + str(rng.randrange(50)) for _ in range(n)]
    texts = [*ODD, *ODD[:4]]
    for _ in range(6):
        base = prose(300)
        for _ in range(12):
            at = rng.randrange(300)
            texts.append(" ".join([*base[:at], "changed", *base[at + 1 :]]))
    rows = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    found = {row.doc_id: row for row in simhash.group_by_fingerprint(rows).collect()}
    codes = {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    assert {i: row.fingerprint % (1 << 64) for i, row in found.items()} == codes
    assert {i: row.component_id for i, row in found.items()} == components(codes)
    assert found[1].component_id == 0 and found[8].component_id == 7


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(str(i * i) for i in range(500))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert simhash.fingerprint(text.encode()) == whole == plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [0, 3, 32])
def test_divided_buckets_lose_no_link(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(2)
    codes = set()
    for centre in (rng.getrandbits(64) for _ in range(3)):  # clouds whose members are partly near each other
        codes |= {centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice((1, 2, 3)))) for _ in range(100)}
    signed = [(i, code - (1 << 64) if code >> 63 else code) for i, code in enumerate(sorted(codes))]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "id bigint, code bigint").select("code"))
    known = {code: i for i, code in signed}
    root = {i: i for i, _ in signed}
    for row in links.collect():
        assert ((row.one ^ row.two) % (1 << 64)).bit_count() <= 2
        low, high = sorted((root[known[row.one]], root[known[row.two]]))
        root = {key: low if group == high else group for key, group in root.items()}
    assert root == components(dict(enumerate(sorted(codes))))


def test_no_documents(spark):
    assert simhash.group_by_fingerprint(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_text_ids_and_equal_keys(spark):
    rows = spark.createDataFrame([("b", "one two"), ("a", "One two"), ("a", "other"), (None, None)], "id string, body string")
    found = simhash.group_by_fingerprint(rows, "body", "id").orderBy(F.col("id"), "component_id").collect()
    assert [(row.id, row.component_id) for row in found] == [(None, None), ("a", "a"), ("a", "a"), ("b", "a")]
