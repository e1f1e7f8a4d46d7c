"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set if it is set in more than half of the hashes of a text's
shingles. Two fingerprints are linked if they differ in at most two bits. Cut into four blocks of 16
bits, such a pair agrees in at least two blocks, so fingerprints meet in buckets of two equal blocks
and their distance is then verified. A bucket that many fingerprints share is divided: each of them
joins the parts for all values at most one bit away from its own, and two fingerprints at most two bits
apart have such a value in common. No part then holds more than 33 of them, so a group of n near copies
costs about n comparisons and not n². The groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from llm.components import connected_components, discard, stored

SHINGLE = 3
SEED = 42
#: Linked fingerprints differ in at most this many bits.
DISTANCE = 2
BLOCKS, BLOCK_BITS = 4, 16
#: Buckets of more fingerprints are divided.
CROWDED = 32
#: Shingles hashed at a time.
PIECE = 1 << 16

_SPACE = 32
#: Maps A-Z to a-z and all white space to the space.
_FOLDED = bytes(_SPACE if b in b"\t\n\r\v\f" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of a text in UTF-8; zero if it has no words.

    Words are parted by white space. A text of fewer words than a shingle is one shingle.
    """
    folded = np.frombuffer((text or b"").translate(_FOLDED), np.uint8)
    space = folded == _SPACE
    kept = ~space
    kept[1:] |= ~space[:-1]  # one space stays after each word
    words = folded[kept].tobytes().rstrip()
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == _SPACE)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(words))
    n = max(1, len(starts) - SHINGLE + 1)
    starts, ends = starts[:n], ends[-n:]
    counts = np.zeros(64, np.int64)
    for at in range(0, n, PIECE):
        spans = map(slice, starts[at : at + PIECE].tolist(), ends[at : at + PIECE].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, map(words.__getitem__, spans), repeat(SEED)), np.dtype(">u8"))
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, text) to (key, fingerprint)."""
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["key", "fingerprint"])


def _buckets(code: Column) -> Column:
    """Array of (mask, bits): the code's bits in each choice of blocks that a linked code may share."""
    block = (1 << BLOCK_BITS) - 1
    masks = [sum(block << BLOCK_BITS * i for i in chosen) for chosen in combinations(range(BLOCKS), BLOCKS - DISTANCE)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*[F.struct(F.lit(mask).cast("bigint").alias("mask"), code.bitwiseAND(F.lit(mask).cast("bigint")).alias("bits")) for mask in signed])


def _values_nearby(code: Column, mask: Column) -> Column:
    """The code and all codes that differ from it in one bit outside the mask."""
    bits = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)).cast("bigint") for i in range(64)])
    free = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)
    return F.concat(F.array(code), F.transform(free, lambda bit: code.bitwiseXOR(bit)))


def fingerprint_links(codes: DataFrame) -> DataFrame:
    """(one, two) with one < two: enough links between the distinct codes of one bigint column to join all linked ones."""
    keyed = codes.toDF("code").select("code", F.explode(_buckets(F.col("code"))).alias("bucket"))
    # Stored, so that both sides of the join are shuffled right before it and Spark can split a crowded bucket.
    shared = stored(keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    crowded = F.col("n") > CROWDED
    part = F.when(crowded, _values_nearby(F.col("code"), F.col("bucket.mask"))).otherwise(F.array(F.lit(0).cast("bigint")))
    parts = (
        keyed.join(shared, "bucket").select("code", "bucket", crowded.alias("crowded"), F.explode(part).alias("part"))
        .groupBy("bucket", "crowded", "part").agg(F.sort_array(F.collect_list("code")).alias("codes"))  # CROWDED or 33 at most
        .where(F.size("codes") > 1)
    )
    # All codes of a divided bucket's part are near each other, so links to the first one join them.
    linking = F.when(F.col("crowded"), F.slice("codes", 1, 1)).otherwise(F.col("codes"))
    met = parts.select(F.posexplode(linking).alias("place", "one"), "codes").select(
        "one", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("two")
    )
    links = met.where(F.bit_count(F.col("one").bitwiseXOR(F.col("two"))) <= DISTANCE).distinct()
    found = stored(links, "links")
    discard(shared)
    return found


def group_by_fingerprint(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, fingerprint, component_id) of every document; component_id is the least key that links lead to.

    Texts without words, NULL and empty ones too, have the fingerprint zero and are linked like others.
    Repeated rows and keys stay, and a table without rows gives none. Other columns are left out.
    """
    marked = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = documents.schema[key].dataType.simpleString()
    marked = stored(marked.mapInArrow(_fingerprints, f"key {kind}, fingerprint bigint"), "fingerprints")
    # Equal fingerprints are one from here on, however many documents have it.
    codes = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("least")), "codes")
    links = fingerprint_links(codes.select("fingerprint"))
    roots = connected_components(links)
    rooted = codes.join(roots.toDF("fingerprint", "root"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "groups", instead_of=codes)
    discard(links)
    discard(roots)
    return marked.join(components, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
