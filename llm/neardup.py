"""Group near-duplicate documents by weighted MinHash.

Texts are sets of five-word shingles weighted by term frequency times a damped inverse document
frequency. Improved consistent weighted sampling draws signature values that two texts share with a
probability equal to their weighted Jaccard similarity. Texts that agree in all values of a band are
candidates, and linked if their weighted Jaccard similarity, computed in full, is at least 0.8. The groups
are the connected components of the links; equal texts always belong together.

The two most central members of each bucket are compared with all others, which joins most copies of a
text to one group. Only buckets whose other members are still in several groups go on. How much of a text's
weight lies in shingles that no other open candidate has limits how similar it can be to any text, and
texts that cannot reach 0.8 are done. The rest are compared in blocks: the similarities of all texts of a
block are computed at once by matrix products, and only the groups that they form become rows, so no link
between candidates is lost and large groups make no row for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from llm.components import connected_components, discard, stored
from llm.words import ALPHANUMERIC, mix, shingle_hashes, span_hashes, text_slices, word_spans

SHINGLE = 5
SIMILARITY = 0.8
#: A pair at the least similarity shares one of the bands with a probability of 99.98 %.
BANDS, ROWS = 12, 3
#: Document frequencies are counted in this many hashed slots. Rare shingles that share one make it
#: look as if each were in a few texts of a thousand, at any size of the corpus.
SLOTS = 1 << 18
#: Members of each bucket that are compared with all others first.
LEADERS = 2
#: Texts of a block, and their weight, which is one to two for each word. Two blocks are held at a time.
BLOCK_TEXTS, BLOCK_WEIGHT = 1024, 1_000_000
#: Shingles that so few texts of a block share are added up pair by pair; others go into matrix products.
FEW = 8
#: Shingles in a matrix product.
COLUMNS = 1024
#: Pairs that share fewer of all samples are not compared in full: a pair at the least similarity
#: shares 29 on average and fewer than this once in 10,000 times.
SHARED_SAMPLES = 18
#: Pairs whose texts are held as shingles at a time.
COMPARED = 2000
#: Sums of weights may differ by this share, as they are added up in any order.
ROUNDING = 1e-9
#: Shingles that are sampled at a time; a longer text is sampled at once.
CACHED_SHINGLES = 1 << 15

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _shingles(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, term frequency) of the distinct shingles of each text."""
    starts, ends, owner = word_spans(data, rows, ALPHANUMERIC)
    hashes, owner = shingle_hashes(span_hashes(data, starts, ends, ALPHANUMERIC), owner, len(rows) - 1, SHINGLE)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[: len(hashes)])
    return owner[first], hashes[first], np.diff(np.append(first, len(hashes)))


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of the partition have a shingle in each slot."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for _, data, rows in text_slices(batch.column(0)):
            _, shingles, _ = _shingles(data, rows)
            counts += np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "texts"])


def damped_idf(counts: np.ndarray, texts: int) -> np.ndarray:
    """Between 1 for a shingle of every text and 2 for one of a single text.

    The damping keeps large groups of near copies together: their common shingles are frequent only
    because of the group itself.
    """
    return 1 + np.log(np.maximum(texts, 2) / np.clip(counts, 1, texts or 1)) / np.log(max(texts, 2))


class WeightedSampler:
    """Consistent weighted samples of sets of weighted shingles."""

    def __init__(self, samples: int = BANDS * ROWS) -> None:
        rng = np.random.default_rng(7)
        size = 1 << 16  # variates are looked up by a hash of shingle and sample number
        self.rate = rng.gamma(2, 1, size)
        self.shift = rng.random(size)
        self.log_c = np.log(rng.gamma(2, 1, size))
        self.seeds = mix(np.arange(1, samples + 1, dtype=np.uint64) * _STEP)

    def signatures(self, rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One line for each row with shingles: the least value of each sample, which names its shingle and level."""
        firsts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        ends = np.append(firsts[1:], len(rows))
        logs = np.log(weights)
        result = np.empty((len(firsts), len(self.seeds)))
        line = 0
        while line < len(firsts):  # so few rows at a time that they stay in the processor's cache
            begin = firsts[line]
            next_line = max(line + 1, int(np.searchsorted(ends, begin + CACHED_SHINGLES, "right")))
            part = slice(begin, ends[next_line - 1])
            for i, seed in enumerate(self.seeds):
                drawn = (shingles[part] ^ seed) * _STEP
                at = (drawn >> np.uint64(48)).view(np.int64)
                rate, shift = self.rate.take(at), self.shift.take(at)
                level = np.floor(logs[part] / rate + shift)
                # The low bits tell apart shingles that drew the same variates.
                value = self.log_c.take(at) - rate * (level - shift + 1)
                value += ((drawn >> np.uint64(20)) & np.uint64(0xFFFFFFF)).astype(np.float64) * 1e-15
                result[line:next_line, i] = np.minimum.reduceat(value, firsts[line:next_line] - begin)
            line = next_line
        return result


def _weighted(texts: pa.Array, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row number, shingle, weight) of the distinct shingles of the texts that have words."""
    for row, data, rows in text_slices(texts):
        owner, shingles, times = _shingles(data, rows)
        if len(owner):
            yield owner + row, shingles, times * idf[(shingles % np.uint64(SLOTS)).astype(np.int64)]


def _signed(texts: pa.Array, sampler: WeightedSampler, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, signatures) of the texts that have words."""
    for owner, shingles, weights in _weighted(texts, idf):
        yield np.unique(owner), sampler.signatures(owner, shingles, weights).view(np.uint64)


def _bands(idf: Callable[[], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From (key, text) to (bucket, key) for each band."""
        sampler = WeightedSampler()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for rows, signature in _signed(batch.column(1), sampler, idf()):
                for band in range(BANDS):
                    bucket = np.full(len(rows), band + 1, np.uint64)
                    for value in signature[:, band * ROWS : (band + 1) * ROWS].T:
                        bucket = mix(bucket * _STEP + value)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket.view(np.int64)), pa.array(keys[rows])], names=["bucket", "key"]
                    )

    return run


def _sketches(idf: Callable[[], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From (key, text) to (key, text, shortened signature, weight); all texts have words."""
        sampler = WeightedSampler()
        for batch in batches:
            for owner, shingles, weights in _weighted(batch.column(1), idf()):
                rows, firsts = np.unique(owner, return_index=True)
                short = (mix(sampler.signatures(owner, shingles, weights).view(np.uint64)) >> np.uint64(33)).astype(np.int32)
                sketch = pa.ListArray.from_arrays(np.arange(0, short.size + 1, short.shape[1], dtype=np.int32), short.ravel())
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows)).columns, sketch, pa.array(np.add.reduceat(weights, firsts))],
                    names=["key", "text", "sketch", "weight"],
                )

    return run


def _shingle_weights(idf: Callable[[], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From (key, text) to (key, shingle, weight)."""
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for owner, shingles, weights in _weighted(batch.column(1), idf()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[owner]), pa.array(shingles.view(np.int64)), pa.array(weights)], names=["key", "shingle", "weight"]
                )

    return run


def weighted_jaccard(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two sorted sets of (shingles, weights)."""
    _, a, b = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[1][a], two[1][b]).sum()
    return float(shared / (one[1].sum() + two[1].sum() - shared)) if shared else 0.0


def _verifier(idf: Callable[[], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From (leader, leader's text, member, member's text) to the pairs that are similar enough."""
        for batch in (batch.slice(i, COMPARED) for batch in batches for i in range(0, batch.num_rows, COMPARED)):
            leaders, members = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            keys, firsts = np.unique(np.concatenate([leaders, members]), return_index=True)
            texts = pa.concat_arrays([batch.column(1), batch.column(3)]).take(pa.array(firsts))
            sets = {}  # each text is cut into shingles once, however many pairs it is in
            for owner, shingles, weights in _weighted(texts, idf()):
                rows, starts = np.unique(owner, return_index=True)
                sets |= zip(keys[rows].tolist(), zip(np.split(shingles, starts[1:]), np.split(weights, starts[1:]), strict=True), strict=True)
            pairs = zip(leaders.tolist(), members.tolist(), strict=True)
            linked = [pair for pair in pairs if weighted_jaccard(sets[pair[0]], sets[pair[1]]) >= SIMILARITY - ROUNDING]
            one, two = zip(*linked, strict=True) if linked else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64())], names=["one", "two"])

    return run


def shared_weights(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight that each two texts share, and the weight of each text.

    The nth occurrence of a shingle counts as a shingle of its own, so each has one weight in all texts.
    What a text shares with itself leaves out the shingles that no other text has.
    """
    parts = []
    for row, data, rows in text_slices(texts):
        owner, shingles, times = _shingles(data, rows)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        weights = idf[(shingles % np.uint64(SLOTS)).astype(np.int64)]
        parts.append((np.repeat(owner + row, times), np.repeat(shingles, times) + nth.astype(np.uint64) * _STEP, np.repeat(weights, times)))
    owner, shingles, weights = map(np.concatenate, zip(*parts, strict=True))
    total = np.bincount(owner, weights, len(texts))
    order = np.argsort(shingles, kind="stable")
    owner, shingles, weights = owner[order], shingles[order], weights[order]
    firsts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    counts = np.diff(np.append(firsts, len(shingles)))

    shared = np.zeros((len(texts), len(texts)))
    for n in range(2, FEW + 1):
        begins = firsts[counts == n]
        having = owner[begins[:, None] + np.arange(n)]
        np.add.at(shared, (having[:, :, None], having[:, None, :]), weights[begins][:, None, None])
    frequent = np.repeat(counts > FEW, counts)
    column = np.repeat(np.cumsum(counts > FEW) - 1, counts)[frequent]
    owner, roots = owner[frequent], np.sqrt(weights[frequent])
    for begin in range(0, int(np.count_nonzero(counts > FEW)), COLUMNS):
        part = slice(*np.searchsorted(column, [begin, begin + COLUMNS]))
        matrix = np.zeros((len(texts), COLUMNS))
        matrix[owner[part], column[part] - begin] = roots[part]
        shared += matrix @ matrix.T
    return shared, total


def first_of_group(alike: np.ndarray) -> np.ndarray:
    """For each text the first one that it is connected with, given which ones are alike."""
    first, left = np.arange(len(alike)), alike.any(0)
    for i in np.flatnonzero(left):
        reached = np.array([i] if left[i] else [], np.int64)
        while len(reached):
            first[reached], left[reached] = i, False
            reached = np.flatnonzero(alike[reached].any(0) & left)
    return first


def _block_links(idf: Callable[[], np.ndarray]):
    def run(block: pa.Table) -> pa.Table:
        """From the (key, text) of a block to links that connect the texts of each group in it."""
        keys = block["key"].to_numpy()
        shared, total = shared_weights(block["text"], idf())
        shared *= 1 + SIMILARITY
        first = first_of_group(shared >= (total[:, None] + total) * (SIMILARITY - ROUNDING))
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"one": keys[linked], "two": keys[first[linked]]})

    return run


def _text_key(text: str, key: str) -> Column:
    """A hash of the text; each document without a text is a text of its own."""
    return F.when(F.col(text).isNull(), F.xxhash64(F.lit("no text"), key)).otherwise(F.xxhash64(text))


def _still_open(members: DataFrame, wording: DataFrame, idf: Callable[[], np.ndarray]) -> DataFrame:
    """(bucket, key, root, weight) of members of several groups that can be similar enough to others."""
    several = members.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    members = members.join(several.select("bucket"), "bucket")
    texts = wording.join(members.select("key").distinct(), "key", "left_semi").select("key", "text")
    shingles = texts.mapInArrow(_shingle_weights(idf), "key bigint, shingle bigint, weight double")
    # A shingle of a single text leaves that text's key and weight as the least ones.
    shingles = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("weight").alias("weight"))
    own = shingles.where("n = 1").groupBy("key").agg(F.sum("weight").alias("own"))
    reach = wording.select("key", "weight").join(own, "key", "left").withColumn("common", F.col("weight") - F.coalesce("own", F.lit(0.0)))
    reach = reach.where(F.col("common") >= F.col("weight") * (SIMILARITY - ROUNDING)).select("key", "weight")
    return members.join(reach, "key").select("bucket", "key", "root", "weight")


def _blocks(members: DataFrame) -> DataFrame:
    """(bucket, low, high, key): the members of each two blocks of a bucket that have to be compared.

    A small bucket is one block. In others the largest group has blocks of its own, which are compared
    with those of the other groups but not with each other.
    """

    def parts(texts: Column, weight: Column) -> Column:
        return F.ceil(F.greatest(texts / BLOCK_TEXTS, weight / BLOCK_WEIGHT)).cast("int")

    n, weight, largest = F.col("n"), F.col("weight"), F.col("largest")
    groups = members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    sizes = groups.groupBy("bucket").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.max(F.struct("n", "root", "weight")).alias("largest")
    ).where("groups > 1")
    one = parts(n, weight) == 1
    sizes = sizes.select(
        "bucket",
        largest.root.alias("largest"),
        F.when(one, 1).otherwise(parts(n - largest.n, weight - largest.weight)).alias("others"),
        F.when(one, 0).otherwise(parts(largest.n, largest.weight)).alias("own"),
    )
    in_own = (F.col("root") == F.col("largest")) & (F.col("own") > 0)
    placed = members.select("bucket", "key", "root").join(sizes, "bucket").select(
        "bucket",
        "key",
        F.when(in_own, F.expr("others + pmod(key, own)")).otherwise(F.expr("pmod(key, others)")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.when(in_own, F.col("others")).otherwise(F.expr("others + own")) - 1)).alias("other"),
    )
    return placed.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "key")


def near_duplicate_groups(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, text_key, group_id, group_size) of every document; group_id is the least key of its group.

    Texts of fewer than five words are one shingle; texts without words, and those of equal
    wording, group only if similar or equal. Documents with a NULL text are alone. Repeated rows
    and repeated keys are documents of one group if their texts are.
    """
    spark = documents.sparkSession
    keyed = documents.select(F.col(key).alias("id"), _text_key(text, key).alias("text_key"), F.col(text).alias("text"))
    texts = keyed.where("text IS NOT NULL").select("text_key", "text")

    counted = texts.select("text").mapInArrow(_slot_counts, "slot bigint, texts bigint")
    slots = counted.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()  # at most SLOTS rows
    counts = np.zeros(SLOTS, np.int64)
    counts[slots["slot"].to_numpy()] = slots["texts"].to_numpy()
    idf = spark.sparkContext.broadcast(damped_idf(counts, texts.count()))

    banded = texts.mapInArrow(_bands(lambda: idf.value), "bucket bigint, key bigint").distinct()
    banded = stored(banded, "bands")
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = banded.join(shared, "bucket")
    # The text that others were copied from shares more bands with more texts than its copies do.
    central = shared.groupBy("key").agg(F.sum("n").alias("met"))
    buckets = shared.join(central, "key").select("bucket", "key", F.struct("met", "key").alias("place"))
    buckets = stored(buckets, "buckets")

    # One copy of each candidate; other copies are left out before the shuffle.
    wording = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    wording = wording.join(central.withColumnRenamed("key", "text_key"), "text_key", "left_semi")
    sketched = wording.mapInArrow(_sketches(lambda: idf.value), "key bigint, text string, sketch array<int>, weight double")
    wording = stored(sketched, "candidates")
    discard(banded)
    leading, following = (wording.drop("weight").toDF(one, f"{one}_text", f"{one}_sketch") for one in ("leader", "member"))
    same = F.filter(F.zip_with("leader_sketch", "member_sketch", lambda a, b: a == b), lambda equal: equal)
    order = Window.partitionBy("bucket").orderBy(F.desc("place"))  # Spark cuts each task's rows before it shuffles them
    ranked = buckets.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LEADERS)
    leaders = stored(ranked.select("bucket", F.col("place").alias("leader")), "leaders")
    pairs = buckets.join(leaders, "bucket").where("place < leader").select(F.col("leader.key").alias("leader"), F.col("key").alias("member")).distinct()
    alike = (
        pairs.join(following.drop("member_text"), "member").join(leading.drop("leader_text"), "leader")
        .where(F.size(same) >= SHARED_SAMPLES).select("leader", "member")
    )
    both = (
        alike.join(leading.drop("leader_sketch"), "leader")
        .join(following.drop("member_sketch"), "member")  # last, as members spread over the tasks
        .select("leader", "leader_text", "member", "member_text")
    )
    found = stored(both.mapInArrow(_verifier(lambda: idf.value), "one bigint, two bigint"), "links")
    first_roots = connected_components(found)

    # Those that led were compared with all others.
    led = leaders.groupBy("bucket").agg(F.min("leader").alias("last"))
    waiting = buckets.join(led, "bucket").where("place < last").select("bucket", "key")
    waiting = waiting.join(first_roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    waiting = stored(_still_open(waiting, wording, lambda: idf.value), "waiting", instead_of=buckets)
    blocks = _blocks(waiting).join(wording.select("key", "text"), "key").groupBy("bucket", "low", "high")
    more = stored(blocks.applyInArrow(_block_links(lambda: idf.value), "one bigint, two bigint"), "links")
    roots = connected_components(first_roots.union(more))
    for table in (found, first_roots, leaders, waiting, more, wording):
        discard(table)

    grouped = keyed.select("id", "text_key").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "text_key"))
    groups = grouped.groupBy("root").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    return grouped.join(groups, "root").select(F.col("id").alias(key), "text_key", "group_id", "group_size")


def drop_near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep one document of each group, the one with the least key; repeated rows of it count once."""
    groups = near_duplicate_groups(documents, text, key)
    kept = groups.where(F.col(key).eqNullSafe(F.col("group_id"))).groupBy("group_id").agg(F.min("text_key").alias("_kept"))
    keyed = documents.withColumn("_text_key", _text_key(text, key))
    return (
        keyed.join(kept, (F.col("_text_key") == F.col("_kept")) & F.col(key).eqNullSafe(F.col("group_id")), "left_semi")
        .dropDuplicates(["_text_key", key])
        .drop("_text_key")
    )
