"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code of 64 bits is cut into m segments. Codes that differ in fewer than m * (r + 1) bits differ in at
most r bits in some segment. So the search looks up all segment values at a distance of 0, 1, 2, ...
and stops for a query once its k-th verified distance is provably covered. Equal codes are one entry
of the index, which keeps their least ids. Queries and codes that meet in a segment value are compared
in blocks, and only the nearest of a block become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from llm.components import stored

BITS = 64
SEGMENTS = 8
#: Codes and queries in a block at most, about, even if all share a segment value.
CODES_IN_BLOCK, QUERIES_IN_BLOCK = 100_000, 10_000


def sign_code(vector: Column) -> Column:
    """The signs of the first 64 components as a bigint; NULL for a NULL or empty vector."""
    bits = F.transform(F.slice(vector, 1, BITS), lambda x: F.when(x > 0, 1).otherwise(0).cast("bigint"))
    code = F.aggregate(bits, F.lit(0).cast("bigint"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))
    return F.when(F.size(vector) > 0, code)


def _segments(code: Column) -> Column:
    """Array of (segment, value): the code cut into parts of equal width."""
    width = BITS // SEGMENTS
    part = lambda i: F.shiftrightunsigned(code, i * width).bitwiseAND(F.lit((1 << width) - 1))
    return F.array(*[F.struct(F.lit(i).alias("segment"), part(i).alias("value")) for i in range(SEGMENTS)])


def _flips(radius: int) -> Column:
    """All masks of a segment's width with exactly `radius` bits set."""
    masks = [sum(1 << bit for bit in bits) for bits in combinations(range(BITS // SEGMENTS), radius)]
    return F.lit(masks).cast("array<bigint>")


def _compare(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From (asked codes, their bounds, codes) to the k nearest codes of each within its bound, and all ties."""
        for batch in batches:
            for asked, bounds, codes in zip(*batch.columns, strict=True):
                codes = codes.values.to_numpy()
                found = []
                for query, bound in zip(asked.values.to_numpy(), bounds.values.to_numpy(), strict=True):
                    distance = np.bitwise_count((codes ^ query).view(np.uint64))
                    if len(codes) > k:
                        bound = min(bound, np.partition(distance, k)[k])
                    near = np.flatnonzero(distance <= bound)
                    found.append((np.full(len(near), query), codes[near], distance[near].astype(np.int32)))
                columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["asked", "code", "distance"])

    return run


def nearest_codes(
    queries: DataFrame, codes: DataFrame, k: int = 10, id: str = "vec_id", code: str = "code"
) -> DataFrame:
    """(query, neighbour, distance, rank) of the k codes nearest to each query, itself left out.

    Of equally distant codes the least ids come first. Codes that are NULL are neither searched nor
    found; repeated rows of one id count once, and fewer than k codes give as many neighbours.
    """
    known = codes.where(F.col(code).isNotNull() & F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(code).alias("code"))
    # One more than k, as a query doesn't find itself; the ids of a code are cut before they are gathered.
    first = Window.partitionBy("code").orderBy("id")
    classes = (
        known.distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    classes = stored(classes, "codes")
    spread = lambda code, total, size: F.pmod(F.xxhash64(code), F.lit(1 + total // size))
    index = (
        classes.withColumn("block", spread("code", classes.count(), CODES_IN_BLOCK))
        .select("code", "block", F.explode(_segments(F.col("code"))).alias("at"))
        .groupBy("at", "block").agg(F.collect_list("code").alias("codes")).drop("block")
    )
    asked = queries.where(F.col(code).isNotNull() & F.col(id).isNotNull()).select(F.col(code).alias("asked")).distinct()
    waiting, found, done = stored(asked.withColumn("bound", F.lit(BITS)), "asked"), None, []
    for radius in range(BITS // SEGMENTS + 1):
        probes = (
            waiting.withColumn("block", spread("asked", waiting.count(), QUERIES_IN_BLOCK))
            .select("asked", "bound", "block", F.explode(_segments(F.col("asked"))).alias("at"))
            .select("*", F.explode(_flips(radius)).alias("flip"))
            .withColumn("at", F.struct("at.segment", F.col("at.value").bitwiseXOR(F.col("flip")).alias("value")))
            .groupBy("at", "block").agg(F.collect_list("asked").alias("asked"), F.collect_list("bound").alias("bounds"))
        )
        seen = probes.join(index, "at").select("asked", "bounds", "codes").mapInArrow(
            _compare(k), "asked bigint, code bigint, distance int"
        )
        if found is not None:
            seen = seen.union(found.join(waiting, "asked", "left_semi").select("asked", "code", "distance"))
        # Codes farther than the k-th neighbour so far can't come back.
        sized = seen.distinct().join(classes.select("code", F.size("ids").alias("n")), "code")
        nearer = Window.partitionBy("asked").orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)
        kept = sized.withColumn("nearer", F.coalesce(F.sum("n").over(nearer), F.lit(0))).where(F.col("nearer") <= k)
        found = stored(kept.select("asked", "code", "distance", "n"), "found")
        # All codes nearer than this have been seen by now.
        covered = SEGMENTS * (radius + 1)
        state = found.groupBy("asked").agg(F.sum("n").alias("n"), F.max("distance").alias("bound")).where(F.col("n") > k)
        settled = state.where(F.col("bound") < covered)
        done.append(found.join(settled, "asked", "left_semi").select("asked", "code", "distance"))
        waiting = waiting.select("asked").join(settled, "asked", "left_anti").join(state.drop("n"), "asked", "left")
        waiting = stored(waiting.withColumn("bound", F.coalesce("bound", F.lit(BITS))), "waiting")
        if waiting.isEmpty():
            break
    else:  # fewer codes than asked for: all have been seen
        done.append(found.join(waiting, "asked", "left_semi").select("asked", "code", "distance"))
    near = done[0]
    for more in done[1:]:
        near = near.union(more)
    best = Window.partitionBy("query").orderBy("distance", "neighbour")
    return (
        queries.select(F.col(id).alias("query"), F.col(code).alias("asked")).distinct()
        .join(near, "asked").join(classes, "code")
        .select("query", F.explode("ids").alias("neighbour"), "distance").where("query <> neighbour")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    )
