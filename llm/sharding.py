"""Deal rows into shards of exact sizes by a uniform random permutation.

The rows first lie in chunks by a hash. A communication matrix says how many rows each chunk sends
to each cell (a shard is a row of cells); its entries are drawn from the hypergeometric
distribution, as a uniform permutation would deal them. Each chunk permutes its rows and hands
them out by its line of the matrix; each cell permutes what it has received. Cell sizes are known
beforehand, so the slots of a shard are gapless although no task holds a whole shard.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, Window, functions as F


def hypergeometric(good: int, bad: int, draws: int, rng: random.Random) -> int:
    """How many of `draws` items taken from good + bad items are good, by exact inversion.

    The search starts at the mode and goes outwards, so it takes about as many steps as the
    distribution is wide.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = min(high, max(low, (good + 1) * (draws + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    at_mode = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - at_mode
    down, up, p_down, p_up = mode, mode, at_mode, at_mode
    while left > 0:
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            if (left := left - p_up) <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            if (left := left - p_down) <= 0:
                return down
        if (up == high and down == low) or p_up + p_down == 0:
            return mode  # what is left is a rounding error
    return mode


def communication_matrix(chunks: list[int], cells: list[int], rng: random.Random) -> Iterator[list[int]]:
    """For each chunk, how many of its rows go to each cell; lines and columns have exact sums."""
    room = list(cells)
    for size in chunks:
        line, free = [], sum(room)
        for cell, space in enumerate(room):
            free -= space
            taken = hypergeometric(space, free, size, rng)
            line.append(taken)
            room[cell] -= taken
            size -= taken
        yield line


def even_sizes(total: int, parts: int) -> list[int]:
    """Sizes that differ by one at most, the larger ones first."""
    return [total // parts + (part < total % parts) for part in range(parts)]


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0, chunks: int | None = None) -> DataFrame:
    """Add `shard` and `slot` to all rows: shard sizes differ by one at most, slots run from 0.

    The result depends on the rows' values and the seed alone, so a task that runs again gives the
    same. Rows with NULLs and repeated rows are dealt like any others (equal rows may swap places);
    an empty table stays empty. Columns named shard or slot are replaced; maps can't be columns.
    A task permutes about 1/chunks of the rows. By default there are as many chunks as shuffle
    partitions, within 64 to 2,048, as the matrix has about chunks x chunks entries.
    """
    chunks = chunks or min(2048, max(64, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    rows = rows.drop("shard", "slot")
    columns = [F.col(f"`{name}`") for name in rows.columns]
    draw = lambda use: F.xxhash64(F.lit(seed), F.lit(use), *columns)
    in_chunks = rows.withColumn("_chunk", F.pmod(draw("chunk"), F.lit(chunks)).cast("int"))
    sizes = dict(in_chunks.groupBy("_chunk").count().collect())  # one row for each chunk

    cells, begins = [], []
    for size in even_sizes(sum(sizes.values()), shards):
        parts = even_sizes(size, max(1, chunks // shards))
        begins += [sum(parts[:i]) for i in range(len(parts))]
        cells += parts
    lines = communication_matrix([sizes.get(chunk, 0) for chunk in range(chunks)], cells, random.Random(seed))
    ends = [(chunk, list(accumulate(line))) for chunk, line in enumerate(lines)]
    matrix = rows.sparkSession.createDataFrame(ends, "_chunk int, _ends array<bigint>")

    # Two hashes order the rows, so that different rows never tie.
    permuted = lambda by, use: F.row_number().over(Window.partitionBy(by).orderBy(draw(use), F.hash(*columns)))
    dealt = (
        in_chunks.withColumn("_rank", permuted("_chunk", "deal"))
        .join(F.broadcast(matrix), "_chunk")  # chunks x cells numbers
        .withColumn("_cell", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
    )
    first_slot = F.element_at(F.lit(begins), F.col("_cell") + 1)
    return dealt.withColumn("slot", first_slot + permuted("_cell", "place") - 1).select(
        *columns, (F.col("_cell") / F.lit(len(cells) // shards)).cast("int").alias("shard"), F.col("slot").cast("bigint")
    )
