"""Ordered analytics: running sums, previous values and row numbers.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. When one key can
hold a large share of the data (a hot account or company), the functions below take a
``block`` expression that cuts each key into ordered blocks of bounded size. The running
value is then

    offset of all earlier blocks  +  running value inside the row's own block,

where the offsets come from a small pre-aggregated table (one row per key and block), and
the row-level window is partitioned by (key, block). No task ever holds a whole hot key.
``block`` must be non-decreasing in the order (for a numeric sequence: ``seq div span``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_dir

UNBOUNDED = Window.unboundedPreceding
CURRENT = Window.currentRow


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def null_add(a: Column, b: Column) -> Column:
    """``a + b`` where a NULL side counts as absent; NULL only when both are NULL."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def running_sum(df: DataFrame, keys: list[str], order: list, value: str, out: str,
                block: Column | None = None) -> DataFrame:
    """``out`` = sum of ``value`` over rows of the same ``keys`` up to this row in ``order``.

    NULL values are skipped; the sum is NULL while no non-NULL value has been seen. With
    ``block`` the keys must be non-NULL (they are equi-join keys), and rows are expected to
    be hash-partitioned on ``keys + block`` (the caller's ``repartition``), so the row-level
    work needs no further shuffle of the large side.
    """
    order_cols = _cols(order)
    if block is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(UNBOUNDED, CURRENT)
        return df.withColumn(out, F.sum(value).over(w))
    blk = "_blk"
    with_blk = df.withColumn(blk, block)
    totals = with_blk.groupBy(*keys, blk).agg(F.sum(value).alias("_blk_sum"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(UNBOUNDED, -1)
    offsets = totals.select(*keys, blk, F.sum("_blk_sum").over(before).alias("_blk_off"))
    inner = Window.partitionBy(*keys, blk).orderBy(*order_cols).rowsBetween(UNBOUNDED, CURRENT)
    return (with_blk.join(offsets, on=[*keys, blk], how="left")
            .withColumn(out, null_add(F.col("_blk_off"), F.sum(value).over(inner)))
            .drop(blk, "_blk_off"))


def previous_value(df: DataFrame, keys: list[str], order: list, value: str, out: str) -> DataFrame:
    """``out`` = ``value`` of the previous row of the same keys in ``order``; NULL on the first."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(out, F.lag(value).over(w))


def rank_rows(df: DataFrame, order: list, out: str = "rk", partition_by: list[str] | None = None,
              dtype: str = "bigint") -> DataFrame:
    """1-based ``row_number`` by ``order`` within ``partition_by``.

    Unpartitioned numbering of a whole table funnels it through one task; use
    :func:`ordered_row_number` for that.
    """
    w = Window.partitionBy(*(partition_by or [])).orderBy(*_cols(order))
    return df.withColumn(out, F.row_number().over(w).cast(dtype))


def ordered_row_number(df: DataFrame, order: list[Column], out: str = "rk") -> DataFrame:
    """1-based row number over a whole table by any total ``order``.

    Rows are dealt into ranges of the order, sorted there, and stored in the session's shared folder
    with their place in the range; the rows of earlier ranges are added when read. Spark samples the
    borders of the ranges, so values that very many rows share are split too, by the rest of the
    order. The rows are stored since a second pass over them might draw other borders.
    """
    path = fresh_dir(df.sparkSession, "ordered")
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)  # the range, then 33 bits for the row
    placed = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))  # one row for each range
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(UNBOUNDED, -1))
    starts = counts.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), on="_range").select(*df.columns, number.alias(out))


def group_key(keys: list[str]) -> Column:
    """One non-NULL join key for possibly-NULL grouping columns (NULLs form their own group)."""
    return F.struct(*[F.struct(F.col(k).isNull().alias("n"), F.col(k).alias("v")).alias(k) for k in keys])


def keyed_running_sum(df: DataFrame, keys: list[str], seq: str, value: str, out: str,
                      span: int = 1 << 20) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``seq`` order, skew-safe, one row per ``seq``.

    Rows are hash-partitioned once on ``(keys, seq div span)``; repeated rows of one
    ``seq`` (redelivered copies) are dropped there. NULL keys group together. The keys and
    block are non-nullable and the payload travels as one struct, so the block totals and
    the row-level window share one exchange.
    """
    others = [c for c in df.columns if c != seq]
    packed = df.select(group_key(keys).alias("_gk"), seq,
                       F.coalesce(F.expr(f"{seq} div {int(span)}"), F.lit(0).cast("bigint")).alias("_sb"),
                       F.struct(*others).alias("_row"))
    part = (packed.repartition("_gk", "_sb").dropDuplicates(["_gk", "_sb", seq])
            .select("_gk", "_sb", seq, "_row.*"))
    summed = running_sum(part, ["_gk"], [seq], value, out, block=F.col("_sb"))
    return summed.drop("_gk", "_sb")


def distinct_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` where rows with equal keys are copies (any copy is kept).

    The non-key columns travel through the shuffle as one struct, so every later branch
    that reads the result needs the same exchange and Spark reuses it instead of
    re-reading and re-shuffling the input per branch.
    """
    others = [c for c in df.columns if c not in keys]
    packed = df.select(*keys, F.struct(*others).alias("_row"))
    return packed.dropDuplicates(keys).select(*keys, "_row.*")


def running_sum_and_previous(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                             prev_out: str, prefix: Column | None = None) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in the binary order of the text ``order``, and
    the previous row's running sum (NULL on a group's first row).

    Rows are split into blocks by ``prefix``, a leading part of ``order`` (by default its
    first 16 characters): it keeps the order, so blocks are consecutive ranges of a group. Block totals give
    each block its offset; the first row of a block takes that offset as its previous
    value. NULL values are skipped and a sum is NULL while no value has been seen. NULL
    keys group together. A hot group is spread over as many tasks as it has prefixes.
    """
    others = [c for c in df.columns if c != order]
    blk = F.coalesce(F.substring(order, 1, 16) if prefix is None else prefix, F.lit(""))
    packed = df.select(group_key(keys).alias("_gk"), blk.alias("_blk"), order, F.struct(*others).alias("_row"))
    part = packed.repartition("_gk", "_blk").select("_gk", "_blk", order, "_row.*")
    # Summed before the shuffle, so it moves a row per block and task rather than every row once more.
    totals = packed.groupBy("_gk", "_blk").agg(F.sum(F.col("_row")[value]).alias("_blk_sum"))
    before = Window.partitionBy("_gk").orderBy("_blk").rowsBetween(UNBOUNDED, -1)
    offsets = totals.select("_gk", "_blk", F.sum("_blk_sum").over(before).alias("_off"))
    w = Window.partitionBy("_gk", "_blk").orderBy(order)
    inner = F.sum(value).over(w.rowsBetween(UNBOUNDED, CURRENT))
    summed = part.join(offsets, on=["_gk", "_blk"], how="left").withColumn(out, null_add(F.col("_off"), inner))
    first_in_block = F.row_number().over(w) == 1
    previous = F.when(first_in_block, F.col("_off")).otherwise(F.lag(out).over(w))
    return summed.withColumn(prev_out, previous).drop("_gk", "_blk", "_off")


def neighbour_value(df: DataFrame, keys: list[str], order: list[str], value: str, out: str, block: Column,
                    ahead: bool = False, end_out: str | None = None) -> DataFrame:
    """``out`` = ``value`` of the row before this one among those of the same ``keys``, NULL on the first.

    With ``ahead`` it is the row after this one. ``end_out`` names an optional column for the value of
    the first row of the keys (the last one with ``ahead``). ``order`` must tell rows apart, and ``block``
    must be non-NULL and non-decreasing in it: each block is handled on its own, and a small table with
    one row per block carries values across. NULL keys group together.
    """
    row = F.struct(*[F.col(name).alias(f"o{i}") for i, name in enumerate(order)], F.col(value).alias("v"))
    near, far = (F.min, F.max) if ahead else (F.max, F.min)

    def sequence(*names: str) -> list[Column]:
        return [F.col(name).desc() if ahead else F.col(name).asc() for name in names]

    parts = df.withColumns({"_gk": group_key(keys), "_blk": block})
    across = Window.partitionBy("_gk").orderBy(*sequence("_blk"))
    blocks = parts.groupBy("_gk", "_blk").agg(near(row).alias("_near"), far(row).alias("_far"))
    carried = blocks.select("_gk", "_blk", F.lag("_near").over(across).alias("_near"), F.first("_far").over(across).alias("_far"))
    inside = F.lag(F.struct(F.col(value).alias("v"))).over(Window.partitionBy("_gk", "_blk").orderBy(*sequence(*order)))
    found = parts.withColumn("_inside", inside).join(carried, on=["_gk", "_blk"], how="left")
    added = {out: F.when(F.col("_inside").isNotNull(), F.col("_inside.v")).otherwise(F.col("_near.v"))}
    if end_out:
        added[end_out] = F.col("_far.v")
    return found.withColumns(added).drop("_gk", "_blk", "_inside", "_near", "_far")
