"""Continuously maintained top-N with keyed upserts per changed rank.

The input is append-only, so the top N after a batch is the top N of (previous top N plus
the batch): only N rows of state are kept. Each batch is first reduced to its own top N
(``orderBy().limit()`` plans as a per-task top-N and a merge), so no batch sends all of
its rows through one task. Ranks whose occupant changed are published as key/value
messages: key = the rank as CSV, value = the row as CSV (NULL value for a vacated rank).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sinks.keyed import committed_batch, read_current, replace_table
from .runner import batch_folder, stream_id


def top_n(df: DataFrame, order: list[Column], n: int, rk: str = "rk") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank (a bounded final window)."""
    return df.orderBy(*order).limit(n).withColumn(rk, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def rank_changes(previous: DataFrame | None, current: DataFrame, id_col: str, columns: list[str],
                 rk: str = "rk") -> DataFrame:
    """Upsert messages for ranks whose occupant differs between two top-N tables."""
    cur = current.select(rk, id_col, *columns)
    if previous is None:
        changed = cur
    else:
        prev = previous.select(rk, F.col(id_col).alias("_prev_id"))
        changed = (cur.join(prev, on=rk, how="full_outer")
                   .where(~F.col(id_col).eqNullSafe(F.col("_prev_id"))).drop("_prev_id"))
    value = F.when(F.col(id_col).isNotNull(), F.to_csv(F.struct(*columns)))
    return changed.select(rk, F.col(rk).cast("string").alias("key"), value.alias("value"), id_col, *columns)


class TopNBatchWriter:
    """``foreachBatch`` callback: fold a batch into the stored top N and log changed ranks.

    ``publish`` gets the key/value messages of each batch, to send them to a topic for instance (see
    :func:`tallyflow.sinks.upsert_log.upsert_log_sink`). A batch repeated after a failure publishes
    its messages again, which leaves the last value of every key as it is.
    """

    def __init__(self, target: str, order_fn, n: int, id_col: str, columns: list[str], prepare=None, publish=None):
        self.target = target.rstrip("/")
        self.order_fn = order_fn
        self.n = n
        self.id_col = id_col
        self.columns = columns
        self.prepare = prepare
        self.publish = publish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            self._fold(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _fold(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch, batch_id, self.target) if self.prepare else batch
        table = f"{self.target}/top"
        stream = stream_id(batch)
        if committed_batch(spark, table, stream) >= batch_id:
            return
        previous = read_current(spark, table)
        # Redelivered copies share the id; drop them before ranking so a copy never takes two ranks.
        candidates = (rows.select(self.id_col, *self.columns).dropDuplicates([self.id_col])
                      .orderBy(*self.order_fn()).limit(self.n))
        if previous is not None:
            candidates = candidates.unionByName(previous.select(self.id_col, *self.columns)) \
                .dropDuplicates([self.id_col])
        # At most N rows; cached so the change log and the snapshot see the same ranking.
        current = top_n(candidates, self.order_fn(), self.n).cache()
        changes = rank_changes(previous, current, self.id_col, self.columns)
        changes.write.mode("overwrite").parquet(batch_folder(batch, batch_id, self.target, "changes"))
        if self.publish:
            self.publish(changes.select("key", "value"))
        replace_table(current, table, (stream, batch_id))
        current.unpersist()


def _rank_log(batch: str, n: int, columns: list[str]):
    def run(rows: pa.Table) -> pa.Table:
        """From rows with their ``batch`` and ``_place`` in the order of all rows to the ranks each batch changes."""
        rows = rows.sort_by([(batch, "ascending"), ("_place", "ascending")])
        places = rows["_place"].to_numpy()
        row_at = np.argsort(places)
        batches = rows[batch].to_numpy()
        borders = [0, *(np.flatnonzero(batches[1:] != batches[:-1]) + 1), len(batches)]
        top, changes = np.empty(0, np.int64), []
        for begin, end in zip(borders, borders[1:]):
            now = np.sort(np.concatenate([top, places[begin:end]]))[:n]
            changed = np.append(np.flatnonzero(now[: len(top)] != top), np.arange(len(top), len(now)))
            changes.append((np.full(len(changed), begin), changed + 1, row_at[now[changed] - 1]))
            top = now
        first, ranks, occupants = (np.concatenate(part) for part in zip(*changes))
        taken = rows.select(columns).take(occupants)
        return pa.Table.from_arrays([rows[batch].take(first), pa.array(ranks), *taken.columns], names=[batch, "rk", *columns])

    return run


def top_n_change_log(rows: DataFrame, batch: str, order_fn, n: int, id_col: str,
                     columns: list[str]) -> DataFrame:
    """Batch form of the change log, with ``batch`` (a DATE) as the micro-batch of each row.

    A row can only be in the top N after batch ``b`` if it is in the top N of its own
    batch, so the per-batch top N (a rank filter Spark limits per task before the shuffle)
    are the only candidates: at most N per batch whatever the data size. One task then goes
    through them batch by batch, as the stream does, and holds each candidate once.
    """
    w_batch = Window.partitionBy(batch).orderBy(*order_fn())
    cands = (rows.where(F.col(batch).isNotNull()).select(batch, id_col, *columns)
             .withColumn("_r", F.row_number().over(w_batch)).where(F.col("_r") <= n).drop("_r"))
    placed = cands.withColumn("_place", F.row_number().over(Window.orderBy(*order_fn())).cast("bigint"))
    schema = StructType([cands.schema[batch], StructField("rk", LongType()), *(cands.schema[name] for name in [id_col, *columns])])
    changed = placed.groupBy().applyInArrow(_rank_log(batch, n, [id_col, *columns]), schema)
    return changed.select(batch, "rk", F.col("rk").cast("string").alias("key"),
                          F.to_csv(F.struct(*columns)).alias("value"), id_col, *columns)


def read_changes(spark: SparkSession, target: str) -> DataFrame:
    """All published rank changes with their batch id."""
    return spark.read.parquet(f"{target.rstrip('/')}/changes")
