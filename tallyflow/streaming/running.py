"""Running sums and previous values on streams, for keys of any size.

Each micro-batch (``foreachBatch``) writes its rows with the running sum they arrive at and the
one before it. Inside the batch the sums are built block by block, as in
:mod:`tallyflow.operators.running`, so no task holds a whole hot key; earlier batches come in as
one opening sum per key, from totals of which every batch has stored its own:

    <target>/rows/stream=<id>/batch=<id>     the rows of the batch with both sums
    <target>/totals/stream=<id>/batch=<id>   what the batch adds to the sum of each key

Previous values work alike, with the first and last row that a batch has of each key (``ends``) in
place of the totals.

A restarted stream goes on from its checkpoint, a repeated batch replaces its own folders, and
rows delivered again are left out. No state lies in memory between batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.running import group_key, neighbour_value, running_sum_and_previous
from ..sources.tables import read_if_present
from .runner import batch_folder, run, stream_id

BATCH_FIELDS = [StructField("stream", StringType()), StructField("batch", LongType())]


class OrderedRowsWriter:
    """What the callbacks below share: the outputs of earlier batches, and rows that are new.

    ``order`` identifies a row; rows of a later batch come after those of earlier ones, and rows
    without ``order`` are left out.
    """

    def __init__(self, target: str, keys: list[str], order: str):
        self.target, self.keys, self.order = target.rstrip("/"), keys, order

    def _earlier(self, batch: DataFrame, batch_id: int, name: str, fields: list[StructField]) -> DataFrame:
        """One output of all other batches."""
        stored = read_if_present(batch.sparkSession, f"{self.target}/{name}", StructType([*fields, *BATCH_FIELDS]))
        return stored.where(~((F.col("stream") == stream_id(batch)) & (F.col("batch") == batch_id)))

    @contextmanager
    def _fresh(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """The rows of the batch that no other batch has brought, persisted while the outputs are written.

        The batch is persisted before its range is looked up, so its source is read and parsed once.
        """
        held = [batch.where(F.col(self.order).isNotNull()).dropDuplicates([self.order]).persist()]
        try:
            low, high = held[0].agg(F.min(self.order), F.max(self.order)).first()
            stored = self._earlier(batch, batch_id, "rows", [batch.schema[self.order]])
            known = stored.where(F.col(self.order).between(low, high)).select(self.order)
            if not known.isEmpty():
                held.append(held[0].join(known, on=self.order, how="left_anti").persist())
                held[1].count()  # complete, so the whole batch needn't be held as well
                held[0].unpersist()
            yield held[-1]
        finally:
            for rows in held:
                rows.unpersist()

    def _of_keys_in(self, fresh: DataFrame, earlier: DataFrame) -> DataFrame:
        """The rows of ``earlier`` whose keys occur in ``fresh``."""
        return (earlier.withColumn("_key", group_key(self.keys))
                .join(fresh.select(group_key(self.keys).alias("_key")).distinct(), on="_key", how="left_semi").drop("_key"))


class RunningSumWriter(OrderedRowsWriter):
    """``foreachBatch`` callback that adds ``out`` and ``prev_out`` to the rows of each micro-batch.

    Rows are summed per ``keys`` in the order of ``order``. ``prefix`` cuts a key into blocks (see
    :func:`tallyflow.operators.running.running_sum_and_previous`). NULL values are skipped, and a
    sum is NULL while no value has been seen.
    """

    def __init__(self, target: str, keys: list[str], order: str, value: str, out: str, prev_out: str,
                 prefix: Column | None = None):
        super().__init__(target, keys, order)
        self.value, self.out, self.prev_out, self.prefix = value, out, prev_out, prefix

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self._fresh(batch, batch_id) as fresh:
            totals = self._earlier(batch, batch_id, "totals", [*(batch.schema[key] for key in self.keys), StructField("total", LongType())])
            # The sum so far is one more row at the start of its key, so nothing is joined to the rows themselves.
            opening = self._of_keys_in(fresh, totals.groupBy(*self.keys).agg(F.sum("total").alias(self.value)))
            rows = running_sum_and_previous(fresh.unionByName(opening, allowMissingColumns=True), self.keys, self.order,
                                            self.value, self.out, self.prev_out, self.prefix).where(F.col(self.order).isNotNull())
            (rows.select(*batch.columns, self.out, self.prev_out)
             .write.mode("overwrite").parquet(batch_folder(batch, batch_id, self.target, "rows")))
            (fresh.groupBy(*self.keys).agg(F.sum(self.value).cast("bigint").alias("total"))
             .write.mode("overwrite").parquet(batch_folder(batch, batch_id, self.target, "totals")))


class PreviousValueWriter(OrderedRowsWriter):
    """``foreachBatch`` callback that adds to each row the previous and the first ``value`` of its keys.

    Both are as :func:`tallyflow.operators.running.neighbour_value` gives them for all rows so far:
    ``prev_out`` is NULL on the first row of its keys, where ``first_out`` is the row's own value.
    ``block`` cuts a key into blocks.
    """

    def __init__(self, target: str, keys: list[str], order: str, value: str, prev_out: str, first_out: str, block: Column):
        super().__init__(target, keys, order)
        self.value, self.prev_out, self.first_out, self.block = value, prev_out, first_out, block

    def _ends(self, rows: DataFrame) -> DataFrame:
        """The first and the last row of each key."""
        row = F.struct(self.order, self.value)
        ends = rows.groupBy(*self.keys).agg(F.array_distinct(F.array(F.min(row), F.max(row))).alias("ends"))
        return ends.select(*self.keys, F.inline("ends"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self._fresh(batch, batch_id) as fresh:
            fields = [batch.schema[name] for name in [*self.keys, self.order, self.value]]
            opening = self._of_keys_in(fresh, self._ends(self._earlier(batch, batch_id, "ends", fields)))
            both = (fresh.withColumn("_new", F.lit(True))
                    .unionByName(opening.withColumn("_new", F.lit(False)), allowMissingColumns=True))
            rows = neighbour_value(both, self.keys, [self.order], self.value, self.prev_out, self.block, end_out=self.first_out)
            (rows.where("_new").drop("_new")
             .write.mode("overwrite").parquet(batch_folder(batch, batch_id, self.target, "rows")))
            self._ends(fresh).write.mode("overwrite").parquet(batch_folder(batch, batch_id, self.target, "ends"))


def run_running_sums(stream: DataFrame, target: str, checkpoint: str, keys: list[str], order: str, value: str,
                     out: str, prev_out: str, prefix: Column | None = None, available_now: bool = True):
    """Run ``stream`` through a :class:`RunningSumWriter`."""
    writer = RunningSumWriter(target, keys, order, value, out, prev_out, prefix)
    return run(stream.writeStream.foreachBatch(writer), checkpoint, available_now)


def summed_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every row written so far, with its sums or previous values."""
    return spark.read.parquet(f"{target.rstrip('/')}/rows").drop("stream", "batch")
