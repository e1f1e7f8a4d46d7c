"""The current table of a change stream, maintained continuously.

Without a key the table is a multiset: a streaming aggregation keeps the net count per
distinct row in the state store (update mode), each micro-batch publishes the counts it
changed, and readers expand the latest count per row. With a key, each micro-batch
upserts the latest change per key into a keyed table; a key whose last change removes
the row disappears from the reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changelog import repeat_rows
from ..sinks.keyed import keyed_upsert, read_current
from .jobs import AggregateUpdates, latest_updates
from .runner import run


def run_multiset_snapshot(changes: DataFrame, columns: list[str], target: str, checkpoint: str,
                          sign: str = "sign", available_now: bool = True):
    """Keep net counts per distinct row of a keyless change stream."""
    counts = changes.groupBy(*columns).agg(F.sum(sign).alias("_net"))
    return run(counts.writeStream.outputMode("update").foreachBatch(AggregateUpdates(target)), checkpoint, available_now)


def read_multiset_snapshot(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    latest = latest_updates(spark, target).groupBy(*columns).agg(F.max_by("_net", "batch").alias("_net"))
    return repeat_rows(latest, "_net").select(*columns)


class _KeyedUpserts:
    def __init__(self, target: str, key: list[str], seq: str, columns: list[str], sign: str):
        self.target, self.key, self.seq, self.columns, self.sign = target, key, seq, columns, sign

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keyed_upsert(batch.select(*self.key, self.seq, self.sign, *self.columns), self.target, self.key, [self.seq])


def run_keyed_snapshot(changes: DataFrame, key: list[str], seq: str, columns: list[str], target: str,
                       checkpoint: str, sign: str = "sign", available_now: bool = True):
    """Upsert the latest change per key of each micro-batch into a keyed table."""
    writer = changes.writeStream.foreachBatch(_KeyedUpserts(target, key, seq, columns, sign))
    return run(writer, checkpoint, available_now)


def read_keyed_snapshot(spark: SparkSession, target: str, key: list[str], columns: list[str],
                        sign: str = "sign") -> DataFrame:
    return read_current(spark, target).where(F.col(sign) > 0).select(*key, *columns)
