"""Publishing an updating result as key/value messages.

Each change becomes a message whose key is the CSV of the key columns and whose value is
the CSV of the row, or NULL for a deletion (a tombstone). Offline the messages are
appended to a Parquet log; with the Kafka connector they go to a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_messages(changes: DataFrame, key: list[str], columns: list[str], deleted: str | None = None) -> DataFrame:
    """``(key, value)`` text messages; rows flagged by ``deleted`` get a NULL value."""
    value = F.to_csv(F.struct(*columns))
    if deleted:
        value = F.when(~F.col(deleted), value)
    return changes.select(F.to_csv(F.struct(*key)).alias("key"), value.alias("value"))


def upsert_log_sink(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append messages to a Parquet log folder, or to Kafka with ``fmt='kafka'`` and its options."""
    writer = messages.write.mode("append").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save() if fmt == "kafka" else writer.save(target)
