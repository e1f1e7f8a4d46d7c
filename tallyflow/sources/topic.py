"""Topic records: text values with their partition, offset and broker time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay_from(records: DataFrame, start_offsets: dict[int, int] | None = None,
                partition: str = "msg_partition", offset: str = "msg_offset") -> DataFrame:
    """Records at or after the start offset of their partition.

    A partition missing from ``start_offsets`` starts at its earliest record. With Kafka
    the same positions go to ``startingOffsets`` so the broker skips the earlier records;
    over landed files the filter is pushed down to the Parquet scan.
    """
    if not start_offsets:
        return records
    cond = F.lit(True)
    for part, start in start_offsets.items():
        cond = cond & ((F.col(partition) != F.lit(part)) | (F.col(offset) >= F.lit(start)))
    return records.where(cond)


def kafka_starting_offsets(topic: str, start_offsets: dict[int, int]) -> str:
    """``startingOffsets`` JSON for Kafka (``-2`` means earliest)."""
    parts = ", ".join(f'"{p}": {o}' for p, o in sorted(start_offsets.items()))
    return f'{{"{topic}": {{{parts}}}}}'
