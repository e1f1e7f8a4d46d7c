"""Arrival and event time.

Order-sensitive operators take an explicit ``seq`` column (a source offset or id): Spark's
``current_timestamp()`` is constant within a micro-batch and shuffles lose row order, so
processing time can label rows but never order them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_arrival(df: DataFrame, seq_col: str, pt: str = "pt", seq: str = "seq") -> DataFrame:
    """Adds the processing time ``pt`` and the arrival order ``seq`` taken from ``seq_col``."""
    return df.withColumns({pt: F.current_timestamp(), seq: F.col(seq_col)})


def with_event_time(stream: DataFrame, col: str, delay: str = "0 seconds", out: str | None = None) -> DataFrame:
    """Declares ``col`` (cast to TIMESTAMP) as event time with a watermark ``delay``."""
    out = out or col
    return stream.withColumn(out, F.col(col).cast("timestamp")).withWatermark(out, delay)
