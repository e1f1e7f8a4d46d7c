"""Folding change streams into the tables they denote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_rows(df: DataFrame, count: str, chunk: int = 1 << 16) -> DataFrame:
    """Emit each row ``count`` times (rows with ``count <= 0`` vanish).

    Large counts are first cut into chunks of at most ``chunk`` copies, which are spread
    across tasks before expansion, so one huge count never materialises in one array.
    """
    chunks = (df.where(F.col(count) > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.expr(f"({count} - 1) div {int(chunk)}"))))
              .withColumn("_copies", F.least(F.lit(chunk), F.col(count) - F.col("_chunk") * chunk))
              .repartition("_chunk", *[c for c in df.columns if c != count]))
    return (chunks.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_chunk", "_copies", "_i", count))


def snapshot_multiset(changes: DataFrame, columns: list[str], sign: str = "sign") -> DataFrame:
    """The multiset an insert/delete stream without a key denotes.

    Net count per distinct row = additions minus removals; the row appears that many times
    when positive. Removing an absent row does not carry over to other rows. The net
    counts come from a partial aggregation, so equal rows collapse before the shuffle.
    """
    net = changes.groupBy(*columns).agg(F.sum(sign).alias("_net"))
    return repeat_rows(net, "_net").select(*columns)


def snapshot_by_key(changes: DataFrame, key: list[str], seq: str, columns: list[str],
                    sign: str = "sign") -> DataFrame:
    """The keyed table a change stream denotes: per key, its last change if that adds a row."""
    last = F.max_by(F.struct(sign, *columns), seq)
    folded = changes.groupBy(*key).agg(last.alias("_l"))
    return folded.where(F.col(f"_l.{sign}") > 0).select(*key, *[F.col(f"_l.{c}").alias(c) for c in columns])
