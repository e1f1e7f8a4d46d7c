"""Generated tables and rate-limited streams for load tests and demos.

Values are a hash of (seed, field, row id), so a retried task or a re-run produces the
same rows. Bounded tables come from ``spark.range`` (split across tasks); streams come from
the ``rate`` source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"


def _hash_int(seed: int, field: str, row: Column) -> Column:
    """A non-negative 62-bit integer derived from md5 of ``seed:field:row``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def random_int(seed: int, field: str, row: Column, lo: int, hi: int) -> Column:
    """Integer in ``[lo, hi]`` determined by the row id."""
    return (F.pmod(_hash_int(seed, field, row), F.lit(hi - lo + 1)) + F.lit(lo)).cast("int")


def random_string(seed: int, field: str, row: Column, length: int) -> Column:
    """Lower-case alphanumeric text of ``length`` characters determined by the row id."""
    chars = [F.substring(F.lit(ALPHABET), random_int(seed, f"{field}#{i}", row, 1, len(ALPHABET)), 1)
             for i in range(length)]
    return F.concat(*chars)


def generate_table(spark: SparkSession, rows: int, seed: int = 0, start: int = 1, rand_min: int = 1,
                   rand_max: int = 1000, str_length: int = 10, partitions: int | None = None) -> DataFrame:
    """``f_sequence`` from ``start``, ``f_random`` in a range and ``f_random_str`` of fixed length."""
    ids = spark.range(start, start + rows, 1, partitions) if partitions else spark.range(start, start + rows)
    row = F.col("id")
    return ids.select(row.cast("int").alias("f_sequence"),
                      random_int(seed, "f_random", row, rand_min, rand_max).alias("f_random"),
                      random_string(seed, "f_random_str", row, str_length).alias("f_random_str"))


def generate_stream(spark: SparkSession, rows_per_second: int, seed: int = 0, rand_min: int = 1,
                    rand_max: int = 1000, str_length: int = 10) -> DataFrame:
    """The same columns as a rate-limited stream, with the generation time as ``ts``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    row = F.col("value")
    return rate.select((row + 1).cast("int").alias("f_sequence"),
                       random_int(seed, "f_random", row + 1, rand_min, rand_max).alias("f_random"),
                       random_string(seed, "f_random_str", row + 1, str_length).alias("f_random_str"),
                       F.col("timestamp").alias("ts"))
