"""Records cut from landed byte streams at a configurable separator.

Each landed file is one stretch of the stream: records end at every separator, an empty
record between two separators is kept, and an unterminated last record is kept too.

Files of any size are split over tasks. ``delimited_records`` keeps the order: each split is stored
with the places of its records, and one small row per split tells how many records lie before it;
files are ordered by name. ``delimited_lines`` is for records whose order does not matter.
A byte order mark at the start of a file is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..session import fresh_dir


def delimited_lines(spark: SparkSession, path: str, sep: str = "\n") -> DataFrame:
    """Records as ``value``, split at ``sep`` by Spark's text reader (files may be split)."""
    return spark.read.option("lineSep", sep).text(path)


def delimited_records(spark: SparkSession, path: str, sep: str = "\n") -> DataFrame:
    """Records as ``(seq, file, pos, value)``: the 1-based positions in the stream and in the file.

    The records are stored in the session's shared folder, since a second pass over the files might
    split them differently.
    """
    stored = fresh_dir(spark, "delimited")
    delimited_lines(spark, path, sep).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_place")).write.parquet(stored)
    records = spark.read.parquet(stored)
    splits = records.groupBy("file", "_start").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))

    def before(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    starts = splits.select("file", "_start", "_first", before(Window.orderBy("file", "_start")).alias("_in_stream"),
                           before(Window.partitionBy("file").orderBy("_start")).alias("_in_file"))
    place = F.col("_place") - F.col("_first") + 1
    return records.join(starts, on=["file", "_start"]).select(
        (F.col("_in_stream") + place).alias("seq"), "file", (F.col("_in_file") + place).alias("pos"), "value")
