"""Company profiles from the ``company_profile_msgs`` topic, whose changes carry some fields only.

A value is a CSV record ``company_id,name,address,contact,remark``. An empty field is not
supplied; ``""`` supplies an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import REASON, csv_record_ingest
from ..session import fresh_dir
from ..sources.tables import table_schema, table_stream_path
from ..streaming.jobs import read_batches, run_batches
from ..streaming.runner import file_topic

TABLE = "company_profile_msgs"
CELLS = ["name", "address", "contact", "remark"]


def latest_cells(changes: DataFrame) -> DataFrame:
    """Per company, the latest supplied value of each cell with its offset; NULL if never supplied."""
    return changes.groupBy("company_id").agg(*[
        F.max(F.when(F.col(cell).isNotNull(), F.struct("msg_offset", F.col(cell).alias("value")))).alias(cell)
        for cell in CELLS])


def profile_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    """Cells to upsert and rejected messages of a micro-batch."""
    parsed = csv_record_ingest(batch, "value", ["company_id", *CELLS])
    good = F.col(REASON).isNull() & (F.col("company_id") != "")
    return {"cells": latest_cells(parsed.where(good)),
            "rejects": parsed.where(~F.coalesce(good, F.lit(False))).select("msg_offset", "value")}


def profile_upserts(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming: keep a wide table in which a change replaces just the cells it supplies.

    A micro-batch writes only the cells it changes. Reading takes the latest one of each, which
    doesn't depend on how messages fell into batches or whether some were read twice.
    """
    target = target or fresh_dir(spark, "company_profiles")
    stream = file_topic(spark, table_stream_path(root, TABLE), table_schema(spark, root, TABLE), max_files_per_trigger)
    run_batches(stream.select("msg_offset", "value"), target, checkpoint or f"{target}/_checkpoint", profile_outputs)
    return current_profiles(spark, target)


def current_profiles(spark: SparkSession, target: str) -> DataFrame:
    """The wide table: ``row_key`` and the ``info`` family."""
    latest = read_batches(spark, target, "cells").groupBy("company_id").agg(*[F.max(c).alias(c) for c in CELLS])
    return latest.select(F.col("company_id").alias("row_key"),
                         F.struct(*[F.col(f"{c}.value").alias(c) for c in CELLS]).alias("info"))
