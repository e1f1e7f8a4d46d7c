"""Loading the platform's landed tables.

Each feed is a Parquet table named after the feed inside one folder. Readers always pass
the columns they need so that the scan reads only those (``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet files below ``path``, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_schema(spark: SparkSession, root: str, name: str):
    """Schema of a landed table, used to declare the matching file stream."""
    return spark.read.parquet(table_path(root, name)).schema


def table_stream_path(root: str, name: str) -> str:
    """Path for a file stream over one landed table file.

    A file stream wants a folder or a glob; the one-character class ``[t]`` makes the
    path a glob that matches exactly the table file.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"
