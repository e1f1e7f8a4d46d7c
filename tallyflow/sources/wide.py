"""Wide-table scans: a row key plus one struct column per column family.

Offline, a wide table is nested Parquet (``row_key STRING, info STRUCT<...>``); a live
store is read with its Spark connector into the same shape. Selecting single struct
fields lets the Parquet reader prune the other fields of the family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wide_table_scan(df: DataFrame, families: dict[str, list[str]], key: str = "row_key") -> DataFrame:
    """Flatten the listed fields of each family next to the row key.

    A NULL family struct gives NULL for all of its fields.
    """
    cols = [F.col(key)]
    for family, fields in families.items():
        cols += [F.col(f"{family}.{f}").alias(f) for f in fields]
    return df.select(*cols)


def nest_columns(df: DataFrame, family: str, cols: list[str], key: str = "row_key") -> DataFrame:
    """Pack columns into a column family struct next to the row key."""
    return df.select(F.col(key), F.struct(*cols).alias(family))
