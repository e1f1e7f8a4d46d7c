"""Calendar sources: day ranges, a date dimension and per-entity date spines.

A range includes both ends when ``start < end``; equal or reversed bounds, or a bound that
is not a ``yyyy-MM-dd`` day, give no days (``include_single_day`` lets equal bounds give
one day). Days are produced by ``explode(sequence(...))`` per input row, a narrow
generator step: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ISO_DAY, parse_day


def day_range(start: Column, end: Column, include_single_day: bool = False) -> Column:
    """``array<date>`` of the days from ``start`` to ``end`` (text days) or NULL when empty."""
    s, e = parse_day(start), parse_day(end)
    ok = (s <= e) if include_single_day else (s < e)
    return F.when(ok, F.sequence(s, e))


def date_dimension(spark: SparkSession, start: str, end: str, out: str = "bill_date") -> DataFrame:
    """One row per calendar day as ``yyyy-MM-dd`` text (empty for a bad or reversed range)."""
    days = spark.range(1).select(F.explode(day_range(F.lit(start), F.lit(end))).alias("d"))
    return days.select(F.date_format("d", ISO_DAY).alias(out))


def entity_date_spine(df: DataFrame, start: str, end: str, out: str = "bill_date") -> DataFrame:
    """Each input row repeated once per day of the range, with the day as text."""
    days = F.explode(day_range(F.lit(start), F.lit(end)))
    return df.select("*", days.alias("_d")).withColumn(out, F.date_format("_d", ISO_DAY)).drop("_d")


DATE_RANGE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s1 STRING, s2 STRING, start_day STRING, end_day STRING)
RETURNS TABLE (s1 STRING, s2 STRING, bill_date STRING)
RETURN SELECT s1, s2, date_format(d, 'yyyy-MM-dd') AS bill_date
FROM (SELECT explode(CASE
    WHEN start_day RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' AND end_day RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
     AND try_to_date(start_day, 'yyyy-MM-dd') < try_to_date(end_day, 'yyyy-MM-dd')
    THEN sequence(try_to_date(start_day, 'yyyy-MM-dd'), try_to_date(end_day, 'yyyy-MM-dd')) END) AS d)
"""


def register_date_range(spark: SparkSession, name: str = "date_range") -> str:
    """Register the SQL table function ``name(s1, s2, start, end)``.

    Called laterally per row (``FROM t, LATERAL date_range(t.a, t.b, '2024-06-01', '2024-06-30')``)
    it emits the two identifiers once per day of the range; Spark plans it as a generator.
    """
    spark.sql(DATE_RANGE_FUNCTION.format(name=name))
    return name
