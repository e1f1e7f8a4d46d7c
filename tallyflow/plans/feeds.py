"""Health of the incoming feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import utc_day
from ..operators.ingest import BILL_FIELDS, REASON, csv_ingest, json_ingest, parse_ledger_lines
from ..sources.tables import read_table
from .bills import PARSED_BILLS_SQL
from .ledger import ENTRY_REJECTS_SQL
from .shop_accounts import MSG_REJECTS_SQL

#: Each feed with the rule that tells its rejected messages, as ``rejected(raw) -> raw + REASON``.
CHECKED_FEEDS = {
    "fund_entries": parse_ledger_lines,
    "bill_msgs": lambda raw: csv_ingest(raw, "value", BILL_FIELDS),
    "shop_account_msgs": lambda raw: json_ingest(raw).withColumn(REASON, F.when(F.col("doc").isNull(), "no_object")),
}


def feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: messages, copies delivered again and rejected messages.

    Messages are reduced to their offset and verdict before the shuffle, and copies of one
    message meet there.
    """
    checked = [
        check(read_table(spark, root, feed, ["msg_offset", "msg_ts", "value"])).select(
            F.lit(feed).alias("feed"), utc_day(F.col("msg_ts")).alias("day"), "msg_offset",
            F.col(REASON).isNotNull().alias("rejected"))
        for feed, check in CHECKED_FEEDS.items()
    ]
    messages = (reduce(DataFrame.unionByName, checked).groupBy("feed", "day", "msg_offset")
                .agg(F.count(F.lit(1)).alias("rows"), F.bool_or("rejected").alias("rejected")))
    return messages.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("messages"), (F.sum("rows") - F.count(F.lit(1))).alias("copies"),
        F.count_if("rejected").alias("rejected"))


# ---------------------------------------------------------------------------------------
# The same result as SQL (DuckDB dialect) over the landed tables; the tests compare them.

FEED_QUALITY_SQL = f"""
WITH bad AS (
  SELECT 'fund_entries' AS feed, msg_offset FROM ({ENTRY_REJECTS_SQL})
  UNION SELECT 'bill_msgs', msg_offset FROM ({PARSED_BILLS_SQL} SELECT msg_offset FROM t WHERE NOT ok OR ok IS NULL)
  UNION SELECT 'shop_account_msgs', msg_offset FROM ({MSG_REJECTS_SQL})),
m AS (
  SELECT 'fund_entries' AS feed, msg_offset, msg_ts FROM fund_entries
  UNION ALL SELECT 'bill_msgs', msg_offset, msg_ts FROM bill_msgs
  UNION ALL SELECT 'shop_account_msgs', msg_offset, msg_ts FROM shop_account_msgs)
SELECT m.feed, CAST(CAST(msg_ts AS TIMESTAMP) AS DATE) AS day, count(DISTINCT m.msg_offset) AS messages,
  count(*) - count(DISTINCT m.msg_offset) AS copies, count(DISTINCT bad.msg_offset) AS rejected
FROM m LEFT JOIN bad ON bad.feed = m.feed AND bad.msg_offset = m.msg_offset GROUP BY ALL
"""
