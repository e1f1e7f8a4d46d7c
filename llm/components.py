"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, functions as F

from tallyflow.session import fresh_dir

#: Folders of the tables that this process has stored.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(rows: DataFrame, name: str, instead_of: DataFrame | None = None) -> DataFrame:
    """Write a table to the session's shared folder and read it back, which cuts its lineage.

    The files of the stored table `instead_of` are deleted once the new one is written: nothing may
    read it or what was built from it afterwards.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, name)
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _folders[table] = path
    if instead_of is not None:
        discard(instead_of)
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a stored table; any other table is left alone."""
    if path := _folders.pop(table, None):
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of its neighbourhood."""
    both = links.union(links.select("two", "one"))
    least = both.groupBy("one").agg(F.least("one", F.min("two")).alias("root"))
    return both.where("two > one").join(least, "one").select(F.col("two").alias("one"), F.col("root").alias("two"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("one", "two").alias("one"), F.least("one", "two").alias("two"))
    least = down.groupBy("one").agg(F.min("two").alias("root"))
    inner = down.join(least, "one").where("two <> root").select(F.col("two").alias("one"), F.col("root").alias("two"))
    return inner.union(least.select("one", F.col("root").alias("two")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node that has a link, as a stored table; the root is the least node of its component.

    `links` has two bigint columns. Each step is a few joins and aggregations, and the number of
    steps grows with the logarithm of the longest path. NULLs and links to oneself are left out.
    """
    links = links.toDF("one", "two").where("one <> two")  # a new table, so the caller's files stay
    before = None
    while True:
        links = stored(_small_star(_large_star(links).where("one <> two")).distinct(), "components", instead_of=links)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("one", "two").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select("two", "two").distinct()
            return stored(links.union(roots).toDF("node", "root"), "roots", instead_of=links)
        before = now
