"""Document export: one JSON document per row, appended in batches.

Offline the document store is a folder of JSON-lines files; each write task emits files
of at most ``batch_size`` documents (``maxRecordsPerFile``), the same unit a document
store client flushes with one bulk insert. NULL columns are written as explicit nulls.
Appends are at-least-once: a replayed batch adds its documents again, as with the
store's plain insert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_document(df: DataFrame, timestamp_format: str = ISO_INSTANT) -> Column:
    """The row as a JSON object text with every column, NULLs as JSON null."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype.startswith("timestamp"):
            c = F.date_format(c, timestamp_format)
        cols.append(c.alias(name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def document_sink(df: DataFrame, target: str, batch_size: int = 1024, fmt: str = "files",
                  options: dict | None = None, mode: str = "append") -> None:
    """Append one document per row, at most ``batch_size`` documents per flush.

    ``fmt='files'`` writes JSON-lines files below ``target``. ``fmt='mongodb'`` hands the
    rows to the MongoDB Spark connector (``connection.uri``, ``database`` and
    ``collection`` in ``options``; ``target`` is then unused), which inserts them in
    batches per task; the connector must be on the classpath. ``mode='overwrite'`` replaces
    the documents of a file target.
    """
    if fmt == "mongodb":
        writer = df.write.format("mongodb").mode("append").option("maxBatchSize", str(batch_size))
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    (df.select(to_document(df).alias("value")).write.mode(mode)
     .option("maxRecordsPerFile", str(batch_size)).text(target))


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    """The stored documents, one per row, as JSON text in ``doc``."""
    return spark.read.text(target).select(F.col("value").alias("doc"))
