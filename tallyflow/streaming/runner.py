"""Running Structured Streaming jobs over landed topic files.

A live deployment reads Kafka (``format("kafka")``, ``value`` cast to text, the source's
partition and offset as columns); offline, each topic is a folder of Parquet files with the
same columns, read by the file source. Jobs run with ``availableNow`` to drain what has
landed and stop, or with a processing-time trigger to run continuously; progress and state
live in the checkpoint folder, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def stream_id(batch: DataFrame) -> str:
    """The id of the stream that runs this micro-batch; it stays with the checkpoint.

    Batch ids start again at 0 with a new checkpoint, so what a batch has written is only
    told apart by both ids. A batch that no stream runs belongs to ``direct``.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def batch_folder(batch: DataFrame, batch_id: int, target: str, name: str) -> str:
    """The folder of one output of a micro-batch; writing the batch again replaces just it."""
    return f"{target}/{name}/stream={stream_id(batch)}/batch={batch_id}"


def file_topic(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
               base_path: str | None = None) -> DataFrame:
    """A streaming DataFrame over landed Parquet files of one topic.

    ``path`` is a folder of files or one file; for a single file pass its folder as
    ``base_path``.
    """
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """A streaming DataFrame over a Kafka topic as ``(value, msg_partition, msg_offset, msg_ts)``.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.selectExpr("CAST(value AS STRING) AS value", "partition AS msg_partition",
                          "offset AS msg_offset", "timestamp AS msg_ts")


def run(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None,
        timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` (a ``DataStreamWriter``) with its checkpoint and trigger.

    With ``available_now`` the call blocks until everything that has landed is processed.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
    return query
