"""Stream sources: a log socket, the course-view topic, and folders of table files.

Every source yields the same columns as the matching batch table, so the transforms in
``streaming.windows`` run unchanged on batch and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket as ``(arrived_at, value)``; arrival time is stamped
    by the receiver. The socket source cannot replay, so it suits monitoring, not ingest."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", True).load())
    return raw.select(F.col("timestamp").alias("arrived_at"), "value")


def kafka_topic(spark: SparkSession, servers: str, topic: str,
                starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Records of a Kafka topic with text keys and values, as the ``view_records`` columns.

    ``starting_offsets`` applies only to a query's first run; afterwards the checkpoint
    decides where to resume. Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return decode_topic_records(reader.load())


def decode_topic_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value) as typed ``view_records`` columns."""
    return raw.select(
        "topic", F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        F.col("timestamp").alias("record_ts"))


def parquet_files(spark: SparkSession, folder: str, schema: StructType,
                  file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a folder as a stream with a declared schema.

    ``file_glob`` selects files by name (for example one table of a table folder);
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
