"""Stream sources giving (seq, ts, value) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.schemas import MESSAGES


def envelope_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    fmt: str = "parquet", max_files_per_trigger: int | None = None,
                    schema: T.StructType = MESSAGES) -> DataFrame:
    """A folder of files holding (seq, ts, value) rows, read as a stream with a
    fixed schema.  New files dropped into the folder become new micro-batches."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    if schema == MESSAGES:
        df = df.select("seq", F.col("ts").cast("timestamp").alias("ts"), "value")
    return df


def table_stream(spark: SparkSession, tables_dir: str, table: str,
                 max_files_per_trigger: int | None = None,
                 schema: T.StructType = MESSAGES) -> DataFrame:
    """One input table of a tables folder, replayed as a stream.

    The table may be one file or a folder of part files.  Written as a pattern, its
    path is listed by Spark in either case; a plain path to a file is refused."""
    return envelope_stream(spark, f"{tables_dir.rstrip('/')}/{table}.parque[t]",
                           max_files_per_trigger=max_files_per_trigger, schema=schema)


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Messages from a Kafka topic: the offset is the sequence number and the
    broker timestamp the arrival time.  Needs the Kafka connector on the
    classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("subscribe", topic))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("offset").alias("seq"), F.col("timestamp").alias("ts"),
                      F.col("value").cast("string").alias("value"))


def stamp_arrival(stream: DataFrame, column: str = "ts") -> DataFrame:
    """Time rows by the processing clock: ``column`` becomes the start time of
    the micro-batch that reads them.  Keep triggers much shorter than the
    windows counted over this time."""
    return stream.withColumn(column, F.current_timestamp())
