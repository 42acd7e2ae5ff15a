"""Running a stream through ``foreachBatch`` with per-batch output folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_ID = "batch_id"
CHECKPOINT = "_checkpoint"


def batch_folder(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/{BATCH_ID}={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one batch's output; a replay of the same batch replaces it."""
    df.write.mode("overwrite").parquet(batch_folder(root, name, batch_id))


def read_batches(spark: SparkSession, root: str, name: str,
                 schema: T.StructType) -> DataFrame:
    """All batches written under ``name`` (with a batch_id column); an empty
    DataFrame of ``schema`` when no batch has been written yet."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    try:
        # A given schema spares Spark reading file footers to infer one.
        return spark.read.schema(full).parquet(f"{root}/{name}")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        return spark.createDataFrame([], full)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                checkpoint: str, trigger: dict | None = None,
                wait: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` on every micro-batch.

    ``trigger`` defaults to ``{"availableNow": True}``: process what is there,
    then stop, which suits scheduled runs; pass ``{"processingTime": "10
    seconds"}`` for a long-running job."""
    trig = trigger or {"availableNow": True}
    q = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(**trig).start())
    if wait:
        q.awaitTermination()
    return q


def print_stream(stream: DataFrame, output_mode: str = "append", trigger: dict | None = None,
                 checkpoint: str | None = None) -> StreamingQuery:
    """Print every micro-batch to standard output, for watching a job live."""
    writer = stream.writeStream.format("console").option("truncate", "false").outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
