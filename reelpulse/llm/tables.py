"""Reading documents, and steps shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.session import scratch_path
from reelpulse.sources.tables import read_table

# A word is a run of characters other than ASCII white space; ``bytes.split()``
# cuts at the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared scratch folder and read it back, so
    that later steps neither repeat its work nor depend on its executors."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``save``, but the written table goes when the block ends: only results
    that the block has saved itself can be read later."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, compression="zstd")
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str,
             out_rows: int = 20_000) -> DataFrame:
    """Run ``rows`` over each partition: it takes the partition's rows as tuples,
    one after another, and yields tuples of ``schema``.

    Binary columns arrive as bytes.  Rows cross to Python and back in Arrow
    batches, and no more than one batch each way is held at a time."""
    arrow = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = to_arrow_schema(arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    yield from zip(*[c.to_pylist() for c in part.columns], strict=True)

        def pack(held: list[tuple]) -> pa.RecordBatch:
            columns = zip(*held, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, out_schema, strict=True)],
                schema=out_schema)

        held: list[tuple] = []
        for row in rows(read()):
            held.append(row)
            if len(held) >= out_rows:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    return df.mapInArrow(run, schema)


def join_found(rows: DataFrame, found: DataFrame, key: str, n: str, deal_by: str) -> DataFrame:
    """Left join of ``rows`` to ``found``, which has one row per key.

    ``n`` is a column of ``found`` that says how many rows have the key.  Keys with over
    a thousandth of all rows are under a thousand, so what was found for them is broadcast.
    Their rows, and those without a key, are dealt over all tasks by ``deal_by``."""
    columns = [c for c in found.columns if c != key]
    common = F.col(n) * 1000 > found.agg(F.sum(n)).scalar()
    few = found.where(common).select(key, F.struct(*columns).alias("_few"))
    # A plain 0 would become a condition, and rows would be dealt by their key alone.
    rest = found.where(~common).select(key, F.least(F.col(n), F.lit(0)).cast("int").alias("_deal"),
                                       F.struct(*columns).alias("_rest"))
    alone = F.col("_few").isNotNull() | F.col(key).isNull()
    dealt = rows.join(F.broadcast(few), key, "left").withColumn(
        "_deal", F.when(alone, F.pmod(F.xxhash64(deal_by), F.lit(100_000)) + 1).otherwise(0).cast("int"))
    either = F.coalesce("_few", "_rest")
    return dealt.join(rest, [key, "_deal"], "left").select(
        *rows.columns, *[either[c].alias(c) for c in columns])
