"""Writers.  Text output refuses an existing folder; tables are Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, line: str | Column, path: str) -> None:
    """One text line per row, in parallel part files; fails if ``path`` exists."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def saved(df: DataFrame, path: str) -> DataFrame:
    """The rows written under a new path and read back, so that no later step computes them again."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def show(df: DataFrame, n: int = 20) -> None:
    """Print rows to standard output without truncating fields."""
    df.show(n, truncate=False)
