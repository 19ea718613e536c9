"""Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_judgments_parquet(df: DataFrame, path: str) -> None:
    """Write judgments to a new Parquet path; fails if the path exists."""
    df.write.mode("errorifexists").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    The commit protocol stages the files and swaps whole partitions in at job
    commit, so rerunning a stopped write leaves each partition written
    exactly once; partitions not in ``df`` are left alone.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
