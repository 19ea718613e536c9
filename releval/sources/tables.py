"""Scans of the input tables, always with their declared schemas.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part
files).  Declaring the schema avoids inference at scale and lets the Parquet
reader prune nested columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releval.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (inferred for tables without one)."""
    schema = {
        "search_requests": schemas.SEARCH_REQUESTS,
        "search_responses": schemas.SEARCH_RESPONSES,
        "entities": schemas.ENTITIES,
        "labeling_rows": schemas.LABELING_ROWS,
        "blocklist": schemas.BLOCKLIST,
    }.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole request log, with no time bound."""
    return read_table(spark, data_dir, "search_requests")


def scan_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded answers of the search service."""
    return read_table(spark, data_dir, "search_responses")


def scan_entity_snapshot(
    spark: SparkSession, data_dir: str, snapshot: str | None = None, typ: str | None = None
) -> DataFrame:
    """Entity rows of one snapshot (all snapshots when ``snapshot`` is None).

    The equality filters are pushed to the Parquet scan (and prune partitions
    when the table is partitioned by snapshot).
    """
    df = read_table(spark, data_dir, "entities")
    if snapshot is not None:
        df = df.where(F.col("snapshot") == F.lit(snapshot))
    if typ is not None:
        df = df.where(F.col("typ") == F.lit(typ))
    return df


def read_labeling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeling table as stored."""
    return read_table(spark, data_dir, "labeling_rows")


def read_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocklist table."""
    return read_table(spark, data_dir, "blocklist")
