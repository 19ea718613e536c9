"""Restartable ingestion of the raw request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from releval.plans.ingest import ingest_request_log, read_clean_log
from releval.session import new_output_dir
from releval.sources import schemas
from releval.sources.tables import scan_search_requests


def request_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log deduplicated by request_id and written partitioned by event
    day; returns the written table."""
    out = new_output_dir(spark, "clean_log")
    ingest_request_log(scan_search_requests(spark, data_dir), out)
    return read_clean_log(spark, out).select(*[f.name for f in schemas.SEARCH_REQUESTS.fields])
