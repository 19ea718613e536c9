import os
import tempfile

import pytest
from pyspark.sql import functions as F

from releval.jobs import result_sql
from releval.jobs.ingest import request_log_ingest
from releval.plans.ingest import ingest_request_log, read_clean_log
from releval.sources import schemas
from releval.sources.tables import scan_search_requests
from tests.conftest import data_dir
from tests.sql_compare import assert_same, sql_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_same(request_log_ingest(spark, d), d, result_sql("request_log_ingest"))


def _split_log(spark, d, root):
    """The log split at the median ingested time into two folders' worth of
    files, delivered one after the other."""
    log = scan_search_requests(spark, d)
    mid = log.select(F.percentile_approx(F.unix_micros("ingested"), 0.5)).first()[0]
    early = log.where(F.unix_micros("ingested") <= mid)
    late = log.where(F.unix_micros("ingested") > mid)
    early.coalesce(1).write.parquet(os.path.join(root, "part1"))
    late.coalesce(1).write.parquet(os.path.join(root, "part2"))
    return [os.path.join(root, p) for p in ("part1", "part2")]


def _deliver(part_dir, inbox, name):
    import glob
    import shutil
    for i, f in enumerate(sorted(glob.glob(os.path.join(part_dir, "*.parquet")))):
        shutil.copy(f, os.path.join(inbox, f"{name}-{i}.parquet"))


def test_ingest_rerun_keeps_each_request_once(spark):
    d = data_dir("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "clean")
    log = spark.read.schema(schemas.SEARCH_REQUESTS).parquet(os.path.join(d, "search_requests.parquet"))
    ingest_request_log(log, out)
    # a stopped run leaves partial output; the rerun replaces what it writes
    ingest_request_log(log.where(F.col("dt") < "2021-12-10"), out)
    ingest_request_log(log, out)
    clean = read_clean_log(spark, out)
    assert clean.count() == clean.select("request_id").distinct().count()
    _, expected = sql_rows(d, result_sql("request_log_ingest"))
    assert clean.count() == len(expected)


def test_deliveries_add_up_to_the_whole_log(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="deliveries-")
    out = os.path.join(root, "clean")
    parts = [spark.read.schema(schemas.SEARCH_REQUESTS).parquet(p) for p in _split_log(spark, d, root)]
    for name in (0, 1, 0):  # the first one runs again at last
        ingest_request_log(parts[name], out, f"part{name}")
    clean = read_clean_log(spark, out).select(*schemas.SEARCH_REQUESTS.names)
    assert_same(clean, d, result_sql("request_log_ingest"))
