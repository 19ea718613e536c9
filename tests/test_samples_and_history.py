"""Daily samples and the history of judgments: results that are built up over time."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from releval.operators.entities import image_judgments
from releval.plans import samples as sp
from tests.conftest import data_dir


def test_merged_days_equal_one_sample_of_the_period(spark):
    # made-up requests: a few terms have most of them
    log = spark.range(4000).select(
        F.concat(F.lit("t"), F.floor(F.pow(F.rand(1), 3) * 200)).alias("term"), F.lit("ip").alias("ip"), F.col("id").cast("string").alias("request_id"),
        F.timestamp_seconds(1_640_000_000 + F.col("id") * 300).alias("dt"),
    ).checkpoint()
    path = os.path.join(tempfile.mkdtemp(prefix="samples-"), "days")
    late = F.col("request_id").cast("int") > 3000
    sp.store_daily_samples(log.where(~late), path, n=20)
    sp.store_daily_samples(log.where(F.to_date("dt") >= log.where(late).agg(F.min(F.to_date("dt"))).first()[0]).unionByName(log.where(late)), path, n=20)
    days = spark.read.schema(sp.SAMPLES).parquet(path)
    assert days.groupBy("day").count().agg(F.max("count")).first()[0] == 20
    merged = sorted(map(tuple, sp.sample_periods(days, F.lit("all"), n=20).collect()))
    keyed = log.select("term", F.md5(F.concat(F.lit("1984|request|"), "request_id")).alias("key"), F.lit("all").alias("period"))
    assert merged == sorted(map(tuple, sp.first_terms(keyed, "period", 20).select("period", "draw_rank", "term").collect()))


def test_frequent_terms_are_drawn_in_proportion(spark):
    # made-up requests: term t has t of 10, in each of 3000 periods
    log = spark.range(3000).select(F.col("id").alias("period"), F.explode(F.lit([1, 2, 2, 3, 3, 3, 4, 4, 4, 4])).alias("term"), F.monotonically_increasing_id().alias("r"))
    first = sp.first_terms(log.select("period", "term", F.md5(F.col("r").cast("string")).alias("key")), "period", 1)
    shares = {r["term"]: r["count"] / 3000 for r in first.groupBy("term").count().collect()}
    assert shares == pytest.approx({1: 0.1, 2: 0.2, 3: 0.3, 4: 0.4}, abs=0.035)
