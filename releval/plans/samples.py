"""Weighted samples of search terms for any period, from small daily samples.

Every request has a random key.  Terms in the order of their smallest keys are a
sample without replacement in which a term's chance is its share of the requests.  The
first n terms of a period are among the first n of one of its days, so a day needs no
more than n rows, and days can be combined without the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releval.operators.sampling import N_SAMPLES, SEED
from releval.operators.terms import utc_day
from releval.sources.parquet import write_partitions

SAMPLES = "term string, key string, day date"


def first_terms(keyed: DataFrame, period: str, n: int) -> DataFrame:
    """The first ``n`` terms of each period by their smallest ``key``, ties by term, with
    ``draw_rank`` from 1."""
    order = Window.partitionBy(period).orderBy("key", "term")
    terms = keyed.groupBy(period, "term").agg(F.min("key").alias("key"))
    return terms.withColumn("draw_rank", F.row_number().over(order)).where(F.col("draw_rank") <= n)


def store_daily_samples(queries: DataFrame, path: str, n: int = N_SAMPLES, seed: int = SEED) -> None:
    """Write the sample of every day in ``queries`` (term, ip, request_id, dt) to a table with
    a folder for each day.  A day that is there already is replaced.

    Requests without an IP don't count.  Copies of a request have its key and change
    nothing.
    """
    key = F.md5(F.concat(F.lit(f"{seed}|request|"), F.col("request_id")))
    keyed = queries.where("ip IS NOT NULL").select("term", key.alias("key"), utc_day().alias("day"))
    write_partitions(first_terms(keyed, "day", n).select("term", "key", "day"), path, ["day"])


def sample_periods(samples: DataFrame, period: Column, n: int = N_SAMPLES) -> DataFrame:
    """The samples (period, draw_rank, term) of longer periods from the stored ``samples`` of
    their days.  ``period`` is computed from ``day``; ``n`` is at most that of the days."""
    return first_terms(samples.withColumn("period", period), "period", n).select("period", "draw_rank", "term")
