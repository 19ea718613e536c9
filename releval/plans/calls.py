"""Calls of the search service that are made once.

Answers are kept in a log, a Parquet table in the shared folder, a few calls at a
time.  A call whose answer is in the log is never made again: not by a later round,
not after a task has failed, and not by a new run that is given the same log.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releval.operators import responses as rs
from releval.session import ensure_checkpoint_dir, new_output_dir

# Functions of this module run in Python workers; ship them by value so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Answer = tuple[int | None, str | None]
Transport = Callable[[dict], Answer]
LOG = "call string, http_status int, body string"


class HttpTransport:
    """GET ``endpoint`` with the call's parameters; returns (status, body).

    One instance is shipped to each partition.  A connection error or
    timeout gives (None, None), which classifies as an HTTP error.
    """

    def __init__(self, endpoint: str, timeout: float = 30.0):
        self.endpoint = endpoint
        self.timeout = timeout

    def __call__(self, params: dict) -> Answer:
        import http.client
        import urllib.error
        import urllib.parse
        import urllib.request

        url = self.endpoint + "?" + urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None


class RecordedTransport:
    """Answers calls as a recording did; a call that it lacks gets no answer."""

    def __init__(self, answers: Mapping[frozenset, Answer]):
        self.answers = answers

    def __call__(self, params: dict) -> Answer:
        return self.answers.get(frozenset(params.items()), (None, None))


def recorded_transport(answers: DataFrame, calls: DataFrame) -> RecordedTransport:
    """The latest recorded answer to each of ``calls``, matched on all parameters.

    ``answers`` has (answer_id, params, http_status, body).  The answers found, one for
    each call at most, go through Spark's driver to the workers: give it a sample of
    calls, not a whole log.
    """
    wanted = calls.select(call_key(F.col("params")).alias("call")).distinct()
    rows = answers.withColumn("call", call_key(F.col("params")))
    # The latest answers are found on ids alone; only their bodies are then fetched.
    latest = rows.select("call", "answer_id").join(wanted, "call", "left_semi").groupBy("call").agg(F.max("answer_id").alias("answer_id"))
    found = answers.join(latest.select("answer_id"), "answer_id", "left_semi").select("params", "http_status", "body").collect()
    return RecordedTransport({frozenset(r["params"].items()): (r["http_status"], r["body"]) for r in found})


def call_key(params: Column) -> Column:
    """One text for each set of parameters, whatever their order in the map."""
    return F.to_json(F.array_sort(F.map_entries(params)))


def read_calls(spark: SparkSession, log: str) -> DataFrame:
    """The calls in a log with their answers; none if nothing was stored yet."""
    try:
        return spark.read.schema(LOG).parquet(log)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def make_calls(calls: DataFrame, transport: Transport, log: str, num_partitions: int = 1, stored_at_once: int = 100) -> DataFrame:
    """Make every call of ``calls`` (with the map ``params``) that ``log`` lacks, and return
    the log.

    Equal calls are made once.  Calls are made in rounds of about ``stored_at_once``,
    over at most ``num_partitions`` connections, and each round is stored before the
    next one starts.  When a task fails, only its own calls of that round can be made
    again; when the run fails, the next one with this log goes on where it stopped.
    """
    spark = calls.sparkSession
    ensure_checkpoint_dir(spark)
    wanted = calls.select(call_key(F.col("params")).alias("call"), "params")
    # One of equal calls; maps can't be grouped by, but can be picked.
    wanted = wanted.groupBy("call").agg(F.first("params").alias("params"))
    missing = wanted.join(read_calls(spark, log).select("call"), "call", "left_anti").checkpoint()

    def answer(params: dict) -> Answer:
        try:
            return transport(params)
        except OSError:
            # No answer from the network: classified as an HTTP error.
            return None, None

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = [answer(dict(p)) for p in batch["params"]]
            status = pd.array([a[0] for a in answers], dtype="Int32")
            yield pd.DataFrame({"call": batch["call"], "http_status": status, "body": [a[1] for a in answers]})

    rounds = -(-missing.count() // stored_at_once)
    for n in range(rounds):
        now = missing.where(F.pmod(F.xxhash64("call"), F.lit(rounds)) == n)
        now.repartition(num_partitions).mapInPandas(asked, LOG).write.mode("append").parquet(log)
    return read_calls(spark, log)


def fetch_search_responses(
    queries: DataFrame, transport: Transport, top: int = rs.TOP, num_partitions: int = 1, log: str | None = None, stored_at_once: int = 100
) -> DataFrame:
    """Call the search service once for every (term, language) and add ``http_status`` and
    ``body`` to each row.

    ``num_partitions`` bounds the calls in flight; 1 keeps the service's load sequential.
    With the path ``log``, calls stored there by an earlier run are not made again;
    without it, the run has a log of its own.  See ``make_calls``.
    """
    asked = rs.build_search_params(queries, top=top).withColumn("call", call_key(F.col("params")))
    answers = make_calls(asked, transport, log or new_output_dir(queries.sparkSession, "search-calls"), num_partitions, stored_at_once)
    # A log may hold a call twice if two runs shared it at the same time.
    answers = answers.dropDuplicates(["call"])
    return asked.join(answers, "call", "left").select(*queries.columns, "http_status", "body")
