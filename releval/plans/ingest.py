"""Raw request log -> clean log partitioned by event day.

The log arrives in deliveries, in ingested order.  Each is read with its
declared schema, redelivered copies are dropped (each request_id keeps its
earliest-ingested copy; copies with the same ingested time are identical) and
the rest is written below the UTC date of ``dt`` and the delivery's name.
Nothing is trimmed or normalized and no row is dropped for dirty content.

A delivery writes only partitions of its own and leaves out the requests that
other deliveries have stored, of which it reads the ids of its days alone.  So
late rows of an earlier day join those already there, and a delivery that
stopped at any point is simply run again.

Deduplication is a row-number filter per request_id: Spark first applies it
within each map task (a partial group limit), so a request with very many
copies is reduced before the shuffle.  Rows are rebalanced by day before the
write so each day gets a few large files rather than one file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from releval.operators.terms import utc_day
from releval.sources import schemas
from releval.sources.parquet import write_partitions

PARTITION_COLUMN = "day"
DELIVERY_COLUMN = "delivery"


def drop_redelivered(log: DataFrame) -> DataFrame:
    """Keep each request_id's earliest-ingested copy."""
    w = Window.partitionBy("request_id").orderBy(F.col("ingested").asc())
    return log.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def ingest_request_log(log: DataFrame, out: str, delivery: str = "full") -> None:
    """Add the requests of ``log`` that ``out`` does not hold yet.

    ``delivery`` names this part of the log.  Running the same delivery again
    replaces what it wrote before; another part needs another name.
    """
    clean = drop_redelivered(log).withColumn(PARTITION_COLUMN, utc_day("dt")).withColumn(DELIVERY_COLUMN, F.lit(delivery))
    try:
        stored = read_clean_log(log.sparkSession, out)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        # Copies of a request share its event time, hence its day.
        others = stored.where(F.col(DELIVERY_COLUMN) != delivery).select(PARTITION_COLUMN, "request_id")
        days = log.select(utc_day("dt").alias(PARTITION_COLUMN)).distinct()
        others = others.join(F.broadcast(days), PARTITION_COLUMN, "left_semi")
        clean = clean.join(others, [PARTITION_COLUMN, "request_id"], "left_anti")
    # After the shuffle by request_id every task holds every day; rebalancing
    # on the day (split into right-sized pieces by adaptive execution) writes
    # a few large files per day instead of one small file per task and day.
    write_partitions(clean.hint("rebalance", PARTITION_COLUMN), out, [PARTITION_COLUMN, DELIVERY_COLUMN])


def read_clean_log(spark: SparkSession, out: str) -> DataFrame:
    """The clean log written by ``ingest_request_log``, with its ``day`` and
    ``delivery`` partition columns.
    """
    partitions = [T.StructField(PARTITION_COLUMN, T.DateType()), T.StructField(DELIVERY_COLUMN, T.StringType())]
    return spark.read.schema(T.StructType(schemas.SEARCH_REQUESTS.fields + partitions)).parquet(out)
