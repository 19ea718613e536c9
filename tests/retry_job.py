"""Run gapless numbering while tasks fail on their first attempt.

Started as a separate process by test_retries.py, because the retrying
local master must be chosen before a session exists.
"""

import json
import os
import sys
import tempfile

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


MARKERS = os.environ.setdefault("RELEVAL_RETRY_MARKERS", tempfile.mkdtemp(prefix="releval-markers-"))


def fail_first_attempt(x):
    ctx = TaskContext.get()
    if ctx is not None and ctx.attemptNumber() == 0 and ctx.partitionId() in (0, 2):
        # made up for the test: a task that dies on its first attempt
        open(os.path.join(MARKERS, f"failed-{ctx.stageId()}-{ctx.partitionId()}"), "w").close()
        raise RuntimeError("injected failure")
    return x


def main():
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from releval.operators.ids import assign_row_ids

    scratch = tempfile.mkdtemp(prefix="releval-retry-")
    spark = (
        SparkSession.builder.master("local[4,4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    flaky = F.udf(fail_first_attempt, T.LongType())
    df = spark.range(0, 20000, numPartitions=4).select(
        flaky((F.col("id") * 7919) % 1000).alias("k"), F.col("id").alias("v")
    )
    rows = assign_row_ids(df, order=["k", "v"]).collect()
    ordered = [(r.k, r.v) for r in sorted(rows, key=lambda r: r.id)]
    print(json.dumps({
        "ids_gapless": sorted(r.id for r in rows) == list(range(20000)),
        "ordered": ordered == sorted(ordered),
        "complete": sorted(r.v for r in rows) == list(range(20000)),
        "failed_tasks": len(os.listdir(MARKERS)),
    }))
    spark.stop()


if __name__ == "__main__":
    main()
