"""Row numbering.

* ``assign_unique_ids``: unique 64-bit ids with gaps, computed inside the
  scan stage (no shuffle, no extra pass).
* ``assign_row_ids``: ids start, start+1, ... without gaps, optionally in a
  total order.  A single global window would pull every row into one task, so
  rows are range-partitioned on the order (sampled boundaries balance the
  partitions), sorted within each partition and materialized with
  ``checkpoint`` so partition contents are fixed.  Each row's id is then its
  partition's offset (a prefix sum over the per-partition counts, one row per
  partition) plus its index inside the partition.  The input is checkpointed
  before it is range-partitioned, so recomputing a lost task sends every row
  to the same range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releval.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def assign_unique_ids(df: DataFrame, col: str = "id") -> DataFrame:
    """Unique ids that depend on partitioning and have gaps."""
    return df.withColumn(col, F.monotonically_increasing_id())


def assign_row_ids(
    df: DataFrame,
    order: Sequence[Column | str] | None = None,
    start: int | Column = 0,
    col: str = "id",
    num_partitions: int | None = None,
    unique_order: bool = False,
) -> DataFrame:
    """Number rows ``start`` .. ``start + N - 1`` without gaps.

    With ``order``, ids follow that total order (rows equal in every order
    column take their ids in either order) and the result does not depend on
    how the input is partitioned.  ``start`` may be a literal or a one-row
    scalar expression such as a subquery result.

    The input is checkpointed first, which fixes its partitions and row
    order; a row's position in it is then a reproducible tie-breaker.  Range
    keys therefore never change when a lost task is recomputed, and rows
    equal in every order column (a large group of copies, say) still spread
    over many ranges instead of filling one.  ``unique_order`` declares that
    no two rows are equal in all order columns; the order alone is then a
    reproducible key and the first checkpoint is skipped.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = list(order or [])
    columns = df.columns
    if cols:
        if unique_order:
            fixed, keys = df, cols
            partitions = num_partitions or _default_partitions(df)
        else:
            stored = df.checkpoint(eager=True)
            # The stored input's partition count already reflects its size.
            partitions = num_partitions or max(1, stored.rdd.getNumPartitions())
            fixed = stored.withColumn("_releval_tie", F.monotonically_increasing_id())
            keys = cols + [F.col("_releval_tie")]
        staged = fixed.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    else:
        staged = df
    staged = (
        staged.select(*columns)
        .withColumn("_releval_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )

    pid = F.shiftright(F.col("_releval_mid"), _LOCAL_BITS)
    local = F.col("_releval_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per partition: bounded by the partition count, not by the data.
    sizes = staged.groupBy(pid.alias("_releval_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_releval_pid",
        (F.sum("_n").over(Window.orderBy("_releval_pid")) - F.col("_n")).alias("_releval_off"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        staged.join(F.broadcast(offsets), pid == F.col("_releval_pid"))
        .withColumn(col, (start_col + F.col("_releval_off") + local).cast("bigint"))
        .drop("_releval_mid", "_releval_pid", "_releval_off")
    )


def number_bounded(
    df: DataFrame, order: Sequence[Column | str], start: int = 1, col: str = "rank"
) -> DataFrame:
    """Number rows of a frame whose size is bounded by a parameter (a top-n
    result, a sample of n terms) with one window over all its rows."""
    return df.withColumn(col, (F.row_number().over(Window.orderBy(*order)) + (start - 1)).cast("int"))


def _default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
