"""Global row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted, each row gets
``monotonically_increasing_id()`` (partition index in the high bits, position
in the low bits), and a table of per-partition counts -- at most one row per
partition, so its size is bounded by the partition count -- turns that into
a dense 1-based position.  The tagged rows are checkpointed to the shared
checkpoint folder first, so both passes see the same partitions and a lost
executor does not change the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.session import cut_lineage

#: Rows that one task sorts, so that its memory does not grow with the table.
ROWS_PER_TASK = 200_000

_LOW_BITS = 33
_MASK = (1 << _LOW_BITS) - 1


def spread(df: DataFrame, *key: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``key`` to so many tasks that each gets about ``rows`` (``ROWS_PER_TASK``) rows.

    Rows of one key stay together.  Counting a stored table reads no column of it.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // (rows or ROWS_PER_TASK)))
    return df.repartition(tasks, *key)


def sequence_number(df: DataFrame, order: Sequence[Column], name: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ties in any order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    pid = F.shiftright(F.col("_rid"), _LOW_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), pid == F.col("_pid"))
    pos = F.col("_off") + F.col("_rid").bitwiseAND(F.lit(_MASK)) + 1
    return out.withColumn(name, pos).drop("_rid", "_pid", "_off")
