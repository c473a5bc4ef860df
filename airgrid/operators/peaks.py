"""Peak finding on ordered curves (spectra, densities), as window operations.

A peak is a maximal run of equal values whose neighbouring values on both
sides exist and are strictly lower; it is reported once, at the middle of the
run (rounded down).  Runs are found with ``lag`` and a running sum, then
compared with their neighbours with ``lag``/``lead`` over the runs.  Each
window is partitioned by the curve's key, and a curve is bounded by its grid
(1,000 density points, or half a series' length for a spectrum).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_peaks(curve: DataFrame, keys: Sequence[str], index: str, value: str) -> DataFrame:
    """Rows (keys..., index, value) for every peak of each keyed curve."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(index)
    starts = curve.withColumn(
        "_new", F.when(F.lag(value).over(w) == F.col(value), 0).otherwise(1))
    runs_id = starts.withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = runs_id.groupBy(*keys, "_run").agg(
        F.min(index).alias("_a"), F.max(index).alias("_b"), F.first(value).alias(value))
    wr = Window.partitionBy(*keys).orderBy("_run")
    flanked = runs.withColumns({"_prev": F.lag(value).over(wr), "_next": F.lead(value).over(wr)})
    is_peak = (F.col("_prev").isNotNull() & F.col("_next").isNotNull()
               & (F.col("_prev") < F.col(value)) & (F.col("_next") < F.col(value)))
    return flanked.filter(is_peak).select(
        *keys, F.floor((F.col("_a") + F.col("_b")) / 2).cast("int").alias(index), value)


def keep_separated(candidates: DataFrame, keys: Sequence[str], index: str, value: str,
                   distance: int) -> DataFrame:
    """Greedy suppression: visit candidates by value (desc, ties to smaller index) and
    keep one unless a kept one lies fewer than ``distance`` steps away.

    The candidates of one curve are few (at most half its grid), so they are
    folded in order with ``aggregate`` inside the JVM.  Returns the kept rows
    with ``rank`` (1-based visiting order among kept ones).
    """
    keys = list(keys)
    items = F.collect_list(F.struct((-F.col(value)).alias("_neg"), F.col(index).alias("i"),
                                    F.col(value).alias("v")))
    grouped = candidates.groupBy(*keys).agg(F.array_sort(items).alias("_c"))
    fold = F.expr(
        f"aggregate(_c, filter(_c, x -> false), "
        f"(acc, x) -> IF(exists(acc, k -> abs(k.i - x.i) < {int(distance)}), acc, "
        f"concat(acc, array(x))))")
    kept = grouped.select(*keys, F.posexplode(fold).alias("_pos", "_k"))
    return kept.select(*keys, (F.col("_pos") + 1).cast("int").alias("rank"),
                       F.col("_k.i").alias(index), F.col("_k.v").alias(value))
