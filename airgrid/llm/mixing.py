"""Mix sources to target weights, counted in words.

Every document gets a random key from the hash of its id.  Within each source
the documents are ordered by that key: the key space is cut into equal ranges,
range totals give each range its offset, and a running sum inside the range
gives each document its place.  A source is taken whole as often as its target
allows, and once more up to the exact word at which its budget ends.

The ranges are uniform because the keys are hashes, so a source with a third of
all rows spreads over as many tasks as the others together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.text import WORD, read_table
from airgrid.session import cut_lineage

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
ROWS_PER_RANGE = 200
RANGES_PER_BLOCK = 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words, which together equal all words.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  Sources in code-point
    order, null last, weigh ``weights`` in turn.  No target exceeds ``most_epochs`` times its
    source; the excess goes to the others by weight.  In order of cap per weight, the sources
    that reach their cap come first, so one running sum finds where the caps end.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sizes.select(
        "source", "source_size", F.element_at(F.lit(list(weights)), turn).cast("double").alias("w"),
        (F.lit(most_epochs) * F.col("source_size")).cast("double").alias("cap"))
    by_level = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("w").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left / open_weight)
    # The first source below its cap fixes the level for all that follow.
    free = F.when(F.col("level") <= F.col("cap") / F.col("w"), F.col("level"))
    level = F.first(free, ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.coalesce(
        F.least(F.col("cap"), level * F.col("w")), F.col("cap")).alias("target"))


def _with_offsets(sums: DataFrame) -> DataFrame:
    """``sums`` (``source, part, n``) with ``offset``, the words of the source in earlier ranges.

    Ranges are first summed up in blocks, so no task sees all ranges of a source.
    """
    blocks = sums.withColumn("block", F.floor(F.col("part") / RANGES_PER_BLOCK))
    whole = blocks.groupBy("source", "block").agg(F.sum("n").alias("whole")).withColumn(
        "start", F.sum("whole").over(Window.partitionBy("source").orderBy("block")) - F.col("whole"))
    upto = F.sum("n").over(Window.partitionBy("source", "block").orderBy("part"))
    inside = blocks.withColumn("before", upto - F.col("n")).alias("i")
    same = F.col("i.source").eqNullSafe(F.col("w.source")) & (F.col("i.block") == F.col("w.block"))
    return inside.join(whole.alias("w"), same).select(
        "i.source", "i.part", (F.col("start") + F.col("before")).alias("offset"))


def _taken(docs: DataFrame, weights: tuple[int, ...], most_epochs: int, seed: int, keep: bool) -> DataFrame:
    """``row`` (that of ``docs``, with ``keep``) or ``doc_id``, and ``size, source_size, target, taken``.

    Rows without an id are dealt by their text.  Each row counts by itself, whatever its id.
    """
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    sized = docs.select(
        F.struct("*").alias("row") if keep else F.col("doc_id"), F.col("source"), key.alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    small = cut_lineage(sized.select("source", "key", "size") if keep else sized)
    targets = source_targets(small.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)

    ranges = small.count() // ROWS_PER_RANGE + 1
    part = F.shiftright(F.shiftrightunsigned("key", 33) * F.lit(ranges), 31).alias("part")
    sums = small.groupBy("source", part).agg(F.sum("size").alias("n"))
    starts = _with_offsets(sums).alias("o").join(
        targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
            "o.source", "part", "offset", "source_size", "target")

    # Rows that are equal in all of these are interchangeable.
    ties = ["key", "size", F.xxhash64("row") if keep else "doc_id"]
    inside = Window.partitionBy("source", "part").orderBy(*ties).rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized if keep else small).withColumn("part", part).withColumn(
        "ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.alias("p").join(starts.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))
                                    & (F.col("p.part") == F.col("s.part")))
    budget = F.floor("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("offset") - F.col("ahead")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return joined.select("row" if keep else "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                most_epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """Words to take from each document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts the words of the whole text.  ``taken`` counts repeats; over a source it
    adds up to the target without its fraction.  At most one document of a source is cut
    inside: it gives only the words up to the budget.  Null and empty texts have size 0 and
    give nothing; a null source is a source of its own; equal rows are taken one after the
    other, as their running sums count each; an empty table gives an empty result.  Other
    columns of ``docs`` are ignored.  The same rows give the same mix again.
    """
    return _taken(docs, weights, most_epochs, seed, keep=False)


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                    most_epochs: int = MOST_EPOCHS, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it.

    The last copy of a document that is cut ends after the last word taken from it; every
    other copy is whole.  ``n_chars``, where there is one, follows the text.  Documents of
    which nothing is taken are left out, those without words always.  Rows without an id and
    repeated rows are documents like all others.  All other columns stay as they are.
    """
    epochs = _taken(docs, weights, most_epochs, seed, keep=True).where("taken > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))
    last = F.col("taken") - F.col("size") * F.col("epoch")
    words = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, F.lit(1), last.cast("int")), "")
    text = F.when(last >= F.col("size"), F.col("row.text")).otherwise(cut)
    out = epochs.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each stored document in a mix of all sources."""
    return mix_sources(read_table(spark, root, "documents"))
