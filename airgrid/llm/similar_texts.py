"""Join documents whose sets of word shingles have a high Jaccard similarity.

Shingle length (``words``) and least similarity (``percent``) are parameters.  Two sets that
are similar differ in few shingles, so in any fixed order of
all shingles the first ones of both, their prefixes, share some.  With a prefix
longer by k - 1, they share at least k.

1. Equal sets form one class, and one document stands for it.
2. A screen takes long prefixes in hash order.  A document that does not share
   enough of its prefix with other classes has no partner; most end here.
3. For the rest, shingles are ordered from rare to frequent, by exact counts.
   Each document gets the prefix length with the least estimated number of
   candidates; two documents are compared if they share as many prefix shingles
   as the shorter extension demands, and their sizes and bit signatures allow it.
4. Candidates are verified on the whole sets.  First each document is compared with
   a few neighbours under each prefix shingle, then all candidates that are not
   connected by then.  Groups of many similar copies thus need few comparisons,
   and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.text import mix, pieces, read_table, word_hashes, word_lists
from airgrid.session import cut_lineage

WORDS = 3
PERCENT = 90
SIGNATURE_WORDS = 8
LONGEST_EXTENSION = 4
NEIGHBOURS = 4
#: The screen lengthens prefixes by one shingle, and one more for so many in the set.
SCREEN_PART = 10


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of so many ``words``; A-Z count as a-z."""
    found, starts = word_lists(pc.ascii_lower(texts))
    h = word_hashes(found)
    padded = np.concatenate([h, np.zeros(words - 1, np.uint64)])
    shingles = mix(h)
    for k in range(1, words):
        shingles = mix(shingles + padded[k:k + len(h)])
    sets = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(shingles[a:b - words + 1]))
        else:
            whole = xxhash.xxh3_64_intdigest(h[a:b].tobytes())
            sets.append(np.array([whole][:b - a], np.uint64))
    return sets


def _must_share(n: int, percent: int) -> int:
    """The least number of its ``n`` shingles that a set shares with a similar one."""
    return (percent * n + 99) // 100


def _share_column(n: str, percent: int) -> Column:
    return F.floor((percent * F.col(n) + 99) / 100)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, size, 128-bit ``key`` and its first half ``k`` of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(pc.fill_null(batch.column("text"), ""), words)
            keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()),
                pa.array(np.frombuffer(b"".join(keys), np.int64)[::2])], ["doc_id", "n", "key", "k"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, key binary, k long")


def _heads(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row (``k``, ``shingle``) for each shingle in the prefix that the screen looks at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = [s for s in shingle_sets(pc.fill_null(batch.column("text"), ""), words) if len(s)]
            keys = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), np.int64)[::2]
            heads = [s[:len(s) - _must_share(len(s), percent) + len(s) // SCREEN_PART + 1] for s in sets]
            shingles = np.concatenate([np.zeros(0, np.uint64), *heads]).view(np.int64)
            owners = np.repeat(keys, np.fromiter(map(len, heads), np.int64, len(heads)))
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(shingles)], ["k", "shingle"])

    return docs.select("text").mapInArrow(run, "k long, shingle long")


def _screen(described: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Ids that stand for the classes which can have a partner."""
    classes = described.where("n > 0").groupBy("k").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.count("*").alias("copies"))
    holders = Window.partitionBy("shingle")
    shared = heads.select("k", F.min("k").over(holders).alias("a"), F.max("k").over(holders).alias("b")).where("a != b")
    counts = shared.groupBy("k").agg(F.count("*").alias("found"))
    # Every copy of a set counts its prefix again.
    least = F.floor(_share_column("n", percent) / SCREEN_PART) + 1
    return counts.join(classes, "k").where(F.col("found") >= least * F.col("copies")).select("doc_id")


def _whole_sets(docs: DataFrame, words: int) -> DataFrame:
    """``id``, size, all shingles (``shingles``, packed) and a bit signature of each document.

    Each shingle flips one bit of the signature, so two sets differ in at least as many
    shingles as their signatures in bits.
    """
    bits = [f"s{k}" for k in range(SIGNATURE_WORDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(pc.fill_null(batch.column("text"), ""), words)
            signs = np.zeros((len(sets), SIGNATURE_WORDS), np.int64)
            for row, s in zip(signs, sets, strict=True):
                odd = np.bincount((s % np.uint64(64 * SIGNATURE_WORDS)).astype(np.int64),
                                  minlength=64 * SIGNATURE_WORDS) & 1
                row[:] = np.packbits(odd.astype(np.uint8)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                pa.array([s.tobytes() for s in sets], pa.binary()), *map(pa.array, signs.T.copy())],
                ["id", "n", "shingles", *bits])

    return docs.mapInArrow(run, f"id {docs.schema['doc_id'].dataType.simpleString()}, n long, shingles binary, "
                           + ", ".join(f"{b} long" for b in bits))


def _unpacked(sets: DataFrame) -> DataFrame:
    """One row (``id``, ``shingle``) for each shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "shingles"):
            sizes = batch.column("n").to_numpy()
            packed = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.int64)
            owner = np.repeat(np.arange(batch.num_rows), sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), pa.array(packed)], ["id", "shingle"])

    return sets.select("id", "n", "shingles").mapInArrow(
        run, f"id {sets.schema['id'].dataType.simpleString()}, shingle long")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``id``, size and signature of each document, and its ``prefix`` from rare to frequent shingles.

    ``k`` shingles of both prefixes must be common to two similar documents.  Documents that
    cannot have a partner are left out.
    """
    places = _unpacked(sets).repartition("shingle")
    counts = places.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    common = places.join(counts, "shingle").join(sets.select("id", "n"), "id")
    # Shingles of one document alone come first in the order; they fill that many places.
    mine = Window.partitionBy("id")
    ordered = mine.orderBy("df", "shingle")
    place = F.col("n") - F.count("*").over(mine) + F.row_number().over(ordered)
    need = F.col("n") - _share_column("n", percent)
    # Without enough common shingles there is no partner.
    placed = common.withColumn("extra", place - need).withColumn("found", F.count("*").over(mine))
    placed = placed.where(F.col("found") >= F.col("n") - need).withColumn("cost", F.sum("df").over(ordered)).where(
        F.col("extra") <= LONGEST_EXTENSION)
    # Partners that share k of the prefix are met k times.
    estimate = F.struct((F.col("cost") / F.greatest(F.col("extra"), F.lit(1))).alias("c"),
                        F.greatest(F.col("extra"), F.lit(1)).alias("k"))
    chosen = F.when(F.max("extra").over(mine) < 1, F.lit(1)).otherwise(
        F.min(F.when(F.col("extra") >= 1, estimate)).over(mine)["k"])
    prefix = placed.withColumn("k", chosen).where("extra <= k").groupBy("id", "k").agg(
        F.sort_array(F.collect_list(F.struct("df", "shingle")))["shingle"].alias("prefix"))
    return prefix.join(sets.drop("shingles"), "id")


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and signatures of the sides ``a`` and ``b`` allow the similarity."""
    differ = reduce(lambda x, y: x + y, [
        F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}"))) for k in range(SIGNATURE_WORDS)])
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (
        (100 + percent) * differ <= (100 - percent) * (n + m))


def _neighbours(prefixes: DataFrame, percent: int) -> DataFrame:
    """A few pairs for each shingle: documents next to each other by size."""
    by_size = Window.partitionBy("shingle").orderBy("n", "id")
    side = F.struct("id", "n", *[f"s{k}" for k in range(SIGNATURE_WORDS)])
    close = F.array(*[F.lag(side, k).over(by_size) for k in range(1, NEIGHBOURS + 1)])
    pairs = prefixes.withColumn("shingle", F.explode("prefix")).select(side.alias("a"), close.alias("close")).select(
        "a", F.explode("close").alias("b")).where(_may_be_similar("a", "b", percent))
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _candidates(prefixes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a < b`` from different ``groups`` that may be similar.

    Documents meet at each shingle that both prefixes hold, but make a pair only at the first
    one.  What both hold in common also bounds how much their sets can share: beyond the end of
    a prefix, no more than what is left of its set.
    """
    placed = prefixes.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    places = placed.select("id", "group", F.posexplode("prefix").alias("place", "shingle"))
    between = places.groupBy("shingle").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y")
    shared = places.join(between, "shingle", "left_semi").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("place", "shingle")))["shingle"].alias("prefix"))
    rows = placed.drop("prefix").join(shared, "id").withColumn("shingle", F.explode("prefix"))

    a, b = rows.alias("a"), rows.alias("b")
    common = F.array_intersect("a.prefix", "b.prefix")
    n, m = F.col("a.n"), F.col("b.n")
    left = F.greatest(_share_column("a.n", percent) - F.col("a.k"), _share_column("b.n", percent) - F.col("b.k"), F.lit(0))
    enough = (F.size(common) >= F.least("a.k", "b.k")) & (
        (100 + percent) * (F.size(common) + left) >= percent * (n + m))
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id"))
                  & (F.col("a.group") != F.col("b.group")) & _may_be_similar("a", "b", percent)
                  & (common[0] == F.col("a.shingle")) & enough).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose whole sets are similar."""
    of = lambda side: sets.select(F.col("id").alias(side), F.col("shingles").alias(f"of_{side}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    kind = sets.schema["id"].dataType.simpleString()
    return pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").mapInArrow(
        run, f"a {kind}, b {kind}")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for each end of ``links`` (``a``, ``b``); a component is its smallest id.

    In each turn every group joins its neighbour that comes first in a random order, and the
    links between groups are rebuilt, so the groups left shrink by a constant factor.
    """
    name = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    edges = cut_lineage(links.select(name("a").alias("a"), name("b").alias("b")))
    labels = edges.select(F.col("a").alias("v")).union(edges.select("b")).distinct().withColumn("label", F.col("v"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = cut_lineage(both.groupBy(F.col("a").alias("label")).agg(F.min("b").alias("to")).select(
            "label", F.least("label", "to").alias("to")))
        labels = cut_lineage(labels.join(moves, "label", "left").select(
            "v", F.coalesce("to", "label").alias("label")))
        one = moves.select(F.col("label").alias("a"), F.col("to").alias("x"))
        two = moves.select(F.col("label").alias("b"), F.col("to").alias("y"))
        edges = cut_lineage(edges.join(one, "a").join(two, "b").where("x != y").select(
            F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    smallest = labels.groupBy("label").agg(F.min("v.id").alias("component"))
    return labels.join(smallest, "label").select(F.col("v.id").alias("id"), "component")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Documents are linked if their sets of shingles of ``words`` words have a Jaccard similarity
    of at least ``percent`` / 100.  The component is the smallest id that links reach from the
    document.  Texts of fewer words have one shingle, the whole sequence.  Null texts and those without words have none
    and stay alone.  Repeated rows and equal texts are in one component; ids should be unique.
    An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    described = cut_lineage(_describe(docs, words))
    some = cut_lineage(_screen(described, _heads(docs, words, percent), percent))
    sets = cut_lineage(_whole_sets(docs.join(some, "doc_id", "left_semi"), words))
    prefixes = cut_lineage(_prefixes(sets, percent))
    first = cut_lineage(_similar(_neighbours(prefixes, percent), sets, percent))
    rest = _similar(_candidates(prefixes, components(first), percent), sets, percent)
    groups = components(first.union(rest))

    classes = described.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("id"))
    classes = classes.join(groups, "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    alone = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return described.select("doc_id", "n", "key").join(classes, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), alone.alias("component_id"))


def _with_own_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with unique ids: those without an id, or with one that others have too, get new ones.

    New ids come after all others.
    """
    shared = cut_lineage(rows.groupBy("doc_id").agg(F.count("*").alias("n")).where(
        "n > 1 or doc_id is null").select(F.col("doc_id").alias("shared")))
    if shared.isEmpty():
        return rows
    same = F.col("doc_id").eqNullSafe(F.col("shared"))
    # The new ids must stay the same each time the rows are read.
    renamed = cut_lineage(rows.join(shared, same, "left_semi").withColumn("own", F.monotonically_increasing_id()))
    text = rows.schema["doc_id"].dataType.simpleString() == "string"
    kind = "string" if text else "decimal(38,0)"
    last = F.lit(rows.agg(F.max("doc_id")).first()[0] or (0, "")[text])
    own = F.concat(last, F.lit("_"), "own") if text else last.cast(kind) + F.col("own") + 1
    return rows.join(shared, same, "left_anti").withColumn("doc_id", F.col("doc_id").cast(kind)).unionByName(
        renamed.withColumn("doc_id", own.cast(kind)).drop("own"))


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of each group of similar texts, that with the smallest id, unchanged.

    Rows without an id, and rows that share one, are documents of their own that come after all
    others; so of repeated rows one stays.  Rows without words are similar to nothing and all
    stay.  An empty table stays empty.
    """
    rows = _with_own_ids(docs.select(F.struct("*").alias("row"), "text", "doc_id"))
    groups = similar_groups(rows.select("doc_id", "text"), words, percent)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return rows.select("doc_id", "row").join(kept, "doc_id", "left_semi").select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar stored documents."""
    return similar_groups(read_table(spark, root, "documents"), words=3, percent=90)
