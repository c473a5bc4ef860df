"""Shared helpers: words of texts as flat arrays, and batches of bounded size.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def pieces(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with at most ``limit`` bytes in ``column``; a longer row comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def map_texts(df: DataFrame, column: str, made: dict[str, str],
              row_values: Callable[[pa.Array], list[pa.Array]],
              finish: Callable[[], None] | None = None) -> DataFrame:
    """``df`` without ``column``, with columns that ``row_values`` derives from its texts.

    ``made`` gives the new columns' types.  ``row_values`` gets the texts of a batch (null:
    empty) and returns one array per new column.  ``finish`` is called at the end of each task.
    """
    kept = [c for c in df.columns if c != column and c not in made]
    schema = StructType([df.schema[c] for c in kept]
                        + StructType.fromDDL(", ".join(f"`{c}` {kind}" for c, kind in made.items())).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, column):
            values = row_values(pc.fill_null(batch.column(column), ""))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + values, schema.names)
        if finish:
            finish()

    return df.mapInArrow(run, schema)


def with_rows(df: DataFrame) -> DataFrame:
    """``text``, and ``row`` with all columns, so that no column that an operator adds can clash."""
    return df.select(F.struct("*").alias("row"), "text")


def byte_sums(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """For each text, the sum of ``table`` over its UTF-8 bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(len(texts), np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    upto = np.concatenate([[0], np.cumsum(table[raw], dtype=np.int64)])
    return np.diff(upto[offsets - offsets[0]])


def word_lists(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of ``texts`` in order, dictionary-encoded, and where each text's words start.

    The second array has one entry more than there are texts.
    """
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    owner = pc.list_parent_indices(lists).to_numpy()
    filled = pc.greater(pc.binary_length(flat), 0)
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return flat.filter(filled).dictionary_encode(), starts


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    unique = words.dictionary.cast(pa.binary()).to_pylist()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, unique), np.uint64, len(unique))
    return hashed[words.indices.to_numpy()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
