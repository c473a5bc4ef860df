"""Quality rules for texts, with repetition found by a suffix array.

The words of a batch of documents form one sequence.  Its suffixes are sorted by
prefix doubling, where documents never match each other.  The longest common
prefix of neighbours in that order gives, at each word, the longest passage that
also stands elsewhere in the same document.  The union of these maximal repeats
is the repeated part of a document; its share and the longest repeat are limited.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import byte_sums, map_texts, read_table, with_rows, word_lists

LEAST_WORDS = 50
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
#: A passage counts as repeated from this many words on.
LEAST_REPEAT = 10
MOST_REPEATED_SHARE = 0.3
LONGEST_REPEAT = 200

_IS_SYMBOL = np.zeros(256, np.int8)
_IS_SYMBOL[list(SYMBOLS.encode())] = 1
#: Bytes that start a character inside a word.
_IN_WORD = np.ones(256, np.int8)
_IN_WORD[0x80:0xC0] = 0
_IN_WORD[list(WHITE.encode())] = 0


def longest_repeats(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also stand elsewhere in its document.

    ``words`` holds word numbers, ``starts`` where each document begins, and the end.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    end = np.repeat(starts[1:], np.diff(starts))
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    group = np.zeros(n, np.int64)  # the place of a suffix's group in the order so far
    levels, step, open_ = [], 0, np.arange(n)
    first, second = owner, words.astype(np.int64)
    while len(open_):
        order = np.lexsort((second, first))
        a, b = first[order], second[order]
        new = np.ones(len(order), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        at = np.flatnonzero(new)
        size = np.diff(np.append(at, len(order)))
        if step:  # a group keeps its place and is split within it
            outer = np.ones(len(order), bool)
            outer[1:] = a[1:] != a[:-1]
            base = np.flatnonzero(outer)[np.cumsum(outer) - 1]
            place = a + np.repeat(at, size) - base
        else:
            place = np.repeat(at, size)
        group = group.copy()
        group[open_[order]] = place
        levels.append(group)
        open_ = open_[order][np.repeat(size > 1, size)]
        step = step * 2 or 1
        there = open_ + step
        first = group[open_]
        second = np.where(there < end[open_], group[np.minimum(there, n - 1)], -1)

    suffixes = np.empty(n, np.int64)
    suffixes[group] = np.arange(n)
    common = np.zeros(n, np.int64)  # of each suffix in this order with the one before
    left = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b, length = suffixes[left], suffixes[left + 1], np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        i, j = np.where(inside, a, 0), np.where(inside, b, 0)
        same = inside & (owner[i] == owner[j]) & (levels[k][i] == levels[k][j]) & (a != b)
        step = same * (1 << k)
        a, b, length = a + step, b + step, length + step
    common[left + 1] = length
    best = np.maximum(common, np.append(common[1:], 0))
    out = np.empty(n, np.int64)
    out[suffixes] = best
    return out


def covered(repeats: np.ndarray, starts: np.ndarray, least: int, most: int | None = None) -> np.ndarray:
    """Words of each document inside the union of its repeats of ``least`` words or more.

    With ``most``, only the first ``most`` words of each repeat count.
    """
    at = np.flatnonzero(repeats >= least)
    edge = np.zeros(len(repeats) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + (repeats[at] if most is None else np.minimum(repeats[at], most)), -1)
    upto = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    return np.diff(upto[starts])


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def measure_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with counts in place of ``text``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier one), ``n_repeat_words`` (words in three-word windows
    found twice or more), ``n_copied_words`` (words in repeats of ``LEAST_REPEAT`` words or
    more) and ``longest_repeat``.  All are 0 for null and empty texts.  Repeated rows give
    equal results, an empty table an empty one.  Other columns stay; columns with these
    names are replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "n_copied_words", "longest_repeat")

    def measures(texts: pa.Array) -> list[pa.Array]:
        words, starts = word_lists(texts)
        repeats = longest_repeats(words.indices.to_numpy(), starts)
        longest = np.zeros(len(texts), np.int64)
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            longest[filled] = np.maximum.reduceat(repeats, starts[filled])
        lines = np.fromiter(map(_repeated_lines, texts.to_pylist()), np.int64, len(texts))
        return [pa.array(x) for x in (
            np.diff(starts), byte_sums(texts, _IN_WORD), byte_sums(texts, _IS_SYMBOL), lines,
            covered(repeats, starts, 3, 3), covered(repeats, starts, LEAST_REPEAT), longest)]

    return map_texts(docs, "text", dict.fromkeys(names, "long"), measures)


def base_failure() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def too_repetitive(share: float = MOST_REPEATED_SHARE, longest: int = LONGEST_REPEAT) -> Column:
    return (F.col("n_copied_words") > share * F.col("n_words")) | (F.col("longest_repeat") > longest)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, unchanged.

    Null and empty texts do not pass.  Repeated rows all pass or all go, rows without an id are
    judged like others, and an empty table stays empty.
    """
    return measure_quality(with_rows(docs)).where(~base_failure() & ~too_repetitive()).select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for each stored document."""
    measured = measure_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failure().alias("base_failed"), (~base_failure() & ~too_repetitive()).alias("kept"),
        "n_copied_words", "longest_repeat")
