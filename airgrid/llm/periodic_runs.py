"""Find passages that repeat with a fixed period, such as one phrase over and over.

A run is a stretch of words in which words ``q`` apart are identical, ``q`` being the
smallest such distance, that covers ``REPEATS`` periods and ``LEAST_WORDS`` words, and
that no neighbouring word extends.

Compared with itself ``q`` words further on, a run agrees for a guaranteed number of
words, which grows with ``q``.  So lags are taken in classes, each twice as long as the
one before, and for each class all sequences of its guaranteed length ``k`` are indexed.
As ``k`` is at least ``q``, the next occurrence of a sequence inside a run is exactly one
period away: if it came earlier, the run would have a smaller period.  Neighbouring
occurrences of a sequence in a document are therefore all the seeds that are needed, and
their number never exceeds the number of words.

Each seed is extended along its diagonal, the words at a fixed lag, in both directions.
A table keeps for each lag how far the last extension reached, and seeds inside it are
passed over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.text import map_texts, mix, word_lists

LEAST_WORDS = 24
REPEATS = 3
#: No run agrees with itself for fewer words: the least of ``_overlap`` over all periods.
SHORTEST_SEED = 16

RUNS = "array<struct<start:long,length:long,period:long>>"


def _overlap(lag: int) -> int:
    """Words for which the shortest run of period ``lag`` agrees with itself one period on."""
    return max(LEAST_WORDS, REPEATS * lag) - lag


def _seeds(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags at which a sequence of words comes again, for the lags of its class.

    ``owner`` numbers the document of each word.  Each class doubles the sequences of the one
    before; only those found twice in a document go on.
    """
    n, k = len(words), 1
    code = mix(words.astype(np.uint64) + np.uint64(1))
    at = np.arange(n)
    places, lags = [], []
    while len(at):
        if k >= SHORTEST_SEED:
            order = np.lexsort((at, code[at], owner[at]))
            here = at[order]
            same = (code[here[1:]] == code[here[:-1]]) & (owner[here[1:]] == owner[here[:-1]])
            lag = here[1:] - here[:-1]
            fits = same & (lag < k) & ((lag >= k // 2) | (k == SHORTEST_SEED))
            places.append(here[:-1][fits])
            lags.append(lag[fits])
            at = np.sort(here[np.append(same, False) | np.append(False, same)])
        # A sequence of twice the length must end in the same document.
        at = at[at + 2 * k <= n]
        at = at[owner[at + 2 * k - 1] == owner[at]]
        longer = np.zeros(n, np.uint64)
        longer[at] = mix(code[at] * np.uint64(0x9E3779B97F4A7C15) + code[at + k])
        code, k = longer, 2 * k
    return np.concatenate(places or [at]), np.concatenate(lags or [at])


def _agree(left: np.ndarray, right: np.ndarray) -> int:
    """How many words agree from the start on; looks at twice as many each time."""
    done, size, most = 0, 64, min(len(left), len(right))
    while done < most:
        differ = np.flatnonzero(left[done:min(done + size, most)] != right[done:min(done + size, most)])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, 2 * size
    return most


def word_runs(words: np.ndarray, starts: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of each document's runs, by start and then period.

    ``words`` holds word numbers, ``starts`` where each document begins, and the end.
    """
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    places, lags = _seeds(words, owner)
    order = np.lexsort((places, lags, owner[places]))
    places, lags = places[order], lags[order]
    # The seed before, at the same lag, reaches beyond a seed that follows it directly.
    fresh = np.ones(len(places), bool)
    fresh[1:] = (places[1:] != places[:-1] + 1) | (lags[1:] != lags[:-1])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in starts[1:]]
    furthest: dict[int, int] = {}
    for place, lag in zip(places[fresh].tolist(), lags[fresh].tolist(), strict=True):
        if place < furthest.get(lag, 0):
            continue
        document = int(owner[place])
        first, end = int(starts[document]), int(starts[document + 1])
        stop = place + _agree(words[place:end - lag], words[place + lag:end])
        begin = place - _agree(words[first:place][::-1], words[first + lag:place + lag][::-1])
        furthest[lag] = stop
        if stop - begin >= _overlap(lag):
            runs[document].append((begin - first, stop - begin + lag, lag))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words), each cut down in ``text``.

    Of every run only the first period stays, unless another run drops it.  The words that stay
    are joined by single spaces.  Null and empty texts have no runs and become empty.  Repeated
    rows give equal results, and an empty table an empty one.  Every other column stays as it
    is; a column named ``runs`` is replaced.
    """
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def collapsed(texts: pa.Array) -> list[pa.Array]:
        words, starts = word_lists(texts)
        runs = word_runs(words.indices.to_numpy(), starts)
        edge = np.zeros(len(words) + 1, np.int64)
        for first, found in zip(starts.tolist(), runs, strict=False):
            for start, length, period in found:
                edge[first + start + period] += 1
                edge[first + start + length] -= 1
        stays = np.cumsum(edge[:-1]) == 0
        kept = words.filter(pa.array(stays)).cast(pa.string())
        offsets = np.concatenate([[0], np.cumsum(stays)])[starts].astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, kept)
        named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
        return [pc.binary_join(lists, " "), pa.array(named, kind)]

    return map_texts(docs, "text", {"text": "string", "runs": RUNS}, collapsed)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row, how many runs it has, the one with most periods, and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (1,000 times the number of periods,
    cut to a whole number) describe the run that repeats most often, of equals the first; they
    are null without runs.  ``runs_sha256`` covers all runs, ``collapsed_sha256`` the text
    without its repeats.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    more = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    top = found.withColumn("top", F.aggregate("runs", none, more))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                     F.lit("\n")))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
