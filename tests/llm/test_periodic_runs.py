"""Periodic runs against their definition, on small texts made up for these tests."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from airgrid.llm.periodic_runs import collapse_runs, run_digests, word_runs


def runs_by_definition(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length, run = stop - start + period, words[start:stop + period]
            smaller = any(run[d:] == run[:-d] for d in range(1, period))
            if stop > start and length >= max(24, 3 * period) and not smaller:
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_texts(number=300):
    rng = random.Random(7)
    texts = []
    for _ in range(number):
        words = []
        while len(words) < 150:
            phrase = rng.choices("abc" if rng.random() < 0.5 else "abcdefghij", k=rng.randint(1, 40))
            if rng.random() < 0.3:  # a period that itself repeats a part
                phrase = phrase * 2 + rng.choices("xyz", k=1)
            words += (phrase * 9)[:rng.randint(1, 5 * len(phrase))]
        texts.append(words)
    return texts


def test_runs_match_their_definition():
    texts = made_texts()
    flat = np.array([ord(w) for words in texts for w in words])
    starts = np.cumsum([0, *map(len, texts)])
    expected = [runs_by_definition(words) for words in texts]
    assert sum(map(len, expected)) > 200
    assert word_runs(flat, starts) == expected


def test_digests_and_collapsed_texts(spark):
    texts = made_texts(40)
    rows = [(i, " \n".join(words), "x", "y") for i, words in enumerate(texts)]
    rows += [(90, None, "x", "y"), (91, " \t", "x", "y"), (92, "one " * 50_000, "x", "y"), (0, rows[0][1], "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start string")
    assert run_digests(docs.limit(0)).count() == 0
    out = collapse_runs(docs)
    assert sorted(out.columns) == sorted(docs.columns)
    assert {r["doc_id"]: r["text"] for r in out.collect() if r["doc_id"] > 89} == {90: "", 91: "", 92: "one"}

    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = run_digests(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row["doc_id"] >= 90:
            continue
        words, runs = texts[row["doc_id"]], runs_by_definition(texts[row["doc_id"]])
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        strongest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        assert tuple(row)[1:] == (
            len(runs), *strongest, sha("".join("{},{},{}\n".format(*r) for r in runs)),
            sha(" ".join(w for i, w in enumerate(words) if i not in dropped)))
