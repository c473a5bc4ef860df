"""Score texts for toxicity by the letter sequences of their words.

Every word is a bag of its letter sequences (three to five bytes, word ends
marked), and each sequence has a short vector.  A word is the mean of its
sequences, a passage the mean of its words, and a linear softmax over that mean
gives its score.  Vectors and softmax are learned together.  A misspelt insult that
no label has shown still shares most of its sequences with the right spelling.

Labels belong to whole texts, of which often only a few words are toxic.  So the
model first learns from long passages at any place of the labelled texts.  Then it
learns again, now from the few words of each text that it finds the most toxic so
far.  A text scores as its most toxic passage does; all its passages are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import map_texts, mix, pieces, read_table, word_lists
from airgrid.session import cut_lineage

#: Training reads at most so many labelled texts, random by hash.
MOST_LABELLED = 12_000
LENGTHS = (3, 4, 5)
BUCKETS = 1 << 15
DIMENSIONS = 8
#: Words of a passage: in the first look at a text, and from then on.
FIRST_PASSAGE, PASSAGE = 200, 4
SECOND_LOOKS = 2
#: Passages that a clean text shows besides its worst.
OTHER_PASSAGES = 4
TURNS, BATCH, RATE = 6, 256, 0.03


def _sequences(words: pa.Array) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Where each word starts in the bytes of all, and for each length places and buckets."""
    framed = [b"<" + word + b">" for word in words.cast(pa.binary()).to_pylist()]
    sizes = np.fromiter(map(len, framed), np.int64, len(framed))
    starts = np.cumsum(sizes) - sizes
    raw = np.frombuffer(b"".join(framed), np.uint8)

    def each() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = np.repeat(starts + sizes, sizes) - np.arange(len(raw))
        for length in LENGTHS:
            places = np.flatnonzero(left >= length)
            code = np.zeros(len(places), np.uint64)
            for k in range(length):
                code = code << np.uint64(8) | raw[places + k]
            yield places, (mix(code) % np.uint64(BUCKETS)).astype(np.int64)

    return starts, each()


@dataclass
class ToxicityModel:
    """What each letter sequence adds to the log-odds of a passage of ``size`` words."""

    weights: np.ndarray
    start: float
    size: int

    def word_values(self, words: pa.Array) -> np.ndarray:
        if not len(words):
            return np.zeros(0)
        starts, found = _sequences(words)
        total, count = np.zeros(len(words)), np.zeros(len(words))
        for places, buckets in found:
            of = np.searchsorted(starts, places, side="right") - 1
            total += np.bincount(of, self.weights[buckets], len(words))
            count += np.bincount(of, minlength=len(words))
        return total / count

    def worst(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each text's most toxic passage, and its first and last word (exclusive)."""
        words, starts = word_lists(pc.utf8_lower(texts))
        values = self.word_values(words.dictionary)[words.indices.to_numpy()]
        first, end = starts[:-1], starts[1:]
        odds, at, to = np.full(len(texts), self.start), first.copy(), np.minimum(first + self.size, end)
        if len(values):
            upto = np.concatenate([[0.0], np.cumsum(values)])
            owner = np.repeat(np.arange(len(texts)), end - first)
            place = np.arange(len(values))
            stop = np.minimum(place + self.size, end[owner])
            mean = (upto[stop] - upto[place]) / (stop - place)
            # A shorter passage counts only where the text has no other.
            mean[(stop - place < self.size) & (place > first[owner])] = -np.inf
            filled = np.flatnonzero(end > first)
            best = np.maximum.reduceat(mean, first[filled])
            hit = np.flatnonzero(mean == np.repeat(best, (end - first)[filled]))
            of, once = np.unique(owner[hit], return_index=True)
            at[of], to[of] = hit[once], stop[hit[once]]
            odds[filled] += best
        return odds, at, to

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.worst(texts)[0], -30, 30)))


def passage_bags(words: pa.DictionaryArray, spans: list[tuple[int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and their shares for each span of ``words``; every word has the same share."""
    bags = []
    for a, b in spans:
        part = words[a:b]
        used, of = np.unique(part.indices.to_numpy(), return_inverse=True)
        if not len(used):
            bags.append((np.zeros(0, np.int32), np.zeros(0, np.float32)))
            continue
        starts, found = _sequences(words.dictionary.take(pa.array(used)))
        places, buckets = map(np.concatenate, zip(*found, strict=True))
        owner = np.searchsorted(starts, places, side="right") - 1
        share = np.bincount(of) / (b - a) / np.bincount(owner)
        total = np.bincount(buckets, share[owner], BUCKETS)
        kept = np.flatnonzero(total)
        bags.append((kept.astype(np.int32), total[kept].astype(np.float32)))
    return bags


def _looked_at(labelled: DataFrame, model: ToxicityModel | None) -> tuple[list, np.ndarray]:
    """Bags and labels of passages: the most toxic of each text, and of clean texts some more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            words, starts = word_lists(pc.utf8_lower(texts))
            size = model.size if model else FIRST_PASSAGE
            spans, labels = [], []
            worst = zip(*model.worst(texts)[1:], strict=True) if model else [None] * len(texts)
            for a, b, label, span in zip(starts[:-1], starts[1:], batch.column("label").to_pylist(), worst,
                                         strict=True):
                if span:
                    spans.append(span)
                    labels.append(label)
                more = OTHER_PASSAGES if span and not label else not span
                for k in range(1, more + 1):
                    # The number of words decides the places, so that a rerun finds the same ones.
                    at = a + k * int(b - a) * 2_654_435_761 % max(int(b - a) - size + 1, 1)
                    spans.append((at, min(at + size, b)))
                    labels.append(label)
            bags = passage_bags(words, spans)
            offsets = np.cumsum([0, *(len(k) for k, _ in bags)], dtype=np.int32)
            columns = [pa.ListArray.from_arrays(offsets, np.concatenate(c)) for c in zip(*bags, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), *columns],
                                             ["label", "buckets", "shares"])

    rows = labelled.mapInArrow(run, "label int, buckets array<int>, shares array<float>").toArrow()
    bags = list(zip(*[[np.asarray(x.values) for x in rows[c]] for c in ("buckets", "shares")], strict=True))
    return bags, rows["label"].to_numpy()


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int) -> ToxicityModel:
    """Learn vectors and softmax together, by gradient steps of adapted size (Adam).

    A bag holds buckets and their shares.  Rare sequences say more, so shares are weighed by
    the square of their inverse document frequency.  With one label only, its share is the score.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))), size)
    counts = np.zeros(BUCKETS)
    for buckets, _ in bags:
        counts[buckets] += 1
    weigh = (np.log((len(bags) + 1) / (counts + 1)) ** 2).astype(np.float32)

    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    learned = [vectors, softmax, bias]
    means, squares, step = [np.zeros_like(p) for p in learned], [np.zeros_like(p) for p in learned], 0
    for _ in range(TURNS):
        order = random.permutation(len(bags))
        for at in range(0, len(bags), BATCH):
            rows = order[at:at + BATCH]
            x = np.zeros((len(rows), BUCKETS), np.float32)
            for line, row in zip(x, rows, strict=True):
                line[bags[row][0]] = bags[row][1] * weigh[bags[row][0]]
            hidden = x @ vectors
            odds = hidden @ softmax + bias
            p = np.exp(odds - odds.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), labels[rows]] -= 1
            p /= len(rows)
            step += 1
            slopes = x.T @ (p @ softmax.T), hidden.T @ p, p.sum(0)
            for value, slope, mean, square in zip(learned, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    toward = softmax[:, 1] - softmax[:, 0]
    return ToxicityModel((vectors @ toward * weigh).astype(float), float(bias[1] - bias[0]), size)


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``text`` and ``label`` (0 or 1) of all rows; take a sample of bounded size.

    Null labels are left out.  Only letter sequences of passages reach Spark's driver.
    """
    known = cut_lineage(labelled.where("label is not null").select("text", F.col("label").cast("int")))
    model = None
    for _ in range(1 + SECOND_LOOKS):
        model = fit(*_looked_at(known, model), PASSAGE)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) in place of ``text``.

    Null and empty texts get the score of a passage without words.  Repeated rows give equal
    scores, an empty table an empty result.  Every other column stays; one named ``score`` is
    replaced.
    """
    return map_texts(docs, "text", {"score": "double"}, lambda texts: [pa.array(model.score(texts))])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each stored document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out & F.col("toxic").isNotNull())
    chosen = labels.select("doc_id", F.col("toxic").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    model = train(docs.join(F.broadcast(chosen), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
