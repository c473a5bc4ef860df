"""Score texts for quality with a generalised additive model.

Each feature of a text has a look-up table over bins, and some pairs of features
have one over both their bins.  Training visits features in turn and adds a small
tree, shallow enough for a few steps, to the table of each; then it does the same
for the pairs that explain most of what is left.  A score adds the tables' values
at a text's bins, so each of them can be read and checked.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import byte_sums, map_texts, read_table, word_lists

#: Training reads at most so many labelled texts, random by hash.
MOST_LABELLED = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 5
ROUNDS, RATE, SMOOTH = 150, 0.15, 5.0


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, np.int8)
    table[list(chars.encode())] = 1
    return table


_CONTINUED = np.zeros(256, np.int8)
_CONTINUED[0x80:0xC0] = 1
CLASSES = {
    "upper": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digits": _bytes("0123456789"),
    "marks": _bytes("#*$%&|<>{}[]\\~^=+_@"), "calls": _bytes("!?"), "stops": _bytes(".,;:"),
    "breaks": _bytes("\n"), "accents": _CONTINUED,
}
FEATURES = ("log_words", "word_bytes", *CLASSES, "distinct", "doubled", "short", "top_word")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares of its bytes or words, and 0 without words."""
    words, starts = word_lists(texts)
    codes, n = words.indices.to_numpy().astype(np.int64), np.diff(starts)
    owner = np.repeat(np.arange(len(texts)), n)
    some = np.maximum(n, 1)
    size = np.maximum(byte_sums(texts, np.ones(256, np.int8)), 1)
    lengths = np.array([len(w) for w in words.dictionary.cast(pa.binary()).to_pylist()], np.int64)[codes]
    per_text = lambda values: np.bincount(owner, values, len(texts)) / some

    order = np.sort(owner * (codes.max(initial=0) + 1) + codes)
    first = np.flatnonzero(np.diff(order, prepend=-1))
    of = order[first] // (codes.max(initial=0) + 1)
    top = np.zeros(len(texts))
    np.maximum.at(top, of, np.diff(np.append(first, len(order))))
    doubled = np.append((codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1]), False)[:len(codes)]
    return np.column_stack([
        np.log1p(n), per_text(lengths), *[byte_sums(texts, table) / size for table in CLASSES.values()],
        np.bincount(of, minlength=len(texts)) / some, per_text(doubled), per_text(lengths <= 3), top / some])


@dataclass
class AdditiveModel:
    """Edges and table of each feature, and a table for each chosen pair of coarse bins."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for column, edges, table in zip(x.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, column)]
        if self.pairs:
            bins = [np.searchsorted(e, column) for column, e in zip(x.T, self.coarse, strict=True)]
            for (i, j), table in self.pairs.items():
                total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g**2 / (h + SMOOTH)


def _steps(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over ordered bins: cut where the gain is highest, then each side once more."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(g) > 1:
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_steps(g[:cut], h[:cut], depth - 1), _steps(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + SMOOTH))


def _blocks(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over two features, one cut on each: the best four blocks, and their gain."""
    upto = lambda m: np.pad(m.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    sums = []
    for m in (upto(g), upto(h)):
        a = m[1:-1, 1:-1]
        b, c = m[1:-1, -1:] - a, m[-1:, 1:-1] - a
        sums.append(np.stack([a, b, c, m[-1, -1] - a - b - c]))
    gains = _gain(*sums).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = (sums[0] / (sums[1] + SMOOTH))[:, i, j]
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return out, float(gains[i, j])


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the model on features and labels (0 or 1); with one label only, its share is the score."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    cuts = lambda k: [np.unique(np.quantile(c, np.linspace(0, 1, k + 1)[1:-1])) if len(y) else np.zeros(0)
                      for c in x.T]
    edges, coarse = cuts(BINS), cuts(PAIR_BINS)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges],
                          coarse, {})
    if len(np.unique(y)) < 2:
        return model
    bins = [np.searchsorted(e, c) for c, e in zip(x.T, edges, strict=True)]
    total = np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            step = RATE * _steps(np.bincount(bins[k], g, len(table)), np.bincount(bins[k], h, len(table)))
            table += step
            total += step[bins[k]]

    small = [np.searchsorted(e, c) for c, e in zip(x.T, coarse, strict=True)]

    def grid(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        at = small[i] * shape[1] + small[j]
        return _blocks(*[np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in slopes()])

    able = [k for k, e in enumerate(coarse) if len(e)]
    ranked = sorted(combinations(able, 2), key=lambda ij: -grid(*ij)[1])
    model.pairs = {(i, j): np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in ranked[:PAIRS]}
    for _ in range(ROUNDS // 3):
        for (i, j), table in model.pairs.items():
            step = RATE * grid(i, j)[0]
            table += step
            total += step[small[i], small[j]]
    return model


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with ``features`` in place of ``text``; null texts count as empty."""
    def made(texts: pa.Array) -> list[pa.Array]:
        x = text_features(texts)
        return [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())]

    return map_texts(docs, "text", {"features": "array<double>"}, made)


def train(labelled: DataFrame, most: int = MOST_LABELLED) -> AdditiveModel:
    """Fit on ``text`` and ``label`` (0 or 1) of at most ``most`` rows, random by hash.

    Null labels are left out.  Only features reach Spark's driver, and no task gathers the texts.
    """
    known = with_features(labelled.where("label is not null").select("label", "text"))
    rows = known.orderBy(F.xxhash64("features"), "features", "label").limit(most).collect()
    x = np.array([r["features"] for r in rows]).reshape(len(rows), len(FEATURES))
    return fit(x, np.array([r["label"] for r in rows], float))


def score_texts(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) in place of ``text``.

    Null and empty texts are scored by their features, which are 0.  Repeated rows give equal
    scores, an empty table an empty result.  Every other column stays; one named ``score`` is
    replaced.
    """
    return map_texts(docs, "text", {"score": "double"},
                     lambda texts: [pa.array(model.score(text_features(texts)))])


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each stored document, learned from two thirds of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out & F.col("quality").isNotNull())
    chosen = labels.select("doc_id", F.col("quality").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    model = train(docs.join(F.broadcast(chosen), "doc_id"))
    scored = score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
