"""Find secrets in texts: known formats, and strings that look random.

Known formats are patterns.  Any other run of letters, digits and ``+/_=-`` is
read in the smallest encoding that holds its characters (hexadecimal, base 32,
base 36 or base 64) and put to a battery of tests.  A random string must look
random: its characters even over the alphabet (chi-squared), with neither too
few nor too many runs of low and high digits, and without serial correlation.
It must also be much likelier as a random string than as writing.  Writing keeps
to one kind of character for longer (small and capital letters, digits, marks) and
prefers some letters; how much was measured on long words, names and paths.
Writing reaches a likelihood ratio of x with a probability of at most 1 / x, and
the Benjamini-Hochberg procedure over all strings of a text bounds the share of
false finds.  Nearly all random strings of 20 characters reach it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import map_texts, read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGITS, BIG, SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets from small to large.
ENCODINGS = (DIGITS + "abcdef", DIGITS + "ABCDEF", BIG + "234567", DIGITS + SMALL,
             BIG + SMALL + DIGITS + "+/", BIG + SMALL + DIGITS + "-_")
#: Measured on 107,000 different strings of 20 and more characters in source code and its
#: documentation: how often a small letter, capital, digit or mark (rows) is followed by each ...
FOLLOWED_BY = ((0.833, 0.060, 0.010, 0.097), (0.131, 0.714, 0.015, 0.140),
               (0.093, 0.070, 0.623, 0.214), (0.471, 0.436, 0.028, 0.065))
#: ... and the percentage of each letter from a to z.
LETTERS = (6.9, 1.7, 5.5, 4.1, 11.5, 2.3, 2.3, 1.6, 6.5, 0.3, 1.2, 5.2, 3.6,
           6.3, 6.3, 4.0, 0.3, 6.9, 7.3, 8.3, 2.8, 1.5, 0.7, 1.3, 1.4, 0.3)
RANDOM_Z = 3.3  # a random string fails one of the tests less than once in 1,000
FALSE_SHARE = 1e-4

_VALUES = np.full((len(ENCODINGS), 256), -1, np.int64)
for _k, _alphabet in enumerate(ENCODINGS):
    _VALUES[_k, list(_alphabet.encode())] = np.arange(len(_alphabet))
_SORT = np.full(256, 3)
_WRITTEN = np.full(256, log(1 / 4))
for _k, _alphabet in enumerate((SMALL, BIG, DIGITS)):
    _SORT[list(_alphabet.encode())] = _k
    _WRITTEN[list(_alphabet.encode())] = np.log(np.array(LETTERS) / 100) if _k < 2 else log(1 / 10)
_FOLLOWS = np.log(FOLLOWED_BY)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known formats, leftmost and non-overlapping for each kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def writing_probability(string: str) -> float:
    """A bound on how likely writing looks as random as ``string``; 1 if it isn't random at all."""
    raw = np.frombuffer(string.rstrip("=").encode(), np.uint8)
    n = len(raw)
    for values, alphabet in zip(_VALUES[:, raw], ENCODINGS, strict=True):
        if values.min(initial=0) >= 0:
            break
    else:
        return 1.0
    if n < 2 or not np.any((raw < 48) | (raw > 57)):
        return 1.0  # digits alone are numbers
    size = len(alphabet)
    counts = np.bincount(values, minlength=size)
    uneven = (counts.astype(float) ** 2).sum() * size / n - n
    if uneven > size - 1 + RANDOM_Z * (2 * (size - 1)) ** 0.5 + RANDOM_Z**2 / 2:
        return 1.0
    high = values >= size // 2
    n_high = int(high.sum())
    mean = 2 * n_high * (n - n_high) / n + 1
    spread = (max((mean - 1) * (mean - 2), 0) / (n - 1)) ** 0.5
    if not spread or abs(1 + np.count_nonzero(high[1:] != high[:-1]) - mean) > RANDOM_Z * spread:
        return 1.0
    centred = values - values.mean()
    if abs((centred[1:] * centred[:-1]).sum()) * n**0.5 > RANDOM_Z * (centred**2).sum():
        return 1.0
    sort = _SORT[raw]
    written = log(1 / 4) + _FOLLOWS[sort[:-1], sort[1:]].sum() + _WRITTEN[raw].sum()
    return exp(min(written + n * log(size), 0))


def random_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of random strings outside the spans ``taken``, by Benjamini-Hochberg over the text.

    ``taken`` comes in order of its starts.
    """
    starts, reach = [a for a, _, _ in taken], [0, *accumulate((b for _, _, b in taken), max)]
    free = [m for m in CANDIDATE.finditer(text) if reach[bisect_left(starts, m.end())] <= m.start()]
    judged = sorted((writing_probability(m[0]), m.start(), m.end()) for m in free)
    passed = max((k for k, (p, _, _) in enumerate(judged, 1) if p <= FALSE_SHARE * k / len(judged)),
                 default=0)
    return [(a, 3, b) for _, a, b in judged[:passed]]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets`` in place of ``text``: an array of (kind, start, end), by start.

    Positions are code points, ends exclusive.  Null and empty texts have none.  Kinds may
    overlap, except that random strings lie outside the others.  Repeated rows give equal
    results, and an empty table an empty one.  Every other column stays as it is; a column
    named ``secrets`` is replaced.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def spans(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for text in texts.to_pylist():
            known = known_spans(text)
            rows.append([{"kind": KINDS[k], "start": a, "end": b}
                         for a, k, b in sorted(known + random_spans(text, known))])
        return [pa.array(rows, pa.list_(kind))]

    return map_texts(docs, "text", {"secrets": "array<struct<kind:string,start:int,end:int>>"}, spans)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[REDACTED]``; ``n_chars`` follows.

    Texts without secrets, null ones included, stay as they are, and so do all other columns.
    Repeated rows give equal results, and an empty table stays empty.
    """

    def clean(texts: pa.Array) -> list[pa.Array]:
        out = []
        for text in texts.to_pylist():
            known = known_spans(text)
            parts, at = [], 0
            for start, _, end in sorted(known + random_spans(text, known)):
                if start >= at:
                    parts += [text[at:start], "[REDACTED]"]
                at = max(at, end)
            out.append("".join(parts) + text[at:])
        return [pa.array(out, pa.string())]

    # The text itself need not come back twice.
    cleaned = map_texts(docs.select(F.struct(*[c for c in docs.columns if c != "text"],
                                             F.isnull("text").alias("text")).alias("row"), "text"),
                        "text", {"clean": "string"}, clean)
    text = F.when(~F.col("row.text"), F.col("clean"))
    out = cleaned.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and spans of the secrets in each stored document."""
    found = scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
