"""Byte-level BPE by a transducer that is made deterministic as texts need it.

A sequence of tokens is the encoding of its bytes exactly if every two
neighbours are the encoding of theirs.  So a small non-deterministic transducer
encodes: it walks a trie of the tokens' bytes, and at the end of a token it may
emit it and start anew if the token fits the one before.  At each byte exactly one
token can end that way, the last one of the encoding up to there.  The deterministic
form keeps all walks that are still possible and writes down that token.  Once no
longer token is open, the written tokens give all that are certain, last one first.
States and transitions are made when a text first needs them and then kept, so a
byte costs one table look-up.

Decoding feeds the tokens' bytes to an incremental UTF-8 decoder, so characters
that are split between tokens come out whole.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import map_texts, pieces, read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Most states, and about half the pieces of text, that a process remembers; older ones are dropped
#: and made again if needed.  Where tokens are returned, they need the memory, so less is remembered.
REMEMBERED = 300_000
REMEMBERED_WITH_TOKENS = 100_000
NEVER = 1 << 60
#: Bytes after which the transducer looks whether it can emit what it holds.
LOOK_AHEAD = 4096
#: Longer parts of the split are not remembered; they hardly come again.
LONGEST_KEPT = 64


@lru_cache(maxsize=1)
def split_pattern() -> re.Pattern:
    """How the rank files' vocabularies split a text before encoding.

    Letters, numbers and white space are those of the library that the vocabularies were made
    for, whose version of Unicode differs from Python's.
    """
    single = {bytes([b]): b for b in range(256)}
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))

    def members(pattern: str) -> str:
        # Characters that the pattern does not match are left out of the encoding.
        kept = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        codes = np.frombuffer(bytes(kept.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)
        starts = np.flatnonzero(np.diff(codes.astype(np.int64), prepend=-2) != 1)
        ends = np.append(starts[1:], len(codes)) - 1
        return "".join(f"\\U{codes[i]:08x}-\\U{codes[j]:08x}" for i, j in zip(starts, ends, strict=True))

    letter, number, space = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class Transducer:
    """Encodes byte strings by the merge ranks of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int], most: int = REMEMBERED):
        self.ranks, self.most = ranks, most
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.next_node: dict[int, int] = {}  # node * 256 + byte
        self.token_at: dict[int, int] = {}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        nodes = 1
        for token, rank in ranks.items():
            if self.merged(token) != (rank,):
                continue  # no text yields it
            node = 0
            for byte in token:
                node, edge = self.next_node.get(node << 8 | byte, 0), node << 8 | byte
                if not node:
                    node = self.next_node[edge] = nodes
                    nodes += 1
            self.token_at[node] = rank
        self.inner = {edge >> 8 for edge in self.next_node}  # nodes that a longer token goes through
        self.edges: dict[int, tuple] = {}
        self.clear()

    def clear(self) -> None:
        """Forget the deterministic states; they are made again as needed."""
        self.fits: dict[int, bool] = {}
        start = ((-1, 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _next_merge(self, parts: list[bytes]) -> tuple[int, int]:
        """Rank and place of the next merge: lowest rank, leftmost first."""
        return min((self.ranks.get(a + b, NEVER), i)
                   for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))

    def merged(self, text: bytes) -> tuple[int, ...]:
        """The definition, for short strings: merge the pair of lowest rank, leftmost first."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = self._next_merge(parts)
            if rank == NEVER:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return tuple(self.ranks[p] for p in parts)

    def _edges(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The first and the last part of ``token`` while it is merged from its bytes.

        Each with the highest rank among the merges up to the one that changes that part.
        """
        text = self.tokens[token]
        parts = [text[i:i + 1] for i in range(len(text))]
        first, last, high = [(parts[0], NEVER)], [(parts[-1], NEVER)], [0, 0]
        while len(parts) > 1:
            rank, i = self._next_merge(parts)
            ends = i == 0, i == len(parts) - 2
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            for side, edge in enumerate((first, last)):
                high[side] = max(high[side], rank)
                if ends[side]:
                    edge[-1] = edge[-1][0], high[side]
                    edge.append((parts[-side], NEVER))
                    high[side] = 0
        return first, last

    def _fit(self, before: int, token: int) -> bool:
        """Whether no merge crosses from ``before`` to ``token`` when their bytes are encoded.

        Both sides merge as they do alone until a merge across has the lowest rank.
        """
        if before < 0:
            return True
        pair = before << 20 | token
        if pair not in self.fits:
            for t in (before, token):
                if t not in self.edges:
                    self.edges[t] = self._edges(t)
            left, right, i, j = self.edges[before][1], self.edges[token][0], 0, 0
            while True:
                (a, until_a), (b, until_b) = left[i], right[j]
                across = self.ranks.get(a + b, NEVER)
                if across < until_a and across <= until_b:
                    self.fits[pair] = False
                    break
                if until_a == until_b == NEVER:
                    self.fits[pair] = True
                    break
                if until_a <= until_b:
                    i += 1
                else:
                    j += 1
        return self.fits[pair]

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte`` and the token that ends there."""
        walks, ended = [], None
        next_node, token_at, fits = self.next_node, self.token_at, self.fits
        for before, node in self.states[state]:
            node = next_node.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                walks.append((before, node))
            if ended is None and (token := token_at.get(node)) is not None:
                fit = fits.get(before << 20 | token)
                if self._fit(before, token) if fit is None else fit:
                    ended = token
        after = (*walks, (ended, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.moves[state << 8 | byte] = found = number, ended
        return found

    def _emit(self, ends: list[int]) -> list[int]:
        """The tokens up to the last byte, of which ``ends`` has the one that ends at each byte."""
        out, at = [], len(ends)
        while at:
            out.append(ends[at - 1])
            at -= self.sizes[ends[at - 1]]
        return out[::-1]

    def encode(self, text: bytes) -> list[int]:
        if len(self.states) > self.most:
            self.clear()
        moves, state, ends, out = self.moves, 0, [], []
        for start in range(0, len(text), LOOK_AHEAD):
            if len(self.states[state]) == 1:  # no longer token is open
                out += self._emit(ends)
                ends = []
            for byte in text[start:start + LOOK_AHEAD]:
                found = moves.get(state << 8 | byte)
                if found is None:
                    found = self._move(state, byte)
                state, token = found
                ends.append(token)
        return out + self._emit(ends)


class Tokenizer:
    """Splits texts and encodes each part; what was met before is looked up."""

    def __init__(self, ranks: dict[bytes, int], most: int = REMEMBERED):
        self.transducer, self.most = Transducer(ranks, most), most
        self.split = split_pattern().findall
        self.known: dict[str, tuple[int, ...] | None] = {}
        self.older: dict[str, tuple[int, ...] | None] = {}
        self.parts: dict[str, list[int]] = {}

    def forget(self) -> None:
        """Drop all that was learned from texts."""
        self.known, self.older, self.parts = {}, {}, {}
        self.transducer.edges.clear()
        self.transducer.clear()

    def _encode(self, text: str) -> tuple[int, ...]:
        out, parts = [], self.parts
        for part in self.split(text):
            found = parts.get(part)
            if found is None:
                found = self.transducer.encode(part.encode())
                if len(part) <= LONGEST_KEPT:
                    parts[part] = found
            out += found
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """The tokens of ``text``.

        A single space between other characters always starts a part of the split, so what
        stands between spaces is encoded once and then looked up.
        """
        if len(self.known) > self.most:
            self.known, self.older, self.parts = {}, self.known, {}
        first, *rest = text.split(" ")
        known, older = self.known, self.older
        for piece in {piece for piece in rest if piece not in known}:
            if piece in older:
                known[piece] = older[piece]
                continue
            alone = piece and not piece[0].isspace() and not piece[-1].isspace()
            known[piece] = self._encode(" " + piece) if alone else None
        found = list(map(known.__getitem__, rest))
        if None in found or first[-1:].isspace():
            return list(self._encode(text))
        return list(chain(self._encode(first), *found))


def decode(tokens: dict[int, bytes], ids: Iterable[int], size: int = 4096) -> Iterator[str]:
    """The text of ``ids`` in pieces; bytes that are no UTF-8 become U+FFFD."""
    decoder, ids = codecs.getincrementaldecoder("utf-8")("replace"), iter(ids)
    while part := list(islice(ids, size)):
        yield decoder.decode(b"".join(map(tokens.__getitem__, part)))
    yield decoder.decode(b"", final=True)


@lru_cache(maxsize=1)
def _tokenizer(lines: tuple[bytes, ...], most: int = REMEMBERED) -> Tokenizer:
    return Tokenizer(read_ranks(lines), most)


def _shared(spark: SparkSession, folder: str | None) -> object:
    """The lines of the rank file, read once here and sent to every executor."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return spark.sparkContext.broadcast(tuple(file.read().splitlines()))


def tokenizer_for(spark: SparkSession, folder: str | None = None) -> Callable[[], Tokenizer]:
    """A function that gives each executor process its tokenizer, for use inside tasks."""
    lines = _shared(spark, folder)
    return lambda: _tokenizer(lines.value)


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the tokens of each whole text, in place of ``text``.

    ``folder`` holds the rank file; by default the environment names it.  Null and empty texts
    have no ids.  Repeated rows give equal results, an empty table an empty one.  Every other
    column stays as it is; a column named ``ids`` is replaced.
    """
    lines = _shared(docs.sparkSession, folder)

    def encoded(texts: pa.Array) -> list[pa.Array]:
        tokenizer = _tokenizer(lines.value, REMEMBERED_WITH_TOKENS)
        rows = [np.array(tokenizer.encode(text), np.int32) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return [pa.ListArray.from_arrays(offsets, np.concatenate(rows))]

    def finish() -> None:
        # Spark keeps the process for tasks of later stages, which need the memory.
        if _tokenizer.cache_info().currsize:
            _tokenizer(lines.value, REMEMBERED_WITH_TOKENS).forget()

    return map_texts(docs, "text", {"ids": "array<int>"}, encoded, finish)


def decode_documents(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """``encoded`` with ``text`` in place of ``ids``; null ids give an empty text."""
    lines = _shared(encoded.sparkSession, folder)
    kept = [c for c in encoded.columns if c not in ("ids", "text")]
    types = {c: encoded.schema[c].dataType.simpleString() for c in kept} | {"text": "string"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(lines.value).items()}
        for batch in batches:
            texts = ["".join(decode(tokens, ids.as_py() or [])) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(texts, pa.string())], list(types))

    return encoded.mapInArrow(run, ", ".join(f"`{c}` {kind}" for c, kind in types.items()))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the tokens and of the decoded text, for each stored document."""
    return digest_tokens(read_table(spark, root, "documents").select("doc_id", "text"))


def digest_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens, ids_sha256, decoded_sha256`` in place of ``text``.

    Each text is encoded and its tokens are decoded again in one go, so that the tokens, which
    take more room than the texts, need not be moved.
    """
    lines = _shared(docs.sparkSession, folder)

    def digests(texts: pa.Array) -> list[pa.Array]:
        tokenizer = _tokenizer(lines.value)
        tokens, rows = tokenizer.transducer.tokens, []
        for text in texts.to_pylist():
            ids, back = tokenizer.encode(text), hashlib.sha256()
            for part in decode(tokens, ids):
                back.update(part.encode())
            rows.append((len(ids), hashlib.sha256(str(ids)[1:-1].replace(" ", "").encode()).hexdigest(),
                         back.hexdigest()))
        kinds = pa.int64(), pa.string(), pa.string()
        return [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]

    return map_texts(docs, "text", {"n_tokens": "long", "ids_sha256": "string",
                                    "decoded_sha256": "string"}, digests)
