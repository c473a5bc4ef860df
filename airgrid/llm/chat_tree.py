"""Format conversations for training, with shared first turns written once.

Conversations that begin with the same turns form a tree.  Sorted by their
turns, they come in depth-first order, so each needs only the turns that the one
before does not have.  A pack is a piece of that order: its tokens, its segments
(one turn each), and the conversations that end at each segment.  A segment has
its position in every conversation through it (positions count tokens from the
root) and the intervals of the pack's tokens that it may attend to, its ancestors.
Ancestors that follow each other in the pack share an interval, so a long
conversation needs no more of them than a short one.

What stands before, in and after the text to learn from is encoded by itself, so a
token is either learned or not.

A pack is bounded, so that it fits a training sequence; the first conversation of
a pack brings all its turns.  Shared turns are written once in each pack.

Templates mark turns with control strings.  Inside texts and roles a backslash
breaks every such string, and further backslashes keep that reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgrid.llm.byte_bpe import decode, tokenizer_for

START, END = "<|im_start|>", "<|im_end|>"
PACK_TOKENS = 1 << 15
LEARNED_ROLE = "assistant"

PACKS = """pack string, ids array<int>,
    segments array<struct<start: int, end: int, position: int, learn_start: int, learn_end: int, parent: int,
                          ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, segment: int>>"""


def escape(text: str) -> str:
    """``text`` without any ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn in the template, and where the text to learn from starts and ends in it."""
    head, body = f"{START}{_escape_role(role)}\n", escape(text)
    learned = len(body) if role == LEARNED_ROLE else 0
    return f"{head}{body}{END}\n", len(head), len(head) + learned


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    turns = [t.removeprefix(START).partition("\n") for t in formatted.split(END + "\n")[:-1]]
    return [(_unescape_role(role), unescape(text)) for role, _, text in turns]


def _open_to_next(segment: dict) -> list[dict]:
    """The intervals that a turn right after ``segment`` may attend to: its ancestors and itself."""
    *before, last = [*segment["ancestors"], {"start": segment["start"], "end": segment["end"]}]
    if before and before[-1]["end"] == last["start"]:
        last = {"start": before.pop()["start"], "end": last["end"]}
    return [*before, last]


def _packs(rows: Iterator[tuple[int, list[dict]]], most: int, encode: Callable[[str], list[int]]) -> Iterator[dict]:
    """Packs of conversations that come in the order of their turns."""
    pack, size, path = None, 0, []  # path: turn and segment number, from the root
    for conv_id, turns in rows:
        turns = [(t["role"], t["text"]) for t in turns]
        if pack is None or size > most:
            if pack:
                yield pack
            pack, size, path = {"ids": [], "segments": [], "conversations": []}, 0, []
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
            shared += 1
        del path[shared:]
        for turn in turns[shared:]:
            text, learn_start, learn_end = format_turn(*turn)
            above = pack["segments"][path[-1][1]] if path else None
            ancestors = _open_to_next(above) if above else []
            parent = path[-1][1] if path else -1
            path.append((turn, len(pack["segments"])))
            ends = [len(pack["ids"])]
            for part in (text[:learn_start], text[learn_start:learn_end], text[learn_end:]):
                pack["ids"] += encode(part)
                ends.append(len(pack["ids"]))
            pack["segments"].append({
                "start": ends[0], "end": ends[3],
                "position": above["position"] + above["end"] - above["start"] if above else 0,
                "learn_start": ends[1], "learn_end": ends[2], "parent": parent, "ancestors": ancestors})
            size += ends[3] - ends[0] + 4 * len(ancestors)
        pack["conversations"].append({"conv_id": conv_id, "segment": path[-1][1]})
        size += 4
    if pack:
        yield pack


def pack_conversations(conversations: DataFrame, pack_tokens: int = PACK_TOKENS,
                       folder: str | None = None) -> DataFrame:
    """Packs of all conversations: tokens, segments and the segment at which each one ends.

    ``conversations`` has a row per turn.  Turns are ordered by ``turn``, null first, and equal
    ones by role and text; repeated rows are turns of their own.  Null roles and texts are
    empty.  Rows without ``conv_id`` form one conversation.  A conversation longer than
    ``pack_tokens`` is not cut.  An empty table gives no packs; other columns are ignored.
    ``folder`` holds the tokenizer's rank file; by default the environment names it.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    keys = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    n = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = whole.withColumn("path", keys).repartitionByRange(n, "path", "conv_id").sortWithinPartitions(
        "path", "conv_id").select("conv_id", "turns")

    tokenizer = tokenizer_for(conversations.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["conv_id"], r["turns"]) for b in batches for r in b.to_pylist())
        for pack in _packs(rows, pack_tokens, tokenizer().encode):
            name = hashlib.sha256(f"{pack['conversations'][0]['conv_id']}\n{pack['ids']}".encode()).hexdigest()
            yield pa.RecordBatch.from_pylist([pack | {"pack": name[:16]}], schema=schema)

    schema = to_arrow_schema(StructType.fromDDL(PACKS))
    return ordered.mapInArrow(run, PACKS)


def _walk(pack: dict, tokens: dict[int, bytes]) -> Iterator[tuple[int, str, str]]:
    """(conv_id, formatted text, text to learn from without escapes) of each conversation."""
    text = lambda start, end: "".join(decode(tokens, pack["ids"][start:end]))
    segments = pack["segments"]
    texts = [(text(s["start"], s["end"]), unescape(text(s["learn_start"], s["learn_end"]))) for s in segments]
    for ends in pack["conversations"]:
        path, at = [], ends["segment"]
        while at >= 0:
            path.append(texts[at])
            at = segments[at]["parent"]
        formatted, learned = zip(*reversed(path), strict=True)
        yield ends["conv_id"], "".join(formatted), "".join(learned)


def digest_packs(packs: DataFrame, folder: str | None = None) -> DataFrame:
    """What the packs say of each conversation, read back from them.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of each turn),
    ``loss_chars`` and ``loss_sha256`` (of all text to learn from) and ``formatted_chars``.
    """
    types = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
             "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    tokenizer = tokenizer_for(packs.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer().transducer.tokens
        for batch in batches:
            for k in range(batch.num_rows):
                rows = []
                for conv_id, text, learned in _walk(batch.slice(k, 1).to_pylist()[0], tokens):
                    turns = read_turns(text)
                    rows.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                                 len(learned), digest(learned), len(text)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)],
                    list(types))

    return packs.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and read each one back from the packs."""
    return digest_packs(pack_conversations(conversations))
