"""Chat formatting of conversations as prefix trees.

Conversations that start with the same turns share them: a training sequence
holds each shared turn once, depth first, and every turn lists the intervals of
the sequence that its tokens may attend to (its ancestors) and the position id
of its first token, which counts along its own conversation only. Training on a
sequence then equals training on the conversations one by one.

Positions count code points of the formatted text. Template:

    <|im_start|>role
    text<|im_end|>

Within roles and texts every ``<|`` is written ``<||`` and a line break in a
role ``<|n|>``, so no text can close a turn or open one, and both read back
exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts are learned.
LEARNED = "assistant"
#: Length from which a sequence takes no further conversation.
SEQUENCE = 1 << 20

NODES = pa.schema([
    ("sequence", pa.int64()), ("place", pa.int64()), ("ends", pa.bool_()), ("conv_id", pa.int64()), ("text", pa.string()),
    ("start", pa.int64()), ("position", pa.int64()),
    ("attends", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("learn_start", pa.int64()), ("learn_end", pa.int64())])
NODES_SQL = ("sequence bigint, place bigint, ends boolean, conv_id bigint, text string, start bigint, position bigint, "
             "attends array<struct<start: bigint, end: bigint>>, learn_start bigint, learn_end bigint")


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text starts and ends in it."""
    opening = START + escape(role).replace("\n", "<|n|>") + "\n"
    return opening + (body := escape(text)) + END + "\n", len(opening), len(opening) + len(body)


def parse_turn(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = turn.removeprefix(START).partition("\n")
    return unescape(role.replace("<|n|>", "\n")), unescape(text.removesuffix(END + "\n"))


def intervals(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ascending spans with adjoining ones joined."""
    joined: list[tuple[int, int]] = []
    for start, end in spans:
        if joined and joined[-1][1] == start:
            joined[-1] = joined[-1][0], end
        else:
            joined.append((start, end))
    return joined


def lay_out(conversations: Iterable[tuple[int | None, list[tuple[str, str]]]], sequence: int, limit: int) -> Iterator[tuple]:
    """Rows of ``NODES`` for conversations whose equal beginnings adjoin.

    The open path holds the turns of the last conversation; the next one keeps
    the part it shares and adds the rest. A full sequence is closed, and the
    next one starts with a whole conversation.
    """
    path: list[tuple[tuple[str, str], int, int]] = []  # turn, start, end
    place = end = 0
    for conv_id, turns in conversations:
        if end >= limit:
            sequence, path, place, end = sequence + 1, [], 0, 0
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
            shared += 1
        del path[shared:]
        position = sum(stop - start for _, start, stop in path)
        attends = intervals(span[1:] for span in path)
        for turn in turns[shared:]:
            text, opened, closed = format_turn(*turn)
            learned = (end + opened, end + closed) if turn[0] == LEARNED else (None, None)
            yield sequence, place, False, None, text, end, position, list(attends), *learned
            attends = intervals([*attends, (end, end + len(text))])
            path.append((turn, end, end + len(text)))
            place, end, position = place + 1, end + len(text), position + len(text)
        yield sequence, place, True, conv_id, None, end, position, attends, None, None
        place += 1


def format_chats(turns: DataFrame, limit: int = SEQUENCE) -> DataFrame:
    """Turns (conv_id, turn, role, text) as training sequences.

    One row per distinct turn of a sequence's prefix tree: ``sequence``,
    ``place`` (its order there), formatted ``text``, ``start`` in the sequence,
    ``position`` id, intervals it ``attends`` to besides itself, and the part to
    learn, if any. Rows with ``ends`` mark where a conversation ends; they carry
    its conv_id, its length as ``position`` and all intervals it consists of.

    Turns are ordered by turn, role and text, NULL first, and repeated rows are
    repeated turns. A NULL role or text is empty, and rows with a NULL conv_id
    form one conversation. A conversation is one training example and must fit
    into a row. Other columns are ignored; an empty table gives no rows.

    Conversations are dealt out by ranges of their turns' hashes, then conv_id,
    so that one very common beginning, or one conversation repeated very often,
    is split over tasks; each task repeats the shared turns once.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    keyed = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for batch in batches:
                for conv_id, said in zip(batch.column(0), batch.column(1)):
                    yield conv_id.as_py(), [(t["role"], t["text"]) for t in said.as_py()]

        rows: list[tuple] = []
        held = 0
        for row in lay_out(conversations(), TaskContext.get().partitionId() << 32, limit):
            rows.append(row)
            held += len(row[4] or "")
            if len(rows) >= 5000 or held > 1 << 24:
                yield _batch(rows)
                rows, held = [], 0
        yield _batch(rows)

    return (keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .select("conv_id", "turns").mapInArrow(build, NODES_SQL))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(NODES)
    attends = [[{"start": a, "end": b} for a, b in spans] for spans in columns[7]]
    return pa.RecordBatch.from_arrays(
        [pa.array(attends if f.name == "attends" else c, f.type) for f, c in zip(NODES, columns)], schema=NODES)


def read_chats(formatted: DataFrame) -> DataFrame:
    """Conversations read back from training sequences.

    Returns conv_id, ``turns`` (role, text), ``learned`` (the texts under the
    loss mask, one after the other) and ``formatted_chars``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, path = None, []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["sequence"] != sequence:
                    sequence, path = row["sequence"], []
                last = row["attends"][-1]["end"] if row["attends"] else -1
                while path and path[-1][0] != last:
                    path.pop()
                if row["ends"]:
                    turns = [{"role": role, "text": text} for _, role, text, _ in path]
                    out.append((row["conv_id"], turns, "".join(learned for *_, learned in path), row["position"]))
                else:
                    learned = "" if row["learn_start"] is None else unescape(
                        row["text"][row["learn_start"] - row["start"]:row["learn_end"] - row["start"]])
                    path.append((row["start"] + len(row["text"]), *parse_turn(row["text"]), learned))
            columns = list(zip(*out)) if out else [[]] * 4
            kinds = [pa.int64(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["conv_id", "turns", "learned", "formatted_chars"])

    return (formatted.repartition("sequence").sortWithinPartitions("sequence", "place")
            .mapInArrow(read, "conv_id bigint, turns array<struct<role: string, text: string>>, learned string, "
                              "formatted_chars bigint"))


def round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, store the sequences, and read the conversations back."""
    return read_chats(stored(format_chats(turns), "chats"))
