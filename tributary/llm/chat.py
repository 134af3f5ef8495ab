"""Format conversations for training, with a mask of the text to learn from.

A turn's content is a list of typed parts: text, image, audio or document. A
visitor flattens them in order; attachments become numbered placeholders, with
their references and the tokens they expand to recorded beside the text.

A turn reads ``### role: content</turn>`` and a line feed. Strings in a text
that look like such marks or like a placeholder get a backslash after their first
character, and ``read_back`` removes it, so every conversation can be recovered
exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "struct<kind: string, text: string, reference: string, units: bigint>"
#: Tokens that an attachment takes for each of its units: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
_ESCAPE = re.compile(r"(#\\*)(?=## )|(<\\*)(?=/turn>|(?:image|audio|document) \d)")
_UNESCAPE = re.compile(r"(#\\*)\\(?=## )|(<\\*)\\(?=/turn>|(?:image|audio|document) \d)")

FORMATTED = """id {id}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<turn: bigint, kind: string, reference: string, tokens: bigint>>"""


def text_parts(turns: DataFrame, text_column: str = "text") -> DataFrame:
    """Plain turns with their text as the only part of a ``parts`` column."""
    part = F.struct(F.lit("text").alias("kind"), F.col(text_column).cast("string").alias("text"),
                    F.lit(None).cast("string").alias("reference"), F.lit(None).cast("long").alias("units"))
    return turns.withColumn("parts", F.array(part).cast(f"array<{PART}>"))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", learn_from: str = "assistant") -> DataFrame:
    """One formatted text per conversation.

    Reads ``id_column``, ``turn``, ``role`` and ``parts``. Returns
    ``id_column``, ``formatted``, ``loss_spans`` (character ranges of the
    content of turns by ``learn_from``, end exclusive) and ``attachments``.
    Turns go by ``turn``, nulls first, then by role and content; repeated rows
    are repeated turns. A null role or text counts as empty, and turns without
    an id form one conversation with a null id.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), "parts")
    talks = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [formatted(turns.as_py(), learn_from) for turns in batch["turns"]]
            spans = [[{"start": a, "end": b} for a, b in row[1]] for row in made]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([row[0] for row in made], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array([row[2] for row in made], pa.list_(pa.struct(
                     [("turn", pa.int64()), ("kind", pa.string()), ("reference", pa.string()), ("tokens", pa.int64())])))],
                names=["id", "formatted", "loss_spans", "attachments"])

    id_type = talks.schema["id"].dataType.simpleString()
    return talks.mapInArrow(write, FORMATTED.format(id=id_type)).withColumnRenamed("id", id_column)


class Flattener:
    """Visits the parts of a conversation in order and writes each as text."""

    def __init__(self):
        self.attachments: list[dict] = []

    def visit(self, part: dict, turn: int) -> str:
        return getattr(self, f"visit_{part['kind']}", self.visit_unknown)(part, turn)

    def visit_text(self, part: dict, turn: int) -> str:
        return _ESCAPE.sub(r"\g<0>\\", part["text"] or "")

    def visit_image(self, part: dict, turn: int) -> str:
        return self.placeholder(part, turn)

    visit_audio = visit_document = visit_image

    def visit_unknown(self, part: dict, turn: int) -> str:
        raise ValueError(f"unknown kind of content: {part['kind']!r}")

    def placeholder(self, part: dict, turn: int) -> str:
        tokens = TOKENS_PER_UNIT[part["kind"]] * max(1, part["units"] or 1)
        self.attachments.append({"turn": turn, "kind": part["kind"], "reference": part["reference"], "tokens": tokens})
        return f"<{part['kind']} {len(self.attachments)}>"


def formatted(turns: list[dict], learn_from: str) -> tuple[str, list[tuple[int, int]], list[dict]]:
    """The text of a conversation, the ranges to learn from, and its attachments."""
    flattener, out, spans, length = Flattener(), [], [], 0
    for number, turn in enumerate(turns):
        head = f"### {quote(turn['role'], safe='')}: "
        content = "".join(flattener.visit(part, number) for part in joined_texts(turn["parts"] or []))
        if turn["role"] == learn_from:
            spans.append((length + len(head), length + len(head) + len(content)))
        out += [head, content, "</turn>\n"]
        length += len(head) + len(content) + len(out[-1])
    return "".join(out), spans, flattener.attachments


def joined_texts(parts: list[dict]) -> Iterator[dict]:
    """The parts with neighbouring texts joined, so that a mark split between two of them is seen."""
    for is_text, run in groupby(parts, lambda part: part["kind"] == "text"):
        if is_text:
            yield {"kind": "text", "text": "".join(part["text"] or "" for part in run)}
        else:
            yield from run


def read_back(text: str) -> list[tuple[str, str]]:
    """The (role, content) turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(text):
        head = text.index(": ", at)
        end = text.index("</turn>", head)
        turns.append((unquote(text[at + 4:head]), unescaped(text[head + 2:end])))
        at = end + len("</turn>\n")
    return turns


def unescaped(content: str) -> str:
    return _UNESCAPE.sub(lambda found: found[0][:-1], content)
