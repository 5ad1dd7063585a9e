"""Conversations with text and attachments as one training string each.

A turn's content is a list of typed parts. A visitor flattens them in order:
text stays, every image, audio or document part becomes a placeholder, its
reference and the number of tokens it will expand to are recorded. The string
marks turns by control strings; the same strings inside texts are escaped, so
that a reader gets back exactly what was said.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

PATCH = 28
"""Pixels along each side of an image that one token covers."""

TOKENS_A_SECOND = 25
TOKENS_A_PAGE = 512

FORMATTED = (
    "conv_id long, formatted string, loss array<struct<start:long,end:long>>,"
    "attachments array<struct<turn:int,placeholder:string,type:string,ref:string,tokens:long>>, attached_tokens long"
)


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class PartVisitor:
    """Flattens one conversation's parts; a method for each type of part."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []

    def flatten(self, turn: int, parts: list[dict]) -> str:
        """A turn's content. Texts that follow one another are joined before they are escaped."""
        out, said = [], ""
        for part in parts:
            kind = part["type"]
            if kind in (None, "text"):
                said += part["text"] or ""
                continue
            visit = getattr(self, f"visit_{kind}", None)
            if visit is None:
                raise ValueError(f"unknown type of content part: {kind}")
            placeholder = f"<|{kind}_{len(self.attachments)}|>"
            self.attachments.append({"turn": turn, "placeholder": placeholder, "type": kind, "ref": part["ref"], "tokens": visit(part)})
            out += [escape(said), placeholder]
            said = ""
        return "".join([*out, escape(said)])

    def visit_image(self, part: dict) -> int:
        return math.ceil((part["width"] or 0) / PATCH) * math.ceil((part["height"] or 0) / PATCH)

    def visit_audio(self, part: dict) -> int:
        return math.ceil((part["seconds"] or 0) * TOKENS_A_SECOND)

    def visit_document(self, part: dict) -> int:
        return (part["pages"] or 0) * TOKENS_A_PAGE


def format_turns(turns: list[dict]) -> dict:
    """The string of a conversation, the stretches to learn from, and its attachments."""
    visitor, out, loss, at = PartVisitor(), [], [], 0
    for number, turn in enumerate(turns):
        head = f"{START}{escape_role(turn['role'] or '')}\n"
        content = visitor.flatten(number, turn["parts"] if turn["parts"] is not None else [])
        if turn["role"] == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(content)})
        out += [head, content, END, "\n"]
        at += len(head) + len(content) + len(END) + 1
    tokens = sum(a["tokens"] for a in visitor.attachments)
    return {"formatted": "".join(out), "loss": loss, "attachments": visitor.attachments, "attached_tokens": tokens}


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: its string, loss mask, attachments and their tokens.

    ``rows`` has (conv_id, turn, role, parts); a part has type, text, ref,
    width, height, seconds and pages, null where they don't apply. Turns go by ``turn``, null last,
    and ties by role and content, so a repeated row is a repeated turn. The
    loss mask covers what the assistant says, as characters of the string. A
    null role counts as empty, null parts as none.
    """
    turn = F.struct(F.col("turn").isNull().alias("late"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), "parts")
    whole = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def formatted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [format_turns(list(turns)) for turns in frame["turns"]]
            yield pd.DataFrame({"conv_id": frame["conv_id"], **{k: [f[k] for f in found] for k in ("formatted", "loss", "attachments", "attached_tokens")}})

    return whole.mapInPandas(formatted, FORMATTED)


def text_parts(rows: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) with the text as their only part."""
    empty = (F.lit(None).cast(kind).alias(name) for name, kind in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")))
    part = F.array(F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), *empty))
    return rows.select("conv_id", "turn", "role", part.alias("parts"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the strings and masks of :func:`format_conversations` hold, as counts and digests.

    ``turns_sha256`` is over each turn's role and text, ``loss_sha256`` over
    all text under the mask, unescaped.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv, text, loss in zip(frame["conv_id"], frame["formatted"], frame["loss"], strict=True):
                turns = [(unescape_role(m[1]), unescape(m[2])) for m in TURN.finditer(text)]
                learnt = "".join(unescape(text[x["start"] : x["end"]]) for x in loss)
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learnt)]
                rows.append((conv, len(turns), digests[0], len(learnt), digests[1], len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
