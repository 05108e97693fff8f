"""Conversations as training text, with a loss mask and attachment records.

A turn's content is a list of typed parts. A visitor turns text parts into
escaped text and image, audio and document parts into placeholders, in
order, and records what each placeholder stands for. Control strings begin
with ``<|``; inside texts that opening is written ``<||``, so no text can
forge a turn and the original is read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>\n"
PART = "struct<kind:string,text:string,ref:string,tokens:bigint>"
FORMATTED = ("conv_id bigint, turn bigint, formatted string, loss_start bigint, loss_length bigint, "
             "attachments array<struct<kind:string,ref:string,start:bigint,tokens:bigint>>")
_LAYOUT = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


class PartVisitor:
    """Flattens the parts of one turn; one method for each kind of part."""

    def __init__(self, start: int):
        self.pieces: list[str] = []
        self.attachments: list[dict] = []
        self.length = start
        self._last = ""  # last character of the text so far

    def visit(self, part) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_attachment)(part)

    def visit_text(self, part) -> None:
        """Texts in a row are escaped as one, so that no control string can arise where they meet."""
        text = part["text"] or ""
        if text[:1] == "|" and self._last == "<":
            self._add("|")
        self._last = text[-1:] or self._last
        self._add(escape(text))

    def visit_attachment(self, part) -> None:
        """Images, audio and documents; ``tokens`` is what the placeholder expands to."""
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "start": self.length,
                                 "tokens": int(part["tokens"] or 0)})
        self._last = ""
        self._add(f"<|{part['kind']}|>")

    visit_image = visit_audio = visit_document = visit_attachment

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)


def format_turn(role: str | None, parts) -> tuple[str, int, int, list[dict]]:
    """The turn's text, the start and length of what the loss covers, and its attachments."""
    head = TURN + escape(role or "") + BODY
    visitor = PartVisitor(len(head))
    for part in parts if parts is not None else ():
        visitor.visit(part)
    body = "".join(visitor.pieces)
    return head + body + END, len(head), len(body) if role == "assistant" else 0, visitor.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, as they were before; placeholders stay in the text."""
    role, body = _LAYOUT.fullmatch(formatted).groups()
    return unescape(role), unescape(body)


def text_part(text: Column) -> Column:
    """The parts of a turn that is plain text; null is an empty text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).cast("bigint").alias("tokens")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formats turns (conv_id, turn, role, parts), one output row for each.

    A conversation's text is its rows' ``formatted`` in the order of ``turn``
    (nulls first, then by text), so it may be of any length. ``loss_start``
    and ``loss_length`` are character positions in the row. A null role is
    an empty one; null or missing parts are an empty text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = [format_turn(role, parts) for role, parts in zip(rows["role"], rows["parts"])]
            out = rows[["conv_id", "turn"]].copy()
            for k, name in enumerate(("formatted", "loss_start", "loss_length", "attachments")):
                out[name] = [m[k] for m in made]
            yield out

    return turns.select("conv_id", "turn", "role", F.col("parts").cast(f"array<{PART}>")).mapInPandas(run, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads every conversation back from its formatted turns and fingerprints what it finds.

    ``turns_sha256`` covers role and text of each turn; ``loss_chars`` and
    ``loss_sha256`` cover the text under the loss mask. Rows stream through
    in order, so a conversation need not fit in memory.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None
        for rows in batches:
            done = []
            for key, text, start, length in zip(rows["conv_id"], rows["formatted"], rows["loss_start"],
                                                rows["loss_length"]):
                if state is None or key != conv:
                    if state is not None:
                        done.append(_closed(conv, state))
                    conv, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, body = read_turn(text)
                learned = unescape(text[start:start + length])
                state[0] += 1
                state[1].update(f"{role}\n{body}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            yield pd.DataFrame(done, columns=_DIGEST_NAMES)
        if state is not None:
            yield pd.DataFrame([_closed(conv, state)], columns=_DIGEST_NAMES)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_length").mapInPandas(run, _DIGESTS)


_DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
            "formatted_chars bigint")
_DIGEST_NAMES = [field.split()[0] for field in _DIGESTS.split(", ")]


def _closed(conv: int, state: list) -> tuple:
    return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
