"""Chat transcripts as training text with a loss mask.

A turn is ``<|role|>``, its content and ``</s>``. Strings in a text that look like control strings
get a backslash after their first character, which reading takes away again.
"""

import hashlib
import re
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
_TAIL = r"(?=\\*(?:\||>|/?s>|/?INST\]))"
_CONTROL = re.compile(r"([<\[|])" + _TAIL)
_ESCAPED = re.compile(r"([<\[|])\\" + _TAIL)
_TURN = re.compile(r"<\|(.*?)\|>(.*)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens a turn's typed parts into text; attachments become numbered placeholders.

    Each attachment is recorded as (number, kind, ref, tokens) with the tokens that a model puts in
    its place: one for every 28 by 28 pixels of an image, 25 for a second of audio and 1,500 for a
    page of a document, and at least one.
    """

    def __init__(self):
        self.attachments: list[tuple[int, str, str | None, int]] = []

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        return self._place(part, ceil((part["width"] or 0) / 28) * ceil((part["height"] or 0) / 28))

    def visit_audio(self, part: dict) -> str:
        return self._place(part, ceil(25 * (part["seconds"] or 0)))

    def visit_document(self, part: dict) -> str:
        return self._place(part, 1500 * (part["pages"] or 0))

    def visit_other(self, part: dict) -> str:
        raise ValueError(f"unknown kind of content: {part['kind']}")

    def _place(self, part: dict, tokens: int) -> str:
        self.attachments.append((len(self.attachments), part["kind"], part["ref"], max(1, tokens)))
        return f"<|{part['kind']}:{len(self.attachments) - 1}|>"


def format_turns(turns: DataFrame) -> DataFrame:
    """Format each turn; ``turns`` has conv_id, turn, role and either parts (an array of ``PART``)
    or text, which counts as one part. A null text, role or array is empty.

    Returns (conv_id, turn, formatted, loss_start, loss_end, attachments, attachment_tokens). The
    loss mask covers formatted[loss_start:loss_end]: what an assistant says, without the marks.
    A conversation's text is its turns in order with nothing between.
    """
    typed = "parts" in turns.columns
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts" if typed else "text")
    attachment = "struct<number:int,kind:string,ref:string,tokens:int>"
    schema = f"conv_id long, turn long, formatted string, loss_start int, loss_end int, attachments array<{attachment}>, attachment_tokens long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("number", pa.int32()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int32())]))
        for batch in batches:
            formatted, starts, ends, attached = [], [], [], []
            for role, content in zip(batch.column("role").to_pylist(), batch.column(3).to_pylist()):
                visitor = PartVisitor()
                parts = (content or []) if typed else [{"kind": "text", "text": content}]
                body = "".join(map(visitor.visit, parts))
                head = f"<|{escape(role or '')}|>"
                formatted.append(f"{head}{body}</s>")
                starts.append(len(head))
                ends.append(len(head) + (len(body) if role == ASSISTANT else 0))
                attached.append(visitor.attachments)
            records = [[dict(zip(("number", "kind", "ref", "tokens"), a)) for a in row] for row in attached]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(formatted, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
                + [pa.array(records, kinds), pa.array([sum(a[3] for a in row) for row in attached], pa.int64())],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments", "attachment_tokens"],
            )

    return turns.mapInArrow(run, schema)


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and the text of a formatted turn."""
    role, body = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(body)


def digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest each: one row per conversation.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars). turns_sha256
    is over role, newline, text and newline of every turn, loss_sha256 over the unescaped text under
    the mask. Turns go by number, those without one last, and ties by their text. They stream
    through a task in order, so a conversation of any length needs little memory.
    """
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current[0] != row["conv_id"]:
                    if current:
                        done.append(current)
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(row["formatted"])
                masked = unescape(row["formatted"][row["loss_start"] : row["loss_end"]])
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(masked)
                current[4].update(masked.encode())
                current[5] += len(row["formatted"])
            if done:
                yield rows(done)
        if current:
            yield rows([current])

    def rows(done: list[list]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([v.hexdigest() if hasattr(v, "hexdigest") else v for v in column]) for column in zip(*done)], names=names)

    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
