"""Chat formatting with exact loss masks, for any template.

A template is a function from a list of turns to one string, and nothing else
is known about it.  Rendering ever longer prefixes of a conversation and
comparing consecutive outputs shows which part each turn added.  If an output
doesn't begin with the one before, the template rewrites history, and no mask
over its final output would be right; such conversations are marked.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

LEARNED_ROLE = "assistant"

_ESCAPED = re.compile(r"[\\<\[]")
_TURN = re.compile(r"<s>((?:[^\\<\[]|\\.)*)\[INST\] ((?:[^\\<\[]|\\.)*) \[/INST\]</s>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` in which no control string of the template can begin."""
    return _ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def instruction_template(turns: list[Turn]) -> str:
    """Every turn between control strings, with those inside roles and texts escaped."""
    return "".join(f"<s>{escape(role)}[INST] {escape(text)} [/INST]</s>" for role, text in turns)


def parse_instructions(formatted: str) -> list[Turn]:
    """The turns behind an output of :func:`instruction_template`."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class Rendered:
    """A formatted conversation: where each turn stands in it, and whether the template rewrote history."""

    text: str
    spans: list[tuple[int, int]]
    rewritten: bool


def render(turns: list[Turn], template: Template) -> Rendered:
    """``turns`` formatted by ``template``, with the span that each turn added; no spans if history was rewritten."""
    spans, before = [], ""
    for k in range(len(turns)):
        after = template(turns[: k + 1])
        if not after.startswith(before):
            return Rendered(template(turns), [], True)
        spans.append((len(before), len(after)))
        before = after
    return Rendered(before if turns else template(turns), spans, False)


def content_spans(rendered: Rendered, turns: list[Turn], template: Template, role: str) -> list[tuple[int, int]]:
    """The part of the output that holds the text of each turn of ``role``, without what the template puts around it.

    Renderings of the turn with other texts, behind the turns before it, show
    the frame around its text: two different texts of one character differ
    where the content begins, and an empty text leaves the frame only.  The span
    is empty if the template leaves the text out.
    """
    out = []
    for k, ((start, end), (turn_role, _)) in enumerate(zip(rendered.spans, turns, strict=False)):
        if turn_role != role:
            continue
        frame, one, other = (template([*turns[:k], (turn_role, text)]) for text in ("", "x", "y"))
        differing = (at for at, pair in enumerate(zip(one[start:], other[start:], strict=False), start) if pair[0] != pair[1])
        begin = next(differing, None)
        out.append((end, end) if begin is None else (begin, begin + end - len(frame)))
    return out


def _formatter(template: Template) -> Callable:
    def finish(conv_id, turns: list[Turn]) -> dict:
        rendered = render(turns, template)
        spans = content_spans(rendered, turns, template, LEARNED_ROLE)
        return {
            "conv_id": conv_id, "formatted": rendered.text, "rewritten": rendered.rewritten,
            "loss": [{"start": start, "end": end} for start, end in spans],
        }

    def to_batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("conv_id", pa.int64()), ("formatted", pa.string()), ("rewritten", pa.bool_()),
            ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, done = None, [], []
        for batch in batches:
            ids, roles, texts = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))
            for conv_id, role, text in zip(ids, roles, texts, strict=True):
                if turns and conv_id != current:
                    done.append(finish(current, turns))
                    turns = []
                current = conv_id
                turns.append((role or "", text or ""))
            if done:
                yield to_batch(done)
                done = []
        if turns:
            yield to_batch([finish(current, turns)])

    return run


def format_conversations(turns: DataFrame, template: Template = instruction_template) -> DataFrame:
    """``(conv_id, formatted, rewritten, loss)`` per conversation of ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, NULL first, then by role and text;
    repeated rows are turns of their own.  A NULL role or text is empty.
    ``loss`` holds the spans of ``formatted``, in code points, that a model
    learns from: the texts of the assistant.  It is empty if the template
    rewrote history.  Rows with a NULL ``conv_id`` form one conversation.
    """
    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    schema = "conv_id long, formatted string, rewritten boolean, loss array<struct<start:long,end:long>>"
    return ordered.select("conv_id", "role", "text").mapInArrow(_formatter(template), schema)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = parse_instructions(row["formatted"])
            learned = "".join(unescape(row["formatted"][span["start"] : span["end"]]) for span in row["loss"])
            rows.append({
                "conv_id": row["conv_id"], "n_turns": len(turns),
                "turns_sha256": hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(row["formatted"]),
            })
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
        ]))


def formatting_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text under the loss mask."""
    return formatted.mapInArrow(
        _read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
