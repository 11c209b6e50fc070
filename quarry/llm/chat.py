"""Chat formatting with any template, treated as a black box.

The template renders the first turn, the first two turns and so on.  Each output must begin with
the one before it; what is new belongs to the new turn.  Rendering that turn once more with a marker in
place of its text shows exactly where the text stands, and so does one in place of its role.  A template that changes what it
wrote for earlier turns is reported, because a loss mask over its output would be wrong.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import map_batches

#: A private-use character that stands for a turn's text when its place is looked for.
MARKER = "\ue000"
Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """A function from (role, text) turns to one string, and the control strings that texts must not hold.

    Every control string starts with a character that it has nowhere else, so occurrences never overlap.
    """

    render: Callable[[Sequence[Turn]], str]
    controls: tuple[str, ...]

    def __post_init__(self):
        heads = {c[:1] for c in self.controls}
        if any(len(c) < 2 or heads & set(c[1:]) for c in self.controls):
            raise ValueError("a control string needs a first character that no control string has further on")

    def _pattern(self, slashes: str) -> re.Pattern:
        return re.compile("|".join(f"{re.escape(c[0])}{slashes}(?={re.escape(c[1:])})" for c in self.controls))

    def escape(self, text: str) -> str:
        """Break every control string in ``text`` with a backslash after its first character."""
        return self._pattern(r"\\*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._pattern(r"\\+").sub(lambda m: m[0][:-1], text)


def _marked_turns(turns: Sequence[Turn]) -> str:
    return "".join(f"<|turn|>{role}<|text|>{text}<|end|>\n" for role, text in turns)


#: Marks each turn; the controls also cover the strings that other common templates use.
MARKED_TURNS = ChatTemplate(_marked_turns, ("<|turn|>", "<|text|>", "<|end|>", "<|endoftext|>", "<s>", "</s>",
                                            "[INST]", "[/INST]"))


@dataclass
class Formatted:
    """A rendered conversation with the place of each turn's text in it.

    ``spans`` has (start, end) in characters for each turn's text, ``roles`` for its role, or None where the template leaves
    it out or changes it.  ``rewrites_from`` is the number of the first turn, from 0, whose
    addition changed earlier output; None if the template only appends.
    """

    text: str
    spans: list[tuple[int, int] | None]
    roles: list[tuple[int, int] | None]
    rewrites_from: int | None


def _located(output: str, marked: str, said: str, after: int) -> tuple[int, int] | None:
    """Where ``said`` stands in ``output``, found by the marker that takes its place in ``marked``."""
    start = marked.find(MARKER, after)
    return (start, start + len(said)) if start >= 0 and output == marked[:start] + said + marked[start + 1:] else None


def format_turns(turns: Sequence[Turn], template: ChatTemplate) -> Formatted:
    escaped = [(template.escape(role), template.escape(text)) for role, text in turns]
    before, spans, roles, rewrites = template.render([]), [], [], None
    for i, (role, text) in enumerate(escaped):
        output = template.render(escaped[:i + 1])
        if not output.startswith(before):
            rewrites = i if rewrites is None else rewrites
            spans, roles = [None] * i, [None] * i
        after = len(before) if rewrites is None else 0
        spans.append(_located(output, template.render([*escaped[:i], (role, MARKER)]), text, after))
        roles.append(_located(output, template.render([*escaped[:i], (MARKER, text)]), role, after))
        before = output
    return Formatted(before, spans, roles, rewrites)


def format_conversations(df: DataFrame, template: ChatTemplate = MARKED_TURNS, learn_from: Iterable[str] = ("assistant",),
                         conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, ``spans`` of its turns and ``rewrites_from``.

    ``spans`` is an array of (role_start, role_end, start, end, in_loss), in characters of ``formatted``; the ends of a role or
    text that cannot be located are null.  ``in_loss`` marks the turns of the roles in ``learn_from``.  Rows are ordered by turn, then role
    and text (nulls first), and repeated rows are kept.  Null roles and texts are empty.  A conversation
    is one output string, so one task holds it whole; its time grows with the square of its turns.
    """
    learned = frozenset(learn_from)
    grouped = (df.select(F.col(conversation).alias("conv_id"), F.struct(
                   F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("turn"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    span = pa.struct([("role_start", pa.int32()), ("role_end", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("in_loss", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts, spans, rewrites = [], [], []
                for turns in part.column("turns").to_pylist():
                    turns = [(t["role"] or "", t["text"] or "") for t in turns]
                    done = format_turns(turns, template)
                    texts.append(done.text)
                    spans.append([dict(zip(("role_start", "role_end", "start", "end", "in_loss"),
                                           (*(role_at or (None, None)), *(at or (None, None)), name in learned)))
                                  for (name, _), role_at, at in zip(turns, done.roles, done.spans)])
                    rewrites.append(done.rewrites_from)
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(texts, pa.string()), pa.array(spans, pa.list_(span)),
                     pa.array(rewrites, pa.int32())], names=["conv_id", "formatted", "spans", "rewrites_from"])

    kind = grouped.schema["conv_id"].dataType.simpleString()
    return map_batches(grouped, run, f"conv_id {kind}, formatted string, spans array<struct<role_start: int, role_end: int, "
                                   "start: int, end: int, in_loss: boolean>>, rewrites_from int")


def read_back(formatted: DataFrame, template: ChatTemplate = MARKED_TURNS) -> DataFrame:
    """Add ``turns``, the original (role, text) turns, and ``loss_text``, all text under the loss mask, to formatted rows.

    Both are read from the formatted text at the recorded spans, without the escapes.  A role that the template left out or
    changed is null, and turns whose text cannot be located are missing.
    """
    @F.pandas_udf("turns array<struct<role: string, text: string>>, loss_text string")
    def read(texts, spans):
        import pandas as pd

        turns, losses = [], []
        for text, places in zip(texts, spans):
            found = [(None if p["role_start"] is None else template.unescape(text[p["role_start"]:p["role_end"]]),
                      template.unescape(text[p["start"]:p["end"]]), p["in_loss"])
                     for p in places if p["start"] is not None]
            turns.append([{"role": role, "text": said} for role, said, _ in found])
            losses.append("".join(said for _, said, in_loss in found if in_loss))
        return pd.DataFrame({"turns": turns, "loss_text": losses})

    return formatted.withColumn("_read", read("formatted", "spans")).select("*", "_read.*").drop("_read")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return digests of their turns and of the text to learn from."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.col("rewrites_from").isNotNull().alias("rewrites_history"))
