"""Conversations as training text, with a mask of what the model is trained on.

A template (see ``templates``) renders each conversation as a stream, so that one
of any length needs little memory. Control strings inside texts are broken up by a
backslash, which reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .templates import compile_template

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that tokenizers and chat formats read as control marks.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TEMPLATE = (
    "{% for message in messages %}" + START + "{{ escape(message.role) }}" + MIDDLE
    + "{% if message.role == 'assistant' %}{% generation %}{{ escape(message.text) }}{% endgeneration %}"
    + "{% else %}{{ escape(message.text) }}{% endif %}" + END + "{% endfor %}"
)
#: A row of formatted text is closed once it has so many characters; a longer single text stays whole.
ROW_CHARS = 1 << 16

_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_FORMATTED = "conv_id long, part long, text string, trained boolean"


def escape(text: str) -> str:
    """``text`` without control strings: a backslash follows the first character of each, and own backslashes are doubled."""
    return _CONTROL.sub(lambda found: found[0][0] + "\\" + found[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def _rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def _joined(pieces: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, bool]]:
    """Adjacent pieces of the same mask in one text, up to ``ROW_CHARS``."""
    held, size, mask = [], 0, False
    for text, trained in pieces:
        if held and (trained != mask or size > ROW_CHARS):
            yield "".join(held), mask
            held, size = [], 0
        held.append(text)
        size += len(text)
        mask = trained
    if held:
        yield "".join(held), mask


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)``: rows (conv_id, part, text, trained), in order of ``part``.

    The texts of a conversation joined are its whole training text; ``trained`` marks
    those that count for the loss. Null roles and texts are empty. Turns of equal
    number follow by role and text, and repeated rows are kept. Turns without conv_id
    form one conversation. Other columns are not read.
    """

    def run(batches):
        render = compile_template(template, {"escape": escape})
        found: list[tuple] = []
        size = 0
        for conversation, rows in groupby(_rows(batches, "conv_id", "role", "text"), key=itemgetter(0)):
            messages = ({"role": role, "text": text} for _, role, text in rows)
            for part, (text, trained) in enumerate(_joined(render({"messages": messages}, False))):
                found.append((conversation, part, text, trained))
                size += len(text)
                if len(found) >= 5000 or size > 16 * ROW_CHARS:
                    yield _batch(found)
                    found, size = [], 0
        yield _batch(found)

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.string(), pa.bool_()
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)], ["conv_id", "part", "text", "trained"])

    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    ordered = turns.select("conv_id", "turn", empty("role"), empty("text")).repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, _FORMATTED)


def _turns(pieces: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    held = ""
    for text, _ in pieces:
        held += text
        *turns, held = held.split(END)
        for turn in turns:
            role, _, said = turn.removeprefix(START).partition(MIDDLE)
            yield unescape(role), unescape(said)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: what their turns, and what the texts trained on, amount to.

    Returns conv_id, ``n_turns``, ``turns_sha256`` over role, line feed, text and line
    feed of each turn, ``loss_chars`` and ``loss_sha256`` of the unescaped texts under
    the mask, and ``formatted_chars``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        for conversation, rows in groupby(_rows(batches, "conv_id", "text", "trained"), key=itemgetter(0)):
            whole, loss, sizes = hashlib.sha256(), hashlib.sha256(), [0, 0]

            def seen():
                for _, text, trained in rows:
                    sizes[0] += len(text)
                    if trained:
                        plain = unescape(text)
                        sizes[1] += len(plain)
                        loss.update(plain.encode())
                    yield text, trained

            turns = 0
            for role, text in _turns(seen()):
                turns += 1
                whole.update(f"{role}\n{text}\n".encode())
            row = conversation, turns, whole.hexdigest(), sizes[1], loss.hexdigest(), sizes[0]
            kinds = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
