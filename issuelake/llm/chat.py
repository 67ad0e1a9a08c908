"""Chat records of many layouts as one marked-up text with a loss mask.

Records come as JSON: lists of messages, prompts with completions,
instructions with outputs. The set of field paths in a record, hashed, names
its layout; each layout has a mapping that says where roles and texts stand.
Fields that no mapping uses don't count for the layout. All records become the
same list of turns, which one template writes out.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record stand.

    With ``items``, a list under that name holds one turn per entry, with its
    role and text under ``role`` and ``text``. Without, every field listed in
    ``fields`` is part of a turn; parts of one role that follow each other
    are joined by an empty line.
    """

    items: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        if self.items:
            return {self.items, f"{self.items}[]", f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"}
        return {name for name, _ in self.fields}


LAYOUTS = (
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value"),
    Layout(fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("question", "user"), ("answer", "assistant"))),
    Layout(fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(fields=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("completion", "assistant"))),
)
#: Names that layouts use for the same roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: A control string's opening sign, the escape signs behind it, and its rest. It
#: covers the template's own marks and those of common chat models.
_CONTROL = re.compile(r"(<|\[)(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
_ESCAPED = re.compile(r"(<|\[)\\(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
_WRITTEN_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def field_paths(value: object, path: str = "") -> set[str]:
    """Every nested field of a JSON value; entries of a list share the path ``name[]``."""
    found = {path} if path else set()
    if isinstance(value, dict):
        return found.union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return found.union({f"{path}[]"}, *(field_paths(v, f"{path}[]") for v in value))
    return found


def fingerprint(paths: Iterable[str]) -> str:
    """A short name for a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


#: Every path that some layout uses. Others, such as ids and sources, don't tell layouts apart.
USED_PATHS = frozenset().union(*(layout.paths() for layout in LAYOUTS))
#: A list without entries has no fields to show, so each list layout is known by its empty list too.
BY_FINGERPRINT = {fingerprint(layout.paths()): layout for layout in LAYOUTS} | {
    fingerprint({layout.items, f"{layout.items}[]"}): layout for layout in LAYOUTS if layout.items
}


def layout_of(value: object) -> tuple[str, Layout | None]:
    """The fingerprint of a JSON value's layout and its mapping; without a mapping, the fingerprint covers all fields."""
    paths = field_paths(value)
    known = fingerprint(paths & USED_PATHS)
    layout = BY_FINGERPRINT.get(known)
    return (known, layout) if layout else (fingerprint(paths), None)


def _text(item: dict | None, name: str) -> str:
    value = (item or {}).get(name)
    return "" if value is None else str(value)


def parsed(record: str | None) -> object:
    """The JSON value of a record, or None if it is null or broken."""
    try:
        return json.loads(record or "")
    except ValueError:
        return None


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a JSON record, or None if it has no known layout. Null texts become empty."""
    value = parsed(record)
    return turns_by(layout_of(value)[1], value)


def turns_by(layout: Layout | None, value: dict) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a record by its layout's mapping."""
    if layout is None:
        return None
    if layout.items:
        pairs = [(_text(item, layout.role), _text(item, layout.text)) for item in value[layout.items] or []]
        return [(ROLE_NAMES.get(role, role), text) for role, text in pairs]
    turns: list[tuple[str, str]] = []
    for name, role in layout.fields:
        text = _text(value, name)
        if turns and turns[-1][0] == role:
            turns[-1] = (role, f"{turns[-1][1]}\n\n{text}" if text else turns[-1][1])
        else:
            turns.append((role, text))
    return turns


def escape(text: str) -> str:
    """Put an escape sign into every control string; ``unescape`` takes exactly those out again."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def write_turns(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and the stretches of it that an assistant wrote (start and end in characters)."""
    written, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(body)))
        written += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(written), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a marked-up text."""
    return [(unescape(role), unescape(text)) for role, text in _WRITTEN_TURN.findall(formatted)]


def records_of_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Gather rows (id, turn, role, text) into one JSON record of messages per conversation.

    Rows with the same turn number stand in order of role and text.
    """
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", message.alias("message"))))
    record = F.to_json(F.struct(F.col("turns.message").alias("messages")))
    return turns.groupBy(id_col).agg(ordered.alias("turns")).select(id_col, record.alias("record"))


def format_records(records: DataFrame, id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """Write every JSON record as marked-up text.

    Returns ``id_col``, ``formatted``, ``loss_spans`` (start and end of every
    assistant text, in characters) and ``layout`` (its fingerprint). A record
    of unknown layout has a null text and no spans, but a fingerprint to count
    and map it by; one that is null or broken has none. Very long texts are
    written whole.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [parsed(r) for r in batch["record"]]
            layouts = [layout_of(v) if v is not None else (None, None) for v in values]
            turns = [turns_by(layout, v) for (_, layout), v in zip(layouts, values, strict=True)]
            done = [write_turns(t) if t is not None else (None, []) for t in turns]
            names = [name for name, _ in layouts]
            yield pd.DataFrame(
                {"id": batch["id"], "formatted": [d[0] for d in done], "loss_spans": [[list(s) for s in d[1]] for d in done], "layout": names}
            )

    id_type = records.schema[id_col].dataType.simpleString()
    rows = records.select(F.col(id_col).alias("id"), F.col(record_col).alias("record"))
    out = rows.mapInPandas(write, f"id {id_type}, formatted string, loss_spans array<array<long>>, layout string")
    return out.withColumnRenamed("id", id_col)


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Recover turns and learned text from marked-up text and its loss mask.

    Returns ``id_col``, ``turns`` (array of role and text), ``loss_text`` (all
    text under the mask, unescaped) and ``formatted_chars``.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["formatted"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "turns": [[{"role": r, "text": x} for r, x in read_turns(t)] for t in texts],
                    "loss_text": ["".join(unescape(t[a:b]) for a, b in spans) for t, spans in zip(texts, batch["loss_spans"], strict=True)],
                    "formatted_chars": [len(t) for t in texts],
                }
            )

    id_type = formatted.schema[id_col].dataType.simpleString()
    rows = formatted.select(F.col(id_col).alias("id"), "formatted", "loss_spans")
    schema = f"id {id_type}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"
    return rows.mapInPandas(read, schema).withColumnRenamed("id", id_col)
