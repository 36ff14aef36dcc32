"""Chat records of any layout as training text with a loss mask.

Records arrive as JSON. The paths of those nested fields that some mapping uses are hashed into a
fingerprint of the layout, which selects a declared mapping to canonical turns (role, text); further
fields, such as ids and names, don't matter. Callers may declare layouts of their own. The turns are
written in one template, and the mask marks the texts of the assistant.

Control strings inside a text, such as ``</s>`` or ``<|end|>``, get a backslash after their first
character (one more if they have some already), so they can't be taken for the template's own, and
``read_turns`` gets back exactly what went in.

Nulls and edge cases: a null text or role is empty. Turns are sorted by turn, then role, then text,
nulls first, and repeated rows are kept. Texts that aren't strings are written as JSON. A record whose
layout has no mapping, or that isn't JSON, gets no turns and no text, only the fingerprint of all its fields.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?s>|/?INST\]|\||/?SYS>>)"
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.S)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def escape(text: str) -> str:
    return re.sub(r"([<\[])(\\*)" + CONTROL, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + CONTROL, r"\1\2\3", text)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all fields in a nested value; list items share one path."""
    if isinstance(value, dict):
        return {path}.union(*(field_paths(v, f"{path}.{k}") for k, v in value.items()))
    if isinstance(value, list):
        return {path + "[]"}.union(*(field_paths(v, path + "[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


# Layouts: an example of each with the mapping, which is either the list's field with its role and
# text fields and other names of roles, or the role of each text field in order. Fields joined by "+" make one text.
LAYOUTS = [
    ({"turns": [{"turn": 0, "role": "", "text": ""}]}, ("turns", "role", "text", {})),
    ({"messages": [{"role": "", "content": ""}]}, ("messages", "role", "content", ROLES)),
    ({"conversations": [{"from": "", "value": ""}]}, ("conversations", "from", "value", ROLES)),
    ({"prompt": "", "response": ""}, {"prompt": "user", "response": "assistant"}),
    ({"prompt": "", "completion": ""}, {"prompt": "user", "completion": "assistant"}),
    ({"system": "", "prompt": "", "response": ""}, {"system": "system", "prompt": "user", "response": "assistant"}),
    ({"instruction": "", "output": ""}, {"instruction": "user", "output": "assistant"}),
    ({"instruction": "", "input": "", "output": ""}, {"instruction+input": "user", "output": "assistant"}),
]


class Mappings:
    """Layouts by fingerprint. Later ones replace earlier ones with the same fields."""

    def __init__(self, layouts: list[tuple]):
        self.used = set().union(*(field_paths(example) for example, _ in layouts))
        self.by_layout = {fingerprint(field_paths(example)): mapping for example, mapping in layouts}

    def layout(self, record) -> str:
        paths = field_paths(record)
        known = fingerprint(paths & self.used)
        return known if known in self.by_layout else fingerprint(paths)


KNOWN = Mappings(LAYOUTS)


def as_text(value) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def canonical_turns(record, mappings: Mappings = KNOWN) -> list[tuple[str, str]] | None:
    """The record's (role, text) turns, or None if its layout has no mapping."""
    mapping = mappings.by_layout.get(mappings.layout(record))
    if mapping is None:
        return None
    if isinstance(mapping, dict):
        return [(role, "\n".join(as_text(record[f]) for f in fields.split("+") if record[f])) for fields, role in mapping.items()]
    turns, role, text, names = mapping
    if not all(isinstance(t, dict) for t in record[turns]):
        return None
    return [(names.get(as_text(t.get(role)), as_text(t.get(role))), as_text(t.get(text))) for t in record[turns]]


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the spans of it that count for the loss."""
    parts, mask, length = [], [], 0
    for role, text in turns:
        head, body = f"<|{quote(role, safe=' ')}|>\n", escape(text)
        if role == "assistant":
            mask.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, "<|end|>\n"]
        length += len(head) + len(body) + len("<|end|>\n")
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unquote(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_records(records: DataFrame, key: str, layouts: list[tuple] = ()) -> DataFrame:
    """Format the JSON column ``record``: key, layout, formatted text and loss_mask (start, stop).

    ``layouts`` are declared like ``LAYOUTS`` and add to these.
    """
    mappings = Mappings([*LAYOUTS, *layouts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                try:
                    record = json.loads(text.as_py() or "null")
                except ValueError:
                    record = None
                turns = canonical_turns(record, mappings)
                formatted, mask = (None, None) if turns is None else format_turns(turns)
                rows.append({"layout": mappings.layout(record), "formatted": formatted,
                             "loss_mask": mask and [{"start": a, "stop": b} for a, b in mask]})
            kind = pa.struct([("layout", pa.string()), ("formatted", pa.string()), ("loss_mask", pa.list_(
                pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.array(rows, kind).flatten()],
                                             names=[key, "layout", "formatted", "loss_mask"])
    key_type = records.schema[key].dataType.simpleString()
    return records.select(key, "record").mapInArrow(
        run, f"`{key}` {key_type}, layout string, formatted string, loss_mask array<struct<start:int,stop:int>>")


def conversation_records(conversations: DataFrame) -> DataFrame:
    """One JSON record per conversation from a table with a row per turn."""
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (conversations.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.to_json(F.struct("turns"), {"ignoreNullFields": "false"}).alias("record")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe each by what can be read back from its formatted text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns, formatted = read_turns(row["formatted"]), row["formatted"]
                learned = "".join(unescape(formatted[s["start"]:s["stop"]]) for s in row["loss_mask"] or [])
                rows.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                    "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(formatted)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))
    return format_records(conversation_records(conversations), "conv_id").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
