"""Brings chat records of different layouts into one form and renders them for
training.

The fingerprint of a record, a hash of its nested field paths, selects a declarative
mapping from its fields to turns: the first whose fields are all there."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import re
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoframe.session import ship_package


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    ``turns`` has a (role, text) pair per turn: the role is a constant or, with a
    leading ``@``, a field; the text is a field, or several to be joined by a
    blank line. ``each`` names the list that the fields are in, if any; ``lead`` has
    turns that may stand before it in the record itself. Fields in ``optional`` may
    be absent."""

    name: str
    turns: tuple[tuple[str, str | tuple[str, ...]], ...]
    each: str = ""
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()
    lead: tuple[tuple[str, str], ...] = ()

    def fits(self, paths: set[str]) -> bool:
        """Whether a record with these field paths has what the layout needs. Of a
        list, that is the roles, as turns without text are common; it may be empty."""
        if self.each:
            inner = f"{self.each}[]."
            return self.each in paths and (all(f"{inner}{role[1:]}" in paths for role, _ in self.turns)
                                           or not any(p.startswith(inner) for p in paths))
        fields = {f for role, text in self.turns
                  for f in ([role[1:]] if role[0] == "@" else []) + ([text] if isinstance(text, str) else [*text])}
        return fields - set(self.optional) <= paths


_SHARED_ROLES = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))
_SYSTEM = (("system", "system"),)
#: In order of preference: a list of turns says more than single fields beside it.
LAYOUTS = (
    Layout("messages", (("@role", "content"),), "messages", lead=_SYSTEM),
    Layout("exchange", (("@from", "value"),), "conversations", roles=_SHARED_ROLES, lead=_SYSTEM),
    Layout("conversation", (("@role", "content"),), "conversations", lead=_SYSTEM),
    Layout("turn", (("@role", "text"),)),
    Layout("instruction", (("user", ("instruction", "input")), ("assistant", "output")), optional=("input",)),
    Layout("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("completion", (("user", "prompt"), ("assistant", "completion"))),
    Layout("question", (("user", "question"), ("assistant", "answer"))),
)


def field_paths(value: object, path: str = "") -> set[str]:
    """Nested field names of a JSON value; ``[]`` stands for any list entry."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for own in [f"{path}.{k}" if path else k]
                for p in {own} | field_paths(v, own)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")}
    return set()


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "surrogatepass")).hexdigest()[:16]


def _has_entries(record: dict, layout: Layout) -> bool:
    entries = (record[layout.each] if layout.each else None) or []
    return isinstance(entries, list) and all(isinstance(e, dict) for e in entries)


def plain_text(content: object) -> str:
    """The text of a field: of a list of parts, as for images between texts, the
    text parts, joined by a blank line; null is empty."""
    if isinstance(content, list):
        return "\n\n".join(t for t in map(plain_text, content) if t)
    if isinstance(content, dict):
        return plain_text(content.get("text"))
    return "" if content is None else str(content)


def _turns(record: dict, layout: Layout) -> Iterator[tuple[str, str]]:
    roles = dict(layout.roles)
    for role, field in layout.lead:
        if record.get(field) is not None:
            yield role, plain_text(record[field])
    for entry in (record[layout.each] or []) if layout.each else [record]:
        for role, text in layout.turns:
            fields = [text] if isinstance(text, str) else text
            if not layout.each and not any(f in entry for f in fields):
                continue
            role = entry.get(role[1:]) if role[0] == "@" else role
            parts = [plain_text(entry.get(f)) for f in fields]
            yield roles.get(role, "" if role is None else str(role)), "\n\n".join(p for p in parts if p)


def canonical_turns(records: DataFrame, record: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turn a column of JSON records into rows of ``position``, ``role``, ``text``,
    ``layout`` and ``fingerprint``, beside the other columns of ``records``, of which
    those with such a name are replaced.

    Null roles and texts are empty; fields that the layout does not name are ignored.
    A record that is no JSON object or fits no layout is kept as one row whose role
    and text are null, so that its fingerprint shows which mapping is missing. A
    record without turns has no row.
    """
    ship_package(records.sparkSession)
    names = ["position", "role", "text", "layout", "fingerprint"]
    others = [f for f in records.schema.fields if f.name not in (record, *names)]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[str, Layout | None] = {}
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch.column(len(others)).to_pylist()):
                try:
                    value = json.loads(text or "null")
                except ValueError:
                    value = None
                mark = layout = None
                if isinstance(value, dict):
                    paths = field_paths(value)
                    mark = fingerprint(paths)
                    if mark not in table:
                        table[mark] = next((own for own in layouts if own.fits(paths)), None)
                    layout = table[mark]
                    if layout and not _has_entries(value, layout):
                        layout = None
                turns = _turns(value, layout) if layout else [(None, None)]
                for k, (role, words) in enumerate(turns):
                    at.append(i)
                    rows.append((k, role, words, layout and layout.name, mark))
            if rows:
                kept = [batch.column(k).take(pa.array(at)) for k in range(len(others))]
                new = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.string()] * 4])]
                yield pa.RecordBatch.from_arrays(
                    kept + new, [f.name for f in others] + names)

    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return records.select(*(f"`{f.name}`" for f in others), record).mapInArrow(
        convert, f"{own}, position int, role string, text string, layout string, fingerprint string")


TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Starts of the control strings of common chat templates. A backslash after the
#: first character makes them ordinary text; text that already has backslashes
#: there gets one more, so the change can be undone.
_CONTROL = r"(?=\\*(?:\||/?s>|/?INST\]|<SYS>>|</SYS>>))"
_ESCAPE, _UNESCAPE = rf"([<\[]){_CONTROL}", rf"([<\[])\\{_CONTROL}"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\")


def unescape(text: str) -> str:
    return re.sub(_UNESCAPE, r"\1", text)


def render_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, ``loss_start`` and ``loss_end`` to rows with ``role`` and
    ``text``. The formatted conversation is its turns one after the other. The
    loss applies to the code points of assistant texts, from ``loss_start`` up to
    ``loss_end`` of the turn; both are null for other turns."""
    role = F.replace(F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\\"), F.lit("\\\\")),
                     F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    text = escape(F.coalesce("text", F.lit("")))
    learned = F.col("role") == "assistant"
    return turns.withColumns({
        "formatted": F.concat(head, text, F.lit(TURN_END)),
        "loss_start": F.when(learned, F.length(head)),
        "loss_end": F.when(learned, F.length(head) + F.length(text))})


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a rendered turn."""
    head, _, text = formatted[len(TURN_START):-len(TURN_END)].partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head)
    return unescape(role), unescape(text)


def summarize_conversations(rendered: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Read rendered turns back and describe each conversation: ``n_turns``,
    ``turns_sha256`` (of role, line feed, text, line feed per turn), ``loss_chars``
    and ``loss_sha256`` of the text that the loss applies to, and
    ``formatted_chars``. A conversation streams through one task turn by turn, so
    its length does not matter."""
    ship_package(rendered.sparkSession)
    names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = rendered.schema[key].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        now, turns, loss, n, chars, total = None, None, None, 0, 0, 0
        key_type = None

        def out() -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
            done.clear()
            return batch

        for batch in batches:
            key_type = batch.schema.field(0).type
            for own, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if turns is None or own != now:
                    if turns:
                        done.append((now, n, turns.hexdigest(), chars, loss.hexdigest(), total))
                    now, turns, loss, n, chars, total = own, hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                role, text = read_turn(formatted)
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                n, total = n + 1, total + len(formatted)
                if start is not None:
                    learned = unescape(formatted[start:end])
                    loss.update(learned.encode("utf-8", "surrogatepass"))
                    chars += len(learned)
            if len(done) > 10_000:
                yield out()
        if turns:
            done.append((now, n, turns.hexdigest(), chars, loss.hexdigest(), total))
            yield out()

    return (rendered.repartition(key).sortWithinPartitions(key, *order)
            .select(key, "formatted", "loss_start", "loss_end")
            .mapInArrow(read, f"`{key}` {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Render conversations given as rows of ``conv_id``, ``turn``, ``role`` and
    ``text`` and describe them as read back. Rows with the same turn number are
    ordered by role and text."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    rows = canonical_turns(turns.select("conv_id", "turn", record.alias("record")), "record")
    return summarize_conversations(render_turns(rows), "conv_id", ["turn", "role", "text"])
