r"""Bring chat records of different layouts into one turn format, and write training text.

A record's layout is recognised by a hash of its nested field paths.  The hash
selects a declarative mapping to canonical turns (role, text).  Turns are then
written between ``<|im_start|>`` and ``<|im_end|>`` with a loss mask over the
assistant's texts.  Control strings inside a text are escaped reversibly:
``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on.

Only built-in SQL functions run.  Null texts and roles are empty strings; a
record without turns gives an empty text; a record of an unknown layout has a
null ``layout`` and null turns, so that it can be counted and mapped later.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_TYPE = "array<struct<role: string, text: string>>"
START, END = "<|im_start|>", "<|im_end|>\n"
SCALARS = r"(?<=: |<)(?:STRING|VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|DATE|TIMESTAMP|TIMESTAMP_NTZ|BINARY|VARIANT|DECIMAL\(\d+, ?\d+\))(?=[,>])"


@dataclass(frozen=True)
class ListLayout:
    """A list of messages under one field, each with a role and a text."""

    name: str
    messages: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def shapes(self) -> list[str]:
        fields = ", ".join(f"{field}: *" for field in sorted((self.role, self.text)))
        return [f"OBJECT<{self.messages}: ARRAY<OBJECT<{fields}>>>", f"OBJECT<{self.messages}: ARRAY<*>>"]

    def turns(self, record: Column) -> Column:
        messages = F.variant_get(record, f"$.{self.messages}", f"array<struct<{self.role}: string, {self.text}: string>>")
        return F.transform(messages, lambda m: _turn(self._canonical(m[self.role]), m[self.text]))

    def _canonical(self, role: Column) -> Column:
        for theirs, ours in self.roles:
            role = F.when(role == theirs, ours).otherwise(role)
        return role


@dataclass(frozen=True)
class FieldLayout:
    """One field per turn, in order; optional fields may be absent from a record."""

    name: str
    fields: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def shapes(self) -> list[str]:
        needed = [field for field, _ in self.fields if field not in self.optional]
        return [
            f"OBJECT<{', '.join(f'{field}: *' for field in sorted([*needed, *extra]))}>"
            for n in range(len(self.optional) + 1)
            for extra in combinations(self.optional, n)
        ]

    def turns(self, record: Column) -> Column:
        turns = [
            F.when(
                F.lit(field not in self.optional) | F.variant_get(record, f"$.{field}", "string").isNotNull(),
                _turn(F.lit(role), F.variant_get(record, f"$.{field}", "string")),
            )
            for field, role in self.fields
        ]
        return F.filter(F.array(*turns), lambda turn: turn.isNotNull())


LAYOUTS = (
    ListLayout("messages", "messages", "role", "content"),
    ListLayout("from_value", "conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    FieldLayout("prompt_response", (("prompt", "user"), ("response", "assistant"))),
    FieldLayout("instruction", (("system", "system"), ("instruction", "user"), ("output", "assistant")), ("system",)),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def layout_fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant record, whatever its values and their types."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), SCALARS, "*"))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple = LAYOUTS) -> DataFrame:
    """The rows of ``records`` with ``layout`` and ``turns`` in place of the JSON text column ``record``."""
    parsed = records.withColumn(record, F.try_parse_json(F.col(record))).withColumn("layout", layout_fingerprint(F.col(record)))
    names, turns = F.lit(None).cast("string"), F.lit(None).cast(TURN_TYPE)
    for layout in layouts:
        known = F.col("layout").isin([F.xxhash64(F.lit(shape)) for shape in layout.shapes()])
        names = F.when(known, layout.name).otherwise(names)
        turns = F.when(known, layout.turns(F.col(record))).otherwise(turns)
    return parsed.withColumns({"layout": names, "turns": turns}).drop(record)


def turns_of_rows(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Conversations stored one row per turn, as one row each with ``turns`` in turn order.

    Repeated rows stay; ties in ``turn`` are ordered by role, then text.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(key).agg(F.transform(turns, lambda t: _turn(t["role"], t["text"])).alias("turns"))


def escape_controls(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_controls(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _write_role(role: Column) -> Column:
    r"""A role on one line: a backslash is written ``\s``, a line break ``\n``."""
    return escape_controls(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(unescape_controls(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``loss_mask`` to rows with ``turns``.

    ``loss_mask`` has one entry per turn: how many characters of the turn's part
    of ``formatted`` to skip, and how many then count for the loss.
    """
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), _write_role(t["role"]), F.lit("\n")))
    bodies = F.transform("turns", lambda t: escape_controls(t["text"]))
    written = conversations.withColumns({"_heads": heads, "_bodies": bodies})
    parts = F.zip_with("_heads", "_bodies", lambda head, body: F.concat(head, body, F.lit(END)))
    spans = F.zip_with(
        F.zip_with("_heads", "_bodies", lambda head, body: F.struct(F.length(head).alias("skip"), F.length(body).alias("take"))),
        "turns",
        lambda span, turn: F.struct(span["skip"], F.when(turn["role"] == trained_role, span["take"]).otherwise(0).alias("take")),
    )
    return written.withColumns({"formatted": F.array_join(parts, ""), "loss_mask": spans}).drop("_heads", "_bodies")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was written from."""
    break_at = F.locate
    return F.transform(
        _parts(formatted),
        lambda part: F.struct(
            _read_role(F.substring(part, F.lit(len(START) + 1), break_at("\n", part) - len(START) - 1)).alias("role"),
            unescape_controls(F.substring(part, break_at("\n", part) + 1, F.length(part))).alias("text"),
        ),
    )


def read_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    pieces = F.zip_with(
        _parts(formatted), loss_mask, lambda part, span: unescape_controls(F.substring(part, span["skip"] + 1, span["take"]))
    )
    return F.array_join(pieces, "")


def _parts(formatted: Column) -> Column:
    """Each turn's part without its end marker; nothing follows the last marker."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.slice(parts, 1, F.size(parts) - 1)
