"""Chat records of many layouts as one kind of training text.

Data sets name and nest the same things differently: a prompt and its
completion, an instruction with input and output, or a list of messages.  The
paths of the fields that a record fills, hashed, are its fingerprint, and each
layout declares which fingerprints are its own and which fields make its turns.
Turns are then written with a template's marks, and a mask says which characters
a model should learn to write.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where the turns of one kind of record are.

    ``turns`` names a role and the fields whose texts, parted by an empty line, it says.  With ``each``,
    an array of messages, the role is a field of a message too.  A record is of this layout if it fills
    all fields of ``needs``, and of the other fields that any layout names only those that this one does.
    """
    name: str
    needs: tuple[str, ...]
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str | None = None

    def paths(self) -> set[str]:
        """Paths of all fields that the layout names; ``[]`` stands for the messages of an array."""
        if self.each:
            role, texts = self.turns[0]
            return {f"{self.each}[]", *(f"{self.each}[].{f}" for f in (role, *texts))}
        return {f for _, texts in self.turns for f in texts}


LAYOUTS = (
    Layout("messages", ("messages[]",), (("role", ("content",)),), each="messages"),
    Layout("turns", ("turns[]",), (("role", ("text",)),), each="turns"),
    Layout("conversations", ("conversations[]",), (("from", ("value",)),), each="conversations"),
    Layout("instruction", ("instruction",), (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("prompt", ("prompt",), (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("response", ("prompt", "response"), (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question", ("question",), (("system", ("system",)), ("user", ("question",)), ("assistant", ("answer",)))),
)
# Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _filled(schema: T.StructType, path: str) -> Column | None:
    """Whether a record fills the field, or None where its table has no such field of text or messages."""
    top, nested, inner = path.partition("[]")
    kind = next((f.dataType for f in schema.fields if f.name == top), None)
    value = F.col(f"`{top}`")
    if not nested:
        return value.isNotNull() if isinstance(kind, T.StringType) else None
    if not isinstance(kind, T.ArrayType) or not isinstance(kind.elementType, T.StructType):
        return None
    if not inner:
        return value.isNotNull()
    own = inner.removeprefix(".")
    return F.exists(value, lambda m: m[own].isNotNull()) if own in kind.elementType.names else None


def _hash(paths: Sequence[str] | Column) -> Column:
    return F.md5(paths if isinstance(paths, Column) else F.lit("\n".join(sorted(paths))))


def fingerprint(schema: T.StructType, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Hash of the paths of those fields that a record fills and any layout names."""
    known = [(p, _filled(schema, p)) for p in sorted(set().union(*(x.paths() for x in layouts)))]
    return _hash(F.concat_ws("\n", *(F.when(there, F.lit(p)) for p, there in known if there is not None)))


def _turns(layout: Layout, schema: T.StructType) -> Column:
    role_of = lambda r: F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair)), r), r)
    if layout.each:
        role, (text,) = layout.turns[0]
        names = next(f.dataType.elementType.names for f in schema.fields if f.name == layout.each)
        part = lambda m, name: F.coalesce(m[name].cast("string"), F.lit("")) if name in names else F.lit("")
        return F.transform(F.col(f"`{layout.each}`"), lambda m: F.struct(
            role_of(part(m, role)).alias("role"), part(m, text).alias("text")))
    said = []
    for role, texts in layout.turns:
        there = [F.col(f"`{t}`") for t in texts if _filled(schema, t) is not None]
        if there:
            said.append(F.when(F.coalesce(*there).isNotNull(), F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *there).alias("text"))))
    return F.filter(F.array(*said), lambda t: t.isNotNull())


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with the columns ``layout`` and ``turns``, an array of (role, text).

    Records of several layouts may share one table, each leaving the others' fields null.  Fields that no
    layout names don't matter.  A record of no known layout stays, with both columns null.  Null roles and
    texts of messages become empty, and a null message too.  Columns of the two names are replaced.
    """
    named = known = F.lit(None)
    schema, own = records.schema, fingerprint(records.schema, layouts)
    for layout in reversed(layouts):
        if any(_filled(schema, p) is None for p in layout.needs):
            continue
        more = sorted(layout.paths() - set(layout.needs))
        matches = own.isin([_hash([*layout.needs, *some]) for n in range(len(more) + 1) for some in combinations(more, n)])
        named = F.when(matches, F.lit(layout.name)).otherwise(named)
        known = F.when(matches, _turns(layout, schema)).otherwise(known)
    kept = [F.col(f"`{c}`") for c in records.columns if c not in ("layout", "turns")]
    return records.select(*kept, named.cast("string").alias("layout"), known.cast(TURNS).alias("turns"))


def gathered(rows: DataFrame, key: str, order: str, role: str = "role", text: str = "text") -> DataFrame:
    """(key, turns): one record for each conversation of a table with a row for each turn.

    Turns are in order of ``order``, nulls first, and where that ties by role and text; repeated rows stay.
    """
    turn = F.struct(F.col(f"`{order}`").alias("nth"), F.col(f"`{role}`").alias("role"), F.col(f"`{text}`").alias("text"))
    return rows.groupBy(F.col(f"`{key}`").alias(key)).agg(F.array_sort(F.collect_list(turn)).alias("turns"))


@dataclass(frozen=True)
class Template:
    """Marks around a turn's role and text.

    ``control`` is what follows the first character, ``<`` or ``[``, of the strings that some tokenizer takes
    for a mark.  It matches neither of the two, so no such string can begin in a text and end in a mark.
    """
    before: str = "<|start_header_id|>"
    between: str = "<|end_header_id|>\n\n"
    after: str = "<|eot_id|>"
    control: str = (r"\|[A-Za-z0-9_]+\|>|/?s>|/?SYS>|/?INST\]|/?[A-Z_]+_(?:TEXT|PROMPT|CALLS|RESULTS)\]"
                    r"|(?:unk|pad|bos|eos|mask|start_of_turn|end_of_turn)>")

    def escape(self, text: str) -> str:
        """``text`` without control strings: a backslash parts each one, and one more those parted already."""
        return re.sub(rf"([<\[]\\*)(?={self.control})", r"\1\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"([<\[])\\(\\*)(?={self.control})", r"\1\2", text)

    def write(self, turns: list[dict], learned: Sequence[str]) -> tuple[str, list[dict]]:
        """The formatted turns, and where the texts of the roles in ``learned`` are in them."""
        parts, spans, at = [], [], 0
        for turn in turns:
            head = self.before + self.escape(turn["role"]) + self.between
            text = self.escape(turn["text"])
            if turn["role"] in learned:
                spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts += head, text, self.after
            at += len(head) + len(text) + len(self.after)
        return "".join(parts), spans

    def read(self, formatted: str) -> list[dict]:
        """The turns that ``write`` formatted."""
        marks = [re.escape(m) for m in (self.before, self.between, self.after)]
        return [{"role": self.unescape(m[1]), "text": self.unescape(m[2])}
                for m in re.finditer("{}(.*?){}(.*?){}".format(*marks), formatted, re.DOTALL)]


def formatted(turns: Column, template: Template = Template(), learned: Sequence[str] = ("assistant",)) -> Column:
    """Each conversation as one text: (text, loss).

    ``loss`` lists the spans (start, end), in code points, that a model learns to write: the texts of the
    roles in ``learned``, without marks.  No turns, or null ones, give an empty text.  One conversation is
    one value, so it must fit a task's memory and 2 GB.
    """
    kind = pa.struct([("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    @F.arrow_udf("struct<text: string, loss: array<struct<start: long, end: long>>>")
    def write(batch: pa.Array) -> pa.Array:
        done = (template.write(turns.as_py() or [], learned) for turns in batch)
        return pa.array(({"text": text, "loss": spans} for text, spans in done), kind)

    return write(turns)


def read_back(chat: Column, template: Template = Template()) -> Column:
    """What ``formatted`` was given, found in its output: (turns, learned).

    ``learned`` is the text under the loss mask end to end, without escape signs.
    """
    kind = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string())])

    @F.arrow_udf(f"struct<turns: {TURNS}, learned: string>")
    def read(texts: pa.Array, masks: pa.Array) -> pa.Array:
        def parts() -> Iterator[dict]:
            for text, spans in zip(texts, masks):
                own = text.as_py()
                yield {"turns": template.read(own),
                       "learned": "".join(template.unescape(own[s["start"]:s["end"]]) for s in spans.as_py())}
        return pa.array(parts(), kind)

    return read(chat["text"], chat["loss"])
