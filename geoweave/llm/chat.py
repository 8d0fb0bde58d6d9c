"""Render conversations as training text with a small template language.

A template mixes text with ``{{ expression }}`` and these blocks::

    {% for message in messages %} ... {% endfor %}
    {% if expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

Expressions know strings in quotes, ``true``, ``false``, names, fields
(``message.role``), ``+``, ``==``, ``!=``, ``not``, ``and``, ``or``, brackets and
the filter ``| escape``. They reach only the values handed to the template and
the fields of mappings, so a template can't touch anything else in Python.

A template is parsed to a syntax tree, parts without names are computed at once,
and the rest becomes nested Python closures. What is rendered inside a
``generation`` block is what a model learns to write; its places are returned
as the loss mask.

``escape`` makes sure that no text can imitate a control string, which begins
with ``<|``: it puts a backslash between the two signs, after those that stand
there already. ``unescape`` takes it away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_MARKS = (
    "{% for message in messages %}"
    "<|im_start|>{{ message.role | escape }}<|im_sep|>"
    "{% if message.role == 'assistant' %}"
    "{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "<|im_end|>"
    "{% endfor %}"
    "{% if add_generation_prompt %}<|im_start|>assistant<|im_sep|>{% endif %}"
)
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


class TemplateError(ValueError):
    """The template can't be parsed, or asks for something it was not given."""


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: Mapping[str, Callable[[str], str]] = {"escape": escape}


@dataclass
class Rendering:
    """Text written so far, and the parts of it that a model learns to write."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# An expression is ("constant", value) or (operation, part, ...); a statement likewise.
_MARK = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:(?P<text>'[^']*'|\"[^\"]*\")|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|().]))")
_KEYWORDS = {"and", "or", "not", "true", "false"}


class _Expression:
    """Parses one expression by recursive descent, from the loosest operation to the tightest."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            if not (match := _TOKEN.match(source, at)):
                raise TemplateError(f"unexpected {source[at:]!r}")
            self.tokens.append((match.lastgroup, match[match.lastgroup]))
            at = match.end()
        self.tree = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {source!r}")

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def binary(self, level: int) -> tuple:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self.filtered()
        if level == 2 and self.take("not"):
            return _folded("not", self.binary(2))
        tree = self.binary(level + 1)
        while sign := self.take(*levels[level]):
            tree = _folded(sign, tree, self.binary(level + 1))
        return tree

    def filtered(self) -> tuple:
        tree = self.single()
        while self.take("|"):
            _, name = self.tokens.pop(0) if self.tokens else ("", "")
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            tree = _folded("filter " + name, tree)
        return tree

    def single(self) -> tuple:
        if self.take("("):
            tree = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return tree
        if value := self.take("true", "false"):
            return ("constant", value == "true")
        kind, value = self.tokens.pop(0) if self.tokens else ("", "")
        if kind == "text":
            return ("constant", value[1:-1])
        if kind != "name" or value in _KEYWORDS:
            raise TemplateError(f"a value is missing before {value!r}")
        tree = ("name", value)
        while self.take("."):
            kind, value = self.tokens.pop(0) if self.tokens else ("", "")
            if kind != "name":
                raise TemplateError("a field has no name")
            tree = ("field", tree, value)
        return tree


def _text(value: object) -> str:
    return "" if value is None else str(value)


_OPERATIONS: Mapping[str, Callable] = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "not": lambda a: not a,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: _text(a) + _text(b),
    **{f"filter {name}": (lambda a, f=f: f(_text(a))) for name, f in FILTERS.items()},
}


def _folded(operation: str, *parts: tuple) -> tuple:
    """The tree of an operation, or its value if all parts are constants."""
    if all(part[0] == "constant" for part in parts):
        return ("constant", _OPERATIONS[operation](*(part[1] for part in parts)))
    return (operation, *parts)


def _value(tree: tuple) -> Callable[[Mapping], object]:
    """A closure that computes an expression from the values handed to the template."""
    kind, *parts = tree
    if kind == "constant":
        return lambda values, constant=parts[0]: constant
    if kind == "name":

        def look_up(values: Mapping, name: str = parts[0]) -> object:
            if name not in values:
                raise TemplateError(f"the template asks for {name!r}, which it was not given")
            return values[name]

        return look_up
    if kind == "field":
        whole = _value(parts[0])

        def look_inside(values: Mapping, name: str = parts[1]) -> object:
            if not isinstance(inner := whole(values), Mapping) or name not in inner:
                raise TemplateError(f"there is no field {name!r}")
            return inner[name]

        return look_inside
    operation, inner = _OPERATIONS[kind], [_value(part) for part in parts]
    if len(inner) == 1:
        return lambda values, only=inner[0]: operation(only(values))
    return lambda values, a=inner[0], b=inner[1]: operation(a(values), b(values))


def parse(source: str) -> list[tuple]:
    """The statements of a template, with constants folded and neighbouring texts joined."""
    pieces = [p for p in _MARK.split(source) if p]

    def block(*ends: str) -> tuple[list[tuple], str]:
        found: list[tuple] = []

        def add(statement: tuple) -> None:
            if statement[0] == "write" and statement[1][0] == "constant":
                text = _text(statement[1][1])
                if found and found[-1][0] == "write" and found[-1][1][0] == "constant":
                    text = found.pop()[1][1] + text
                statement = ("write", ("constant", text))
            found.append(statement)

        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                add(("write", _Expression(piece[2:-2]).tree))
            elif not piece.startswith("{%"):
                add(("write", ("constant", piece)))
            elif (word := piece[2:-2].strip()) in ends:
                return found, word
            elif match := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", word, re.DOTALL):
                add(("for", match[1], _Expression(match[2]).tree, block("endfor")[0]))
            elif match := re.fullmatch(r"if\s+(.+)", word, re.DOTALL):
                condition = _Expression(match[1]).tree
                then, end = block("else", "endif")
                otherwise = block("endif")[0] if end == "else" else []
                if condition[0] == "constant":
                    for statement in then if condition[1] else otherwise:
                        add(statement)
                else:
                    add(("if", condition, then, otherwise))
            elif word == "generation":
                add(("generation", block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected {piece!r}")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return found, ""

    return block()[0]


def _runner(statements: list[tuple]) -> Callable[[Mapping, Rendering], None]:
    """A closure that renders a list of statements."""
    steps = [_step(*statement) for statement in statements]

    def run(values: Mapping, out: Rendering) -> None:
        for step in steps:
            step(values, out)

    return run


def _step(kind: str, *parts) -> Callable[[Mapping, Rendering], None]:
    if kind == "write":
        value = _value(parts[0])
        return lambda values, out: out.write(_text(value(values)))
    if kind == "for":
        name, items, body = parts[0], _value(parts[1]), _runner(parts[2])

        def loop(values: Mapping, out: Rendering) -> None:
            for item in items(values):
                body({**values, name: item}, out)

        return loop
    if kind == "if":
        condition, then, otherwise = _value(parts[0]), _runner(parts[1]), _runner(parts[2])
        return lambda values, out: (then if condition(values) else otherwise)(values, out)
    body = _runner(parts[0])

    def generate(values: Mapping, out: Rendering) -> None:
        start = out.length
        body(values, out)
        out.generated.append((start, out.length))

    return generate


def compile_template(source: str) -> Callable[[Mapping], tuple[str, list[tuple[int, int]]]]:
    """A function from values to the rendered text and the (start, end) of each generated part."""
    run = _runner(parse(source))

    def render(values: Mapping) -> tuple[str, list[tuple[int, int]]]:
        out = Rendering()
        run(values, out)
        return "".join(out.parts), out.generated

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a conversation rendered with TURN_MARKS, as they were."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict]]]:
    """Conversations from rows that are sorted by conversation and turn."""
    current, turns = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if turns and row["conv_id"] != current:
                yield current, turns
                turns = []
            current = row["conv_id"]
            turns.append({"role": row["role"] or "", "text": row["text"] or ""})
    if turns:
        yield current, turns


def format_conversations(
    conversations: DataFrame, template: str = TURN_MARKS, add_generation_prompt: bool = False
) -> DataFrame:
    """(conv_id, formatted, generated), one row per conversation.

    ``generated`` lists the start and end, in characters of ``formatted``, of what
    a model learns to write. Rows are turns, in the order of ``turn``; those of
    one ``turn`` follow in the order of role and text, repeated rows included.
    Null roles and texts count as empty. Rows without ``conv_id`` form one
    conversation. Other columns are not read.
    """
    compile_template(template)  # a faulty template fails here, not in the tasks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        rows, size = [], 0
        for conv_id, turns in _conversations(batches):
            text, spans = render({"messages": turns, "add_generation_prompt": add_generation_prompt})
            rows.append({"conv_id": conv_id, "formatted": text, "generated": [{"start": a, "end": b} for a, b in spans]})
            size += len(text)
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("generated", pa.list_(span))])
    turns = conversations.select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id bigint, formatted string, generated array<struct<start:bigint,end:bigint>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the rendered texts hold, read back from them, for comparison with the source.

    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_sha256`` the texts under the loss mask, one after another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in row["generated"])
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((row["conv_id"], len(turns), _sha256(whole), len(learned), _sha256(learned), len(text)))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return formatted.mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
