"""A small template language for chats, compiled to Python closures.

A template is text with ``{{ expression }}`` and these tags::

    {% for message in messages %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     text that the model learns to write

Expressions have strings in quotes, whole numbers, names, ``message.role`` and ``message.text``,
``loop.first`` and ``loop.index``, ``+``, ``==``, ``!=``, ``not``, ``and``, ``or``, brackets, and the
filters ``trim`` and ``escape``. Nothing else can be reached: no calls, no Python attributes, no other
loop. Messages come as a stream, so a template goes through them once, whatever their number.

Texts may contain the template's own control strings. ``escape`` puts a backslash after the first
character of each, which ``unescape`` takes out again, so that markers and texts stay apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from orderflow.llm.turns import conversations, in_order, record_batches

#: A conversation goes on in a further row once a row has this many characters.
ROW_CHARS = 1 << 22

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(\d+)|'([^']*)'|"([^"]*)"|(==|!=|[+().|])|([A-Za-z_]\w*))""")
FIELDS = {"message": ("role", "text"), "loop": ("first", "index")}

Piece = tuple[str, bool]
Evaluate = Callable[[dict], object]
Render = Callable[[dict], Iterator[Piece]]


class TemplateError(ValueError):
    """A template that can't be compiled."""


@dataclass(frozen=True)
class Node:
    """An expression: its kind, a value for constants and names, and its parts."""

    kind: str
    value: object = None
    parts: tuple[Node, ...] = ()


@dataclass
class Block:
    """A part of a template: text, output, loop, choice or generated text."""

    kind: str
    value: Node | None = None
    body: list[Block] = field(default_factory=list)
    other: list[Block] = field(default_factory=list)


class Escaper:
    """Keeps the control strings of a template out of the texts, and brings them back."""

    def __init__(self, controls: Iterable[str]):
        controls = sorted(set(controls), key=len, reverse=True)
        if any(len(c) < 2 or c[1] == "\\" or first in c[1:] for c in controls for first in {c[0] for c in controls}):
            raise TemplateError("a control string needs two characters, and none may contain the first character of another later on")
        self.inside = re.compile("|".join(rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in controls) or r"(?!)")
        self.escaped = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in controls) or r"(?!)")

    def escape(self, text: str) -> str:
        return self.inside.sub(lambda _: "\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub("", text)


class _Expression:
    """Reads one expression by precedence: or, and, not, comparison, +, filters."""

    def __init__(self, source: str, names: set[str]):
        self.source, self.names, self.tokens, at = source, names, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            number, single, double, sign, word = found.groups()
            text = single if single is not None else double
            self.tokens.append(("value", int(number)) if number else ("value", text) if text is not None else ("sign", sign) if sign else ("word", word))
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "value" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def chain(self, part: Callable[[], Node], *signs: str) -> Node:
        node = part()
        while sign := self.take(*signs):
            node = Node(sign, parts=(node, part()))
        return node

    def read(self) -> Node:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return node

    def either(self) -> Node:
        return self.chain(lambda: self.chain(self.negation, "and"), "or")

    def negation(self) -> Node:
        return Node("not", parts=(self.negation(),)) if self.take("not") else self.chain(lambda: self.chain(self.filtered, "+"), "==", "!=")

    def filtered(self) -> Node:
        node = self.atom()
        while self.take("|"):
            name = self.take("trim", "escape")
            if not name:
                raise TemplateError(f"unknown filter in {self.source!r}")
            node = Node(name, parts=(node,))
        return node

    def atom(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError(f"missing ) in {self.source!r}")
            return node
        kind, value = self.tokens.pop(0) if self.tokens else ("end", None)
        if kind == "value":
            return Node("constant", value)
        if kind == "word" and value in FIELDS and value in self.names and self.take("."):
            part = self.take(*FIELDS[value])
            if part:
                return Node("name", f"{value}.{part}")
        elif kind == "word" and value in self.names and value not in FIELDS:
            return Node("name", value)
        raise TemplateError(f"unknown name or missing value in {self.source!r}")


def _operation(node: Node, escaper: Escaper) -> Callable[..., object]:
    return {
        "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else f"{a}{b}",
        "==": lambda a, b: a == b,
        "!=": lambda a, b: a != b,
        "not": lambda a: not a,
        "and": lambda a, b: a and b,
        "or": lambda a, b: a or b,
        "trim": lambda a: str(a).strip(),
        "escape": lambda a: escaper.escape(str(a)),
    }[node.kind]


def fold(node: Node, escaper: Escaper) -> Node:
    """The same expression with every part that depends on no name worked out."""
    parts = tuple(fold(part, escaper) for part in node.parts)
    if parts and all(part.kind == "constant" for part in parts):
        return Node("constant", _operation(node, escaper)(*(part.value for part in parts)))
    return Node(node.kind, node.value, parts)


def _evaluator(node: Node, escaper: Escaper) -> Evaluate:
    if node.kind == "constant":
        return lambda values: node.value
    if node.kind == "name":
        return lambda values: values[node.value]
    parts, operation = [_evaluator(part, escaper) for part in node.parts], _operation(node, escaper)
    if len(parts) == 1:
        only = parts[0]
        return lambda values: operation(only(values))
    first, second = parts
    return lambda values: operation(first(values), second(values))


def parse(source: str, names: Iterable[str] = ()) -> list[Block]:
    """The syntax tree of a template; ``names`` are values given for every conversation."""
    known, top = set(names), Block("top")
    target, open_blocks, at, looped = top.body, [], 0, False
    for tag in _TAG.finditer(source):
        if tag.start() > at:
            target.append(Block("text", Node("constant", source[at : tag.start()])))
        at = tag.end()
        if tag[1] is not None:
            target.append(Block("text", _Expression(tag[1], known).read()))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word in ("for", "if", "generation"):
            block = Block(word)
            if word == "if":
                block.value = _Expression(rest, known).read()
            elif word == "for":
                if looped or rest.split() != ["message", "in", "messages"]:
                    raise TemplateError("a template has one loop: for message in messages")
                looped, known = True, known | set(FIELDS)
            elif any(kind == "generation" for kind, *_ in open_blocks):
                raise TemplateError("generation inside generation")
            target.append(block)
            open_blocks.append((word, target, block))
            target = block.body
        elif word in ("elif", "else") and open_blocks and open_blocks[-1][0] == "if":
            _, before, block = open_blocks.pop()
            target = block.other
            if word == "elif":
                block = Block("if", _Expression(rest, known).read())
                target.append(block)
                target = block.body
            open_blocks.append(("if" if word == "elif" else "else", before, block))
        elif word.startswith("end") and open_blocks and word[3:] == open_blocks[-1][0].replace("else", "if"):
            target = open_blocks.pop()[1]
            if word == "endfor":
                known -= set(FIELDS)
        else:
            raise TemplateError(f"unexpected tag {tag[0]!r}")
    if open_blocks:
        raise TemplateError(f"{open_blocks[-1][0]} is not closed")
    if at < len(source):
        target.append(Block("text", Node("constant", source[at:])))
    return top.body


def _renderer(blocks: list[Block], escaper: Escaper, learned: bool = False) -> Render:
    """A closure that yields the pieces of these blocks; neighbouring constants are one piece."""
    steps: list[Render] = []
    constants: list[str] = []

    def close() -> None:
        if text := "".join(constants):
            steps.append(lambda values: iter([(text, learned)]))
        constants.clear()

    for block in blocks:
        value = fold(block.value, escaper) if block.value else None
        if block.kind == "text" and value.kind == "constant":
            constants.append(str(value.value))
            continue
        if block.kind == "if" and value.kind == "constant":
            close()
            steps.append(_renderer(block.body if value.value else block.other, escaper, learned))
            continue
        close()
        if block.kind == "text":
            steps.append(lambda values, get=_evaluator(value, escaper): iter([(str(get(values)), learned)]))
        elif block.kind == "if":
            steps.append(lambda values, test=_evaluator(value, escaper), yes=_renderer(block.body, escaper, learned), no=_renderer(block.other, escaper, learned): (yes if test(values) else no)(values))
        elif block.kind == "generation":
            steps.append(_renderer(block.body, escaper, True))
        else:
            steps.append(_loop(_renderer(block.body, escaper, learned)))
    close()

    def render(values: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(values)

    return render


def _loop(body: Render) -> Render:
    def render(values: dict) -> Iterator[Piece]:
        for index, (role, text) in enumerate(values["messages"]):
            yield from body({**values, "message.role": role, "message.text": text, "loop.first": index == 0, "loop.index": index + 1})

    return render


class ChatTemplate:
    """A compiled template with its control strings."""

    def __init__(self, source: str, controls: Iterable[str], **names: object):
        self.source, self.controls, self.names = source, tuple(controls), names
        self.escaper = Escaper(self.controls)
        self._render = _renderer(parse(source, names), self.escaper)

    def __reduce__(self):
        return _compiled, (self.source, self.controls, self.names)

    def render(self, messages: Iterable[tuple[str, str]]) -> Iterator[Piece]:
        """Pieces of the formatted chat, and whether the model learns them."""
        return self._render({**self.names, "messages": messages})


def _compiled(source: str, controls: tuple[str, ...], names: dict) -> ChatTemplate:
    return ChatTemplate(source, controls, **names)


def _format(template: ChatTemplate, schema: pa.Schema):
    def rows(batches) -> Iterator[tuple]:
        for conv, turns in conversations(batches):
            read, part, text, size, spans = 0, 0, [], 0, []

            def messages() -> Iterator[tuple[str, str]]:
                nonlocal read
                for _, role, said in turns:
                    read += 1
                    yield role, said

            begun = 0
            for piece, learned in template.render(messages()):
                if size > ROW_CHARS and read > begun:
                    yield conv, part, "".join(text), spans
                    part, text, size, spans = part + 1, [], 0, []
                begun = read
                if learned and piece:
                    if spans and spans[-1]["stop"] == size:
                        spans[-1]["stop"] = size + len(piece)
                    else:
                        spans.append({"start": size, "stop": size + len(piece)})
                text.append(piece)
                size += len(piece)
            yield conv, part, "".join(text), spans

    return lambda batches: record_batches(rows(batches), schema)


def format_chats(turns: DataFrame, template: ChatTemplate, conv_col: str = "conv_id") -> DataFrame:
    """Formatted conversations: ``part`` from 0, ``formatted`` text and ``learned`` spans of it.

    ``learned`` lists where the text of generation blocks starts and stops, in characters (code points).
    A conversation has one row, or several if it is longer than ``ROW_CHARS`` characters; these follow one another and are cut
    between turns. Turns are taken by ``turn``, nulls first, then by role and text. A null role or
    text is empty. Repeated rows are separate turns, other columns are ignored, and an empty table
    gives an empty result.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv"), "turn", role.alias("role"), text.alias("text"))
    span = StructType([StructField("start", LongType()), StructField("stop", LongType())])
    schema = StructType([StructField("conv", rows.schema["conv"].dataType), StructField("part", LongType()), StructField("formatted", StringType()), StructField("learned", ArrayType(span))])
    placed = in_order(rows, "conv", "turn", "role", "text").select("conv", "role", "text")
    return placed.mapInArrow(_format(template, to_arrow_schema(schema)), schema).withColumnRenamed("conv", conv_col)
