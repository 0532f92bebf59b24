"""Format conversations for training with a small sandboxed template language.

A template is text with ``{{ expression }}`` and these tags:

    {% for turn in turns %} ... {% endfor %}
    {% if turn.role == 'assistant' %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     text that the model learns to write

Expressions have names, fields, strings, ``==``, ``!=``, ``+``, ``not``, ``and``, ``or`` and
the filters ``escape``, ``trim``, ``upper`` and ``lower``.  There are no calls, no imports and
no access to Python objects: a name is looked up in the data alone.

``compile_template`` parses a template once into a syntax tree, folds what does not
depend on data, and turns the tree into nested Python closures, which tasks run for
every conversation.

Turns are marked by control strings.  ``escape`` breaks them up inside texts with a
backslash, so no text can forge a turn and ``read_turns`` gets every text back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, TEXT, CLOSE = "<turn>", "<text>", "</turn>"
CONTROL = re.compile(r"\\|<(?=turn>|text>|/turn>)")
TEMPLATE = (
    "{% for turn in turns %}<turn>{{ turn.role | escape }}<text>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)


def escape(text: str) -> str:
    """Double backslashes and put one after the first character of a control string."""
    return CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S) if "\\" in text else text


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}

# Syntax tree: tuples of a kind and its parts.
Node = tuple


class TemplateError(ValueError):
    """The template is not well formed."""


class Output:
    """Rendered text in parts, and the ranges of it that the model learns to write."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|([A-Za-z_]\w*)|(==|!=|[+.|()]))")


def _tokens(source: str) -> list[str]:
    out, at = [], 0
    source = source.strip()
    while at < len(source):
        found = _TOKEN.match(source, at)
        if not found:
            raise TemplateError(f"cannot read {source[at:]!r}")
        out.append(found[0].strip())
        at = found.end()
    return out


class _Expression:
    """Recursive descent: or, and, not, comparison, sum, filters, value."""

    def __init__(self, source: str) -> None:
        self.tokens, self.at = _tokens(source), 0

    def peek(self) -> str | None:
        return self.tokens[self.at] if self.at < len(self.tokens) else None

    def take(self, *wanted: str) -> str | None:
        if self.peek() is not None and (not wanted or self.peek() in wanted):
            self.at += 1
            return self.tokens[self.at - 1]
        return None

    def whole(self) -> Node:
        node = self.either()
        if self.peek() is not None:
            raise TemplateError(f"unexpected {self.peek()!r}")
        return node

    def chain(self, below: Callable[[], Node], *signs: str) -> Node:
        node = below()
        while sign := self.take(*signs):
            node = (sign, node, below())
        return node

    def either(self) -> Node:
        return self.chain(self.both, "or")

    def both(self) -> Node:
        return self.chain(self.negation, "and")

    def negation(self) -> Node:
        return ("not", self.negation()) if self.take("not") else self.chain(self.sum, "==", "!=")

    def sum(self) -> Node:
        return self.chain(self.filtered, "+")

    def filtered(self) -> Node:
        node = self.value()
        while self.take("|"):
            name = self.take()
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = ("filter", name, node)
        return node

    def value(self) -> Node:
        token = self.take()
        if token is None:
            raise TemplateError("an expression ends too early")
        if token == "(":
            node = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return node
        if token[0] in "'\"":
            return ("constant", re.sub(r"\\(.)", r"\1", token[1:-1], flags=re.S))
        if not token.isidentifier():
            raise TemplateError(f"unexpected {token!r}")
        node: Node = ("name", token)
        while self.take("."):
            node = ("field", node, self.take())
        return node


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)
    at = 0

    def block(*ends: str) -> tuple[Node, str]:
        nonlocal at
        body: list[Node] = []
        while at < len(pieces):
            piece = pieces[at]
            at += 1
            if piece.startswith("{{"):
                body.append(("write", _Expression(piece[2:-2]).whole()))
            elif not piece.startswith("{%"):
                body.append(("write", ("constant", piece)))
            else:
                tag, _, rest = piece[2:-2].strip().partition(" ")
                if tag in ends:
                    return ("block", body), piece[2:-2].strip()
                if tag == "for":
                    found = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.*)", rest, re.S)
                    if not found:
                        raise TemplateError(f"cannot read {piece}")
                    body.append(("for", found[1], _Expression(found[2]).whole(), block("endfor")[0]))
                elif tag == "generation":
                    body.append(("generation", block("endgeneration")[0]))
                elif tag == "if":
                    body.append(branch(rest))
                else:
                    raise TemplateError(f"unexpected {piece}")
        if ends:
            raise TemplateError(f"missing {ends[0]}")
        return ("block", body), ""

    def branch(condition: str) -> Node:
        test = _Expression(condition).whole()
        then, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            return ("if", test, then, branch(end[4:]))
        return ("if", test, then, block("endif")[0] if end == "else" else ("block", []))

    return block()[0]


_OPERATORS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: _text(a) + _text(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(node: Node) -> Node:
    """Compute what depends on no data, drop dead branches and join neighbouring texts."""
    kind = node[0]
    if kind in _OPERATORS:
        a, b = fold(node[1]), fold(node[2])
        return ("constant", _OPERATORS[kind](a[1], b[1])) if a[0] == b[0] == "constant" else (kind, a, b)
    if kind == "not":
        a = fold(node[1])
        return ("constant", not a[1]) if a[0] == "constant" else (kind, a)
    if kind == "filter":
        a = fold(node[2])
        return ("constant", FILTERS[node[1]](_text(a[1]))) if a[0] == "constant" else (kind, node[1], a)
    if kind == "write":
        return (kind, fold(node[1]))
    if kind == "generation":
        return (kind, fold(node[1]))
    if kind == "for":
        return (kind, node[1], fold(node[2]), fold(node[3]))
    if kind == "if":
        test, then, other = map(fold, node[1:])
        return (then if test[1] else other) if test[0] == "constant" else (kind, test, then, other)
    if kind == "block":
        body: list[Node] = []
        for part in map(fold, node[1]):
            for x in part[1] if part[0] == "block" else [part]:
                if x[0] == "write" and x[1][0] == "constant" and body and body[-1][0] == "write" and body[-1][1][0] == "constant":
                    x = ("write", ("constant", _text(body.pop()[1][1]) + _text(x[1][1])))
                if x != ("write", ("constant", "")):
                    body.append(x)
        return (kind, body)
    return node


def _value(node: Node) -> Callable[[dict], Any]:
    """A closure that computes an expression from the data."""
    kind = node[0]
    if kind == "constant":
        constant = node[1]
        return lambda data: constant
    if kind == "name":
        name = node[1]
        return lambda data: data.get(name)
    if kind == "field":
        of, name = _value(node[1]), node[2]

        def field(data: dict) -> Any:
            value = of(data)
            return value.get(name) if isinstance(value, dict) else None

        return field
    if kind == "filter":
        change, of = FILTERS[node[1]], _value(node[2])
        return lambda data: change(_text(of(data)))
    if kind == "not":
        of = _value(node[1])
        return lambda data: not of(data)
    combine, a, b = _OPERATORS[kind], _value(node[1]), _value(node[2])
    return lambda data: combine(a(data), b(data))


def _writer(node: Node) -> Callable[[dict, Output], None]:
    """A closure that renders a statement."""
    kind = node[0]
    if kind == "write":
        value = _value(node[1])
        return lambda data, out: out.write(_text(value(data)))
    if kind == "block":
        parts = [_writer(part) for part in node[1]]

        def block(data: dict, out: Output) -> None:
            for part in parts:
                part(data, out)

        return block
    if kind == "generation":
        body = _writer(node[1])

        def generation(data: dict, out: Output) -> None:
            start = out.size
            body(data, out)
            out.spans.append((start, out.size))

        return generation
    if kind == "if":
        test, then, other = _value(node[1]), _writer(node[2]), _writer(node[3])
        return lambda data, out: then(data, out) if test(data) else other(data, out)
    name, items, body = node[1], _value(node[2]), _writer(node[3])

    def loop(data: dict, out: Output) -> None:
        found = items(data)
        for item in found if isinstance(found, list) else []:
            body({**data, name: item}, out)

    return loop


@lru_cache(maxsize=16)
def compile_template(template: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from data to the rendered text and its learned ranges, in code points."""
    write = _writer(fold(parse(template)))

    def render(data: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(data, out)
        return "".join(out.parts), out.spans

    return render


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``learned``.

    Needs the columns ``conv_id``, ``turn``, ``role`` and ``text``, and ignores others.  Turns
    are ordered by ``turn``, then role and text, nulls first; repeated rows stay.  A null
    role or text is empty.  ``learned`` lists the ranges of ``formatted``, in code points,
    that count for the loss.  A bad template fails here, before any task runs.
    """
    compile_template(template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                done = [render({"turns": turns}) for turns in rows.column("turns").to_pylist()]
                spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in done]
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("conv_id"), pa.array([text for text, _ in done], pa.string()), pa.array(spans, kind)],
                    ["conv_id", "formatted", "learned"],
                )

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(run, "conv_id long, formatted string, learned array<struct<start:long,end:long>>")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a conversation formatted with ``TEMPLATE``."""
    turns = []
    for part in formatted.split(CLOSE + "\n")[:-1]:
        role, _, text = part.removeprefix(OPEN).partition(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read the output of ``format_conversations`` (with the default template) back.

    Returns ``conv_id``, ``turns`` (role and text of each), ``learned`` (the unescaped text
    under the loss, end to end) and ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": role, "text": text} for role, text in parse_turns(t)] for t in texts]
            learned = [
                "".join(unescape(t[s["start"] : s["end"]]) for s in spans)
                for t, spans in zip(texts, batch.column("learned").to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, kind), pa.array(learned, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["conv_id", "turns", "learned", "formatted_chars"],
            )

    ddl = "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "learned").mapInArrow(run, ddl)
