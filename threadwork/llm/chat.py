"""Format conversations with chat templates, marking the text a model learns from.

A template is parsed into a syntax tree, constants are folded, and the tree
becomes Python closures. The language is a small, safe part of the usual one:

* ``{{ expression }}`` writes a value;
* ``{% for x in xs %} ... {% endfor %}``, with ``loop.first``, ``loop.last``,
  ``loop.index`` and ``loop.index0`` inside; ``{% if %} / {% elif %} / {% else %} /
  {% endif %}``; ``{% set name = expression %}``, inside a loop for one round of it;
* ``{% generation %} ... {% endgeneration %}`` marks text to learn from;
* ``{# comment #}``, and a ``-`` inside any bracket removes the white space beside it;
* expressions have strings, whole numbers, names, ``true false none``, ``a.b`` and
  ``a['b']`` on mappings, ``+ % == != in and or not``, ``a if b else c``,
  ``is defined``, ``is none`` and their opposites, brackets, the filters below and
  ``raise_exception('reason')``;
* of ``messages``, ``messages[0]`` and ``messages[1:]``.

Nothing else can be called or reached, so templates from others are safe to run.
What the language lacks raises a :class:`TemplateError`, and so does an item of
something that has none; a name without a value is written as an empty text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

#: Turns between control strings; the text of assistant turns is marked for learning.
MARKED_TURNS = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape | one_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")

BREAK = "<|line|>"


def escape(text: str) -> str:
    """Put one more backslash between < and |, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape,
    "one_line": lambda text: text.replace("\n", BREAK),  # after escape, reversible
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}

Piece = tuple[str, bool]
Values = dict[str, object]


class TemplateError(ValueError):
    """The template is not in the language, or asks for what there is not."""


class Messages:
    """Messages that are read while they are formatted; only the first is kept."""

    def __init__(self, messages: Iterable[dict]):
        self.rest = iter(messages)
        self.first = next(self.rest, None)
        self.read = False

    def __bool__(self) -> bool:
        return self.first is not None

    def __iter__(self) -> Iterator[dict]:
        return chain(() if self.first is None else (self.first,), self.after_first())

    def after_first(self) -> Iterator[dict]:
        if self.read:
            raise TemplateError("messages can be gone through only once")
        self.read = True
        return self.rest


# -- expressions: ("const", value) or ("get", closure) ------------------------

_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|+%:()\[\]]))""")


class _Expression:
    """Recursive descent over one expression's tokens; constants are folded on the way."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens):
            kind, text = self.tokens[self.at]
            if kind > 2 and text in wanted:
                self.at += 1
                return text
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing")

    def whole(self) -> tuple:
        node = self.chosen()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def chosen(self) -> tuple:
        node = self.either()
        if not self.take("if"):
            return node
        test = self.either()
        self.need("else")
        return _choose(test, node, self.chosen())

    def either(self) -> tuple:
        node = self.both()
        while self.take("or"):
            node = _choose(node, node, self.both())
        return node

    def both(self) -> tuple:
        node = self.negated()
        while self.take("and"):
            node = _choose(node, self.negated(), node)
        return node

    def negated(self) -> tuple:
        if self.take("not"):
            return _apply(lambda a: not a, self.negated())
        return self.compared()

    def compared(self) -> tuple:
        node = self.added()
        while sign := self.take("==", "!=", "in", "not", "is"):
            if sign == "is":
                opposite, word = self.take("not"), self.take("defined", "none")
                if not word:
                    raise TemplateError("after 'is' only 'defined' and 'none' are known")
                node = _apply((lambda a: a is None) if (word == "none") != bool(opposite) else
                              (lambda a: a is not None), node)
                continue
            if sign == "not":
                self.need("in")
            node = _apply(_TESTS[sign], node, self.added())
        return node

    def added(self) -> tuple:
        node = self.filtered()
        while sign := self.take("+", "%"):
            node = _apply(_add if sign == "+" else _remainder, node, self.filtered())
        return node

    def filtered(self) -> tuple:
        node = self.value()
        while self.take("|"):
            kind, name = self.tokens[self.at] if self.at < len(self.tokens) else (0, "")
            if kind != 3 or name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            self.at += 1
            node = _apply(lambda a, f=FILTERS[name]: f(_text(a)), node)
        return node

    def value(self) -> tuple:
        if self.take("("):
            node = self.chosen()
            self.need(")")
        else:
            if self.at >= len(self.tokens):
                raise TemplateError("a value is missing")
            kind, text = self.tokens[self.at]
            self.at += 1
            if kind == 1:
                node = ("const", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1]))
            elif kind == 2:
                node = ("const", int(text))
            elif kind == 3 and self.take("("):
                reason = _getter(self.chosen())
                self.need(")")
                if text != "raise_exception":
                    raise TemplateError(f"no function {text!r}")
                return "get", lambda values: _refuse(reason(values))
            elif kind == 3 and text.lower() in _CONSTANTS:
                node = ("const", _CONSTANTS[text.lower()])
            elif kind == 3:
                node = ("get", lambda values, name=text: values.get(name))
            else:
                raise TemplateError(f"unexpected {text!r}")
        while sign := self.take(".", "["):
            if sign == "[":
                key = self.chosen()
                if self.take(":"):
                    if key != ("const", 1):
                        raise TemplateError("the only part of messages is [1:]")
                    key = ("const", AFTER_FIRST)
                self.need("]")
            else:
                key = ("const", self.tokens[self.at][1] if self.at < len(self.tokens) else "")
                self.at += 1
            node = _apply(_item, node, key)
        return node


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _add(a: object, b: object) -> object:
    return a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b)


def _remainder(a: object, b: object) -> int:
    if not (isinstance(a, int) and isinstance(b, int) and b):
        raise TemplateError(f"no remainder of {a!r} by {b!r}")
    return a % b


def _within(a: object, b: object) -> bool:
    if isinstance(b, dict):
        return a in b
    if isinstance(b, str):
        return _text(a) in b
    raise TemplateError("'in' looks into texts and mappings only")


def _refuse(reason: object) -> None:
    raise TemplateError(_text(reason))


AFTER_FIRST = "1:"
_CONSTANTS = {"true": True, "false": False, "none": None}
_TESTS = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": _within, "not": lambda a, b: not _within(a, b)}


def _item(value: object, key: object) -> object:
    if isinstance(value, dict):
        return value.get(key)
    if isinstance(value, Messages) and key == AFTER_FIRST:
        return value.after_first()
    if isinstance(value, Messages) and key == 0:
        return value.first
    raise TemplateError(f"there is no item {key!r} of {type(value).__name__}")


def _choose(test: tuple, yes: tuple, no: tuple) -> tuple:
    """``yes`` or ``no``, whichever ``test`` asks for; the other is not worked out."""
    if test[0] == "const":
        return yes if test[1] else no
    if_so, if_not, ask = _getter(yes), _getter(no), test[1]
    if yes is test:
        return "get", lambda values: ask(values) or if_not(values)
    if no is test:
        return "get", lambda values: ask(values) and if_so(values)
    return "get", lambda values: if_so(values) if ask(values) else if_not(values)


def _apply(function: Callable, *nodes: tuple) -> tuple:
    if all(kind == "const" for kind, _ in nodes):
        return "const", function(*(value for _, value in nodes))
    gets = [_getter(n) for n in nodes]
    if len(gets) == 1:
        return "get", lambda values, a=gets[0]: function(a(values))
    return "get", lambda values, a=gets[0], b=gets[1]: function(a(values), b(values))


def _getter(node: tuple) -> Callable[[Values], object]:
    kind, value = node
    return value if kind == "get" else lambda values: value


# -- statements: a tree of tuples, then closures -------------------------------

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)


def _parts(source: str) -> list[str]:
    """Texts and tags in turn, after tags with ``-`` took the white space beside them."""
    parts = _TAG.split(source)
    for i in range(1, len(parts), 2):
        tag = parts[i]
        if tag[2] == "-":
            parts[i - 1], tag = parts[i - 1].rstrip(), tag[:2] + tag[3:]
        if tag[-3] == "-":
            parts[i + 1], tag = parts[i + 1].lstrip(), tag[:-3] + tag[-2:]
        parts[i] = "" if tag.startswith("{#") else tag
    return parts


def _parse(parts: list[str], ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Statements up to a tag in ``ends``, which is returned; ``parts`` is used up from its end."""
    tree: list[tuple] = []
    while parts:
        part = parts.pop()
        if part.startswith("{{"):
            node = _Expression(part[2:-2]).whole()
            tree.append(("text", _text(node[1])) if node[0] == "const" else ("value", node[1]))
        elif part.startswith("{%"):
            tag = part[2:-2].strip()
            word, _, rest = tag.partition(" ")
            if word in ends:
                return tree, tag
            if word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
                body, _ = _parse(parts, ("endfor",))
                tree.append(("for", m[1], _getter(_Expression(m[2]).whole()), body))
            elif word == "set" and (m := re.fullmatch(r"(\w+)\s*=(.+)", rest, re.DOTALL)):
                tree.append(("set", m[1], _getter(_Expression(m[2]).whole())))
            elif word == "generation":
                tree.append(("generation", _parse(parts, ("endgeneration",))[0]))
            elif word == "if":
                branches, tag = [], "if " + rest
                while not tag.startswith("endif"):
                    test = ("const", True) if tag == "else" else _Expression(tag.partition(" ")[2]).whole()
                    body, tag = _parse(parts, ("elif", "else", "endif"))
                    branches.append((test, body))
                tree.append(("if", branches))
            else:
                raise TemplateError(f"unknown tag {tag!r}")
        elif part:
            tree.append(("text", part))
    if ends:
        raise TemplateError(f"{ends[-1]!r} is missing")
    return tree, ""


def _fold(tree: list[tuple]) -> list[tuple]:
    """Join neighbouring texts and settle tests on constants."""
    out: list[tuple] = []
    for node in tree:
        if node[0] == "if":
            branches = []
            for test, body in node[1]:
                if test[0] == "get" or test[1]:
                    branches.append((test, _fold(body)))
                if test[0] == "const" and test[1]:
                    break
            new = branches[0][1] if branches and branches[0][0][0] == "const" else [("if", branches)] * bool(branches)
        elif node[0] in ("for", "generation"):
            new = [(*node[:-1], _fold(node[-1]))]
        else:
            new = [node]
        for item in new:
            if item[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + item[1])
            else:
                out.append(item)
    return out


Render = Callable[[Values, bool], Iterator[Piece]]


def _closure(tree: list[tuple]) -> Render:
    steps = [_step(node) for node in tree]

    def run(values: Values, learn: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(values, learn)
    return run


def _step(node: tuple) -> Render:
    if node[0] == "text":
        return lambda values, learn, text=node[1]: iter(((text, learn),))
    if node[0] == "value":
        return lambda values, learn, get=node[1]: iter(((_text(get(values)), learn),))
    if node[0] == "set":
        def assign(values: Values, learn: bool) -> Iterator[Piece]:
            values[node[1]] = node[2](values)
            return iter(())
        return assign
    if node[0] == "generation":
        body = _closure(node[1])
        return lambda values, learn: body(values, True)
    if node[0] == "if":
        branches = [(_getter(test), _closure(body)) for test, body in node[1]]

        def choose(values: Values, learn: bool) -> Iterator[Piece]:
            for test, body in branches:
                if test(values):
                    return body(values, learn)
            return iter(())
        return choose
    _, name, items, body = node
    inside = _closure(body)

    def repeat(values: Values, learn: bool) -> Iterator[Piece]:
        rest, index = iter(items(values) or ()), 0
        item = next(rest, None)
        while item is not None:
            after = next(rest, None)
            loop = {"first": index == 0, "last": after is None, "index": index + 1, "index0": index}
            yield from inside({**values, name: item, "loop": loop}, learn)
            item, index = after, index + 1
    return repeat


def compile_template(source: str, given: Values | None = None) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """Make a template a function from messages to pieces of text, each with its learning mark.

    ``given`` has the values of other names, such as ``bos_token``.

    Messages are read one ahead while pieces are made, so a conversation of
    any length is formatted in little memory; a template can loop over
    ``messages`` once.
    """
    tree, _ = _parse(_parts(source)[::-1], ())
    run = _closure(_fold(tree))
    return lambda messages: run({**(given or {}), "messages": Messages(messages)}, False)


# -- Spark ---------------------------------------------------------------------

OUT_ROWS = 2000


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= OUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(turns: DataFrame, template: str = MARKED_TURNS, given: Values | None = None) -> DataFrame:
    """Format every conversation: rows (conv_id, part, text, learn), in order.

    ``turns`` has conv_id, turn, role and text. The texts of a conversation's
    parts, joined, are its formatted form; ``learn`` marks parts to learn
    from. Neighbouring unmarked pieces are one part. Turns are ordered by
    turn, then role and text, so equal numbers have a fixed order; null turns
    come first. A null role or text is empty. Rows with a null conv_id are one
    conversation. Repeated rows are turns of their own. Other columns are
    ignored; no rows give an empty result. ``given`` has values for other names
    in the template.
    """
    compile_template(template, given)  # report mistakes before any task runs
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("learn", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, given)

        def parts() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
                number, plain = 0, []
                for text, learn in render({"role": r[1] or "", "text": r[2] or ""} for r in rows):
                    if learn and plain or len(plain) >= 16:
                        yield conv, number, "".join(plain), False
                        number, plain = number + 1, []
                    if learn:
                        yield conv, number, text, True
                        number += 1
                    else:
                        plain.append(text)
                if plain:
                    yield conv, number, "".join(plain), False
        yield from _batches(parts(), schema)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id bigint, part int, text string, learn boolean"))


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Roles and texts of a conversation formatted with ``MARKED_TURNS``."""
    held = ""
    for part in parts:
        held += part
        while (end := held.find("<|im_end|>\n")) >= 0:
            role, _, text = held[len("<|im_start|>"):end].partition("\n")
            yield unescape(role.replace(BREAK, "\n")), unescape(text)
            held = held[end + len("<|im_end|>\n"):]


def digest_formatted(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum them up, one row each.

    ``parts`` is a result of :func:`format_conversations`, with its rows in
    the order it gave them. Returns conv_id, n_turns, turns_sha256 (of role,
    newline, text, newline for every turn), loss_chars and loss_sha256 (of all
    text to learn from) and formatted_chars.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
                turns, loss, sizes = hashlib.sha256(), hashlib.sha256(), [0, 0]

                def watched(rows=rows, loss=loss, sizes=sizes) -> Iterator[str]:
                    for _, text, learn in rows:
                        sizes[0] += len(text)
                        if learn:
                            learnt = unescape(text)
                            sizes[1] += len(learnt)
                            loss.update(learnt.encode())
                        yield text

                n = 0
                for role, text in read_turns(watched()):
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                yield conv, n, turns.hexdigest(), sizes[1], loss.hexdigest(), sizes[0]
        yield from _batches(digests(), schema)

    return parts.select("conv_id", "text", "learn").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
             "formatted_chars bigint")
