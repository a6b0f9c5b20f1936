"""A small, safe template language for chat formats.

``{{ expression }}`` prints a value, ``{% for x in xs %}``, ``{% if %}``, ``{% elif %}``, ``{% else %}`` and
``{% end %}`` control it, and ``{% generation %}`` ... ``{% end %}`` marks what a model should learn to say.
Expressions know names, fields (``turn.role``), strings, integers, ``==``, ``!=``, ``~`` (join), ``not``,
``and``, ``or``, brackets and the filters given to :func:`compile_template`. Nothing else can be reached:
no calls, no attributes of Python objects, no indexing.

A template is parsed into a tree, constant parts are folded, and the tree becomes nested closures.
Rendering is lazy, so a loop over an iterator never holds more than one item's text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

#: A printed text and whether it lies under the generation marker; None closes an item of the outermost loop.
Piece = tuple[str, bool] | None
TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[~|.()]))""")


class TemplateError(ValueError):
    """The template can't be parsed."""


class _Expression:
    """Recursive-descent parser of one expression into tuples such as ``("==", left, right)``."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            if not (m := TOKEN.match(source, at)):
                raise TemplateError(f"unexpected {source[at:at + 10]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] > 2 and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def next(self, kind: str = "") -> tuple[int, str]:
        if self.at >= len(self.tokens) or kind == "name" and self.tokens[self.at][0] != 3:
            raise TemplateError(f"a {kind or 'value'} is missing")
        self.at += 1
        return self.tokens[self.at - 1]

    def whole(self) -> tuple:
        tree = self.binary(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return tree

    def binary(self, level: int) -> tuple:
        levels = (("or",), ("and",), ("==", "!="), ("~",))
        if level == len(levels):
            return self.single()
        tree = self.binary(level + 1)
        while operator := self.take(*levels[level]):
            tree = (operator, tree, self.binary(level + 1))
        return tree

    def single(self) -> tuple:
        if self.take("not"):
            return ("not", self.single())
        if self.take("("):
            tree = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a ) is missing")
        else:
            kind, text = self.next()
            if kind == 4:
                raise TemplateError(f"unexpected {text!r}")
            tree = ("name", text) if kind == 3 else ("constant", text[1:-1] if kind == 1 else int(text))
        while mark := self.take(".", "|"):
            tree = ("field" if mark == "." else "filter", tree, self.next("name")[1])
        return tree


OPERATORS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "~": lambda a, b: f"{a}{b}",
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}


def _value(tree: tuple, filters: Mapping[str, Callable[[Any], Any]]) -> tuple[bool, Any]:
    """``(True, constant)`` or ``(False, closure of the variables)``."""
    kind = tree[0]
    if kind == "constant":
        return True, tree[1]
    if kind == "name":
        return False, lambda names, name=tree[1]: names.get(name, "")
    if kind == "field":
        _, owner = _value(tree[1], filters)
        if not callable(owner):
            raise TemplateError("a constant has no fields")
        return False, lambda names, field=tree[2]: x.get(field, "") if isinstance(x := owner(names), Mapping) else ""
    if kind == "filter" and tree[2] not in filters:
        raise TemplateError(f"unknown filter {tree[2]!r}")
    call, parts = (filters[tree[2]], tree[1:2]) if kind == "filter" else (OPERATORS[kind], tree[1:])
    known = [_value(part, filters) for part in parts]
    if all(constant for constant, _ in known):
        return True, call(*(value for _, value in known))
    closures = [(lambda names, value=value: value) if constant else value for constant, value in known]
    return False, lambda names: call(*(closure(names) for closure in closures))


def parse(source: str) -> list[tuple]:
    """The template's syntax tree: ``text``, ``print``, ``for``, ``if`` and ``generation`` nodes."""
    root: list[tuple] = []
    stack: list[tuple[str, list[tuple]]] = [("", root)]
    for k, part in enumerate(re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S)):
        body = stack[-1][1]
        if k % 2 == 0:
            if part:
                body.append(("text", part))
            continue
        inside = part[2:-2].strip()
        if part.startswith("{{"):
            body.append(("print", _Expression(inside).whole()))
            continue
        word, _, rest = inside.partition(" ")
        if word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest.strip(), re.S)):
            body.append(("for", m[1], _Expression(m[2]).whole(), own := []))
            stack.append((word, own))
        elif word == "if":
            body.append(("if", branches := [(_Expression(rest).whole(), [])]))
            stack.append((word, branches[0][1]))
        elif word in ("elif", "else") and stack[-1][0] == "if":
            stack.pop()
            branches = stack[-1][1][-1][1]
            branches.append((_Expression(rest).whole() if word == "elif" else ("constant", True), []))
            stack.append(("if", branches[-1][1]))
        elif word == "generation" and not rest:
            body.append((word, own := []))
            stack.append((word, own))
        elif word == "end" and not rest and len(stack) > 1:
            stack.pop()
        else:
            raise TemplateError(f"unexpected {part!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} has no end")
    return root


def _fold(nodes: list[tuple], filters: Mapping[str, Callable[[Any], Any]]) -> list[tuple]:
    """Print constants as text, decide constant conditions and join neighbouring texts."""
    folded: list[tuple] = []
    for node in nodes:
        kind, found = node[0], []
        if kind == "text":
            found = [node]
        elif kind == "print":
            constant, value = _value(node[1], filters)
            found = [("text", str(value))] if constant else [("print", value)]
        elif kind == "for":
            constant, items = _value(node[2], filters)
            if constant:
                raise TemplateError("a loop needs a variable")
            found = [("for", node[1], items, _fold(node[3], filters))]
        elif kind == "generation":
            found = [(kind, _fold(node[1], filters))]
        else:
            branches = []
            for condition, body in node[1]:
                constant, value = _value(condition, filters)
                if not constant:
                    branches.append((value, _fold(body, filters)))
                elif value:
                    branches.append((None, _fold(body, filters)))
                    break
            found = branches[0][1] if branches and branches[0][0] is None else [("if", branches)] if branches else []
        for own in found:
            if own[0] == "text" and folded and folded[-1][0] == "text":
                folded[-1] = ("text", folded[-1][1] + own[1])
            else:
                folded.append(own)
    return folded


Writer = Callable[[dict[str, Any], bool], Iterator[Piece]]


def _writer(nodes: list[tuple], outermost: bool) -> Writer:
    """One closure that writes the nodes in order."""

    def text(value: str) -> Writer:
        return lambda names, learnt: iter([(value, learnt)])

    def printed(value: Callable) -> Writer:
        return lambda names, learnt: iter([(str(value(names)), learnt)])

    def loop(name: str, items: Callable, body: Writer) -> Writer:
        def write(names, learnt):
            for item in items(names):
                yield from body(names | {name: item}, learnt)
                if outermost:
                    yield None
        return write

    def choice(branches: list[tuple[Callable | None, Writer]]) -> Writer:
        def write(names, learnt):
            for condition, body in branches:
                if condition is None or condition(names):
                    yield from body(names, learnt)
                    return
        return write

    made: list[Writer] = []
    for node in nodes:
        if node[0] == "text":
            made.append(text(node[1]))
        elif node[0] == "print":
            made.append(printed(node[1]))
        elif node[0] == "for":
            made.append(loop(node[1], node[2], _writer(node[3], False)))
        elif node[0] == "if":
            made.append(choice([(condition, _writer(body, outermost)) for condition, body in node[1]]))
        else:
            made.append(lambda names, learnt, body=_writer(node[1], outermost): body(names, True))

    def write(names, learnt):
        for own in made:
            yield from own(names, learnt)

    return write


def compile_template(source: str, filters: Mapping[str, Callable[[Any], Any]]) -> Callable[[dict[str, Any]], Iterator[Piece]]:
    """A function from variables to the pieces of the rendered text."""
    write = _writer(_fold(parse(source), filters), True)
    return lambda names: write(names, False)
