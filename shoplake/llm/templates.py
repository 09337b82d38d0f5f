"""A small template language for chat formats, compiled to Python closures.

Templates hold text and three kinds of tags:

- ``{{ expression }}`` writes a value;
- ``{% for name in expression %} ... {% endfor %}`` and ``{% if expression %} ... {% elif expression %} ...
  {% else %} ... {% endif %}``;
- ``{% generation %} ... {% endgeneration %}`` marks what the model is to learn to write.

Expressions are names, fields (``message.role``), strings, whole numbers, ``==``, ``!=``, ``not``, ``and``,
``or``, ``+`` on strings, brackets and the filters ``| escape`` and ``| trim``.  There are no calls, no
assignments and no access to Python objects, so a template can read its input and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any

Value = Callable[[Mapping[str, Any]], Any]
Writer = Callable[[Mapping[str, Any], "Output"], None]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|(\w+)|(==|!=|[.|()+]))")
_QUOTED = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is not written in this language."""


def escape(text: str) -> str:
    """Make sure that a text holds no ``<|``, which starts every control string; undone by ``unescape``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


_FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip}


class Output:
    """Rendered text, and the stretches of it that are marked for generation."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.marked: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class _Expression:
    """Parser of one expression into a tree of tuples: ("text", value), ("name", name), ("field", tree, name),
    ("filter", tree, name) and (operator, tree, ...)."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at = 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((("text", "number", "word", "sign")[found.lastindex - 1], found[found.lastindex]))
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def tree(self) -> tuple:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.take("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.joined()
        while sign := self.take("==", "!="):
            tree = (sign, tree, self.joined())
        return tree

    def joined(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.atom()
        while sign := self.take(".", "|"):
            kind, name = self.tokens.pop(0) if self.tokens else ("", "")
            if kind != "word" or (sign == "|" and name not in _FILTERS):
                raise TemplateError(f"unknown name {name!r} after {sign!r}")
            tree = ("field" if sign == "." else "filter", tree, name)
        return tree

    def atom(self) -> tuple:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return tree
        kind, token = self.tokens.pop(0) if self.tokens else ("", "")
        if kind == "text":
            return ("text", re.sub(r"\\(.)", lambda m: _QUOTED.get(m[1], m[1]), token[1:-1], flags=re.DOTALL))
        if kind == "number":
            return ("text", int(token))
        if kind == "word":
            return ("name", token)
        raise TemplateError(f"unexpected {token!r}")


def _fold(tree: tuple) -> tuple:
    """Replace every part without names by its value."""
    if tree[0] in ("text", "name"):
        return tree
    tree = tuple(_fold(x) if isinstance(x, tuple) else x for x in tree)
    if all(x[0] == "text" for x in tree[1:] if isinstance(x, tuple)):
        return ("text", _value(tree)({}))
    return tree


def _value(tree: tuple) -> Value:
    """The closure that computes an expression."""
    kind, *parts = tree
    if kind == "text":
        return lambda names, value=parts[0]: value
    if kind == "name":
        return lambda names, name=parts[0]: names.get(name)
    first = _value(parts[0])
    if kind == "field":
        return lambda names, name=parts[1]: (first(names) or {}).get(name)
    if kind == "filter":
        change = _FILTERS[parts[1]]
        return lambda names: change(_text(first(names)))
    if kind == "not":
        return lambda names: not first(names)
    second = _value(parts[1])
    return {
        "or": lambda names: first(names) or second(names),
        "and": lambda names: first(names) and second(names),
        "==": lambda names: first(names) == second(names),
        "!=": lambda names: first(names) != second(names),
        "+": lambda names: _text(first(names)) + _text(second(names)),
    }[kind]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _block(pieces: list[tuple[str, str]], ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Parse pieces up to one of the closing tags: the nodes, and the closing tag."""
    nodes: list[tuple] = []
    while pieces:
        kind, body = pieces.pop(0)
        word, _, rest = body.strip().partition(" ")
        if kind == "text":
            nodes.append(("write", ("text", body)))
        elif kind == "value":
            nodes.append(("write", _fold(_Expression(body).tree())))
        elif word in ends:
            return nodes, body.strip()
        elif word == "generation":
            nodes.append(("generation", _block(pieces, ("endgeneration",))[0]))
        elif word == "for":
            found = re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.DOTALL)
            if not found:
                raise TemplateError(f"cannot read {body!r}")
            source = _fold(_Expression(found[2]).tree())
            nodes.append(("for", found[1], source, _block(pieces, ("endfor",))[0]))
        elif word == "if":
            cases, end = [], "elif " + rest
            while end != "endif":
                test = ("text", True) if end == "else" else _fold(_Expression(end.removeprefix("elif")).tree())
                inner, end = _block(pieces, ("endif",) if end == "else" else ("elif", "else", "endif"))
                cases.append((test, inner))
            nodes.append(("if", cases))
        else:
            raise TemplateError(f"unknown tag {body.strip()!r}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return nodes, ""


def _writers(nodes: list[tuple]) -> Writer:
    """The closure that writes a list of nodes; neighbouring constants become one text."""
    steps: list[Writer] = []
    constant = ""
    for node in [*nodes, None]:
        if node and node[0] == "write" and node[1][0] == "text":
            constant += _text(node[1][1])
            continue
        if constant:
            steps.append(lambda names, out, text=constant: out.write(text))
            constant = ""
        if node:
            steps.append(_writer(node))

    def write(names: Mapping[str, Any], out: Output) -> None:
        for step in steps:
            step(names, out)

    return write


def _writer(node: tuple) -> Writer:
    if node[0] == "write":
        value = _value(node[1])
        return lambda names, out: out.write(_text(value(names)))
    if node[0] == "generation":
        inner = _writers(node[1])

        def mark(names: Mapping[str, Any], out: Output) -> None:
            start = out.length
            inner(names, out)
            out.marked.append((start, out.length))

        return mark
    if node[0] == "for":
        name, source, body = node[1], _value(node[2]), _writers(node[3])

        def repeat(names: Mapping[str, Any], out: Output) -> None:
            for item in source(names) or ():
                body({**names, name: item}, out)

        return repeat
    cases = [(_value(test), _writers(inner)) for test, inner in node[1]]

    def choose(names: Mapping[str, Any], out: Output) -> None:
        for test, inner in cases:
            if test(names):
                return inner(names, out)

    return choose


def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """Compile a template to a function of its input names.

    The function returns the text and the (start, end) of each stretch marked for generation.  Raises
    ``TemplateError`` when the template has a mistake.
    """
    pieces: list[tuple[str, str]] = []
    at = 0
    for tag in _TAG.finditer(source):
        pieces.append(("text", source[at : tag.start()]))
        pieces.append(("value", tag[1]) if tag[1] is not None else ("tag", tag[2]))
        at = tag.end()
    pieces.append(("text", source[at:]))
    write = _writers(_block(pieces, ())[0])

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(names, out)
        return "".join(out.parts), out.marked

    return render
