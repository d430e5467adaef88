"""A small sandboxed template language for chat prompts.

    {{ expression }}                                   puts out a text
    {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}           marks what a model is trained on

Expressions have names, fields (``message.role``), texts, numbers, ``+``,
comparisons, ``and``, ``or``, ``not`` and calls of the functions given. Nothing
else can be reached from a template. A template becomes a tree in which constant
parts are computed once, and then Python closures that yield text piece by piece,
so that a conversation of any length is rendered as a stream.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator

Piece = tuple[str, bool]  # a text, and whether it is trained on
Render = Callable[[dict, bool], Iterator[Piece]]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge}


class TemplateError(ValueError):
    """The template is not in the language."""


class Constant:
    """A value known when the template is compiled."""

    def __init__(self, value):
        self.value = value

    def __call__(self, scope: dict):
        return self.value


def _folded(function: Callable, parts: list) -> Callable:
    """``function`` of the values of ``parts``; computed now where all are constant."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(function(*(part.value for part in parts)))
    return lambda scope: function(*(part(scope) for part in parts))


def expression(source: str, functions: dict[str, Callable]) -> Callable:
    """A closure that computes ``source`` from the names in scope."""

    def build(node: ast.AST) -> Callable:
        match node:
            case ast.Constant(value=str() | int() | float() | None as value):
                return Constant(value)
            case ast.Name(id=name):
                return lambda scope: scope[name]
            case ast.Attribute(value=of, attr=field):
                of = build(of)
                return lambda scope: of(scope)[field]
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return _folded(operator.add, [build(left), build(right)])
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
                return _folded(_COMPARE[type(op)], [build(left), build(right)])
            case ast.UnaryOp(op=ast.Not(), operand=of):
                return _folded(operator.not_, [build(of)])
            case ast.BoolOp(op=op, values=values):
                decide = all if isinstance(op, ast.And) else any
                return _folded(lambda *found: decide(found), [build(value) for value in values])
            case ast.Call(func=ast.Name(id=name), args=args, keywords=[]) if name in functions:
                return _folded(functions[name], [build(arg) for arg in args])
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    try:
        return build(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source!r}") from error


def _sequence(parts: list) -> Render:
    """Parts one after the other; adjacent constant texts are joined."""
    joined: list = []
    for part in parts:
        if isinstance(part, str) and joined and isinstance(joined[-1], str):
            joined[-1] += part
        elif part != "":
            joined.append(part)

    def render(scope: dict, trained: bool) -> Iterator[Piece]:
        for part in joined:
            if isinstance(part, str):
                yield part, trained
            else:
                yield from part(scope, trained)

    return render


def _output(value: Callable):
    if isinstance(value, Constant):
        return str(value.value)

    def render(scope: dict, trained: bool) -> Iterator[Piece]:
        yield str(value(scope)), trained

    return render


def _loop(name: str, items: Callable, body: Render) -> Render:
    def render(scope: dict, trained: bool) -> Iterator[Piece]:
        for item in items(scope):
            yield from body({**scope, name: item}, trained)

    return render


def _choice(branches: list[tuple[Callable, Render]]) -> Render:
    """The first branch whose condition holds; branches that can never be taken are left out."""
    open_ = [(test, body) for test, body in branches if not isinstance(test, Constant) or test.value]

    def render(scope: dict, trained: bool) -> Iterator[Piece]:
        for test, body in open_:
            if test(scope):
                yield from body(scope, trained)
                return

    return render


def compile_template(source: str, functions: dict[str, Callable] | None = None) -> Render:
    """Compile ``source``; the result takes a scope and yields (text, trained on) pieces."""
    functions = functions or {}
    tokens, at = [], 0
    for tag in _TAG.finditer(source):
        tokens += [("text", source[at : tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    tokens.append(("text", source[at:]))
    tokens.reverse()

    def block(*ends: str) -> tuple[Render, str]:
        """Parts up to one of the tags ``ends``, and that tag."""
        parts = []
        while tokens:
            kind, text = tokens.pop()
            if kind == "text":
                parts.append(text)
            elif kind == "value":
                parts.append(_output(expression(text, functions)))
            elif text.split(" ")[0] in ends:
                return _sequence(parts), text
            elif loop := re.fullmatch(r"for (\w+) in (.+)", text):
                parts.append(_loop(loop[1], expression(loop[2], functions), block("endfor")[0]))
            elif text == "generation":
                body = block("endgeneration")[0]
                parts.append(lambda scope, trained, body=body: body(scope, True))
            elif text.startswith("if "):
                branches, test = [], text[3:]
                while True:
                    body, end = block("elif", "else", "endif")
                    branches.append((expression(test, functions), body))
                    if end == "endif":
                        break
                    test = end[5:] if end.startswith("elif ") else "1"
                parts.append(_choice(branches))
            else:
                raise TemplateError(f"unknown tag: {text}")
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return _sequence(parts), ""

    return block()[0]
