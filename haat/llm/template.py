"""A small sandboxed template language, compiled to Python closures.

Templates hold text, ``{{ expression }}``, ``{% for x in y %}``, ``{% if %}`` with
``elif`` and ``else``, and ``{% generation %}`` blocks, whose output positions are
reported so that a loss mask can be built. Expressions know names, keys of a row
(``turn.role``), strings, numbers, comparisons, ``and``, ``or``, ``not``, ``+`` and
``value | filter``. Nothing else can be reached: there are no calls, attributes of
Python objects or subscripts.

A template is parsed into a syntax tree, constant parts are folded, and what is
left becomes nested closures that only append strings.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b,
           ast.NotIn: lambda a, b: a not in b}


class TemplateError(ValueError):
    """The template uses something that the language does not have."""


@dataclass
class Output:
    """What one rendering has produced: parts of text, their length, and generated spans."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass
class Constant:
    """An expression whose value is known when the template is compiled."""

    value: object

    def __call__(self, names: dict) -> object:
        return self.value


Expression = Callable[[dict], object]
Block = Callable[[dict, Output], None]


def _fold(make: Callable, *parts: Expression) -> Expression:
    """The closure that applies ``make`` to the values of ``parts``, or its value if all are constant."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(make(*(part.value for part in parts)))
    return lambda names: make(*(part(names) for part in parts))


def _expression(node: ast.AST, filters: dict[str, Callable[[str], str]]) -> Expression:
    """Compile one expression node."""
    match node:
        case ast.Constant(value=str() | int() | None):
            return Constant(node.value)
        case ast.Name():
            return lambda names, key=node.id: names[key]
        case ast.Attribute():
            row = _expression(node.value, filters)
            return lambda names, key=node.attr: dict.__getitem__(row(names), key)
        case ast.BinOp(op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            return _fold(filters[name], _expression(node.left, filters))
        case ast.BinOp(op=ast.Add()):
            return _fold(lambda a, b: str(a) + str(b), _expression(node.left, filters), _expression(node.right, filters))
        case ast.UnaryOp(op=ast.Not()):
            return _fold(operator.not_, _expression(node.operand, filters))
        case ast.Compare(ops=[op]) if type(op) in COMPARE:
            return _fold(COMPARE[type(op)], _expression(node.left, filters), _expression(node.comparators[0], filters))
        case ast.BoolOp():
            whole = all if isinstance(node.op, ast.And) else any
            return _fold(lambda *values: whole(values), *(_expression(value, filters) for value in node.values))
        case ast.List() | ast.Tuple():
            return _fold(lambda *values: values, *(_expression(value, filters) for value in node.elts))
    raise TemplateError(f"not part of the template language: {ast.unparse(node)}")


class _Compiler:
    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]):
        self.pieces, self.at, self.filters = TAG.split(source), 0, filters

    def expression(self, source: str) -> Expression:
        try:
            return _expression(ast.parse(source.strip(), mode="eval").body, self.filters)
        except SyntaxError as error:
            raise TemplateError(f"not an expression: {source.strip()}") from error

    def sequence(self, *ends: str) -> tuple[Block, str]:
        """Blocks up to one of the tags in ``ends``, as one closure, and that tag."""
        steps: list[str | Block] = []

        def add(step: str | Block) -> None:
            if isinstance(step, str) and steps and isinstance(steps[-1], str):
                steps[-1] += step
            elif step != "":
                steps.append(step)

        tag = ""
        while self.at < len(self.pieces):
            piece = self.pieces[self.at]
            self.at += 1
            if piece.startswith("{{"):
                value = self.expression(piece[2:-2])
                add(str(value.value) if isinstance(value, Constant) else _show(value))
            elif piece.startswith("{%"):
                tag = piece[2:-2].strip()
                if tag.partition(" ")[0] in ends:
                    return _run(steps), tag
                add(self.block(tag))
                tag = ""
            else:
                add(piece)
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return _run(steps), tag

    def block(self, tag: str) -> str | Block:
        if loop := re.fullmatch(r"for (\w+) in (.+)", tag, re.S):
            name, rows = loop[1], self.expression(loop[2])
            body, _ = self.sequence("endfor")

            def repeat(names: dict, out: Output) -> None:
                for row in rows(names):
                    body(names | {name: row}, out)

            return repeat
        if tag == "generation":
            body, _ = self.sequence("endgeneration")

            def mark(names: dict, out: Output) -> None:
                start = out.length
                body(names, out)
                out.spans.append((start, out.length))

            return mark
        if tag.startswith("if "):
            test = self.expression(tag[3:])
            body, end = self.sequence("elif", "else", "endif")
            if end.startswith("elif "):
                other = self.block(end[2:])
            else:
                other = self.sequence("endif")[0] if end == "else" else _run([])
            if isinstance(test, Constant):
                return body if test.value else other
            return lambda names, out: body(names, out) if test(names) else other(names, out)
        raise TemplateError(f"unknown tag: {tag}")


def _show(value: Expression) -> Block:
    return lambda names, out: out.add(str(value(names)))


def _run(steps: list[str | Block]) -> Block:
    blocks = [(lambda names, out, text=s: out.add(text)) if isinstance(s, str) else s for s in steps]
    if len(blocks) == 1:
        return blocks[0]

    def run(names: dict, out: Output) -> None:
        for block in blocks:
            block(names, out)

    return run


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[..., tuple]:
    """A function that renders names into ``(text, generated spans)``, spans in code points."""
    body, _ = _Compiler(source, filters or {}).sequence()

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body(names, out)
        return "".join(out.parts), out.spans

    return render
