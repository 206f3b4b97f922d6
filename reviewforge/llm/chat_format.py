"""Format conversations with a small template language, and read them back.

A template is parsed into a syntax tree, its constant parts are folded, and the rest becomes
Python closures, so no template text is looked at while rows are rendered::

    text        {{ expression }}        {% for name in expression %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}

Expressions know strings, whole numbers, names, ``a.b``, ``a[b]``, ``a + b``, ``==``, ``!=``, ``not``,
``and``, ``or``, brackets and ``a | filter``.  They reach only the messages, the variables of
loops and the filters below: no calls, no attributes of Python objects.  What a generation block
renders is marked, to tell a trainer which text the model should learn to write.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns between control strings; texts are escaped, so they can hold such strings themselves.
CHAT_TEMPLATE = ("{% for message in messages %}<|im_start|>{{ message.role | line | escape }}\n"
                 "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
                 "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.\[\]()|+]))")
_BINARY = {"==": operator.eq, "!=": operator.ne, "+": operator.add}


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more into those that look escaped already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def to_line(text: str) -> str:
    """Write line feeds as ``\\n`` and backslashes twice."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def from_line(text: str) -> str:
    """Undo ``to_line``."""
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "line": to_line, "trim": str.strip}


class TemplateError(ValueError):
    """The template is not in the language."""


class Rendering:
    """Text rendered so far and the spans of it that generation blocks wrote."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class _Expression:
    """Parse one expression into tuples: (kind, parts...)."""

    def __init__(self, source: str) -> None:
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found.lastindex and (found.lastindex, found[found.lastindex]))
            at = found.end()
        self.at = 0

    def take(self, *words: str) -> str | None:
        """The next token, if it is an operator or keyword among ``words``."""
        if self.at < len(self.tokens) and self.tokens[self.at][0] > 2 and self.tokens[self.at][1] in words:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, word: str) -> None:
        if not self.take(word):
            raise TemplateError(f"{word!r} is missing in {self.source!r}")

    def name(self) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != 3:
            raise TemplateError(f"a name is missing in {self.source!r}")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def whole(self) -> tuple:
        tree = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"{self.source!r} goes on after its end")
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
        if self.take("not"):
            return ("not", self.negated())
        tree = self.sum()
        sign = self.take("==", "!=")
        return (sign, tree, self.sum()) if sign else tree

    def sum(self) -> tuple:
        tree = self.item()
        while self.take("+"):
            tree = ("+", tree, self.item())
        return tree

    def item(self) -> tuple:
        if self.take("("):
            tree = self.either()
            self.need(")")
        elif self.at < len(self.tokens) and self.tokens[self.at][0] < 3:
            kind, text = self.tokens[self.at]
            tree = ("value", int(text) if kind == 2 else from_line(text[1:-1]))
            self.at += 1
        else:
            tree = ("name", self.name())
        while sign := self.take(".", "[", "|"):
            if sign == "[":
                tree = ("part", tree, self.either())
                self.need("]")
            elif sign == ".":
                tree = ("part", tree, ("value", self.name()))
            else:
                tree = ("filter", tree, self.name())
                if tree[2] not in FILTERS:
                    raise TemplateError(f"no filter {tree[2]!r}")
        return tree


def parse_template(source: str) -> list[tuple]:
    """The syntax tree of a template: a list of statements."""
    parts, at = [], 0
    for tag in _TAG.finditer(source):
        parts += [("text", source[at:tag.start()]), ("show", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    parts = iter([*parts, ("text", source[at:]), ("tag", "")])

    def block(*ends: str) -> tuple[list[tuple], str]:
        found = []
        for kind, text in parts:
            word, _, rest = text.partition(" ")
            if kind == "text":
                found.append(("show", ("value", text)))
            elif kind == "show":
                found.append(("show", _Expression(text).whole()))
            elif word in ends:
                return found, text
            elif word == "for":
                expression = _Expression(rest)
                name = expression.name()
                expression.need("in")
                found.append(("for", name, expression.whole(), block("endfor")[0]))
            elif word == "if":
                found.append(branches(rest))
            elif word == "generation":
                found.append(("generation", block("endgeneration")[0]))
            else:
                break
        raise TemplateError(f"{' or '.join(filter(None, ends)) or 'the end'} is missing")

    def branches(condition: str) -> tuple:
        body, end = block("elif", "else", "endif")
        word, _, rest = end.partition(" ")
        other = [branches(rest)] if word == "elif" else block("endif")[0] if word == "else" else []
        return ("if", _Expression(condition).whole(), body, other)

    return block("")[0]


def fold(tree: tuple) -> tuple:
    """An expression with its constant parts worked out."""
    if tree[0] in ("value", "name"):
        return tree
    tree = tuple(fold(part) if isinstance(part, tuple) else part for part in tree)
    if all(part[0] == "value" for part in tree[1:] if isinstance(part, tuple)):
        return ("value", _function(tree)({}))
    return tree


def fold_block(block: list[tuple]) -> list[tuple]:
    """Statements with constants folded, dead branches dropped and neighbouring texts joined."""
    found: list[tuple] = []
    for statement in block:
        kind = statement[0]
        if kind == "if":
            condition, body, other = fold(statement[1]), fold_block(statement[2]), fold_block(statement[3])
            made = (body if condition[1] else other) if condition[0] == "value" else [("if", condition, body, other)]
        elif kind == "for":
            made = [("for", statement[1], fold(statement[2]), fold_block(statement[3]))]
        elif kind == "generation":
            made = [("generation", fold_block(statement[1]))]
        else:
            made = [("show", fold(statement[1]))]
        for new in made:
            texts = [x[1][1] for x in (*found[-1:], new) if x[0] == "show" and x[1][0] == "value"]
            if len(texts) == 2:
                found[-1] = ("show", ("value", "".join(map(str, texts))))
            elif texts != [""] or new[0] != "show" or new[1][0] != "value":
                found.append(new)
    return found


def _part(whole: object, key: object) -> object:
    if isinstance(whole, dict) and isinstance(key, str) or isinstance(whole, list) and isinstance(key, int):
        return whole[key]
    raise TemplateError("only fields of messages and numbered items of lists can be read")


def _function(tree: tuple) -> Callable[[dict], object]:
    """The closure that gives an expression's value for the variables of a scope."""
    kind = tree[0]
    if kind == "value":
        return lambda scope: tree[1]
    if kind == "name":
        return operator.itemgetter(tree[1])
    first = _function(tree[1])
    if kind == "not":
        return lambda scope: not first(scope)
    if kind == "filter":
        change = FILTERS[tree[2]]
        return lambda scope: change(first(scope))
    second = _function(tree[2])
    if kind == "and":
        return lambda scope: first(scope) and second(scope)
    if kind == "or":
        return lambda scope: first(scope) or second(scope)
    combine = _part if kind == "part" else _BINARY[kind]
    return lambda scope: combine(first(scope), second(scope))


def _names(tree: tuple) -> set[str]:
    return {tree[1]} if tree[0] == "name" else set().union(*(_names(part) for part in tree[1:] if isinstance(part, tuple)))


def _writer(block: list[tuple], known: frozenset[str]) -> Callable[[dict, Rendering], None]:
    """The closure that renders statements in which the names ``known`` have a value."""
    steps = []
    for statement in block:
        kind, *parts = statement
        expression = {"for": 1, "generation": None}.get(kind, 0)
        if expression is not None and (unknown := _names(parts[expression]) - known):
            raise TemplateError(f"unknown: {', '.join(sorted(unknown))}")
        steps.append({"show": _shower, "if": _chooser, "for": _looper, "generation": _marker}[kind](*parts, known))

    def write(scope: dict, out: Rendering) -> None:
        for step in steps:
            step(scope, out)
    return write


def _shower(expression: tuple, known: frozenset[str]) -> Callable[[dict, Rendering], None]:
    if expression[0] == "value":
        text = str(expression[1])
        return lambda scope, out: out.write(text)
    value = _function(expression)
    return lambda scope, out: out.write(str(value(scope)))


def _chooser(condition: tuple, body: list[tuple], other: list[tuple], known: frozenset[str]) -> Callable[[dict, Rendering], None]:
    holds, yes, no = _function(condition), _writer(body, known), _writer(other, known)
    return lambda scope, out: (yes if holds(scope) else no)(scope, out)


def _looper(name: str, items: tuple, body: list[tuple], known: frozenset[str]) -> Callable[[dict, Rendering], None]:
    every, write = _function(items), _writer(body, known | {name, "loop"})

    def loop(scope: dict, out: Rendering) -> None:
        values = every(scope)
        for k, value in enumerate(values):
            write(scope | {name: value, "loop": {"index": k + 1, "first": k == 0, "last": k == len(values) - 1}}, out)
    return loop


def _marker(body: list[tuple], known: frozenset[str]) -> Callable[[dict, Rendering], None]:
    write = _writer(body, known)

    def mark(scope: dict, out: Rendering) -> None:
        start = out.length
        write(scope, out)
        out.generated.append((start, out.length))
    return mark


def compile_template(source: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to their text and the (start, stop) of what generation blocks wrote, in code points."""
    write = _writer(fold_block(parse_template(source)), frozenset({"messages"}))

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Rendering()
        write({"messages": messages}, out)
        return "".join(out.pieces), out.generated
    return render


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """(conv_id, formatted, generated) for every conversation of (conv_id, turn, role, text).

    Messages go by turn, null first, and turns of one number by role and text.  Null roles and texts
    are empty.  Repeated rows are messages each; rows without a conv_id are one conversation.  ``generated``
    holds the (start, stop) of text to learn.  A conversation is one text, so a task holds it whole.
    Other columns are ignored; an empty table gives an empty result.
    """
    compile_template(template)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                made = [write(messages) for messages in part.column("messages").to_pylist()]
                spans = [[{"start": a, "stop": b} for a, b in generated] for _, generated in made]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([text for text, _ in made], pa.string()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))], ["conv_id", "formatted", "generated"])

    message = F.struct("turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    return (turns.groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
            .mapInArrow(render, "conv_id long, formatted string, generated array<struct<start: long, stop: long>>"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """(conv_id, formatted, messages, learnt) of rows that ``format_conversations`` made with ``CHAT_TEMPLATE``.

    ``messages`` are the roles and texts as they were before; ``learnt`` is the text to learn, joined without anything between.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            messages = [[{"role": from_line(unescape(role)), "text": unescape(said)} for role, said in _TURN.findall(text)] for text in texts]
            learnt = ["".join(unescape(text[span["start"]:span["stop"]]) for span in spans)
                      for text, spans in zip(texts, batch.column("generated").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("formatted"), pa.array(messages, message),
                                              pa.array(learnt, pa.string())], ["conv_id", "formatted", "messages", "learnt"])

    return formatted.mapInArrow(read, "conv_id long, formatted string, messages array<struct<role: string, text: string>>, learnt string")


def format_report(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return digests of their turns and of the text to learn."""
    back = read_conversations(format_conversations(turns))
    spoken = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
