"""Conversations as training text with loss spans, and back.

The template marks every turn. Control strings inside the turns' own texts are
broken up by a backslash, so no text can pose as a mark and the original can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.llm.template import compile_template
from haat.llm.text import map_rows

CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

TEMPLATE = (
    "{% for turn in turns %}"
    "{% if turn.role == 'user' %}[INST] {{ turn.text | escape }} [/INST]"
    "{% elif turn.role == 'assistant' %}<s>{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
    "{% else %}<<SYS>>{{ turn.role | escape }}<</SYS>>{{ turn.text | escape }}</s>{% endif %}"
    "{% endfor %}")

TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<assistant>.*?)</s>"
    r"|<<SYS>>(?P<role>.*?)<</SYS>>(?P<text>.*?)</s>", re.S)

_TO_BREAK = re.compile(r"\\|(?=" + "|".join(map(re.escape, CONTROLS)) + ").", re.S)
_ESCAPED = re.compile(r"\\(\\?)")


def escape(text: str) -> str:
    """``text`` with every backslash doubled and one put after the first character of each control string."""
    return _TO_BREAK.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = []
    for found in TURN.finditer(formatted):
        if found["role"] is not None:
            turns.append((unescape(found["role"]), unescape(found["text"])))
        else:
            turns.append((found.lastgroup, unescape(found[found.lastgroup])))
    return turns


def format_conversations(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans`` in code points.

    ``rows`` holds conv_id, turn, role and text. Turns are ordered by turn, null
    first, and equal turns by role and text; repeated rows stay repeated turns.
    Null roles and texts count as empty, and rows with a null conv_id form one
    conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def start():
        render = compile_template(template, {"escape": escape})

        def work(conversations):
            for row in conversations:
                text, spans = render(turns=row["turns"])
                yield row["conv_id"], text, [{"start": a, "end": b} for a, b in spans]

        return work

    kind = rows.schema["conv_id"].dataType.simpleString()
    return map_rows(whole, f"conv_id {kind}, formatted string, loss_spans array<struct<start:long,end:long>>", start)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turn counts, digests and loss lengths.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the original text under the loss spans.
    """

    def start():
        def work(rows):
            for row in rows:
                text = row["formatted"]
                turns = read_turns(text)
                loss = "".join(unescape(text[span["start"]:span["end"]]) for span in row["loss_spans"])
                yield (row["conv_id"], len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                       len(loss), _sha256(loss), len(text))

        return work

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return map_rows(formatted, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                               "loss_sha256 string, formatted_chars long", start)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
