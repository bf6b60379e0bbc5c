"""Chat transcripts as training text that can be read back exactly.

A turn is written as ``### role: text</turn>``. Each rendered turn is parsed
again; where that doesn't give back the turn, because its text holds marks of
the template or backslashes, more of the text is escaped until it does.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>\n"
#: Roles whose text a model learns to write.
LEARNED = ("assistant",)

_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>\n))*)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
#: From none to all: texts stay readable unless they conflict with the template.
_CONFLICTS = (None, re.compile(r"\\|</turn>|### "), re.compile(r"[\\<#:]"))


def parse(text: str) -> list[tuple[str, str]]:
    """Turns (role, text) of a transcript; raises ValueError where it doesn't follow the template."""
    turns, at = [], 0
    while at < len(text):
        if not (turn := _TURN.match(text, at)):
            raise ValueError(f"no turn at character {at}")
        turns.append((_ESCAPED.sub(r"\1", turn[1]), _ESCAPED.sub(r"\1", turn[2])))
        at = turn.end()
    return turns


def render(role: str | None, text: str | None) -> tuple[str, str]:
    """A turn's head and its escaped text, which together with END parse back to the turn; null counts as empty."""
    role, text = role or "", text or ""
    for conflicts in _CONFLICTS:
        escape = (lambda s: s) if conflicts is None else (lambda s: conflicts.sub(lambda m: "\\" + m[0], s))
        head, body = f"{HEAD}{re.sub(r'[\\:]', lambda m: '\\' + m[0], role)}: ", escape(text)
        try:
            if parse(head + body + END) == [(role, text)]:
                return head, body
        except ValueError:
            pass
    raise ValueError("a turn can't be written so that it reads back")


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each turn's part of its conversation's transcript.

    Columns ``conversation``, ``turn``, ``role``, ``formatted``, and ``learned_from``
    and ``learned_to``: the code points of ``formatted`` that count for the loss,
    both null for roles that aren't learned. A conversation's transcript is its
    parts in order of turn, then role, then text. Turns are kept apart, so a
    conversation may be longer than fits into one task. All rows are kept;
    null roles and texts count as empty.
    """
    @F.pandas_udf("formatted string, learned_from long, learned_to long")
    def written(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        parts = [render(r, t) for r, t in zip(roles, texts)]
        learned = roles.isin(LEARNED).to_numpy()
        begin = pd.Series([len(head) for head, _ in parts], dtype="Int64")
        end = begin + pd.Series([len(body) for _, body in parts], dtype="Int64")
        return pd.DataFrame({"formatted": [head + body + END for head, body in parts],
                             "learned_from": begin.where(learned), "learned_to": end.where(learned)})

    named = turns.selectExpr(f"`{conversation}` conversation", f"`{turn}` turn", f"`{role}` role", f"`{text}` text")
    return named.withColumn("part", written("role", "text")).select("conversation", "turn", "role", "part.*")
