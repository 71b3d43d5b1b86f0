"""Changes to the text of JSON documents that keep the spelling of everything else."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Strings, punctuation, and numbers or words.
TOKENS = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^\s{}\[\],:"]+')


def _not_json(word: str) -> None:
    raise ValueError("not a JSON value")  # the text stays out of the message


def _is_object(text: str | None) -> bool:
    """Whether the whole text is one JSON object. Numbers are not converted."""
    try:
        return isinstance(json.loads(text or "", parse_int=str, parse_float=str, parse_constant=_not_json), dict)
    except (ValueError, RecursionError):
        return False


def _value_end(tokens: list[str], at: int) -> int:
    """Where the value that starts at ``at`` ends."""
    depth = 0
    while True:
        depth += (tokens[at] in ("{", "[")) - (tokens[at] in ("}", "]"))
        at += 1
        if depth == 0:
            return at


def cut_fields(text: str | None, names: frozenset[str]) -> tuple[str | None, int | None]:
    """The object without its fields of these names, at any depth, and without white space
    outside strings; and how many fields were cut. Two nulls if the text is no single object."""
    if not _is_object(text):
        return None, None
    tokens, kept, around, removed, at, field_next = TOKENS.findall(text), [], [], 0, 0, False
    while at < len(tokens):
        token = tokens[at]
        if field_next and token != "}" and json.loads(token) in names:
            removed += 1
            at = _value_end(tokens, at + 2)
            if tokens[at] == ",":
                at += 1
            elif kept[-1] == ",":
                kept.pop()
            continue
        kept.append(token)
        if token in ("{", "["):
            around.append(token)
        elif token in ("}", "]"):
            around.pop()
        field_next = token == "{" or token == "," and around[-1] == "{"
        at += 1
    return "".join(kept), removed


def without_fields(text: Column | str, names: list[str]) -> Column:
    """:func:`cut_fields` of a column, as a struct of ``value`` and ``removed``."""
    wanted = frozenset(names)

    @F.pandas_udf("value string, removed long")
    def cut(texts: pd.Series) -> pd.DataFrame:
        found = [cut_fields(t, wanted) for t in texts]
        return pd.DataFrame({"value": pd.Series([f[0] for f in found], dtype=object), "removed": pd.array([f[1] for f in found], dtype="Int64")})

    return cut(text)
