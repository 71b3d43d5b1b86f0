"""Secrets in texts: passwords, tokens and keys.

Three fixed patterns are always reported. Everything else is found by reading assignments:
the lines of a text are cut into tokens of source code and configuration files, names are
paired with the literals assigned to them, constants are followed to the names they are
assigned to later, and a literal is judged by the most sensitive name that it reaches."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.rows import only
from linkstats.sources.tables import read_table

FIXED_KINDS = ("assign", "access", "hex")
KINDS = (*FIXED_KINDS, "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    name: str | None = None
    score: float = 1.0


def fixed_spans(text: str) -> list[Span]:
    """Every match of the fixed patterns. An assignment whose value is too short is dropped
    whole: the search goes on behind it."""
    found = [Span(*m.span(), "assign", m[1]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [Span(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [Span(*m.span(), "hex") for m in HEX.finditer(text)]


#: Words of names that hold a secret, and how surely.
SENSITIVE = dict.fromkeys(
    "password passwd passwort passphrase pwd kennwort contraseña contrasena motdepasse secret token credential "
    "credentials apikey accesskey privatekey secretkey bearer".split(), 1.0
) | dict.fromkeys("pass auth key login pin otp session cookie salt signature license".split(), 0.6)
#: Words that turn a name into one about secrets: their number, place, form or public half.
HARMLESS = frozenset(
    "count counts length len limit max min size total expires expiry ttl age url uri path file dir field label column "
    "type hint policy public header prefix suffix format pattern regex index placeholder name id enabled required".split()
)
ANY_SENSITIVE = re.compile("|".join(sorted({w[:4] for w in SENSITIVE}, key=len, reverse=True)) + "|://", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+(?![^\W\d_A-Z])")
PLACEHOLDER = re.compile(
    r"""\$|%[({sd]|\{\{|<[^>]*>\Z|\[[^\]]*\]\Z|(.)\1*\Z|(?:true|false|null|none|nil|undefined|changeme|todo|redacted|string|str|int|bytes|optional)\Z"""
    r"""|(?:your|my|the|example|sample|dummy|test)[ _-]""", re.IGNORECASE
)
TYPE_WORDS = frozenset("str string String bytes char int object any Any Optional".split())
TOKEN = re.compile(
    r"""(?P<string>"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|`[^`\n]*`)"""
    r"""|(?P<login>://[^\s:/@"']*:(?P<pass>[^\s/@"']+)@)"""
    r"""|(?P<tag><(?P<tagname>[\w.:-]+)>(?P<inner>[^<>\n]+)</)"""
    r"""|(?P<compare>[=!<>]=+|::|://)"""
    r"""|(?P<op>:=|=>|[:=])"""
    r"""|(?P<flag>(?<![\w-])--?[A-Za-z][\w-]*(?=\s+[^\s-]))"""
    r"""|(?P<word>[^\W\d][\w$]*(?:[.-][\w$]+)*)"""
    r"""|(?P<plus>\+)"""
    r"""|(?P<other>[^\s\w])"""
)
WORD = re.compile(r"[^\W\d][\w$]*(?:[.-][\w$]+)*")
BARE = re.compile(r"""[^\s"'`,;<>(){}\[\]]+""")
COMMENT_EDGE = ".!?"
#: What every assignment holds one of; looked for first, as most prose has none.
ASSIGNING = ("=", ":", "</", "--")
LINE_WITH_VALUE = re.compile(r"[:=]|</|(?<![\w-])--?[A-Za-z]")


def name_weight(name: str) -> float:
    """From 0 to 1, how surely a value of this name is a secret."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    known = max((SENSITIVE.get(p, SENSITIVE.get(p.removesuffix("s"), 0.0)) for p in [*parts, *joined, "".join(parts)]), default=0.0)
    return known * (0.3 if not HARMLESS.isdisjoint(parts) else 1.0)


def value_weight(value: str, quoted: bool) -> float:
    """From 0 to 1, how much a literal looks like a secret: plain words less than mixed
    characters, placeholders and references not at all."""
    if len(value) < 6 or PLACEHOLDER.match(value):
        return 0.0
    kinds = sum(any(test(c) for c in value) for test in (str.isdigit, str.isupper, str.islower, lambda c: not c.isalnum()))
    if not quoted and not any(map(str.isdigit, value)) and WORD.fullmatch(value):  # most likely a name
        return 0.2
    if value.isalpha() and kinds < 2 or value.count(" ") > 1:
        return 0.55 if quoted and " " not in value else 0.2
    return 1.0 if kinds > 1 and len(value) >= 8 else 0.7


class Literal(NamedTuple):
    """One literal, in pieces if it is joined from several strings."""

    pieces: tuple[tuple[int, int], ...]
    value: str
    quoted: bool


def tokens_of(text: str) -> Iterator[re.Match]:
    """Tokens of the lines that can hold an assignment."""
    start = 0
    while start < len(text):
        end = text.find("\n", start)
        end = len(text) if end < 0 else end
        if LINE_WITH_VALUE.search(text, start, end):
            yield from TOKEN.finditer(text, start, end)
        start = end + 1


def inside(text: str, token: re.Match) -> str:
    return text[token.start() + 1 : token.end() - 1] if token.lastgroup == "string" else token[0]


def read_value(text: str, tokens: list[re.Match], at: int) -> tuple[Literal | None, int]:
    """The value that starts with token ``at``, if any, and the token after it. A value
    without quotes can be the name of a constant."""
    pieces, value = [], ""
    while at < len(tokens) and tokens[at].lastgroup == "string":
        start, end = tokens[at].start() + 1, tokens[at].end() - 1
        pieces.append((start, end))
        value += text[start:end]
        at += 1
        if at + 1 < len(tokens) and tokens[at].lastgroup == "plus" and tokens[at + 1].lastgroup == "string":
            at += 1
        else:
            return Literal(tuple(pieces), value, True), at
    if at >= len(tokens) or not (bare := BARE.match(text, tokens[at].start())):
        return None, at
    word, end = bare[0].rstrip(COMMENT_EDGE), bare.end()
    after = at
    while after < len(tokens) and tokens[after].start() < end:
        after += 1
    if text[end : end + 1] == "(":  # what a call returns is not in the text
        return None, after
    return Literal(((bare.start(), bare.start() + len(word)),), word, False), after


def assignments(text: str) -> Iterator[tuple[str, Literal]]:
    """Names with what is assigned to them, in order."""
    tokens = list(tokens_of(text))
    target, entry, outer, at = None, None, [], 0
    while at < len(tokens):
        token, kind = tokens[at], tokens[at].lastgroup
        at += 1
        if kind == "login":
            yield "password", Literal((token.span("pass"),), token["pass"], True)
        elif kind == "tag":
            left = token.start("inner") + len(token["inner"]) - len(token["inner"].lstrip())
            value = token["inner"].strip()
            yield token["tagname"], Literal(((left, left + len(value)),), value, True)
        elif kind in ("word", "string"):
            word = inside(text, token)
            if not (target and word in TYPE_WORDS):  # a type between a name and its value
                target = word
        elif kind == "flag" and at < len(tokens):
            value, at = read_value(text, tokens, at)
            if value:
                yield token[0].lstrip("-"), value
        elif kind == "op" and target:
            value, after = read_value(text, tokens, at)
            outer.append(target)
            if value and not value.quoted and after < len(tokens) and tokens[after].lastgroup == "op":
                target, at = value.value, after  # a = b = "...", or a type between a name and its value
                continue
            if value:
                if target.lower() == "value" and entry:  # name: X, value: Y
                    outer.append(entry)
                entry = value.value if target.lower() in ("name", "key") else None
                yield from ((name, value) for name in outer)
            target, outer, at = None, [], max(after, at)
        elif kind == "other" and token[0] in ";{},&|":
            target, outer = None, []


def assigned_literals(text: str, threshold: float) -> Iterator[Span]:
    """Literals whose most sensitive name, also by way of constants, makes them a secret."""
    if not any(mark in text for mark in ASSIGNING) or not ANY_SENSITIVE.search(text):
        return
    constants: dict[str, Literal] = {}
    best: dict[Literal, tuple[float, str]] = {}
    for name, value in assignments(text):
        if not value.quoted:
            value = constants.get(value.value, value)
        constants[name] = value
        weight = name_weight(name)
        if weight > best.get(value, (0.0, ""))[0]:
            best[value] = weight, name
    for value, (weight, name) in best.items():
        score = weight * value_weight(value.value, value.quoted)
        if score >= threshold:
            yield from (Span(start, end, "literal", name, score) for start, end in value.pieces if end > start)


def secrets_in(text: str | None, threshold: float = 0.5) -> list[Span]:
    """All spans of a text by start, then kind. A literal within a fixed span is left to it."""
    text = text or ""
    spans = fixed_spans(text)
    covered = sorted((s.start, s.end) for s in spans)
    reach, place = -1, 0
    for span in sorted(set(assigned_literals(text, threshold))):
        while place < len(covered) and covered[place][0] <= span.start:
            reach = max(reach, covered[place][1])
            place += 1
        if span.end > reach:
            spans.append(span)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


SPANS = "array<struct<start:int,end:int,kind:string,name:string,score:double>>"


def find_secrets(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id and spans (start, end, kind, name, score) of every document.

    The fixed kinds are ``assign``, ``access`` and ``hex``; ``literal`` marks a value assigned
    to a sensitive name with a score of at least ``threshold``. Offsets are code points, ends
    exclusive. Null and empty texts have no spans, rows that repeat give repeated results, an
    empty table gives none, and further columns are ignored. Texts are read whole, one at a
    time, and no row depends on another."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[s._asdict() for s in secrets_in(text, threshold)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "spans": pd.Series(spans, index=batch.index, dtype=object)})

    return only(documents, doc_id="long", text="string").mapInPandas(rows, f"doc_id long, spans {SPANS}")


def as_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed kinds, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in FIXED_KINDS]
    return found.select("doc_id", *counts, F.sha2(as_text(of_kinds(*FIXED_KINDS)), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
