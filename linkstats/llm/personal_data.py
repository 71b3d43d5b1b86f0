"""Personal data in texts.

E-mail addresses, IP addresses, card and phone numbers have fixed forms and are always
reported. Everything else that might identify a person (keys, passwords, plain numbers) is
found by weak supervision: regex, gazetteer and context labelers each vote on a candidate
word or abstain; expectation-maximisation estimates how far to trust each labeler from how
they agree over the whole corpus; and a logistic classifier trained on the resulting
probabilities decides, from the votes and the candidate's shape."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.rows import only, release_memory, written
from linkstats.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret", "number")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIGITS = re.compile("[0-9]+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
Span = tuple[int, int, str]


def emails(text: str) -> Iterator[Span]:
    """Each address holds one @, so the search goes from @ to @ and stays linear in the
    text even where local-part characters run on without end."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), "email"
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def ip_addresses(text: str) -> Iterator[Span]:
    """Dotted chains are cut into runs of four numbers from the left; a run with a number
    over 255 is dropped."""
    for chain in DOTTED.finditer(text):
        parts, start = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end, "ip"
            start = end + 1


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def card_numbers(text: str) -> Iterator[Span]:
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.start(), found.end(), "card"


def joined_cards(text: str) -> Iterator[tuple[int, int]]:
    """Card numbers that follow each other with nothing but a space or hyphen between them, so
    that their digits form one run: those groups of its parts that pass as a card number,
    from the left, sixteen digits before other lengths."""
    for run in CARD.finditer(text):
        if sum(map(str.isdigit, run[0])) <= 19:
            continue
        parts = [m.span() for m in DIGITS.finditer(text, run.start(), run.end())]
        at = 0
        while at < len(parts):
            digits, fits = "", {}
            for after, (start, end) in enumerate(parts[at:], at + 1):
                if len(digits) + end - start > 19:
                    break
                digits += text[start:end]
                if len(digits) >= 12 and passes_luhn(digits):
                    fits[abs(len(digits) - 16)] = after
            if fits:
                after = fits[min(fits)]
                yield parts[at][0], parts[after - 1][1]
            at = after if fits else at + 1


def phone_numbers(text: str) -> Iterator[Span]:
    for found in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            yield found.start(), found.end(), "phone"


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def fixed_spans(text: str) -> list[Span]:
    """Every span with a fixed form, by start and then kind."""
    return in_order([*emails(text), *ip_addresses(text), *card_numbers(text), *phone_numbers(text)])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


#: Names that introduce personal or secret values, and words that introduce harmless numbers.
VALUE_NAMES = frozenset(
    "password passwd pwd passwort contraseña secret token key apikey api_key access_key auth bearer login user "
    "username account iban ssn passport tel phone telefon teléfono téléphone mobile fax mail email".split()
)
COUNT_NAMES = frozenset(
    "page pages chapter version vol volume no section table figure year license licensed gpl cc by-nc apache bsd "
    "seite kapitel página capítulo chapitre".split()
)
LONG_KEY = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]{12,}\Z")
HEX = re.compile(r"[0-9a-fA-F]{8,}\Z")
LONG_NUMBER = re.compile(r"[0-9][0-9().-]{5,}[0-9]\Z")
SHORT_NUMBER = re.compile(r"[0-9]{1,4}(?:[.,:/%-][0-9]{1,4})*%?\Z")
TRIGGER = re.compile("[0-9@=]")
VALUE = re.compile("[0-9@]")
EDGE = "\"'`.,;:!?()[]{}<>*$%&#|"
#: What can be a value of its own: an address up to its query, a chain of hexadecimal groups,
#: or what stands between quotes, commas, colons, & and =. Equals signs that no value follows
#: pad the value before them.
PART = re.compile(
    r"""[A-Za-z][A-Za-z0-9+.-]{0,20}://[^\s"'`,&=?]+"""
    r"""|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![0-9A-Za-z:=])"""
    r"""|[^\s"'`,:&=]+(?:={1,2}(?=["'`]*(?:[\s,:;&.)}\]]|\Z)))?"""
)
NAME = re.compile(r"""[^\s"'`,:;&=?(){}\[\]<>]+\Z""")
YES, NO, ABSTAIN = "1", "0", "-"


def votes(word: str, name: str, joined_by: str, card: bool = False) -> str:
    """One character per labeler: regex (long key, hex, long number, short number), check
    digits, gazetteer (value names, count names) and context (assignment)."""
    return "".join(
        (
            YES if LONG_KEY.match(word) else ABSTAIN,
            YES if HEX.match(word) and not word.isdigit() else ABSTAIN,
            YES if LONG_NUMBER.match(word) else ABSTAIN,
            NO if SHORT_NUMBER.match(word) else ABSTAIN,
            YES if card else ABSTAIN,
            YES if name in VALUE_NAMES else ABSTAIN,
            NO if name in COUNT_NAMES else ABSTAIN,
            YES if joined_by == "=" else NO if word.isalpha() else ABSTAIN,
        )
    )


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[int, int, str]]:
    """(start, end, votes and shape) of every value that holds a digit or an @, or follows an
    equals sign, and that no fixed span touches. A run without white space, such as a query
    string or compact JSON, can hold many."""
    place = next_taken = last = 0
    cards = list(joined_cards(text))
    for start, end in cards:
        yield start, end, votes(re.sub("[ -]", "", text[start:end]), "", "", card=True) + "24"
    taken = sorted([*taken, *((*card, "card") for card in cards)])
    while found := TRIGGER.search(text, place):
        start = found.start()
        while start > place and not text[start - 1].isspace():
            start -= 1
        end = found.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        place = end
        for part in PART.finditer(text, start, end):
            word = part[0]
            left = part.start() + len(word) - len(word.lstrip(EDGE))
            word = word.strip(EDGE)
            right = left + len(word)
            between = text[max(last, left - 40) : left].rstrip(EDGE + " ")
            last = part.end() if VALUE.search(word) else part.start() + len(part[0].rstrip("="))
            if not word or between[-1:] != "=" and not VALUE.search(word):
                continue
            while next_taken < len(taken) and taken[next_taken][1] <= left:
                next_taken += 1
            if next_taken < len(taken) and taken[next_taken][0] < right:
                continue
            name = NAME.search(text[max(0, left - 40) : left].rstrip(EDGE + "= "))
            digits = sum(map(str.isdigit, word))
            shape = f"{min(len(word) // 6, 6)}{4 * digits // len(word)}"
            yield left, right, votes(word, name[0].strip(EDGE).lower() if name else "", between[-1:]) + shape


def reliabilities(patterns: list[str], counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that a candidate with each vote pattern is personal data, by
    expectation-maximisation over a two-class model with independent labelers. ``rounds``
    bounds the refinement; the start is the vote balance, so more yes votes mean personal."""
    marks = np.array([[c == YES for c in p] for p in patterns], float), np.array([[c == NO for c in p] for p in patterns], float)
    rest = 1 - marks[0] - marks[1]
    chance = 1 / (1 + np.exp(-1.5 * (marks[0].sum(1) - 2 * marks[1].sum(1) - 0.5)))
    for _ in range(rounds):
        sides = []
        for weight in (counts * chance, counts * (1 - chance)):
            total = weight.sum() + 3
            rates = [(weight @ m + 1) / total for m in (*marks, rest)]
            sides.append(np.log(total) + sum(m @ np.log(r) for m, r in zip((*marks, rest), rates, strict=True)))
        new = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -500, 500)))
        if np.abs(new - chance).max() < 1e-6:
            return new
        chance = new
    return chance


def shape_features(patterns: list[str]) -> np.ndarray:
    """One-hot votes, length class and share of digits."""
    return np.array([[1.0, *(c == v for c in p[:-2] for v in (YES, NO)), *(p[-2] == str(i) for i in range(7)), *(p[-1] == str(i) for i in range(5))] for p in patterns], float)


def train_span_classifier(patterns: list[str], counts: np.ndarray, penalty: float = 1.0) -> dict[str, float]:
    """Logistic regression by Newton steps on the labelers' joint probabilities; the chance
    of being personal data for every pattern that occurs."""
    if not patterns:
        return {}
    x, y = shape_features(patterns), reliabilities([p[:-2] for p in patterns], counts)
    w, fixed = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    weight = counts * (1e4 / max(counts.sum(), 1e4))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - penalty * w
        w += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + fixed, slope)
    return dict(zip(patterns, 1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), strict=True))


SCANNED = """doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string,
    base array<struct<start:int,end:int,kind:string>>, maybe array<struct<start:int,end:int,shape:string>>"""


def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fixed spans and candidates of every text; a null text counts as empty."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            text = text or ""
            base = fixed_spans(text)
            kinds = [kind for _, _, kind in base]
            maybe = [dict(zip(("start", "end", "shape"), c, strict=True)) for c in candidates(text, base)]
            rows.append(
                (doc_id, *(kinds.count(k) for k in KINDS[:4]), hashlib.sha256(joined(base).encode()).hexdigest(),
                 [dict(zip(("start", "end", "kind"), s, strict=True)) for s in base], maybe)
            )
        yield pd.DataFrame(rows, columns=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "maybe"]).astype({"doc_id": "Int64"})


def trusted_shapes(shapes: DataFrame, threshold: float) -> list[str]:
    """The vote patterns and shapes that the trained classifier takes for personal data.
    ``shapes`` has one row per candidate; only its distinct values, at most 2^8 times 35,
    and their counts reach the driver."""
    counted = shapes.groupBy("shape").count().orderBy("shape").collect()
    chance = train_span_classifier([r["shape"] for r in counted], np.array([r["count"] for r in counted], float))
    return [shape for shape, p in chance.items() if p >= threshold]


def added_kind(shape: str) -> str:
    """Digits only: a number; anything else: a secret."""
    return "number" if shape.endswith("4") else "secret"


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id, counts of the fixed kinds, base_sha256 (of the fixed spans' text form) and
    spans (start, end, kind) of every document: the fixed spans, and those the trained
    classifier adds at ``threshold``, by start and then kind.

    Offsets are code points, ends exclusive. Null and empty texts have no spans. Repeated
    rows give repeated results; further columns are ignored. Each text is scanned once, and
    the labelers' agreement is counted over all documents."""
    scanned = written(only(documents, doc_id="long", text="string").mapInPandas(scan, SCANNED), "personal-data")
    trusted = frozenset(trusted_shapes(scanned.select(F.explode("maybe.shape").alias("shape")), threshold))

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def merged(base: pd.Series, maybe: pd.Series) -> pd.Series:
        def both(fixed, more):
            spans = [(s["start"], s["end"], s["kind"]) for s in fixed]
            spans += [(s["start"], s["end"], added_kind(s["shape"])) for s in more if s["shape"] in trusted]
            return [dict(zip(("start", "end", "kind"), s, strict=True)) for s in in_order(spans)]

        return pd.Series([both(*pair) for pair in zip(base, maybe, strict=True)], dtype=object)

    return scanned.withColumn("spans", merged("base", "maybe")).drop("base", "maybe")


def mask_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents, all columns kept, with every span of ``text`` replaced by its kind in
    brackets, such as ``[email]``. A span that starts inside an earlier one is covered by
    that one's mark up to the later end. A null text stays null."""
    shapes = documents.select(F.col("text").cast("string").alias("text"))

    def shape_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"shape": [c[2] for t in batch["text"] if t for c in candidates(t, fixed_spans(t))]}, dtype=object)
            release_memory()

    trusted = frozenset(trusted_shapes(shapes.mapInPandas(shape_rows, "shape string"), threshold))

    def masked_text(text: str | None) -> str | None:
        if not text:
            return text
        base = fixed_spans(text)
        spans = in_order([*base, *((start, end, added_kind(shape)) for start, end, shape in candidates(text, base) if shape in trusted)])
        parts, place = [], 0
        for start, end, kind in spans:
            if start >= place:
                parts += text[place:start], f"[{kind}]"
            place = max(place, end)
        return "".join((*parts, text[place:]))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(masked_text)

    return documents.withColumn("text", masked("text"))


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, all spans as comma-joined kind:start:end."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.withColumn("spans", text)
