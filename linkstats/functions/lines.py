"""Expressions over adjacency-list lines.

A line is a hero id followed by the heroes that appear with it. Two readings exist:

* the *token* reading used by the connection counts: the id is the text before the
  first space, kept as a string, and the line is worth one token per space of the
  edge-trimmed line plus one (the id counts itself, repeats and self-loops count);
* the *edge* reading used by graph algorithms: a line is usable when its trimmed text
  is non-empty and holds only digits and spaces and every number fits 64 bits; it links its
  first number to every later number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written with an optional sign and decimal digits only.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_id(value: Column | str = "value") -> Column:
    """Text up to the first space; the whole line when it has none."""
    return F.substring_index(_col(value), " ", 1)


def line_tokens(value: Column | str = "value") -> Column:
    """Spaces in the line after trimming edge spaces, plus one, as BIGINT."""
    trimmed = F.trim(_col(value))
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return (spaces + 1).cast("bigint")


def numeric_key(text: Column | str) -> Column:
    """BIGINT value of a string that is only sign and digits, else null.

    Used to match string hero ids to integer name ids: '0100000123' matches 100000123,
    while '8.5', 'x1' and '' match nothing.
    """
    c = _col(text)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def edge_text(value: Column | str = "value") -> Column:
    """The line trimmed of edge spaces."""
    return F.trim(_col(value))


def is_usable_edge_line(value: Column | str = "value") -> Column:
    """True when the trimmed line is non-empty and holds only digits and spaces, and every
    number fits a hero id of 64 bits, leading zeros aside."""
    t = edge_text(value)
    fits = F.forall(F.split(t, " +"), lambda number: number.try_cast("bigint").isNotNull())
    return (F.length(t) > 0) & ~t.rlike("[^0-9 ]") & (~t.rlike("[0-9]{19}") | fits)


def edge_tokens(value: Column | str = "value") -> Column:
    """Array of the numbers of a usable line, split at runs of spaces."""
    return F.split(edge_text(value), " +")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
