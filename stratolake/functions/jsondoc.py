"""JSON documents: validity, compact re-encoding and typed hourly arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratolake.schemas import MEASURES, hourly_body_schema


# Text that converts to a number: digits with an optional sign, fraction and exponent, NaN, or infinity.
NUMBER_PATTERN = r"(?i)^\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?)\s*$"


def is_valid_json(body: Column) -> Column:
    """True when the text is one valid JSON value and nothing else.

    The parser stops after the first value, so the text is also parsed inside
    a list and inside an object, where anything left over breaks the syntax.
    NULL text is not valid, and neither is an object that names a key twice.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return listed.isNotNull() & named.isNotNull()


def compact_json(body: Column) -> Column:
    """The same JSON value written on one line, every field kept; NULL when invalid."""
    return F.when(is_valid_json(body), F.to_json(F.try_parse_json(body)))


def hourly_arrays(body: Column, measures=MEASURES) -> Column:
    """The ``hourly`` object of a body as a struct of text arrays (NULL when absent).

    Elements are kept as text so quoted numbers and junk survive the parse;
    ``to_double`` converts them afterwards.
    """
    return F.from_json(body, hourly_body_schema(measures), {"mode": "PERMISSIVE"}).getField("hourly")


def to_double(text: Column) -> Column:
    """Numeric text to double: quoted numbers convert, 'NaN' gives NaN, junk gives NULL.

    The pattern keeps out what the cast alone would take, such as ``12f``.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_doubles(texts: Column) -> Column:
    """``to_double`` of every element of a text array.

    One look at the whole array tells whether it holds nothing but digits,
    signs, points, exponents and blanks; then the cast alone gives the same.
    """
    plain = F.array_join(texts, " ").rlike(r"^[0-9.eE+ -]*$")
    return F.when(plain, texts.try_cast("array<double>")).otherwise(F.transform(texts, to_double))
