"""Text column expressions that run inside the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other letters stay as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The non-empty pieces between separators; a null text has none."""
    return F.coalesce(F.array_remove(F.split(text, separators), ""), F.array().cast("array<string>"))
