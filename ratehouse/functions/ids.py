"""Validation and normalisation of ids and scores that arrive as text.

Feeds carry every field as text. Ids are compared as text in staging, so two
spellings of one number (``07`` and ``7``, or ``7`` followed by a carriage
return) must be folded into one canonical spelling before any join or merge.
All rules are plain Spark column expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; ``\z`` anchors at the very end of the input, unlike
# ``$``, which also matches before a final line terminator.
DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"
# A valid id is all ASCII digits; the group drops leading zeros but keeps one digit.
ID_DIGITS = r"^0*([0-9]+)\z"


def strip_line_breaks(c: Column) -> Column:
    """Remove every carriage return and line feed."""
    return F.replace(F.replace(c, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))


def normalise_id(c: Column) -> Column:
    """Canonical text of a valid id, without leading zeros; NULL when the id is invalid.

    CR and LF are removed and blanks trimmed; what remains must be ASCII
    digits. ``'07'``, ``' 7'`` and ``'7\r'`` all give ``'7'``. One anchored
    regular expression both checks and normalises.
    """
    return F.nullif(F.regexp_extract(F.trim(strip_line_breaks(c)), ID_DIGITS, 1), F.lit(""))


def id_is_valid(c: Column) -> Column:
    """True for ids that :func:`normalise_id` accepts; NULL input gives false."""
    return normalise_id(c).isNotNull()


def id_text(c: Column) -> Column:
    """Id text with CR and LF removed and blanks trimmed (the text the id rule looks at)."""
    return F.trim(strip_line_breaks(c))


def id_text_is_valid(t: Column) -> Column:
    """True when cleaned id text (see :func:`id_text`) is all ASCII digits; NULL gives false."""
    return F.coalesce(t.rlike(DIGITS), F.lit(False))


def canonical_digits(t: Column) -> Column:
    """Digits without leading zeros, keeping one zero; only meaningful for valid id text.

    Cheap string functions, no regular expression: callers validate first
    with :func:`id_text_is_valid` and then canonicalise the survivors.
    """
    stripped = F.ltrim(t, F.lit("0"))
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def score_is_blank(c: Column) -> Column:
    """NULL, empty or all-blank score text, which stands for "watched, no score"."""
    return c.isNull() | (F.trim(c) == "")


def parse_score(c: Column) -> Column:
    """Integer value of a score written as an optional minus and ASCII digits in 32-bit range.

    Blank and invalid scores both give NULL; use :func:`score_is_valid` to tell
    them apart.
    """
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def score_is_valid(c: Column) -> Column:
    """True for blank scores and for integers that fit 32 bits."""
    return score_is_blank(c) | F.coalesce(parse_score(c).isNotNull(), F.lit(False))


def valid_score_value(c: Column) -> Column:
    """Integer value of a score already known to be valid (NULL when blank); no regular expression."""
    return F.when(score_is_blank(c), F.lit(None).cast("int")).otherwise(c.try_cast("int"))


def id_as_int(c: Column) -> Column:
    """Cast a normalised id to int; ids beyond 32 bits give NULL rather than an error."""
    return c.try_cast("int")
